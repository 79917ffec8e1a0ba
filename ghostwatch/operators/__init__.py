"""DataFrame operators of the reliability audit."""
