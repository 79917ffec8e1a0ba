"""ghostwatch: a PySpark engine for auditing bus reliability from GTFS-Realtime feeds.

The library is a set of ``DataFrame -> DataFrame`` functions shared by batch
jobs and Structured Streaming:

* ``sources``    reading tables, landed snapshot files and the KPI CSV; writers.
* ``functions``  column expressions (zero-as-missing, service date, local time, ...).
* ``operators``  the route dimension, observation state, ghost detection,
                 positions, reliability reports, KPI audit and feed health.
* ``plans``      ready-made jobs over a folder of tables, one per report.
* ``streaming``  the same logic as file streams with checkpoints.
"""

from ghostwatch.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
