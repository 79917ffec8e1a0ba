"""Sources and sinks: table folders, landed snapshot files, the KPI CSV."""
