"""Sources and sinks: statement files, feed lines, typed tables, report snapshots."""
