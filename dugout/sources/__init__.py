"""Sources and sinks: landed responses, raw tables and write-once landing."""
