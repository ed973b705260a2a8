"""Sources and sinks: the export drop folder, stored tables and relational databases."""
