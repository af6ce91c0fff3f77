"""Sources and sinks: landed datasets, their parsers, output tables and the database."""
