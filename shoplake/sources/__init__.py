"""Sources and sinks: landing tables and files, warehouse tables, JDBC."""
