"""Reading warehouse tables and publishing results (files, tables, JDBC, CSV)."""
