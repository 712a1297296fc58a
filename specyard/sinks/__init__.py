"""Data sinks: warehouse tables in a catalog or SQL database, files, and the quarantine."""
