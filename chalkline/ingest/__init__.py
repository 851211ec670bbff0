"""Data ingestion: load files into tables and merge late-arriving rows into stored results."""
