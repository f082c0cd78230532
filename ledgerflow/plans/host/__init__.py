"""Two-way sync with the host system, which owns the source tables: ingest its changes and export ours."""
