"""Data quality checks to run on the input tables before the jobs."""
