"""Data quality checks for the sources, and reports on rows that the loads excluded."""
