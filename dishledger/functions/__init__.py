"""Spark SQL expression builders for JSON fields, timestamps, monetary amounts and courier pay."""
