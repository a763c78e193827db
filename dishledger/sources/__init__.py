"""Source systems, their landing tables and their payload schemas."""
