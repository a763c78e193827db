"""Warehouse storage: tables, load jobs and their cursors."""
