"""Warehouse layer over the stored panels: key constraints and SQL views."""
