"""Domain-independent ingestion checks and utilities for cells, pages, files and tables."""
