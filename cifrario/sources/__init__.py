"""Data sources: the input tables, and the files and pages that they contain."""
