"""Provincial budget execution."""
