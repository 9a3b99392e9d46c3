"""Supermarket turnover at current and constant prices."""
