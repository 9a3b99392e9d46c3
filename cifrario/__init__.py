"""Spark jobs that turn published files into tidy panels and indicators for a statistics office."""

__version__ = "0.1.0"
