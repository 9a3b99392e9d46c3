"""Departments, their population estimates and census indicators."""
