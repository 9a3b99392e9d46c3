"""Registered employment by province and record type."""
