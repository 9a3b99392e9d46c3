"""Declared fuel sales."""
