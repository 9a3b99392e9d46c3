"""Pensionable pay, the minimum wage and the wage indices."""
