"""Spark analytics for in-game purchases and housing listings."""

__version__ = "0.1.0"
