"""Normalise a delivery service's flat order exports into nine related tables with Spark."""

__version__ = "0.1.0"
