"""Meterline: clean, deliver and forecast taxi trips with Spark."""

__version__ = "0.1.0"
