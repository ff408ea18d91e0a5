"""Spark jobs that turn field forms about moored instruments into operational tables."""

__version__ = "0.1.0"
