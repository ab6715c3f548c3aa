"""Access analytics and disclosure control for large tables, on Spark."""

__version__ = "0.1.0"
