"""Move data between SQL databases, document stores, JSON files and Spark tables."""

__version__ = "0.1.0"
