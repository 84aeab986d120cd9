"""Word trends and sentiment of book reviews, as Spark batch and streaming jobs."""

__version__ = "0.1.0"
