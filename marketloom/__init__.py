"""Marketing analytics for an online shop, written as Spark jobs."""

__version__ = "0.1.0"
