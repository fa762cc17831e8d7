"""Net asset value, look-through exposure and data quality for private-markets portfolios, on Spark."""

__version__ = "0.1.0"
