"""Process card transactions from landing files into bronze, silver and gold tables and a fraud model."""

__version__ = "0.1.0"
