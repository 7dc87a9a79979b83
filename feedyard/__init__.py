"""feedyard: Spark jobs that take the raw feeds of a product-data lake to clean,
validated and summarised tables."""

__version__ = "0.1.0"
