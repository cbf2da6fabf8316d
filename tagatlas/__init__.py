"""Word counts and geographic tag analytics for text corpora and photo catalogues, on Spark."""

__version__ = "0.1.0"
