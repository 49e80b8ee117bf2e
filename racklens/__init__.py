"""Competitor price, assortment and material analytics on Spark, built from stored shop pages."""

__version__ = "0.1.0"
