"""Marketplace delivery and seller analytics on Spark.

The library answers one question: which regions, sellers and product categories should be
investigated first for late deliveries?
"""

__version__ = "0.1.0"
