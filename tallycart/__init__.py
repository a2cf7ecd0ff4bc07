"""Analytics for online shops on Apache Spark: engagement, conversion, peak hours and product revenue."""

__version__ = "0.1.0"
