"""Spark jobs over Taiwan's quarterly real-estate sale records.

The package turns landed season archives and city CSV files into a season and
city store, searches sale records by district, building type and height, and
builds per-city timelines of residential high-rise sales as JSON documents.
Every job is a DataFrame transformation; the caller owns the SparkSession.
"""

from estate_analytics.config import recommended_conf

__all__ = ["recommended_conf"]
