"""Turn collections of nested documents into flat Parquet tables on Spark, and analyse those tables."""

__version__ = "0.1.0"
