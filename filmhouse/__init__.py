"""Film-catalogue loading, enrichment, search, analytics and scoring on Apache Spark."""

__version__ = "0.1.0"
