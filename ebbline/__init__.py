"""Customer churn analytics on Apache Spark: from raw orders to risk scores, bands and trends."""

__version__ = "0.1.0"
