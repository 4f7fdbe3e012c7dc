"""Invoice analytics on Spark: monthly totals, ingestion, change data capture, risk and trading networks."""

__version__ = "0.1.0"
