"""Per-user features, embeddings and age and gender predictions from ad click logs, on Apache Spark."""

__version__ = "0.1.0"
