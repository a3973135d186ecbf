"""Payment fraud analytics on Apache Spark: features, models, explanations and rules."""

__version__ = "0.1.0"
