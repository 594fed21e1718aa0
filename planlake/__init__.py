"""Load, maintain and analyse a feed of subscription records on Apache Spark."""

__version__ = "0.1.0"
