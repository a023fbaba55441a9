"""Price and legitimacy analytics for marketplace listings of serial novels, on Apache Spark."""

__version__ = "0.1.0"
