"""Ride duration prediction on Spark: features, training, batch scoring and stream scoring."""

__version__ = "0.1.0"
