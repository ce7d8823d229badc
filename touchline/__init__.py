"""Fantasy football analytics on Spark: features, an expected-points model and transfer plans."""

__version__ = "0.1.0"
