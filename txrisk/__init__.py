"""Card-fraud data and model jobs on Apache Spark: load, label, featurise, train, compare and score."""

__version__ = "0.1.0"
