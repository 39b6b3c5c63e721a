"""Card-fraud analytics on Spark: cleaning, features, model training, evaluation and scoring."""

__version__ = "0.1.0"
