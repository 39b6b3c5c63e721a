"""Feature matrices, MLlib estimators and model persistence."""
