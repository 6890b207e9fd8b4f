"""Trainable Spark ML pipeline stages and hyperparameter search."""
