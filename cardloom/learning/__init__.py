"""Classifier training, persistence and model selection with ``pyspark.ml``."""
