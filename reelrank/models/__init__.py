"""Recommender models trained with Spark ML."""
