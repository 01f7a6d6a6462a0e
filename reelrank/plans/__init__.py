"""Batch jobs that read sources, combine operators and models, and write their results."""
