"""Multi-stage short-video recommendation and offline ranking evaluation on Spark."""

__version__ = "0.1.0"
