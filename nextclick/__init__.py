"""Predict the products that shop users will click next, from raw click logs, on Spark."""

from nextclick.config import LogRules

__all__ = ["LogRules"]
__version__ = "0.1.0"
