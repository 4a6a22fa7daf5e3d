"""loanbook: a credit-portfolio mart and its measures, as Spark DataFrame jobs."""

from loanbook.config import DEFAULT_CONFIG, MartConfig

__all__ = ["DEFAULT_CONFIG", "MartConfig"]
