"""Order analytics for groups of online stores, built on Spark DataFrames."""

from tillbook.operators.reports import build_reports
from tillbook.period import DEFAULT_PERIOD, Period

__all__ = ["DEFAULT_PERIOD", "Period", "build_reports"]
