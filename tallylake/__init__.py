"""Usage, cost and audit analytics for an AI workspace, built on Apache Spark."""

from tallylake.periods import Period
from tallylake.settings import Settings
from tallylake.sources.lake import Lake

__all__ = ["Lake", "Period", "Settings"]
