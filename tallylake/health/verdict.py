"""Result type for pass/fail health checks."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

logger = logging.getLogger(__name__)


class CheckResult(NamedTuple):
    """A check's output rows and error messages. The check passed if ``problems`` is empty."""

    rows: DataFrame
    problems: list[str]

    def reported(self) -> DataFrame:
        """Log each problem as an error and return the output rows."""
        for problem in self.problems:
            logger.error("Check failed: %s", problem)
        return self.rows
