"""Approximate distinct counts using mergeable HyperLogLog (HLL) sketches."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_LOG2_REGISTERS = 14


def distinct_sketch(column: Column) -> Column:
    """Aggregate non-null values into an HLL sketch. Values are prefixed because sketches skip empty strings."""
    return hll_sketch_agg(concat(lit("="), column), _LOG2_REGISTERS)


def merged_estimate(sketch_col: str) -> Column:
    """Merge HLL sketches and estimate the distinct count of their union."""
    return hll_sketch_estimate(hll_union_agg(sketch_col))
