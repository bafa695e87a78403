"""Column expressions for processing arrays in linear or near-linear time."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it for every element."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using an associative ``combine(earlier, later)``.

    The stride doubles at each step (Hillis-Steele), since appending once per element would take quadratic time.
    """

    def scan(elements: Column) -> Column:
        powers = sequence(
            lit(0), log2(greatest(size(elements) - 1, lit(1))).cast("int")
        )
        return aggregate(
            transform(powers, lambda power: F.pow(2, power).cast("int")),
            elements,
            scan_step,
        )

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    return let(values, scan)
