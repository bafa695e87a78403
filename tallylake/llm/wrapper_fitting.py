"""Distributed wrapper fitting that uses every page while limiting each task to a bounded group of pages.

A shape is inferred for each group, and the shapes are merged by tree reduction. The groups are then aligned with
the merged shape twice: first to count texts and identify literals, then to compute weights for the remaining
text. Spark aggregates the results of both passes.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    greatest,
    octet_length,
    pmod,
)

from tallylake.llm.html_tokens import Token, from_skeleton
from tallylake.llm.main_text import TermWeight, set_weights, weights
from tallylake.llm.wrappers import (
    MIN_AGREEMENT,
    LITERAL_PAGES,
    LITERAL_PAGES_IF_REPEATED,
    TermCount,
    Term,
    infer_shape,
    merge_shapes,
    set_tallies,
    tallies,
)
from tallylake.operators.joins import salted_lookup_join
from tallylake.scratch import Materialiser

# Approximate maximum skeleton bytes per group, and the number of shapes merged at a time.
_GROUP_BYTES, _FAN_IN = 4 << 20, 16


def fit_wrappers(
    pages: DataFrame, pages_per_group: int, materialise: Materialiser
) -> DataFrame:
    """Fit one wrapper per key and return it both as JSON (``wrapper``) and as an ``expression``.

    ``pages`` holds materialised (key, page, skeleton) rows. ``page`` is a hash used to partition each key's pages
    into groups of about ``pages_per_group`` and to sort them within a group.
    """
    num_parts = greatest(
        count("*") / pages_per_group, F.sum(octet_length("skeleton")) / _GROUP_BYTES
    )
    sizes = materialise(
        pages.groupBy("key").agg(
            count("*").alias("count"), ceil(num_parts).alias("parts")
        )
    )
    pages_with_parts = salted_lookup_join(
        pages, sizes.select("key", "parts"), "key", "inner", salt="page", counts=sizes
    )
    groups = pages_with_parts.select(
        "key", pmod("page", "parts").alias("part"), "page", "skeleton"
    )
    shapes = materialise(
        _infer_shapes(groups, sizes.agg(F.max("parts")).first()[0] or 0).join(
            sizes.drop("count"), "key"
        )
    )
    term_counts = materialise(
        _aggregate_by_key(groups, shapes, tallies, TermCount, by=("term", "text"))
    )
    with_literals = materialise(
        _update_wrappers(
            shapes, _drop_varying_texts(term_counts), set_tallies, TermCount
        )
    )
    term_weights = materialise(
        _aggregate_by_key(groups, with_literals, weights, TermWeight, by=("term",))
    )
    return _update_wrappers(with_literals, term_weights, set_weights, TermWeight).drop(
        "parts"
    )


def _infer_shapes(groups: DataFrame, max_parts: int) -> DataFrame:
    def infer_group(group: pa.Table) -> pa.Table:
        return make_row(group, infer_shape(_parse_pages(group)))

    def merge_group(group: pa.Table) -> pa.Table:
        return make_row(
            group,
            reduce(
                merge_shapes,
                map(Term.from_json, group.sort_by("turn")["wrapper"].to_pylist()),
            ),
        )

    def make_row(group: pa.Table, shape: Term) -> pa.Table:
        return pa.table(
            {
                "key": group["key"][:1],
                "part": group["part"][:1],
                "wrapper": [shape.to_json()],
            }
        )

    schema = "key string, part long, wrapper string"
    shapes = groups.groupBy("key", "part").applyInArrow(infer_group, schema)
    while max_parts > 1:
        regrouped = shapes.selectExpr(
            "key", f"part div {_FAN_IN} as part", "part as turn", "wrapper"
        )
        shapes = regrouped.groupBy("key", "part").applyInArrow(merge_group, schema)
        max_parts = max_parts / _FAN_IN
    return shapes.drop("part")


def _aggregate_by_key(
    groups: DataFrame,
    wrappers: DataFrame,
    stats_fn: Callable,
    record_type: type,
    by: tuple[str, ...],
) -> DataFrame:
    """Apply ``stats_fn`` to each page group and its wrapper, then sum the records by key and the ``by`` columns."""

    def compute_group_stats(group: pa.Table, wrapper: pa.Table) -> pa.Table:
        records = stats_fn(
            Term.from_json(wrapper["wrapper"][0].as_py()), _parse_pages(group)
        )
        columns = {
            name: pa.array([getattr(record, name) for record in records], pa.int64())
            for name in record_type._fields
        }
        return pa.table({"key": pa.repeat(wrapper["key"][0], len(records)), **columns})

    replicas = wrappers.selectExpr(
        "key", "explode(sequence(0L, parts - 1)) as part", "wrapper"
    )
    schema = ", ".join(
        ["key string", *(f"{name} long" for name in record_type._fields)]
    )
    group_stats = (
        groups.groupBy("key", "part")
        .cogroup(replicas.groupBy("key", "part"))
        .applyInArrow(compute_group_stats, schema)
    )
    return group_stats.groupBy("key", *by).agg(
        *(F.sum(name).alias(name) for name in record_type._fields if name not in by)
    )


def _drop_varying_texts(totals: DataFrame) -> DataFrame:
    """Keep only term totals and literals, dropping texts below the agreement threshold or in slots with too few pages."""
    with_slot = totals.withColumn("slot", concat_ws(" ", "term", "key"))
    terms = with_slot.where("text is null")
    texts = with_slot.where(f"text is not null and pages >= {LITERAL_PAGES}")
    has_min_pages = (
        f"pages >= if(fillings > pages, {LITERAL_PAGES_IF_REPEATED}, {LITERAL_PAGES})"
    )
    counts = terms.where(has_min_pages).selectExpr("slot", "pages as count")
    joined = salted_lookup_join(
        texts, counts, "slot", "inner", salt="text", counts=counts
    )
    return terms.unionByName(
        joined.where(col("pages") >= MIN_AGREEMENT * col("count")).drop("count")
    ).drop("slot")


def _update_wrappers(
    wrappers: DataFrame, totals: DataFrame, update_fn: Callable, record_type: type
) -> DataFrame:
    def update_wrapper(wrapper_row: pa.Table, records: pa.Table) -> pa.Table:
        wrapper = Term.from_json(wrapper_row["wrapper"][0].as_py())
        update_fn(
            wrapper,
            (
                record_type(**fields)
                for fields in records.drop_columns("key").to_pylist()
            ),
        )
        serialised = {
            "wrapper": [wrapper.to_json()],
            "expression": [wrapper.expression()],
        }
        return pa.table(
            {"key": wrapper_row["key"], "parts": wrapper_row["parts"], **serialised}
        )

    schema = "key string, parts long, wrapper string, expression string"
    return (
        wrappers.groupBy("key")
        .cogroup(totals.groupBy("key"))
        .applyInArrow(update_wrapper, schema)
    )


def _parse_pages(group: pa.Table) -> Iterator[Token]:
    return map(from_skeleton, group.sort_by("page")["skeleton"].to_pylist())
