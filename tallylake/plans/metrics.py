"""Compute metrics from requests in business terms, using the datasets' semantic column metadata."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc_nulls_last, lit, row_number, trunc

from tallylake import defaults
from tallylake.datasets.registry import get_dataset
from tallylake.datasets.spec import AGGREGATIONS, Dataset, Field
from tallylake.functions.times import utc_day
from tallylake.periods import Period
from tallylake.sources.lake import Lake

GRAINS = ("day", "week", "month")


@dataclass(frozen=True)
class Measure:
    """A term with an optional aggregation override, such as the distinct count of a dimension."""

    term: str
    aggregation: str | None = None


class Aggregate(NamedTuple):
    """A resolved measure: its output ``name`` and ``label``, source ``column`` and ``aggregation``."""

    name: str
    label: str
    column: str
    aggregation: str

    @property
    def value(self) -> Column:
        return AGGREGATIONS[self.aggregation](self.column).alias(self.name)


@dataclass(frozen=True)
class MetricRequest:
    """A metric query. Each term may be a column name, a label or a synonym.

    Attributes:
        where: keeps rows where every term matches its value, or one of a list of values.
        unless: excludes rows where any term matches its value, or one of a list of values.
        period: the date range to query; None means all data.
        grain: aggregates by day, week or month; None aggregates over the whole period.
        top: keeps the top N rows per day, week or month, ranked by the first measure.
    """

    dataset: str
    measures: Sequence[str | Measure]
    by: Sequence[str] = ()
    where: Mapping[str, object] = field(default_factory=dict)
    unless: Mapping[str, object] = field(default_factory=dict)
    period: Period | None = None
    grain: str | None = "day"
    top: int | None = None

    def __post_init__(self) -> None:
        if not self.measures:
            raise ValueError("A metric request needs at least one measure.")
        if self.top is not None and self.top < 1:
            raise ValueError(f"A top list needs a positive length, not {self.top}.")
        if self.grain not in (*GRAINS, None):
            raise ValueError(
                f"Unknown grain {self.grain!r}. Available: {', '.join(GRAINS)}."
            )


RESEARCH_COST_BY_PLAN = MetricRequest(
    dataset="agent_hours",
    measures=["cost", "free hours"],
    by=["plan"],
    where={"surface": "RESEARCH"},
    period=defaults.BILLING_MONTH,
)


def metric_by_synonym(
    spark: SparkSession, lake_dir: str, request: MetricRequest = RESEARCH_COST_BY_PLAN
) -> DataFrame:
    """Run a metric request. Defaults to daily research cost and free hours by plan."""
    return compute_metric(Lake(spark, lake_dir), request)


def compute_metric(lake: Lake, request: MetricRequest) -> DataFrame:
    """Compute the requested measures, adding the date range (``range_start``, ``range_end``) to each row."""
    dataset = get_dataset(request.dataset)
    measures = list(
        dict.fromkeys(aggregate(dataset, measure) for measure in request.measures)
    )
    group_keys = list(
        dict.fromkeys(_resolve_dimension(dataset, term).name for term in request.by)
    )
    conditions = [
        _has_value(dataset, term, values) for term, values in request.where.items()
    ]
    conditions += [
        ~_has_value(dataset, term, values) for term, values in request.unless.items()
    ]

    filter_columns = [
        resolve_field(dataset, term).name for term in (*request.where, *request.unless)
    ]
    df = dataset.open(
        lake,
        request.period,
        needed={*group_keys, *filter_columns, *[m.column for m in measures]},
    )
    for condition in conditions:
        df = df.where(condition)
    if grain := request.grain:
        day = utc_day(dataset.date_column)
        df = df.withColumn(grain, day if grain == "day" else trunc(day, grain))
        group_keys.insert(0, grain)
    metrics_df = df.groupBy(*group_keys).agg(*[measure.value for measure in measures])
    if request.top:
        metrics_df = _filter_top_n(
            metrics_df,
            [desc_nulls_last(measures[0].name), *group_keys],
            request.top,
            grain,
        )
    return metrics_df.withColumns(_date_range_columns(lake, dataset, request.period))


def resolve_field(dataset: Dataset, term: str) -> Field:
    """Resolve a term to a single field, ignoring case. Names and labels take precedence over synonyms."""
    normalised_term = _normalise_term(term)
    matches = [
        f for f in dataset.fields if normalised_term in (f.name, f.label.lower())
    ]
    matches = matches or [f for f in dataset.fields if normalised_term in f.synonyms]
    if not matches:
        available = [f.label for f in dataset.fields if not f.hidden] + [
            label for label, _ in dataset.distinct_counts
        ]
        raise ValueError(
            f"Unknown term {term!r} for {dataset.name}. Available: {', '.join(available)}."
        )
    if len(matches) > 1:
        raise ValueError(
            f"The term {term!r} is ambiguous: {' or '.join(f.label for f in matches)}."
        )
    if matches[0].hidden:
        raise ValueError(f"{matches[0].label} is hidden from the semantic layer.")
    return matches[0]


def aggregate(dataset: Dataset, measure: str | Measure) -> Aggregate:
    """Resolve a measure to an ``Aggregate``, rejecting sums and averages of identifiers or dimensions."""
    measure = Measure(measure) if isinstance(measure, str) else measure
    for label, count_column in dataset.distinct_counts:
        if _normalise_term(measure.term) == label.lower():
            measure = Measure(count_column, measure.aggregation or "distinct_count")
    column = resolve_field(dataset, measure.term)
    aggregation = measure.aggregation or column.aggregation
    if aggregation not in AGGREGATIONS:
        raise ValueError(
            f"{column.label} needs one of these aggregations: {', '.join(AGGREGATIONS)}."
        )
    if aggregation in ("sum", "average") and (
        column.is_identifier or not column.is_measure
    ):
        kind = "an identifier" if column.is_identifier else "no quantity"
        raise ValueError(
            f"{column.label} is {kind}: it can be counted, but has no {aggregation}."
        )
    return Aggregate(
        *_result_names(dataset, column, aggregation), column.name, aggregation
    )


def _filter_top_n(
    df: DataFrame, order_by: list[Column | str], n: int, grain: str | None
) -> DataFrame:
    if grain is None:
        return df.orderBy(*order_by).limit(n)
    rank = row_number().over(Window.partitionBy(grain).orderBy(*order_by))
    return df.withColumn("_rank", rank).where(col("_rank") <= n).drop("_rank")


def _result_names(dataset: Dataset, column: Field, aggregation: str) -> tuple[str, str]:
    if aggregation == column.aggregation:
        return column.name, column.label
    for label, count_column in dataset.distinct_counts:
        if (count_column, "distinct_count") == (column.name, aggregation):
            return label.lower().replace(" ", "_"), label
    return (
        f"{aggregation}_{column.name}",
        f"{column.label} ({aggregation.replace('_', ' ')})",
    )


def _normalise_term(term: str) -> str:
    return " ".join(term.lower().split())


def _date_range_columns(
    lake: Lake, dataset: Dataset, period: Period | None
) -> dict[str, Column]:
    """Return the period's bounds, falling back to the main table's min and max dates (a single-column scan)."""
    if period:
        return {"range_start": lit(period.first), "range_end": lit(period.last)}
    days_df = lake.event_times(dataset.tables_in(lake)[0]).select(
        utc_day("event_time").alias("day")
    )
    date_range = days_df.selectExpr(
        "struct(min(day) as first, max(day) as last)"
    ).scalar()
    return {"range_start": date_range["first"], "range_end": date_range["last"]}


def _resolve_dimension(dataset: Dataset, term: str) -> Field:
    column = resolve_field(dataset, term)
    if column.is_measure or column.name == dataset.date_column:
        raise ValueError(
            f"{column.label} is no dimension to group by; for time, set the grain."
        )
    return column


def _has_value(dataset: Dataset, term: str, values: object) -> Column:
    """Build a null-safe IN predicate. It never evaluates to null, so negating it keeps unmatched null rows."""
    column = col(resolve_field(dataset, term).name)
    value_list = list(values) if isinstance(values, list | tuple | set) else [values]
    non_null_match = column.isNotNull() & column.isin(
        [value for value in value_list if value is not None]
    )
    return non_null_match | column.isNull() if None in value_list else non_null_match
