"""Specification, validation and loading of curated datasets."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct
from pyspark.sql.types import StructField, StructType

from tallylake.periods import Period
from tallylake.sources.lake import Lake

AGGREGATIONS = {
    "sum": F.sum,
    "average": avg,
    "minimum": F.min,
    "maximum": F.max,
    "count": count,
    "distinct_count": count_distinct,
}

# Placeholder that resolves to the lake's configured audit table.
AUDIT_SOURCE = "an audit source"


@dataclass(frozen=True)
class Field:
    """A dataset column and its semantic metadata: label, description and synonyms.

    A measure has a default ``aggregation``. A ``hidden`` field is internal and is not exposed in the
    semantic layer.
    """

    name: str
    type: str
    label: str
    description: str
    synonyms: tuple[str, ...] = ()
    is_measure: bool = False
    aggregation: str | None = None
    hidden: bool = False

    @property
    def metadata(self) -> dict[str, str]:
        return {"comment": self.description}

    @property
    def is_identifier(self) -> bool:
        return self.name.endswith(("_id", "_arn"))


def _parse_synonyms(synonyms: str) -> tuple[str, ...]:
    return tuple(synonyms.split(", ")) if synonyms else ()


def dimension(
    name: str,
    label: str,
    description: str,
    synonyms: str = "",
    *,
    type: str = "string",
    hidden: bool = False,
) -> Field:
    return Field(
        name, type, label, description, _parse_synonyms(synonyms), hidden=hidden
    )


def measure(
    name: str,
    label: str,
    description: str,
    synonyms: str,
    *,
    type: str = "int",
    aggregation: str = "sum",
) -> Field:
    return Field(
        name,
        type,
        label,
        description,
        _parse_synonyms(synonyms),
        is_measure=True,
        aggregation=aggregation,
    )


def time_dimension(description: str, synonyms: str) -> Field:
    return dimension(
        "event_time", "Event Time", description, synonyms, type="timestamp"
    )


@dataclass(frozen=True)
class Dataset:
    """A view over ``tables``. ``build`` computes its DataFrame from a lake, optionally filtered to a period.

    Attributes:
        distinct_counts: (label, column) for each measure that is a distinct count of a dimension.
        shortcut: a dataset with the same rows and a subset of the columns, which is cheaper to compute.
    """

    name: str
    description: str
    tables: tuple[str, ...]
    build: Callable[[Lake, Period | None], DataFrame]
    fields: tuple[Field, ...]
    date_column: str = "event_time"
    distinct_counts: tuple[tuple[str, str], ...] = ()
    shortcut: Dataset | None = None

    def __post_init__(self) -> None:
        names = [field.name for field in self.fields]
        labels = [field.label for field in self.fields]
        for field in self.fields:
            if names.count(field.name) > 1 or labels.count(field.label) > 1:
                raise ValueError(
                    f"{self.name}: the name or label of {field.name} is not unique."
                )
            if field.name != field.name.lower():
                raise ValueError(
                    f"{self.name}: the column name {field.name} is not lower case."
                )
            if field.is_measure and field.aggregation not in AGGREGATIONS:
                raise ValueError(
                    f"{self.name}: the measure {field.name} needs an aggregation: {', '.join(AGGREGATIONS)}."
                )
        if self.types.get(self.date_column) != "timestamp":
            raise ValueError(
                f"{self.name}: the date column {self.date_column} is not a timestamp column."
            )

    @property
    def types(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields}

    @property
    def labels(self) -> dict[str, str]:
        return {field.name: field.label for field in self.fields}

    def describe(self) -> str:
        """Return a glossary of the columns exposed in the semantic layer."""
        lines = [f"{self.name}: {self.description}"]
        for field in self.fields:
            if not field.hidden:
                role = field.aggregation or "dimension"
                synonyms = (
                    f" Also: {', '.join(field.synonyms)}." if field.synonyms else ""
                )
                lines.append(
                    f"  {field.label} ({field.name}, {role}): {field.description}{synonyms}"
                )
        lines += [
            f"  {label}: the distinct count of {self.labels[column]}."
            for label, column in self.distinct_counts
        ]
        return "\n".join(lines)

    def tables_in(self, lake: Lake) -> list[str]:
        return [
            (
                (lake.settings.audit_table or AUDIT_SOURCE)
                if name == AUDIT_SOURCE
                else name
            )
            for name in self.tables
        ]

    def missing_tables(self, lake: Lake) -> list[str]:
        return [name for name in self.tables_in(lake) if not lake.offers(name)]

    def open(
        self, lake: Lake, period: Period | None = None, needed: set[str] | None = None
    ) -> DataFrame:
        """Return the dataset as a lazy DataFrame, recomputed from the current tables on each use.

        If ``needed`` lists the required columns, the others may be omitted.
        """
        if missing := self.missing_tables(lake):
            raise ValueError(
                f"The dataset {self.name} is not offered without {' and '.join(missing)}."
            )
        if self.shortcut and needed is not None and needed <= set(self.shortcut.types):
            return self.shortcut.open(lake, period)
        return self.conform(self.build(lake, period))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in order. Raise ``ValueError`` on a missing column or type mismatch."""
        actual_types = dict(df.dtypes)
        for name, expected_type in self.types.items():
            if actual_types.get(name) != expected_type:
                actual_type = actual_types.get(name, "not produced")
                raise ValueError(
                    f"{self.name}: {name} is declared as {expected_type} but is {actual_type}."
                )
        return df.selectExpr(*self.types)

    def publish(self, lake: Lake, period: Period | None = None) -> DataFrame:
        """Open the dataset and register it as a temporary view."""
        df = self.open(lake, period)
        self._commented(df).createOrReplaceTempView(self.name)
        return df

    def with_labels(self, df: DataFrame) -> DataFrame:
        """Rename the columns to their display labels."""
        return self._commented(df).toDF(*self.labels.values())

    def _commented(self, df: DataFrame) -> DataFrame:
        """Attach the field descriptions as column comments, which appear in DESCRIBE and in catalogues."""
        struct_fields = [
            StructField(f.name, df.schema[f.name].dataType, metadata=f.metadata)
            for f in self.fields
        ]
        return df.to(StructType(struct_fields))
