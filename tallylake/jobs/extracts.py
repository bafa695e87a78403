"""Materialised extracts of the curated datasets.

A view recomputes its joins for every chart and viewer. With many viewers it is cheaper to compute each
dataset once per refresh.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallylake.datasets.registry import DASHBOARD_DATASETS, get_available_datasets
from tallylake.datasets.spec import Dataset
from tallylake.operators.frames import run_concurrently, union_all
from tallylake.sources.lake import Lake


def dataset_extract_refresh(
    spark: SparkSession, lake_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite ``extracts/<dataset>`` for each available dataset, using display column names; return sizes."""
    lake = Lake(spark, lake_dir)
    datasets = get_available_datasets(lake, DASHBOARD_DATASETS)
    if not datasets:
        raise ValueError(f"No dataset can be built from the tables in {lake.root}.")
    output = lake.output(target)
    return union_all(
        run_concurrently(
            spark,
            [partial(_refresh_extract, dataset, lake, output) for dataset in datasets],
        )
    )


def _refresh_extract(dataset: Dataset, lake: Lake, output: Lake) -> DataFrame:
    labelled_df = dataset.with_labels(dataset.open(lake))
    table = output.store(f"extracts/{dataset.name}", labelled_df.schema)
    table.replace(labelled_df)
    extract_df = table.read()
    return extract_df.selectExpr(
        f"'{dataset.name}' as dataset",
        "count(*) as row_count",
        f"{len(extract_df.columns)} as column_count",
        f"max(`{dataset.labels[dataset.date_column]}`) as last_event_time",
    )
