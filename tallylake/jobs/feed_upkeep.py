"""Compaction of tables that receive small streaming appends: the quarantine tables and the rated turns feed."""

from tallylake.sources import files
from tallylake.sources.lake import Lake
from tallylake.sources.table import Table


def compact_feeds(lake: Lake) -> list[str]:
    """Compact any quarantine and rated turns tables in the lake; return the superseded folders.

    Several jobs may write to one quarantine table with different schemas. All columns are preserved.
    """
    paths = [
        *files.glob(lake.spark, lake.root, "quarantine/*.parquet"),
        lake.path("rated_turns"),
    ]
    tables = [Table.as_stored(lake.spark, path) for path in paths]
    for table in tables:
        table.compact()
    return [folder for table in tables for folder in table.superseded_folders()]
