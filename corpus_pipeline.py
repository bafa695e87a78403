"""Training corpus pipeline: language filtering, line dedup, near-duplicate removal, decontamination and mixing.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. ``sf_dir`` is the
directory containing the other tables. Every stage except the last preserves its input columns. Empty input
produces empty output; see the operator docstrings for how nulls and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallylake.llm.decontamination import drop_contaminated
from tallylake.llm.jaccard_join import drop_near_duplicates
from tallylake.llm.language_id import fit_languages, filter_by_language_score
from tallylake.llm.line_dedup import drop_repeated_lines
from tallylake.llm.mixing import resample_corpus
from tallylake.llm.queries import compute_language_sampling_rates, read_table
from tallylake.scratch import materialise, working_tables


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's labelled languages."""
    return filter_by_language_score(docs, fit_languages(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, keeping the first occurrence, and drop documents left empty as a result."""
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each language to its target weight, returning one row per ``copy``."""
    return resample_corpus(compute_language_sampling_rates(docs))


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    with working_tables(spark) as materialise_stage:
        for _, stage in STAGES[:-1]:
            docs = materialise_stage(stage(spark, docs, sf_dir))
        return materialise(STAGES[-1][1](spark, docs, sf_dir))
