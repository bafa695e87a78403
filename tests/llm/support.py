"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
import re

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import create_df

# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "version",
    "_result",
    "_salt",
    "count",
    "row",
    "page",
    "host",
    "line",
    "token",
    "a.b c",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    "12 34 !",
    "é É 😀",
    "\n\na\x0bb\x0c c\r\n",
    "\x00",
]


def make_random_text(seed: object, num_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text: str, seed: object, num_edits: int) -> str:
    """Return the text with words randomly replaced, deleted or inserted."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [
            f"x{rng.randrange(50)}"
        ] * rng.randrange(2)
    return " ".join(words)


def make_synthetic_text(language: str, seed: object, num_words: int) -> str:
    """Generate sentences of pseudo-words built from syllables characteristic of the given language."""
    rng = random.Random(f"{language}{seed}")
    syllables = {
        "en": "th er on ing an re",
        "de": "sch ung ein ä ge er",
        "fr": "eau ou é le que on",
    }[language].split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def make_corpus(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows spread over several partitions."""
    return create_df(spark, "doc_id long, text string", rows).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: create_map(lit("own"), lit(name)) for name in CLASHING_COLUMNS}
    )


def assert_clashing_columns_preserved(result_df: DataFrame) -> None:
    rows = result_df.collect()
    assert rows and all(
        row.asDict()[name] == {"own": name} for row in rows for name in CLASHING_COLUMNS
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in (
        "documents",
        "embeddings",
        "pages",
        "benchmark",
        "labels",
        "conversations",
    ):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection
