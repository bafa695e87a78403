"""Tests for partitioning documents into shards of bounded size."""

from tallylake.llm import documents
from tests.llm.support import make_corpus, make_random_text
from tests.support import collect_row_counts


def test_deduplicates_heavily_repeated_row_before_sharding(spark):
    rows = [(doc_id, make_random_text(doc_id, 50)) for doc_id in range(200)] + [
        (7, "another text"),
        (None, None),
    ]
    keyed_df = documents.select_keyed_texts(make_corpus(spark, rows))
    skewed_df = documents.select_keyed_texts(
        make_corpus(spark, rows + [rows[7]] * 100 + [(None, None)])
    )
    texts_df, num_shards = documents.prepare_for_sharding(skewed_df, 2_000)
    assert collect_row_counts(texts_df, "doc_id", "text") == dict.fromkeys(rows, 1)
    assert num_shards == documents.prepare_for_sharding(keyed_df, 2_000)[1]


def test_skips_text_shuffle_when_duplicates_are_few(spark):
    keyed_df = documents.select_keyed_texts(
        make_corpus(
            spark, [(doc_id, make_random_text(doc_id, 50)) for doc_id in range(20)] * 2
        )
    )
    assert documents.prepare_for_sharding(keyed_df, 2_000)[0] is keyed_df


def test_null_text_rows_count_toward_shard_size(spark):
    keyed_df = documents.select_keyed_texts(
        spark.range(10_000).selectExpr("id as doc_id", "null as text")
    )
    assert documents.prepare_for_sharding(keyed_df, 1_600)[1] == 100
