"""Tests for the queries on the sample tables, validated against reference SQL or by accuracy on held-out rows."""

import html
import re

import pytest
from pyspark.sql.functions import explode, expr, split

from tallylake.llm import cross_check, queries
from tests.llm.support import connect_duckdb
from tests.support import collect_row_counts, collect_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_passage_digest, cross_check.REPEATED_PASSAGE_DIGEST),
        (queries.near_duplicate_groups, cross_check.NEAR_DUPLICATE_GROUPS),
        (queries.nearest_embeddings, cross_check.NEAREST_EMBEDDINGS),
        (queries.benchmark_contamination, cross_check.BENCHMARK_CONTAMINATION),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_exact_query_matches_reference_sql(spark, sample_lake, query, sql):
    result_df = query(spark, sample_lake)
    expected = connect_duckdb(sample_lake).sql(sql)
    assert result_df.columns == expected.columns
    assert sorted(collect_rows(result_df)) == sorted(expected.fetchall())


def test_page_texts_match_article_content(spark, sample_lake):
    def extract_article_text(source: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", source)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    sources = (
        connect_duckdb(sample_lake).sql("SELECT page_id, html FROM pages").fetchall()
    )
    texts = dict(
        collect_rows(queries.page_texts(spark, sample_lake), "page_id", "text")
    )
    assert texts == {
        page_id: extract_article_text(source) for page_id, source in sources
    }


@pytest.mark.parametrize(
    ("query", "table", "right"),
    [
        (queries.document_languages, "documents", "lang_pred = lang"),
        (queries.document_quality, "labels", "predicted = quality"),
    ],
)
def test_held_out_accuracy(spark, sample_lake, query, table, right):
    held_out_df = (
        query(spark, sample_lake)
        .where("held_out")
        .join(queries.read_table(spark, sample_lake, table), "doc_id")
    )
    [(count, accuracy)] = collect_rows(held_out_df, "count(*)", f"avg(int({right}))")
    assert count > 50 and accuracy > 0.96


@pytest.mark.parametrize(
    ("query", "table", "label", "wrong"),
    [
        (
            queries.document_languages,
            "documents",
            "lang",
            "if(crc32(string(doc_id)) % 4 = 2, 'xx', lang)",
        ),
        (
            queries.document_quality,
            "labels",
            "quality",
            "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)",
        ),
    ],
)
def test_results_are_independent_of_held_out_labels_and_partitioning(
    spark, sample_lake, target, query, table, label, wrong
):
    for name in ("documents", "labels"):
        df = queries.read_table(spark, sample_lake, name).withColumns(
            {label: expr(wrong)} if name == table else {}
        )
        df.repartition(5).write.parquet(f"{target}/{name}.parquet")
    assert collect_row_counts(query(spark, target)) == collect_row_counts(
        query(spark, sample_lake)
    )


def test_language_mix_matches_target_weights(spark, sample_lake):
    rates_df = queries.language_mix(spark, sample_lake).join(
        queries.read_table(spark, sample_lake, "documents"), "doc_id"
    )
    token_counts = dict(
        collect_rows(rates_df.groupBy("lang").agg(expr("sum(rate * n_tokens)")))
    )
    shares = {
        lang: count / sum(token_counts.values()) for lang, count in token_counts.items()
    }
    assert shares == pytest.approx(queries.LANGUAGE_WEIGHTS, abs=0.005)


def test_no_duplicate_lines_remain(spark, sample_lake):
    deduplicated_df = queries.documents_without_repeated_lines(spark, sample_lake)
    lines_df = deduplicated_df.select(explode(split("text", "\n")).alias("line")).where(
        "trim(line) != ''"
    )
    assert set(collect_row_counts(lines_df).values()) == {1}
    assert collect_rows(deduplicated_df, "sum(n_lines - n_removed)") == [
        (lines_df.count(),)
    ]
