"""Tests for the corpus pipeline, with a known case injected for each filtering stage. All texts are synthetic."""

import pytest

import corpus_pipeline
from tallylake.scratch import materialise
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    make_synthetic_text,
    with_clashing_columns,
)
from tests.support import (
    collect_row_counts,
    create_df,
    collect_rows,
    collect_sorted_values,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LEAKED_TEXT = make_synthetic_text("en", "leak", 30)
BOILERPLATE = make_synthetic_text("en", "boilerplate", 9)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    languages = ["en", "en", "en", "de", "fr"]
    texts = {
        doc_id: make_synthetic_text(languages[doc_id % 5], doc_id, 200)
        for doc_id in range(100)
    }
    texts |= {0: f"{texts[0]}\n{BOILERPLATE}", 5: f"{texts[5]}\n{BOILERPLATE} Ing."}
    texts |= {
        100: "12345",
        105: texts[10],
        110: f"Reing {texts[15]} erth",
        115: f"{make_synthetic_text('en', 115, 100)} {LEAKED_TEXT}",
    }
    rows = [
        (doc_id, text, languages[doc_id % 5], "web", len(text))
        for doc_id, text in texts.items()
    ]
    root = str(tmp_path_factory.mktemp("corpus"))
    create_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(f"{root}/documents.parquet")
    create_df(spark, "item_id long, text string", [(1, LEAKED_TEXT)]).write.parquet(
        f"{root}/benchmark.parquet"
    )
    return root


def test_each_stage_drops_only_expected_documents(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = materialise(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids[name] = collect_sorted_values(
            input_df.join(docs_df, "doc_id", "left_anti"), "doc_id"
        )
    assert dropped_ids == {
        "language_id": [100],
        "line_dedup": [105],
        "near_duplicates": [110],
        "decontamination": [115],
    }
    assert collect_sorted_values(
        docs_df.where(docs_df["text"].contains(BOILERPLATE)), "doc_id"
    ) == [0]
    assert docs_df.where("n_chars != length(text)").isEmpty()

    result_df = corpus_pipeline.run(spark, folder)
    assert collect_row_counts(
        result_df, "doc_id", "copy", "text"
    ) == collect_row_counts(
        corpus_pipeline.mix(spark, docs_df, folder), "doc_id", "copy", "text"
    )
    rates = dict(collect_rows(result_df.groupBy("lang").avg("rate")))
    assert rates == pytest.approx(
        {"en": 55 / 85 / 0.6, "de": 15 / 85 / 0.2, "fr": 15 / 85 / 0.2}, rel=0.01
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, make_synthetic_text("de", 1, 50), "de", None, -1),
        *[(20, make_synthetic_text("en", 1, 50_000), "en", "web", 0)] * 2,
    ]
    docs_df = with_clashing_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))
    result_df = materialise(stage(spark, docs_df, folder))
    assert result_df.columns[: len(docs_df.columns)] == docs_df.columns
    assert_clashing_columns_preserved(result_df)
    assert stage(spark, create_df(spark, DOCUMENTS_SCHEMA, []), folder).count() == 0
