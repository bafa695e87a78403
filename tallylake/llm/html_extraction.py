"""Extract the main text of web pages using per-host wrappers inferred from all pages of each host."""

import json
from collections.abc import Iterable
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    length,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    posexplode,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from tallylake.llm import documents
from tallylake.llm.html_tokens import to_skeleton, tokenise
from tallylake.llm.layouts import Layouts, find_frequent_layouts, extract_outline
from tallylake.llm.main_text import extract_main_blocks
from tallylake.llm.wrapper_fitting import fit_wrappers
from tallylake.llm.wrappers import Term, text_hash
from tallylake.operators.joins import salted_lookup_join
from tallylake.scratch import materialise, working_tables

# A page is a duplicate if less than this fraction of its article text is new.
_MIN_NEW_FRACTION = 0.5

_PAGE_FEATURES_SCHEMA = "skeleton string, outline string, blocks map<long, long>"
_PAGE_SQL = "string(page)"
_HOST_PATTERN = r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"


def infer_wrappers(pages: DataFrame, group_pages: int = 256) -> DataFrame:
    """Infer wrappers for each host from (url, html) rows.

    Returns one row per host with ``host``, ``count`` (of pages), ``layouts``, ``wrappers`` and ``expressions``.
    The first wrapper is host-wide. A host with multiple layouts also gets one wrapper per layout, with the layout
    outlines stored as JSON in ``layouts``. ``wrappers`` is null if all of a host's pages are null.

    Layouts, literals and weights are computed from all pages, counting duplicate articles once. Each task aligns
    about ``group_pages`` pages at a time, regardless of host size.
    """
    host_pages = pages.select(
        _extract_host().alias("host"), _to_valid_utf8().alias("html")
    ).dropna(subset="host")
    features_udf = documents.make_text_udf(
        _extract_page_features, _PAGE_FEATURES_SCHEMA
    )
    with working_tables(pages.sparkSession) as store:
        pages_with_id = host_pages.dropna().withColumn("page", xxhash64("host", "html"))
        deduplicated = store(
            _deduplicate_pages(
                store(
                    documents.with_struct_fields(
                        pages_with_id, features_udf("html")
                    ).drop("html")
                )
            )
        )
        outline_counts = deduplicated.groupBy("host", "outline").count()
        layouts = outline_counts.groupBy("host").applyInArrow(
            _infer_host_layouts, "host string, layouts string"
        )
        hosts = store(host_pages.groupBy("host").count().join(layouts, "host", "left"))
        fitted_wrappers = fit_wrappers(
            store(_key_pages_by_wrapper(deduplicated, hosts)), group_pages, store
        )
        return materialise(
            hosts.join(_collect_wrappers_by_host(fitted_wrappers), "host", "left")
        )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add ``text`` and ``n_chars`` columns to (url, html) rows, inferring wrappers from ``pages`` if none are given.

    The text is the article without menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    comments. Character references are decoded, whitespace within a block is collapsed, and blocks are
    separated by a blank line. The text is empty if the page is null or has no article. Pages without a host or a
    wrapper fall back to markup-only extraction. Duplicate rows get the same text.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    page_structs = pages.select(
        struct("*").alias("page"), _extract_host().alias("host")
    )
    exploded_wrappers = wrappers.select(
        "host", "count", posexplode("wrappers").alias("layout", "wrapper")
    )
    wrapper_lookup = exploded_wrappers.select(_wrapper_key(), "count", "wrapper")
    joined = salted_lookup_join(
        _with_wrapper_keys(page_structs, wrappers),
        wrapper_lookup.drop("count"),
        "key",
        salt=_PAGE_SQL,
        counts=wrapper_lookup,
    )
    wrapper_column = documents.unused_column_name(pages)
    extract_udf = documents.make_text_udf(_extract_text_batch, "text string")
    flattened = joined.select("page.*", col("wrapper").alias(wrapper_column))
    extracted = documents.with_struct_fields(
        flattened, extract_udf(_to_valid_utf8(), wrapper_column)
    ).drop(wrapper_column)
    return extracted.withColumn("n_chars", length("text").cast("long"))


def _to_valid_utf8(column: str = "html") -> Column:
    return make_valid_utf8(col(column).cast("string"))


def _extract_host() -> Column:
    return nullif(
        lower(regexp_extract(col("url").cast("string"), _HOST_PATTERN, 1)), lit("")
    )


def _wrapper_key() -> Column:
    """Build the join key "<layout> <host>". Hosts contain no whitespace, and layout 0 is the host-wide wrapper."""
    return concat(col("layout").cast("string"), lit(" "), "host").alias("key")


def _extract_page_features(sources: pa.Array) -> dict:
    skeletons, outlines, blocks = [], [], []
    for page in map(tokenise, sources.to_pylist()):
        skeletons.append(to_skeleton(page))
        outlines.append(json.dumps(sorted(extract_outline(page))))
        blocks.append(
            {text_hash(block): len(block) for block in extract_main_blocks(page, None)}
        )
    return {
        "skeleton": pa.array(skeletons, pa.string()),
        "outline": pa.array(outlines, pa.string()),
        "blocks": pa.array(blocks, pa.map_(pa.int64(), pa.int64())),
    }


def _deduplicate_pages(page_features: DataFrame) -> DataFrame:
    """Keep only the first copy of each article, since text shared by duplicates would look like template text."""
    blocks = page_features.select(
        "host", "page", explode("blocks").alias("block", "chars")
    )
    first_occurrences = blocks.groupBy("host", "block", "chars").agg(
        F.min("page").alias("page")
    )
    new_chars = first_occurrences.groupBy("host", "page").agg(
        F.sum("chars").alias("new")
    )
    total_chars = expr(
        "aggregate(map_values(blocks), 0L, (total, chars) -> total + chars)"
    )
    distinct_pages = (
        page_features.withColumn("chars", total_chars).drop("blocks").distinct()
    )
    is_original = coalesce("new", lit(0)) >= _MIN_NEW_FRACTION * col("chars")
    return (
        distinct_pages.join(new_chars, ["host", "page"], "left")
        .where(is_original)
        .drop("chars", "new")
    )


def _infer_host_layouts(outlines: pa.Table) -> pa.Table:
    frequent_layouts = find_frequent_layouts(
        {
            frozenset(json.loads(row["outline"])): row["count"]
            for row in outlines.to_pylist()
        }
    )
    layouts = pa.array(
        [json.dumps(frequent_layouts) if frequent_layouts else None], pa.string()
    )
    return pa.table({"host": outlines["host"][:1], "layouts": layouts})


def _key_pages_by_wrapper(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """Emit each page with its host-wide wrapper key, and again with its layout's key if that layout has a wrapper."""

    def get_layout_ids(outlines: pa.Array, layouts: pa.Array) -> dict:
        return _assign_layout_ids(
            (frozenset(json.loads(outline)) for outline in outlines.to_pylist()),
            layouts,
        )

    joined = salted_lookup_join(
        pages, hosts.select("host", "layouts"), "host", salt="page", counts=hosts
    )
    with_layout = documents.with_struct_fields(
        joined,
        documents.make_text_udf(get_layout_ids, "layout int")("outline", "layouts"),
    )
    exploded = with_layout.withColumn(
        "layout", expr("explode(array_distinct(array(0, layout)))")
    )
    return exploded.select(_wrapper_key(), "page", "skeleton")


def _assign_layout_ids(outlines: Iterable[frozenset[str]], layouts: pa.Array) -> dict:
    parse_layouts = cache(
        lambda layouts_json: Layouts(json.loads(layouts_json or "[]"))
    )
    layout_ids = [
        parse_layouts(layouts_json.as_py()).number_of(outline)
        for outline, layouts_json in zip(outlines, layouts)
    ]
    return {"layout": pa.array(layout_ids, pa.int32())}


def _collect_wrappers_by_host(fitted_wrappers: DataFrame) -> DataFrame:
    with_key_parts = fitted_wrappers.selectExpr(
        "*", "int(split_part(key, ' ', 1)) as layout", "split_part(key, ' ', 2) as host"
    )
    by_host = with_key_parts.groupBy("host").agg(
        expr("sort_array(collect_list(struct(layout, wrapper, expression))) as found")
    )
    return by_host.selectExpr(
        "host", "found.wrapper as wrappers", "found.expression as expressions"
    )


def _with_wrapper_keys(page_structs: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return each ``page`` with its wrapper's join key. HTML is parsed only for hosts with multiple wrappers."""

    def get_layout_ids(sources: pa.Array, layouts: pa.Array) -> dict:
        return _assign_layout_ids(
            (extract_outline(tokenise(source or "")) for source in sources.to_pylist()),
            layouts,
        )

    joined = salted_lookup_join(
        page_structs,
        wrappers.select("host", "layouts").dropna(),
        "host",
        salt=_PAGE_SQL,
        counts=wrappers,
    )
    html_to_classify = when(col("layouts").isNotNull(), _to_valid_utf8("page.html"))
    with_layout = documents.with_struct_fields(
        joined,
        documents.make_text_udf(get_layout_ids, "layout int")(
            html_to_classify, "layouts"
        ),
    )
    return with_layout.select("page", _wrapper_key())


def _extract_text_batch(sources: pa.Array, wrappers: pa.Array) -> dict:
    parse_wrapper = cache(lambda wrapper: Term.from_json(wrapper) if wrapper else None)
    texts = [
        "\n\n".join(
            extract_main_blocks(tokenise(source or ""), parse_wrapper(wrapper.as_py()))
        )
        for source, wrapper in zip(sources.to_pylist(), wrappers)
    ]
    return {"text": pa.array(texts, pa.string())}
