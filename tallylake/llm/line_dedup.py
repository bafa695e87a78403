"""Exact and near-duplicate line removal via a deletion-neighbourhood join, using only DataFrame functions.

A variant of a line is the result of deleting at most one token at each of ``max_edits`` positions, together
with those positions. Two lines are within that many edits if and only if they share a variant. Because the
positions are part of the join key, all lines with the same key are near-duplicates of each other. Each line
therefore only needs comparing with the earliest line for each of its keys, never with the whole group.

Exact duplicates are removed first. The distinct lines are then filtered before variants are generated: k edits
leave at least one of a line's k + 1 segments intact, so a line that shares no segment has no near-duplicate.
"""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    get,
    inline,
    lit,
    md5,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
)

from tallylake.functions.json_text import evaluate_once
from tallylake.llm import documents
from tallylake.llm.expressions import let, prefix_scan
from tallylake.operators.joins import salted_lookup_join, prefilter_by_batch_keys
from tallylake.scratch import Materialiser, materialise, working_tables


class _TokenUnit(NamedTuple):
    """A token separator, plus SQL to count a line's tokens and take the first or last n without splitting it."""

    separator: str
    size: str
    head: str
    tail: str


_TOKEN_UNITS = {
    "word": _TokenUnit(
        " ",
        "octet_length(content) - octet_length(replace(content, ' ')) + 1",
        "substring_index({text}, ' ', {tokens})",
        "substring_index({text}, ' ', -({tokens}))",
    ),
    "character": _TokenUnit(
        "", "length(content)", "left({text}, {tokens})", "right({text}, {tokens})"
    ),
}


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 1, unit: str = "word", min_tokens: int = 5
) -> DataFrame:
    """Remove each line that is within ``max_edits`` edits of an earlier line in the input.

    An edit inserts, deletes or replaces one ``unit``: a word or a character. Lines are ordered by doc_id and
    then by line number. Whitespace is collapsed and trimmed before comparison. Lines with fewer than
    ``min_tokens`` tokens only match exact duplicates, since one edit would change too much of them. The cost
    per line grows as its length to the power ``max_edits``.

    Returns every row with the cleaned ``text``, the original line count ``n_lines`` and the zero-based
    ``removed_lines``. Blank lines are always kept. A null text stays null and has no lines. Duplicate rows count
    as one document and get the same result. Different texts with the same id are ordered by hash, and rows with
    a null id are excluded from matching.
    """
    annotated = _with_line_numbers(
        docs, find_repeated_lines(docs, max_edits, unit, min_tokens), "removed_lines"
    )
    text = col("text").cast("string")
    line_breaks = octet_length(text) - octet_length(replace(text, lit("\n")))
    return annotated.withColumns(
        {
            "text": _remove_lines(col("removed_lines")),
            "n_lines": coalesce(line_breaks + 1, lit(0)).cast("long"),
            "removed_lines": coalesce("removed_lines", array().cast("array<int>")),
        }
    )


def drop_repeated_lines(docs: DataFrame, **options: int | str) -> DataFrame:
    """Like ``remove_repeated_lines``, but add no columns and drop rows that the removal leaves blank."""
    temp_col = documents.unused_column_name(docs)
    annotated = _with_line_numbers(docs, find_repeated_lines(docs, **options), temp_col)
    cleaned = annotated.withColumn("text", evaluate_once(_remove_lines(col(temp_col))))
    return cleaned.where(col(temp_col).isNull() | col("text").rlike(r"\S")).drop(
        temp_col
    )


def find_repeated_lines(
    docs: DataFrame, max_edits: int = 1, unit: str = "word", min_tokens: int = 5
) -> DataFrame:
    """Return (doc_id, version, line, earlier, edits) for the lines that ``remove_repeated_lines`` removes."""
    if unit not in _TOKEN_UNITS or max_edits < 0 or min_tokens <= max_edits:
        raise ValueError(
            f"The unit is {' or '.join(_TOKEN_UNITS)}, and 0 <= max_edits < min_tokens."
        )
    texts = documents.select_keyed_texts(docs).where("doc_id is not null")
    with working_tables(docs.sparkSession) as store:
        lines = store(
            _fingerprint_lines(texts, max_edits, _TOKEN_UNITS[unit], min_tokens)
        )
        distinct_lines = store(
            lines.groupBy("digest").agg(
                F.min("place").alias("place"),
                count("*").alias("count"),
                first("pieces").alias("pieces"),
            )
        )
        duplicates = _find_exact_duplicate_lines(lines, distinct_lines)
        if max_edits:
            candidates = store(
                _tokenize_selected_lines(
                    store(_find_candidate_lines(distinct_lines, store)),
                    texts,
                    _TOKEN_UNITS[unit],
                )
            )
            duplicates = duplicates.unionByName(
                _find_near_duplicate_lines(candidates, max_edits, store)
            )
        return materialise(duplicates.select("place.*", "earlier", "edits"))


def _with_line_numbers(docs: DataFrame, lines: DataFrame, output_col: str) -> DataFrame:
    return documents.join_by_key(
        docs,
        lines.groupBy(*documents.KEY).agg(
            sort_array(collect_set("line")).alias(output_col)
        ),
    )


def _remove_lines(removed_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        indices = array_except(sequence(lit(0), F.size(lines) - 1), removed_indices)
        return array_join(transform(indices, lambda index: lines[index]), "\n")

    text = col("text").cast("string")
    return when(removed_indices.isNull(), text).otherwise(
        let(split(text, "\n"), join_remaining_lines)
    )


def _normalize_whitespace(line: Column) -> Column:
    """Collapse and trim whitespace. Most lines are already single-spaced and skip the regex."""
    needs_normalizing = reduce(
        or_, (line.contains(whitespace) for whitespace in ("  ", *"\t\v\f\r"))
    )
    return trim(
        when(needs_normalizing, regexp_replace(line, r"\s+", " ")).otherwise(line)
    )


def _fingerprint_lines(
    texts: DataFrame, max_edits: int, unit: _TokenUnit, min_tokens: int
) -> DataFrame:
    """Return each non-blank line's position (``place``), 128-bit ``digest`` and segment hashes (``pieces``)."""
    contents = transform(split("text", "\n"), _normalize_whitespace)
    lines = texts.select(
        *documents.KEY, posexplode(contents).alias("line", "content")
    ).where("content != ''")
    return lines.withColumn("size", expr(unit.size)).select(
        struct(*documents.KEY, "line").alias("place"),
        unhex(md5("content")).alias("digest"),
        when(col("size") >= min_tokens, _segment_hashes(max_edits, unit)).alias(
            "pieces"
        ),
    )


def _segment_hashes(max_edits: int, unit: _TokenUnit) -> Column:
    """Hash a line's segments and every substring that could be an intact segment of a longer near-duplicate.

    Some segment i is intact with at most i edits before it and ``max_edits`` - i after it, which bounds its shift
    (Li et al., "Pass-Join", 2011).
    """
    hashes = []
    for length_diff in range(max_edits + 1):
        length = f"(size + {length_diff})"
        for segment in range(max_edits + 1):
            start, end = (
                f"int({length} * {boundary}L div {max_edits + 1})"
                for boundary in (segment, segment + 1)
            )
            edits_after = max_edits - segment
            for shift in range(
                max(-segment, -length_diff - edits_after),
                min(segment, edits_after - length_diff) + 1,
            ):
                prefix = (
                    unit.head.format(text="content", tokens=f"{end} + {shift}")
                    if edits_after
                    else "content"
                )
                substring = (
                    unit.tail.format(text=prefix, tokens=f"{end} - {start}")
                    if segment
                    else prefix
                )
                hashes.append(expr(f"xxhash64({length}, {segment}, {substring})"))
    return array_distinct(array(*hashes))


def _holders(positions: DataFrame, shared_keys: DataFrame, join_key: str) -> DataFrame:
    """Join line positions to shared keys and their counts. Few keys are shared, so most rows skip the shuffle."""
    return salted_lookup_join(
        prefilter_by_batch_keys(positions, shared_keys, join_key),
        shared_keys,
        join_key,
        "inner",
        salt="place",
        counts=shared_keys,
    )


def _find_exact_duplicate_lines(
    lines: DataFrame, distinct_lines: DataFrame
) -> DataFrame:
    duplicate_digests = distinct_lines.where("count > 1").selectExpr(
        "digest", "place as earlier", "count"
    )
    pairs = _holders(lines.select("digest", "place"), duplicate_digests, "digest")
    return pairs.where("earlier < place").selectExpr("place", "earlier", "0 as edits")


def _find_candidate_lines(distinct_lines: DataFrame, store: Materialiser) -> DataFrame:
    """Collect the line numbers of each document's near-duplicate candidates into ``lines``."""
    segments = distinct_lines.select("place", explode("pieces").alias("piece"))
    shared_segments = store(segments.groupBy("piece").count().where("count > 1"))
    positions = _holders(segments, shared_segments, "piece").select("place.*")
    return positions.groupBy(*documents.KEY).agg(collect_set("line").alias("lines"))


def _tokenize_selected_lines(
    line_numbers: DataFrame, texts: DataFrame, unit: _TokenUnit
) -> DataFrame:
    def select_lines(contents: Column) -> Column:
        return transform(
            "lines",
            lambda line: struct(
                line.alias("line"), get(contents, line).alias("content")
            ),
        )

    matched = prefilter_by_batch_keys(texts, line_numbers, "doc_id").join(
        documents.with_hash_join_hint(line_numbers), list(documents.KEY)
    )
    selected = matched.select(
        *documents.KEY, inline(let(split("text", "\n"), select_lines))
    )
    position = struct(*documents.KEY, "line")
    return selected.select(
        position.alias("place"),
        split(_normalize_whitespace(col("content")), unit.separator).alias("tokens"),
    )


def _find_near_duplicate_lines(
    lines: DataFrame, max_edits: int, store: Materialiser
) -> DataFrame:
    """Pair each line with the earliest line sharing each of its variants, then verify their edit distance."""
    variants = _deletion_variants(lines, max_edits)
    shared_variants = store(
        variants.groupBy("variant")
        .agg(F.min("place").alias("earlier"), count("*").alias("count"))
        .where("count > 1")
    )
    pairs = store(
        _holders(variants, shared_variants, "variant")
        .where("earlier < place")
        .select("place", "earlier")
        .distinct()
    )
    earlier_lines = lines.selectExpr("place as earlier", "tokens as other")
    counts = pairs.groupBy("earlier").count()
    pairs_with_tokens = salted_lookup_join(
        pairs.join(lines, "place"),
        earlier_lines,
        "earlier",
        "inner",
        salt="place",
        counts=counts,
    )
    verified = _with_edit_distance(pairs_with_tokens, max_edits).where(
        "edits is not null"
    )
    return (
        verified.groupBy("place")
        .agg(F.min(struct("earlier", "edits")).alias("first"))
        .select("place", "first.*")
    )


def _deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return (place, variant) for every deletion variant of every line, each hashed in constant time.

    ``running[d][i]`` is the prefix hash of the first i tokens, each hashed with its position after d deletions.
    XORing two prefix hashes gives the hash of the span between them.
    """
    hashes = array(*(_prefix_hashes(n_deleted) for n_deleted in range(max_edits + 1)))
    states = lines.select(
        "place", F.size("tokens").alias("size"), hashes.alias("running")
    ).withColumns({"variant": lit(0).cast("long"), "resume": lit(0), "deleted": lit(0)})
    for _ in range(max_edits):
        # An odd choice deletes a token. An even one marks the gap where a longer near-duplicate has an extra token.
        states = states.withColumn(
            "choice", expr("explode(sequence(2 * resume, 2 * size))")
        ).withColumns(
            {
                "variant": expr(
                    "xxhash64(variant, running[deleted][resume] ^ running[deleted][shiftright(choice, 1)])"
                ),
                "resume": expr("shiftright(choice + 1, 1)"),
                "deleted": expr("deleted + choice % 2"),
            }
        )
    return states.selectExpr(
        "place",
        "xxhash64(variant, running[deleted][resume] ^ running[deleted][size]) as variant",
    )


def _prefix_hashes(n_deleted: int) -> Column:
    token_hashes = transform(
        "tokens", lambda token, position: xxhash64(token, position - n_deleted)
    )
    return array_prepend(
        prefix_scan(token_hashes, lambda left, right: left.bitwiseXOR(right)),
        lit(0).cast("long"),
    )


def _with_edit_distance(pairs: DataFrame, max_edits: int) -> DataFrame:
    """Add the edit distance between ``tokens`` and ``other``, or null if it exceeds ``max_edits``.

    Uses Ukkonen's diagonal algorithm: ``reach_e[e + d]`` is the length of the longest prefix of ``tokens`` that
    e edits can turn into a prefix of ``other`` that is d tokens longer.
    """
    for edits in range(max_edits + 1):
        diagonals = []
        for shift in range(-edits, edits + 1):
            prev_col = f"reach_{edits - 1}"
            prev_index = edits - 1 + shift
            start_expr = f"greatest(get({prev_col}, {prev_index}) + 1, get({prev_col}, {prev_index - 1}), get({prev_col}, {prev_index + 1}) + 1)"
            extend_expr = (
                f"(i, token) -> if(get(tokens, i) = get(other, i + {shift}), i + 1, i)"
            )
            diagonals.append(
                expr(f"aggregate(tokens, {start_expr if edits else 0}, {extend_expr})")
            )
        pairs = pairs.withColumn(f"reach_{edits}", array(*diagonals))
    distances = (
        expr(
            f"if(get(reach_{edits}, {edits} + size(other) - size(tokens)) >= size(tokens), {edits}, null)"
        )
        for edits in range(max_edits + 1)
    )
    return pairs.withColumn("edits", coalesce(*distances))
