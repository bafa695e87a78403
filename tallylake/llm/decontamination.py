"""Benchmark decontamination using a prefix-filtered set join.

Each window of a benchmark item is a set of shingles, sorted by ascending corpus frequency. A matching document
must contain the entire window, so the prefix needs only one shingle: the rarest. Document shingles are joined to
these prefixes. Candidates are pruned by length and position filters, which check that the window fits in the
document on both sides of the shingle, and are then verified word by word.

The only benchmark data broadcast is a bounded-size bit filter, which drops non-matching shingles before the
shuffle. A benchmark too large for the filter causes more false positives but no false negatives.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    inline,
    shiftright,
    sort_array,
    struct,
)

from tallylake.llm import arrays, documents
from tallylake.llm.arrays import TokenizedTexts
from tallylake.operators.joins import salted_lookup_join
from tallylake.scratch import materialise, working_tables

MAX_FILTER_BYTES = 64 << 20
_FILTER_BYTES_PER_TOKEN = 128

# Words consist of digits, lowercased letters and non-ASCII bytes. Every other byte is a delimiter.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte >= 128 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

_WINDOW_SHINGLES_SCHEMA = "item_id string, words string, length int, offset int, shingle_words int, token long"
_PROBE_TYPE = "struct<token long, position int, lead int, context string>"
_PROBES_SCHEMA = f"doc_id long, version int, n_words long, probes array<{_PROBE_TYPE}>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    shingle_words: int = 5,
    max_hit_percent: int = 5,
) -> DataFrame:
    """Find every occurrence of ``window`` consecutive words of a ``benchmark`` item (item_id, text).

    A shorter item is treated as a single window. Words are runs of ASCII letters, digits and non-ASCII characters,
    with A-Z lowercased. ``shingle_words`` affects performance only, not the result.

    Returns one row per document: doc_id, version, ``n_words``, ``n_hit`` (words covered by an occurrence), the
    ``hit_spans`` of the occurrences, their sorted ``item_ids`` as strings, and ``contaminated``, which is true if
    ``n_hit`` is nonzero and at least ``max_hit_percent`` percent of the words. In both inputs, null text has no
    words and duplicate rows count once. Items with a null id count towards ``n_hit`` but are not in ``item_ids``.
    """
    texts = documents.select_keyed_texts(docs)
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    with working_tables(docs.sparkSession) as store:
        shingles = store(
            items.mapInArrow(
                partial(_window_shingles, window, shingle_words),
                _WINDOW_SHINGLES_SCHEMA,
            )
        )
        sizes = sorted(
            row[0] for row in shingles.select("shingle_words").distinct().collect()
        ) or [shingle_words]
        count_shingles = partial(
            _count_corpus_shingles, sizes, _build_bit_filter(shingles)
        )
        partial_counts = texts.select("text").mapInArrow(
            count_shingles, "token long, count long"
        )
        counts = store(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
        prefixes = store(_select_rarest_shingles(shingles, counts))

        generate_probes = partial(
            _generate_probes, window, shingle_words, sizes, _build_bit_filter(prefixes)
        )
        doc_probes = store(texts.mapInArrow(generate_probes, _PROBES_SCHEMA))
        return materialise(
            _aggregate_by_document(
                doc_probes, _find_occurrences(doc_probes, prefixes), max_hit_percent
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated and return the rest unchanged."""
    return documents.exclude_by_key(
        docs, find_contamination(docs, benchmark, **options).where("contaminated")
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(
        pa.array(
            [
                text.translate(_WORD_TRANSLATION_TABLE)
                for text in arrays.to_utf8_bytes(texts)
            ],
            pa.binary(),
        ).view(pa.string())
    )


def _window_shingles(
    window: int, shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per item, window and shingle. A window shorter than ``shingle_words`` is a single shingle."""
    for chunk in arrays.iter_chunks(batches, arrays.CHUNK_BYTES // (4 * window)):
        words = _tokenize(chunk["text"])
        starts = np.flatnonzero((words.room >= window) | (words.positions == 0))
        lengths = np.minimum(words.room[starts], window)
        sizes = np.minimum(lengths, shingle_words)
        window_ids = np.repeat(np.arange(len(starts)), lengths - sizes + 1)
        shingle_starts = arrays.concat_ranges(starts, lengths - sizes + 1)
        hashes = np.stack(words.gram_hashes(*range(1, shingle_words + 1)))
        yield pa.record_batch(
            {
                "item_id": chunk["item_id"].take(words.owners[shingle_starts]),
                "words": words.joined(
                    arrays.concat_ranges(starts, lengths), lengths
                ).take(window_ids),
                "length": lengths[window_ids],
                "offset": (shingle_starts - starts[window_ids]).astype(np.int32),
                "shingle_words": sizes[window_ids],
                "token": hashes[sizes[window_ids] - 1, shingle_starts].view(np.int64),
            }
        )


def _build_bit_filter(tokens: DataFrame) -> Broadcast:
    """Broadcast a bitmap with one bit set per token. Its byte size is a power of two, capped at MAX_FILTER_BYTES."""
    num_bytes = min(
        1 << (tokens.count() * _FILTER_BYTES_PER_TOKEN + 8).bit_length(),
        MAX_FILTER_BYTES,
    )
    bit_index = col("token").bitwiseAND(8 * num_bytes - 1)
    by_cell = tokens.groupBy(shiftright(bit_index, 6).alias("cell"))
    bitmasks = by_cell.agg(
        expr("bit_or(shiftleft(1L, int(token & 63))) as bits")
    ).toArrow()
    bits = np.zeros(num_bytes // 8, "<i8")
    bits[bitmasks["cell"].to_numpy()] = bitmasks["bits"].to_numpy()
    return tokens.sparkSession.sparkContext.broadcast(bits.view(np.uint8))


def _filter_shingles(
    words: TokenizedTexts, sizes: list[int], bits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start index, token and size of each shingle that passes the bit filter, ordered by start index."""
    hashes = np.stack(words.gram_hashes(*sizes), axis=1).view(np.int64)
    starts, size_indices = np.nonzero(
        bits[(hashes >> 3) & (len(bits) - 1)] >> (hashes & 7).astype(np.uint8) & 1
    )
    lengths = np.array(sizes, np.int32)[size_indices]
    in_bounds = words.room[starts] >= lengths
    return (
        starts[in_bounds],
        hashes[starts[in_bounds], size_indices[in_bounds]],
        lengths[in_bounds],
    )


def _count_corpus_shingles(
    sizes: list[int], bits: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(batches):
        tokens, counts = np.unique(
            _filter_shingles(_tokenize(chunk["text"]), sizes, bits.value)[1],
            return_counts=True,
        )
        yield pa.record_batch({"token": tokens, "count": counts})


def _select_rarest_shingles(shingles: DataFrame, counts: DataFrame) -> DataFrame:
    """Select each window's rarest shingle as its prefix.

    Windows whose rarest shingle is absent from the corpus cannot match and are dropped.
    """
    with_counts = salted_lookup_join(
        shingles, counts, "token", salt="item_id, words"
    ).fillna({"count": 0})
    rarest = F.min(struct("count", "token", "offset")).alias("rarest")
    windows = with_counts.groupBy("item_id", "words", "length").agg(rarest)
    return windows.where("rarest.count > 0").select(
        "item_id", "words", "length", "rarest.*"
    )


def _generate_probes(
    window: int,
    shingle_words: int,
    sizes: list[int],
    bits: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit each document's candidate prefix shingles, with the context words that a matching window could span.

    ``lead`` is the number of context words before the shingle. A shingle shorter than ``shingle_words`` is an
    entire window and needs no surrounding context.
    """
    for chunk in arrays.iter_chunks(batches):
        words = _tokenize(chunk["text"])
        starts, tokens, shingle_sizes = _filter_shingles(words, sizes, bits.value)
        margins = (shingle_sizes == shingle_words) * (window - shingle_sizes)
        positions = words.positions[starts]
        words_before = np.minimum(positions, margins)
        lengths = words_before + np.minimum(words.room[starts], shingle_sizes + margins)
        contexts = words.joined(
            arrays.concat_ranges(starts - words_before, lengths), lengths
        )
        probes = pa.record_batch(
            {
                "token": tokens,
                "position": positions,
                "lead": words_before,
                "context": contexts,
            }
        )
        probes_per_doc = np.bincount(words.owners[starts], minlength=len(chunk))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "version": chunk["version"],
                "n_words": words.counts,
                "probes": arrays.to_list_array(
                    probes.to_struct_array(), probes_per_doc
                ),
            }
        )


def _find_occurrences(doc_probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    probes = doc_probes.select(*documents.KEY, "n_words", inline("probes"))
    counts = prefixes.select("token", "count").distinct()
    return (
        salted_lookup_join(
            probes, prefixes, "token", "inner", salt="doc_id, position", counts=counts
        )
        .where("length <= n_words")
        .where("offset <= position and position - offset + length <= n_words")
        .where(
            "array_join(slice(split(context, ' '), greatest(lead - offset, 0) + 1, length), ' ') = words"
        )
        .select(
            *documents.KEY,
            "n_words",
            "item_id",
            expr(
                "named_struct('start', position - offset, 'end', position - offset + length) as span"
            ),
        )
    )


def _aggregate_by_document(
    doc_probes: DataFrame, occurrences: DataFrame, max_hit_percent: int
) -> DataFrame:
    hit_count_sql = """aggregate(
        hit_spans,
        named_struct('words', 0L, 'end', 0),
        (seen, span) -> named_struct(
            'words', seen.words + greatest(span.end - greatest(span.start, seen.end), 0),
            'end', greatest(span.end, seen.end)
        )
    ).words"""
    return (
        occurrences.unionByName(doc_probes.drop("probes"), allowMissingColumns=True)
        .groupBy(*documents.KEY, "n_words")
        .agg(
            sort_array(collect_set("span")).alias("hit_spans"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        .withColumn("n_hit", expr(hit_count_sql))
        .withColumn(
            "contaminated",
            expr(f"n_hit > 0 and 100 * n_hit >= {max_hit_percent} * n_words"),
        )
    )
