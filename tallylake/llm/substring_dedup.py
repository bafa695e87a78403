"""Exact substring deduplication using super-k-mer partitioning, as in k-mer counting.

The minimiser of a window of words is the smallest hash among its short n-grams. Identical windows have the same
minimiser, so they land in the same bucket. Adjacent windows usually share a minimiser, and each such run, a
super-k-mer, is shuffled as one string: about 3.4 words per window instead of 13. Within a bucket, windows are
sorted by their words. Hashes only determine partitioning, never whether two windows are equal.

Minimisers are first counted across the corpus. A super-k-mer with a unique minimiser cannot match any other, so
it is not shuffled. To avoid skew, windows with a hot minimiser, such as a stock phrase in many different contexts,
are partitioned by their own hash instead. Duplicates within a block are resolved locally, so a passage shared by
a third of the corpus is shuffled only once per block.
"""

import re
from functools import partial
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, struct

from tallylake.llm import arrays, documents
from tallylake.llm.arrays import TokenizedTexts
from tallylake.llm.corpus_counts import apply_with_counts
from tallylake.scratch import materialise

# A minimiser shared by more super-k-mers than this is treated as a hot key.
MAX_SUPER_KMERS_PER_MINIMISER = 256

_SUPER_KMER_SCHEMA = (
    "bucket long, doc_id long, version int, start int, windows int, words string"
)
_SPAN_SCHEMA = "doc_id long, version int, start int, end int"
_WORD_AND_SPACE = re.compile(rb"\S+\s*")


class _Windows(NamedTuple):
    """Tokenized texts with each window's start index and minimiser, and the number of windows per super-k-mer."""

    words: TokenizedTexts
    starts: np.ndarray
    minimisers: np.ndarray
    run_sizes: np.ndarray


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    minimiser: int = 5,
    block_bytes: int = arrays.CHUNK_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller doc_id.

    Words are split on ASCII whitespace and compared without normalisation. Duplicates are detected in the original
    input, not in the text left after removal, and repeats within one document are kept. ``minimiser`` is the n-gram
    length used for bucketing, and ``block_bytes`` is the approximate minimum block size for a large corpus. Neither
    affects the result.

    Returns every row with the deduplicated ``text``, ``n_words``, ``n_removed`` and ``removed_spans``, the half-open
    ranges of removed word positions. Each word is removed along with its trailing whitespace. A null text stays null
    and has no words. Rows with the same id are not deduplicated against each other, and rows with a null id are
    excluded from matching.
    """
    if not 1 <= minimiser <= window:
        raise ValueError(
            "A minimiser has at least one word and is no longer than the window."
        )
    texts, num_shards = documents.prepare_for_sharding(
        documents.select_keyed_texts(docs).where("doc_id is not null"), block_bytes
    )
    extract_fn = partial(_compute_minimisers, window, minimiser)
    build_fn = partial(_build_super_kmers, window, num_shards)
    spans = (
        apply_with_counts(texts, num_shards, extract_fn, build_fn, _SUPER_KMER_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(lambda bucket: _find_repeated_spans(bucket, window), _SPAN_SCHEMA)
        .groupBy(*documents.KEY)
        .agg(collect_list(struct("start", "end")).alias("removed_spans"))
    )
    remove_spans_udf = documents.make_text_udf(
        _remove_spans,
        "text string, n_words long, n_removed long, removed_spans array<struct<start int, end int>>",
    )
    docs_with_spans = documents.join_by_key(docs, materialise(spans))
    return documents.with_struct_fields(
        docs_with_spans, remove_spans_udf(col("text").cast("string"), "removed_spans")
    )


def _compute_minimisers(
    window: int, minimiser: int, texts: pa.ChunkedArray
) -> tuple[np.ndarray, _Windows]:
    """Return the minimiser of each super-k-mer in the texts, along with the texts' windows."""
    words = TokenizedTexts(texts)
    starts = np.flatnonzero(words.room >= window)
    [ngram_hashes] = words.gram_hashes(minimiser)
    rolling_min = ngram_hashes.copy()
    for offset in range(1, min(window - minimiser + 1, len(rolling_min))):
        np.minimum(
            rolling_min[:-offset], ngram_hashes[offset:], out=rolling_min[:-offset]
        )
    minimisers = rolling_min[starts]
    run_starts, run_sizes = arrays.find_runs(minimisers, words.owners[starts])
    return arrays.permute_hashes(minimisers[run_starts]), _Windows(
        words, starts, minimisers, run_sizes
    )


def _build_super_kmers(
    window: int, buckets: int, block: pa.Table, windows: _Windows, counts: np.ndarray
) -> pa.Table:
    """Return a block's candidate super-k-mers with their buckets. Duplicates resolved locally omit their words."""
    words, frequencies = windows.words, np.repeat(counts, windows.run_sizes)
    starts, minimisers, frequencies = (
        values[frequencies > 1]
        for values in (windows.starts, windows.minimisers, frequencies)
    )
    hashes = words.gram_hashes(window)[0][starts]
    doc_ids = block["doc_id"].to_numpy()[words.owners[starts]]
    is_duplicate = _flag_duplicate_windows(words.ids, starts, hashes, doc_ids, window)

    keys = np.select(
        [is_duplicate, frequencies > MAX_SUPER_KMERS_PER_MINIMISER],
        [doc_ids.view(np.uint64), hashes],
        minimisers,
    )
    run_starts, run_sizes = arrays.find_runs(
        keys, is_duplicate, words.owners[starts], starts - np.arange(len(starts))
    )
    first_words = starts[run_starts]
    lengths = np.where(is_duplicate[run_starts], 0, run_sizes + window - 1)
    return pa.table(
        {
            "bucket": (
                arrays.permute_hashes(keys[run_starts]) % np.uint64(buckets)
            ).astype(np.int64),
            "doc_id": doc_ids[run_starts],
            "version": block["version"].take(words.owners[first_words]),
            "start": words.positions[first_words],
            "windows": run_sizes.astype(np.int32),
            "words": words.joined(arrays.concat_ranges(first_words, lengths), lengths),
        }
    )


def _flag_duplicate_windows(
    word_ids: np.ndarray,
    starts: np.ndarray,
    hashes: np.ndarray,
    doc_ids: np.ndarray,
    window: int,
) -> np.ndarray:
    """Return a mask of the windows that also occur in a document with a smaller doc_id.

    Sorting by hash filters out windows that occur only once. The rest are grouped by their actual words.
    """
    is_duplicate = np.zeros(len(starts), bool)
    order = np.argsort(hashes)
    _, run_sizes = arrays.find_runs(hashes[order])
    candidates = order[np.repeat(run_sizes > 1, run_sizes)]
    if len(candidates):
        window_words = sliding_window_view(word_ids, window)[starts[candidates]]
        _, groups = np.unique(
            window_words.view(f"V{word_ids.itemsize * window}").ravel(),
            return_inverse=True,
        )
        min_doc_ids = np.full(groups.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, groups, doc_ids[candidates])
        is_duplicate[candidates] = doc_ids[candidates] > min_doc_ids[groups]
    return is_duplicate


def _find_repeated_spans(bucket: pa.Table, window: int) -> pa.Table:
    """Return the word ranges covered by the duplicate windows in one bucket."""
    doc_ids, versions, positions, window_counts = (
        bucket[name].to_numpy() for name in (*documents.KEY, "start", "windows")
    )
    words = TokenizedTexts(bucket["words"])
    starts = np.flatnonzero(words.room >= window)
    is_local_duplicate = words.counts == 0
    source_rows = words.owners[starts]
    is_duplicate = _flag_duplicate_windows(
        words.ids,
        starts,
        words.gram_hashes(window)[0][starts],
        doc_ids[source_rows],
        window,
    )

    run_starts, run_sizes = arrays.find_runs(source_rows, is_duplicate)
    run_starts, run_sizes = (
        run_starts[is_duplicate[run_starts]],
        run_sizes[is_duplicate[run_starts]],
    )
    span_rows = np.r_[source_rows[run_starts], np.flatnonzero(is_local_duplicate)]
    span_starts = np.r_[
        positions[source_rows[run_starts]] + words.positions[starts[run_starts]],
        positions[is_local_duplicate],
    ]
    span_ends = (
        span_starts + np.r_[run_sizes, window_counts[is_local_duplicate]] + window - 1
    ).astype(np.int32)
    return pa.table(
        {
            "doc_id": doc_ids[span_rows],
            "version": versions[span_rows],
            "start": span_starts,
            "end": span_ends,
        }
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> dict:
    """Merge each text's overlapping spans and remove the words they cover."""
    text_bytes = arrays.to_utf8_bytes(texts)
    n_words = np.array([len(text.split()) for text in text_bytes], np.int64)
    # Pad each text by one position so that spans from adjacent texts cannot merge.
    offsets = np.cumsum(n_words + 1) - n_words - 1
    span_offsets = np.repeat(offsets, spans.value_lengths().fill_null(0).to_numpy())
    coverage_deltas = np.zeros(len(text_bytes) + n_words.sum(), np.int64)
    np.add.at(
        coverage_deltas, spans.flatten().field("start").to_numpy() + span_offsets, 1
    )
    np.add.at(
        coverage_deltas, spans.flatten().field("end").to_numpy() + span_offsets, -1
    )
    keep_mask = np.cumsum(coverage_deltas) == 0

    run_starts, run_sizes = arrays.find_runs(keep_mask)
    run_starts, run_sizes = (
        run_starts[~keep_mask[run_starts]],
        run_sizes[~keep_mask[run_starts]],
    )
    span_rows = np.searchsorted(offsets, run_starts, "right") - 1
    for row in np.unique(span_rows):
        word_mask = keep_mask[offsets[row] : offsets[row] + n_words[row]].tolist()
        text_bytes[row] = b"".join(
            compress(_WORD_AND_SPACE.findall(text_bytes[row]), word_mask)
        )
    span_starts = (run_starts - offsets[span_rows]).astype(np.int32)
    merged_spans = pa.StructArray.from_arrays(
        [span_starts, span_starts + run_sizes.astype(np.int32)], ["start", "end"]
    )
    return {
        "text": pa.array(
            text_bytes, pa.binary(), mask=texts.is_null().to_numpy(zero_copy_only=False)
        ).view(pa.string()),
        "n_words": n_words,
        "n_removed": np.bincount(span_rows, run_sizes, len(text_bytes)).astype(
            np.int64
        ),
        "removed_spans": arrays.to_list_array(
            merged_spans, np.bincount(span_rows, minlength=len(text_bytes))
        ),
    }
