"""Build each document's set of word shingles, ordered by corpus-wide document frequency."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tallylake.llm import arrays, documents
from tallylake.llm.corpus_counts import apply_with_counts

# Size of each set's parity bitmap, in 64-bit words.
PARITY_WORDS = 16

_SHINGLE_SET_SCHEMA = """doc_id long, version int, size long, digest binary, shared array<long>, prefixes array<array<long>>,
    parities array<long>"""


@dataclass(frozen=True)
class SimilarityConfig:
    """Two sets of ``shingle_words``-word shingles are similar if their Jaccard index is at least ``percent``.

    ``orders`` is the number of global token orderings under which candidates must share a prefix token. It
    affects performance only, not the result.
    """

    shingle_words: int = 5
    percent: int = 80
    orders: int = 3

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100 or self.orders < 1:
            raise ValueError(
                "A similarity needs at least one word and one order, and a percentage from 1 to 100."
            )

    def prefix_length(self, size: int) -> int:
        """Return the prefix length within which two similar sets must share a token, under any global ordering."""
        return size * (100 - self.percent) // 100 + 1


def build_shingle_sets(
    docs: DataFrame, similarity: SimilarityConfig, block_bytes: int = arrays.CHUNK_BYTES
) -> DataFrame:
    """Return one row per document with its key and the ``size`` of its set of 64-bit shingle hashes.

    The other columns are null if too many shingles are unique to the document for it to be similar to any other.
    Otherwise they hold a ``digest`` of the set, its ``shared`` shingles (rarest first), the shared part of its
    ``prefixes`` under each additional ordering, and ``parities``, a bitmap in which each shared shingle flips one bit.
    """
    texts, num_shards = documents.prepare_for_sharding(
        documents.select_keyed_texts(docs), block_bytes
    )
    extract_fn = partial(_hash_shingles, similarity.shingle_words)
    build_fn = partial(_build_prefix_table, similarity)
    return apply_with_counts(
        texts, num_shards, extract_fn, build_fn, _SHINGLE_SET_SCHEMA
    )


def _hash_shingles(
    shingle_words: int, texts: pa.ChunkedArray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each text's sorted, distinct shingle hashes, both concatenated and split by text.

    A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = arrays.TokenizedTexts(pc.ascii_lower(texts))
    is_shingle_start = (words.room >= shingle_words) | (words.positions == 0)
    hashes = words.gram_hashes(shingle_words)[0][is_shingle_start]
    text_indices = words.owners[is_shingle_start]
    for text_hashes in np.split(
        hashes, np.searchsorted(text_indices, np.arange(1, len(texts)))
    ):
        text_hashes.sort()
    run_starts, _ = arrays.find_runs(hashes, text_indices)
    tokens = hashes[run_starts]
    return tokens, np.split(
        tokens, np.searchsorted(text_indices[run_starts], np.arange(1, len(texts)))
    )


def _build_prefix_table(
    similarity: SimilarityConfig,
    block: pa.Table,
    sets: list[np.ndarray],
    counts: np.ndarray,
) -> pa.Table:
    sizes = np.array([len(tokens) for tokens in sets])
    frequencies = np.split(counts, np.cumsum(sizes)[:-1])
    digests, shared, prefixes, parities = zip(
        *(_build_set_prefixes(*pair, similarity) for pair in zip(sets, frequencies))
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "version": block["version"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "shared": pa.array(shared, pa.list_(pa.int64())),
            "prefixes": pa.array(prefixes, pa.list_(pa.list_(pa.int64()))),
            "parities": pa.array(parities, pa.list_(pa.int64())),
        }
    )


def _build_set_prefixes(
    tokens: np.ndarray, frequencies: np.ndarray, similarity: SimilarityConfig
) -> tuple:
    """Return the digest, shared shingles, prefixes and parity bitmap of one set.

    Shingles unique to the document come first in every ordering, so they only need to be counted. The first
    ordering sorts the rest by frequency. The others sort by independent hashes, so they prune different pairs.
    """
    is_shared = frequencies > 1
    shared = tokens[is_shared]
    shared_prefix_len = similarity.prefix_length(len(tokens)) - (
        len(tokens) - len(shared)
    )
    if shared_prefix_len <= 0 or not len(shared):
        return None, None, None, None
    signed = shared.view(np.int64)
    prefixes = [
        signed[np.argsort(arrays.permute_hashes(shared, seed))[:shared_prefix_len]]
        for seed in range(1, similarity.orders)
    ]
    by_frequency = signed[np.argsort(frequencies[is_shared], kind="stable")]
    bit_counts = np.bincount(signed % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS)
    return (
        xxhash.xxh3_128_digest(tokens),
        by_frequency,
        prefixes,
        np.packbits(bit_counts & 1).view(np.int64),
    )
