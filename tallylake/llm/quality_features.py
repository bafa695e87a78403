"""Language-agnostic document features that distinguish prose from lists, all-caps text, symbol noise and repetition."""

from string import ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallylake.llm import arrays

# Character classes whose ratios are used as features. All other bytes, mainly lowercase letters, are class 0.
_CHARACTER_CLASSES = (
    ascii_uppercase,
    digits,
    " \t\r",
    "\n",
    ".",
    ",;:",
    "!?",
    "|",
    "#$%&*^~",
    "@/\\_=+<>{}[]",
)
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
# Word length bin edges, in bytes. Each edge starts a new bin.
_WORD_LENGTH_BINS = (2, 4, 6, 9, 13, 20)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text. Square roots of the ratios are included, as the first few percent matter most."""
    words = arrays.TokenizedTexts(texts)
    word_counts = np.maximum(words.counts, 1)[:, None]
    length_to_bin = np.searchsorted(
        _WORD_LENGTH_BINS, np.arange(_WORD_LENGTH_BINS[-1] + 1), "right"
    )
    length_bins = length_to_bin.take(
        pc.binary_length(words.strings).to_numpy(), mode="clip"
    )
    ratios = np.hstack(
        [
            _char_class_ratios(texts),
            _compute_histograms(
                words.owners, length_bins, len(texts), len(_WORD_LENGTH_BINS) + 1
            )
            / word_counts,
            _count_repetitions(words) / word_counts,
        ]
    )
    return np.hstack(
        [ratios, np.sqrt(ratios), np.log(word_counts), 1 / np.sqrt(word_counts)]
    )


def _compute_histograms(
    text_indices: np.ndarray, bin_indices: np.ndarray, n_texts: int, n_bins: int
) -> np.ndarray:
    return np.bincount(
        text_indices.astype(np.int64) * n_bins + bin_indices, minlength=n_texts * n_bins
    ).reshape(n_texts, n_bins)


def _char_class_ratios(texts: pa.Array) -> np.ndarray:
    counts = np.zeros((len(texts), len(_CHARACTER_CLASSES) + 1))
    for row, text in enumerate(arrays.to_utf8_bytes(texts)):
        counts[row] = np.bincount(
            np.frombuffer(text.translate(_BYTE_TO_CHAR_CLASS), np.uint8),
            minlength=counts.shape[1],
        )
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _count_repetitions(words: arrays.TokenizedTexts) -> np.ndarray:
    """Count consecutive duplicate words and duplicate 1-, 3- and 8-grams within each text."""
    n_texts = len(words.counts)
    run_starts, _ = arrays.find_runs(words.ids, words.owners)
    deduplicated_counts = [np.bincount(words.owners[run_starts], minlength=n_texts)]
    for hashes in words.gram_hashes(1, 3, 8):
        for text_hashes in np.split(hashes, np.cumsum(words.counts)[:-1]):
            text_hashes.sort()
        deduplicated_counts.append(
            np.bincount(
                words.owners[arrays.find_runs(hashes, words.owners)[0]],
                minlength=n_texts,
            )
        )
    return words.counts[:, None] - np.stack(deduplicated_counts, axis=1)
