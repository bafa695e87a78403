"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language has a reference text, stored as a suffix automaton. A document is split greedily into the longest
phrases that occur in that reference. Encoding a phrase costs log2(reference length) bits, so the phrase count times
that cost, per byte, estimates the cross entropy. The language with the lowest estimate is predicted.

The automata are built from a bounded sample and broadcast. Prediction is a single scan with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from tallylake.llm import arrays, documents

UNDETERMINED = "und"

MAX_LANGUAGES = 256
MAX_MODEL_BYTES = 1 << 30

# Parsing is vectorized over lanes (chunks) of this many bytes. This affects performance, never results.
LANE_BYTES = 512

_SPACE = ord(" ")
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte >= 128 or chr(byte).isalpha() else _SPACE for byte in range(256)
)
# UTF-8 never uses this byte. It terminates a text, pads its last lane, and separates the excerpts of a reference.
_PADDING_BYTE = 0xFF
_RAW_BITS_PER_BYTE = 8


@dataclass(frozen=True)
class LanguageModel:
    """Per-language automata, each a tuple of (byte-to-symbol mapping, transition table, bits per phrase)."""

    automata: dict[str, tuple[np.ndarray, np.ndarray, float]]


def fit_languages(
    labelled: DataFrame, excerpts: int = 256, excerpt_chars: int = 128
) -> LanguageModel:
    """Fit a model on (text, lang) rows, skipping rows with no language or no letters.

    Each language's reference is a sample of ``excerpt_chars`` characters from each of at most ``excerpts`` texts.
    Texts and excerpts are chosen by a hash of the text, so the model does not depend on row order.
    """
    text = make_valid_utf8(col("text").cast("string"))
    valid_docs = labelled.where((col("lang") != UNDETERMINED) & text.rlike(r"\p{L}"))
    offset = pmod(F.hash(text), greatest(length(text) - excerpt_chars + 1, lit(1)))
    candidates = valid_docs.select(
        col("lang").cast("string").alias("lang"),
        xxhash64(text).alias("draw"),
        substring(text, offset + 1, excerpt_chars).alias("excerpt"),
    )
    # Sample the minimum hash in each bucket. This spreads a large language across tasks and deduplicates texts.
    buckets = candidates.groupBy("lang", pmod("draw", lit(excerpts)))
    sampled = buckets.agg(F.min(struct("draw", "excerpt"))["excerpt"].alias("excerpt"))
    by_language = sampled.groupBy("lang").agg(
        sort_array(collect_set("excerpt")).alias("excerpts")
    )
    rows = by_language.limit(MAX_LANGUAGES + 1).collect()
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    automata = {}
    for row in sorted(rows):
        automata[row.lang] = build_phrase_automaton(
            bytes([_PADDING_BYTE]).join(normalize_texts(pa.array(row.excerpts)))
        )
        if sum(table.nbytes for _, table, _ in automata.values()) > MAX_MODEL_BYTES:
            raise ValueError(
                "The automata are too large to broadcast. Take fewer or shorter excerpts."
            )
    return LanguageModel(automata)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its cross entropy ``bits_per_byte`` and a ``score``, using only the full ``text``.

    The score is the predicted language's normalized likelihood, from 0 to 1. The normalization includes a raw-bytes
    baseline, so text in an unknown script scores near 0. Ties are broken by language name. A text that is null or
    has no letters gets ``und`` with score 0, as does every text if the model is empty. No rows are dropped.
    """
    broadcast_automata = docs.sparkSession.sparkContext.broadcast(model.automata)
    predict_udf = documents.make_text_udf(
        lambda texts: _predict_languages(texts, broadcast_automata.value),
        "lang_pred string, score double, bits_per_byte double",
    )
    text = make_valid_utf8(col("text").cast("string"))
    return documents.with_struct_fields(
        docs, predict_udf(when(text.rlike(r"\p{L}"), text))
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, that match one of the model's languages with a score above ``min_score``."""
    scored = identify_languages(docs.select(struct("*").alias("row"), "text"), model)
    return scored.where(col("score") > min_score).select("row.*")


def normalize_texts(texts: pa.Array) -> list[bytes]:
    """Normalize to lowercase, space-delimited words. Digits and ASCII punctuation carry little signal and are dropped."""
    lowercased = arrays.to_utf8_bytes(pc.utf8_lower(texts))
    return [
        (
            b" %b " % b" ".join(text.translate(_LETTER_TRANSLATION_TABLE).split())
            if text
            else b""
        )
        for text in lowercased
    ]


def build_phrase_automaton(reference: bytes) -> tuple[np.ndarray, np.ndarray, float]:
    """Build the reference's suffix automaton as a dense transition table in which a mismatch starts a new phrase.

    Symbol 0 represents any byte missing from the reference, and the last symbol is padding. A state s below
    ``num_symbols - 1`` means a phrase has just started with symbol s, which is how phrases are counted.
    """
    alphabet = sorted(set(reference) - {_PADDING_BYTE})
    num_symbols = len(alphabet) + 2
    byte_to_symbol = np.zeros(256, np.uint8)
    byte_to_symbol[[*alphabet, _PADDING_BYTE]] = np.arange(1, num_symbols)
    states = _build_suffix_automaton(
        byte_to_symbol[np.frombuffer(reference, np.uint8)].tolist()
    )

    table = np.tile(
        np.arange(num_symbols, dtype=np.min_scalar_type(num_symbols + len(states))),
        (num_symbols + len(states), 1),
    )
    for state, transitions in enumerate(states):
        for symbol, target in transitions.items():
            table[num_symbols + state, symbol] = num_symbols + target
    table[:, -1] = num_symbols - 1
    for symbol, target in states[0].items():
        table[symbol] = table[num_symbols + target]
    # Like an unknown byte, padding cannot be extended into a longer phrase.
    table[num_symbols - 1] = table[0]
    return byte_to_symbol, table, float(np.log2(len(reference)))


def _build_suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Return the per-state transitions of the smallest automaton that accepts all substrings (Blumer et al., 1985)."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for symbol in symbols:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions


def count_phrases(
    texts: list[bytes], automata: list[tuple[np.ndarray, np.ndarray, float]]
) -> np.ndarray:
    """Count the longest-match phrases in each text (rows) under each automaton (columns)."""
    lane_counts = [len(text) // LANE_BYTES + 1 for text in texts]
    padded = b"".join(
        text.ljust(count * LANE_BYTES, bytes([_PADDING_BYTE]))
        for text, count in zip(texts, lane_counts)
    )
    bytes_by_step = np.ascontiguousarray(
        np.frombuffer(padded, np.uint8).reshape(-1, LANE_BYTES).T
    )
    lane_to_text = np.repeat(np.arange(len(texts)), lane_counts)
    counts = np.zeros((len(texts), len(automata)))
    for column, (byte_to_symbol, table, _) in enumerate(automata):
        num_symbols = np.intp(table.shape[1])
        transitions = table.ravel()
        states_by_step = np.zeros((LANE_BYTES + 1, len(lane_to_text)), table.dtype)
        for step, symbols in enumerate(byte_to_symbol[bytes_by_step]):
            transitions.take(
                states_by_step[step] * num_symbols + symbols,
                out=states_by_step[step + 1],
                mode="clip",
            )
        states = np.ascontiguousarray(states_by_step[1:].T)
        _reconcile_lane_states(states.ravel(), padded.translate(byte_to_symbol), table)
        counts[:, column] = np.bincount(
            lane_to_text, (states < table.shape[1] - 1).sum(axis=1), len(texts)
        )
    return counts


def _reconcile_lane_states(
    states: np.ndarray, symbols: bytes, table: np.ndarray
) -> None:
    """Update the ``states`` of independently parsed lanes in place to match a single sequential parse.

    Each lane is reparsed from the previous lane's final state until the two parses converge. This usually takes
    a few phrases, and happens at the latest at the padding after the text.
    """
    state_buffer = states.data
    transitions = table.ravel().data
    num_symbols = table.shape[1]
    for lane_start in range(LANE_BYTES, len(symbols), LANE_BYTES):
        position = lane_start
        state = state_buffer[lane_start - 1]
        while (
            state := transitions[state * num_symbols + symbols[position]]
        ) != state_buffer[position]:
            state_buffer[position] = state
            position += 1


def _predict_languages(texts: pa.Array, automata: dict) -> dict:
    normalized = normalize_texts(texts)
    sizes = np.array([len(text) for text in normalized])
    can_predict = (sizes > 0) & bool(automata)
    bits = count_phrases(normalized, list(automata.values())) * [
        cost for _, _, cost in automata.values()
    ]
    bits = np.c_[bits, np.where(can_predict, np.inf, -1)]
    min_bits = bits.min(axis=1)
    bits_with_baseline = np.c_[bits, sizes * _RAW_BITS_PER_BYTE]
    scores = np.exp2(
        -np.logaddexp2.reduce(min_bits[:, None] - bits_with_baseline, axis=1)
    )
    return {
        "lang_pred": pa.array([*automata, UNDETERMINED]).take(bits.argmin(axis=1)),
        "score": np.where(can_predict, scores, 0.0),
        "bits_per_byte": pa.array(min_bits / np.maximum(sizes, 1), mask=~can_predict),
    }
