"""Look up corpus-wide counts for the hashes in each block of documents.

Documents are partitioned into blocks and hashes into buckets. A block sends each bucket a request with its
distinct hashes, and the bucket responds with the counts summed over all blocks. A hot hash found in a third of
the corpus therefore costs its bucket only one entry per block, and no hash is shuffled with a document id.

With very many buckets, a request would contain barely more than one hash. Requests are then routed through relay
nodes that merge and forward them, which amortises the per-row shuffle overhead at any scale.

A hash is identified by its bucket and 32 additional bits. Colliding hashes are counted together, so counts are
consistent across blocks and never underestimated, and a count of one is exact.
"""

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tallylake.llm import arrays, documents

T = TypeVar("T")

# Maximum request targets per block or relay. With 8 MB blocks, one relay hop is needed from 128 GB, two from 2 PB.
MAX_FAN_OUT = 16_384

_REQUEST_SCHEMA = "node long, asker long, addresses binary, counts binary"
_RESPONSE_SCHEMA = "node long, asker long, counts binary"
_HALF_HASH_BITS = np.uint64(32)


class _NodeCounts(NamedTuple):
    """A node's addresses, their local counts, and a callback that builds its output from the corpus-wide counts."""

    addresses: np.ndarray
    weights: np.ndarray | None
    reply: Callable[[np.ndarray], pa.Table]


def apply_with_counts(
    texts: DataFrame,
    num_shards: int,
    extract: Callable[[pa.ChunkedArray], tuple[np.ndarray, T]],
    finalise: Callable[[pa.Table, T, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Partition keyed texts into about ``num_shards`` blocks, deduplicate each block and apply ``finalise`` to it.

    ``extract`` maps a block's texts to their 64-bit hashes and an intermediate result.
    ``finalise`` receives the block, that intermediate result, and the corpus-wide count of each hash.
    """
    hops = max(math.ceil(math.log(num_shards, MAX_FAN_OUT)), 1)
    fan_out = math.ceil(num_shards ** (1 / hops))
    num_nodes = fan_out**hops

    def counts_from_block(block: pa.Table) -> _NodeCounts:
        block = _deduplicate_documents(block)
        hashes, extracted = extract(block["text"])
        addresses = (hashes >> _HALF_HASH_BITS) % np.uint64(
            num_nodes
        ) << _HALF_HASH_BITS | hashes.astype(np.uint32)
        return _NodeCounts(addresses, None, partial(finalise, block, extracted))

    blocks = texts.withColumn("node", pmod(xxhash64(*documents.KEY), lit(num_nodes)))
    return _exchange_counts(blocks, counts_from_block, schema, fan_out, num_nodes, hops)


def _exchange_counts(
    rows: DataFrame,
    get_counts: Callable[[pa.Table], _NodeCounts],
    schema: str,
    fan_out: int,
    num_nodes: int,
    hops: int,
) -> DataFrame:
    """Fetch counts from the buckets, which are ``hops`` shuffles away, and build each node's output.

    Each hop removes the leading digit of an address and shifts it into the node id, as in a de Bruijn network.
    After the last hop, the node id is the bucket id.
    """
    by_node = rows.groupBy("node")
    if not hops:
        return by_node.applyInArrow(
            lambda group: _build_bucket_response(get_counts(group)), schema
        )
    place_value = np.uint64(fan_out ** (hops - 1) << 32)
    width = np.uint64 if hops > 1 else np.uint32

    def build_requests(group: pa.Table) -> pa.Table:
        sender, (addresses, counts) = group["node"][0].as_py(), _sum_by_address(
            get_counts(group)
        )
        digits, suffixes = np.divmod(addresses, place_value)
        run_starts, sizes = arrays.find_runs(digits)
        targets = (sender * fan_out + digits[run_starts].astype(np.int64)) % num_nodes
        columns = [
            targets,
            np.full(len(targets), sender),
            _pack_values(suffixes, width, sizes),
            _pack_values(counts, np.uint32, sizes),
        ]
        return pa.table(columns, ["node", "asker", "addresses", "counts"])

    def handle_responses(group: pa.Table, responses: pa.Table) -> pa.Table:
        node_counts = get_counts(group)
        counts, _ = _unpack_values(responses.sort_by("node")["counts"], np.uint32)
        return node_counts.reply(
            counts[np.unique(node_counts.addresses, return_inverse=True)[1]]
        )

    requests = by_node.applyInArrow(build_requests, _REQUEST_SCHEMA)
    responses = _exchange_counts(
        requests,
        partial(_node_counts_from_requests, width),
        _RESPONSE_SCHEMA,
        fan_out,
        num_nodes,
        hops - 1,
    )
    return by_node.cogroup(responses.groupBy("asker")).applyInArrow(
        handle_responses, schema
    )


def _deduplicate_documents(block: pa.Table) -> pa.Table:
    indexed = block.select(documents.KEY).append_column(
        "row", pa.array(np.arange(len(block)))
    )
    return block.take(
        indexed.group_by(documents.KEY, use_threads=False).aggregate([("row", "min")])[
            "row_min"
        ]
    )


def _node_counts_from_requests(width: type, questions: pa.Table) -> _NodeCounts:
    addresses, sizes = _unpack_values(questions["addresses"], width)

    def build_responses(counts: np.ndarray) -> pa.Table:
        return questions.select(["node", "asker"]).append_column(
            "counts", _pack_values(counts, np.uint32, sizes)
        )

    return _NodeCounts(
        addresses, _unpack_values(questions["counts"], np.uint32)[0], build_responses
    )


def _sum_by_address(node_counts: _NodeCounts) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct addresses and their total counts."""
    if node_counts.weights is None:
        return np.unique(node_counts.addresses, return_counts=True)
    addresses, inverse = np.unique(node_counts.addresses, return_inverse=True)
    return addresses, np.bincount(inverse, node_counts.weights)


def _build_bucket_response(node_counts: _NodeCounts) -> pa.Table:
    _, inverse = np.unique(node_counts.addresses, return_inverse=True)
    return node_counts.reply(np.bincount(inverse, node_counts.weights)[inverse])


def _pack_values(values: np.ndarray, width: type, sizes: np.ndarray) -> pa.Array:
    """Pack integers into a binary array with ``sizes[i]`` values in element i, clipped to the maximum of ``width``."""
    clipped = np.minimum(values, np.iinfo(width).max).astype(width)
    offsets = np.r_[0, np.cumsum(sizes) * clipped.itemsize].astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(clipped)]
    )


def _unpack_values(
    column: pa.ChunkedArray, width: type
) -> tuple[np.ndarray, np.ndarray]:
    buffers = arrays.to_utf8_bytes(arrays.combine_chunks(column))
    values = np.frombuffer(b"".join(buffers), width)
    return (
        values,
        np.fromiter(map(len, buffers), np.int64, len(buffers)) // values.itemsize,
    )
