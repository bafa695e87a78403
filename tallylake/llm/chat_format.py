"""Format chats and validate role order with a finite-state machine, using only DataFrame functions.

Conversations are split into chunks of consecutive turn numbers, so a conversation of any length is distributed
across tasks. Each chunk is summarised as a mapping from every possible entry state to its exit state. Composing
these small mappings gives each chunk its actual entry state, from which it is evaluated and formatted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    array_prepend,
    array_repeat,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    expr,
    flatten,
    floor,
    length,
    lit,
    posexplode,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallylake.llm.chat_template import INSTRUCT, INVALID, ChatTemplate, segment
from tallylake.llm.expressions import prefix_scan
from tallylake.operators.joins import MAX_SALT_BUCKETS

_CHUNK_KEY = ["conversation", "stretch"]


def format_chats(
    turns: DataFrame, template: ChatTemplate = INSTRUCT, stretch_turns: int = 256
) -> DataFrame:
    """Format rows of (conv_id, turn, role, text) as text segments with loss flags.

    Returns one row per chunk of at most ``stretch_turns`` turns; most conversations fit in one chunk. The columns
    are conv_id, ``part`` (zero-based), ``n_parts``, ``n_turns``, ``segments`` (kind, text, loss), their
    concatenation ``formatted``, and the ``states`` after each turn. ``in_order`` is true if the whole conversation
    has no invalid transition, and ``valid`` if it also ends in an accepting state. Invalid conversations are
    still formatted.

    A null role or text is treated as empty. Turns are sorted by number (nulls last), then role, then text.
    Duplicate rows are kept as separate turns. Rows with a null conv_id form one conversation.
    """
    chunks = _chunk_turns(turns, stretch_turns)
    joined = chunks.join(_compute_entry_states(chunks, template), _CHUNK_KEY)
    with_entry_state = joined.withColumn("own", expr("by_piece[piece]")).select(
        "conversation", "turns", "own.*"
    )

    def append_next_state(states: Column, turn: Column) -> Column:
        return array_append(
            states, template.next_state(element_at(states, -1), turn["role"])
        )

    turn_segments = flatten(
        transform("turns", lambda turn: template.segments(turn["role"], turn["text"]))
    )
    begin = array_repeat(
        segment("begin", lit(template.begin), False), (col("part") == 0).cast("int")
    )
    return with_entry_state.select(
        "conversation.conv_id",
        "part",
        "n_parts",
        size("turns").cast("long").alias("n_turns"),
        concat(begin, turn_segments).alias("segments"),
        F.slice(
            aggregate("turns", array("entry"), append_next_state), 2, size("turns")
        ).alias("states"),
        (col("last") != INVALID).alias("in_order"),
        col("last").isin(*template.accepting).alias("valid"),
    ).withColumn("formatted", array_join("segments.text", ""))


def parse_formatted_chats(
    formatted: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Parse the output of ``format_chats`` and compute checksums to verify that formatting round-trips exactly.

    Returns one row per conversation: conv_id, ``n_turns``, ``turns_sha256`` (over each turn's role, newline, text,
    newline), ``loss_chars`` and ``loss_sha256`` (over the unescaped loss-flagged text), ``formatted_chars``,
    ``in_order`` and ``valid``. SHA-256 digests cannot be merged, so the parts of a long conversation are collected
    into one row before hashing.
    """

    def serialise_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    def compute_digest(turns_text: Column, loss_text: Column) -> Column:
        return struct(
            sha2(turns_text, 256).alias("turns_sha256"),
            length(loss_text).cast("long").alias("loss_chars"),
            sha2(loss_text, 256).alias("loss_sha256"),
        )

    loss_segments = F.filter("segments", lambda seg: seg["loss"])
    parts = formatted.withColumns(
        {
            "turns": template.parse(col("formatted")),
            "loss": array_join(
                transform(loss_segments, lambda seg: template.unescape(seg["text"])), ""
            ),
        }
    ).withColumn("spelled", array_join(transform("turns", serialise_turn), ""))
    is_single_part = col("n_parts") == 1
    conversations = parts.groupBy("conv_id", "in_order", "valid").agg(
        F.sum(size("turns")).alias("n_turns"),
        F.sum(length("formatted")).alias("formatted_chars"),
        F.max(when(is_single_part, compute_digest(col("spelled"), col("loss")))).alias(
            "digest"
        ),
        sort_array(
            collect_list(when(~is_single_part, struct("part", "spelled", "loss")))
        ).alias("parts"),
    )
    multipart_digest = compute_digest(
        array_join("parts.spelled", ""), array_join("parts.loss", "")
    )
    with_digest = conversations.withColumn(
        "digest", coalesce("digest", multipart_digest)
    )
    return with_digest.select(
        "conv_id", "n_turns", "digest.*", "formatted_chars", "in_order", "valid"
    )


def _chunk_turns(turns: DataFrame, stretch_turns: int) -> DataFrame:
    """Group turns into rows of (conversation, stretch, piece, sorted turns). Struct keys make joins null-safe.

    A chunk is oversized only if turn numbers are duplicated or null. The largest chunks are salted with a prefix
    of the sort key, and any that are still too long are split into pieces.
    """
    turn_number = col("turn").cast("long")
    role, text = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    keyed = turns.select(
        struct("conv_id").alias("conversation"),
        struct(turn_number.isNull(), expr(f"bigint(turn) div {stretch_turns}")).alias(
            "stretch"
        ),
        struct(turn_number.alias("number"), role, text).alias("turn"),
    )
    oversized = keyed.groupBy(*_CHUNK_KEY).count().where(col("count") > stretch_turns)
    hot_keys = broadcast(
        oversized.orderBy(desc("count"), *_CHUNK_KEY).limit(MAX_SALT_BUCKETS)
    )
    sort_prefix = expr(
        "if(count is null, null, struct(turn.number, turn.role, left(turn.text, 4)))"
    )
    salted = keyed.join(hot_keys, _CHUNK_KEY, "left").withColumn(
        "stretch", struct("stretch", sort_prefix)
    )
    row_index = row_number().over(Window.partitionBy(*_CHUNK_KEY).orderBy("turn")) - 1
    pieces = salted.withColumn("piece", floor(row_index / stretch_turns)).groupBy(
        *_CHUNK_KEY, "piece"
    )
    return pieces.agg(sort_array(collect_list("turn")).alias("turns"))


def _compute_entry_states(chunks: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return ``by_piece`` per chunk: each piece's part number and entry state, and the conversation's final state."""
    states = lit(template.states)
    exit_states = transform(
        states, lambda state: aggregate("turns.role", state, template.next_state)
    )
    summary = struct("stretch", "piece", exit_states.alias("exits"))
    chains = chunks.groupBy("conversation").agg(
        sort_array(collect_list(summary)).alias("chain")
    )

    def advance(exits: Column, state: Column) -> Column:
        return element_at(exits, array_position(states, state).cast("int"))

    composed = prefix_scan(
        col("chain.exits"),
        lambda left, right: transform(left, lambda state: advance(right, state)),
    )
    scanned = chains.withColumn(
        "reached",
        transform(composed, lambda exits: advance(exits, lit(template.start))),
    )
    part_entries = arrays_zip(
        "chain", array_prepend("reached", template.start).alias("entry")
    )
    conversation_cols = [
        size("chain").alias("n_parts"),
        element_at("reached", -1).alias("last"),
    ]
    return (
        scanned.select(
            "conversation",
            *conversation_cols,
            posexplode(part_entries).alias("part", "link"),
        )
        .where("part < n_parts")
        .groupBy("conversation", col("link.chain.stretch").alias("stretch"))
        .agg(
            sort_array(
                collect_list(struct("part", "n_parts", "link.entry", "last"))
            ).alias("by_piece")
        )
    )
