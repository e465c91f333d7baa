"""Convert chat logs to training text: deduplicate cumulative snapshots, then apply a chat template.

A chat service that logs every request stores a conversation once per exchange, each time a little
longer. Training on all those snapshots would repeat the opening turns many times.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    length,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from orderloom.operators.running import RunningWindow

UNKNOWN_ROLE = "unknown"
# The two halves of a 128-bit hash. Together with the turn count, they identify a prefix.
HASH_COLUMNS = ["hash_a", "hash_b"]
PREFIX_KEYS = ["position", *HASH_COLUMNS]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``start + role + after_role + text + end + after_turn``. Defaults to ChatML."""

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def turn(self, role: Column, text: Column) -> Column:
        header = concat(lit(self.start), self.defused(role), lit(self.after_role))
        return concat(header, self.defused(text), lit(self.end + self.after_turn))

    def defused(self, text: Column) -> Column:
        """Escape turn markers by inserting a space, so the text cannot inject a fake turn."""
        for marker in (self.start, self.end):
            text = F.replace(text, lit(marker), lit(f"{marker[:1]} {marker[1:]}"))
        return text


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_chars: int = 1 << 24
) -> DataFrame:
    """Render every conversation that is not a prefix of another one.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Returns
    ``conv_id``, ``n_turns``, ``n_copies``, ``text``, ``trained_spans`` and ``part``. Spans are the
    zero-based, end-exclusive character ranges of the trained roles' messages, including their end
    markers. Nothing is truncated: a long conversation is split into rows with increasing ``part``,
    at the first turn boundary after every ``part_chars`` characters.

    Identical conversations are deduplicated to the smallest id and counted in ``n_copies``. Turns
    are ordered by number with nulls last, then by role and text. Duplicate rows count once. A null
    role becomes ``unknown`` and a null text becomes empty. Rows with a null ``conv_id`` are
    dropped. Empty input returns an empty DataFrame.
    """
    window = with_prefix_hashes(turns)
    with_offsets = window.with_sum(
        "offset", length(template.turn(col("role"), col("text")))
    )
    deduplicated = with_offsets.rows.join(maximal_conversations(window.rows), "conv_id")
    return _render_conversations(deduplicated, template, part_chars)


def with_prefix_hashes(turns: DataFrame) -> RunningWindow:
    """Add each turn's zero-based ``position`` and a rolling hash of the preceding turns.

    The rolling hash is a running sum of per-turn hashes of position, role and text, so a very
    long conversation can be hashed in slices across many tasks.
    """
    cleaned = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        coalesce("role", lit(UNKNOWN_ROLE)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    window = RunningWindow.of(
        cleaned, ["conv_id"], [asc_nulls_last("turn"), "role", "text"]
    )
    # Deduplicate within the shuffle that the running sums already require.
    window = replace(
        window,
        whole=window.whole.repartition("conv_id").distinct(),
        sliced=window.sliced and window.sliced.distinct(),
    )
    window = window.with_sum("position", lit(1))
    for hash_column in HASH_COLUMNS:
        window = window.with_sum(hash_column, _turn_hash(hash_column))
    return window


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return ``conv_id`` and ``n_copies`` of conversations that are not a proper prefix of another.

    Both join sides are aggregated first, so a common opening greeting does not skew the join.
    """
    conversation_hashes = prefixes.groupBy("conv_id").agg(
        count("*").alias("position"),
        *(F.sum(_turn_hash(name)).alias(name) for name in HASH_COLUMNS),
    )
    deduplicated = conversation_hashes.groupBy(*PREFIX_KEYS).agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    prefix_hashes = prefixes.select(*PREFIX_KEYS).distinct()
    return deduplicated.join(prefix_hashes, PREFIX_KEYS, "left_anti").select(
        "conv_id", "n_copies"
    )


def _turn_hash(salt: str) -> Column:
    return xxhash64(lit(salt), "position", "role", "text").cast("decimal(19,0)")


def _render_conversations(
    turns: DataFrame, template: ChatTemplate, part_chars: int
) -> DataFrame:
    role, text, offset = map(col, ("role", "text", "offset"))
    rendered = template.turn(role, text).alias("rendered")
    stop = offset + length(rendered) - len(template.after_turn)
    span = array(stop - length(template.defused(text)) - len(template.end), stop)
    parts = turns.groupBy("conv_id", floor(offset / part_chars).alias("part")).agg(
        count("*").alias("n_turns"),
        F.max("n_copies").alias("n_copies"),
        F.min(offset).alias("offset"),
        sort_array(collect_list(struct(offset, rendered))).alias("turns"),
        collect_list(when(role.isin(*template.trained_roles), span)).alias("spans"),
    )
    spans = transform(
        sort_array("spans"),
        lambda pair: struct(
            (pair[0] - offset).alias("start"), (pair[1] - offset).alias("stop")
        ),
    ).alias("trained_spans")
    text = array_join("turns.rendered", "").alias("text")
    return parts.select("conv_id", "n_turns", "n_copies", text, spans, "part")
