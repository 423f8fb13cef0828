"""Deduplicate chat logs and format each conversation as training text.

A service that logs every request stores a new snapshot of a conversation each time it grows. These
snapshots are deduplicated first: a conversation is dropped if its turns are a prefix of a longer one.
The comparison uses hashes, so the text of a dropped conversation is never shuffled.

The input schema is ``(conv_id, turn, role, text)``; other columns are ignored. Turns are ordered by
``turn``, nulls last, and only their relative order matters, not the turn numbers themselves. Rows that
match on all four columns are deduplicated. Distinct rows with the same turn number are all kept and
ordered by hash. A null role or text is treated as an empty string, and all rows with a null
``conv_id`` form one conversation.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.llm.columns import null_safe_key, text_of
from rooftally.llm.rows import (
    ADDRESS_COLUMNS,
    with_row_address,
    keep_rows_by_address,
    stored,
)
from rooftally.llm.running import GroupOrdering, running_sum, running_xor
from rooftally.operators.joins import lookup_join

TURNS_PER_PART = 1024

_TURN_ORDERING = GroupOrdering(["conversation"], ["unnumbered", "turn", "digest"])
_TURN_KEY = [*_TURN_ORDERING.group, *_TURN_ORDERING.order]

# A sequence of turns is identified by its length and a 128-bit hash.
_PREFIX_KEY = ["n_turns", "high", "low"]


@dataclass(frozen=True)
class ChatTemplate:
    """The markup around each turn; ChatML by default. A model is trained on ``trained_role``'s turns.

    ``reserved`` lists additional special tokens that must not appear unescaped in a turn.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def escape(self, text: Column) -> Column:
        """Insert a backslash before the last character of each marker so that text cannot inject a turn."""

        def escape_marker(acc: Column, marker: str) -> Column:
            return F.replace(acc, F.lit(marker), F.lit(f"{marker[:-1]}\\{marker[-1]}"))

        markers = (self.before_role, self.after_role, self.end_of_turn, *self.reserved)
        return reduce(
            escape_marker, sorted({marker.strip() for marker in markers} - {""}), text
        )


def format_chats(
    log_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return ``(conv_id, part, n_turns, n_copies, text, trained_spans)`` for each maximal conversation.

    A conversation is maximal if it is not a prefix of a longer one. Identical conversations are
    deduplicated to the one with the smallest ID and counted in ``n_copies``. To bound task memory, a
    conversation with more than ``turns_per_part`` turns is split into several rows, to be concatenated
    in ``part`` order; ``n_turns`` is the total across all parts. ``trained_spans`` holds the character
    ranges ``[start, end)`` of the row's text to include in the training loss.

    Template markers are escaped in roles and texts, and ``after_role`` is replaced with ``_`` in roles.
    """
    addressed_df = with_row_address(log_df.select("conv_id", "turn", "role", "text"))
    turns_df = _extract_turns(addressed_df)
    short_df, long_df = _split_by_length(
        turns_df.select(*_TURN_KEY, "conv_id"), turns_per_part
    )
    short_df = _add_rolling_hashes(
        short_df.repartition("conversation").distinct(), _TURN_ORDERING.within
    )
    long_df = stored(
        _add_rolling_hashes(
            _TURN_ORDERING.in_blocks(long_df.distinct()), _TURN_ORDERING.before
        )
    )
    maximal_df = stored(_find_maximal_conversations(short_df.unionByName(long_df)))

    addresses_df = lookup_join(
        turns_df.select(*ADDRESS_COLUMNS, "conversation"),
        maximal_df.select("conversation"),
        ["conversation"],
        "semi",
    )
    part_numbers_df = long_df.select(
        *_TURN_KEY, F.expr(f"int(position div {turns_per_part}) AS part")
    )
    parts_df = (
        lookup_join(
            _extract_turns(keep_rows_by_address(addressed_df, addresses_df)),
            part_numbers_df.filter("part > 0"),
            _TURN_KEY,
            "left",
        )
        .groupBy("conversation", F.zeroifnull("part").alias("part"))
        .agg(
            _sort_turns(
                F.collect_set(F.struct("unnumbered", "turn", "role", "text"))
            ).alias("turns")
        )
    )
    last_part = F.expr(f"int((n_turns - 1) div {turns_per_part})")
    expected_parts_df = maximal_df.withColumn(
        "part", F.explode(F.sequence(F.lit(0), last_part))
    )
    return parts_df.join(expected_parts_df, ["conversation", "part"]).select(
        "conv_id",
        "part",
        "n_turns",
        "n_copies",
        *_render_turns(F.col("turns"), template),
    )


def _turn_digest(role: Column, text: Column) -> Column:
    return F.substring(
        F.unhex(F.sha2(F.concat(F.sha2(role, 256), text), 256)), 1, 16
    ).alias("digest")


def _extract_turns(addressed_df: DataFrame) -> DataFrame:
    role = text_of("row.role")
    text = text_of("row.text")
    return addressed_df.select(
        *ADDRESS_COLUMNS,
        null_safe_key("row.conv_id").alias("conversation"),
        "row.conv_id",
        F.isnull("row.turn").alias("unnumbered"),
        F.zeroifnull("row.turn").alias("turn"),
        _turn_digest(role, text),
        role.alias("role"),
        text.alias("text"),
    )


def _split_by_length(turns_df: DataFrame, max_rows: int) -> tuple[DataFrame, DataFrame]:
    """Split turns by conversation size: at most ``max_rows`` rows, which fits in one task, or more."""
    row_counts_df = turns_df.groupBy("conversation").agg(F.count("*").alias("rows"))
    flagged_df = lookup_join(
        turns_df,
        row_counts_df.filter(F.col("rows") > max_rows),
        ["conversation"],
        "left",
    )
    return flagged_df.filter("rows IS NULL").drop("rows"), flagged_df.filter(
        "rows IS NOT NULL"
    ).drop("rows")


def _add_rolling_hashes(
    turns_df: DataFrame, with_totals: Callable[..., DataFrame]
) -> DataFrame:
    """Add each turn's ``position``, its ``high`` and ``low`` hashes, and the XOR of the preceding turns' hashes.

    A turn's hash includes its position, so the XOR over a sequence of turns is order-sensitive.
    """
    positioned_df = with_totals(turns_df, position=running_sum(F.lit(1)))
    hashed_df = positioned_df.withColumns(
        {
            half: F.xxhash64(F.lit(half), "position", "digest")
            for half in ("high", "low")
        }
    )
    rolling_hashes_df = with_totals(
        hashed_df, high_before=running_xor("high"), low_before=running_xor("low")
    )
    return rolling_hashes_df.select(
        *_TURN_KEY, "conv_id", "position", "high", "low", "high_before", "low_before"
    )


def _find_maximal_conversations(rolling_hashes_df: DataFrame) -> DataFrame:
    """Return one conversation per distinct turn sequence that is not a prefix of a longer conversation."""
    conversation_hashes_df = rolling_hashes_df.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"),
        F.bit_xor("high").alias("high"),
        F.bit_xor("low").alias("low"),
    )
    # Deduplicate both sides of the join to avoid skew from common prefixes, such as a shared greeting.
    deduplicated_df = conversation_hashes_df.groupBy(_PREFIX_KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    prefixes_df = (
        rolling_hashes_df.filter("position > 0")
        .select("position", "high_before", "low_before")
        .toDF(*_PREFIX_KEY)
    )
    maximal_df = deduplicated_df.join(
        prefixes_df.distinct().hint("merge"), _PREFIX_KEY, "anti"
    )
    return maximal_df.select(
        null_safe_key("conv_id").alias("conversation"), "conv_id", "n_turns", "n_copies"
    )


def _sort_turns(turns: Column) -> Column:
    """Sort the turns within a part. Digests are recomputed, which is cheaper than shuffling them."""

    def add_sort_key(turn: Column) -> Column:
        unnumbered, turn_number, role, text = (
            turn[name] for name in ("unnumbered", "turn", "role", "text")
        )
        return F.struct(
            unnumbered,
            turn_number,
            _turn_digest(role, text),
            role.alias("role"),
            text.alias("text"),
        )

    return F.sort_array(F.transform(turns, add_sort_key))


def _render_turns(turns: Column, template: ChatTemplate) -> list[Column]:
    def render_header(turn: Column) -> Column:
        return F.concat(
            F.lit(template.before_role), turn["role"], F.lit(template.after_role)
        )

    def render_body(turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(template.end_of_turn))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["end"] + F.length(render_header(turn))
        span = F.struct(
            start.alias("start"), (start + F.length(render_body(turn))).alias("end")
        )
        spans = F.when(
            turn["role"] == template.trained_role, F.array_append(acc["spans"], span)
        )
        return F.struct(
            span["end"].alias("end"), spans.otherwise(acc["spans"]).alias("spans")
        )

    def escape_turn(turn: Column) -> Column:
        role = F.replace(turn["role"], F.lit(template.after_role), F.lit("_"))
        return F.struct(
            template.escape(role).alias("role"),
            template.escape(turn["text"]).alias("text"),
        )

    turns = F.transform(turns, escape_turn)
    initial_state = F.expr(
        "struct(0 AS end, CAST(array() AS array<struct<start: int, end: int>>) AS spans)"
    )
    return [
        F.array_join(
            F.transform(
                turns, lambda turn: F.concat(render_header(turn), render_body(turn))
            ),
            "",
        ).alias("text"),
        F.aggregate(turns, initial_state, accumulate_spans)["spans"].alias(
            "trained_spans"
        ),
    ]
