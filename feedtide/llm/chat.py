"""Formatting conversations as training windows within a token budget, with built-in functions alone.

A turn is written as ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a line break. Inside a
text, ``<|`` gains a backslash, as does every ``<``, backslashes, ``|``. So no text can spell a control
string, all other text stays as it is, and the change can be undone. Roles are percent-encoded.

Windows are planned from token counts alone, by prefix sums that are worked in blocks. Texts are gathered
only per window, so a conversation of any length is spread over the cluster.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.llm.corpus import sanitize_utf8
from feedtide.llm.spans import prefix_scan, with_slicer
from feedtide.operators.ordered import with_preceding_sum, with_range_blocks
from feedtide.operators.skew import lookup_join
from feedtide.storage.scratch import MaterializedFrame

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Two markers, the role and two line breaks.
_TEMPLATE_TOKENS = 5


@dataclass(frozen=True)
class TokenBudget:
    """A window holds at most ``tokens``, of which ``history_tokens`` are held back for what came before it.

    It repeats as many of the last ``history_turns`` turns as fit.
    """

    tokens: int = 2048
    history_tokens: int = 512
    history_turns: int = 4

    def __post_init__(self) -> None:
        if not 0 <= self.history_tokens < self.tokens or self.history_turns < 0:
            raise ValueError(
                f"{self} must have a history that is not negative and is less than its tokens"
            )


def escape(text: Column) -> Column:
    """A text in which no control string can be read."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def estimate_tokens(text: Column) -> Column:
    """A count that needs no tokenizer: a token for every three bytes, which is more than most prose takes."""
    return F.ceil(F.octet_length(text) / 3)


def format_conversations(
    turns: DataFrame,
    budget: TokenBudget = TokenBudget(),
    text_tokens: Column | None = None,
) -> DataFrame:
    """Cut rows of ``(conv_id, turn, role, text)`` into windows of whole turns.

    Each turn is new in exactly one window. Ahead of its new turns, a window repeats the system turn that
    opens the conversation, if there is one, and some history. A row has ``conv_id``, ``first_turn`` (the
    number of turns before its first new one), ``n_repeated``, ``n_tokens``, ``over_budget``, ``text`` and
    ``loss_spans``: the ``(start, end)``, in code points, of the texts of its new assistant turns.

    ``text_tokens`` is a column of exact counts; where it is missing or null they are estimated. No turn is cut or
    dropped: one that cannot fit beside the system turn has a window to itself, marked ``over_budget``. A null text
    or role is empty, null turns come first, and null ids are one conversation. Rows with the same
    turn are all kept, ordered by role and a hash of the text. Other columns are ignored; no rows give no rows.
    """
    estimate = estimate_tokens(sanitize_utf8())
    rows = turns.select(
        # As a struct, a null id is equal to itself in joins.
        F.struct("conv_id").alias("conversation"),
        "turn",
        sanitize_utf8("role").alias("role"),
        F.concat_ws(":", "conv_id", "turn", F.xxhash64("text")).alias("text_key"),
        sanitize_utf8().alias("text"),
        (
            _TEMPLATE_TOKENS
            + (estimate if text_tokens is None else F.coalesce(text_tokens, estimate))
        ).alias("tokens"),
    )
    placed = _assign_turn_offsets(rows.drop("text"))
    members = MaterializedFrame(
        _expand_window_turns(_windows(placed, budget), placed, budget)
    )
    placed.discard()
    texts = rows.select("text_key", "text").distinct()
    turn = F.struct("position", "is_new", "role", escape(F.col("text")).alias("text"))
    return _written(
        lookup_join(members.rows, texts, ["text_key"], row_count=members.count)
        .groupBy("conversation", "first_turn")
        .agg(
            F.sort_array(F.collect_list(turn)).alias("turns"),
            F.sum("tokens").alias("n_tokens"),
        ),
        budget,
    )


def _assign_turn_offsets(rows: DataFrame) -> MaterializedFrame:
    """Lay all conversations end to end, and add each turn's ``position`` and the tokens ``before`` it."""
    order = ["conversation", "turn", "role", "text_key", "tokens"]
    sized = MaterializedFrame(rows)
    blocks = with_range_blocks(sized.rows, order)
    sized.discard()
    return MaterializedFrame(
        with_preceding_sum(
            with_preceding_sum(blocks, "position", F.lit(1), order),
            "before",
            F.col("tokens"),
            order,
        )
    )


def _windows(placed: MaterializedFrame, budget: TokenBudget) -> DataFrame:
    """Each window's ``first`` and ``last`` new position, and ``earliest``, the least prefix sum that fits into it.

    The tokens after the system turn are covered by overlapping stretches as long as the room in a window.
    A turn is new in the first stretch that holds its end. If it begins before that stretch, it stands alone.
    """
    system_tokens = F.when(F.col("role") == "system", F.col("tokens")).otherwise(0)
    openings = placed.rows.groupBy("conversation").agg(
        F.min("position").alias("opening"),
        F.min("before").alias("origin"),
        F.min_by(system_tokens, "position").alias("system_tokens"),
    )
    room = F.greatest(budget.tokens - F.col("system_tokens"), F.lit(1))
    stride = room - F.floor(room * budget.history_tokens / budget.tokens)
    start = F.col("before") - F.col("origin") - F.col("system_tokens")
    stretch = F.greatest(F.ceil((start + F.col("tokens") - room) / stride), F.lit(0))
    stands_alone = (stretch > 0) & (start < stretch * stride)
    return (
        lookup_join(placed.rows, openings, ["conversation"], row_count=placed.count)
        .groupBy(
            "opening",
            "system_tokens",
            stretch.alias("stretch"),
            stands_alone.alias("stands_alone"),
        )
        .agg(
            F.min("position").alias("first"),
            F.max("position").alias("last"),
            F.max(F.col("before") + F.col("tokens") - room).alias("earliest"),
        )
    )


def _expand_window_turns(
    windows: DataFrame, placed: MaterializedFrame, budget: TokenBudget
) -> DataFrame:
    """One row for each turn in each window."""
    nearby = F.sequence(
        F.greatest(F.col("first") - budget.history_turns, "opening"), "last"
    )
    offered = windows.withColumn(
        "position", F.explode(F.array_union(F.array("opening"), nearby))
    )
    is_new = F.col("position") >= F.col("first")
    is_system = (F.col("position") == F.col("opening")) & (F.col("system_tokens") > 0)
    is_history = (F.col("position") >= F.col("first") - budget.history_turns) & (
        F.col("before") >= F.col("earliest")
    )
    return (
        lookup_join(offered, placed.rows, ["position"], row_count=placed.count)
        .filter(is_new | is_system | is_history)
        .withColumns(
            {"first_turn": F.col("first") - F.col("opening"), "is_new": is_new}
        )
        .select(
            "conversation",
            "first_turn",
            "position",
            "is_new",
            "role",
            "text_key",
            "tokens",
        )
    )


def _written(windows: DataFrame, budget: TokenBudget) -> DataFrame:
    def write(turn: Column) -> Column:
        return F.concat(
            F.lit(TURN_START),
            F.url_encode(turn["role"]),
            F.lit("\n"),
            turn["text"],
            F.lit(TURN_END),
        )

    def loss_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(TURN_END)
        span = F.struct((end - F.length(turn["text"])).alias("start"), end.alias("end"))
        return F.when(turn["is_new"] & (turn["role"] == "assistant"), span)

    turn_ends = prefix_scan(F.transform("written", lambda text: F.length(text)))
    return windows.withColumn("written", F.transform("turns", write)).select(
        "conversation.conv_id",
        "first_turn",
        F.size(F.filter("turns", lambda turn: ~turn["is_new"])).alias("n_repeated"),
        "n_tokens",
        (F.col("n_tokens") > budget.tokens).alias("over_budget"),
        F.concat_ws("", "written").alias("text"),
        F.array_compact(F.zip_with("turns", turn_ends, loss_span)).alias("loss_spans"),
    )


def parse_turns(text: Column) -> Column:
    """The ``(role, text)`` of each turn in a window's text, as they were before formatting."""

    def read(written: Column) -> Column:
        parts = F.split(F.substring_index(written, TURN_END, 1), "\n", 2)
        return F.struct(
            F.url_decode(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return F.transform(
        F.filter(F.split(text, re.escape(TURN_START)), lambda _, place: place > 0), read
    )


def extract_targets(text: Column, loss_spans: Column) -> Column:
    """The texts under a window's loss mask, as they were before formatting."""
    return with_slicer(
        text,
        lambda between: F.transform(
            loss_spans, lambda span: unescape(between(span["start"], span["end"]))
        ),
    )


def audit_windows(windows: DataFrame) -> DataFrame:
    """Read formatted windows back, and give each conversation's sizes and digests to compare with its source.

    ``turns_sha256`` covers each new turn's role and text, each followed by a line break, and ``loss_sha256`` all
    text under the loss mask. A digest needs its input in one value, so here a conversation must fit into a row.
    """
    turns = parse_turns(F.col("text"))
    new_turns = F.filter(turns, lambda _, place: place >= F.col("n_repeated"))
    lines = F.transform(
        new_turns,
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    targets = F.concat_ws("", extract_targets(F.col("text"), F.col("loss_spans")))
    read_back = F.struct("first_turn", lines.alias("turns"), targets.alias("targets"))
    all_turns = F.flatten("windows.turns")
    all_targets = F.concat_ws("", "windows.targets")
    return (
        windows.select(
            "conv_id",
            read_back.alias("window"),
            F.length("text").alias("chars"),
            "over_budget",
        )
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list("window")).alias("windows"),
            F.sum("chars").alias("formatted_chars"),
            F.count_if("over_budget").alias("n_over_budget"),
        )
        .select(
            "conv_id",
            F.size(all_turns).cast("long").alias("n_turns"),
            F.sha2(F.concat_ws("", all_turns), 256).alias("turns_sha256"),
            F.length(all_targets).cast("long").alias("loss_chars"),
            F.sha2(all_targets, 256).alias("loss_sha256"),
            "formatted_chars",
            F.size("windows").cast("long").alias("n_windows"),
            "n_over_budget",
        )
    )
