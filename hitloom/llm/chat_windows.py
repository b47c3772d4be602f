"""Format conversations as training windows within a token budget, using only DataFrame operations.

A turn is serialized as ``<s>role<sep>text</s>``. Control strings in a role or text are escaped with a backslash
after their first character (in addition to any backslashes already there). This leaves all other text
unchanged, prevents marker injection, and makes the round trip lossless.

Prefix sums of token counts assign each turn to a fixed-length cell, and a cell's turns form a window. No step
needs to collect a whole conversation: sums are computed within blocks of turns and offset by the block totals.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    expr,
    first,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from hitloom.functions.columns import floor_div, let, alias_columns, null_to_zero

TURN_START = "<s>"
ROLE_END = "<sep>"
TURN_END = "</s>"
# The turn markers and the special tokens of common tokenizers. No entry has another's first character past index 0.
CONTROL_STRINGS = (
    TURN_START,
    ROLE_END,
    TURN_END,
    "[INST]",
    "[/INST]",
    "<|startoftext|>",
    "<|endoftext|>",
)
# One token each for the three markers and the role.
TURN_OVERHEAD_TOKENS = 4

_CONTROL_START_PATTERN = "|".join(
    rf"\Q{control[0]}\E(?=\\*+\Q{control[1:]}\E)" for control in CONTROL_STRINGS
)
_TARGET_HEADER = f"{TURN_START}assistant{ROLE_END}"
_LAST_BLOCK = 2**63 - 1


def estimate_tokens(text: Column) -> Column:
    """Estimate the subword token count: one token per four letters, three digits or other non-whitespace character."""
    return regexp_count(text, lit(r"\p{L}{1,4}|\p{N}{1,3}|\S"))


def format_windows(
    conversations_df: DataFrame,
    budget: int = 1024,
    history_budget: int = 256,
    text_tokens: Column | None = None,
    block_turns: int = 128,
) -> DataFrame:
    """Split conversations (rows of ``conv_id``, ``turn``, ``role`` and ``text``) into windows of whole turns.

    Every turn is new in exactly one window. A window starts with the conversation's opening system turn, if
    any, followed by as many immediately preceding turns as ``history_budget`` and ``budget`` allow.
    ``text_tokens`` is a row's token count and defaults to :func:`estimate_tokens`. Output columns:

    - ``conv_id``, and ``first_turn``, the zero-based position of the first new turn in the conversation;
    - ``text``, which contains ``n_repeated`` context turns followed by ``n_turns`` new ones;
    - ``loss_spans``, the ``start`` (zero-based, in code points) and ``length`` of each new assistant text;
    - ``n_tokens`` and ``over_budget``, which is true only if a single turn plus the system turn exceeds the budget.
      Such a turn is never truncated.

    A null role or text is treated as empty. Null turn numbers sort last; turns with the same number, including
    duplicate rows, are all kept and ordered by role and text. Rows with a null ``conv_id`` are dropped, other
    columns are ignored, and empty input gives empty output.
    """
    if budget < 1 or history_budget < 0:
        raise ValueError(
            "the budget must be positive, and that of the history not negative"
        )
    token_count = estimate_tokens(col("text")) if text_tokens is None else text_tokens
    turns_df = conversations_df.filter("conv_id IS NOT NULL").select(
        "conv_id",
        "turn",
        *alias_columns(role="coalesce(role, '')", text="coalesce(text, '')"),
        *alias_columns(
            tokens=greatest(token_count.cast("long"), lit(0)) + TURN_OVERHEAD_TOKENS
        ),
        *alias_columns(
            block=coalesce(floor_div(col("turn"), block_turns), lit(_LAST_BLOCK))
        ),
    )
    return _render_windows(
        _split_into_spans(
            _group_into_cells(_with_prefix_sums(turns_df), budget, history_budget)
        ),
        budget,
    )


def parse_turns(text: Column | str) -> Column:
    """Parse a window's text into an array of turns with unescaped ``role`` and ``text``."""

    def parse_turn(parts: Column) -> Column:
        role = substr(parts[0], lit(len(TURN_START) + 1))
        return struct(*alias_columns(role=unescape(role), text=unescape(parts[1])))

    raw_turns = F.filter(split(text, TURN_END), lambda raw_turn: raw_turn != "")
    return transform(
        raw_turns, lambda raw_turn: let(split(raw_turn, ROLE_END), parse_turn)
    )


def extract_targets(text: Column | str, loss_spans: Column | str) -> Column:
    """Extract and unescape the text covered by each of a window's loss spans."""
    return transform(
        loss_spans,
        lambda span: unescape(substr(text, span["start"] + 1, span["length"])),
    )


def escape(text: Column | str) -> Column:
    """Escape each control string by inserting a backslash after its first character."""
    return regexp_replace(text, f"({_CONTROL_START_PATTERN})", r"$1\\")


def unescape(text: Column | str) -> Column:
    """Remove the backslashes inserted by :func:`escape`."""
    return regexp_replace(text, rf"({_CONTROL_START_PATTERN})\\", "$1")


def _format_turn() -> Column:
    return concat(
        lit(TURN_START), escape("role"), lit(ROLE_END), escape("text"), lit(TURN_END)
    )


def _with_prefix_sums(turns_df: DataFrame) -> DataFrame:
    """Add each turn's ``position``, ``start`` and ``end``, and its conversation's ``total`` and ``system`` turn.

    The opening system turn is counted once per window, so its tokens are excluded from these sums.
    """
    system_turn = when(
        col("role") == "system", struct("text", "tokens", _format_turn().alias("piece"))
    )
    first_turn = F.min(struct("turn", "role", system_turn.alias("system")))
    blocks_df = turns_df.groupBy("conv_id", "block").agg(
        *alias_columns(turns="count(*)", tokens="sum(tokens)", opening=first_turn)
    )
    conv_window = Window.partitionBy("conv_id").orderBy("block")
    blocks_df = blocks_df.select(
        "conv_id",
        "block",
        *alias_columns(
            turns_before=F.sum("turns").over(conv_window) - col("turns"),
            tokens_before=F.sum("tokens").over(conv_window) - col("tokens"),
            total=F.sum("tokens").over(
                conv_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
            system=first("opening.system").over(conv_window).dropFields("text"),
        ),
    )
    block_window = Window.partitionBy("conv_id", "block").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    running_tokens = F.sum("tokens").over(
        block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    system_tokens = null_to_zero("system.tokens")
    prefix_sums_df = turns_df.join(blocks_df, ["conv_id", "block"]).select(
        "conv_id",
        "tokens",
        *alias_columns(
            position=col("turns_before") + row_number().over(block_window) - 1,
            end=col("tokens_before") + running_tokens - system_tokens,
            total=col("total") - system_tokens,
            piece=_format_turn(),
            system="system.piece",
            system_tokens=system_tokens,
        ),
    )
    return prefix_sums_df.withColumn("start", expr("greatest(end - tokens, 0)"))


def _group_into_cells(
    turns_df: DataFrame, budget: int, history_budget: int
) -> DataFrame:
    """Collect the turns that start in each cell, plus earlier turns that start within its history lookback."""
    capacity = greatest(budget - col("system_tokens"), lit(1))
    # A conversation that fits in one window reserves no tokens for history.
    lookback = when(col("total") <= capacity, 0).otherwise(
        least(lit(history_budget), floor_div(capacity, 2))
    )
    sized_df = turns_df.withColumns(
        {"room": capacity, "reach": lookback, "stride": capacity - lookback}
    )
    start_cell = floor_div(col("start"), col("stride"))
    last_cell = floor_div(col("start") + col("reach"), col("stride"))
    exploded_df = sized_df.withColumn("cell", explode(sequence(start_cell, last_cell)))
    turn = struct(
        "position", "start", "end", "piece", (col("cell") == start_cell).alias("is_new")
    )
    return exploded_df.groupBy("conv_id", "cell", "room", "reach", "system_tokens").agg(
        *alias_columns(system=first("system"), turns=sort_array(collect_list(turn)))
    )


def _split_into_spans(cells_df: DataFrame) -> DataFrame:
    """Emit each cell's new turns as one span, moving the last turn to its own span if it overflows the budget."""

    def build_spans(new_turns: Column) -> Column:
        first_turn = get(new_turns, 0)
        last_turn = try_element_at(new_turns, lit(-1))
        overflows = (last_turn["end"] - first_turn["start"] > col("room")) & (
            last_turn["start"] > first_turn["start"]
        )
        split_spans = array(
            F.slice(new_turns, 1, size(new_turns) - 1), array(last_turn)
        )
        return when(overflows, split_spans).when(size(new_turns) > 0, array(new_turns))

    return cells_df.withColumn(
        "span",
        explode(let(F.filter("turns", lambda turn: turn["is_new"]), build_spans)),
    )


def _render_windows(spans_df: DataFrame, budget: int) -> DataFrame:
    first_turn = col("span")[0]
    last_turn = element_at("span", -1)
    history_start = greatest(
        first_turn["start"] - col("reach"), last_turn["end"] - col("room")
    )

    def is_history(turn: Column) -> Column:
        return (
            (turn["position"] < first_turn["position"])
            & (turn["start"] >= history_start)
            & (turn["end"] > 0)
        )

    def accumulate_loss_spans(acc: Column, turn_text: Column) -> Column:
        start = acc["at"] + len(_TARGET_HEADER)
        length = F.length(turn_text) - len(_TARGET_HEADER + TURN_END)
        extended_spans = concat(
            acc["spans"], array(struct(*alias_columns(start=start, length=length)))
        )
        loss_spans = when(
            turn_text.startswith(_TARGET_HEADER), extended_spans
        ).otherwise(acc["spans"])
        return struct(
            *alias_columns(at=acc["at"] + F.length(turn_text), spans=loss_spans)
        )

    system_prefix = array_compact(
        array(when(first_turn["position"] > 0, col("system")))
    )
    windows_df = spans_df.withColumn("history", F.filter("turns", is_history))
    windows_df = windows_df.withColumn(
        "repeated", concat(system_prefix, "history.piece")
    )
    context = array_join("repeated", "")
    initial_acc = struct(
        *alias_columns(
            at=F.length(context),
            spans="cast(array() AS array<struct<start: int, length: int>>)",
        )
    )
    n_tokens = (
        col("system_tokens")
        + last_turn["end"]
        - coalesce(get("history", 0)["start"], first_turn["start"])
    )
    return windows_df.select(
        "conv_id",
        *alias_columns(
            first_turn=first_turn["position"],
            n_repeated=size("repeated"),
            n_turns=size("span"),
            n_tokens=n_tokens,
            over_budget=n_tokens > budget,
            text=concat(context, array_join("span.piece", "")),
            loss_spans=aggregate("span.piece", initial_acc, accumulate_loss_spans)[
                "spans"
            ],
        ),
    )
