"""Conversations as training windows under a token budget, in built-in functions only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_min,
    array_prepend,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from zonelens.errors import InputError, require_positive
from zonelens.llm import chat_template
from zonelens.llm.corpus import whole_text
from zonelens.operators.keyed import broadcast_if_small, join_lookup
from zonelens.operators.ordering import KeyedSequences

SECTION_TURNS = 1024
TOKENS_PER_MARK = 4

_TURN_SORT_COLUMNS = ["unnumbered", "turn", "role", "text", "tokens"]


@dataclass(frozen=True)
class WindowBudget:
    """The most `tokens` in a window, and how many earlier turns, of how many tokens together, it may repeat."""

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512


def format_windows(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    text_tokens: Column | None = None,
    section_turns: int = SECTION_TURNS,
) -> DataFrame:
    """Cut each conversation into windows of whole turns and format them with `chat_template`.

    A window starts with the conversation's opening system turn, if any, and as much recent history as the budget
    allows. It then takes new turns while they fit. Every turn is new in exactly one window, and only new assistant
    texts are under the loss mask. A turn that can't fit is never cut: its window is marked `over_budget`.

    Per window: `conv_id`, `first_turn` (its first new turn, counted from 0), `text`, `n_tokens`, `over_budget`, the
    number of leading turns that are repeats as `n_repeated`, and `loss_spans` from `start` to before `stop` in code
    points. `text_tokens` gives each row's token count; by default words and punctuation marks count one each.

    Rows go by `turn`, a null last, then by role and text. Repeated rows are turns of their own. A null text or role
    is '', and rows without `conv_id` form one conversation. No other column is read. A new window also starts every
    `section_turns` turns, so that no task needs more of a conversation than that.
    """
    require_positive(tokens=budget.tokens)
    if not 0 <= budget.history_turns < section_turns:
        raise InputError(
            f"history_turns must be from 0 to {section_turns - 1}, not {budget.history_turns}"
        )
    if text_tokens is None:
        text_tokens = regexp_count(whole_text(), lit(r"[\p{L}\p{M}\p{N}]++|\S"))
    rows = turns.select(
        "conv_id",
        isnull("turn").alias("unnumbered"),
        "turn",
        whole_text("role").alias("role"),
        whole_text().alias("text"),
        (coalesce(text_tokens, lit(0)).cast("bigint") + TOKENS_PER_MARK).alias(
            "tokens"
        ),
    )
    lengthy = broadcast_if_small(
        turns.groupBy("conv_id").count().filter(col("count") > section_turns)
    )
    if lengthy.isEmpty():
        sections = _group_conversations(rows)
    else:
        short, long = (
            join_lookup(rows, lengthy, ["conv_id"], how)
            for how in ("left_anti", "inner")
        )
        sections = _group_conversations(short).unionByName(
            _split_into_sections(long, section_turns, budget.history_turns)
        )
    return _render_windows(_select_window_spans(sections, budget), budget)


def _group_conversations(rows: DataFrame) -> DataFrame:
    gathered = rows.groupBy("conv_id").agg(_collect_sorted_turns().alias("turns"))
    opens_with_system = col("turns")[0].role == "system"
    return gathered.withColumns(
        {
            "offset": lit(0).cast("bigint"),
            "carried": lit(0),
            "system": opens_with_system,
        }
    )


def _split_into_sections(rows: DataFrame, size: int, history_turns: int) -> DataFrame:
    """Runs of `size` turns from `offset` on, preceded by the `carried` system turn and history from earlier runs."""
    numbered = (
        KeyedSequences.of(rows, ["conv_id"], _TURN_SORT_COLUMNS)
        .with_count_before("position", lit(True))
        .rows()
    )
    is_system = (col("position") == 0) & (col("role") == "system")
    needed_until = when(is_system, col("count")).otherwise(
        col("position") + history_turns
    )
    section = sequence(
        floor(col("position") / size),
        floor(least(needed_until, col("count") - 1) / size),
    )
    copies = numbered.withColumn("section", explode(section)).withColumn(
        "offset", col("section") * size
    )
    return copies.groupBy("conv_id", "offset").agg(
        _collect_sorted_turns().alias("turns"),
        count_if(col("position") < col("offset")).cast("int").alias("carried"),
        bool_or(is_system).alias("system"),
    )


def _collect_sorted_turns() -> Column:
    return sort_array(collect_list(struct(*_TURN_SORT_COLUMNS)))


def _select_window_spans(sections: DataFrame, budget: WindowBudget) -> DataFrame:
    """Choose the spans from prefix sums: `before[i]` is the number of tokens before turn i."""
    turns = col("turns")
    before = col("before")
    system = col("system").cast("int")
    first_new = greatest("carried", system)

    def fits(since: Column, last: Column) -> Column:
        return before[system] + get(before, last + 1) - before[since] <= budget.tokens

    def open_at(start: Column) -> Column:
        recent = sequence(greatest(system, start - budget.history_turns), start)
        short = F.filter(
            recent, lambda since: before[start] - before[since] <= budget.history_tokens
        )
        since = coalesce(
            array_min(F.filter(short, lambda since: fits(since, start))), start
        )
        return struct(since.alias("since"), start.alias("start"))

    def advance(spans: Column, turn: Column) -> Column:
        return when(fits(element_at(spans, -1).since, turn), spans).otherwise(
            array_append(spans, open_at(turn))
        )

    def window(span: Column, index: Column) -> Column:
        stop = coalesce(get("spans", index + 1).start, array_size(turns))
        is_opening = (col("offset") == 0) & (index == 0)
        return struct(
            when(is_opening, 0)
            .otherwise(col("offset") + span.start - col("carried"))
            .alias("first_turn"),
            when(is_opening, 0)
            .otherwise(system + span.start - span.since)
            .alias("n_repeated"),
            (before[system] + before[stop] - before[span.since]).alias("n_tokens"),
            concat(
                F.slice(turns, 1, system),
                F.slice(turns, span.since + 1, stop - span.since),
            ).alias("turns"),
        )

    later_turns = F.filter(
        sequence(lit(0), array_size(turns) - 1), lambda turn: turn > first_new
    )
    summed = sections.withColumn("before", _prefix_sums(turns.tokens))
    chosen = summed.withColumn(
        "spans", aggregate(later_turns, array(open_at(first_new)), advance)
    )
    return chosen.select("conv_id", inline(transform("spans", window)))


def _render_windows(windows: DataFrame, budget: WindowBudget) -> DataFrame:
    """Each turn gives three parts: header, text and end mark."""

    def parts(turn: Column) -> Column:
        mark = lit(chat_template.END_OF_TURN)
        return array(
            chat_template.header(turn.role), chat_template.escape(turn.text), mark
        )

    def loss_span(turn: Column, index: Column) -> Column:
        start, stop = (col("offsets")[3 * index + part] for part in (2, 3))
        is_target = (turn.role == "assistant") & (index >= col("n_repeated"))
        return when(is_target, struct(start.alias("start"), stop.alias("stop")))

    cut = windows.withColumn(
        "parts", array_prepend(flatten(transform("turns", parts)), chat_template.BEGIN)
    )
    return cut.withColumn(
        "offsets", _prefix_sums(transform("parts", lambda part: length(part)))
    ).select(
        "conv_id",
        "first_turn",
        array_join("parts", "").alias("text"),
        "n_tokens",
        (col("n_tokens") > budget.tokens).alias("over_budget"),
        "n_repeated",
        array_compact(transform("turns", loss_span)).alias("loss_spans"),
    )


def _prefix_sums(numbers: Column) -> Column:
    start = array(lit(0).cast("bigint"))
    return aggregate(
        numbers,
        start,
        lambda sums, number: array_append(sums, element_at(sums, -1) + number),
    )
