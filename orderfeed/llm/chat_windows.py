"""Conversations as training examples that fit a token budget, on built-in functions alone.

Prefix sums give every turn its place in tokens. They first cut a conversation into stretches of a
few dozen windows, so that no row holds a long one whole. Within a stretch they choose the windows:
each takes whole turns until the budget is used up. It starts with the system turn in force and some
of the turns before it. Those repeats are context only, so each answer is a target exactly once.

A conversation within one stretch is shuffled once, by its id. Only longer ones are summed in slices
and shuffled again by stretch. The windows are the same either way.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnull,
    left,
    lit,
    min_by,
    octet_length,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from orderfeed.functions.rows import or_zero
from orderfeed.llm import chat_template as template
from orderfeed.llm.columns import bind, text_or_empty
from orderfeed.operators.skew import join_per_key
from orderfeed.operators.timeline import previous, sum_before, with_running_aggregates
from orderfeed.scratch import materialize

WINDOWS_PER_SEGMENT = 32
# Every control string is taken for one token.
_BEGIN_TOKENS, _MARK_TOKENS = 1, 2
_BYTES_PER_TOKEN = 3
# Sort keys must be short, so tied turns whose texts agree this far go by a hash of the whole text.
_SORT_PREFIX_LENGTH = 32
_TURN_SORT_COLUMNS = ("unnumbered", "turn", "role", "beginning", "content")


@dataclass(frozen=True)
class Budget:
    """The most tokens in a window, and the most turns and tokens of history among them."""

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512

    def __post_init__(self):
        if self.history_turns < 0 or not 0 <= self.history_tokens < self.tokens:
            raise ValueError(f"Out of range: {self}")

    @property
    def stretch_tokens(self) -> int:
        return WINDOWS_PER_SEGMENT * self.tokens


def build_chat_windows(
    turns: DataFrame, budget: Budget = Budget(), text_tokens: Column | None = None
) -> DataFrame:
    """One row per window of the rows ``conv_id``, ``turn``, ``role``, ``text``.

    A window has ``conv_id``, the number from 0 of its ``first_turn`` that is new, its ``text`` in
    the form of ``chat_template``, how many ``repeated_turns`` that starts with, its ``tokens``, and
    ``loss_spans``: ``start`` from 0 and ``length``, in code points, of each new assistant text.

    ``text_tokens`` counts the tokens of a row's text, by default as a third of its bytes. No turn
    is cut: one that doesn't fit beside the system turn gets a window that is ``over_budget``.

    A null text or role is empty, and rows with a null ``conv_id`` are one conversation. Rows go by
    ``turn``, null last, then by role and text; a repeated row is one more turn. Other columns are
    ignored, and no rows give no rows.
    """
    stretches = _segment_conversations(_with_token_counts(turns, text_tokens), budget)
    spans = bind(_find_window_starts(col("turns"), budget), _spans)
    windows = stretches.select("conv_id", inline(transform(spans, _build_window)))
    return windows.withColumn("over_budget", col("tokens") > budget.tokens)


def extract_new_turns() -> Column:
    """Of a row of ``chat_windows``: the turns read back from its text, without the repeated."""
    turns = template.parse_turns(col("text"))
    return F.filter(turns, lambda _, place: place >= col("repeated_turns"))


def extract_loss_targets() -> Column:
    """Of a row of ``chat_windows``: the texts under its loss mask, as they were before escaping."""

    def masked(span: Column) -> Column:
        return template.unescape(substring("text", span.start + 1, span.length))

    return transform("loss_spans", masked)


def _with_token_counts(turns: DataFrame, text_tokens: Column | None) -> DataFrame:
    """The four columns of a turn, and its ``tokens``, marks included."""
    if text_tokens is None:
        text_tokens = ceil(octet_length(text_or_empty()) / _BYTES_PER_TOKEN)
    return turns.select(
        "conv_id",
        col("turn").cast("long").alias("turn"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
        (greatest(text_tokens.cast("long"), lit(0)) + _MARK_TOKENS).alias("tokens"),
    )


def _segment_conversations(turns: DataFrame, budget: Budget) -> DataFrame:
    """The ``_stretches`` of every conversation, without giving a long one to a single task."""
    totals = turns.groupBy("conv_id").agg(F.sum("tokens").alias("total"))
    long_ids = totals.filter(col("total") > budget.stretch_tokens).select("conv_id")
    long_ids = materialize(long_ids, "long-conversations")
    if long_ids.isEmpty():
        return _build_segments(_index_turns(turns), budget)
    short = _index_turns(join_per_key(turns, long_ids, ["conv_id"], "left_anti"))
    long = _index_turns_sliced(join_per_key(turns, long_ids, ["conv_id"], "left_semi"))
    return _build_segments(short, budget).union(_build_segments(long, budget))


def _index_turns(turns: DataFrame) -> DataFrame:
    """Rendered turns with their ``number``, the tokens ``before`` them and the last ``system``."""
    in_order = Window.partitionBy("conv_id").orderBy(*_TURN_SORT_COLUMNS)
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    return _render_turns(turns.repartition("conv_id")).withColumns(
        {
            "number": count("*").over(earlier),
            "before": or_zero(F.sum("tokens").over(earlier)),
            "system": F.last(_system_turn(), ignorenulls=True).over(earlier),
        }
    )


def _index_turns_sliced(turns: DataFrame) -> DataFrame:
    """The same as ``_placed_whole``, with each conversation spread over many tasks."""
    return with_running_aggregates(
        _render_turns(turns).withColumn("conversation", struct("conv_id")),
        ["conversation"],
        _TURN_SORT_COLUMNS,
        number=sum_before(lit(1)),
        before=sum_before(col("tokens")),
        system=previous(_system_turn()),
    )


def _render_turns(turns: DataFrame) -> DataFrame:
    """Turns with their marks, and the columns of ``_ORDER``."""
    return turns.select(
        "conv_id",
        isnull("turn").alias("unnumbered"),
        or_zero("turn").alias("turn"),
        "role",
        left("text", lit(_SORT_PREFIX_LENGTH)).alias("beginning"),
        xxhash64("text").alias("content"),
        template.render_turn(col("role"), col("text")).alias("rendered"),
        "tokens",
    )


def _system_turn() -> Column:
    return when(col("role") == template.SYSTEM, struct("rendered", "tokens"))


def _build_segments(placed: DataFrame, budget: Budget) -> DataFrame:
    """One row per stretch: its ``turns``, after those it may need as history, and their ``system``.

    ``kept`` is what the retained system turn costs a window that starts with the turn.
    """
    own = floor(col("before") / budget.stretch_tokens)
    reached = floor((col("before") + budget.history_tokens) / budget.stretch_tokens)
    kept = when(col("role") != template.SYSTEM, col("system.tokens"))
    turn = struct(
        "number",
        "before",
        (col("before") + col("tokens")).alias("after"),
        coalesce(kept, lit(0)).alias("kept"),
        (col("stretch") == own).alias("is_new"),
        "role",
        "rendered",
    )
    return (
        placed.withColumn("stretch", explode(sequence(own, reached)))
        .groupBy("conv_id", "stretch")
        .agg(
            sort_array(collect_list(turn)).alias("turns"),
            min_by("system.rendered", "number").alias("system"),
        )
    )


def _window_token_count(turns: Column, start: Column, last: Column) -> Column:
    """The tokens of a window from the turn at ``start`` to that at ``last``."""
    return _BEGIN_TOKENS + turns[start].kept + turns[last].after - turns[start].before


def _find_window_starts(turns: Column, budget: Budget) -> Column:
    """For each window, the places in ``turns`` where its history and its new turns begin."""

    def opening(first: Column) -> Column:
        def affordable(start: Column) -> Column:
            short = turns[first].before - turns[start].before <= budget.history_tokens
            return short & (_window_token_count(turns, start, first) <= budget.tokens)

        recent = sequence(greatest(first - budget.history_turns, lit(0)), first)
        start = coalesce(array_min(F.filter(recent, affordable)), first)
        return struct(start.alias("start"), first.alias("first"))

    def add_turn(opened: Column, place: Column) -> Column:
        fits = (
            _window_token_count(turns, try_element_at(opened, lit(-1)).start, place)
            <= budget.tokens
        )
        return when(~turns[place].is_new | fits, opened).otherwise(
            array_append(opened, opening(place))
        )

    none = array().cast("array<struct<start: int, first: int>>")
    return aggregate(sequence(lit(0), size(turns) - 1), none, add_turn)


def _spans(openings: Column) -> Column:
    def closed(opening: Column, place: Column) -> Column:
        end = coalesce(get(openings, place + 1).first, size("turns"))
        return opening.withField("end", end)

    return transform(openings, closed)


def _build_window(span: Column) -> Column:
    turns = col("turns")
    earlier = F.filter(
        F.slice(turns, 1, span.start), lambda turn: turn.role == template.SYSTEM
    )
    retains = turns[span.start].kept > 0
    system = when(
        retains, coalesce(try_element_at(earlier, lit(-1)).rendered, "system")
    )
    history = F.slice(turns, span.start + 1, span.first - span.start)
    context = concat_ws("", lit(template.BOS_TOKEN), system, history.rendered)
    new = F.slice(turns, span.first + 1, span.end - span.first)
    return struct(
        turns[span.first].number.alias("first_turn"),
        concat_ws("", context, new.rendered).alias("text"),
        (retains.cast("int") + span.first - span.start).alias("repeated_turns"),
        _window_token_count(turns, span.start, span.end - 1).alias("tokens"),
        _loss_spans(new, F.length(context)).alias("loss_spans"),
    )


def _loss_spans(turns: Column, position: Column) -> Column:
    """Where the assistant texts lie if ``turns`` are written out from ``position`` on."""
    opener, closer = map(len, template.ROLE_MARKERS[template.ASSISTANT])

    def state(position: Column, spans: Column) -> Column:
        return struct(position.alias("position"), spans.alias("spans"))

    def advance(so_far: Column, turn: Column) -> Column:
        length = F.length(turn.rendered)
        span = struct(
            (so_far.position + opener).alias("start"),
            (length - opener - closer).alias("length"),
        )
        added = when(turn.role == template.ASSISTANT, array_append(so_far.spans, span))
        return state(so_far.position + length, added.otherwise(so_far.spans))

    none = array().cast("array<struct<start: int, length: int>>")
    return aggregate(turns, state(position, none), advance).spans
