"""Repeating and thinning sources so that each has its share of the training tokens.

Everything here runs on built-in functions, and the sources stay in a DataFrame, so there may be as
many of them as there are web sites.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    isnull,
    least,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    xxhash64,
)

from orderfeed.llm.columns import text_or_empty, unwrap_rows, word_count, wrap_rows
from orderfeed.operators.skew import join_per_key
from orderfeed.operators.timeline import sum_after, sum_before, with_running_aggregates
from orderfeed.scratch import materialize


@dataclass(frozen=True)
class Recipe:
    """How the sources share ``budget`` times the size of the corpus.

    ``weights`` maps sources to weights, and leaves out those it doesn't name. Or it is a list that
    is dealt out, again and again, to the sources in the order of their names, null last.

    No source is repeated more than ``max_repeats`` times; what it can't fill goes to the others by
    weight. One long document can throw a small source far off its target, so each source uses the
    closest of ``draws`` seeded draws.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: int = 3
    draws: int = 16
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            min(weights, default=-1) < 0
            or self.budget < 0
            or min(self.max_repeats, self.draws) < 1
        ):
            raise ValueError(f"Out of range: {self}")


def allocate_copies(
    docs: DataFrame, recipe: Recipe, size: Column | None = None
) -> DataFrame:
    """Add ``size``, its source's ``source_size`` and ``target``, and the ``copies`` in the mix.

    A source's rate is its target over its size. A document has as many copies as the whole part of
    the rate, and one more with the chance of the fraction, decided by a hash of its id. So reruns
    agree, however the rows are partitioned. ``size`` defaults to the words of ``text``.

    A null text or size is 0, and a source of size 0 gets no copies. A null source is a source. Rows
    of a source that have the same id, or none, draw the same lot. The results replace columns of
    the same name, and no rows give no rows.
    """
    size = (
        word_count(text_or_empty())
        if size is None
        else coalesce(size.cast("long"), lit(0))
    )
    rows = wrap_rows(
        docs, doc_id=col("doc_id"), source=col("source").cast("string"), size=size
    )
    sizes = materialize(rows.drop("row"), "sizes")
    sources = _with_best_draw(sizes, _compute_sampling_rates(sizes, recipe), recipe)
    rows = join_per_key(rows, sources, ["source"], "inner")
    rows = rows.withColumn("copies", _copy_count(col("draw"), recipe))
    return unwrap_rows(rows, "size", "source_size", "target", "copies")


def mix(docs: DataFrame, recipe: Recipe, size: Column | None = None) -> DataFrame:
    """Each row of ``docs``, unchanged, as often as ``allot`` says."""
    size = word_count(text_or_empty()) if size is None else size
    rows = wrap_rows(docs, doc_id=col("doc_id"), source=col("source"), size=size)
    allotted = allocate_copies(rows, recipe, col("size"))
    return unwrap_rows(allotted.select("row", explode(array_repeat(lit(0), "copies"))))


def _compute_sampling_rates(sizes: DataFrame, recipe: Recipe) -> DataFrame:
    """One row per source, with ``source_size``, ``target`` and ``rate``.

    Resharing ends with one level, such that a target is the level times the weight, or the cap if
    that is less. Sources fill up in the order of cap over weight. Supposing that exactly those
    before some source are full gives a level that is never too high, so the highest one is right.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = {"unnamed": isnull("source"), "name": coalesce("source", lit(""))}
    sources = _with_weights(materialize(totals.withColumns(by_name), "sources"), recipe)
    budget = recipe.budget * (sources.agg(F.sum("source_size")).first()[0] or 0)

    cap = recipe.max_repeats * col("source_size")
    weight = col("weight")
    filling = with_running_aggregates(
        sources.filter(weight > 0).withColumn("full_at", cap / weight),
        [],
        ["full_at", *by_name],
        filled=sum_before(cap),
        sharing=sum_after(weight),
    )
    supposed = (budget - col("filled")) / (weight + col("sharing"))
    target = least(cap, weight * (filling.agg(F.max(supposed)).first()[0] or 0.0))
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    rates = sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )
    return materialize(rates, "rates")


def _with_weights(sources: DataFrame, recipe: Recipe) -> DataFrame:
    if isinstance(recipe.weights, Mapping):
        pairs = [(source, float(weight)) for source, weight in recipe.weights.items()]
        given = sources.sparkSession.createDataFrame(
            pairs, "source string, weight double"
        )
        return join_per_key(sources, given, ["source"], "left").fillna({"weight": 0.0})
    ranked = with_running_aggregates(
        sources, [], ["unnamed", "name"], rank=sum_before(lit(1))
    )
    turn = (col("rank") % len(recipe.weights)).cast("int")
    return ranked.withColumn("weight", lit(list(map(float, recipe.weights)))[turn])


def _copy_count(draw: Column, recipe: Recipe) -> Column:
    hashed = xxhash64(lit(recipe.seed), draw, "source", "doc_id")
    extra = shiftrightunsigned(hashed, 11) / 2.0**53 < col("rate") - floor("rate")
    return floor("rate").cast("int") + extra.cast("int")


def _with_best_draw(sizes: DataFrame, rates: DataFrame, recipe: Recipe) -> DataFrame:
    def outcome(draw: Column) -> Column:
        taken = F.sum(col("size") * _copy_count(draw, recipe))
        return struct(F.abs(taken - col("target")).alias("miss"), draw.alias("draw"))

    best = array_min(array(*(outcome(lit(draw)) for draw in range(recipe.draws))))
    drawn = join_per_key(sizes, rates, ["source"], "inner").groupBy(*rates.columns)
    return materialize(drawn.agg(best["draw"].alias("draw")), "draws")
