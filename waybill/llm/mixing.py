"""Mixing sources to target weights by capped water-filling, with built-in functions only.

Sources share a budget by weight, but none is repeated more than a set number of epochs; what it
can't supply goes to the others. Each document is then taken for its source's whole epochs, and a
seeded draw picks the documents of the last, partial one. Only per-source figures are shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    struct,
    substr,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from waybill.llm.columns import temp_column_name, word_count
from waybill.llm.weighted_cuts import KEY_BITS, find_weighted_cuts
from waybill.operators.joins import lookup_join
from waybill.operators.ordered import OrderedGroups
from waybill.sources.storage import snapshot

Weighting = Callable[[DataFrame], DataFrame]


def weights_by_source(
    weights: Mapping[str | None, float], others: float = 0.0
) -> Weighting:
    """Give the listed sources their weights, and every other source the weight `others`."""
    weight = coalesce(
        *[
            when(col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        ],
        lit(float(others)),
    )
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(pattern: Sequence[float]) -> Weighting:
    """Deal a pattern of weights to the sources in code point order, the null source last."""

    def weigh(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", col("source").isNull())
        ranked = (
            OrderedGroups.single(flagged, ["unnamed", "source"])
            .with_row_number("rank")
            .rows
        )
        turn = ((col("rank") - 1) % len(pattern)).cast("int")
        weight = get(lit([float(value) for value in pattern]), turn)
        return ranked.withColumn("weight", weight).drop("unnamed", "rank")

    return weigh


@dataclass(frozen=True)
class MixPlan:
    """A planned mix of a table of documents. See `plan_mix`."""

    _documents: DataFrame
    _sized: DataFrame
    _plan: DataFrame
    _seed: int

    def allotments(self) -> DataFrame:
        """Each row's `doc_id, source, size, source_size, target` and number of `copies`."""
        planned = lookup_join(self._sized, self._plan, ["group"])
        copies = _copy_count(struct("epochs", "cut"), col("key")).alias("copies")
        return planned.select(
            "doc_id", "source", "size", "source_size", "target", copies
        )

    def rows(self) -> DataFrame:
        """The mixed corpus: every document, with all its columns, as often as it is taken."""
        group, rule, copy = (
            temp_column_name(self._documents, x) for x in ("group", "rule", "copy")
        )
        rules = self._plan.select(
            col("group").alias(group), struct("epochs", "cut").alias(rule)
        )
        planned = lookup_join(
            self._documents.withColumn(group, _source_key()), rules, [group]
        )
        repeats = array_repeat(lit(0), _copy_count(col(rule), _lot(self._seed)))
        return planned.withColumn(copy, explode(repeats)).drop(group, rule, copy)


def plan_mix(
    documents: DataFrame,
    weighting: Weighting,
    volume: float = 1.0,
    max_epochs: float = 4.0,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `(doc_id, text, source)` rows that is `volume` times as large as they are.

    `weighting` adds a `weight` to a table of sources. `size` measures a document, by default in
    words. Each source's take misses its target by at most half a document, and is the same on
    every run and partitioning. If the caps can't hold the volume, every source stops at its cap.

    Null is a source like any other. A null text or size counts 0, and a source without size or
    without a positive weight is left out. Rows that agree in id and text are drawn together, as
    one document. An empty table gives an empty mix. Other columns pass through `Mix.rows`.
    """
    if volume < 0 or max_epochs <= 0:
        raise ValueError("volume must not be negative, and max_epochs must be positive")
    size = greatest((word_count() if size is None else size).cast("long"), lit(0))
    sized = snapshot(
        documents.select(
            "doc_id",
            _source_key().alias("group"),
            _lot(seed).alias("key"),
            size.alias("size"),
        )
    )
    totals = sized.groupBy("group").agg(
        F.sum("size").alias("source_size"), count("*").alias("rows")
    )
    source = when(col("group") != "", substr("group", lit(2)))
    sources = snapshot(weighting(totals.withColumn("source", source)))

    targets = water_fill(sources, volume, max_epochs)
    epochs = floor(zeroifnull(try_divide("target", "source_size")))
    targets = targets.withColumns(
        {"epochs": epochs, "goal": col("target") - epochs * col("source_size")}
    )
    cuts = find_weighted_cuts(
        sized.select("group", "key", col("size").alias("weight")), targets
    )
    plan = targets.join(cuts, "group").select(
        "group", "source", "source_size", "target", "epochs", "cut"
    )
    return MixPlan(documents, sized, snapshot(plan), seed)


def water_fill(sources: DataFrame, volume: float, max_epochs: float) -> DataFrame:
    """Add the `target` to stored rows of `(source_size, weight)`.

    The level is the size that one unit of weight receives. Each pass clamps the sources that the
    level overfills and shares the rest among the others, until no further source overflows.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = when(weight > 0, col("source_size") * float(max_epochs)).otherwise(0.0)
    level, clamped = 0.0, None
    while True:
        is_full = weight * level >= cap
        total, full_sources, full_size, open_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_full),
            F.sum(when(is_full, cap).otherwise(0.0)),
            F.sum(when(~is_full, weight)),
        ).first()
        if open_weight is None or full_sources == clamped:
            return sources.withColumn("target", least(weight * level, cap))
        level = max(level, (volume * total - full_size) / open_weight)
        clamped = full_sources


def _source_key() -> Column:
    """The source as a join key that is never null: empty for null, else behind a colon."""
    return coalesce(concat(lit(":"), col("source").cast("string")), lit(""))


def _lot(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 64 - KEY_BITS)


def _copy_count(rule: Column, lot: Column) -> Column:
    return (rule["epochs"] + (lot <= rule["cut"]).cast("int")).cast("int")
