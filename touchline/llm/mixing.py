"""Mix sources to target weights without repeating any of them too often, using built-in functions only.

Capped water-filling shares a budget of words among the sources by weight. A source that would be read more than
``max_epochs`` times is clamped there, and what it cannot take is shared among the others, until none is above.

Each source's documents then stand in a seeded random order. All are taken once per whole epoch, and the fraction of
an epoch is the start of that order whose words come nearest to what is left of the target. So a source misses its
target by at most half of one document, and reruns agree however the data are partitioned.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.columns import (
    WORD_PATTERN,
    match_count,
    null_safe_key,
    unique_column_name,
)
from touchline.operators.joins import lookup
from touchline.operators.ranking import with_rank
from touchline.workspace import scratch, stage

WEIGHT_CYCLE = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2

_DIGIT_BITS, _DIGITS = 8, 5


def assign_cyclic_weights(
    documents: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """A (source, weight) table that deals ``cycle`` out, over and over, to the sources by code point, null last."""
    ranked = with_rank(
        documents.select("source").distinct(), [], [F.asc_nulls_last("source")]
    )
    return ranked.select(
        "source", F.lit(list(cycle))[(F.col("rank") - 1) % len(cycle)].alias("weight")
    )


def with_repetitions(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = BUDGET_SHARE,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 42,
) -> DataFrame:
    """Add each document's ``size`` in words and ``repetitions`` in the mix, and its ``source_size`` and ``target``.

    The budget is ``budget_share`` of all words; if the caps allow less, every source with a weight is at its cap.
    ``weights`` holds (source, weight). A null source is a source like any other, and one without a positive weight or
    without words is not taken. A null text has size 0. Rows that agree in ``doc_id`` and ``text`` are drawn together. A
    text of any length is counted and taken whole, and no documents give no rows.
    """
    source = null_safe_key("source")
    size = match_count("text", WORD_PATTERN)
    draw = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _DIGITS * _DIGIT_BITS
    )
    with scratch() as keep:
        sizes = stage(
            documents.select(
                source.alias("key"), size.alias("size"), draw.alias("draw")
            )
        )
        by_key = weights.groupBy(source.alias("key")).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sources = (
            sizes.groupBy("key")
            .agg(F.sum("size").alias("source_size"))
            .join(by_key, "key", "left")
        )
        plans = _with_cutoff(
            sizes, water_fill(stage(sources), budget_share, max_epochs)
        )
        plans = keep(
            plans.select(
                "key",
                F.struct("source_size", "target", "epochs", "cutoff").alias("plan"),
            )
        )

    key = unique_column_name(documents, "key")
    plan = unique_column_name(documents, "plan")
    planned = lookup(documents.withColumn(key, source), plans.toDF(key, plan), [key])
    columns = {
        "size": size,
        "source_size": F.col(plan)["source_size"],
        "target": F.col(plan)["target"],
        "repetitions": (
            F.col(plan)["epochs"] + (draw < F.col(plan)["cutoff"]).cast("int")
        ).cast("int"),
    }
    return planned.withColumns(columns).drop(key, plan)


def repeat_rows(rows: DataFrame, times: Column) -> DataFrame:
    """Each row as many times as ``times`` says, which may be never."""
    copy = unique_column_name(rows, "copy")
    return rows.withColumn(copy, F.explode(F.array_repeat(F.lit(True), times))).drop(
        copy
    )


def water_fill(sources: DataFrame, budget_share: float, max_epochs: int) -> DataFrame:
    """Add ``target`` to rows of (source_size, weight). The level is the number of words given per unit of weight."""
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    level, n_clamped = 0.0, -1
    while True:
        clamped = (weight > 0) & (weight * level >= cap)
        totals = sources.agg(
            F.count_if(clamped).alias("n_clamped"),
            (
                F.sum("source_size") * budget_share
                - F.sum(F.when(clamped, cap).otherwise(0.0))
            ).alias("to_share"),
            F.sum(F.when(~clamped, weight)).alias("free_weight"),
        ).first()
        if totals.n_clamped == n_clamped or not totals.free_weight:
            return sources.withColumn("target", F.least(weight * level, cap))
        level = max(level, totals.to_share / totals.free_weight)
        n_clamped = totals.n_clamped


def _with_cutoff(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each source's whole ``epochs``, and the ``cutoff`` below which a draw earns one more.

    The cutoff is found digit by digit from sums per digit, so that no source is ever sorted or held by one task.
    """
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = targets.withColumn("epochs", epochs)
    wanted = F.col("target") - F.col("epochs") * F.col("source_size")
    search = targets.select(
        "key", F.lit(0).cast("long").alias("prefix"), wanted.alias("wanted")
    ).filter("wanted > 0")

    for lower_bits in range((_DIGITS - 1) * _DIGIT_BITS, -1, -_DIGIT_BITS):
        prefixed = sizes.withColumn(
            "prefix", F.shiftright("draw", lower_bits + _DIGIT_BITS)
        )
        sums = (
            lookup(
                prefixed, search.select("key", "prefix", "wanted"), ["key", "prefix"]
            )
            .groupBy("key", "wanted", F.shiftright("draw", lower_bits).alias("prefix"))
            .agg(F.sum("size").alias("words"))
        )
        before = F.sum("words").over(
            Window.partitionBy("key").orderBy("prefix")
        ) - F.col("words")
        search = stage(
            sums.withColumn("wanted", F.col("wanted") - before).filter(
                "wanted > 0 AND wanted <= words"
            )
        )

    cutoff = F.col("prefix") + (2 * F.col("wanted") >= F.col("words")).cast("int")
    return targets.join(
        search.select("key", cutoff.alias("cutoff")), "key", "left"
    ).fillna({"cutoff": 0})
