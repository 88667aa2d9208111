"""Mix sources to target weights using capped water-filling.

A word budget is allocated to the sources by weight. A source that would exceed the epoch limit is
capped, and its excess is redistributed proportionally until no source is above its cap. Each source
then contributes full epochs of all its documents, plus a seeded sample for the final partial epoch.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.llm.expressions import word_count
from cabcarbon.llm.frames import join_groups, named, unique_column_name
from cabcarbon.sources.scratch import materialize

# Each source is first aggregated into 2^12 sampling key ranges, so only one range needs sorting.
RANGE_BITS = 12


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: budget as a multiple of the corpus size, epoch limit and sampling seed."""

    budget: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs <= 0:
            raise ValueError(
                "The budget must not be negative, and max_epochs must be positive"
            )

    def lot(self) -> Column:
        """Return the sampling key that orders documents for their source's final partial epoch."""
        return F.xxhash64(F.lit(self.seed), "doc_id", "text")


def water_fill(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``target`` word count to a materialized table of ``source_size`` and ``weight``.

    If the budget exceeds the sum of the caps, every source with a positive weight gets its cap.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(config.max_epochs)
    budget = (sources.agg(F.sum("source_size")).first()[0] or 0) * config.budget
    weighted = sources.filter(weight > 0)
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        capped_words, uncapped_weight = weighted.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        if not uncapped_weight:
            return sources.withColumn("target", F.when(weight > 0, cap).otherwise(0.0))
        next_level = (budget - (capped_words or 0.0)) / uncapped_weight
        if next_level <= level:
            return sources.withColumn("target", F.least(weight * level, cap))
        level = next_level


def _compute_sampling_cutoffs(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find each source's key cutoff, ``last_lot``, that samples closest to ``remainder`` words."""
    doc_sizes = doc_sizes.withColumn("range", F.shiftright("lot", 64 - RANGE_BITS))

    def words_before(order_col: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - F.col("size")

    range_sizes = doc_sizes.groupBy("source", "range").agg(F.sum("size").alias("size"))
    cutoff_ranges = materialize(
        join_groups(range_sizes, targets, ["source"], salt_by="range")
        .withColumn("missing", F.col("remainder") - words_before("range"))
        .filter("missing > 0 AND missing <= size")
        .select("source", "range", "missing"),
        "mix-ranges",
    )
    is_sampled = F.col("before") + F.col("size") / 2 <= F.col("missing")
    return (
        join_groups(doc_sizes, cutoff_ranges, ["source", "range"])
        .filter("missing IS NOT NULL")
        .groupBy("source", "missing", "lot")
        .agg(F.sum("size").alias("size"))
        .withColumn("before", words_before("lot"))
        .groupBy("source")
        .agg(
            F.coalesce(F.max(F.when(is_sampled, F.col("lot"))), F.min("lot") - 1).alias(
                "last_lot"
            )
        )
    )


def _compute_doc_sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    size = word_count(F.col("text"))
    return materialize(
        docs.select("doc_id", "source", size.alias("size"), config.lot().alias("lot")),
        "sizes",
    )


def _join_on_source(left: DataFrame, right: DataFrame) -> DataFrame:
    right = right.withColumnRenamed("source", "same")
    return left.join(right, F.col("source").eqNullSafe(F.col("same")), "left").drop(
        "same"
    )


def _build_source_plans(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Build a ``plan`` struct per ``source``: size, target, full epochs and sampling cutoff."""
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    clean_weight = F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
    sources = materialize(
        _join_on_source(source_sizes, weights).withColumn("weight", clean_weight),
        "sources",
    )
    targets = (
        water_fill(sources, config)
        .withColumn(
            "whole", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .withColumn("remainder", F.expr("target - whole * source_size"))
    )
    plans = _join_on_source(targets, _compute_sampling_cutoffs(doc_sizes, targets))
    plan = F.struct("source_size", "target", "whole", "last_lot")
    return materialize(plans.select("source", plan.alias("plan")), "mix-plan")


def _copy_count(plan: Column, sampling_key: Column) -> Column:
    return (
        plan["whole"] + F.when(sampling_key <= plan["last_lot"], 1).otherwise(0)
    ).cast("int")


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute each document's copy count in the mix, given a table of ``source`` and ``weight``.

    Returns one row per input row with ``doc_id``, ``size`` in words, its source's ``source_size``
    and ``target``, the words ``taken``, ``source`` and ``copies``. Each source's total is within
    half a document of its target.

    Null is treated as a regular source. A source with no words or no positive weight contributes
    nothing. Null and empty texts have size 0, and long texts are never truncated. Duplicate rows
    are counted separately but sampled together. Other columns are ignored, and empty input gives an
    empty plan.
    """
    doc_sizes = _compute_doc_sizes(docs, config)
    doc_plans = join_groups(
        doc_sizes, _build_source_plans(doc_sizes, weights, config), ["source"]
    )
    copies = _copy_count(F.col("plan"), F.col("lot"))
    return doc_plans.select(
        "doc_id",
        "size",
        "plan.source_size",
        "plan.target",
        (copies * F.col("size")).alias("taken"),
        "source",
        copies.alias("copies"),
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Replicate each row by its copy count from ``plan_mix``, preserving all columns."""
    plan_col = unique_column_name(docs, "plan")
    copy_col = unique_column_name(docs, "copy")
    plans = _build_source_plans(
        _compute_doc_sizes(docs, config), weights, config
    ).withColumnRenamed("plan", plan_col)
    copies = F.explode(
        F.array_repeat(F.lit(True), _copy_count(F.col(plan_col), config.lot()))
    )
    replicated = join_groups(docs, plans, ["source"]).withColumn(copy_col, copies)
    return replicated.select(*map(named, docs.columns))
