"""Quality rules whose thresholds adapt to each language and source.

Each signal is summarised per language and source in a DDSketch (Masson et al., 2019): a histogram
with geometrically growing buckets. Sketches merge by adding counts, so the quantiles do not depend
on how the corpus is partitioned. A document is rejected if a signal is an outlier relative to its
group's interquartile range (IQR). Unlike a percentile cutoff, this rejects nothing in a clean group.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.llm.expressions import WORD_PATTERN, bind_once, shingles, words
from cabcarbon.llm.frames import join_groups, unique_column_name
from cabcarbon.operators.joins import broadcast_if_small
from cabcarbon.sources.scratch import materialize

GROUP_KEYS = ("lang", "source")
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5

# Too short or too repetitive to be prose in any group.
FAILS_BASE_RULES = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

# Buckets are 2% wide, so quantiles are within 1%. Values below the minimum share the lowest bucket.
BUCKET_GROWTH = 1.02
MIN_SKETCH_VALUE = 1e-9

# When the IQR is near zero, the spread is measured from the upper quartile to this quantile.
TAIL_QUANTILE = 0.95


@dataclass(frozen=True)
class QualityRule:
    """A quality signal, as SQL over a document's counts, and whether to also reject low outliers.

    ``least_spread`` is the fallback for the IQR when nearly all documents in a group have the same
    value, for example when they contain no symbols.

    Rates of rare events set ``grain``: SQL for the increment from a single event. Their fallback is
    the larger of the group's tail width and the document's sampling error, so an isolated event
    does not cause a rejection. ``least_spread`` then only caps both, because the tail may itself
    consist of low-quality documents.
    """

    name: str
    signal: str
    least_spread: float
    reject_low: bool = False
    grain: str | None = None


RULES = (
    QualityRule(
        "word_length", "word_chars / n_words", least_spread=0.4, reject_low=True
    ),
    QualityRule(
        "symbols", "n_symbols / word_chars", least_spread=0.006, grain="1 / word_chars"
    ),
    QualityRule(
        "duplicate_lines",
        "n_dup_lines / n_lines",
        least_spread=0.08,
        grain="1 / n_lines",
    ),
    QualityRule(
        "repeated_words",
        "n_repeat_words / n_words",
        least_spread=0.03,
        grain=f"{2 * REPEAT_WINDOW} / n_words",
    ),
)


@dataclass(frozen=True)
class QualityPolicy:
    """The rules to apply, the IQR multiplier for outlier fences, and the minimum group size."""

    rules: Sequence[QualityRule] = RULES
    spreads: float = 6.0
    least_documents: int = 50


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated windows, sorting to make duplicates adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                *(F.get(sorted_windows, i + offset)["window"] for offset in (-1, 1))
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)

    indexed_windows = F.transform(
        windows, lambda window, i: F.struct(window.alias("window"), i.alias("start"))
    )
    has_duplicates = F.size(F.array_distinct(windows)) < F.size(windows)
    starts = bind_once(F.sort_array(indexed_windows), find_duplicate_starts)
    return F.when(has_duplicates, bind_once(starts, count_covered_words)).otherwise(0)


def count_signals(docs: DataFrame) -> DataFrame:
    """Return each document's group keys and the counts used by its signals, in a single scan."""

    def compute_word_stats(tokens: Column) -> Column:
        return F.struct(
            F.size(tokens).alias("all"),
            F.length(F.concat_ws("", tokens)).alias("chars"),
            bind_once(shingles(tokens, REPEAT_WINDOW), _count_repeated_words).alias(
                "repeated"
            ),
        )

    def compute_line_stats(doc_lines: Column) -> Column:
        duplicate_count = F.size(doc_lines) - F.size(F.array_distinct(doc_lines))
        return F.struct(
            F.size(doc_lines).alias("all"), duplicate_count.alias("repeated")
        )

    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    stats = docs.select(
        "doc_id",
        *GROUP_KEYS,
        bind_once(words(text), compute_word_stats).alias("words"),
        bind_once(lines, compute_line_stats).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)).alias("symbols"),
    )
    fields = {
        "n_words": "words.all",
        "word_chars": "words.chars",
        "n_symbols": "symbols",
        "n_dup_lines": "lines.repeated",
        "n_repeat_words": "words.repeated",
        "n_lines": "lines.all",
    }
    return stats.select(
        "doc_id",
        *GROUP_KEYS,
        *(F.col(field).cast("long").alias(name) for name, field in fields.items()),
    ).withColumn("base_failed", F.expr(FAILS_BASE_RULES))


def sketch_signals(
    counts: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Build sketches: count ``documents`` passing the base rules per group, ``rule`` and ``bucket``."""
    signals = F.create_map(
        *(c for rule in rules for c in (F.lit(rule.name), F.expr(rule.signal)))
    )
    bucket = F.ceil(
        F.ln(F.greatest("value", F.lit(MIN_SKETCH_VALUE))) / math.log(BUCKET_GROWTH)
    )
    return (
        counts.filter("NOT base_failed")
        .select(*GROUP_KEYS, F.explode(signals).alias("rule", "value"))
        .groupBy(*GROUP_KEYS, "rule", bucket.alias("bucket"))
        .agg(F.count("*").alias("documents"))
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """Merge sketches with the same ``keys``, across groups or across batches."""
    return sketches.groupBy(*keys, "rule", "bucket").agg(
        F.sum("documents").alias("documents")
    )


def _compute_fences(
    sketches: DataFrame, keys: Sequence[str], policy: QualityPolicy, min_docs: int
) -> DataFrame:
    """Compute the outlier ``fence`` for each merged sketch with at least ``min_docs`` documents."""
    sketch_window = Window.partitionBy(*keys, "rule")
    cumulative_counts = merge_sketches(sketches, keys).withColumns(
        {
            "reached": F.sum("documents").over(sketch_window.orderBy("bucket")),
            "total": F.sum("documents").over(sketch_window),
        }
    )

    def estimate_quantile(q: float) -> Column:
        bucket = F.min(F.when(F.col("reached") >= q * F.col("total"), F.col("bucket")))
        return 2 * F.pow(F.lit(BUCKET_GROWTH), bucket) / (1 + BUCKET_GROWTH)

    def get_min_spread(rule: QualityRule) -> Column:
        # Values within a bucket are indistinguishable, so the tail is at least one bucket wide.
        tail_width = BUCKET_GROWTH * F.col("tail") - F.col("upper")
        return (
            F.least(tail_width, F.lit(rule.least_spread))
            if rule.grain
            else F.lit(rule.least_spread)
        )

    min_spreads = F.create_map(
        *(c for r in policy.rules for c in (F.lit(r.name), get_min_spread(r)))
    )
    margin = policy.spreads * F.greatest(
        F.expr("upper - lower"), min_spreads[F.col("rule")]
    )
    low = F.col("lower") - margin
    high = F.col("upper") + margin
    fence = F.struct(low.alias("low"), high.alias("high"), "upper")
    quantiles = {"lower": 0.25, "upper": 0.75, "tail": TAIL_QUANTILE}
    return (
        cumulative_counts.filter(F.col("total") >= min_docs)
        .groupBy(*keys, "rule")
        .agg(*(estimate_quantile(q).alias(name) for name, q in quantiles.items()))
        .select(*keys, "rule", fence.alias("fence"))
    )


def adaptive_thresholds(
    sketches: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return a ``fences`` map per group, from each rule to its ``low`` and ``high`` thresholds.

    A group with too few documents falls back to its language's fences, then to the corpus-wide ones.
    The ``upper_quartiles`` map holds the baselines for the high thresholds.
    """
    resolved = (
        sketches.select(*GROUP_KEYS, "rule")
        .distinct()
        .withColumn("chosen", F.lit(None))
    )
    for keys in (GROUP_KEYS, GROUP_KEYS[:1], ()):
        fences = _compute_fences(
            sketches, keys, policy, policy.least_documents if keys else 0
        )
        fences = fences.select(F.struct(*keys, "rule").alias("sketch"), "fence")
        resolved = resolved.join(
            fences, F.struct(*keys, "rule") == F.col("sketch"), "left"
        ).select(*GROUP_KEYS, "rule", F.coalesce("chosen", "fence").alias("chosen"))

    def collect_by_rule(value: Column) -> Column:
        return F.map_from_entries(F.collect_list(F.struct("rule", value)))

    return resolved.groupBy(*GROUP_KEYS).agg(
        collect_by_rule(F.col("chosen").dropFields("upper")).alias("fences"),
        collect_by_rule(F.col("chosen.upper")).alias("upper_quartiles"),
    )


def assess_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the ``count_signals`` columns, ``broken_rules`` and a ``kept`` flag for each row.

    Null and empty texts have no words and fail the base rules; long texts are not truncated. A null
    language or source forms its own group. A value exactly on a threshold passes. Duplicate rows
    are each counted and get the same result, with or without an id. Other columns are ignored, and
    empty input produces empty output.
    """
    counts = materialize(count_signals(docs), "signals")
    sketches = materialize(sketch_signals(counts, policy.rules), "sketches")
    thresholds = materialize(adaptive_thresholds(sketches, policy), "thresholds")

    def flag_violation(rule: QualityRule) -> Column:
        value = F.expr(rule.signal)
        fence = F.col("fences")[rule.name]
        high = fence["high"]
        if rule.grain:
            max_error = F.lit(rule.least_spread)
            sampling_error = F.least(F.sqrt(max_error * F.expr(rule.grain)), max_error)
            high = F.greatest(
                high,
                F.col("upper_quartiles")[rule.name] + policy.spreads * sampling_error,
            )
        is_outlier = (value > high) | (F.lit(rule.reject_low) & (value < fence["low"]))
        return F.when(F.col("base_failed"), None).when(is_outlier, rule.name)

    return (
        join_groups(counts, thresholds, GROUP_KEYS)
        .withColumn(
            "broken_rules", F.array_compact(F.array(*map(flag_violation, policy.rules)))
        )
        .withColumn("kept", F.expr("NOT base_failed AND size(broken_rules) = 0"))
        .drop("fences", "upper_quartiles")
    )


def drop_low_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all their columns.

    The join key combines the id and a content hash, so a valid row is kept even if a rejected row
    has the same id or both ids are null.
    """
    content_hash = F.xxhash64("text", F.to_json(F.struct(*GROUP_KEYS)))
    join_key = F.struct(F.col("doc_id").alias("id"), content_hash.alias("content"))
    rejected_key_col = unique_column_name(docs, "rejected")
    assessed = assess_quality(docs.withColumn("doc_id", join_key), policy)
    rejected_keys = (
        assessed.filter("NOT kept")
        .select(F.col("doc_id").alias(rejected_key_col))
        .distinct()
    )
    rejected_lookup = broadcast_if_small(materialize(rejected_keys, "rejected"))
    return docs.join(rejected_lookup, join_key == F.col(rejected_key_col), "left_anti")
