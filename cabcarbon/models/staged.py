"""A stagewise regression model in which each lookup table corrects the preceding stages.

Trip features are categorical: zones, routes, hours and distance bins. Each stage therefore groups
the training rows by a few keys and stores the median or mean residual per group. Fitting a stage
takes one aggregation and applying it takes one join. Medians make the model robust to faulty meter
readings, and null or unseen keys get no correction.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabcarbon.errors import MissingInputError
from cabcarbon.operators.joins import broadcast_if_small
from cabcarbon.operators.ranking import compute_binned_quantiles
from cabcarbon.sources.storage import Storage, join
from cabcarbon.sources.table import Table

MANIFEST = "model.json"

# Bin width for log-scale medians, equivalent to a relative precision of 0.2%.
LOG_RESOLUTION = 0.002


@dataclass(frozen=True)
class Stage:
    """Configuration for one lookup table of a model.

    A group of n rows has weight n / (n + ``prior_rows``) and is dropped if n < ``min_rows``.
    If ``takeover`` is above 0, the group's median or mean target is blended into the estimate with
    at most that weight, instead of adding a residual correction.
    """

    keys: tuple[str, ...]
    prior_rows: float = 0.0
    takeover: float = 0.0
    min_rows: int = 1


@dataclass(frozen=True)
class ModelSpec:
    """A model's ``target`` column, initial estimate ``start``, stages and use of median or mean."""

    target: str
    start: float
    stages: tuple[Stage, ...]
    by_median: bool = True


def _fit_stage(predictions: DataFrame, stage: Stage, spec: ModelSpec) -> DataFrame:
    """Compute each group's multiplier (``keep``) and offset (``shift``) for the estimate."""
    valid_df = predictions.dropna(subset=[*stage.keys, spec.target])
    target = F.col(spec.target)
    value = target if stage.takeover else target - F.col("estimate")
    if spec.by_median:
        group_stats = compute_binned_quantiles(
            valid_df, stage.keys, value, LOG_RESOLUTION
        )
    else:
        group_stats = valid_df.groupBy(*stage.keys).agg(F.count("*"), F.avg(value))
    weight = (
        (stage.takeover or 1.0) * F.col("rows") / (F.col("rows") + stage.prior_rows)
    )
    multiplier = 1 - weight if stage.takeover else F.lit(1.0)
    return (
        group_stats.toDF(*stage.keys, "rows", "typical")
        .filter(F.col("rows") >= stage.min_rows)
        .select(
            *stage.keys,
            multiplier.alias("keep"),
            (weight * F.col("typical")).alias("shift"),
        )
    )


def _apply_stage(predictions: DataFrame, lookup: DataFrame) -> DataFrame:
    join_keys = [name for name in lookup.columns if name not in ("keep", "shift")]
    corrected = F.expr("estimate * coalesce(keep, 1D) + coalesce(shift, 0D)")
    joined = predictions.drop("keep", "shift").join(lookup, join_keys, "left")
    return joined.withColumn("estimate", corrected)


def fit(train_df: DataFrame, spec: ModelSpec, model_dir: str) -> None:
    """Fit and save a model. Every stage scans ``train_df`` once, so materialize it first."""
    spark = train_df.sparkSession
    # Keep the manifest empty until the end, so an interrupted refit cannot be loaded as complete.
    Storage(spark).write_text(join(model_dir, MANIFEST), "")
    predictions = train_df.withColumn("estimate", F.lit(spec.start))
    table_schemas = {}
    for stage_number, stage in enumerate(spec.stages, start=1):
        table = Table(spark, join(model_dir, f"stage_{stage_number}"))
        lookup = table.replace(_fit_stage(predictions, stage, spec))
        table_schemas[table.name] = lookup.schema.jsonValue()
        predictions = _apply_stage(predictions, broadcast_if_small(lookup))
    manifest = {"target": spec.target, "start": spec.start, "tables": table_schemas}
    Storage(spark).write_text(join(model_dir, MANIFEST), json.dumps(manifest))


@dataclass(frozen=True)
class StagedModel:
    """A saved model, ready to score rows."""

    start: float
    stages: Sequence[DataFrame]

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load the model that ``fit`` saved in ``model_dir``."""
        manifest_json = Storage(spark).read_text(join(model_dir, MANIFEST))
        if not manifest_json:
            raise MissingInputError(f"No finished model in {model_dir}")
        manifest = json.loads(manifest_json)
        tables = [
            Table(spark, join(model_dir, name), StructType.fromJson(table_schema))
            for name, table_schema in manifest["tables"].items()
        ]
        return cls(
            manifest["start"], [broadcast_if_small(table.read()) for table in tables]
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the model's prediction as the ``estimate`` column.

        Also add ``baseline``, the prediction of the first stage alone, and ``is_familiar``, which
        is true if the row's key is in that stage's lookup table.
        """
        first_stage, *remaining_stages = self.stages
        scored = _apply_stage(df.withColumn("estimate", F.lit(self.start)), first_stage)
        scored = scored.withColumns(
            {"baseline": F.col("estimate"), "is_familiar": F.col("shift").isNotNull()}
        )
        for lookup in remaining_stages:
            scored = _apply_stage(scored, lookup)
        return scored.drop("keep", "shift")
