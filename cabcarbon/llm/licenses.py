"""Finding license notices in texts of any length, with built-in functions only.

A notice is a tiny part of a document, so the two are never similar as wholes. Texts are therefore
cut into short overlapping windows of shingles, and templates into segments short enough to lie in
one window wherever they occur. MinHash bands of the windows retrieve templates, and the share of a
template's shingles that the text really holds then decides.
"""

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabcarbon.llm.expressions import bind_once, map_sliding_windows, shingles
from cabcarbon.llm.license_notices import LICENSE_TEMPLATES, Template
from cabcarbon.operators.joins import broadcast_if_small
from cabcarbon.sources.literals import create_literal_df
from cabcarbon.sources.scratch import materialize

TOKEN_PATTERN = r"[\p{L}\p{N}]+"
HASH_BITS = 31
HASH_MASK = (1 << HASH_BITS) - 1


@dataclass(frozen=True)
class LicenseScanConfig:
    """What counts as a match, and how it is searched; ``window`` and ``stride`` count shingles."""

    containment: float = 0.8
    miss_probability: float = 1e-4
    shingle_words: int = 3
    window: int = 12
    stride: int = 8
    rows_per_band: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride < self.window:
            raise ValueError(
                "Windows must overlap: the stride lies between 0 and the window"
            )
        if not (0 < self.containment <= 1 and 0 < self.miss_probability < 1):
            raise ValueError("Containment and miss probability lie between 0 and 1")

    @property
    def segment(self) -> int:
        """The most adjacent shingles that are sure to lie in one window."""
        return self.window - self.stride + 1

    def bands(self, segment_sizes: Sequence[int]) -> int:
        """How many bands retrieve a matching passage, but for ``miss_probability``.

        Such a passage holds the required share of at least one segment. That bounds the Jaccard
        similarity of the segment and its window from below, and so the chance of each band.
        """

        def similarity(size: int) -> float:
            shared = math.ceil(self.containment * size)
            return shared / (self.window + size - shared)

        collision = min(map(similarity, segment_sizes)) ** self.rows_per_band
        return math.ceil(math.log(self.miss_probability) / math.log1p(-collision))


def _tokenize() -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(TOKEN_PATTERN), 0
    )


def _shingles(scan: LicenseScanConfig) -> Column:
    return bind_once(_tokenize(), lambda tokens: shingles(tokens, scan.shingle_words))


def _explode_windows(scan: LicenseScanConfig, width: int, stride: int) -> Column:
    """One row for each window of a text's shingle hashes; the last ends with the text."""

    def hashed(tokens: Column) -> Column:
        return map_sliding_windows(
            tokens,
            scan.shingle_words,
            lambda *run: F.xxhash64(*run).bitwiseAND(HASH_MASK),
        )

    def cut(hashes: Column) -> Column:
        last = F.greatest(F.size(hashes) - width, F.lit(0))
        starts = F.sequence(F.lit(0), last + (stride - 1), F.lit(stride))
        windows = F.transform(
            starts, lambda at: F.slice(hashes, F.least(at, last) + 1, width)
        )
        return F.when(F.size(hashes) > 0, windows)

    return F.explode(bind_once(bind_once(_tokenize(), hashed), cut)).alias("window")


def _band_keys(
    windows: DataFrame, owner: str, scan: LicenseScanConfig, bands: int
) -> DataFrame:
    """One ``band_key`` per window and band.

    The hashes of a window become plain columns and the bands become rows, so that all minima are
    taken in one small loop of generated code.
    """
    draw = random.Random(scan.seed)

    def coefficients() -> Column:
        drawn = [draw.getrandbits(HASH_BITS) | 1 for _ in range(bands)]
        return F.lit(drawn).cast("array<long>")

    rows = range(scan.rows_per_band)
    names = [f"{part}_{row}" for row in rows for part in ("factor", "offset")]
    functions = F.arrays_zip(*(coefficients().alias(name) for name in names))
    places = [f"shingle_{at}" for at in range(scan.window)]
    spread = windows.select(
        owner,
        *(
            F.coalesce(F.get("window", at), F.get("window", 0), F.lit(0)).alias(place)
            for at, place in enumerate(places)
        ),
    )

    def minimum(row: int) -> Column:
        factor = F.col(f"factor_{row}")
        offset = F.col(f"offset_{row}")
        return F.least(
            *((factor * F.col(at) + offset).bitwiseAND(HASH_MASK) for at in places)
        )

    key = F.shiftleft("factor_0", HASH_BITS)
    for row in rows:
        key = key.bitwiseXOR(minimum(row))
    # A key that cannot be null spares the join a null check, which would compute it twice.
    return spread.select("*", F.inline(functions)).select(
        owner, F.coalesce(key, F.lit(0)).alias("band_key")
    )


def retrieve_templates(
    docs: DataFrame, templates: DataFrame, scan: LicenseScanConfig
) -> DataFrame:
    """The distinct pairs of ``doc_id`` and ``template`` that collide in some band."""
    segments = templates.select(
        "template", _explode_windows(scan, scan.segment, scan.segment)
    )
    sizes = segments.select(F.size(F.array_distinct("window"))).distinct().collect()
    bands = scan.bands([size for (size,) in sizes] or [scan.segment])
    index = materialize(
        _band_keys(segments, "template", scan, bands).distinct(), "license-index"
    )
    windows = docs.select("doc_id", _explode_windows(scan, scan.window, scan.stride))
    probes = _band_keys(windows, "doc_id", scan, bands)
    return (
        probes.join(broadcast_if_small(index), "band_key").drop("band_key").distinct()
    )


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = LICENSE_TEMPLATES,
    scan: LicenseScanConfig = LicenseScanConfig(),
) -> DataFrame:
    """One row for each template that a document holds, whatever its case and punctuation.

    Returns ``doc_id``, ``template``, ``license`` and ``containment``, the share of the template's
    distinct shingles that are in the text. A share exactly at the threshold matches.

    Null and empty texts match nothing, and long ones are scanned whole. Rows that share an id, null
    included, count as one document with the best share among them. Other columns are ignored, and
    an empty table gives an empty result. A template shorter than a shingle is an error.
    """
    schema = StructType.fromDDL("template string, license string, text string")
    known = create_literal_df(docs.sparkSession, templates, schema)
    wanted = known.select(
        "template", "license", F.array_distinct(_shingles(scan)).alias("wanted")
    )
    if too_short := wanted.filter("size(wanted) = 0").first():
        raise ValueError(
            f"Template {too_short.template} has under {scan.shingle_words} words"
        )
    candidates = materialize(
        retrieve_templates(docs, known, scan)
        .groupBy(F.col("doc_id").alias("candidate"))
        .agg(F.collect_list("template").alias("templates")),
        "license-candidates",
    )
    retrieved = docs.select("doc_id", "text").join(
        broadcast_if_small(candidates), F.col("doc_id").eqNullSafe(F.col("candidate"))
    )
    share = F.size(F.array_intersect("held", "wanted")) / F.size("wanted")
    return (
        retrieved.select("doc_id", "templates", _shingles(scan).alias("held"))
        .select("doc_id", "held", F.explode("templates").alias("template"))
        .join(broadcast_if_small(wanted), "template")
        .groupBy("doc_id", "template", "license")
        .agg(F.max(share).alias("containment"))
        .filter(F.col("containment") >= scan.containment)
    )
