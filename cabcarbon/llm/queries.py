"""Queries that run each corpus operator with production settings on the tables in a folder.

Where DuckDB can compute a result by brute force, the reference SQL follows the query.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.llm.expressions import WORD_PATTERN
from cabcarbon.llm.frames import add_global_row_number, read_table
from cabcarbon.llm.grid_join import find_near_duplicate_vectors
from cabcarbon.llm.katz import fit_katz
from cabcarbon.llm.katz_scoring import score_katz
from cabcarbon.llm.license_notices import LICENSE_TEMPLATES
from cabcarbon.llm.licenses import find_licenses
from cabcarbon.llm.minhash import find_near_duplicates
from cabcarbon.llm.mixing import MixConfig, plan_mix
from cabcarbon.llm.pieces import PieceCodec
from cabcarbon.llm.quality import assess_quality
from cabcarbon.llm.sharding import assign_shards, write_shards
from cabcarbon.llm.toxicity import THRESHOLD, ToxicityModel, fit_from_labels
from cabcarbon.sources.scratch import create_scratch_folder
from cabcarbon.sources.storage import join, escape_glob

MIX = MixConfig(budget=1.0, max_epochs=3.0)
WEIGHT_CYCLE = (5, 2, 1)
SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
TOXICITY_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7
HELD_OUT_FOLD = 2


def held_out(num_folds: int) -> Column:
    """Return whether a document is in the one fold, out of ``num_folds``, excluded from training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    return fold.eqNullSafe(HELD_OUT_FOLD)


def train_toxicity_model(docs: DataFrame, folder: str) -> ToxicityModel:
    """Train a classifier on the documents that are not held out, using the labels in ``folder``."""
    labels = read_table(docs.sparkSession, folder, "labels")
    is_train = ~held_out(TOXICITY_FOLDS)
    return fit_from_labels(docs.filter(is_train), labels.filter(is_train))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter to evaluate the classifier."""
    docs = read_table(spark, folder, "documents")
    scored = train_toxicity_model(docs, folder).score(docs)
    return scored.select(
        "doc_id",
        held_out(TOXICITY_FOLDS).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document with its detected licenses and the templates that matched.

    Rows with the same id, including null, each get the union of their licenses.
    """
    docs = read_table(spark, folder, "documents")
    matches = (
        find_licenses(docs)
        .groupBy(F.col("doc_id").alias("found_id"))
        .agg(
            F.sort_array(F.collect_set("license")).alias("licenses"),
            F.sort_array(F.collect_set("template")).alias("templates"),
            F.max("containment").alias("containment"),
        )
    )
    arrays = {name: F.coalesce(name, F.array()) for name in ("licenses", "templates")}
    same_id = F.col("doc_id").eqNullSafe(F.col("found_id"))
    return (
        docs.select("doc_id")
        .join(matches, same_id, "left")
        .drop("found_id")
        .withColumns(arrays)
    )


LICENSE_REPORT_SQL = rf"""
WITH notices(template, license, text) AS (
    VALUES {", ".join(f"($${name}$$, $${spdx}$$, $${text}$$)" for name, spdx, text in LICENSE_TEMPLATES)}
),
tokens AS (
    SELECT *, regexp_extract_all(lower(text), '[\pL\pN]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT * FROM notices)
),
shingles AS (
    SELECT DISTINCT doc_id, template, license,
        unnest([words[n:n + 2] FOR n IN range(1, len(words) - 1)]) AS shingle
    FROM tokens
),
wanted AS (
    SELECT *, count(*) OVER (PARTITION BY template) AS size FROM shingles WHERE template IS NOT NULL
),
matches AS (
    SELECT held.doc_id, wanted.template, wanted.license, count(*) / min(size) AS share
    FROM shingles AS held JOIN wanted USING (shingle)
    WHERE held.template IS NULL GROUP BY ALL HAVING share >= 0.8
)
SELECT documents.doc_id, list_sort(list_distinct(list(license))) AS licenses,
    list_sort(list_distinct(list(template))) AS templates, max(share) AS containment
FROM documents LEFT JOIN matches ON documents.doc_id IS NOT DISTINCT FROM matches.doc_id
GROUP BY documents.doc_id
"""


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return PieceCodec(spark).encode_and_verify(read_table(spark, folder, "documents"))


def build_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign the repeating weights 5, 2, 1 to sources in code point order, nulls last."""
    sources = add_global_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "rank"
    )
    weight = F.get(
        F.lit(list(WEIGHT_CYCLE)), (F.col("rank") % len(WEIGHT_CYCLE)).cast("int")
    )
    return sources.select("source", weight.alias("weight"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan the words to sample per document for a corpus-sized mix of at most three epochs."""
    docs = read_table(spark, folder, "documents")
    return plan_mix(docs, build_cyclic_weights(docs), MIX)


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's position among 40 shuffled shards balanced by row count.

    Full documents are written to the shards; sizes and checksums come from the text read back.
    """
    shards_path = join(create_scratch_folder(spark, "shards"), "rows")
    sharded = assign_shards(read_table(spark, folder, "documents"), SHARDS)
    write_shards(sharded, shards_path)
    written = spark.read.schema(sharded.schema).parquet(escape_glob(shards_path))
    size = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
        + RECORD_OVERHEAD_BYTES
    )
    return written.select(
        "doc_id",
        size.alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a Katz model, holding out one seventh."""
    docs = read_table(spark, folder, "documents")
    is_held_out = held_out(LANGUAGE_MODEL_FOLDS)
    model = fit_katz(docs.filter(~is_held_out), create_scratch_folder(spark, "katz"))
    return score_katz(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 over 5-word shingles."""
    return find_near_duplicates(read_table(spark, folder, "documents"))


# Connected components CTEs. Must follow `nodes` (id) and the bidirectional `links` (id, other).
COMPONENTS = """
reached(id, lower_id) AS (
    SELECT id, id FROM nodes
    UNION SELECT other, lower_id FROM reached JOIN links USING (id) WHERE lower_id < other
),
components AS (SELECT id, min(lower_id) AS component_id FROM reached GROUP BY id)"""

NEAR_DUPLICATE_DOCUMENTS_SQL = rf"""
WITH RECURSIVE tokens AS MATERIALIZED (
    SELECT doc_id, translate(text, '{ascii_uppercase}', '{ascii_lowercase}') AS lowered,
        regexp_extract_all(lowered, '{WORD_PATTERN}') AS words
    FROM documents
),
nodes AS (
    SELECT doc_id AS id,
        coalesce(list_distinct([
            array_to_string(words[n:n + 4], ' ')
            FOR n IN range(1, len(words) + 1) IF n = 1 OR n + 4 <= len(words)
        ]), []) AS shingles
    FROM tokens
),
held AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes),
links AS (
    SELECT a.id, b.id AS other FROM held AS a JOIN held AS b USING (shingle)
    GROUP BY a.id, b.id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), {COMPONENTS}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, id = component_id AS kept
FROM nodes JOIN components USING (id)
"""


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's neighbor count and cluster at a cosine similarity threshold of 0.9."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


NEAR_DUPLICATE_EMBEDDINGS_SQL = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector)
        AND len([x FOR x IN vector IF x <> 0]) > 0
),
links AS (
    SELECT a.id, b.id AS other FROM usable AS a JOIN usable AS b
    ON a.id <> b.id AND list_cosine_similarity(a.vector, b.vector) >= 0.9
), {COMPONENTS}
SELECT id AS vec_id, count(other) AS n_links, component_id, id = component_id AS kept
FROM components LEFT JOIN links USING (id) GROUP BY ALL
"""


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts and quality result, with thresholds per language and source."""
    return assess_quality(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )
