"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage's output is materialized as Parquet before the next stage reads it. ``sf_dir`` is the
directory containing the ``documents`` and ``labels`` tables.

Every stage processes long texts without truncation and returns empty output for empty input. All
but the last preserve their input columns, regardless of column names.
"""

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.llm.frames import read_table
from cabcarbon.llm.minhash import drop_near_duplicates
from cabcarbon.llm.mixing import mix_sources
from cabcarbon.llm.pieces import PieceCodec
from cabcarbon.llm.quality import drop_low_quality
from cabcarbon.llm.queries import MIX, build_cyclic_weights, train_toxicity_model
from cabcarbon.llm.toxicity import drop_toxic
from cabcarbon.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules for their language and source.

    Null and empty texts are dropped. A null language or source forms its own group, values equal to
    a threshold pass, and rows sharing an id (including null) are each evaluated on their own text.
    """
    return drop_low_quality(docs)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a model from the confirmed toxic documents in ``docs`` and drop rows scored as toxic.

    Each row is scored on its text alone and is also dropped if its score equals the threshold. Null
    text is scored as empty text. If no document is confirmed toxic, all rows are kept.
    """
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    Identical rows are deduplicated. Texts without words and rows with a null id are not clustered.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share; upsampled copies keep their id.

    A null source sorts last, and null or empty texts have zero weight. Rows with the same id and
    text are sampled the same number of times.
    """
    return mix_sources(docs, build_cyclic_weights(docs), MIX)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids and verify that they decode to the original text.

    Each duplicate gets its own output row. Null text yields null ids; empty text, an empty array.
    """
    return PieceCodec(spark).encode_and_verify(docs)


PIPELINE_STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("minhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the encoded training mix."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
