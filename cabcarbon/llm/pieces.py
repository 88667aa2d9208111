"""SentencePiece encoding and decoding, with very long documents distributed across tasks.

A document is split into chunks at fixed offsets, even mid-word. Each chunk yields a transfer matrix
between its boundary states, a max-plus scan of the matrices selects the state at every boundary,
and each chunk is then encoded independently. A single-chunk document has only one state at each
end, so it is encoded directly.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabcarbon.llm.blocks import split_batch, iter_text_blocks
from cabcarbon.llm.frames import named
from cabcarbon.llm.piece_lattice import Lattice, find_best_states
from cabcarbon.operators.joins import broadcast_if_small
from cabcarbon.sources.scratch import materialize

CHUNK_CHARACTERS = 16_384

# Block sizes within a task: bytes of text for encoding, number of token ids for decoding.
BLOCK_BYTES = 2 << 20
DECODED_IDS = 1 << 20

Batches = Iterator[pa.RecordBatch]


def _extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(columns_ddl)])


class PieceCodec:
    """Encodes and decodes DataFrames using a unigram or BPE model with byte fallback.

    ``chunk_characters`` only controls how long documents are split; it does not affect token ids.
    """

    def __init__(
        self,
        spark: SparkSession,
        model_path: str | None = None,
        chunk_characters: int = CHUNK_CHARACTERS,
    ) -> None:
        lattice = Lattice.load(model_path)
        if chunk_characters < 2 * lattice.longest:
            raise ValueError(
                "A chunk must be at least twice as long as the longest piece"
            )
        self._shared = spark.sparkContext.broadcast(tuple(lattice))
        self._size = chunk_characters

    def encode(self, docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return each row's ``doc_id``, the ``keep`` columns and the token ``ids`` of its full text.

        Null text gives null ids and empty text gives an empty array. Duplicate rows and rows with a
        null id are preserved. Other columns are ignored, and empty input gives empty output. If a
        unigram model scores two encodings equally, either may be returned.
        """
        short_df, long_df = self._by_length(docs, keep)
        encoded = self._trace(short_df, normalize=True).union(
            self._encode_in_chunks(long_df)
        )
        return encoded.select("row.*", "ids")

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode the ``ids`` column into the ``text`` column, preserving all other columns.

        The result is the text as normalized by the model: its whitespace marker, U+2581, decodes to
        a space. Null ids give null, and out-of-vocabulary ids decode as the unknown token.
        """
        lattice_bc = self._shared
        df = encoded.drop("text")

        def decode_batches(batches: Batches) -> Batches:
            for batch in batches:
                for block in split_batch(
                    batch, pc.list_value_length(batch["ids"]), DECODED_IDS
                ):
                    yield block.append_column(
                        "text", Lattice(*lattice_bc.value).decode(block["ids"])
                    )

        return df.mapInArrow(decode_batches, _extend_schema(df, "text string"))

    def encode_and_verify(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, ``ids`` and a ``round_trip`` success flag.

        Equivalent to ``encode`` then ``decode``, but uses one Python worker per task instead of two.
        """
        hashed = docs.withColumn("text_hash", F.xxhash64("text"))
        short_df, long_df = self._by_length(hashed, ["text_hash"])
        decoded = self._trace(short_df, normalize=True, decode=True)
        return decoded.union(self.decode(self._encode_in_chunks(long_df))).select(
            "row.doc_id",
            F.array_size("ids").cast("long").alias("n_tokens"),
            (F.xxhash64("text") == F.col("row.text_hash")).alias("round_trip"),
            "ids",
        )

    def _by_length(self, docs: DataFrame, keep: Sequence[str]) -> list[DataFrame]:
        """Split documents into those that fit one chunk and the rest, as ``row`` and ``text``."""
        row = F.struct("doc_id", *map(named, keep)).alias("row")
        text = F.make_valid_utf8("text").alias("text")
        is_long = F.coalesce(F.octet_length("text"), F.lit(0)) > self._size
        return [
            docs.filter(condition).select(row, text)
            for condition in (~is_long, is_long)
        ]

    def _trace(self, df: DataFrame, normalize: bool, decode: bool = False) -> DataFrame:
        """Replace ``text`` with its token ``ids``; with ``decode``, also add the decoded text."""
        lattice_bc = self._shared

        def encode_batches(batches: Batches) -> Batches:
            for block in iter_text_blocks(batches, BLOCK_BYTES):
                lattice, texts = (
                    Lattice(*lattice_bc.value),
                    block["text"].fill_null("").to_pylist(),
                )
                if normalize:
                    texts = [lattice.model.normalize(text) for text in texts]
                ids = lattice.trace(texts)
                is_null = block["text"].is_null()
                ids = pa.ListArray.from_arrays(ids.offsets, ids.values, mask=is_null)
                block = block.drop_columns("text").append_column("ids", ids)
                yield (
                    block.append_column("text", lattice.decode(ids))
                    if decode
                    else block
                )

        columns_ddl = "ids array<int>, text string" if decode else "ids array<int>"
        return df.mapInArrow(
            encode_batches, _extend_schema(df.drop("text"), columns_ddl)
        )

    def _encode_in_chunks(self, df: DataFrame) -> DataFrame:
        chunks = materialize(self._with_matrices(self._chunks(df)), "chunks")
        spans = chunks.select("digest", "chunk", "entries", "exits", "matrix").groupBy(
            "digest"
        )
        spans = spans.applyInArrow(
            _scan, "digest string, chunk long, start long, stop long"
        )
        span_text = F.expr("substring(text, start + 1, stop - start) AS text")
        aligned = chunks.join(
            broadcast_if_small(materialize(spans, "spans")), ["digest", "chunk"]
        )
        aligned = aligned.select("row", "digest", "chunk", "copies", span_text)
        sorted_chunks = F.sort_array(F.collect_list(F.struct("chunk", "ids")))
        return (
            self._trace(aligned, normalize=False)
            .groupBy("digest", "copies")
            .agg(
                F.first("row").alias("row"),
                F.flatten(sorted_chunks["ids"]).alias("ids"),
            )
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select("row", "ids")
        )

    def _chunks(self, df: DataFrame) -> DataFrame:
        """Split normalized text into overlapping chunks, then shuffle, deduplicate and count them."""
        lattice_bc, size = self._shared, self._size

        def split_into_chunks(batches: Batches) -> Batches:
            for block in iter_text_blocks(batches, BLOCK_BYTES):
                lattice, chunks = Lattice(*lattice_bc.value), []
                for i, text in enumerate(
                    map(lattice.model.normalize, block["text"].to_pylist())
                ):
                    for chunk_index, begin in enumerate(
                        range(0, max(len(text), 1), size)
                    ):
                        start = max(begin - lattice.longest, 0)
                        end = min(begin + size, len(text))
                        chunk_text = text[start : end + lattice.longest]
                        chunks.append(
                            (i, chunk_text, chunk_index, begin - start, end - start)
                        )
                row_indices, *columns = map(pa.array, zip(*chunks, strict=True))
                keys = block.select(["row", "digest"]).take(row_indices).columns
                names = [*block.schema.names, "chunk", "begin", "end"]
                yield pa.record_batch(keys + columns, names)

        digest = F.sha2(F.concat(F.to_json("row"), "text"), 256).alias("digest")
        keyed = df.select("row", digest, "text")
        return (
            keyed.mapInArrow(
                split_into_chunks,
                _extend_schema(keyed, "chunk long, begin long, end long"),
            )
            .groupBy("digest", "chunk")
            .agg(
                F.count("*").alias("copies"),
                *(
                    F.first(name).alias(name)
                    for name in ("row", "text", "begin", "end")
                ),
            )
        )

    def _with_matrices(self, chunks: DataFrame) -> DataFrame:
        """Add each chunk's transfer matrix and the piece offsets of its entry and exit states."""
        lattice_bc = self._shared

        @F.udf("entries array<int>, exits array<int>, matrix binary", useArrow=True)
        def compute_transfer(text, begin, end):
            lattice = Lattice(*lattice_bc.value)
            starts = (
                [start for start, _ in lattice.states(text, pos)]
                for pos in (begin, end)
            )
            return *starts, lattice.transfer(text, begin, end).tobytes()

        transfers = chunks.withColumn("found", compute_transfer("text", "begin", "end"))
        return transfers.select(*chunks.columns, "found.*")


def _scan(chunks: pa.Table) -> pa.Table:
    """Return the piece-aligned start and stop offsets to encode in each chunk of one document."""
    rows = chunks.sort_by("chunk").to_pylist()
    states = find_best_states(
        [np.frombuffer(r["matrix"]).reshape(len(r["entries"]), -1) for r in rows]
    )
    for i, row in enumerate(rows):
        row.update(start=row["entries"][states[i]], stop=row["exits"][states[i + 1]])
    return pa.Table.from_pylist(rows).select(["digest", "chunk", "start", "stop"])
