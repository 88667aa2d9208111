"""Column expressions for the WARC record format (ISO 28500), and WARC file I/O."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.llm.blocks import iter_rows
from cabcarbon.llm.expressions import bind_once

VERSION = "WARC/1.1"
CRLF = "\r\n"
RECORDS_PER_BATCH = 256

# The base-32 alphabet produced by Spark's conv, and the RFC 4648 alphabet used in digests.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def digest(content: Column) -> Column:
    """Compute the SHA-1 digest of bytes or text in WARC format, e.g. ``sha1:3I42H3S6...``."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = (
            F.conv(F.substring(hex_digest, start, 10), 16, 32)
            for start in range(1, 41, 10)
        )
        digits = F.concat(*(F.lpad(group, 8, "0") for group in groups))
        return F.translate(digits, CONV_DIGITS, BASE32_DIGITS)

    return F.concat(F.lit("sha1:"), bind_once(F.sha1(content), hex_to_base32))


def record_id(*name_parts: Column) -> Column:
    """Build a deterministic, name-based UUID so that task retries produce the same record ids."""
    uuid_pattern = r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(
        F.sha1(F.concat_ws(" ", *name_parts)),
        uuid_pattern,
        "<urn:uuid:$1-$2-5$3-8$4-$5>",
    )


def format_record(fields: Mapping[str, Column], block: Column) -> Column:
    """Serialize a WARC record, adding ``Content-Length`` and omitting null fields."""
    fields = {**fields, "Content-Length": F.octet_length(block).cast("string")}
    lines = (
        F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "))
        for name, value in fields.items()
    )
    separator = F.lit(2 * CRLF)
    return F.concat(
        F.concat_ws(CRLF, F.lit(VERSION), *lines), separator, block, separator
    )


def split_message(message: Column) -> Column:
    """Split a WARC or HTTP message into its ``first_line``, ordered ``fields`` and ``body``.

    Folded header lines are unfolded. If there is no blank line, the header is empty and the whole
    message is treated as the body.
    """

    def parse_field(line: Column) -> Column:
        name = F.substring_index(line, ":", 1)
        value = F.trim(F.substr(line, F.length(name) + 2))
        return F.struct(F.trim(name).alias("name"), value.alias("value"))

    def split_at(header_length: Column) -> Column:
        header = F.make_valid_utf8(
            F.substring(message, 1, header_length).cast("string")
        )
        return bind_once(
            F.split(F.regexp_replace(header, r"\r?\n[ \t]+", " "), r"\r?\n"),
            lambda lines: F.struct(
                lines[0].alias("first_line"),
                F.transform(
                    F.filter(
                        lines, lambda line, index: (index > 0) & line.contains(":")
                    ),
                    parse_field,
                ).alias("fields"),
                F.substr(message, header_length + 1).alias("body"),
            ),
        )

    # Latin-1 has one character per byte, so the match length is a byte offset.
    header = F.regexp_extract(F.decode(message, "ISO-8859-1"), r"(?s)\A.*?\n\r?\n", 0)
    return bind_once(F.length(header), split_at)


def get_header_field(fields: Column, name: str) -> Column:
    """Return the value of the first field matching ``name`` (case-insensitive), or null."""
    return F.get(
        F.filter(fields, lambda field: F.lower(field["name"]) == name.lower()), 0
    )["value"]


def _iter_records(content: bytes) -> Iterator[bytes]:
    """Yield an archive's records, raising ``ValueError`` on a malformed or truncated one."""
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    header = b""
    for line in stream:
        if line.strip():
            header += line
        elif header:
            length_match = re.search(rb"(?im)^content-length:[ \t]*(\d{1,10})", header)
            block = stream.read(int(length_match[1])) if length_match else b""
            if not (
                header.startswith(b"WARC/")
                and length_match
                and len(block) == int(length_match[1])
            ):
                raise ValueError("A record is malformed or cut short")
            yield header + line + block + b"\r\n\r\n"
            header = b""
    if header:
        raise ValueError("The last header is cut short")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files (up to 2 GB each) as ``archive`` path and ``record`` bytes.

    A corrupt file yields the records before the error, then one row with the message in ``damage``.
    """
    schema = pa.schema(
        {"archive": pa.string(), "record": pa.binary(), "damage": pa.string()}
    )

    def parse_archive(file: dict) -> Iterator[dict]:
        try:
            for record in _iter_records(file["content"]):
                yield {"archive": file["path"], "record": record}
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield {"archive": file["path"], "damage": str(error)}

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in iter_rows(batches):
            for rows in batched(parse_archive(file), RECORDS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        parse_partition, "archive string, record binary, damage string"
    )


def write_archives(
    records: DataFrame, output_dir: str, compression: str = "gzip"
) -> None:
    """Write the ``record`` column to a new directory, one archive per partition."""
    record = F.col("record").cast("binary")
    # Strip each record's trailing line feed, since the text writer adds it back.
    trimmed_record = F.substring(record, 1, F.length(record) - 1).cast("string")
    records.select(trimmed_record).write.text(
        output_dir, compression=compression, lineSep="\n"
    )
