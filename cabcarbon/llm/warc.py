"""Derive metadata and plain-text conversion records from WARC response records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.warc_records import (
    digest,
    get_header_field,
    format_record,
    record_id,
    split_message,
)
from cabcarbon.llm.web_pages import parse_page

# Text is extracted only if the media type and encodings are each listed here or unspecified.
TEXT_TYPE_PATTERN = r"(?i)^(text/html|text/plain|application/xhtml\+xml|$)"
CODING_HEADERS = ("Content-Encoding", "Transfer-Encoding")
SUPPORTED_CODINGS_PATTERN = r"(?i)^((x-)?gzip|deflate|identity|chunked|[, ])*$"

# These fields describe the capture, so derived records inherit them.
INHERITED_FIELDS = ("WARC-Target-URI", "WARC-Date", "WARC-Truncated")
DIGEST_FIELDS = {
    "block_digest": "WARC-Block-Digest",
    "payload_digest": "WARC-Payload-Digest",
}


def _pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator expression to block predicate pushdown."""
    return F.explode(F.array(value))


def parse_responses(records: DataFrame) -> DataFrame:
    """Parse each response in ``record`` into WARC fields, HTTP headers, payload and digests."""
    fields = F.col("warc.fields")
    body = F.col("warc.body")
    length = F.coalesce(
        get_header_field(fields, "Content-Length").try_cast("int"), F.length(body) - 4
    )
    responses = (
        records.select(
            _pushdown_barrier(split_message(F.col("record").cast("binary"))).alias(
                "warc"
            )
        )
        .filter(F.col("warc.first_line").startswith("WARC/"))
        .filter(F.lower(get_header_field(fields, "WARC-Type")) == "response")
        .select(fields, F.substring(body, 1, length).alias("block"))
        .withColumn("http", _pushdown_barrier(split_message(F.col("block"))))
    )
    fields = F.col("fields")
    is_http = F.col("http.first_line").startswith("HTTP/")
    payload = F.when(is_http, F.col("http.body")).otherwise(F.col("block"))
    fallback_id = record_id(F.to_json(fields), F.sha1("block"))
    return responses.select(
        F.coalesce(get_header_field(fields, "WARC-Record-ID"), fallback_id).alias(
            "response_id"
        ),
        fields,
        F.when(is_http, F.col("http.first_line")).alias("status_line"),
        F.when(is_http, F.col("http.fields")).alias("headers"),
        payload.alias("payload"),
        digest(F.col("block")).alias("block_digest"),
        digest(payload).alias("payload_digest"),
    )


def _with_page(responses: DataFrame) -> DataFrame:
    """Replace ``payload`` with its ``length`` and, for text payloads, the parsed ``page``."""
    headers = F.col("headers")
    content_type = F.coalesce(get_header_field(headers, "Content-Type"), F.lit(""))
    codings = F.concat_ws(
        ",", *(get_header_field(headers, name) for name in CODING_HEADERS)
    )
    is_text = (
        headers.isNotNull()
        & content_type.rlike(TEXT_TYPE_PATTERN)
        & codings.rlike(SUPPORTED_CODINGS_PATTERN)
    )
    page = parse_page(F.when(is_text, F.col("payload")), content_type, codings)
    return responses.withColumns({"page": page, "length": F.length("payload")}).drop(
        "payload"
    )


def _digests_match() -> Column:
    """Check the declared SHA-1 digests against the computed ones; null if none are declared."""
    checks = []
    for digest_column, field_name in DIGEST_FIELDS.items():
        declared = F.upper(get_header_field(F.col("fields"), field_name))
        checks.append(
            F.when(
                declared.rlike("^SHA1:[A-Z2-7]{32}$"),
                declared == F.upper(digest_column),
            )
        )
    return F.least(*checks)


def _build_metadata_json() -> Column:
    """Build a response's metadata JSON with all of its headers in order, digests and links."""
    status = F.regexp_extract("status_line", r"^\S+ +(\d{3})", 1).try_cast("int")
    return F.to_json(
        F.struct(
            F.col("fields").alias("warc_headers"),
            F.struct(status.alias("status"), "status_line", "headers").alias("http"),
            F.struct("length", F.col("payload_digest").alias("digest")).alias(
                "payload"
            ),
            "block_digest",
            "digests_agree",
            F.struct("page.title", "page.links").alias("html"),
        )
    )


def derive_records(records: DataFrame) -> DataFrame:
    """Build a ``metadata`` record per response, plus a ``conversion`` record for text responses.

    Both reference the response by id and copy its target URI, date and declared digests. The
    metadata record links to the conversion through ``WARC-Concurrent-To``. Returns ``warc_type``,
    ``record_id``, ``refers_to``, ``target_uri``, ``block_digest``, the response's
    ``source_payload_digest``, ``digests_agree`` (whether its declared digests match its content),
    and the serialized ``record`` as a string.

    Null, malformed and non-response records are dropped. A missing id or digest is computed from
    the record. An empty payload produces an empty conversion, and long payloads are not truncated.
    Duplicate responses produce duplicate records. Other columns are ignored, and empty input
    returns an empty DataFrame. No shuffle is required.
    """
    fields, text = F.col("fields"), F.col("page.text")

    def build_derived_id(warc_type: str) -> Column:
        return record_id(F.lit(warc_type), F.col("response_id"), F.col("block_digest"))

    def build_derived_record(
        warc_type: str, media_type: str, block: Column, concurrent_id: Column
    ) -> Column:
        return F.struct(
            F.lit(warc_type).alias("warc_type"),
            build_derived_id(warc_type).alias("record_id"),
            concurrent_id.alias("sibling"),
            F.lit(media_type).alias("media_type"),
            block.alias("block"),
        )

    conversion_id = F.when(text.isNotNull(), build_derived_id("conversion"))
    record_structs = F.array(
        build_derived_record(
            "metadata", "application/json", _build_metadata_json(), conversion_id
        ),
        build_derived_record(
            "conversion", "text/plain; charset=utf-8", text, F.lit(None)
        ),
    )
    source_digests = {
        f"source_{digest_column}": F.coalesce(
            get_header_field(fields, field_name), digest_column
        )
        for digest_column, field_name in DIGEST_FIELDS.items()
    }
    inherited_fields = {
        name: get_header_field(fields, name) for name in INHERITED_FIELDS
    }
    derived_records = (
        _with_page(parse_responses(records))
        .withColumns(
            {"digests_agree": _digests_match(), **source_digests, **inherited_fields}
        )
        .select(
            "response_id",
            "digests_agree",
            *source_digests,
            *inherited_fields,
            F.inline(record_structs),
        )
        .filter("block IS NOT NULL")
        .withColumn("block_digest", digest(F.col("block")))
    )
    header = {
        "WARC-Type": F.col("warc_type"),
        "WARC-Record-ID": F.col("record_id"),
        **{name: F.col(name) for name in INHERITED_FIELDS},
        "WARC-Refers-To": F.col("response_id"),
        "WARC-Concurrent-To": F.col("sibling"),
        "WARC-Block-Digest": F.col("block_digest"),
        "WARC-Source-Block-Digest": F.col("source_block_digest"),
        "WARC-Source-Payload-Digest": F.col("source_payload_digest"),
        "Content-Type": F.col("media_type"),
    }
    return derived_records.select(
        "warc_type",
        "record_id",
        F.col("response_id").alias("refers_to"),
        F.col("WARC-Target-URI").alias("target_uri"),
        "block_digest",
        "source_payload_digest",
        "digests_agree",
        format_record(header, F.col("block")).alias("record"),
    )
