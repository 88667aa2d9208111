"""Test derived WARC records with an independent parser. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import json
import zlib
from collections import Counter

import pytest

from cabcarbon.llm.warc import derive_records
from cabcarbon.llm.warc_records import read_archives, write_archives
from cabcarbon.llm.web_pages import decode_payload, parse_html
from tests.llm.corpora import generate_random_text, table, with_conflicting_columns
from tests.plans import get_explain_output

PAGE_HTML = (
    "<html><head><title>Caf&eacute; list</title><script>var a='<p>no</p>'</script></head><body>"
    '<!-- <a href="/hidden"> --><p>One <b>bold</b>\nline<p>1 &lt; 2 '
    '<a title="a>b" HREF="/x?a&amp;b">größer</a></body></html>'
)
EXPECTED_TEXT = "Café list\nOne bold line\n1 < 2 größer"
NON_ASCII_TEXT = "“Café” costs 3 € – or more"


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_response_record(name, payload, headers="Content-Type: text/html", **overrides):
    block = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + payload
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{name}>",
        "WARC-Date": "2020-02-02T02:02:02Z",
        "WARC-Target-URI": f"http://example.com/ü/{name}",
        "WARC-Block-Digest": sha1(block),
        "WARC-Payload-Digest": sha1(payload),
        "Content-Length": len(block),
    } | {key.replace("_", "-"): value for key, value in overrides.items()}
    warc_header = "".join(
        f"{key}: {value}\r\n" for key, value in fields.items() if value is not None
    )
    return f"WARC/1.0\r\n{warc_header}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(record):
    warc_header, _, body = record.encode().partition(b"\r\n\r\n")
    fields = dict(
        line.split(": ", 1) for line in warc_header.decode().split("\r\n")[1:]
    )
    block = body[: int(fields["Content-Length"])]
    assert body == block + b"\r\n\r\n"
    assert fields["WARC-Block-Digest"] == sha1(block)
    return fields, block.decode()


def run_derive_records(spark, records):
    records_df = with_conflicting_columns(
        table(spark, [(record,) for record in records], "record binary")
    )
    return derive_records(records_df)


def test_conversion_and_metadata_records_reference_source_response(spark):
    headers = "Content-Type: text/html\r\nVary: a\r\nVary: b,\r\n c"
    result_df = run_derive_records(
        spark, [make_response_record("page", PAGE_HTML.encode(), headers)]
    )
    (conversion, text), (metadata, block) = (
        parse_record(r.record) for r in sorted(result_df.collect())
    )
    assert text == EXPECTED_TEXT
    assert metadata["WARC-Concurrent-To"] == conversion["WARC-Record-ID"]
    for fields in (conversion, metadata):
        assert fields["WARC-Refers-To"] == "<urn:test:page>"
        assert fields["WARC-Target-URI"] == "http://example.com/ü/page"
        assert fields["WARC-Date"] == "2020-02-02T02:02:02Z"
        assert fields["WARC-Source-Payload-Digest"] == sha1(PAGE_HTML.encode())
    metadata_body = json.loads(block)
    assert [header["value"] for header in metadata_body["http"]["headers"]] == [
        "text/html",
        "a",
        "b, c",
    ]
    assert metadata_body["html"] == {"title": "Café list", "links": ["/x?a&b"]}
    assert (len(metadata_body["warc_headers"]), metadata_body["digests_agree"]) == (
        7,
        True,
    )
    assert "Exchange" not in get_explain_output(result_df)


def test_decodes_http_encodings_and_charsets(spark):
    compressed = gzip.compress(PAGE_HTML.encode())
    chunks = compressed[:9], compressed[9:], b""
    chunked = b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
    records = [
        make_response_record(
            "latin",
            PAGE_HTML.encode("latin-1"),
            "content-type: TEXT/HTML; charset=ISO-8859-1",
        ),
        make_response_record(
            "zipped", chunked, "Content-Encoding: gzip\r\nTransfer-Encoding: chunked"
        ),
        make_response_record(
            "undone",
            PAGE_HTML.encode(),
            "Content-Encoding: gzip\r\nTransfer-Encoding: chunked",
        ),
        make_response_record(
            "plain",
            EXPECTED_TEXT.encode(),
            "Content-Type: text/plain; charset=no-such-set",
        ),
    ]
    conversions = (
        run_derive_records(spark, records).filter("warc_type = 'conversion'").collect()
    )
    assert [parse_record(row.record)[1] for row in conversions] == [EXPECTED_TEXT] * 4


@pytest.mark.parametrize(
    "payload, content_type, codings",
    [
        (zlib.compress(NON_ASCII_TEXT.encode()), "", "deflate"),
        (zlib.compress(NON_ASCII_TEXT.encode(), wbits=-zlib.MAX_WBITS), "", "deflate"),
        (
            gzip.compress(NON_ASCII_TEXT[:4].encode())
            + gzip.compress(NON_ASCII_TEXT[4:].encode()),
            "",
            "gzip",
        ),
        (gzip.compress(NON_ASCII_TEXT.encode()) + b"\r\n\r\n", "", "gzip"),
        (NON_ASCII_TEXT.encode("utf-8-sig"), "text/html; charset=iso-8859-1", ""),
        (NON_ASCII_TEXT.encode("utf-16"), "text/html", ""),
        (NON_ASCII_TEXT.encode("cp1252"), "text/html; charset=ISO-8859-1", ""),
    ],
    ids=[
        "zlib",
        "bare-deflate",
        "two-members",
        "trailing-bytes",
        "marked",
        "utf-16",
        "windows",
    ],
)
def test_fully_decodes_payloads_with_imprecise_headers(payload, content_type, codings):
    assert decode_payload(payload, content_type, codings) == NON_ASCII_TEXT


def test_handles_edge_case_records(spark):
    long_text = generate_random_text(200_000, 0)
    duplicate = make_response_record("twice", b"")
    omitted_headers = dict.fromkeys(
        ["WARC_Record_ID", "WARC_Payload_Digest", "WARC_Block_Digest"]
    )
    records = [
        *(
            None,
            b"",
            b"\xff not a record\r\n\r\n",
            make_response_record("request", b"", WARC_Type="request"),
        ),
        *(duplicate, duplicate, make_response_record("long", long_text.encode())),
        make_response_record(
            "image", b"\x89\xff\r\n\r\n\x00", "Content-Type: image/png"
        ),
        make_response_record("forged", b"x", WARC_Payload_Digest=sha1(b"y")),
        make_response_record("bare", b"x", **omitted_headers),
    ]
    rows = run_derive_records(spark, records).collect()
    actual = Counter(
        (row.target_uri.rpartition("/")[2], row.digests_agree) for row in rows
    )
    expected = {
        "twice": (True, 4),
        "long": (True, 2),
        "image": (True, 1),
        "forged": (False, 2),
    }
    assert actual == {("bare", None): 2} | {
        (key, ok): n for key, (ok, n) in expected.items()
    }
    texts = {
        parse_record(row.record)[1] for row in rows if row.warc_type == "conversion"
    }
    assert texts == {"", long_text, "x"}
    assert len({row.record_id for row in rows}) == len(rows) - 2
    assert all(row.refers_to and row.source_payload_digest for row in rows)
    assert run_derive_records(spark, []).isEmpty()


@pytest.mark.parametrize(
    "start", ["<a ", "<!--", "<script>", "<p a='", "<title", "&#9"]
)
def test_parses_unclosed_markup_in_linear_time(start):
    assert parse_html("kept" + start * 100_000)[1].startswith("kept")


def test_reads_archives_up_to_truncation_and_round_trips_derived_records(
    spark, tmp_path
):
    records = [make_response_record(str(i), PAGE_HTML.encode()) for i in range(5)]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[:3]))
    )
    # Deliberately truncate the last record.
    (tmp_path / "in" / "b.warc").write_bytes(b"".join(records[3:])[:-30])
    records_df = read_archives(spark, str(tmp_path / "in"))
    assert Counter(row.record for row in records_df.collect()) == Counter(
        [*records[:4], None]
    )
    result_df = derive_records(records_df)
    write_archives(result_df, str(tmp_path / "out"))
    written_rows = read_archives(spark, str(tmp_path / "out")).collect()
    assert sorted(r.record.decode() for r in written_rows) == sorted(
        r.record for r in result_df.collect()
    )
