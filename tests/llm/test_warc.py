"""Tests for WARC I/O and derived records, using synthetic valid and malformed responses."""

import base64
import gzip
import hashlib
import json
import time

import pytest

from mastwatch.llm.warc import HeaderFields, read_warc, write_warc
from mastwatch.llm.warc_derivatives import derive_records, write_derivatives
from mastwatch.llm.web_page import parse_html
from tests.checks import rows
from tests.llm.corpora import LONG_TEXT, table

PAGE_HTML = """<!DOCTYPE html><html><head><meta name="robots" content='a > b'/>
<title>Caf&eacute;  news</title><script>var t = "</p>";</script><style>p {}</style></head>
<body><!-- <p>hidden</p> --><h1>Größe</h1><p>One <b>bo</b>ld
line &amp; 1 < 2<br>Two <A HREF=/next?a=1&amp;b=2>read <i>on</i></A><img src="x.png"></body>"""
PAGE_TEXT = "Café news\nGröße\nOne bold line & 1 < 2\nTwo read on"


def _sha1(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _make_warc_record(
    name: str, block: bytes, *fields: str, kind: str = "response"
) -> tuple[str, bytes]:
    lines = [
        "WARC/1.0",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:test:{name}>",
        *fields,
    ]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}"]), block


def _make_http_response(body: bytes, *headers: str) -> bytes:
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def _make_records_df(spark, records):
    headers, blocks = zip(*records, strict=True)
    return table(
        spark, header=list(headers), block=list(blocks), kind=["clash"] * len(blocks)
    )


def _index_derived_records(df) -> dict[tuple[str, str], tuple[HeaderFields, bytes]]:
    records = [(HeaderFields(row["header"]), row["block"]) for row in rows(df)]
    return {
        (f.get("WARC-Refers-To")[10:-1], f.get("WARC-Type")): (f, b) for f, b in records
    }


def _get_payload_metadata(derived: dict, name: str) -> dict:
    return json.loads(derived[name, "metadata"][1])["Envelope"]["Payload-Metadata"]


def test_derived_records_reference_source_response_and_preserve_headers(
    spark, tmp_path
):
    block = _make_http_response(
        PAGE_HTML.encode(), "Content-Type: text/html", "Set-Cookie: a", "Set-Cookie: b"
    )
    fields = {
        "WARC-Date": "2025-03-01T10:00:00Z",
        "WARC-Target-URI": "https://example.org/",
        "WARC-IP-Address": "192.0.2.1",
        "WARC-Block-Digest": _sha1(block),
        "WARC-Payload-Digest": _sha1(PAGE_HTML.encode()),
        "Crawl-Depth": "3",
    }
    source_df = _make_records_df(
        spark, [_make_warc_record("a", block, *map(": ".join, fields.items()))]
    )
    write_derivatives(source_df, f"{tmp_path}/out")
    derived = _index_derived_records(read_warc(spark, f"{tmp_path}/out"))
    (text_fields, text), (meta_fields, meta) = (
        derived["a", "conversion"],
        derived["a", "metadata"],
    )

    assert text.decode() == PAGE_TEXT
    assert meta_fields.get("WARC-Concurrent-To") == text_fields.get("WARC-Record-ID")
    assert (
        meta_fields.pairs
        == _index_derived_records(derive_records(source_df))["a", "metadata"][0].pairs
    )
    for header, content in derived.values():
        assert header.get("WARC-Block-Digest") == _sha1(content)
        assert header.get("WARC-Source-Block-Digest") == fields["WARC-Block-Digest"]
        assert header.get("WARC-Source-Payload-Digest") == fields["WARC-Payload-Digest"]
        assert all(
            header.get(n) == fields[n]
            for n in ("WARC-Date", "WARC-Target-URI", "Crawl-Depth")
        )
    assert (
        json.loads(meta)["Envelope"]["WARC-Header-Metadata"].items() >= fields.items()
    )

    payload_metadata = _get_payload_metadata(derived, "a")
    assert (
        payload_metadata["Block-Digest-Holds"]
        and payload_metadata["Payload-Digest-Holds"]
    )
    assert payload_metadata["HTTP-Response-Metadata"]["Headers"]["Set-Cookie"] == [
        "a",
        "b",
    ]
    assert payload_metadata["HTTP-Response-Metadata"]["HTML-Metadata"] == {
        "Head": {
            "Title": "Café news",
            "Metas": [{"name": "robots", "content": "a > b"}],
        },
        "Links": [
            {"path": "A@/href", "url": "/next?a=1&b=2", "text": "read on"},
            {"path": "IMG@/src", "url": "x.png"},
        ],
    }


def test_decodes_chunked_encoding_gzip_and_charsets(spark):
    gzipped = gzip.compress(PAGE_HTML.encode())
    html_header = "Content-Type: text/html"
    chunked = b"a;x=y\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        gzipped[:10],
        len(gzipped) - 10,
        gzipped[10:],
    )
    blocks = {
        "chunked": _make_http_response(
            chunked, html_header, "Transfer-Encoding: chunked", "Content-Encoding: gzip"
        ),
        "unchunked": _make_http_response(
            PAGE_HTML.encode(), html_header, "Transfer-Encoding: chunked"
        ),
        "folded": _make_http_response(
            PAGE_HTML.encode("latin-1"),
            "content-type: TEXT/HTML;",
            "\tcharset=ISO-8859-1",
        ),
        "declared": _make_http_response(
            b"<meta charset='cp1252'>" + PAGE_HTML.encode("cp1252"), html_header
        ),
        "unheard-of": _make_http_response(
            PAGE_HTML.encode(), f"{html_header}; charset=rot13"
        ),
        "plain": _make_http_response(
            PAGE_TEXT.encode("utf-8-sig"), "Content-Type: text/plain"
        ),
    }
    derived = _index_derived_records(
        derive_records(
            _make_records_df(
                spark, [_make_warc_record(*item) for item in blocks.items()]
            )
        )
    )
    assert {derived[name, "conversion"][1].decode() for name in blocks} == {PAGE_TEXT}


def test_handles_edge_case_records(spark):
    html_header = "Content-Type: text/html"
    long_record = _make_warc_record(
        "long", _make_http_response(f"<p>{LONG_TEXT}".encode(), html_header)
    )
    records = [
        _make_warc_record(
            "image",
            _make_http_response(b"\x89PNG", "Content-Type: image/png"),
            "WARC-Block-Digest: md5:00",
        ),
        _make_warc_record(
            "broken",
            _make_http_response(b"\xff\xff", html_header, "Content-Encoding: gzip"),
        ),
        _make_warc_record("empty", _make_http_response(b"", html_header)),
        (_make_warc_record("null", b"")[0], None),
        _make_warc_record("request", b"GET / HTTP/1.1", kind="request"),
        (None, b"no header"),
        long_record,
        long_record,
    ]
    derived_df = derive_records(_make_records_df(spark, records))
    derived = _index_derived_records(derived_df)
    assert (derived_df.count(), len(derived)) == (9, 7)
    assert [
        _get_payload_metadata(derived, name)["Not-Converted"]
        for name in ("image", "broken", "null")
    ] == [
        "not a text",
        "broken compression",
        "not an HTTP response",
    ]
    assert _get_payload_metadata(derived, "image")["Block-Digest-Holds"] is False
    assert derived["empty", "conversion"][1] == b""
    assert derived["long", "conversion"][1].decode() == LONG_TEXT


def test_empty_input_produces_empty_archive(spark, tmp_path):
    write_derivatives(
        _make_records_df(spark, [_make_warc_record("a", b"")]).limit(0),
        f"{tmp_path}/out",
    )
    assert read_warc(spark, f"{tmp_path}/out").count() == 0


@pytest.mark.parametrize("compressed", [True, False])
def test_round_trip_preserves_arbitrary_bytes(spark, tmp_path, compressed):
    nested = "\r\n\r\n".join(
        [_make_warc_record("inner", b"abc")[0], "abc", ""]
    ).encode()
    blocks = [
        b"",
        b"\r",
        b"\r\n",
        b"x\r\n\r",
        b"\r\n" * 5,
        b"\r\n\r\nx",
        bytes(range(256)),
        nested,
    ]
    records = [_make_warc_record(str(n), block) for n, block in enumerate(blocks * 2)]
    write_warc(
        _make_records_df(spark, records).coalesce(2), f"{tmp_path}/out", gzip=compressed
    )
    results = rows(read_warc(spark, f"{tmp_path}/out"))
    assert sorted((row["header"], row["block"]) for row in results) == sorted(records)
    assert {row["fault"] for row in results} == {None}


def test_reports_corrupt_records_in_multi_member_gzip_archive(spark, tmp_path):
    valid_record = (
        f"{_make_warc_record('a', b'12345')[0]}\r\n\r\n12345\r\n\r\n".encode()
    )
    members = [
        valid_record,
        b"noise\r\n\r\n",
        valid_record.replace(b"12345", b"1234567"),
        valid_record,
        valid_record[:-9],
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    results = sorted(
        rows(read_warc(spark, str(tmp_path))), key=lambda row: row["offset"]
    )
    expected_faults = [None, "not_a_record", "wrong_length", None, "truncated"]
    assert [row["fault"] for row in results] == expected_faults
    assert [row["offset"] for row in results] == [
        len(b"".join(members[:n])) for n in range(5)
    ]


@pytest.mark.parametrize(
    "piece", ["<", "<a ", '<a "', "<!--", "<script>", "<a href=x>", "</a>"]
)
def test_parses_pathological_html_in_linear_time(piece):
    start_time = time.process_time()
    parse_html(piece * 100_000)
    assert time.process_time() - start_time < 10
