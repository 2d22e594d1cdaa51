"""Derives metadata (WAT) and plain-text (WET) records from WARC response records."""

import base64
import hashlib
import json
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from mastwatch.llm.tasks import Batches, to_column_batches, map_batches, slice_batches
from mastwatch.llm.warc import RECORD_SCHEMA, HeaderFields, header_field, write_warc
from mastwatch.llm.web_page import decode, dechunk_body, parse_html, split_response
from mastwatch.schemas import STRING

HeaderPairs = list[tuple[str, str]]

_HTML_TYPES = ("text/html", "application/xhtml+xml")
_INHERITED_FIELDS = ("warc-date", "warc-target-uri", "warc-truncated")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


def derive_records(records: DataFrame) -> DataFrame:
    """Derive records of ``kind`` metadata and conversion from response records, with no shuffle.

    Every response gets a metadata record: JSON with all its WARC and HTTP fields, whether its
    declared digests match, and a page's title, meta elements and links. HTML and plain-text
    responses also get a conversion record with the full text in UTF-8. For any other response,
    the JSON records why it was not converted.

    Both reference the response in ``WARC-Refers-To``, copy its URI, date, digests and extension
    fields, and have their own digest. The metadata record references the conversion record in
    ``WARC-Concurrent-To``. IDs are derived from the response, so reruns are deterministic and
    duplicate responses produce duplicate records. A null block is treated as empty. Non-response
    rows are skipped.
    """
    responses = records.filter(f"lower({header_field('WARC-Type')}) = 'response'")
    responses = responses.selectExpr(
        "make_valid_utf8(header)", "coalesce(block, X'') AS block"
    )
    return map_batches(responses, {"kind": STRING, **RECORD_SCHEMA}, _derive_partition)


def write_derivatives(records: DataFrame, path: str) -> None:
    """Write the derived archives to ``kind=metadata`` and ``kind=conversion`` in a new folder."""
    write_warc(derive_records(records), path, "kind")


def _derive_partition(batches: Batches) -> Iterator[Sequence]:
    rows = (
        row
        for batch in slice_batches(batches, "block")
        for row in zip(*batch.to_pydict().values())
    )
    derived = (
        record
        for header, block in rows
        for record in _derive_from_response(header, block)
    )
    return to_column_batches(derived, lambda record: len(record[2]))


def _derive_from_response(
    header: str, block: bytes
) -> Iterator[tuple[str, str, bytes]]:
    warc_headers = HeaderFields(header)
    metadata, text = _extract_metadata_and_text(warc_headers, block)
    block_digest = warc_headers.get("WARC-Block-Digest") or _digest(block)
    inherited = [
        ("WARC-Refers-To", warc_headers.get("WARC-Record-ID")),
        *(pair for pair in warc_headers.pairs if _is_inherited(pair[0].lower())),
        ("WARC-Source-Block-Digest", block_digest),
        ("WARC-Source-Payload-Digest", warc_headers.get("WARC-Payload-Digest")),
    ]
    id_bytes = hashlib.sha256(f"{header}\n{block_digest}".encode()).digest()
    metadata_id = _build_record_id(id_bytes[:16])
    conversion_id = _build_record_id(id_bytes[16:])
    if text is not None:
        media_type = "text/plain; charset=utf-8"
        content = text.encode(errors="replace")
        yield _build_record("conversion", conversion_id, inherited, media_type, content)
        inherited.append(("WARC-Concurrent-To", conversion_id))
    envelope = {
        "Format": warc_headers.first_line,
        "WARC-Header-Metadata": _fields_to_dict(warc_headers),
        "Payload-Metadata": metadata,
    }
    content = json.dumps({"Envelope": envelope}).encode()
    yield _build_record("metadata", metadata_id, inherited, "application/json", content)


def _extract_metadata_and_text(
    warc_headers: HeaderFields, block: bytes
) -> tuple[dict, str | None]:
    """Return a response block's metadata and its text, which is None if it can't be converted."""
    metadata = {
        "Actual-Content-Length": len(block),
        "Block-Digest-Holds": _verify_digest(
            warc_headers.get("WARC-Block-Digest"), block
        ),
    }
    try:
        http_headers, body = split_response(block)
        payload = dechunk_body(http_headers, body)
        digest = warc_headers.get("WARC-Payload-Digest")
        metadata["Payload-Digest-Holds"] = _verify_digest(
            digest, payload
        ) or _verify_digest(digest, body)
        status = dict(
            zip(
                ("Version", "Status", "Reason"),
                http_headers.first_line.split(maxsplit=2),
            )
        )
        response = metadata["HTTP-Response-Metadata"] = {
            "Response-Message": status,
            "Headers": _fields_to_dict(http_headers),
            "Entity-Length": len(payload),
        }
        content_type = http_headers.get("Content-Type") or warc_headers.get(
            "WARC-Identified-Payload-Type"
        )
        media_type = content_type.partition(";")[0].strip().lower()
        if media_type == "text/plain":
            return metadata, decode(http_headers, payload)
        if media_type not in _HTML_TYPES:
            raise ValueError("not a text")
        page = parse_html(decode(http_headers, payload))
    except ValueError as error:
        return metadata | {"Not-Converted": str(error)}, None
    head = {"Title": page.title, "Metas": page.metas}
    response["HTML-Metadata"] = {"Head": head, "Links": page.links}
    return metadata, page.text


def _build_record(
    kind: str, record_id: str, inherited: HeaderPairs, media_type: str, block: bytes
) -> tuple[str, str, bytes]:
    pairs = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", record_id),
        *inherited,
        ("WARC-Block-Digest", _digest(block)),
        ("Content-Type", media_type),
        ("Content-Length", str(len(block))),
    ]
    lines = [f"{name}: {value}" for name, value in pairs if value]
    return kind, "\r\n".join(["WARC/1.1", *lines]), block


def _is_inherited(name: str) -> bool:
    return name in _INHERITED_FIELDS or not name.startswith(("warc-", "content-"))


def _build_record_id(id_bytes: bytes) -> str:
    return f"<{uuid.UUID(bytes=id_bytes, version=4).urn}>"


def _digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def _verify_digest(expected: str, content: bytes) -> bool | None:
    """Check a hex or base32 digest. Return None if it is missing or its algorithm is unknown."""
    algorithm, _, value = expected.lower().replace("-", "").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, content).digest()
    if value == actual.hex():
        return True
    return value.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")


def _fields_to_dict(fields: HeaderFields) -> dict[str, str | list[str]]:
    """Map each field name to its value, or to a list of values if the field is repeated."""
    by_name: dict[str, list[str]] = {}
    for name, value in fields.pairs:
        by_name.setdefault(name, []).append(value)
    return {
        name: values[0] if len(values) == 1 else values
        for name, values in by_name.items()
    }
