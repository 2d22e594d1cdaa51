"""Reads and writes WARC files (ISO 28500) as DataFrames of ``header`` text and ``block`` bytes."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from mastwatch.llm.tasks import Batches, to_column_batches, map_batches, slice_batches
from mastwatch.schemas import BINARY, LONG, STRING

RECORD_SCHEMA = {"header": STRING, "block": BINARY}

_BLANK_LINE = b"\r\n\r\n"


class HeaderFields:
    """A parsed WARC or HTTP header: its first line and its ordered name-value pairs."""

    def __init__(self, header: str):
        self.first_line, *lines = header.replace("\r\n", "\n").split("\n")
        self.pairs: list[tuple[str, str]] = []
        for line in lines:
            name, colon, value = line.partition(":")
            if line[:1] in (" ", "\t") and self.pairs:
                name, value = self.pairs.pop()
                self.pairs.append((name, f"{value} {line.strip()}"))
            elif colon:
                self.pairs.append((name.strip(), value.strip()))
        self._by_name = {name.lower(): value for name, value in reversed(self.pairs)}

    def get(self, name: str) -> str:
        """Return a field's first value by case-insensitive name, or an empty string if absent."""
        return self._by_name.get(name.lower(), "")


def header_field(name: str) -> str:
    """Return a SQL expression for a field's first value in the ``header`` column, or null."""
    return rf"nullif(regexp_extract(header, r'(?i)\n{name}:[ \t]*([^\r\n]*)', 1), '')"


def write_warc(
    records: DataFrame, path: str, *partition_by: str, gzip: bool = True
) -> None:
    """Write records to a new folder, one archive per task and partition value."""
    record_expr = (
        f"string(concat(binary(header), X'{_BLANK_LINE.hex()}', block)) AS record"
    )
    writer = records.selectExpr(record_expr, *partition_by).write.partitionBy(
        *partition_by
    )
    writer = writer.option("zlib.compress.level", "BEST_SPEED")
    writer.text(
        path, compression="gzip" if gzip else "none", lineSep=_BLANK_LINE.decode()
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all records under a path, with their ``file``, uncompressed ``offset`` and ``fault``.

    Each file is read by one task. ``.gz`` files are streamed; uncompressed files are loaded whole.
    Corrupt records never fail the read and no bytes are lost: they are returned as the block of a
    row whose fault is ``not_a_record``, ``wrong_length`` or ``truncated``.
    """

    def read_chunks(**options: object) -> DataFrame:
        files = (
            spark.read.options(recursiveFileLookup=True, **options)
            .format("text")
            .load(path)
        )
        return files.selectExpr("_metadata.file_path AS file", "binary(value) AS chunk")

    gzip_chunks = read_chunks(pathGlobFilter="*.gz", lineSep=_BLANK_LINE.decode())
    plain_chunks = read_chunks(wholetext=True).filter("NOT endswith(file, '.gz')")
    schema = {"file": STRING, "offset": LONG, **RECORD_SCHEMA, "fault": STRING}
    return map_batches(gzip_chunks.union(plain_chunks), schema, _parse_files)


def _parse_files(batches: Batches) -> Iterator[Sequence]:
    rows = (
        row
        for batch in slice_batches(batches, "chunk")
        for row in zip(*batch.to_pydict().values())
    )
    for file, chunks in groupby(rows, key=lambda row: row[0]):
        segments = (
            segment for _, chunk in chunks for segment in chunk.split(_BLANK_LINE)
        )
        records = ((file, *record) for record in _parse_records(segments))
        yield from to_column_batches(records, lambda record: len(record[3]))


def _parse_records(
    segments: Iterable[bytes],
) -> Iterator[tuple[int, str | None, bytes, str | None]]:
    """Reassemble records from a file split on blank lines, using their ``Content-Length``."""
    remaining, position = iter(segments), 0
    for segment in remaining:
        raw_header = segment.lstrip(b"\r\n")
        offset = position + len(segment) - len(raw_header)
        position += len(segment) + len(_BLANK_LINE)
        header = (
            raw_header.decode(errors="replace")
            if raw_header.startswith(b"WARC/")
            else ""
        )
        content_length = HeaderFields(header).get("Content-Length")
        if not (content_length.isdecimal() and len(content_length) < 19):
            if raw_header:
                yield offset, None, raw_header, "not_a_record"
            continue

        length, buffer = int(content_length), bytearray()
        while len(buffer) < length and (segment := next(remaining, None)) is not None:
            buffer += segment
            buffer += _BLANK_LINE
        position += len(buffer)
        if len(buffer) >= length and not buffer[length:].strip(b"\r\n"):
            yield offset, header, bytes(buffer[:length]), None
        else:
            fault = "truncated" if len(buffer) < length else "wrong_length"
            yield offset, header, bytes(buffer[: -len(_BLANK_LINE)]), fault
