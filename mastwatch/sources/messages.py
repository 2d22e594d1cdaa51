"""Sources of raw bus messages, in the schema that all jobs expect (``schemas.BUS_MESSAGES``)."""

import re
import time
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from mastwatch.files import Folder
from mastwatch.functions import named_columns
from mastwatch.functions.clocks import period_number
from mastwatch.schemas import BUS_MESSAGES, to_struct_type

# By default, Spark silently skips files that are a week older than the latest file it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

_KAFKA_OFFSET_BITS = 48
# Spark ignores unknown options, so they have to be validated here.
_FILE_OPTIONS = """cleanSource datetimeRebaseMode discardCachedInputRatio fileNameOnly
    ignoreCorruptFiles ignoreMissingFiles int96RebaseMode latestFirst maxBytesPerTrigger
    maxCachedFiles maxFileAge maxFilesPerTrigger pathGlobFilter recursiveFileLookup
    sourceArchiveDir""".lower().split()


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read bus messages from Parquet files."""
    return spark.read.schema(to_struct_type(BUS_MESSAGES)).parquet(path)


def stream_messages(
    spark: SparkSession, path: str, options: Mapping[str, object] | None = None
) -> DataFrame:
    """Stream bus messages from Parquet files in a folder or matching a glob pattern.

    ``options`` are passed to Spark's file source. Limit the batch size only if files are written in
    publish order. Otherwise an early batch advances the watermark past the events of a later one,
    and the KPI aggregation drops them as late.
    """
    options = options or {}
    for name in options:
        if name.lower() not in _FILE_OPTIONS and not name.startswith(
            ("fs.", "parquet.")
        ):
            raise ValueError(f"a folder of files has no option {name}")
    reader = spark.readStream.schema(to_struct_type(BUS_MESSAGES)).option(
        "recursiveFileLookup", True
    )
    return reader.options(**NO_FILE_AGE_LIMIT_OPTIONS).options(**options).parquet(path)


def max_files_within_row_limit(spark: SparkSession, path: str, max_rows: int) -> int:
    """Return how many files fit within ``max_rows``, based on the largest file now at ``path``."""
    messages_df = spark.read.schema(to_struct_type(BUS_MESSAGES)).parquet(
        path, recursiveFileLookup=True
    )
    row_counts_df = messages_df.groupBy("_metadata.file_path").count()
    max_file_rows = row_counts_df.selectExpr("coalesce(max(count), 1)").first()[0]
    if max_file_rows > max_rows:
        raise ValueError(
            f"a file of {max_file_rows} deliveries can't be cut into batches of {max_rows}"
        )
    return min(max_rows // max_file_rows, 2**31 - 1)


def stream_kafka(
    spark: SparkSession,
    servers: str,
    topic: str,
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Stream a Kafka topic. Requires Spark's Kafka connector, to which ``options`` are passed."""
    base_options = {"kafka.bootstrap.servers": servers, "subscribe": topic}
    reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
    return from_kafka_records(
        reader.options(**base_options | dict(options or {})).load()
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to bus messages.

    IDs are derived from the partition and offset, and the record timestamp is the publish time.
    """
    id_expr = f"shiftleft(bigint(partition), {_KAFKA_OFFSET_BITS}) + offset"
    return records_df.select(
        *named_columns(
            delivery_id=id_expr,
            message_id=id_expr,
            publish_ts="timestamp",
            receive_ts="current_timestamp()",
            payload="coalesce(value, X'')",
        )
    )


class LandingZone:
    """A folder used to replay stored messages into a streaming job incrementally."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._folder.create("arrived")
        self.path = f"{self._folder.path}/arrived"

    def stream(self) -> DataFrame:
        """Stream all existing and future messages in the landing zone."""
        return stream_messages(self._spark, self.path)

    def deliver(self, messages_df: DataFrame) -> None:
        """Append messages to the stream."""
        messages_df.write.mode("append").parquet(self.path)

    def deliver_backlog(self, messages_df: DataFrame, rows_per_file: int) -> None:
        """Append messages in files of at most ``rows_per_file`` rows.

        Modification times are set so that a stream reads the files in publish order.
        """
        sort_keys = ("publish_ts", "delivery_id")
        backlog_dir = self._folder.claim("backlog-")
        writer = (
            messages_df.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .write
        )
        writer.option("maxRecordsPerFile", rows_per_file).parquet(
            f"{self._folder.path}/{backlog_dir}"
        )
        files = sorted(
            self._folder.find(f"{backlog_dir}/part-*"), key=_parse_part_numbers
        )
        for mtime, file in enumerate(files, int(time.time()) - len(files)):
            self._folder.set_modified(file, mtime)
        self._folder.rename(backlog_dir, f"arrived/{backlog_dir}")

    def deliver_in_order(
        self, messages_df: DataFrame, period_seconds: int
    ) -> Iterator[int]:
        """Deliver one ``receive_ts`` period per iteration, oldest first, and yield its number.

        The input is read only once, regardless of how many periods it spans.
        """
        periods_df = messages_df.select(
            "*", *named_columns(period=period_number("receive_ts", period_seconds))
        )
        periods_df.write.partitionBy("period").parquet(f"{self._folder.path}/waiting")
        pending_dirs = self._folder.find("waiting/period=*")
        for period in sorted(int(name.rpartition("=")[2]) for name in pending_dirs):
            self._folder.rename(f"waiting/period={period}", f"arrived/{period}")
            yield period


def _parse_part_numbers(file: str) -> tuple[int, int]:
    """Extract the task number and per-task file number from a part file path."""
    task_number, file_number = re.search(r"/part-(\d+)-.*[-.]c(\d+)\.", file).groups()
    return int(task_number), int(file_number)
