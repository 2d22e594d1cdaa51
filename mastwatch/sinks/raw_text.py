"""Raw message archive stored as plain text for portability, partitioned by publish minute::

    <archive>/publish_date=2025-03-16/window=<seconds since the epoch>/raw_data-*.json

Each batch is written to a staging folder and then moved into place, so readers never see a partial
file.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from mastwatch.files import Folder
from mastwatch.functions import named_columns
from mastwatch.functions.clocks import MINUTE, period_number, utc_date
from mastwatch.sinks.table import TransactionId

_COMPLETION_MARKER = "_complete"
_MESSAGES_PER_FILE = 100_000


class RawTextArchive:
    """An archive of unmodified messages, each terminated by a single line feed."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._folder.create()
        self._emptied_draft: str | None = None

    def append(self, decoded_df: DataFrame, txn_id: TransactionId) -> None:
        """Append each non-null ``message``. Retrying a transaction only completes pending work."""
        txn_hash = hashlib.sha256(repr(txn_id).encode()).hexdigest()[:32]
        markers = self._folder.find(f"_draft-{txn_hash}-*/{_COMPLETION_MARKER}")
        staging_dir = (
            markers[0].partition("/")[0]
            if markers
            else self._write(decoded_df, txn_hash)
        )
        for file in self._folder.find(f"{staging_dir}/*/*/part-*"):
            _, date_dir, window_dir, file_name = file.split("/")
            self._folder.create(f"{date_dir}/{window_dir}")
            stem = file_name.removeprefix("part").removesuffix(".txt")
            self._folder.rename(file, f"{date_dir}/{window_dir}/raw_data{stem}.json")

    def read(self) -> DataFrame:
        """Return each ``line_text`` with its ``window_start``, splitting on line feeds only.

        Files are read whole because Spark's line reader would strip a leading byte order mark.
        """
        files_df = self._spark.read.text(
            self._folder.path, wholetext=True, recursiveFileLookup=True
        )
        window_expr = (
            r"regexp_extract(_metadata.file_path, r'window=(-?\d+)/[^/]*$', 1)"
        )
        lines_expr = r"explode(split(left(value, length(value) - 1), '\n', -1))"
        return files_df.select(
            *named_columns(
                window_start=f"timestamp_seconds(bigint({window_expr}))",
                line_text=lines_expr,
            )
        )

    def _write(self, decoded_df: DataFrame, txn_hash: str) -> str:
        """Write a new transaction to a staging folder and return the folder's name.

        The previous transaction has committed by now, so its completion marker can be deleted.
        """
        if self._emptied_draft:
            self._folder.discard(self._emptied_draft)
        staging_dir = self._emptied_draft = self._folder.claim(f"_draft-{txn_hash}-")
        partition_exprs = {"publish_date": utc_date("publish_ts")}
        partition_exprs["window"] = f"{period_number('publish_ts', MINUTE)} * {MINUTE}"
        lines_df = decoded_df.filter("message IS NOT NULL").select(
            "message", *named_columns(**partition_exprs)
        )
        writer = lines_df.hint("rebalance", "window").write.partitionBy(
            *partition_exprs
        )
        writer.option("maxRecordsPerFile", _MESSAGES_PER_FILE).text(
            f"{self._folder.path}/{staging_dir}"
        )
        self._folder.publish_text(f"{staging_dir}/{_COMPLETION_MARKER}", "")
        return staging_dir
