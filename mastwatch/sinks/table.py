"""A table of Parquet or JSON files with atomic commits.

Spark's overwrite mode deletes before it writes, and the output of its streaming file sink can't be
rewritten at all. Tables that need both appends and maintenance therefore track their active data
folders in a commit log::

    <table>/data/write=<id>/batch=<n>/publish_date=2025-03-16/part-*.parquet
    <table>/versions/0000000007.json

Spark writes every change to a new folder, and a small commit file then makes it visible to readers.
A failed job leaves the table unchanged. Each commit lists the folders added and removed.
Periodically a commit is written as a full snapshot, which makes the earlier ones unnecessary.
"""

import json
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from mastwatch.files import Folder
from mastwatch.functions import named_columns
from mastwatch.schemas import DATE, LONG, STRING, Columns, to_struct_type
from mastwatch.session import from_records

# By default the JSON writer omits nulls and truncates timestamps to milliseconds.
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    },
}
# Write a snapshot once the commits since the last one reach this fraction of the folder count. The
# log then grows in proportion to the changes, and opening a table reads only a fraction of it.
_SNAPSHOT_CHANGE_RATIO = 1 / 8


class ConcurrentModificationError(RuntimeError):
    """Another job has replaced the data on which this change was based."""


class VerificationError(RuntimeError):
    """Rewritten data failed verification. The table has not been changed."""


@dataclass(frozen=True)
class DatePartition:
    """A table's partition column and the SQL expression that derives a row's date."""

    column: str
    expression: str


@dataclass(frozen=True)
class TransactionId:
    """Identifies a write to make it idempotent. Numbers must increase for each writer."""

    writer: str
    number: int = 0


@dataclass(frozen=True)
class Version:
    """A table version: its schema, data folders and each writer's last committed transaction."""

    number: int
    schema: str
    folders: list[str] = field(default_factory=list)
    loads: dict[str, int] = field(default_factory=dict)

    def has(self, load: TransactionId | None) -> bool:
        """Return whether the transaction is already committed as of this version."""
        return load is not None and self.loads.get(load.writer, -1) >= load.number

    def next_load(self, writer: str) -> TransactionId:
        """Return the writer's next transaction ID as of this version."""
        return TransactionId(writer, self.loads.get(writer, -1) + 1)


@dataclass(frozen=True)
class _Commit:
    """A commit log entry: a delta on the previous ``depth`` commits, or a snapshot at depth 0."""

    number: int
    schema: str
    folders: list[str] = field(default_factory=list)
    loads: dict[str, int] = field(default_factory=dict)
    retired: list[str] = field(default_factory=list)
    depth: int = 0

    def applied_to(self, previous: Version | None) -> Version:
        if not self.depth:
            return Version(self.number, self.schema, self.folders, self.loads)
        retired = set(self.retired)
        folders = [
            name for name in previous.folders if name not in retired
        ] + self.folders
        return Version(
            self.number, previous.schema, folders, previous.loads | self.loads
        )


def parse_batch_number(folder: str) -> int:
    """Extract the batch number from a data folder path."""
    return int(folder.split("/")[1].removeprefix("batch="))


def parse_partition_date(folder: str) -> str:
    """Extract the date string from a partitioned table's data folder path."""
    return folder.rpartition("=")[2]


class Table:
    """A table with a fixed schema, created at ``path`` if it does not exist.

    ``hidden`` columns are stored for maintenance jobs and are not exposed to readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        partition: DatePartition | None = None,
        file_format: str = "parquet",
        hidden: Columns | None = None,
    ):
        self.spark = spark
        self.columns = {**columns, **(hidden or {})}
        self._shown = list(columns)
        self.partition = partition
        self._dates = {partition.column: DATE} if partition else {}
        self._format = file_format
        self._options = _FORMAT_OPTIONS[file_format]
        self._data = Folder(spark, f"{path}/data")
        self._versions = Folder(spark, f"{path}/versions")
        self._written: set[str] = set()
        self._retired: set[str] = set()

        schema = (
            f"{file_format} {to_struct_type(self.columns | self._dates).simpleString()}"
        )
        if self._versions.last("*.json") is None:
            self._publish(_Commit(0, schema), None)
        self._known = self._read_newest()
        if self._known[0].schema != schema:
            raise ValueError(f"{path} holds {self._known[0].schema}, not {schema}")

    def version(self) -> Version:
        """Return the latest version, reading only the commits this instance has not yet seen."""
        return self._catch_up()[0]

    def folders(self, dates: Collection[str] | None = None) -> list[str]:
        """List the active data folders, optionally filtered by partition date."""
        return [
            name
            for name in self.version().folders
            if dates is None or parse_partition_date(name) in dates
        ]

    def scan(
        self, folders: Sequence[str] | None = None, with_batch: bool = False
    ) -> DataFrame:
        """Read the whole table or the given data folders, including the partition column.

        ``with_batch`` adds ``batch``, the number of the transaction that wrote the row.
        """
        folders = self.folders() if folders is None else folders
        stored_columns = self.columns | {"write": STRING, "batch": LONG} | self._dates
        columns_to_drop = ["write"] if with_batch else ["write", "batch"]
        if not folders:
            return from_records(self.spark, [], stored_columns).drop(*columns_to_drop)
        paths = [self.path_of(name) for name in folders]
        reader = self.spark.read.options(basePath=self._data.path, **self._options)
        return reader.load(paths, self._format, to_struct_type(stored_columns)).drop(
            *columns_to_drop
        )

    def read(self) -> DataFrame:
        """Read the table, returning only its declared columns."""
        return self.scan().select(*self._shown)

    def read_dates(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read the declared and partition columns, pruning other dates before listing files."""
        return self.scan(self.folders(dates)).select(*self._shown, *self._dates)

    def live_query(self) -> str:
        """Build a Spark SQL query that returns the table's contents as of execution time.

        The query doesn't depend on this library, so it can define a view in any session or catalog.
        It references the commit log first, so every folder in the log is fully written before the
        data files are listed.
        """
        if self._format != "parquet":
            raise ValueError("only Parquet files tell SQL their schema")
        partition_dirs = [f"{name}=1970-01-01" for name in self._dates]
        schema_path = "/".join(
            [self._data.path, "write=schema", "batch=0", *partition_dirs]
        )
        from_records(self.spark, [], self.columns).write.parquet(
            schema_path, mode="ignore"
        )
        commit_schema = "folders array<string>, retired array<string>"
        path_segments = ", ".join(
            f"'{name}=' || {name}" for name in ("write", "batch", *self._dates)
        )
        return f"""WITH changes AS (
    SELECT from_json(value, '{commit_schema}') AS change
    FROM text.`{self._versions.qualified}` WHERE _metadata.file_name LIKE '%.json'
), live AS (
    SELECT explode(change.folders) AS folder FROM changes
    EXCEPT SELECT explode(change.retired) FROM changes
)
SELECT {", ".join([*self._shown, *self._dates])}
FROM parquet.`{self._data.qualified}`
LEFT SEMI JOIN live ON folder = concat_ws('/', {path_segments})"""

    def dated(self, df: DataFrame) -> DataFrame:
        """Add the partition column if it is missing."""
        if self.partition is None or self.partition.column in df.columns:
            return df
        return df.select(
            "*", *named_columns(**{self.partition.column: self.partition.expression})
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition date so that the output file count scales with data size."""
        return self.dated(df).hint("rebalance", *self._dates)

    def strays(self) -> tuple[list[str], list[str]]:
        """List the orphaned data folders and the incomplete writes left on disk."""
        on_disk = self._data.find(self._folder_pattern("write=*"))
        return sorted(set(on_disk) - set(self.folders())), self._data.find(
            "write=*/_temporary"
        )

    def path_of(self, folder: str) -> str:
        """Return the full path of a data folder."""
        return f"{self._data.path}/{folder}"

    def folders_for(self, df: DataFrame) -> list[str]:
        """List the active data folders for the partition dates present in ``df``."""
        if self.partition is None:
            return self.folders()
        dates_df = (
            self.dated(df).selectExpr(f"string({self.partition.column})").distinct()
        )
        return self.folders({date for (date,) in dates_df.collect()})

    def stage(self, df: DataFrame, batch: str = "0") -> list[str]:
        """Write rows to new, uncommitted data folders and return those folders.

        The output is partitioned by the SQL expression ``batch``.
        """
        # The letter prefix stops partition type inference from treating the ID as a number.
        write_dir = self._data.claim("write=w")
        cast_exprs = [
            f"CAST({name} AS {data_type.simpleString()}) AS {name}"
            for name, data_type in self.columns.items()
        ]
        self.dated(df).selectExpr(
            *cast_exprs, f"{batch} AS batch", *self._dates
        ).write.save(
            f"{self._data.path}/{write_dir}",
            self._format,
            partitionBy=["batch", *self._dates],
            **self._options,
        )
        folders = self._data.find(self._folder_pattern(write_dir))
        if not folders:
            self._data.discard(write_dir)
        self._written.update(folders)
        return folders

    def commit(
        self,
        add: Sequence[str],
        retire: Sequence[str] = (),
        load: TransactionId | None = None,
    ) -> None:
        """Atomically add the staged folders to the table and remove the retired ones."""
        retired = set(retire)
        transactions = {load.writer: load.number} if load else {}
        while add or retired or transactions:
            current_version, depth = self._catch_up()
            if current_version.has(load):
                return
            if not retired.issubset(current_version.folders):
                raise ConcurrentModificationError(
                    f"{self._data.path} was rewritten meanwhile; run again"
                )
            commit = _Commit(
                current_version.number + 1,
                "",
                list(add),
                transactions,
                sorted(retired),
                depth + 1,
            )
            new_version = commit.applied_to(current_version)
            if commit.depth >= _SNAPSHOT_CHANGE_RATIO * len(new_version.folders):
                commit = _Commit(**asdict(new_version), retired=commit.retired)
            if self._publish(commit, current_version):
                self._retired.update(retired)
                return

    def append(self, df: DataFrame, load: TransactionId | None = None) -> None:
        """Append rows, unless the transaction is already committed."""
        self.replace([], df, load)

    def replace(
        self, folders: Sequence[str], df: DataFrame, load: TransactionId | None = None
    ) -> None:
        """Replace the given folders with ``df``, unless the transaction is already committed."""
        if not self.version().has(load):
            self.commit(self.stage(df, str(load.number if load else 0)), folders, load)

    def purge(self) -> list[str]:
        """Delete the folders that this instance both wrote and retired.

        Data written by other runs is never deleted. If this instance retired any such folders,
        their paths are returned for the storage retention process to remove.
        """
        own_folders = self._retired & self._written
        external_folders = self._retired - self._written
        self._written -= own_folders
        self._retired = set()
        active_write_ids = {_parse_write_id(name) for name in self._written}
        for name in {
            name if _parse_write_id(name) in active_write_ids else _parse_write_id(name)
            for name in own_folders
        }:
            self._data.discard(name)
        return [self.path_of(name) for name in sorted(external_folders)]

    def _folder_pattern(self, write_dir: str) -> str:
        return "/".join([write_dir, "batch=*", *(f"{name}=*" for name in self._dates)])

    def _read_change(self, file_name: str) -> _Commit:
        return _Commit(**json.loads(self._versions.read_text(file_name)))

    def _read_newest(self) -> tuple[Version, int]:
        latest_commit = self._read_change(self._versions.last("*.json"))
        version = None
        for number in range(
            latest_commit.number - latest_commit.depth, latest_commit.number
        ):
            version = self._read_change(_version_file_name(number)).applied_to(version)
        return latest_commit.applied_to(version), latest_commit.depth

    def _catch_up(self) -> tuple[Version, int]:
        """Return the latest version and the number of commits since the last snapshot."""
        version, depth = self._known
        if not self._versions.exists(_version_file_name(version.number)):
            version, depth = self._read_newest()
        while self._versions.exists(
            file_name := _version_file_name(version.number + 1)
        ):
            commit = self._read_change(file_name)
            version = commit.applied_to(version)
            depth = commit.depth
        self._known = version, depth
        return version, depth

    def _publish(self, commit: _Commit, previous: Version | None) -> bool:
        try:
            self._versions.publish_text(
                _version_file_name(commit.number), json.dumps(asdict(commit))
            )
        except FileExistsError:
            return False
        self._known = commit.applied_to(previous), commit.depth
        return True


def _parse_write_id(folder: str) -> str:
    return folder.partition("/")[0]


def _version_file_name(number: int) -> str:
    return f"{number:010d}.json"
