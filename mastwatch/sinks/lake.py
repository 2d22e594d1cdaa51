"""The Bronze, Silver and Gold layers, shared by the streaming and batch jobs."""

from collections.abc import Collection, Mapping

from pyspark.sql import SparkSession

from mastwatch import schemas
from mastwatch.files import Folder
from mastwatch.functions.aggregates import EXACT_SUMS
from mastwatch.functions.clocks import utc_date
from mastwatch.sinks.raw_text import RawTextArchive
from mastwatch.sinks.table import DatePartition, Table

BY_PUBLISH_DATE = DatePartition("publish_date", utc_date("publish_ts"))
BY_WINDOW_DATE = DatePartition("publish_date", utc_date("window_start"))

KPI_LAYERS = {"gold_tower_kpi": schemas.TOWER_KEYS, "gold_time_kpi": schemas.TIME_KEYS}
GOLD_LAYERS = ("gold_events", *KPI_LAYERS)
LAYERS = ("bronze", "silver", *GOLD_LAYERS)
OPTIONAL_LAYERS = ("quarantine", "late_events", "bronze_text")


class Lake:
    """Provides access by name to the five layers and their side outputs under one root directory.

    ``locations`` overrides the paths of individual layers, for example to put Bronze on cheaper
    storage. ``keep_publish_time`` appends ``publish_ts`` to the 21 Gold event columns. If
    ``create`` is false, accessing a missing table raises ``FileNotFoundError``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        locations: Mapping[str, str] | None = None,
        silver_format: str = "json",
        keep_publish_time: bool = False,
        create: bool = True,
    ):
        publish_ts_column = (
            {"publish_ts": schemas.TIMESTAMP} if keep_publish_time else {}
        )
        self.spark = spark
        self.root = root
        self._create = create
        self._layout = {
            "bronze": (schemas.BRONZE, BY_PUBLISH_DATE),
            "quarantine": (schemas.QUARANTINE, BY_PUBLISH_DATE),
            "silver": (schemas.SILVER, BY_PUBLISH_DATE, silver_format),
            "gold_events": (schemas.GOLD_EVENTS | publish_ts_column, BY_PUBLISH_DATE),
            "gold_tower_kpi": (
                schemas.GOLD_TOWER_KPI,
                BY_WINDOW_DATE,
                "parquet",
                EXACT_SUMS,
            ),
            "gold_time_kpi": (
                schemas.GOLD_TIME_KPI,
                BY_WINDOW_DATE,
                "parquet",
                EXACT_SUMS,
            ),
            "late_events": (schemas.DELIVERED_EVENTS, BY_PUBLISH_DATE),
            "undecodable": (schemas.UNDECODABLE, BY_PUBLISH_DATE),
        }
        default_paths = {
            layer: f"{root}/{layer}" for layer in (*self._layout, "bronze_text")
        }
        self._paths = default_paths | dict(locations or {})
        if unknown_layers := self._paths.keys() - default_paths.keys():
            raise ValueError(f"unknown layers: {sorted(unknown_layers)}")
        self._tables: dict[str, Table] = {}

    def __contains__(self, layer: str) -> bool:
        return Folder(self.spark, self._paths[layer]).exists()

    def __getitem__(self, layer: str) -> Table:
        if layer not in self._tables:
            path = self._paths[layer]
            if not (self._create or layer in self):
                raise FileNotFoundError(f"there is no {layer} table at {path}")
            self._tables[layer] = Table(self.spark, path, *self._layout[layer])
        return self._tables[layer]

    def raw_text(self) -> RawTextArchive:
        """Return the ``bronze_text`` layer. Payloads not storable as text go to ``undecodable``."""
        return RawTextArchive(self.spark, self._paths["bronze_text"])

    def view_definitions(self, temporary: bool = True) -> list[str]:
        """Return SQL statements that create views of the three Gold tables in any Spark session.

        Each view reflects its table's contents at query time and includes ``publish_date``.
        """
        create_clause = f"CREATE OR REPLACE {'TEMPORARY ' * temporary}VIEW"
        return [
            f"{create_clause} {layer} AS\n{self[layer].live_query()}"
            for layer in GOLD_LAYERS
        ]

    def register_views(self) -> None:
        """Register the Gold tables by layer name as temp views that always show current data."""
        for statement in self.view_definitions():
            self.spark.sql(statement)

    def register_snapshots(self, dates: Collection[str] | None = None) -> None:
        """Register snapshots of the Gold tables as temp views, optionally limited to ``dates``.

        Query planning is faster on these than on the live views.
        """
        for layer in GOLD_LAYERS:
            self[layer].read_dates(dates).createOrReplaceTempView(layer)
