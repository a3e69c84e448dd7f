"""The tables, reports and markers that the jobs maintain under one root folder."""

from dataclasses import dataclass, replace
from datetime import UTC, date, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from fundflow import schemas
from fundflow.session import new_scratch_path
from fundflow.sources import folders
from fundflow.sources.dataset import table_path
from fundflow.sources.tables import NUMBERED_FOLDER_GLOB, PUBLISHED_MARKER, Table

# Each row group is read by a single task. Raw files compress so well that the default size would overload it.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(8 * 2**20)}


@dataclass(frozen=True)
class Warehouse:
    """Provides access to the tables, models and markers stored under ``root``.

    If ``base`` points to a data folder, its tables supply the initial security master, holdings history
    and URL catalog without being copied. All writes go to ``root``.
    """

    spark: SparkSession
    root: str
    base: str | None = None

    @classmethod
    def sandbox(cls, spark: SparkSession, base: str | None = None) -> "Warehouse":
        """Create a warehouse in the shared scratch folder for dry runs against ``base``."""
        return cls(spark, new_scratch_path(spark, "warehouse"), base)

    @property
    def stocks(self) -> Table:
        """The security master: one row per symbol, including funds."""
        return self._stored("stocks")

    @property
    def holdings(self) -> Table:
        """The holdings history: one row per fund, held security and load date."""
        return self._stored("etf_holdings", partition="dt")

    @property
    def traced_holdings(self) -> Table:
        """The holdings history, with each row's source ``file_id`` for lineage."""
        return replace(self.holdings, schema=schemas.TRACED_HOLDINGS)

    @property
    def urls(self) -> Table:
        """The URL catalog: the download URL of each fund's holdings file."""
        return self._stored("etf_urls")

    @property
    def downloads(self) -> Table:
        """The raw bytes fetched for each fund and load date, or the failure reason."""
        return self.table(
            "downloads",
            schemas.DOWNLOADS,
            partition="dt",
            options=_SMALL_ROW_GROUP_OPTIONS,
        )

    @property
    def movers(self) -> Table:
        """Each fund's top share changes as of the last refresh."""
        return self.table("top_movers", schemas.MOVERS)

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the root."""
        return f"{self.root}/{name}"

    def table(self, name: str, schema: StructType, **table_kwargs) -> Table:
        """Return the table ``name`` under the root. ``table_kwargs`` sets the optional fields of ``Table``."""
        return Table(self.spark, self.path(name), schema, **table_kwargs)

    def tables(self) -> list[Table]:
        """List the core tables and every other Parquet table that a job or stream has written."""
        by_path = {
            table.path: table
            for table in (self.stocks, self.traced_holdings, self.urls, self.downloads)
        }
        for pattern in ("*", "quarantine/*"):
            numbered_folders = folders.find(
                self.spark, self.root, f"{pattern}/{NUMBERED_FOLDER_GLOB}"
            )
            for name in sorted(
                {
                    pattern.replace("*", folder.split("/")[-2])
                    for folder in numbered_folders
                }
            ):
                if self.path(name) not in by_path and (table := self._as_written(name)):
                    by_path[table.path] = table
        return list(by_path.values())

    def read(self, name: str) -> DataFrame:
        """Read the current rows of the Parquet table ``name``, inferring its schema."""
        if not (table := self._as_written(name)):
            raise FileNotFoundError(f"Nothing has been written to {self.path(name)}")
        return table.read()

    def publish(self, name: str, df: DataFrame) -> Table:
        """Overwrite the table ``name`` with ``df``."""
        table = self.table(name, df.schema.toNullable())
        table.replace(df)
        return table

    def record(self, name: str, df: DataFrame, within: Column | None = None) -> None:
        """Append rows to the log table ``name``, skipping those it already contains.

        ``within`` is a predicate that every row of ``df`` must satisfy. It avoids a full scan of a large log.
        """
        table = self.table(name, df.schema.toNullable())
        if table.locations():
            existing = table.read() if within is None else table.read().filter(within)
            df = df.join(
                existing,
                [df[key].eqNullSafe(existing[key]) for key in df.columns],
                "left_anti",
            )
        table.append(df)

    def quarantine(self, name: str, rejected: DataFrame) -> None:
        """Append rejected rows, with their ``reason``, to ``quarantine/<name>``."""
        self.record(f"quarantine/{name}", rejected)

    def save_model(self, name: str, model: PipelineModel) -> None:
        """Save a trained model as a new version under ``models/<name>``."""
        folder = self.path(f"models/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}")
        model.save(folder)
        folders.touch(self.spark, f"{folder}/{PUBLISHED_MARKER}")

    def load_model(self, name: str) -> PipelineModel:
        """Load the latest fully saved version of the model ``name``."""
        markers = folders.find(
            self.spark, self.path(f"models/{name}"), f"*/{PUBLISHED_MARKER}"
        )
        if not markers:
            raise FileNotFoundError(
                f"No model has been saved to {self.path(f'models/{name}')}"
            )
        return PipelineModel.load(markers[-1].removesuffix(f"/{PUBLISHED_MARKER}"))

    def fix_setting(self, name: str, value: object) -> str:
        """Pin a setting that stored state depends on to its first value, and return that value as a string."""
        if not (markers := folders.find(self.spark, self.root, f"settings/{name}=*")):
            folders.touch(self.spark, self.path(f"settings/{name}={value}"))
        return markers[0].rpartition("=")[2] if markers else str(value)

    def mark_finished(self, load_date: date) -> None:
        """Mark the load for ``load_date`` as fully written to the holdings history."""
        folders.touch(self.spark, self._finish_marker(load_date))

    def is_finished(self, load_date: date) -> bool:
        """Return whether the load for ``load_date`` completed."""
        return folders.exists(self.spark, self._finish_marker(load_date))

    def _finish_marker(self, load_date: date) -> str:
        return self.path(f"finished_loads/{load_date.isoformat()}")

    def _as_written(self, name: str) -> Table | None:
        """Infer a table's schema and partitioning from its latest Parquet file. Return None if it has no files."""
        for pattern in ("*=*/*.parquet", "*.parquet"):
            if files := folders.find(
                self.spark, self.path(name), f"{NUMBERED_FOLDER_GLOB}/{pattern}"
            ):
                folder, *partitions, _ = files[-1].rsplit("/", pattern.count("/") + 1)
                schema = (
                    self.spark.read.option("basePath", folder).parquet(files[-1]).schema
                )
                return self.table(
                    name,
                    schema,
                    partition=partitions[0].partition("=")[0] if partitions else None,
                )
        return None

    def _stored(self, name: str, partition: str | None = None) -> Table:
        base = table_path(self.base, name) if self.base else None
        return self.table(
            name, schemas.DATASET_TABLES[name], partition=partition, base=base
        )
