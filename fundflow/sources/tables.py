"""Parquet or CSV tables that support appends and atomic overwrites.

Spark's overwrite mode deletes the old files before the new ones exist, so a failed job loses the
table. Here an overwrite goes to a new numbered folder (a layer) and is committed by a marker file::

    etf_holdings/00001-whole/_PUBLISHED    replaces everything before it
    etf_holdings/00002-added/dt=.../       ordinary appends
    etf_holdings/00003-parts/_PUBLISHED    replaces the partitions that it contains

The current partitions are read in one scan regardless of the number of layers. Nothing is deleted, so
concurrent readers are unaffected by writes. A table supports only one writer at a time.
"""

from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundflow.operators.merge import conform_to_schema, union_all
from fundflow.sources import folders

# CSV options that round-trip any string, including leading and trailing whitespace and line breaks.
LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

PUBLISHED_MARKER = "_PUBLISHED"
NUMBERED_FOLDER_GLOB = "[0-9][0-9][0-9][0-9][0-9]*-[a-z]*"
_ADDED, _PARTS, _WHOLE = "added", "parts", "whole"


@dataclass(frozen=True)
class Table:
    """A table stored at ``path``, optionally partitioned by a date or integer column.

    ``base`` is the path of existing Parquet data that provides the initial rows. It is read in place and
    never modified.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str | None = None
    base: str | None = None
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read a snapshot of the table. Later writes are not visible in the returned DataFrame.

        ``partitions`` selects the partitions to read. The others are pruned before file listing. Spark treats two
        reads of one folder as identical, so materialize the first before comparing it with a read after an append.
        """
        layers, dfs = self._layers(), []
        if self.partition:
            paths_by_partition, replaced = self._partition_paths(layers)
            partition_values = (
                paths_by_partition if partitions is None else set(map(str, partitions))
            )
            scan_paths = [
                path
                for value in partition_values
                for path in paths_by_partition.get(value, [])
            ]
            # Partitions span multiple layers, which Spark would otherwise treat as separate table roots.
            scan_options = {
                "basePath": self.path,
                "ignoreInvalidPartitionPaths": "true",
            }
        else:
            scan_paths = layers
            replaced = []
            scan_options = {}
        if scan_paths:
            dfs.append(self._scan(scan_paths, **scan_options))
        if self._shows_base(layers):
            df = self._scan([self.base])
            dfs.append(
                df.filter(~F.col(self.partition).isin(replaced)) if replaced else df
            )
        df = (
            union_all(dfs).select(*self.schema.names)
            if dfs
            else create_empty_df(self.spark, self.schema)
        )
        return (
            df
            if partitions is None
            else df.filter(F.col(self.partition).isin(list(partitions)))
        )

    def locations(self) -> list[str]:
        """Return the numbered folders that contain current rows, newest first."""
        layers = self._layers()
        if not self.partition:
            return layers
        active_layers = {
            _parent_path(path)
            for paths in self._partition_paths(layers)[0].values()
            for path in paths
        }
        return [
            layer
            for layer in layers
            if layer in active_layers or layer.endswith(_WHOLE)
        ]

    def superseded(self) -> list[str]:
        """Return the obsolete folders. They can be deleted once no running job reads them."""
        all_folders = self._folders()
        active_folders = {
            *self.locations(),
            *[folder for folder in all_folders[-1:] if folder.endswith(_ADDED)],
        }
        return [folder for folder in all_folders if folder not in active_folders]

    def dates(self) -> list[date]:
        """Return the load dates of a date-partitioned table in ascending order. Partitions are listed, not scanned."""
        layers = self._layers()
        load_dates = set(map(date.fromisoformat, self._partition_paths(layers)[0]))
        if self._shows_base(layers):
            base_dates = [
                date.fromisoformat(_value(path))
                for path in folders.find(self.spark, self.base, "dt=*")
            ]
            load_dates.update(base_dates or collect_load_dates(self._scan([self.base])))
        return sorted(load_dates)

    def next_id(self, column: str) -> int:
        """Return the maximum value of an id column plus one, or 1 if it has no values.

        Each maximum is saved as a high-water mark hint. Filtering on it lets Parquet statistics skip older
        files, so a daily load does not scan the ids of the full history.
        """
        hints = [
            int(_value(path))
            for path in folders.find(self.spark, self.path, f"_hints/{column}=*")
        ]
        df = self.read()
        for candidates in (
            [df.filter(F.col(column) >= max(hints)), df] if hints else [df]
        ):
            max_id = candidates.agg(F.max(column)).first()[0]
            if max_id is not None:
                folders.touch(self.spark, f"{self.path}/_hints/{column}={max_id}")
                return max_id + 1
        return 1

    def append(self, df: DataFrame) -> None:
        """Append rows without repartitioning. Each task writes one file per table partition."""
        latest = self._folders()[-1:]
        self._write(
            df,
            (
                latest[0]
                if latest and latest[0].endswith(_ADDED)
                else self._new_folder(_ADDED)
            ),
        )

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the whole table. ``df`` may be derived from this table."""
        self._publish(self._balanced(df), _WHOLE)

    def replace_partitions(
        self, df: DataFrame, also: Collection = (), rebalance: bool = True
    ) -> None:
        """Atomically overwrite every partition that occurs in ``df`` or in ``also``.

        With ``rebalance=False``, rows are written without repartitioning, which avoids shuffling large rows.
        """
        if not self.partition:
            raise ValueError(f"{self.path} is not partitioned")
        self._publish(self._balanced(df) if rebalance else df, _PARTS, also)

    def compact(self) -> None:
        """Rewrite the table into one folder of well-sized files, which supersedes all others."""
        if not any(latest.endswith(_WHOLE) for latest in self._layers()[:1]):
            self.replace(
                self.read() if self.partition else self.read().hint("rebalance")
            )

    def _scan(self, paths: list[str], **scan_options: str) -> DataFrame:
        return self.spark.read.load(
            paths, self.file_format, self.schema, **self.options, **scan_options
        )

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance so that a small partition is written as one file and a large one is split across tasks."""
        return df.hint("rebalance", self.partition) if self.partition else df

    def _publish(
        self, df: DataFrame, layer_type: str, partitions: Collection = ()
    ) -> None:
        folder = self._new_folder(layer_type)
        self._write(df, folder)
        for value in partitions:
            folders.touch(self.spark, f"{folder}/{self.partition}={value}/_REPLACED")
        folders.touch(self.spark, f"{folder}/{PUBLISHED_MARKER}")

    def _write(self, df: DataFrame, folder: str) -> None:
        conform_to_schema(df, self.schema).write.save(
            folder, self.file_format, "append", self.partition, **self.options
        )

    def _layers(self) -> list[str]:
        """Return the append and committed overwrite layers, newest first, back to the latest full overwrite."""
        published = set(
            map(
                _parent_path,
                folders.find(
                    self.spark, self.path, f"{NUMBERED_FOLDER_GLOB}/{PUBLISHED_MARKER}"
                ),
            )
        )
        layers = []
        for folder in reversed(self._folders()):
            if folder.endswith(_ADDED) or folder in published:
                layers.append(folder)
                if folder.endswith(_WHOLE):
                    break
        return layers

    def _partition_paths(
        self, layers: list[str]
    ) -> tuple[dict[str, list[str]], list[str]]:
        """Return the current data paths for each partition, and the partitions that have been overwritten."""
        paths_by_layer = defaultdict(list)
        paths_by_partition = defaultdict(list)
        replaced = set()
        for path in folders.find(
            self.spark, self.path, f"{NUMBERED_FOLDER_GLOB}/{self.partition}=*"
        ):
            paths_by_layer[_parent_path(path)].append(path)
        for layer in layers:
            for path in paths_by_layer[layer]:
                if _value(path) not in replaced:
                    paths_by_partition[_value(path)].append(path)
            if not layer.endswith(_ADDED):
                replaced.update(map(_value, paths_by_layer[layer]))
        return paths_by_partition, sorted(replaced)

    def _shows_base(self, layers: list[str]) -> bool:
        return self.base is not None and not any(
            layer.endswith(_WHOLE) for layer in layers
        )

    def _folders(self) -> list[str]:
        return sorted(
            folders.find(self.spark, self.path, NUMBERED_FOLDER_GLOB),
            key=_folder_number,
        )

    def _new_folder(self, layer_type: str) -> str:
        return f"{self.path}/{max(map(_folder_number, self._folders()), default=0) + 1:05d}-{layer_type}"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so joins with it are optimized away."""
    return conform_to_schema(spark.range(0).select().limit(0), schema)


def collect_load_dates(df: DataFrame) -> list[date]:
    """Collect the distinct load dates in ``df``. The result is small, with at most one entry per calendar day."""
    return [row.dt for row in df.select("dt").distinct().collect()]


def _parent_path(path: str) -> str:
    return path.rpartition("/")[0]


def _value(path: str) -> str:
    return path.rpartition("=")[2]


def _folder_number(folder: str) -> int:
    return int(folder.rpartition("/")[2].partition("-")[0])
