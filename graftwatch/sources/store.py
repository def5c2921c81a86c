"""Result store: a folder of Parquet tables with atomic multi-table commits.

A run writes to a new subfolder, then publishes a small index listing the folders that make up each
table. Readers use the latest index, so they never see partial writes, and an aborted run leaves the
existing tables unchanged. Data written by earlier runs is never overwritten or deleted;
``TableSet.unused_folders`` lists the folders that a retention job can remove.

Keyed tables are hash-bucketed, so an update reads and writes only the buckets that contain its keys.
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import partial
from itertools import count, zip_longest
from typing import Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from graftwatch.filesystem import Location
from graftwatch.functions.cells import NULL_TEXT, SEPARATOR
from graftwatch.operators.joins import estimate_size_in_bytes, bloom_left_join
from graftwatch.operators.rows import union_all
from graftwatch.scratch import create_result_folder
from graftwatch.session import listing_in_few_tasks, run_concurrently
from graftwatch.writing import MAX_OPEN_FILES, write_partitioned

MAX_UPSERT_PARTS = 16

# For updates up to this size, writing one file per task and bucket would produce tiny files.
SMALL_CHANGE_BYTES = 32 * 1024 * 1024

# Config key for the number of buckets per ``area`` value. A table's bucket count is fixed on first write.
BUCKETS_CONF = "spark.graftwatch.buckets"
DEFAULT_BUCKETS = 4

CSV_OPTIONS = {
    "sep": SEPARATOR,
    "header": "true",
    "nullValue": NULL_TEXT,
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

PartitionColumns = Mapping[str, Column] | None
"""Named expressions that partition the output into subfolders. They are not part of the table schema, because
a folder name cannot distinguish null from an empty string, or the string ``007`` from a number."""

_INDEX_FOLDER = "_index"
_RUN_PREFIX = "run-"
_BUCKET_COLUMN = "key_bucket"


@dataclass
class TableMetadata:
    """Schema and storage layout of a table.

    Attributes:
        parts: Data folders of an unkeyed table, each partitioned by the ``partition_by`` columns.
        buckets: Data folders per bucket of a keyed table. Rows in later folders supersede rows with the same key.
        area: Key columns, such as the centre, that partition the table. Each partition has ``n_buckets`` buckets.
        cumulative: If true, later folders in a bucket append rows for a key instead of replacing them.
    """

    schema: dict
    keys: list[str] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    partition_by: list[str] = field(default_factory=list)
    buckets: dict[str, list[str]] = field(default_factory=dict)
    area: list[str] = field(default_factory=list)
    n_buckets: int = 1
    cumulative: bool = False

    def folders(self) -> list[str]:
        return self.parts + [
            folder for folders in self.buckets.values() for folder in folders
        ]

    def bucket_of_row(self) -> Column:
        area = [F.hex(F.hash(*self.area))] if self.area else []
        return F.concat_ws(
            "-", *area, F.pmod(F.xxhash64(*self.keys), F.lit(self.n_buckets))
        )


@dataclass
class TableSetIndex:
    """Metadata snapshot of a table set after a run."""

    version: int = 0
    batch_id: int = -1
    notes: dict[str, str] = field(default_factory=dict)
    tables: dict[str, TableMetadata] = field(default_factory=dict)
    handouts: dict[str, str] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> Self:
        fields = json.loads(text)
        return cls(
            **fields
            | {
                "tables": {
                    name: TableMetadata(**table)
                    for name, table in fields["tables"].items()
                }
            }
        )


class TableSet:
    """Named tables under one path. Supports a single writer; a concurrent writer fails on commit."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.location = Location(spark, path)

    def index(self) -> TableSetIndex:
        """Return the latest published index, or an empty index if there is none."""
        folder = self.location / _INDEX_FOLDER
        index_files = folder.names()
        return (
            TableSetIndex.from_json((folder / index_files[-1]).read_text())
            if index_files
            else TableSetIndex()
        )

    def names(self) -> list[str]:
        return sorted(self.index().tables)

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table. Later runs do not affect the returned DataFrame."""
        return _read_table(self.location, self.index(), name)

    def replace(self, **tables: DataFrame) -> Self:
        """Replace the given tables in a single atomic commit."""
        with self.begin() as run:
            run.replace_all(**tables)
        return self

    def begin(self, cutoff: date | None = None) -> "Run":
        """Begin a transaction, recording the report's ``cutoff`` date if given."""
        run = Run(self)
        run.index.notes["cutoff"] = cutoff.isoformat() if cutoff else ""
        return run

    def cutoff(self) -> date | None:
        iso_date = self.index().notes.get("cutoff")
        return date.fromisoformat(iso_date) if iso_date else None

    def folders(self, name: str) -> list[str]:
        """Return the data folder paths of a table or CSV handout."""
        index = self.index()
        parts = (
            [index.handouts[name]]
            if name in index.handouts
            else index.tables[name].folders()
        )
        return [f"{self.location.path}/{part}" for part in parts]

    def unused_folders(self) -> list[str]:
        """Return the folders of superseded and uncommitted runs. Call only while no job is writing to the set."""
        index = self.index()
        parts = [part for table in index.tables.values() for part in table.folders()]
        referenced_runs = {
            part.split("/")[0] for part in (*parts, *index.handouts.values())
        }
        runs = [name for name in self.location.names() if name.startswith(_RUN_PREFIX)]
        return [
            f"{self.location.path}/{name}"
            for name in runs
            if name not in referenced_runs
        ]


class Run:
    """A transaction on a table set. As a context manager, it commits on success and rolls back on failure.

    Attributes:
        index: The index at the start of the run, plus the run's uncommitted changes.
    """

    def __init__(self, tables: TableSet) -> None:
        self.index = tables.index()
        self.index.version += 1
        self._root = tables.location
        self._folder = self._root.new_folder(f"{_RUN_PREFIX}{self.index.version:06d}")
        self._part_numbers = count()

    def __enter__(self) -> Self:
        return self

    def __exit__(
        self, exc_type: type[BaseException] | None, *exc_details: object
    ) -> None:
        if exc_type is None:
            self.publish()
        else:
            self._folder.remove()

    def has(self, name: str) -> bool:
        return name in self.index.tables

    def read(self, name: str) -> DataFrame:
        """Read a table, including this run's uncommitted changes."""
        return _read_table(self._root, self.index, name)

    def read_around(self, name: str, df: DataFrame) -> DataFrame:
        """Read only the buckets of a keyed table that the keys in ``df`` hash to."""
        table = self.index.tables[name]
        return _read_merged_buckets(
            self._root,
            table,
            [table.buckets[bucket] for bucket in _find_affected_buckets(table, df)],
        )

    def drop(self, name: str) -> None:
        self.index.tables.pop(name, None)

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        folders: PartitionColumns = None,
    ) -> None:
        """Create or replace an unkeyed table."""
        self.drop(name)
        self.append(name, df, partition_by, folders)

    def replace_all(self, **tables: DataFrame) -> None:
        run_concurrently(
            self._root.spark,
            *(partial(self.replace, name, df) for name, df in tables.items()),
        )

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        folders: PartitionColumns = None,
    ) -> None:
        """Append rows without rewriting existing data. Filters on ``partition_by`` benefit from partition pruning."""
        table = self._table(
            name, TableMetadata(df.schema.jsonValue(), partition_by=list(partition_by))
        )
        table.parts.append(self._write(name, df, table.partition_by, folders))

    def adopt(self, name: str, source_dir: Location, schema: StructType) -> None:
        """Move a Parquet folder just written by this job into the set and register it as a complete table."""
        source_dir.move_to(self._folder / name)
        self.index.tables[name] = TableMetadata(
            schema.jsonValue(), parts=[f"{self._folder.name}/{name}"]
        )

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        area: Sequence[str] = (),
        source: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, replacing all existing rows with matching keys.

        Uses merge-on-read, so only the new rows are written. When a bucket reaches ``MAX_UPSERT_PARTS`` folders,
        its deltas are compacted into one. The base folder is rewritten only once the deltas are at least as large.

        Args:
            source: A cheap-to-scan proxy for ``df``, with the same ``area`` values and a similar size. If it
                indicates a large write to few buckets, each task writes its rows directly, without a shuffle.
        """
        table = self._keyed_table(name, df, keys, area, cumulative=False)
        self._add_to_buckets(
            name, df, gather=source is None or not _is_bulk_write(table, source)
        )
        self._compact(name)

    def insert(
        self, name: str, df: DataFrame, keys: Sequence[str], area: Sequence[str] = ()
    ) -> None:
        """Append to a keyed table, keeping existing rows with matching keys. Unlike ``upsert``, reads need no join."""
        self._keyed_table(name, df, keys, area, cumulative=True)
        self._add_to_buckets(name, df)
        self._compact(name)

    def rewrite_around(
        self, name: str, df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the buckets that ``read_around`` selects by applying ``transform`` to their rows."""
        table = self.index.tables[name]
        existing = _read_merged_buckets(
            self._root,
            table,
            [table.buckets.pop(bucket) for bucket in _find_affected_buckets(table, df)],
        )
        self._add_to_buckets(name, transform(existing))

    def hand_out(self, name: str, df: DataFrame, folders: PartitionColumns) -> None:
        """Write a CSV handout for manual review, in the same ``;``-delimited format as the exports."""
        _build_writer(df, folders).options(**CSV_OPTIONS).csv(
            f"{self._folder.path}/{name}"
        )
        self.index.handouts[name] = f"{self._folder.name}/{name}"

    def publish(self) -> None:
        staged_index = self._folder / "index.json"
        staged_index.create_text(json.dumps(asdict(self.index)))
        staged_index.move_to(
            self._root / _INDEX_FOLDER / f"{self.index.version:012d}.json"
        )

    def _table(self, name: str, default: TableMetadata) -> TableMetadata:
        table = self.index.tables.setdefault(name, default)
        if table.keys != default.keys:
            raise ValueError(
                f"The table {name} has the keys {table.keys}, not {default.keys}"
            )
        return table

    def _keyed_table(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        area: Sequence[str],
        cumulative: bool,
    ) -> TableMetadata:
        """Get or create a keyed table, fully compacting it first when switching between insert and upsert modes."""
        n_buckets = int(self._root.spark.conf.get(BUCKETS_CONF, str(DEFAULT_BUCKETS)))
        table = self._table(
            name,
            TableMetadata(
                df.schema.jsonValue(), list(keys), area=list(area), n_buckets=n_buckets
            ),
        )
        if table.buckets and table.cumulative != cumulative:
            existing, table.buckets = self.read(name), {}
            self._add_to_buckets(name, existing)
        table.cumulative = cumulative
        return table

    def _compact(self, name: str) -> None:
        table = self.index.tables[name]
        compaction_groups = []
        for folders in table.buckets.values():
            if len(folders) >= MAX_UPSERT_PARTS:
                base_size, *delta_sizes = (
                    (self._root / folder).size() for folder in folders
                )
                n_retained = int(sum(delta_sizes) < base_size)
                compaction_groups.append(folders[n_retained:])
                del folders[n_retained:]
        if compaction_groups:
            self._add_to_buckets(
                name, _read_merged_buckets(self._root, table, compaction_groups)
            )

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        folders: PartitionColumns = None,
    ) -> str:
        part = f"{self._folder.name}/{name}-{next(self._part_numbers)}"
        if partition_by:
            write_partitioned(df, f"{self._root.path}/{part}", *partition_by)
        else:
            _build_writer(df, folders).parquet(f"{self._root.path}/{part}")
        return part

    def _add_to_buckets(self, name: str, df: DataFrame, gather: bool = True) -> None:
        table = self.index.tables[name]
        bucketed = df.withColumn(_BUCKET_COLUMN, table.bucket_of_row())
        part = self._write(
            name,
            bucketed.hint("rebalance", _BUCKET_COLUMN) if gather else bucketed,
            [_BUCKET_COLUMN],
        )
        for folder in (self._root / part).names(folders_only=True):
            table.buckets.setdefault(
                folder.removeprefix(f"{_BUCKET_COLUMN}="), []
            ).append(f"{part}/{folder}")


def get_result_set(spark: SparkSession, result_dir: str | None, name: str) -> TableSet:
    """Return the table set ``name`` under ``result_dir``, defaulting to a new shared folder."""
    return TableSet(
        spark, f"{result_dir or create_result_folder(spark, 'results')}/{name}"
    )


def read_results(
    spark: SparkSession, result_dir: str
) -> dict[str, dict[str, DataFrame]]:
    """Read all tables under ``result_dir``, keyed by table set name and then by table name."""

    def read_table_set(root: Location) -> dict[str, DataFrame]:
        index = TableSet(spark, root.path).index()
        return {name: _read_table(root, index, name) for name in index.tables}

    folder = Location(spark, result_dir)
    return {
        name: read_table_set(folder / name) for name in folder.names(folders_only=True)
    }


def register_results(spark: SparkSession, result_dir: str) -> None:
    """Register each saved table as a temporary view named ``<set>_<table>`` for use in ``spark.sql``."""
    for set_name, tables in read_results(spark, result_dir).items():
        for name, table in tables.items():
            table.createOrReplaceTempView(f"{set_name}_{name}")


def _build_writer(df: DataFrame, folders: PartitionColumns) -> DataFrameWriter:
    partition_columns = {
        name: _encode_partition_value(value) for name, value in (folders or {}).items()
    }
    return (
        df.withColumns(partition_columns).write.partitionBy(*partition_columns)
        if partition_columns
        else df.write
    )


def _encode_partition_value(value: Column) -> Column:
    """Encode null and empty strings, which Spark would write to one partition. Escape values starting with ``(``."""
    special_value = (
        F.when(value.isNull(), "none")
        .when(value == "", "empty")
        .when(value.startswith("("), value)
    )
    return F.coalesce(F.concat(F.lit("("), special_value, F.lit(")")), value)


def _is_bulk_write(table: TableMetadata, df: DataFrame) -> bool:
    """Return whether ``df`` is large and spans few enough buckets for a task to keep one file open per bucket."""
    if estimate_size_in_bytes(df) <= SMALL_CHANGE_BYTES:
        return False
    return df.select(*table.area).distinct().count() * table.n_buckets <= MAX_OPEN_FILES


def _find_affected_buckets(table: TableMetadata, df: DataFrame) -> set[str]:
    return table.buckets.keys() & {
        bucket for (bucket,) in df.select(table.bucket_of_row()).distinct().collect()
    }


def _read_table(root: Location, index: TableSetIndex, name: str) -> DataFrame:
    if name not in index.tables:
        raise FileNotFoundError(f"No table {name} has been saved in {root.path}")
    table = index.tables[name]
    if table.keys:
        return _read_merged_buckets(root, table, table.buckets.values())
    if not table.partition_by:
        return _scan_folders(root, table, table.parts)
    schema = StructType.fromJson(table.schema)
    parts = (
        root.spark.read.schema(schema).parquet(f"{root.path}/{part}")
        for part in table.parts
    )
    return union_all(parts).select(*schema.names)


def _scan_folders(
    root: Location, table: TableMetadata, folders: Sequence[str]
) -> DataFrame:
    reader = root.spark.read.schema(StructType.fromJson(table.schema)).option(
        "recursiveFileLookup", "true"
    )
    with listing_in_few_tasks(root.spark):
        return reader.parquet(*(f"{root.path}/{folder}" for folder in folders))


def _read_merged_buckets(
    root: Location, table: TableMetadata, buckets: Collection[list[str]]
) -> DataFrame:
    """Return the current rows of the given buckets. Each layer (the n-th folder of every bucket) is one scan."""
    if table.parts:
        raise ValueError(
            f"A keyed table in {root.path} was saved without buckets, and has to be built again"
        )
    if table.cumulative:
        return _scan_folders(
            root, table, [folder for folders in buckets for folder in folders]
        )
    layers = [
        _scan_folders(root, table, [folder for folder in layer if folder])
        for layer in zip_longest(*buckets)
    ]
    if len(layers) < 2:
        return layers[0] if layers else _scan_folders(root, table, [])

    *older_layers, latest_layer = (
        layer.withColumn("_part", F.lit(i)) for i, layer in enumerate(layers)
    )
    updated_keys = (
        union_all([*older_layers[1:], latest_layer])
        .groupBy(*table.keys)
        .agg(F.max("_part").alias("_changed_in"))
    )
    versions = bloom_left_join(union_all(older_layers), updated_keys, table.keys)
    current_rows = versions.filter(F.col("_part") == F.zeroifnull("_changed_in")).drop(
        "_changed_in"
    )
    return current_rows.union(latest_layer).drop("_part")
