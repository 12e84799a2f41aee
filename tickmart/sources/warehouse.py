"""Warehouse storage: partitioned Parquet folders, with an atomically committed manifest of the live ones.

Plain Parquet cannot be updated in place, and overwriting a table loses data if the job fails midway.
Every write therefore goes to a new folder and becomes visible only when the next manifest is committed.
A failed job leaves the tables unchanged, and a DataFrame that was read earlier still sees its snapshot.
Nothing is deleted; ``unused_folders`` lists the folders that an operator may clean up.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickmart.operators.joins import union_all
from tickmart.operators.materialize import observe_metrics
from tickmart.operators.recency import Stretch, split_into_date_slices
from tickmart.schema import BY_TICKER_HASH, CALENDAR_YEARS, STAR_SCHEMA, Table
from tickmart.sources.storage import Folder

_MANIFEST_DIR = "_contents"
DEFAULT_BUCKETS = 16


def _build_in_predicate(column: str, values: Collection[int]) -> str:
    return f"{column} IN ({', '.join(map(str, sorted(values)))})" if values else "false"


def _parse_partition_value(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _is_attached(folder: str) -> bool:
    return ":/" in folder


class TableChanges(NamedTuple):
    """Changes to a table: the ``rewritten`` partitions, and the folders ``appended`` to other partitions."""

    rewritten: set[int]
    appended: list[str]

    @property
    def partitions(self) -> set[int]:
        """The partitions that were rewritten or appended to."""
        return self.rewritten | set(map(_parse_partition_value, self.appended))


class WriteConflict(Exception):
    """Raised when a commit fails because a concurrent job modified the warehouse first."""


class Warehouse:
    """A snapshot of the tables under ``root``, as of this instance's last open, refresh or commit.

    ``years`` is the calendar range; facts dated outside it are rejected. ``written_tables`` tracks the tables
    written through this instance.
    """

    def __init__(self, spark: SparkSession, root: str, years: range = CALENDAR_YEARS):
        self.spark = spark
        self.years = years
        self._folder = Folder(spark, root)
        self._lists = Folder(spark, f"{self.root}/{_MANIFEST_DIR}")
        self._in_transaction = False
        self.written_tables: set[Table] = set()
        self.refresh()

    @property
    def root(self) -> str:
        return self._folder.path

    @staticmethod
    def exists(spark: SparkSession, root: str) -> bool:
        """Return whether anything has been committed to a warehouse at ``root``."""
        return Folder(spark, root).exists(_MANIFEST_DIR)

    @staticmethod
    def _list_name(version: int) -> str:
        return f"{version:010d}.json"

    def refresh(self) -> None:
        """Load the latest manifest to pick up commits from other jobs."""
        self._version = self._lists.last_number(self._list_name)
        self._contents = {"tables": {}, "batches": {}, "resets": 0}
        if self._version:
            self._contents = json.loads(
                self._lists.read_text(self._list_name(self._version))
            )

    def reopen(self) -> Warehouse:
        """Return a new instance at the latest committed version, as a newly started job would see it."""
        return Warehouse(self.spark, self.root, self.years)

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all changes made inside the block atomically, or roll them back on error."""
        if self._in_transaction:
            yield
            return
        self._in_transaction, committed = True, json.dumps(self._contents)
        try:
            yield
            if (pending := json.dumps(self._contents)) != committed:
                self._save(pending)
                committed = pending
        finally:
            self._in_transaction, self._contents = False, json.loads(committed)

    def _save(self, manifest_json: str) -> None:
        try:
            self._lists.write_text(self._list_name(self._version + 1), manifest_json)
        except FileExistsError:
            raise WriteConflict(
                "Another job has changed the warehouse meanwhile; run this one again."
            ) from None
        self._version += 1

    def table_names(self) -> list[str]:
        return sorted(self._contents["tables"])

    @property
    def buckets(self) -> int:
        """The number of buckets for tables partitioned by ticker hash."""
        return self._contents.get("buckets", DEFAULT_BUCKETS)

    def partition_sql(self, table: Table) -> str:
        """Return the SQL expression that computes a row's partition value in a partitioned table."""
        return table.divided.sql.format(buckets=self.buckets)

    def folders(self, table: Table) -> list[str]:
        """Return a table's live folders: managed ones relative to the root, and attached ones as full URIs."""
        entry = self._contents["tables"].get(table.name)
        return entry["folders"] + entry["attached"] if entry else []

    def attached_folders(self, table: Table) -> list[str]:
        """Return a table's external folders, which may contain rows from any partition."""
        return list(filter(_is_attached, self.folders(table)))

    def folders_by_partition(self, table: Table) -> dict[int, list[str]]:
        """Group a table's managed folders by partition, oldest first. An unpartitioned table has only partition 0."""
        grouped = defaultdict(list)
        for folder in self.folders(table):
            if not _is_attached(folder):
                grouped[_parse_partition_value(folder) if table.divided else 0].append(
                    folder
                )
        return dict(grouped)

    def writes_per_partition(self, table: Table) -> Counter[int]:
        """Count the live writes in each partition of a partitioned table."""
        return Counter(
            {
                partition: len(folders)
                for partition, folders in self.folders_by_partition(table).items()
            }
        )

    def scan(self, table: Table, folders: Collection[str] | None = None) -> DataFrame:
        """Read a table or some of its folders, including lineage columns and the partition column for pruning."""
        folders, schema, dfs = (
            self.folders(table) if folders is None else folders,
            table.ddl(with_lineage=True),
            [],
        )
        if managed_paths := [
            f"{self.root}/{folder}" for folder in folders if not _is_attached(folder)
        ]:
            reader = self.spark.read.schema(schema).option(
                "basePath", f"{self.root}/{table.name}"
            )
            dfs.append(reader.parquet(*managed_paths).drop("write"))
        if attached_paths := list(filter(_is_attached, folders)):
            dfs.append(
                self._conformed(
                    self.spark.read.schema(schema).parquet(*attached_paths), table
                )
            )
        return union_all(dfs or [self._conformed(self.spark.range(0), table).limit(0)])

    def read_folders(self, table: Table, folders: Collection[str]) -> DataFrame:
        """Read the given folders of a table, including lineage columns, without listing any other folder."""
        df = self.scan(table, folders)
        return df.drop(table.divided.column) if table.divided else df

    def read(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read a table or some of its partitions, including lineage columns."""
        folders = self.folders(table)
        if partitions is None:
            return self.read_folders(table, folders)
        selected = set(partitions)
        folders = [
            folder
            for folder in folders
            if selected
            and (_is_attached(folder) or _parse_partition_value(folder) in selected)
        ]
        return (
            self.scan(table, folders)
            .filter(_build_in_predicate(table.divided.column, selected))
            .drop(table.divided.column)
        )

    def read_days(self, table: Table, dates: Collection[int]) -> DataFrame:
        """Read the rows of a month-partitioned table whose date key is in ``dates``."""
        return self.read(table, {date // 100 for date in dates}).filter(
            _build_in_predicate("date_key", dates)
        )

    def read_newest(self, table: Table) -> DataFrame:
        """Read the rows from the latest written partition onward, which is enough for a report on the latest day."""
        month, folders = max(self.folders_by_partition(table).items(), default=(0, []))
        return self.read_folders(table, folders + self.attached_folders(table)).filter(
            f"date_key > {100 * month}"
        )

    def read_until(self, table: Table, end_date_key: int) -> DataFrame:
        """Read a month-partitioned table up to and including ``end_date_key``, without listing later partitions."""
        folders_by_month = self.folders_by_partition(table)
        folders = [
            folder
            for month in folders_by_month
            if month <= end_date_key // 100
            for folder in folders_by_month[month]
        ]
        return self.read_folders(table, folders + self.attached_folders(table)).filter(
            f"date_key <= {end_date_key}"
        )

    def stretches(self, table: Table) -> list[Stretch]:
        """Split a month-partitioned table into one or more date slices that can be read newest first."""
        managed_slices = [
            Stretch(
                100 * month + 31,
                partial(self.read_folders, table, folders),
                100 * month + 1,
            )
            for month, folders in self.folders_by_partition(table).items()
        ]
        attached = self.attached_folders(table)
        return (
            managed_slices + split_into_date_slices(self.read_folders(table, attached))
            if attached or not managed_slices
            else managed_slices
        )

    def record_source(self, derived: Table, source: Table) -> None:
        """Record that the ``derived`` table is up to date with the current contents of ``source``."""
        with self.transaction():
            self._entry(derived).setdefault("sources", {})[source.name] = sorted(
                self.folders(source)
            )

    def changes_since(self, derived: Table, source: Table) -> TableChanges | None:
        """Return the changes to a partitioned ``source`` since ``record_source``, or None if they are unknown."""
        sources = self._contents["tables"].get(derived.name, {}).get("sources", {})
        processed = sources.get(source.name)
        live = set(self.folders(source))
        if processed is None or any(
            map(_is_attached, live.symmetric_difference(processed))
        ):
            return None
        rewritten = set(map(_parse_partition_value, set(processed) - live))
        return TableChanges(
            rewritten,
            sorted(
                folder
                for folder in live.difference(processed)
                if _parse_partition_value(folder) not in rewritten
            ),
        )

    def last_key(self, table: Table) -> int:
        """Return the maximum surrogate key, or 0 for an empty table. Requires a scan only after data is attached."""
        entry = self._contents["tables"].get(table.name, {"last_key": 0})
        if entry["last_key"] is None:
            entry["last_key"] = (
                self.read(table).selectExpr(f"coalesce(max({table.key}), 0)").first()[0]
            )
        return entry["last_key"]

    def stream_name(self, name: str) -> str:
        """Return the name under which a stream checkpoints its progress. It changes with every reset."""
        return f"{name}-{self._contents['resets']}"

    def last_batch(self, stream: str) -> int:
        """Return the ID of a stream's last committed batch, or -1 if there is none."""
        return self._contents["batches"].get(stream, -1)

    def record_batch(self, stream: str, batch_id: int) -> None:
        with self.transaction():
            self._contents["batches"][stream] = batch_id

    def register_views(self) -> None:
        """Register each star schema table as a temporary view of the same name, including its partition column."""
        for table in STAR_SCHEMA:
            self.scan(table).drop(*table.lineage).createOrReplaceTempView(table.name)

    def unused_folders(self) -> list[str]:
        """List folders that no table references: replaced data, and uncommitted writes of failed or running jobs."""
        referenced = {
            folder
            for entry in self._contents["tables"].values()
            for folder in entry["folders"]
        }
        parent_dirs = {folder.rpartition("/")[0] for folder in referenced}
        write_dirs = [
            folder
            for folder in self._folder.find("*/write=*")
            if folder not in parent_dirs
        ]
        partition_dirs = [
            folder
            for folder in self._folder.find("*/write=*/*=*")
            if folder.rpartition("/")[0] in parent_dirs
        ]
        return sorted(
            f"{self.root}/{folder}"
            for folder in write_dirs + partition_dirs
            if folder not in referenced
        )

    def create(self, *tables: Table) -> None:
        """Create each table, empty, if it does not already exist."""
        with self.transaction():
            for table in tables:
                self._entry(table)

    def attach(self, table: Table, path: str) -> None:
        """Attach external Parquet data to a table, without copying or ever modifying it."""
        location = Folder(self.spark, path).path
        with self.transaction():
            if location not in (entry := self._entry(table))["attached"]:
                entry.update(attached=[*entry["attached"], location], last_key=None)

    def gather(self, table: Table, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by the table's partition column, so a later write with ``gathered=True`` skips its shuffle.

        Columns computed between this call and the write are never shuffled.
        """
        partition_col = table.divided.column
        return (
            df.selectExpr("*", f"{self.partition_sql(table)} AS {partition_col}")
            .hint("rebalance", partition_col)
            .drop(partition_col)
        )

    def append(self, table: Table, df: DataFrame, gathered: bool = False) -> int:
        """Append ``df`` and return the number of rows written. Missing columns are filled with nulls."""
        with self.transaction():
            return self._write(table, self._conformed(df, table), gathered)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[int] | None = None,
        gathered: bool = False,
    ) -> int:
        """Replace the rows of ``read(table, partitions)`` with ``df`` and return the number of rows written.

        Attached data is unpartitioned, so the first partition overwrite copies its remaining rows into the warehouse.
        """
        df = self._conformed(df, table)
        with self.transaction():
            entry = self._entry(table)
            if partitions is None:
                self.clear(table)
            elif partitions:
                if entry["attached"]:
                    is_replaced = _build_in_predicate(table.divided.column, partitions)
                    df = df.union(
                        self.scan(table, entry["attached"]).filter(f"NOT {is_replaced}")
                    )
                retained = [
                    folder
                    for folder in entry["folders"]
                    if _parse_partition_value(folder) not in partitions
                ]
                entry.update(folders=retained, attached=[])
            return self._write(table, df, gathered)

    def rewrite(self, table: Table, folders: Collection[str]) -> None:
        """Rewrite the given managed folders of a table into one folder per partition.

        Derived tables that have already processed all of these folders do not see this as a change.
        """
        df = self._conformed(self.read_folders(table, folders), table)
        replaced = set(folders)
        with self.transaction():
            entry = self._entry(table)
            retained = [folder for folder in entry["folders"] if folder not in replaced]
            entry["folders"] = retained.copy()
            self._write(table, df if table.divided else df.hint("rebalance"))
            for derived in list(self._contents["tables"].values()):
                if (
                    processed := set(derived.get("sources", {}).get(table.name, ()))
                ) and replaced <= processed:
                    derived["sources"][table.name] = sorted(
                        processed - replaced | set(entry["folders"][len(retained) :])
                    )

    def set_buckets(self, num_buckets: int) -> None:
        """Repartition all ticker-hashed tables into ``num_buckets`` buckets, and persist the setting for later jobs.

        Updating one ticker rewrites its whole bucket. Use many more buckets than the number of tickers a batch changes,
        as long as each bucket still fills a file of several megabytes.
        """
        if num_buckets < 1:
            raise ValueError("There must be at least one bucket.")
        if num_buckets == self.buckets:
            return
        with self.transaction():
            self._contents["buckets"] = num_buckets
            for name, entry in self._contents["tables"].items():
                if any(
                    f"/{BY_TICKER_HASH.column}=" in folder
                    for folder in entry["folders"]
                ):
                    types = {
                        field.name: field.dataType.simpleString()
                        for field in StructType.fromDDL(entry["columns"])
                    }
                    self.rewrite(
                        Table(name, types, divided=BY_TICKER_HASH), entry["folders"]
                    )

    def clear(self, table: Table) -> None:
        """Truncate a table, keeping its definition."""
        with self.transaction():
            self._entry(table).update(folders=[], attached=[], last_key=0)

    def reset(self, keep: Collection[Table]) -> None:
        """Truncate every table except those in ``keep``, and reset the progress of all streams."""
        with self.transaction():
            for name in self._contents["tables"].keys() - {
                table.name for table in keep
            }:
                self._contents["tables"][name].update(
                    folders=[], attached=[], last_key=0, sources={}
                )
            self._contents.update(batches={}, resets=self._contents["resets"] + 1)

    def _entry(self, table: Table) -> dict:
        default_entry = {
            "columns": table.ddl(with_lineage=True),
            "folders": [],
            "attached": [],
            "last_key": 0,
        }
        return self._contents["tables"].setdefault(table.name, default_entry)

    def _conformed(self, df: DataFrame, table: Table) -> DataFrame:
        """Cast ``df`` to the table's schema and add its partition column. Missing columns are filled with nulls."""
        input_columns = set(df.columns)
        cast_exprs = [
            f"cast({column if column in input_columns else 'NULL'} AS {sql_type}) AS {column}"
            for column, sql_type in table.spark_types(with_lineage=True).items()
        ]
        partition_exprs = (
            [f"int({self.partition_sql(table)}) AS {table.divided.column}"]
            if table.divided
            else []
        )
        return df.selectExpr(*cast_exprs).selectExpr("*", *partition_exprs)

    def _write(self, table: Table, df: DataFrame, gathered: bool = False) -> int:
        partition_col = table.divided and table.divided.column
        if partition_col:
            # Rebalancing writes a small partition as one file while still splitting a skewed one across tasks.
            df = df if gathered else df.hint("rebalance", partition_col)
            df = df.sortWithinPartitions(partition_col, *table.divided.order)
        last_key_sql = f"coalesce(max({table.key}), 0)" if table.numbered else "max(0)"
        df, observation = observe_metrics(
            df, row_count="count(*)", last_key=last_key_sql
        )
        folder = f"{table.name}/write=w{uuid.uuid4().hex}"
        df.write.parquet(f"{self.root}/{folder}", partitionBy=partition_col)
        metrics = observation.get
        entry = self._entry(table)
        if metrics["row_count"]:
            self.written_tables.add(table)
            entry["folders"] += (
                self._folder.find(f"{folder}/{partition_col}=*")
                if partition_col
                else [folder]
            )
            if entry["last_key"] is not None:
                entry["last_key"] = max(entry["last_key"], metrics["last_key"])
        return metrics["row_count"]
