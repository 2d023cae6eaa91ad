"""A directory of Parquet tables with atomic commits, so readers always see a consistent snapshot.

A table is a list of plain Parquet files, read with an ordinary scan. Every write goes to a new
directory, `<root>/<table>/<id>/[month_key=<yyyymm>/]`. `publish` then replaces one small pointer
file, so a failed job leaves the last snapshot intact and changes to several tables commit together.
"""

import json
import uuid
from collections.abc import Collection, Mapping
from functools import cache, partial
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.columns import checked_cast
from tillhouse.model import Table
from tillhouse.operators.merge import FILE_COLUMN, upsert
from tillhouse.operators.sieve import BloomFilter
from tillhouse.operators.unions import union_all
from tillhouse.runtime import files
from tillhouse.runtime.concurrency import run_concurrently
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.layout import may_contain_months, write_with_layout

POINTER_FILE = "current.json"
MANIFESTS_DIR = "listings"
SHARED_WRITES_DIR = "shared_writes"

# For rewrites below this size, a single join is faster than the extra jobs needed for a Bloom filter.
MIN_SIFTED_BYTES = 32 * 2**20
# Files below this size are not worth keeping separate and are reclustered with the changed rows.
MIN_CARRIED_BYTES = 4 * 2**20


class WriteConflict(RuntimeError):
    """Raised when another job published while this one was writing. This job must be rerun."""


class Warehouse:
    """The last published snapshot of the tables, plus this instance's unpublished writes.

    Only one writer at a time is supported. `counters` holds small values, such as the last assigned
    id, that are published with the data.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        snapshot = self._published()
        self.counters: dict[str, int | str] = snapshot["counters"]
        self._stamp = snapshot["stamp"]
        self._tables = snapshot["tables"]
        self._unpublished: dict[str, list[str]] = {}

    @property
    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def has(self, table: Table) -> bool:
        return table.name in self._tables

    def read(self, table: Table, months: Collection[int] | None = None) -> DataFrame:
        """Read a table. If `months` is given, partitions for other months are pruned."""
        df = self._scan(
            table,
            [path for path in self._paths(table) if may_contain_months(path, months)],
        )
        return df.select(table.columns) if table.versioned else df

    def read_days(
        self, table: Table, start_date_id: int, end_date_id: int
    ) -> DataFrame:
        """Read an inclusive range of date ids from a table partitioned by month."""
        df = self.read(
            table, months=range(start_date_id // 100, end_date_id // 100 + 1)
        )
        return df.filter(
            F.col(table.layout.month_of).between(start_date_id, end_date_id)
        )

    def read_stored(self, table: Table) -> DataFrame:
        """Read a table with its version columns, if any, and each row's source file in `FILE_COLUMN`."""
        paths = self._paths(table)
        return self._scan(table, paths).withColumn(
            FILE_COLUMN, F.col("_metadata.file_path") if paths else F.lit("")
        )

    def link(self, table: Table, path: str) -> None:
        """Register existing Parquet files as an external table. The files are neither copied nor modified."""
        self._tables[table.name] = {"schema": table.stored_schema, "link": path}

    def ensure(self, table: Table, schema: StructType | None = None) -> None:
        """Create an empty table if it does not exist. `schema` is required if the table declares no columns."""
        if not self.has(table):
            self._tables[table.name] = {
                "schema": table.stored_schema or schema.simpleString()
            }

    def drop(self, table: Table) -> None:
        """Drop a table if it exists, without deleting its data files."""
        self._tables.pop(table.name, None)
        self._unpublished.pop(table.name, None)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite a table with `df` and delete its counters, which are named `<table>.<name>`."""
        schema = table.stored_schema or df.schema.simpleString()
        self._unpublished[table.name] = self._write(
            table, _conform_to_schema(df, schema)
        )
        self._tables[table.name] = {"schema": schema}
        for name in list(self.counters):
            if name.startswith(f"{table.name}."):
                del self.counters[name]

    def append(self, table: Table, df: DataFrame) -> None:
        """Append to a table, creating it if needed. Fails if a value cannot be cast to the table's schema."""
        self.ensure(table, df.schema)
        self._unpublished[table.name] = self._paths(table) + self._write(
            table, _conform_to_schema(df, self._schema(table))
        )

    def append_each(
        self, table_dfs: Mapping[Table, DataFrame], replacing: Collection[Table] = ()
    ) -> None:
        """Append to several tables that have no layout in a single write, overwriting those in `replacing`.

        No file is added to a table that receives no rows.
        """
        for table, df in table_dfs.items():
            if table in replacing:
                self.drop(table)
            self.ensure(table, df.schema)
        tagged_dfs = (
            _conform_to_schema(df, self._schema(table)).withColumn(
                "table", F.lit(table.name)
            )
            for table, df in table_dfs.items()
        )
        output_dir = self._new_folder(SHARED_WRITES_DIR)
        union_all(tagged_dfs).write.partitionBy("table").parquet(output_dir)
        for table in table_dfs:
            if written_paths := files.glob_paths(
                self.spark, f"{output_dir}/table={table.name}/part-*"
            ):
                self._unpublished[table.name] = self._paths(table) + written_paths

    def upsert(
        self,
        table: Table,
        source_df: DataFrame,
        delete_if: Column | None = None,
        touched_files: Collection[str] | None = None,
    ) -> DataFrame:
        """Upsert rows by key and return the existing rows they matched. Where `delete_if` is true, delete instead.

        Only files containing a matching key are rewritten; both they and the new rows use the table's
        layout. Pass their `FILE_COLUMN` values as `touched_files`, if already known, to skip the lookup.
        """
        key_cols = list(table.key)
        if touched_files is None:
            source_df = materialize(source_df)
            matched_df = self.read_stored(table).join(
                source_df.select(key_cols), key_cols, "left_semi"
            )
            touched_files = [
                uri for uri, in matched_df.select(FILE_COLUMN).distinct().collect()
            ]
        retained_paths = self._paths(table)
        replaced_paths = {
            _strip_scheme(unquote(uri)): unquote(uri) for uri in touched_files
        }
        if replaced_paths:
            # A linked path may be a directory in which only some files are replaced.
            retained_paths = [
                path
                for path in map(unquote, files.get_input_files(self.read(table)))
                if _strip_scheme(path) not in replaced_paths
            ]
        target_df = self._scan(table, list(replaced_paths.values()))
        changes_df = union_all([source_df, target_df.limit(0)])
        file_sizes = {
            path: files.size(self.spark, path) for path in replaced_paths.values()
        }
        if sum(file_sizes.values()) < MIN_SIFTED_BYTES:
            written_paths = self._write(
                table,
                _conform_to_schema(
                    upsert(target_df, changes_df, key_cols, delete_if),
                    self._schema(table),
                ),
            )
        else:
            written_paths = self._write_sifted(
                table, target_df, file_sizes, changes_df, delete_if
            )
        self._unpublished[table.name] = retained_paths + written_paths
        return target_df.join(source_df.select(key_cols), key_cols, "left_semi")

    def rewrite(self, table: Table) -> None:
        """Rewrite a table to compact the small files left by repeated appends."""
        self._unpublished[table.name] = self._write(
            table, self._scan(table, self._paths(table)).hint("rebalance")
        )

    def publish(self) -> None:
        """Atomically commit all pending writes, making them visible to readers."""
        root_uri = f"{files.qualify_path(self.spark, self.root)}/"
        for name, paths in self._unpublished.items():
            manifest_name = f"{name}-{uuid.uuid4().hex}.json"
            # Files under the root are stored as relative paths, so that a warehouse can be copied elsewhere.
            relative_paths = [
                _strip_scheme(path).removeprefix(_strip_scheme(root_uri))
                for path in paths
                if _strip_scheme(path).startswith(_strip_scheme(root_uri))
            ]
            external_paths = [
                path
                for path in paths
                if not _strip_scheme(path).startswith(_strip_scheme(root_uri))
            ]
            files.write(
                self.spark,
                f"{root_uri}{MANIFESTS_DIR}/{manifest_name}",
                json.dumps([relative_paths, external_paths]).encode(),
            )
            self._tables[name] = {
                "schema": self._tables[name]["schema"],
                "listing": manifest_name,
            }
        if self._published()["stamp"] != self._stamp:
            raise WriteConflict(f"another job has written to {self.root}")
        self._stamp, self._unpublished = uuid.uuid4().hex, {}
        snapshot = {
            "stamp": self._stamp,
            "tables": self._tables,
            "counters": self.counters,
        }
        files.write(
            self.spark, root_uri + POINTER_FILE, json.dumps(snapshot, indent=1).encode()
        )

    def unused_files(self) -> list[str]:
        """List orphan data files that no table references. Deleting them is left to the operator's retention policy."""
        referenced_paths = {
            _strip_scheme(path)
            for name in self._tables
            for path in self._paths(Table(name))
        }
        patterns = (
            f"{name}/{subdir_glob}/part-*"
            for name in [*self._tables, SHARED_WRITES_DIR]
            for subdir_glob in ("*", "*/*")
        )
        written_paths = (
            path
            for pattern in patterns
            for path in files.glob_paths(self.spark, f"{self.root}/{pattern}")
        )
        return [
            path
            for path in written_paths
            if _strip_scheme(path) not in referenced_paths
        ]

    def _published(self) -> dict:
        snapshot_json = files.read_text(
            self.spark, f"{self.root}/{POINTER_FILE}", missing_ok=True
        )
        return (
            {"stamp": None, "tables": {}, "counters": {}}
            if snapshot_json is None
            else json.loads(snapshot_json)
        )

    def _schema(self, table: Table) -> str:
        return self._tables[table.name]["schema"]

    def _paths(self, table: Table) -> list[str]:
        if not self.has(table):
            raise LookupError(f"the warehouse at {self.root} has no table {table.name}")
        entry = self._tables[table.name]
        if table.name in self._unpublished:
            return self._unpublished[table.name]
        if "listing" not in entry:
            return [entry["link"]] if "link" in entry else []
        root_uri = files.qualify_path(self.spark, self.root)
        relative_paths, external_paths = json.loads(
            files.read_text(
                self.spark, f"{root_uri}/{MANIFESTS_DIR}/{entry['listing']}"
            )
        )
        return [f"{root_uri}/{path}" for path in relative_paths] + external_paths

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        if not paths:
            return _conform_to_schema(
                self.spark.range(0).select(), self._schema(table)
            ).limit(0)
        return self.spark.read.schema(_parse_schema(self._schema(table))).parquet(
            *paths
        )

    def _scan_apart(self, table: Table, paths: list[str]) -> DataFrame:
        """Scan roughly one file per task. Spark bin-packs files when a single scan has more files than cores."""
        parallelism = self.spark.sparkContext.defaultParallelism
        return union_all(
            self._scan(table, paths[start : start + parallelism])
            for start in range(0, len(paths), parallelism)
        )

    def _new_folder(self, parent_dir: str) -> str:
        return f"{self.root}/{parent_dir}/{uuid.uuid4().hex}"

    def _write(self, table: Table, df: DataFrame, clustered: bool = False) -> list[str]:
        return write_with_layout(
            df, self._new_folder(table.name), table.layout, clustered
        )

    def _write_sifted(
        self,
        table: Table,
        target_df: DataFrame,
        file_sizes: Mapping[str, int],
        changes_df: DataFrame,
        delete_if: Column | None,
    ) -> list[str]:
        """Upsert into `target_df`, the rows of the files in `file_sizes`, joining only rows that pass a Bloom filter.

        The remaining rows of large files already in the table's layout are copied without a shuffle.
        """
        table_prefix = _strip_scheme(
            f"{files.qualify_path(self.spark, self.root)}/{table.name}/"
        )
        passthrough_paths = {
            path
            for path, size in file_sizes.items()
            if size >= MIN_CARRIED_BYTES
            and _strip_scheme(path).startswith(table_prefix)
        }
        bloom_filter = BloomFilter(changes_df, table.key, target_df)
        recluster_df = bloom_filter.others(
            self._scan(table, sorted(file_sizes.keys() - passthrough_paths))
        )
        merged_df = upsert(
            bloom_filter.candidates(target_df), changes_df, table.key, delete_if
        ).unionByName(recluster_df)
        write_jobs = [
            partial(
                self._write, table, _conform_to_schema(merged_df, self._schema(table))
            )
        ]
        if passthrough_paths:
            unchanged_df = bloom_filter.others(
                self._scan_apart(table, sorted(passthrough_paths))
            )
            write_jobs.append(partial(self._write, table, unchanged_df, clustered=True))
        return [
            path
            for written_paths in run_concurrently(self.spark, *write_jobs)
            for path in written_paths
        ]


def _strip_scheme(path: str) -> str:
    """Strip the URI scheme and leading slashes, which Spark and Hadoop format differently."""
    return path.removeprefix(f"{urlparse(path).scheme}:").lstrip("/")


def _conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns to match the schema exactly, filling missing columns with nulls."""
    source_types = dict(df.dtypes)
    target_types = [
        (field.name, field.dataType.simpleString()) for field in _parse_schema(schema)
    ]

    def conform_column(name: str, dtype: str) -> Column | str:
        if name not in source_types:
            return F.lit(None).cast(dtype).alias(name)
        return (
            name
            if source_types[name] == dtype
            else checked_cast(name, dtype).alias(name)
        )

    return (
        df
        if df.dtypes == target_types
        else df.select(*(conform_column(name, dtype) for name, dtype in target_types))
    )


@cache
def _parse_schema(schema: str) -> StructType:
    return StructType.fromDDL(schema)
