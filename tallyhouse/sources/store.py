"""Parquet table store with atomic multi-table commits.

A job reads from an input directory, which it never modifies, and writes to an output directory. New rows go to new
directories ``<output>/<table>/<part>``. Once all writes finish, a small manifest in ``<output>/_commits`` lists the
current parts of each table. A job that fails before then leaves no changes visible to readers and is safe to rerun.

Input tables are not copied: a table that was appended to is the union of its input files, read in place, and its parts.
Nothing is overwritten or deleted. Upsert tables are merge-on-read: a snapshot plus subsequent deltas, which a single
aggregation compacts into a new snapshot once their total size exceeds the snapshot's.

An output directory supports one writer at a time and can be the input directory of another job.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections import ChainMap
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import folders
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.overlap import run_concurrently
from tallyhouse.plans.staging import new_staging_path
from tallyhouse.sources.tables import LOOKUPS, Table

Changes = Mapping[Table, DataFrame | None]

# Each delta is a directory that readers must list, so compact at this count regardless of size.
MAX_DELTAS = 100


@dataclass
class _ManifestEntry:
    """The data locations of a committed table."""

    table: Table
    base: str | None = None
    parts: list[str] = field(default_factory=list)
    upserted: bool = False


class Store:
    """The tables in ``data_dir``, overlaid with the changes committed to ``out_dir``.

    Without ``out_dir``, the job is a dry run: changes go to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, out_dir: str | None = None
    ) -> None:
        self.spark = spark
        self._inputs: dict[tuple[Table, str], DataFrame] = {}
        self._data_dir = folders.qualify_path(spark, str(data_dir))
        self._out_dir = folders.qualify_path(spark, str(out_dir)) if out_dir else None
        last_commit = self._last_commit(self._out_dir) if self._out_dir else {}
        if self._data_dir == self._out_dir:
            self._data_dir = last_commit.get("data_dir", self._data_dir)
        self.version: int = last_commit.get("version", 0)
        self.progress: dict[str, int] = last_commit.get("progress", {})

        # Output directories can be chained; follow the chain upstream to the raw input files.
        self._entries = ChainMap(_parse_commit_entries(last_commit, self._out_dir))
        self.input_dir, visited = self._data_dir, {self._out_dir}
        while self.input_dir not in visited and (
            upstream_commit := self._last_commit(self.input_dir)
        ):
            visited.add(self.input_dir)
            self._entries.maps.append(
                _parse_commit_entries(upstream_commit, self.input_dir)
            )
            self.input_dir = upstream_commit["data_dir"]

    @property
    def out_dir(self) -> str:
        """The output directory. Dry runs allocate it lazily, so read-only jobs do not need one."""
        if self._out_dir is None:
            self._out_dir = folders.qualify_path(
                self.spark, new_staging_path(self.spark, "output")
            )
        return self._out_dir

    def as_given(self) -> Store:
        """Return a view for reading the tables in ``data_dir`` without the changes in ``out_dir``."""
        input_view = copy.copy(self)
        input_view._entries = self._entries.parents
        return input_view

    def has_written(self, table: Table) -> bool:
        """Return whether any job has committed ``table``."""
        return table.name in self._entries

    def has(self, table: Table) -> bool:
        """Return whether ``table`` has been committed or exists in the input files."""
        return self.has_written(table) or self._in_input(table)

    def parts(self, table: Table | str) -> list[str]:
        """Return the directories that contain a table's committed rows."""
        return list(self._entry(table).parts)

    def read(self, table: Table | str, *, missing_ok: bool = False) -> DataFrame:
        """Read a table's current state, isolated from later commits. Committed tables can be read by name."""
        if isinstance(table, Table) and not self.has_written(table):
            if missing_ok and not self._in_input(table):
                return table.empty(self.spark)
            return self._read_input(table, self.input_dir)
        entry = self._entry(table)
        df = self._read_parts(entry, entry.parts)
        return self._read_input(entry.table, entry.base).union(df) if entry.base else df

    def read_partition(self, table: Table, value: str) -> DataFrame:
        """Read one partition of a committed table without listing the others."""
        entry = self._entry(table)
        return self._read_parts(
            entry, [part for part in entry.parts if part.endswith(f"/part={value}")]
        )

    def unseen(
        self, df: DataFrame, journal: Table, on: str | Sequence[str]
    ) -> DataFrame:
        """Anti-join ``df`` against ``journal`` to find unprocessed rows.

        Jobs commit their journal atomically with their changes, so unmatched rows have not been applied yet.
        """
        if not self.has_written(journal):
            return df
        return lookup_join(df, self.read(journal).select(on), on, "left_anti")

    def commit(
        self,
        *,
        append: Changes | None = None,
        replace: Changes | None = None,
        upsert: Changes | None = None,
        partition: str | None = None,
        progress: Mapping[str, int] | None = None,
    ) -> None:
        """Write the given changes concurrently, then publish them atomically. Missing tables are created.

        Args:
            append: Rows to append; None only creates the table.
            replace: Rows that overwrite the table, or only ``partition`` if it is given.
            upsert: Rows to insert or update by key. Rows with ``withdrawn`` set to true delete their key.
            progress: Counters to persist with this commit, such as a stream's last batch id.
        """
        writes = [
            partial(self._replace, table, df, partition)
            for table, df in (replace or {}).items()
        ]
        writes += [
            partial(self._append, table, df) for table, df in (append or {}).items()
        ]
        writes += [
            partial(self._upsert, table, df) for table, df in (upsert or {}).items()
        ]
        out_dir = (
            self.out_dir
        )  # Resolve the lazy path before the concurrent writes access it.
        self._record(out_dir, run_concurrently(self.spark, *writes), progress or {})

    def publish(self, **reports: DataFrame) -> None:
        """Overwrite the named tables with the given DataFrames in a single commit."""
        self.commit(replace={Table.like(name, df): df for name, df in reports.items()})

    def _record(
        self,
        out_dir: str,
        new_entries: Sequence[_ManifestEntry],
        progress: Mapping[str, int],
    ) -> None:
        entries = self._entries.maps[0] | {
            entry.table.name: entry for entry in new_entries
        }
        version = self.version + 1
        progress = {**self.progress, **progress}
        tables = [
            asdict(entry)
            | {"parts": [part.removeprefix(f"{out_dir}/") for part in entry.parts]}
            for entry in entries.values()
        ]
        manifest = {
            "version": version,
            "data_dir": self._data_dir,
            "progress": progress,
            "tables": tables,
        }
        folders.create_text(
            self.spark, _commit_file(out_dir, version), json.dumps(manifest, indent=1)
        )
        self._entries.maps[0], self.version, self.progress = entries, version, progress

    def _entry(self, table: Table | str) -> _ManifestEntry:
        name = table if isinstance(table, str) else table.name
        if name not in self._entries:
            raise LookupError(
                f"No table {name} has been published here, only: {', '.join(sorted(self._entries))}."
            )
        return self._entries[name]

    def _last_commit(self, directory: str) -> dict:
        """Read the latest commit manifest, if any. Versions are contiguous, so an exponential search finds it."""
        version, step = 0, 1
        while step:
            found = folders.exists(self.spark, _commit_file(directory, version + step))
            version, step = (
                (version + step, step * 2) if found else (version, step // 2)
            )
        return (
            json.loads(folders.read_text(self.spark, _commit_file(directory, version)))
            if version
            else {}
        )

    def _in_input(self, table: Table) -> bool:
        source_table = LOOKUPS if table.in_lookups else table
        return folders.exists(
            self.spark, f"{self.input_dir}/{source_table.name}.parquet"
        )

    def _read_input(self, table: Table, root: str) -> DataFrame:
        if table.in_lookups:
            return (
                self._read_input(LOOKUPS, root)
                .filter(f"list_name = '{table.name}'")
                .selectExpr(*table.columns)
            )
        # List each input only once, so a job sees a consistent set of files even as new ones arrive.
        if (table, root) not in self._inputs:
            self._inputs[table, root] = self.spark.read.schema(table.schema).parquet(
                f"{root}/{table.name}.parquet"
            )
        return self._inputs[table, root]

    def _read_parts(self, entry: _ManifestEntry, parts: Sequence[str]) -> DataFrame:
        """Read the given parts. For upsert tables, keep the latest record per key and drop deleted keys."""
        table = entry.table
        if not parts:
            return table.empty(self.spark)
        if not entry.upserted or len(parts) == 1:
            return self.spark.read.schema(table.schema).parquet(*parts)
        df = self.spark.read.schema(
            f"{table.schema}, withdrawn boolean, delta int"
        ).parquet(*parts)
        value_cols = ", ".join([*table.columns[table.key_size :], "withdrawn"])
        latest_df = df.groupBy(table.key).agg(
            F.expr(f"max_by(struct({value_cols}), coalesce(delta, 0)) AS latest")
        )
        return (
            latest_df.select(*table.key, "latest.*")
            .filter("withdrawn IS NOT TRUE")
            .drop("withdrawn")
        )

    def _replace(
        self, table: Table, df: DataFrame, partition: str | None
    ) -> _ManifestEntry:
        if table.partition_by is None:
            return _ManifestEntry(table, parts=[self._write_part(table, df)])
        part = self._new_part(table)
        df.selectExpr(
            *_schema_cast_exprs(table), f"{table.partition_by} AS part"
        ).write.partitionBy("part").parquet(part)
        existing = (
            self.parts(table)
            if partition is not None and self.has_written(table)
            else []
        )
        retained = [
            path for path in existing if not path.endswith(f"/part={partition}")
        ]
        return _ManifestEntry(
            table,
            parts=retained
            + folders.glob_paths(self.spark, f"{part}/part={partition or '*'}"),
        )

    def _append(self, table: Table, df: DataFrame | None) -> _ManifestEntry:
        entry = self._entries.get(table.name) or _ManifestEntry(
            table, self.input_dir if self._in_input(table) else None
        )
        if entry.upserted:
            raise ValueError(
                f"Table {table.name} takes upserts, and cannot be appended to."
            )
        new_parts = [] if df is None else [self._write_part(entry.table, df)]
        return _ManifestEntry(entry.table, entry.base, entry.parts + new_parts)

    def _upsert(self, table: Table, df: DataFrame) -> _ManifestEntry:
        entry = self._entries.get(table.name) or _ManifestEntry(table, upserted=True)
        if not entry.upserted:
            raise ValueError(
                f"Table {table.name} was written otherwise, and cannot take upserts."
            )
        is_deleted = "withdrawn" if "withdrawn" in df.columns else "false"
        if not entry.parts:
            return _ManifestEntry(
                table,
                parts=[self._write_part(table, df.filter(f"NOT {is_deleted}"))],
                upserted=True,
            )
        metadata_exprs = (f"{is_deleted} AS withdrawn", f"{len(entry.parts)} AS delta")
        parts = [*entry.parts, self._write_part(entry.table, df, *metadata_exprs)]
        snapshot_size, *delta_sizes = (folders.size(self.spark, part) for part in parts)
        if sum(delta_sizes) > snapshot_size or len(delta_sizes) >= MAX_DELTAS:
            parts = [
                self._write_part(
                    entry.table, self._read_parts(entry, parts).orderBy(*table.key)
                )
            ]
        return _ManifestEntry(entry.table, parts=parts, upserted=True)

    def _write_part(self, table: Table, df: DataFrame, *metadata_exprs: str) -> str:
        part = self._new_part(table)
        df.selectExpr(*_schema_cast_exprs(table), *metadata_exprs).write.parquet(part)
        return part

    def _new_part(self, table: Table) -> str:
        return (
            f"{self.out_dir}/{table.name}/{self.version + 1:06}-{uuid.uuid4().hex[:12]}"
        )


def _commit_file(directory: str, version: int) -> str:
    return f"{directory}/_commits/{version:012}.json"


def _parse_commit_entries(
    commit: dict, directory: str | None
) -> dict[str, _ManifestEntry]:
    entries = {}
    for entry in commit.get("tables", ()):
        table = Table(**entry["table"])
        parts = [
            part if ":/" in part else f"{directory}/{part}" for part in entry["parts"]
        ]
        entries[table.name] = _ManifestEntry(
            table, entry["base"], parts, entry["upserted"]
        )
    return entries


def _schema_cast_exprs(table: Table) -> list[str]:
    return [
        f"cast({name} AS {data_type}) AS {name}"
        for name, data_type in table.types.items()
    ]


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read a consistent snapshot of several tables from an input directory or a job's output directory."""
    store = Store(spark, data_dir)
    return [store.read(table) for table in tables]
