"""Job output storage: new Parquet folders published in atomic, multi-table commits.

Plain Parquet supports neither in-place updates nor cross-table transactions, so a job writes each result to a
new folder and then publishes a small, numbered JSON manifest listing the folders of every table. A job that
stops before committing has no effect, and nothing is ever overwritten or deleted, including the source tables.
Changes to a source table are stored in separate overlay tables; see `overlay`.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerflow.operators.joins import semi_join
from ledgerflow.operators.sizing import broadcast_if_small, hint_shuffle_if_large
from ledgerflow.sources import overlay
from ledgerflow.sources.files import SharedFolder, scratch_folder, write_parquet
from ledgerflow.sources.overlay import CHILD_KEYS, PRIMARY_KEYS
from ledgerflow.sources.schemas import SCHEMAS, check_schema
from ledgerflow.sources.tables import TableFolder

# Keyed tables are merge-on-read, so they are compacted once they reach this many folders.
MAX_KEYED_FOLDERS = 16
# Format 1 edits do not record the replaced value, so they would all read as stale, and sent deposits as unsent.
FORMAT_VERSION = 2
_COMMIT = "ledger_commit"
_TABLE = "ledger_table"


@dataclass(frozen=True)
class Dataset:
    """Metadata describing where and how a table's rows are stored.

    Attributes:
        folders: Parquet folders, oldest first.
        schema: the schema shared by all folders, as JSON.
        partition_by: the partition columns within each folder.
        key: optional merge key. A later folder replaces all earlier rows for the keys it contains.
        parts: for each folder written in numbered parts, the number of parts that belong to the table.
    """

    folders: Sequence[str]
    schema: dict
    partition_by: Sequence[str] = ()
    key: Sequence[str] = ()
    parts: Mapping[str, int] = field(default_factory=dict)

    def paths(self) -> Iterator[str]:
        """Yield the paths to read, excluding parts that were written but never committed."""
        for folder in self.folders:
            if folder in self.parts:
                yield from (
                    _part_path(folder, part_number)
                    for part_number in range(self.parts[folder])
                )
            else:
                yield folder


class Ledger:
    """A view of the source tables in `data_dir` with the changes committed to `work_dir` applied.

    Supports one writer at a time. A job that started from a stale version fails on commit.
    """

    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str) -> None:
        self.spark = spark
        self.sources = TableFolder(spark, data_dir)
        self.work_dir = str(work_dir).rstrip("/")
        self._commits = SharedFolder(spark, f"{self.work_dir}/commits")
        self._given: dict[str, DataFrame] = {}
        self._version = self._latest_version()
        manifest = (
            json.loads(self._commits.read_text(_commit_name(self._version)))
            if self._version
            else {}
        )
        if manifest and manifest.get("format") != FORMAT_VERSION:
            raise ValueError(
                f"{self.work_dir} was written in another format than {FORMAT_VERSION}"
            )
        self._tables = {
            name: Dataset(**entry) for name, entry in manifest.get("tables", {}).items()
        }
        self.marks: dict[str, int | str] = manifest.get("marks", {})

    @classmethod
    def trial(cls, spark: SparkSession, data_dir: str) -> Ledger:
        """Create a ledger in scratch space for a dry run whose changes are not kept."""
        return cls(spark, data_dir, scratch_folder(spark))

    def use_source(self, name: str, rows: DataFrame) -> None:
        """Override a source table in `data_dir` for this application, for example with rows from a database."""
        check_schema(name, rows.schema)
        self._given[name] = rows

    def __contains__(self, name: str) -> bool:
        return name in self._tables or name in self.sources

    def __getitem__(self, name: str) -> DataFrame:
        """Return the table's current rows. Source tables are validated and returned with their declared schema."""
        if name not in SCHEMAS:
            return self.read(self._tables[name])
        if f"{name}_edits" not in self:
            return self._changed(name, self.received(name))
        # Use the stored schema: a host change to an undeclared field of an array also invalidates edits to that array.
        rows = self.as_stored(name).select(SCHEMAS[name].names)
        return (
            rows
            if rows.schema.simpleString() == SCHEMAS[name].simpleString()
            else rows.to(SCHEMAS[name])
        )

    def table_names(self) -> list[str]:
        """Return the names of all source tables and job-created tables."""
        return list({**SCHEMAS, **self._tables})

    def as_stored(self, name: str) -> DataFrame:
        """Return a source table's current rows with all stored columns and nested fields."""
        return self._changed(name, self.received(name, as_stored=True))

    def received(self, name: str, *, as_stored: bool = False) -> DataFrame:
        """Return a source table's rows as received from the host, without changes made by jobs."""
        rows = self._source(name, as_stored)
        return (
            rows.unionByName(self._loaded(name, rows))
            if f"{name}_loaded" in self
            else rows
        )

    def created(self, name: str) -> DataFrame:
        """Return a source table's current job-created rows that have not been synced to the host."""
        return self._edited(name, self._created(name, self.received(name)))

    def differences(self, name: str) -> dict[str, DataFrame]:
        """Return the changes to a source table that are still active, keyed by overlay table name."""
        source_df = self._source(name, as_stored=True)
        received_df = self.received(name, as_stored=True)
        rows = self._with_created(name, received_df)
        active_changes = {}
        if (layer := f"{name}_loaded") in self:
            active_changes[layer] = self._loaded(name, source_df)
        if (layer := f"{name}_created") in self:
            active_changes[layer] = self._created(name, received_df)
        if (layer := f"{name}_replaced") in self:
            active_changes[layer] = overlay.filter_active_child_edits(
                name, rows, self[layer]
            )
        if (layer := f"{name}_edits") in self:
            active_changes[layer] = overlay.filter_active_edits(
                rows, self._edits(name, rows), PRIMARY_KEYS[name]
            )
        return active_changes

    def rows_of(self, name: str, keys: DataFrame) -> DataFrame:
        """Return the rows of a keyed table that match `keys`, filtering before the merge."""
        return self.read(self._tables[name], keys)

    def with_superseded(self, name: str) -> DataFrame:
        """Read a keyed table without merging, which avoids a shuffle but includes superseded rows not yet compacted."""
        return self.read(replace(self._tables[name], key=()))

    def read(self, dataset: Dataset, keys: DataFrame | None = None) -> DataFrame:
        """Read a committed or uncommitted dataset, optionally filtered to the given keys."""
        schema = StructType.fromJson(dataset.schema)
        needs_merge = dataset.key and len(dataset.folders) > 1
        reader = self.spark.read.schema(schema)
        if needs_merge or dataset.partition_by:
            reader = reader.schema(
                StructType([*schema, StructField(_COMMIT, StringType())])
            )
            reader = reader.option("basePath", posixpath.dirname(dataset.folders[0]))
        rows = reader.parquet(*dataset.paths())
        if keys is not None:
            rows = semi_join(rows, broadcast_if_small(keys), dataset.key)
        if needs_merge:
            latest_commits = rows.groupBy(*dataset.key).agg(
                F.max(_COMMIT).alias(_COMMIT)
            )
            latest_commits = (
                latest_commits
                if keys is not None
                else hint_shuffle_if_large(latest_commits, rows)
            )
            rows = semi_join(rows, latest_commits, [*dataset.key, _COMMIT], unique=True)
        return rows.select(schema.names)

    def new_folder(self, name: str) -> str:
        """Return a unique folder path, named as a partition value that sorts in commit order."""
        return f"{self.work_dir}/{name}/{_COMMIT}={self._version + 1:08d}-{uuid.uuid4().hex[:12]}"

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        key: Sequence[str] = (),
    ) -> Dataset:
        """Write the rows to a new folder. They are not visible to ledger readers until `commit`."""
        folder = self.new_folder(name)
        write_parquet(_rebalance(rows, partition_by), folder, partition_by)
        return Dataset([folder], rows.schema.jsonValue(), partition_by, key)

    def write_part(
        self, name: str, rows: DataFrame, previous: Dataset | None = None
    ) -> Dataset:
        """Write the rows as the next part of `previous`, or the first part of a new folder, and return all its parts.

        Appending the result to a table adds only the missing parts. The manifest lists the folder once, with a part
        count, so it does not keep growing when a job commits after every part.
        """
        folder = previous.folders[0] if previous else self.new_folder(name)
        part_number = previous.parts[folder] if previous else 0
        write_parquet(rows, _part_path(folder, part_number))
        return Dataset(
            [folder], rows.schema.jsonValue(), parts={folder: part_number + 1}
        )

    def write_split(
        self,
        name: str,
        rows: DataFrame,
        destination: Column,
        tables: Iterable[str],
        partition_by: Sequence[str] = (),
    ) -> dict[str, Dataset]:
        """Write a dataset for each of the `tables` in a single pass; `destination` names each row's table."""
        folder = self.new_folder(name)
        write_parquet(
            _rebalance(rows, partition_by).withColumn(_TABLE, destination),
            folder,
            [_TABLE, *partition_by],
        )
        output_dir = SharedFolder(self.spark, folder)
        schema = rows.schema.jsonValue()
        return {
            table: Dataset(
                [output_dir.make_child(f"{_TABLE}={table}")], schema, partition_by
            )
            for table in tables
        }

    def write_update(self, name: str, changes: DataFrame) -> dict[str, Dataset]:
        """Stage column updates for the source rows matching the keys in `changes`. Commit the result as `added`.

        Only changed values are written, and each applies until the host changes that value itself. A job that derived
        the changes from this table can avoid a join by passing the values it read in the `overlay.OLD` struct.
        """
        layer = f"{name}_edits"
        rows = self._with_created(name, self.received(name, as_stored=True))
        previous_edits = self._edits(name, rows, changes) if layer in self else None
        return {
            layer: self.write(
                layer,
                overlay.compute_edits(
                    changes, rows, PRIMARY_KEYS[name], previous_edits
                ),
                key=PRIMARY_KEYS[name],
            )
        }

    def write_loaded(self, name: str, rows: DataFrame) -> dict[str, Dataset]:
        """Stage host rows that are missing from a source table's folder. Commit the result as `added`."""
        aligned_df = (
            self.received(name, as_stored=True)
            .limit(0)
            .unionByName(rows, allowMissingColumns=True)
        )
        return {
            f"{name}_loaded": self.write(
                f"{name}_loaded", aligned_df, key=PRIMARY_KEYS[name]
            )
        }

    def write_created(self, name: str, rows: DataFrame) -> dict[str, Dataset]:
        """Stage job-created rows for insertion into a source table. Commit the result as `added`."""
        return {
            f"{name}_created": self.write(f"{name}_created", rows.to(SCHEMAS[name]))
        }

    def write_children(
        self, name: str, children_by_parent: DataFrame
    ) -> dict[str, Dataset]:
        """Stage the replacement of each given parent's child rows with a new array. Commit the result as `added`.

        All current child rows are replaced, but later host changes to these parents' children remain visible.
        """
        layer = f"{name}_replaced"
        edits = overlay.compute_child_edits(
            name, children_by_parent, self.received(name)
        )
        return {layer: self.write(layer, edits, key=CHILD_KEYS[name][:1])}

    def commit(
        self,
        *,
        replaced: Mapping[str, Dataset] | None = None,
        added: Mapping[str, Dataset] | None = None,
        dropped: Iterable[str] = (),
        marks: Mapping[str, int | str] | None = None,
    ) -> None:
        """Atomically replace, append to and drop tables, and record progress in `marks`."""
        if shadowed_sources := SCHEMAS.keys() & {*(replaced or {}), *(added or {})}:
            raise ValueError(
                f"a copy of {', '.join(sorted(shadowed_sources))} would hide the rows that reach the source later"
            )
        tables = {**self._tables, **(replaced or {})}
        for name, dataset in (added or {}).items():
            tables[name] = self._extended(name, dataset)
        for name in dropped:
            tables.pop(name, None)
        marks = {**self.marks, **(marks or {})}
        manifest = {
            "format": FORMAT_VERSION,
            "tables": {name: asdict(table) for name, table in tables.items()},
            "marks": marks,
        }
        self._commits.publish_text(
            _commit_name(self._version + 1), json.dumps(manifest)
        )
        self._version, self._tables, self.marks = self._version + 1, tables, marks

    def store(
        self, *, dropped: Iterable[str] = (), **tables: DataFrame | Dataset
    ) -> None:
        """Replace the named tables in a single commit, first writing any that are passed as DataFrames."""
        unwritten = {
            name: rows for name, rows in tables.items() if isinstance(rows, DataFrame)
        }
        written = {name: self.write(name, rows) for name, rows in unwritten.items()}
        self.commit(replaced=tables | written, dropped=dropped)

    def compact(self, name: str) -> None:
        """Compact a table built from many small appends into a single folder."""
        self.commit(replaced={name: self._compacted(name, self._tables[name])})

    def retire_changes(self, *names: str) -> None:
        """Prune source table changes that the host has applied or superseded.

        Read results are unaffected. Without pruning, a stale edit would become active again if the host reverted
        to the value it replaced. Edits to rows that are currently missing are retained.
        """
        retained = {}
        for name in names:
            layers = self.differences(name)
            if (layer := f"{name}_edits") in layers:
                rows = self._with_created(name, self.received(name, as_stored=True))
                layers[layer] = layers[layer].unionByName(
                    self._edits(name, rows).join(rows, PRIMARY_KEYS[name], "left_anti")
                )
            retained |= {
                layer: self.write(layer, rows, key=self._tables[layer].key)
                for layer, rows in layers.items()
            }
        if retained:
            self.commit(replaced=retained)

    def _extended(self, name: str, new_dataset: Dataset) -> Dataset:
        if name not in self:
            return new_dataset
        table = self._tables[name]
        folders = list(dict.fromkeys([*table.folders, *new_dataset.folders]))
        combined = replace(
            new_dataset, folders=folders, parts={**table.parts, **new_dataset.parts}
        )
        needs_compaction = combined.key and len(combined.folders) >= MAX_KEYED_FOLDERS
        return self._compacted(name, combined) if needs_compaction else combined

    def _compacted(self, name: str, dataset: Dataset) -> Dataset:
        return self.write(name, self.read(dataset), dataset.partition_by, dataset.key)

    def _source(self, name: str, as_stored: bool) -> DataFrame:
        if name not in self._given:
            return self.sources.read(name, as_stored=as_stored)
        return (
            self._given[name]
            if as_stored
            else self._given[name].select(SCHEMAS[name].names)
        )

    def _loaded(self, name: str, rows: DataFrame) -> DataFrame:
        loaded_df = self._layer(f"{name}_loaded", rows.schema)
        return loaded_df.join(
            hint_shuffle_if_large(rows, loaded_df), PRIMARY_KEYS[name], "left_anti"
        )

    def _created(self, name: str, rows: DataFrame) -> DataFrame:
        return overlay.exclude_synced_rows(
            name, self._layer(f"{name}_created", rows.schema), rows
        )

    def _with_created(self, name: str, rows: DataFrame) -> DataFrame:
        return (
            rows.unionByName(self._created(name, rows))
            if f"{name}_created" in self
            else rows
        )

    def _changed(self, name: str, rows: DataFrame) -> DataFrame:
        rows = self._with_created(name, rows)
        if f"{name}_replaced" in self:
            rows = overlay.apply_child_edits(name, rows, self[f"{name}_replaced"])
        return self._edited(name, rows)

    def _edited(self, name: str, rows: DataFrame) -> DataFrame:
        return (
            overlay.apply_edits(rows, self._edits(name, rows), PRIMARY_KEYS[name])
            if f"{name}_edits" in self
            else rows
        )

    def _edits(
        self, name: str, rows: DataFrame, keys: DataFrame | None = None
    ) -> DataFrame:
        column_names = StructType.fromJson(self._tables[f"{name}_edits"].schema).names
        return self._layer(
            f"{name}_edits",
            overlay.edits_schema(rows.schema, PRIMARY_KEYS[name], column_names),
            keys,
        )

    def _layer(
        self, name: str, schema: StructType, keys: DataFrame | None = None
    ) -> DataFrame:
        return self.read(replace(self._tables[name], schema=schema.jsonValue()), keys)

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Commits are numbered without gaps, so no listing is needed."""
        version, stride = 0, 1
        while stride:
            exists = self._commits.has(_commit_name(version + stride))
            version, stride = (
                (version + stride, stride * 2) if exists else (version, stride // 2)
            )
        return version


def _rebalance(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to limit files per partition while still splitting skewed partitions."""
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def _part_path(folder: str, part_number: int) -> str:
    return f"{folder}/{part_number:08d}"


def _commit_name(version: int) -> str:
    return f"{version:08d}.json"
