"""Batch and streaming readers for the source tables."""

from __future__ import annotations

from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerflow.sources.schemas import SCHEMAS, check_schema

BYTES_PER_BATCH = 256 * 1024**3


class Tables(Protocol):
    """Table lookup by name, as provided by a `TableFolder`, a `Ledger` or a plain dict of DataFrames."""

    def __getitem__(self, name: str, /) -> DataFrame: ...

    def __contains__(self, name: str, /) -> bool: ...


class TableFolder:
    """A folder with one Parquet file or dataset `<table>.parquet` per table, read with the declared schemas.

    Tables that fail schema validation are rejected, because a missing column would otherwise read as nulls.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self._opened: dict[str, DataFrame] = {}
        self._checked: dict[str, StructType] = {}

    def path(self, name: str) -> str:
        """Return the table's storage path."""
        return f"{self.data_dir}/{name}.parquet"

    def __contains__(self, name: str) -> bool:
        return name in SCHEMAS

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self.read(name)
        return self._opened[name]

    def read(self, name: str, *, as_stored: bool = False) -> DataFrame:
        """Read the table's current files with the declared schema, or the full stored schema if `as_stored` is set."""
        if name not in self._checked:
            stored_schema = self._stored_schema(name)
            check_schema(name, stored_schema)
            self._checked[name] = stored_schema
        return self.spark.read.schema(
            self._checked[name] if as_stored else SCHEMAS[name]
        ).parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream the table's files, limiting micro-batches to `files_per_batch` if set, otherwise `BYTES_PER_BATCH`."""
        # Open the table first so that a missing table raises an error instead of producing an empty stream.
        reader = self.spark.readStream.schema(self[name].schema)
        limit = (
            {"maxFilesPerTrigger": files_per_batch}
            if files_per_batch
            else {"maxBytesPerTrigger": BYTES_PER_BATCH}
        )
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        return reader.options(**limit).parquet(self.path("{" + name + "}"))

    def _stored_schema(self, name: str) -> StructType:
        try:
            return self.spark.read.parquet(self.path(name)).schema
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            # A feed's folder may not contain any files yet.
            return SCHEMAS[name]
