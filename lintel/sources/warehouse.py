"""Parquet-backed tables that are published atomically and registered as temp views.

Adds two guarantees to Spark's writer: atomic overwrites and idempotent writes of named batches.
Neither costs more as history grows. Each table supports one writer at a time, and data is never deleted.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lintel.session import get_scratch_folder, temporary_steps
from lintel.sources import files

WAREHOUSE_SETTING = "spark.lintel.warehouse"

Manifest = dict[str, Any]


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's columns or types don't match the table schema."""


def check_schema(rows: DataFrame, expected: str | StructType) -> None:
    expected_schema = (
        StructType.fromDDL(expected) if isinstance(expected, str) else expected
    )
    if rows.schema.simpleString() != expected_schema.simpleString():
        raise SchemaMismatchError(
            f"expected {expected_schema.simpleString()}, got {rows.schema.simpleString()}"
        )


class Versions:
    """Versioned storage: each load is written to a new folder, then committed by a numbered manifest."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def latest(self) -> Manifest:
        """Find the latest manifest by binary search. Return an empty dict if nothing has been published."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._manifest(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )
        return (
            json.loads(files.read_text(self.spark, self._manifest(version)))
            if version
            else {}
        )

    def current(self) -> Manifest:
        manifest = self.latest()
        if not manifest:
            raise FileNotFoundError(f"nothing has been written to {self.path} yet")
        return manifest

    def new_load(self) -> str:
        return f"load-{uuid.uuid4().hex}"

    def folder(self, load_id: str) -> str:
        return f"{self.path}/{load_id}"

    def publish(self, manifest: Manifest, previous: Manifest) -> None:
        """Commit ``manifest`` as the current version; fails if another writer has committed since ``previous``."""
        version = previous.get("version", 0) + 1
        files.create_text_atomically(
            self.spark,
            self._manifest(version),
            json.dumps({**manifest, "version": version}),
        )

    def _manifest(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"


class _ParquetStore:
    """Base class for Parquet-backed tables.

    Set ``rebalance`` if writes span many partitions; it avoids small files and splits skewed partitions.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        partition_by: str | None,
        schema: str | None,
        rebalance: bool,
    ):
        self.spark = warehouse.spark
        self.path = warehouse.path(name)
        self.name = name
        self.partition_by = partition_by
        self.schema = schema
        self.rebalance = rebalance

    def _write(self, rows: DataFrame, folder: str) -> None:
        if self.schema:
            check_schema(rows, self.schema)
        output_df = (
            rows.hint("rebalance", self.partition_by) if self.rebalance else rows
        )
        output_df.write.parquet(folder, partitionBy=self.partition_by)

    def _scan(self, folder: str, schema: dict) -> DataFrame:
        struct = StructType.fromJson(schema)
        return (
            self.spark.read.schema(struct)
            .parquet(folder)
            .selectExpr(*(f"`{name}`" for name in struct.names))
        )

    def _named(self, rows: DataFrame) -> DataFrame:
        rows.createOrReplaceTempView(self.name)
        return rows


class Table(_ParquetStore):
    """A versioned table that is fully overwritten on each write."""

    @property
    def versions(self) -> Versions:
        return Versions(self.spark, self.path)

    def exists(self) -> bool:
        return bool(self.versions.latest())

    def read(self) -> DataFrame:
        """Read the current version and register it as a temp view under the table's name."""
        return self._named(self.read_unnamed())

    def read_unnamed(self) -> DataFrame:
        manifest = self.versions.current()
        return self._scan(self.versions.folder(manifest["load"]), manifest["schema"])

    def stamp(self) -> str:
        """Return the load ID that identifies the current version."""
        return self.versions.current()["load"]

    def notes(self) -> dict[str, Any]:
        return self.versions.latest().get("notes", {})

    def superseded_folders(self) -> list[str]:
        """List folders the current version doesn't reference. They can be deleted once no job reads or writes them."""
        load_ids = set(files.glob_names(self.spark, self.versions.folder("load-*"))) - {
            self.stamp()
        }
        return sorted(map(self.versions.folder, load_ids))

    def overwrite(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Atomically overwrite the table and read back the new version."""
        previous = self.versions.latest()
        load_id = self.versions.new_load()
        self._write(rows, self.versions.folder(load_id))
        self.versions.publish(
            {"load": load_id, "schema": rows.schema.jsonValue(), "notes": notes},
            previous,
        )
        return self.read()

    def refresh(
        self, input_fingerprint: str, build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Overwrite the table with ``build()`` unless it was already built from the same inputs."""
        if self.notes().get("built_from") == input_fingerprint:
            return self.read()
        return self.rebuild(build, built_from=input_fingerprint)

    def rebuild(self, build: Callable[[], DataFrame], **notes: Any) -> DataFrame:
        """Overwrite the table with ``build()``, then delete the intermediate data it wrote to scratch."""
        with temporary_steps(self.spark):
            return self.overwrite(build(), **notes)

    def has_batch(self, batch: str) -> bool:
        return (
            files.exists(self.spark, self._receipt(batch))
            or self.notes().get("batch") == batch
        )

    def merge(
        self,
        updates_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: str,
    ) -> None:
        """Idempotently upsert a named batch. ``combine`` reduces existing rows and updates to one row per key.

        Each manifest records its batch, and that batch's commit marker is written before the next version is published.
        """
        if self.has_batch(batch):
            return
        if last_batch := self.notes().get("batch"):
            if not files.exists(self.spark, self._receipt(last_batch)):
                files.create_text_atomically(self.spark, self._receipt(last_batch), "")
            updates_df = updates_df.unionByName(self.read())
        self.overwrite(combine(updates_df), batch=batch)

    def _receipt(self, batch: str) -> str:
        return f"{self.path}/receipts/{batch}"


class BatchLog(_ParquetStore):
    """An append-only Parquet table partitioned by batch. Each batch is staged, then committed by a rename."""

    def exists(self) -> bool:
        return files.exists(self.spark, f"{self.path}/data")

    def read(self) -> DataFrame:
        """Read all committed batches and register them as a temp view under the table's name."""
        return self._named(self._scan(f"{self.path}/data", self._stored_schema()))

    def read_batch(self, batch: str) -> DataFrame:
        return self._scan(self._folder(batch), self._stored_schema())

    def has_batch(self, batch: str) -> bool:
        return files.exists(self.spark, self._folder(batch))

    def batches(self) -> list[str]:
        return [
            name.removeprefix("batch=b")
            for name in files.glob_names(self.spark, self._folder("*"))
        ]

    def partitions(self) -> set[str]:
        return {
            name.partition("=")[2]
            for name in files.glob_names(self.spark, f"{self._folder('*')}/*=*")
        }

    def append(self, rows: DataFrame, batch: str) -> None:
        """Idempotently append a batch. The batch name must contain only letters, digits and hyphens."""
        if not files.exists(self.spark, f"{self.path}/schema.json"):
            files.create_text_atomically(
                self.spark, f"{self.path}/schema.json", rows.schema.json()
            )
        check_schema(rows, StructType.fromJson(self._stored_schema()))
        if not self.has_batch(batch):
            staging_path = f"{self.path}/drafts/{uuid.uuid4().hex}"
            self._write(rows, staging_path)
            self.publish(staging_path, batch)

    def publish(self, staging_path: str, batch: str) -> None:
        files.move_into_place(self.spark, staging_path, self._folder(batch))

    def unseen(self, rows: DataFrame, key: str) -> DataFrame:
        """Return distinct rows whose ``key`` isn't in the table. Rows that share a key must be exact duplicates.

        Duplicates fall in the same partition, so the scan is pruned to the input's partitions and key range.
        """
        if not self.exists():
            return rows.distinct()
        partition_col = F.col(self.partition_by) if self.partition_by else F.lit(0)
        partition_values, min_key, max_key = rows.agg(
            F.collect_set(partition_col), F.min(key), F.max(key)
        ).first()
        existing_df = self.read().filter(
            (partition_col.isin(partition_values) | partition_col.isNull())
            & F.col(key).between(min_key, max_key)
        )
        return (
            rows.distinct()
            .join(existing_df.select(key), key, "left_anti")
            .select(rows.columns)
        )

    def append_unseen(self, rows: DataFrame, key: str, batch: str) -> None:
        self.append(self.unseen(rows, key), batch)

    def _folder(self, batch: str) -> str:
        """Return the batch's partition path. The ``b`` prefix stops Spark from inferring a numeric or date type."""
        return f"{self.path}/data/batch=b{batch}"

    def _stored_schema(self) -> dict:
        return json.loads(files.read_text(self.spark, f"{self.path}/schema.json"))


class Warehouse:
    """The root folder for tables, exports and streaming checkpoints."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def of(cls, spark: SparkSession) -> Warehouse:
        """Return the warehouse at ``spark.lintel.warehouse``, or a new, empty one under the scratch root if unset."""
        return cls(
            spark,
            spark.conf.get(WAREHOUSE_SETTING, None)
            or get_scratch_folder(spark, "warehouse"),
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def section(self, name: str) -> Warehouse:
        """Return a nested warehouse whose tables are stored separately from same-named tables in this one."""
        return Warehouse(self.spark, self.path(name))

    def table(
        self, name: str, partition_by: str | None = None, schema: str | None = None
    ) -> Table:
        return Table(self, name, partition_by, schema, rebalance=False)

    def log(
        self,
        name: str,
        partition_by: str | None = None,
        schema: str | None = None,
        rebalance: bool = False,
    ) -> BatchLog:
        return BatchLog(self, name, partition_by, schema, rebalance)

    def register(self, *names: str) -> None:
        """Register tables published by other sessions as temp views. Defaults to all tables if none are named."""
        for name in names or files.glob_names(self.spark, self.path("*")):
            for store in (self.table(name), self.log(name)):
                if store.exists():
                    store.read()
