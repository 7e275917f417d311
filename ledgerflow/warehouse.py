"""Layered tables in the Spark catalog.

A :class:`Warehouse` names one schema per layer (bronze, silver, gold) in the
session catalog, each with its folder under ``root``.  Tables are Parquet.

Replacing a table never rewrites files in place: the new contents are written
to a fresh folder, and only after that write has committed is the table
pointed at it with ``ALTER TABLE ... SET LOCATION``.  A job that stops part-way
therefore leaves the previous version visible, and readers never see a partial
table.  Older version folders are left for the operator's retention policy;
this library deletes nothing it did not create in the same run.

An existing dataset (for example a snapshot folder) can be attached as a table
without copying; the first replacement writes the new version under ``root``.
Appends go to a folder under ``root``; a table whose data lies elsewhere is
first copied there.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LAYERS = ("bronze", "silver", "gold")
# Table formats whose tables accept MERGE INTO.
MERGE_FORMATS = ("delta", "iceberg")


class UnknownTable(KeyError):
    """A layer table that does not exist."""


class Warehouse:
    """Catalog schemas per layer, with versioned replacement of tables."""

    def __init__(self, spark: SparkSession, root: str, namespace: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace

    # ------------------------------------------------------------ names
    def schema(self, layer: str) -> str:
        return f"{self.namespace}{layer}".lower()

    def qualified(self, layer: str, name: str) -> str:
        return f"`{self.schema(layer)}`.`{name.lower()}`"

    def create_layers(self, layers: tuple[str, ...] = LAYERS) -> None:
        """Create the layer schemas if missing."""
        for layer in layers:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.schema(layer)}` LOCATION '{self.root}/{layer}'")

    def layer_exists(self, layer: str) -> bool:
        return self.spark.catalog.databaseExists(self.schema(layer))

    def exists(self, layer: str, name: str) -> bool:
        return self.layer_exists(layer) and self.spark.catalog.tableExists(f"{self.schema(layer)}.{name.lower()}")

    # ------------------------------------------------------------ reads
    def read(self, layer: str, name: str) -> DataFrame:
        """The current contents of a layer table; names compare without regard to case."""
        if not self.exists(layer, name):
            raise UnknownTable(f"no table {name} in layer {layer}")
        return self.spark.table(self.qualified(layer, name))

    def _describe(self, layer: str, name: str, field: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(layer, name)}").where(f"col_name = '{field}'").collect()
        return rows[0]["data_type"] if rows else ""

    def provider(self, layer: str, name: str) -> str:
        """The table's format, such as ``parquet``, ``delta`` or ``iceberg``."""
        return self._describe(layer, name, "Provider").lower()

    def supports_merge(self, layer: str, name: str) -> bool:
        """True for table formats with ``MERGE INTO`` (file-level copy-on-write or merge-on-read)."""
        return self.exists(layer, name) and self.provider(layer, name) in MERGE_FORMATS

    def merge_by_key(self, layer: str, name: str, batch: DataFrame, key: str) -> None:
        """Upsert ``batch`` through the table format's ``MERGE INTO``.

        Only files holding matched keys are rewritten, so a daily batch costs
        in proportion to the batch, not to the target.  Keys must be unique in
        the batch (the key gate ensures it).
        """
        target = f"{self.schema(layer)}.{name.lower()}"
        condition = F.expr(f"{self.qualified(layer, name)}.`{key}` = __batch.`{key}`")
        batch.alias("__batch").mergeInto(target, condition).whenMatched().updateAll().whenNotMatched().insertAll().merge()

    def location(self, layer: str, name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(layer, name)}").where("col_name = 'Location'").collect()
        return rows[0]["data_type"] if rows else ""

    # ------------------------------------------------------------ writes
    def new_location(self, layer: str, name: str, kind: str = "v") -> str:
        """An unused folder for a version of a table; later ones sort after earlier ones."""
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{self.root}/{layer}/{name.lower()}/{kind}-{stamp}-{uuid.uuid4().hex[:8]}"

    def _point(self, layer: str, name: str, location: str, schema: T.StructType) -> None:
        """Make the catalog table read ``location``; its columns follow those of the files."""
        q = self.qualified(layer, name)

        def columns(schema: T.StructType) -> list[tuple[str, str]]:
            return [(f.name, f.dataType.simpleString()) for f in schema]

        there = self.exists(layer, name)
        if there and columns(self.spark.table(q).schema) != columns(schema):
            self.spark.sql(f"DROP TABLE {q}")  # the entry only: tables with a location keep their files
            there = False
        if there:
            self.spark.sql(f"ALTER TABLE {q} SET LOCATION '{location}'")
            self.spark.sql(f"REFRESH TABLE {q}")
        else:
            self.spark.sql(f"CREATE TABLE {q} USING parquet LOCATION '{location}'")

    def attach(self, layer: str, name: str, location: str) -> None:
        """Register existing Parquet data as a layer table, without copying it."""
        self.create_layers((layer,))
        self._point(layer, name, location, self.spark.read.parquet(location).schema)

    def restore(self) -> list[str]:
        """Register the tables found under ``root`` that the catalog lacks; returns their names.

        A session without a lasting metastore starts with an empty catalog.  The
        newest version whose write has committed is a table's current one.
        """
        missing = {table: folder for table, folder in sorted(self.newest_folders("v").items()) if not self.exists(*table)}
        for (layer, name), folder in missing.items():
            self.attach(layer, name, folder)
        return [f"{layer}.{name}" for layer, name in missing]

    def newest_folders(self, kind: str) -> dict[tuple[str, str], str]:
        """By layer and table, the newest completely written folder of a kind (see :meth:`new_location`)."""
        jvm = self.spark._jvm
        newest: dict[tuple[str, str], str] = {}
        for layer in LAYERS:
            pattern = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{layer}/*/{kind}-*/_SUCCESS")
            store = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration())
            for status in store.globStatus(pattern) or []:
                version = status.getPath().getParent()
                table = (layer, version.getParent().getName())
                newest[table] = max(newest.get(table, ""), version.getName())
        return {(layer, name): f"{self.root}/{layer}/{name}/{version}" for (layer, name), version in newest.items()}

    def replace(self, layer: str, name: str, df: DataFrame) -> int:
        """Replace a table's contents in full; returns the number of rows written.

        The write completes before the table is switched, so a failure leaves
        the previous version in place.  ``df`` may read the table itself.  The
        row count is observed during the write, not by another pass.
        """
        self.create_layers((layer,))
        location = self.new_location(layer, name)
        written = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(location)
        self._point(layer, name, location, df.schema)
        return int(written.get.get("rows", 0))

    def append(self, layer: str, name: str, df: DataFrame) -> None:
        """Append rows to a table; existing rows are never rewritten."""
        if not self.exists(layer, name):
            self.replace(layer, name, df)
            return
        location = self.location(layer, name)
        if not location.startswith((f"{self.root}/", f"file:{self.root}/")):
            # Data outside the warehouse is read-only to us: take a copy first.
            current = self.read(layer, name)
            staged = current.unionByName(df.select(*current.columns))
            self.replace(layer, name, staged)
            return
        current_cols = self.read(layer, name).columns
        df.select(*current_cols).write.mode("append").parquet(location)
        self.spark.sql(f"REFRESH TABLE {self.qualified(layer, name)}")

    def create_empty(self, layer: str, name: str, schema: T.StructType) -> bool:
        """Create an empty table shaped by ``schema`` unless one exists; True if created."""
        if self.exists(layer, name):
            return False
        self.replace(layer, name, self.spark.createDataFrame([], schema))
        return True

    def publish_view(self, layer: str, name: str, sql: str) -> None:
        """Create or replace a catalog view; it is re-resolved on every read."""
        self.create_layers((layer,))
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(layer, name)} AS {sql}")
