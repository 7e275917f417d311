"""Large tables kept in parts, so that a load rewrites only the parts it touches.

A part is a folder of Parquet files holding all rows with the same part name, such
as a month.  The table itself is a catalog view over the current folders.  A load
writes new folders for the touched parts and then replaces the view once, so a
reader sees all of the load or none of it, and a load that stops half-way leaves
only unused folders behind.  Other parts keep their files as they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators.joins import fits_broadcast
from ledgerflow.operators.upsert import keyed_upsert
from ledgerflow.warehouse import Warehouse

PART = "__part"
NO_PART = "none"  # the part of rows whose part name is NULL
PARTS_SCHEMA = "part string, rows bigint, folder string, part_by string"
MANIFEST = "ledgerflow.manifest"  # the view's property that names its list of parts


@dataclass(frozen=True)
class PartedTable:
    """A table of a warehouse layer in parts; open one with :meth:`find` or :meth:`create`."""

    warehouse: Warehouse
    layer: str
    name: str
    part_by: str  # SQL expression over the table's columns that names a row's part
    shape: str  # folder with the table's columns and no rows
    current: dict[str, tuple[int, str]]  # rows and folder of each part

    @classmethod
    def find(cls, warehouse: Warehouse, layer: str, name: str) -> PartedTable | None:
        """The parted table of this name; None if there is none or it is an ordinary table."""
        if not warehouse.exists(layer, name):
            return None
        rows = warehouse.spark.sql(f"SHOW TBLPROPERTIES {warehouse.qualified(layer, name)}").collect()
        manifest = next((r["value"] for r in rows if r["key"] == MANIFEST), None)
        return cls._open(warehouse, layer, name, manifest) if manifest else None

    @classmethod
    def _open(cls, warehouse: Warehouse, layer: str, name: str, manifest: str) -> PartedTable:
        parts = {r["part"]: r for r in warehouse.spark.read.schema(PARTS_SCHEMA).parquet(manifest).collect()}
        shape = parts.pop(None)  # the one entry without a part
        return cls(warehouse, layer, name, shape["part_by"], shape["folder"], {p: (r["rows"], r["folder"]) for p, r in parts.items()})

    @classmethod
    def create(cls, warehouse: Warehouse, layer: str, name: str, rows: DataFrame, part_by: str) -> PartedTable:
        """Write ``rows`` in parts and publish them under ``name``."""
        warehouse.create_layers((layer,))
        shape = warehouse.new_location(layer, name, "part")
        rows.limit(0).write.parquet(shape)
        table = cls(warehouse, layer, name, part_by, shape, {})
        return table._publish(table._write(rows))

    def read(self) -> DataFrame:
        return self.warehouse.read(self.layer, self.name)

    def upsert(self, batch: DataFrame, key: str, batch_rows: int) -> dict[str, int]:
        """Upsert ``batch`` by key; returns the rows now in each rewritten part, 0 for those left empty.

        A row whose new values name another part moves there.
        """
        keys = batch.select(F.col(key).alias("__batch_key"))
        keys = F.broadcast(keys) if fits_broadcast(keys, batch_rows) else keys
        # Where the batch's rows lie now: only the key and what names the part is read.
        held = self._named(self.read()).join(keys, F.col(key) == F.col("__batch_key"), "left_semi").select(PART)
        old_parts = {r[0] for r in held.distinct().collect()}
        old = self._rows_of(old_parts)
        changed = keyed_upsert(old, batch, key, batch_rows)
        # Parts that only receive rows are rewritten as well, with the rows they hold.
        received = {r[0] for r in self._named(changed).select(PART).distinct().collect()} - old_parts
        written = self._write(changed.unionByName(self._rows_of(received & self.current.keys())))
        touched = old_parts | written.keys()
        self._publish({part: kept for part, kept in self.current.items() if part not in touched} | written)
        return {part: written.get(part, (0, ""))[0] for part in touched}

    def _named(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(PART, F.coalesce(F.expr(self.part_by).cast("string"), F.lit(NO_PART)))

    def _rows_of(self, parts: set[str]) -> DataFrame:
        reader = self.warehouse.spark.read
        return reader.schema(reader.parquet(self.shape).schema).parquet(self.shape, *(self.current[part][1] for part in parts))

    def _write(self, rows: DataFrame) -> dict[str, tuple[int, str]]:
        """Write rows as new parts, each spread over as many files as its size asks for."""
        folder = self.warehouse.new_location(self.layer, self.name, "part")
        self._named(rows).hint("rebalance", PART).write.partitionBy(PART).parquet(folder)
        schema = T.StructType([*rows.schema, T.StructField(PART, T.StringType())])
        counts = self.warehouse.spark.read.schema(schema).parquet(folder).groupBy(PART).count().collect()
        return {part: (rows, f"{folder}/{PART}={part}") for part, rows in counts}

    def _publish(self, parts: dict[str, tuple[int, str]]) -> PartedTable:
        """Write the list of parts, then point the view at it."""
        manifest = self.warehouse.new_location(self.layer, self.name, "manifest")
        rows = [(None, 0, self.shape, self.part_by), *((part, rows, folder, self.part_by) for part, (rows, folder) in parts.items())]
        self.warehouse.spark.createDataFrame(rows, PARTS_SCHEMA).coalesce(1).write.parquet(manifest)
        return self._show(manifest)

    def _show(self, manifest: str) -> PartedTable:
        table = self._open(self.warehouse, self.layer, self.name, manifest)
        base = self.shape.rsplit("/", 1)[0]
        folders = ",".join(folder.removeprefix(f"{base}/") for folder in (self.shape, *(f for _, f in table.current.values())))
        self.warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {self.warehouse.qualified(self.layer, self.name)} TBLPROPERTIES ('{MANIFEST}' = '{manifest}') "
            f"AS SELECT * FROM parquet.`{base}/{{{folders}}}`"
        )
        return table


def restore_parted(warehouse: Warehouse) -> None:
    """Publish the parted tables found under the warehouse's root that the catalog lacks, by their newest complete list of parts."""
    for (layer, name), manifest in warehouse.newest_folders("manifest").items():
        if not warehouse.exists(layer, name):
            warehouse.create_layers((layer,))
            PartedTable._open(warehouse, layer, name, manifest)._show(manifest)
