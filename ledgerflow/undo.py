"""Taking back the last load.

Loads never change stored files: a target's new contents are a new version.  So a
load can be undone by pointing its tables at the versions they had before.  The
log of these versions is kept in the warehouse and survives the process.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.reconcile import differences
from ledgerflow.warehouse import Warehouse

VERSIONS = "load_number int, table_name string, folder string"


class LoadVersions:
    """Which version each bronze table had before every load.

    Call :meth:`mark` before a load and :meth:`undo` to take the last marked load
    back, also one that failed after some tables.  The audit log is only ever
    appended to and is not part of this.
    """

    def __init__(self, warehouse: Warehouse, tables: list[str], layer: str = "bronze", name: str = "load_versions"):
        self.warehouse, self.tables, self.layer, self.name = warehouse, tables, layer, name

    def _log(self) -> DataFrame:
        schema = self.warehouse.spark.createDataFrame([], VERSIONS).schema
        self.warehouse.create_empty(self.layer, self.name, schema)
        return self.warehouse.read(self.layer, self.name)

    def mark(self) -> int:
        """Note the current versions; returns the number of the load that follows."""
        number = (self._log().agg(F.max("load_number")).first()[0] or 0) + 1
        held = [t for t in self.tables if self.warehouse.exists(self.layer, t)]
        rows = [(number, t, self.warehouse.location(self.layer, t)) for t in held]
        self.warehouse.append(self.layer, self.name, self.warehouse.spark.createDataFrame(rows, VERSIONS))
        return number

    def undo(self, key: str = "id", keyed: tuple[str, ...] = ()) -> dict[str, DataFrame]:
        """Return all tables to the versions before the last marked load.

        For each table in ``keyed``, gives the keys that this removes or restores,
        with ``action`` and the restored row's columns.  They are found when they are
        used, from the stored versions, so columns that are not used are not moved.
        """
        log = self._log().collect()
        number = max((r["load_number"] for r in log), default=None)
        if number is None:
            raise LookupError("no load has been marked")
        changed = {}
        for row in (r for r in log if r["load_number"] == number):
            table = row["table_name"]
            old = self.warehouse.spark.read.parquet(row["folder"])
            if table in keyed:
                now = self.warehouse.spark.read.parquet(self.warehouse.location(self.layer, table))
                found = differences(now, old, key, with_source=True)
                changed[table] = found.replace({"delete": "remove", "update": "restore"}, subset=["action"])
            self.warehouse.attach(self.layer, table, row["folder"])
        earlier = self.warehouse.spark.createDataFrame([tuple(r) for r in log if r["load_number"] < number], VERSIONS)
        self.warehouse.replace(self.layer, self.name, earlier)
        return changed
