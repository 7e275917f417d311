"""Control tables of the bronze load: saved cursors and the audit log.

The cursor table has one row per upper-case target name:
``table_name, watermark_column, last_watermark_value, updated_at``, the value
stored as text.  A missing row means "start after 1900-01-01 00:00:00".  The
audit log gets one row per table per load attempt and is only ever appended
to; ``audit_id`` continues from the current highest id (one writer at a time).
Both tables are small and bounded, so reading one row or one maximum back to
the driver is cheap.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.cursor import INITIAL_CURSOR
from ledgerflow.warehouse import Warehouse

CURSOR_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("watermark_column", T.StringType()),
        T.StructField("last_watermark_value", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("audit_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("end_time", T.TimestampNTZType()),
        T.StructField("rows_extracted", T.LongType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)


def utc_wall_clock() -> datetime:
    """Now as a UTC wall-clock time without zone, the type of the control tables."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def saved_cursor(cursors: DataFrame | None, target: str) -> str | None:
    """The saved cursor text of ``target`` (upper-case name match), or None if absent."""
    if cursors is None:
        return None
    rows = (
        cursors.where(F.upper(F.col("table_name")) == target.upper())
        .select("last_watermark_value")
        .limit(1)
        .collect()
    )
    return rows[0][0] if rows else None


def saved_cursor_or_initial(cursors: DataFrame | None, target: str) -> str:
    value = saved_cursor(cursors, target)
    return INITIAL_CURSOR if value is None else value


class CursorStore:
    """The cursor table kept in a warehouse layer.

    The table holds one small row per target and is read afresh each time, so
    loaders that take turns see each other's cursors.
    """

    def __init__(self, warehouse: Warehouse, layer: str = "bronze", name: str = "etl_watermark"):
        self.warehouse, self.layer, self.name = warehouse, layer, name

    def ensure(self) -> None:
        self.warehouse.create_empty(self.layer, self.name, CURSOR_SCHEMA)

    def table(self) -> DataFrame | None:
        if not self.warehouse.exists(self.layer, self.name):
            return None
        return self.warehouse.read(self.layer, self.name)

    def get(self, target: str) -> str | None:
        return saved_cursor(self.table(), target)

    def save(self, target: str, column: str, value: str, at: datetime | None = None) -> None:
        """Upsert the cursor row of ``target``; other targets' rows are kept as they are."""
        self.ensure()
        spark: SparkSession = self.warehouse.spark
        current = self.warehouse.read(self.layer, self.name)
        row = spark.createDataFrame([(target.upper(), column.upper(), value, at or utc_wall_clock())], CURSOR_SCHEMA)
        others = current.where(F.upper(F.col("table_name")) != target.upper())
        self.warehouse.replace(self.layer, self.name, others.unionByName(row.select(*current.columns)))


class CheckLog:
    """The results of every run's quality checks, kept in a warehouse layer.

    Each run adds one row per check with the run's number, from 1, and the model's
    row count at that time; earlier runs' rows are never rewritten.
    """

    COLUMNS = "run int, model string, column_name string, check_name string, model_rows bigint, failures bigint, status string"

    def __init__(self, warehouse: Warehouse, layer: str = "gold", name: str = "quality_log"):
        self.warehouse, self.layer, self.name = warehouse, layer, name

    def table(self) -> DataFrame:
        self.warehouse.create_empty(self.layer, self.name, T.StructType.fromDDL(self.COLUMNS))
        return self.warehouse.read(self.layer, self.name)

    def append(self, report: list, model_rows: dict[str, int]) -> int:
        """Add a finished report; returns the run's number."""
        run = int(self.table().agg(F.max("run")).first()[0] or 0) + 1
        rows = [(run, r["model"], r["column_name"], r["check_name"], model_rows[r["model"]], r["failures"], r["status"]) for r in report]
        self.warehouse.append(self.layer, self.name, self.warehouse.spark.createDataFrame(rows, self.COLUMNS))
        return run


class AuditLog:
    """The append-only load audit table kept in a warehouse layer."""

    def __init__(self, warehouse: Warehouse, layer: str = "bronze", name: str = "etl_audit_log"):
        self.warehouse, self.layer, self.name = warehouse, layer, name

    def ensure(self) -> None:
        self.warehouse.create_empty(self.layer, self.name, AUDIT_SCHEMA)

    def table(self) -> DataFrame:
        self.ensure()
        return self.warehouse.read(self.layer, self.name)

    def append(
        self,
        table_name: str,
        start_time: datetime,
        end_time: datetime,
        rows_extracted: int,
        rows_loaded: int,
        status: str,
        error_message: str | None = None,
    ) -> int:
        """Append one audit row; returns its ``audit_id``.

        Ids go on from the highest in the table, under the rule that one loader
        writes the log at a time.
        """
        audit_id = int(self.table().agg(F.max("audit_id")).collect()[0][0] or 0) + 1
        row = self.warehouse.spark.createDataFrame(
            [(audit_id, table_name, start_time, end_time, rows_extracted, rows_loaded, status, error_message, utc_wall_clock())],
            AUDIT_SCHEMA,
        )
        self.warehouse.append(self.layer, self.name, row)
        return audit_id
