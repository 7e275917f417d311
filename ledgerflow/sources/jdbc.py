"""Partitioned reads of an operational database over JDBC.

A change batch is read as several parallel queries over key ranges.  Each is a
separate query, so a change committed while the batch is being read could be
seen by one and missed by another, and the saved cursor could then pass it.
:class:`JdbcTable` is therefore given the batch's upper cursor bound first and
reads ``lower < cursor <= upper`` in every query.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.sources.ranges import balanced_ranges


def _quote_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def read_table_jdbc(spark: SparkSession, url: str, table: str, options: dict[str, str] | None = None) -> DataFrame:
    """Read a whole table or a query in brackets, in one task."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    return reader.options(preferTimestampNTZ="true", **(options or {})).load()


def source_cursor_max(
    spark: SparkSession, url: str, table: str, cursor_column: str, options: dict | None = None, after: str | None = None
) -> datetime | None:
    """Highest cursor value at the source now, among the rows after ``after``, read in one small query."""
    newer = f" WHERE {cursor_column} > {_quote_literal(after)}" if after else ""
    query = f"(SELECT MAX({cursor_column}) AS max_cursor FROM {table}{newer}) max_cursor_q"
    row = read_table_jdbc(spark, url, query, options).collect()[0]
    return row["max_cursor"]


def read_by_predicates(spark: SparkSession, url: str, table: str, predicates: list[str], options: dict[str, str]) -> DataFrame:
    """Read a table as one query per predicate, each in a task of its own."""
    return spark.read.jdbc(url, table, predicates=predicates, properties={"preferTimestampNTZ": "true", **options})


@dataclass(frozen=True)
class JdbcTable:
    """A database table as a source of the bronze loader, which fixes both cursor bounds before it reads.

    With a whole-number ``key``, a batch of more than ``rows_per_reader`` rows is read
    as up to about twice ``readers`` queries over key ranges of similar size.  The
    database counts its rows per range itself, within the same cursor bounds.
    """

    spark: SparkSession
    url: str
    table: str
    cursor: str = "last_updated"
    options: dict[str, str] = field(default_factory=dict, repr=False)
    key: str | None = "id"
    readers: int = 16
    rows_per_reader: int = 200_000

    def highest_cursor(self, after: str) -> datetime | None:
        return source_cursor_max(self.spark, self.url, self.table, self.cursor, self.options, after)

    def changes(self, after: str, upto: str) -> DataFrame:
        window = f"{self.cursor} > {_quote_literal(after)} AND {self.cursor} <= {_quote_literal(upto)}"
        return read_by_predicates(self.spark, self.url, self.table, self._predicates(window), self.options)

    def _predicates(self, window: str) -> list[str]:
        """The window's rows cut by key range, NULL keys included."""
        if self.key is None:
            return [window]
        key = self.key
        (low, high, keyed, rows), *_ = self._query(f"MIN({key}) AS low, MAX({key}) AS high, COUNT({key}) AS keyed, COUNT(*) AS total", window)
        readers = min(self.readers, -(-rows // self.rows_per_reader))
        if readers <= 1 or not keyed:
            return [window]

        def count(first: int, last: int, step: int) -> list[tuple[int, int]]:
            start = f"{key} - MOD({key} - ({first}), {step})"
            found = self._query(f"{start} AS start_key, COUNT(*) AS total", f"{window} AND {key} BETWEEN {first} AND {last} GROUP BY {start}")
            return [(int(r[0]), int(r[1])) for r in found]

        ranges = balanced_ranges(int(low), int(high), int(keyed), count, readers)
        cuts = [f"{window} AND {key} BETWEEN {r.lower} AND {r.upper}" for r in ranges]
        # What no range covers: NULL keys, and keys that appeared since the count.
        gaps = " AND ".join(f"{key} NOT BETWEEN {r.lower} AND {r.upper}" for r in ranges)
        return [*cuts, f"{window} AND ({key} IS NULL OR ({gaps}))"]

    def _query(self, columns: str, condition: str) -> list:
        query = f"(SELECT {columns} FROM {self.table} WHERE {condition}) counted"
        return read_table_jdbc(self.spark, self.url, query, self.options).collect()
