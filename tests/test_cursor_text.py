"""Saved-cursor text is the same whether Spark or Python formats it, and reads back exactly."""

from datetime import datetime

from ledgerflow.bronze import cursor_text, parse_cursor_text
from ledgerflow.functions import cursor_literal, format_cursor

MOMENTS = [
    datetime(2024, 9, 30, 22, 14, 9),
    datetime(2024, 9, 30, 23, 51, 40, 118000),
    datetime(2024, 9, 30, 23, 59, 58, 402113),
    datetime(1900, 1, 1),
    datetime(2024, 2, 29, 0, 0, 0, 1),
]


def test_formats_agree_and_round_trip(spark):
    df = spark.createDataFrame([(m,) for m in MOMENTS], "t timestamp_ntz")
    spark_text = [r[0] for r in df.select(format_cursor("t")).collect()]
    assert spark_text == [cursor_text(m) for m in MOMENTS]
    assert spark_text[0] == "2024-09-30 22:14:09" and spark_text[1] == "2024-09-30 23:51:40.118000"
    assert [parse_cursor_text(t) for t in spark_text] == MOMENTS
    literal_rows = spark.range(1).select(*[cursor_literal(t).alias(f"c{i}") for i, t in enumerate(spark_text)]).collect()[0]
    assert list(literal_rows) == MOMENTS
