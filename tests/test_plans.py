"""Plan properties: pushdown, no Python in the hot path, partial group limits,
partition-independent numbering, and lookups that never add rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import folder
from ledgerflow.jobs import loads, models
from ledgerflow.operators.numbering import number_rows, rank_by


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cursor_filter_reaches_the_scan(spark):
    text = plan(loads.incremental_line_scan(spark, folder("sf0.01")))
    assert "PushedFilters: [IsNotNull(last_updated), GreaterThan(last_updated," in text


def test_models_run_without_python(spark):
    for job in [models.stg_customer, models.stg_invoice1, models.stg_invoice2, models.dim_customer, models.fact_sales]:
        text = plan(job(spark, folder("sf0.01")))
        for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
            assert marker not in text, (job.__name__, marker)


def test_latest_per_key_limits_before_the_shuffle(spark):
    text = plan(models.dim_customer(spark, folder("sf0.01")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_scans_read_only_needed_columns(spark):
    df = models.header_line_join(spark, folder("sf0.01"))
    df.collect()
    text = plan(df)
    assert "itemname" not in text and "barcodeno" not in text


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    codes=st.lists(st.text(alphabet="aAbBz09 ß", min_size=0, max_size=4), min_size=1, max_size=60, unique=True),
    parts=st.integers(1, 7),
)
def test_numbering_equals_global_window(spark, codes, parts):
    df = spark.createDataFrame([(c,) for c in codes], "code string")
    got = {r["code"]: r["k"] for r in number_rows(df, [F.col("code").asc()], "k", parts).collect()}
    want = {r["code"]: r["k"] for r in df.select("code", F.row_number().over(Window.orderBy("code")).alias("k")).collect()}
    assert got == want


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.integers(0, 6)), min_size=1, max_size=40), parts=st.integers(1, 5))
def test_rank_equals_window_rank(spark, values, parts):
    df = spark.createDataFrame(list(enumerate(values)), "i long, v long")
    got = {r["i"]: r["rank"] for r in rank_by(df, "v", "rank", num_partitions=parts).collect()}
    ordered = Window.orderBy(F.col("v").desc_nulls_last())
    want = {r["i"]: r["rank"] for r in df.select("i", F.rank().over(ordered).alias("rank")).collect()}
    assert got == want


def test_lookups_never_add_fact_rows(spark):
    where = folder("odd")
    assert models.fact_sales(spark, where).count() == models.header_line_join(spark, where).count()


def test_results_ignore_shuffle_partitions(spark):
    where = folder("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in models.fact_sales(spark, where).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted(tuple(r) for r in models.fact_sales(spark, where).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
