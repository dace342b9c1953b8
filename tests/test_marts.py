"""Landing keeps every raw row byte for byte; the whole build obeys its laws."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from retentia.plans import feeds, store
from retentia.plans.build import RetentionBuild
from retentia.plans.reference_sql import query_sql
from retentia.plans.store import write_daily_fact, write_table
from retentia.sources.landing import RAW_SCHEMAS, read_raw
from tests.compare import duckdb_result


def _raw_rows(base: str, name: str) -> pd.DataFrame:
    return duckdb_result(base, f"SELECT * FROM {name}")


def test_quoted_csv_values_land_unchanged(spark, tmp_path):
    # Made-up values for the test: quote marks, commas, a backslash, a line break, empty and missing values.
    values = ['a "b" c', 'say "hi", all', "C:\\", "two\nlines", "", None]
    quoted = ["" if v is None else '"' + v.replace('"', '""') + '"' for v in values]
    (tmp_path / "customers").mkdir()
    (tmp_path / "customers" / "part-0.csv").write_text("customer_id,customer_country\n" + "".join(f"{i},{v}\n" for i, v in enumerate(quoted)))
    landed = {r.customer_id: r.customer_country for r in read_raw(spark, str(tmp_path), "customers", "csv").collect()}
    assert landed == {str(i): v for i, v in enumerate(values)}


def test_csv_without_quoted_line_breaks_is_split_over_tasks(spark, tmp_path):
    (tmp_path / "customers").mkdir()
    rows = [(str(i), 'a "b", c') for i in range(20_000)]
    (tmp_path / "customers" / "part-0.csv").write_text("customer_id,customer_country\n" + "".join(f'{i},"a ""b"", c"\n' for i, _ in rows))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        landed = read_raw(spark, str(tmp_path), "customers", "csv")
        assert landed.rdd.getNumPartitions() > 1
        assert sorted(map(tuple, landed.collect())) == sorted(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_daily_fact_writes_do_not_depend_on_the_session(spark, tmp_path, mode):
    def runs(*spans):
        rows = [("1", start, end, 1, start, "UK", "A", 1) for start, end in spans]
        days = "customer_id string, run_start string, run_end string, subscription_count long, first_seen_date string, customer_country string, taxonomy_business_category_group string, is_active_customer int"
        return spark.createDataFrame(rows, days).withColumns({c: F.to_date(c) for c in ("run_start", "run_end", "first_seen_date")})

    def days():
        return {str(r.month_start_date): r["count"] for r in spark.read.parquet(path).groupBy("month_start_date").count().collect()}

    path, before = str(tmp_path / "fact"), spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        write_daily_fact(runs(("2020-01-30", "2020-03-02")), path)
        write_daily_fact(runs(("2020-02-01", "2020-02-05"), ("2020-03-01", "2020-03-09")), path, months=["2020-02-01"])
        assert days() == {"2020-01-01": 2, "2020-02-01": 5, "2020-03-01": 2}
        write_daily_fact(runs(("2020-03-01", "2020-03-09")), path)
        assert days() == {"2020-03-01": 9}
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def test_refresh_empties_months_that_lose_their_last_customer(spark, tmp_path):
    def build(last_day: str, name: str) -> RetentionBuild:
        frames = {
            "customers": [("1", "UK"), ("2", "Brazil")],
            "acq_orders": [("1", "A"), ("2", "B")],
            "activity": [("1", "S1", "2019-02-03", last_day), ("2", "S2", "2019-04-05", "2019-06-01")],
        }
        raw = {k: spark.createDataFrame(v, RAW_SCHEMAS[k]) for k, v in frames.items()}
        return RetentionBuild(spark, raw, feeds.FEED_PARAMS, str(tmp_path / name))

    old, new = build("2019-02-20", "old"), build("2019-01-01", "new")
    fact, whole = str(tmp_path / "fact"), str(tmp_path / "whole")
    write_daily_fact(old.runs_attr, fact)
    write_daily_fact(new.runs_attr, whole)
    for _ in range(2):
        feeds.refresh_daily_fact(spark, fact, old, new)
        got, want = (spark.read.parquet(p).select("customer_id", "date_day", "is_active_on_date") for p in (fact, whole))
        assert want.count() > 0 and sorted(got.collect()) == sorted(want.collect())


def test_days_of_the_daily_fact_are_written_in_order_without_sorting_them(spark, tmp_path, monkeypatch):
    plans = []

    def write(df, path, *args, **kwargs):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write_table(df, path, *args, **kwargs)

    monkeypatch.setattr(store, "write_table", write)
    rows = [(c, "2020-01-30", "2020-02-02", 1, "2020-01-30", "UK", "A", 1) for c in ("2", "1")]
    names = "customer_id string, run_start string, run_end string, subscription_count long, first_seen_date string, customer_country string, taxonomy_business_category_group string, is_active_customer int"
    runs = spark.createDataFrame(rows, names).withColumns({c: F.to_date(c) for c in ("run_start", "run_end", "first_seen_date")})
    write_daily_fact(runs, str(tmp_path / "fact"))
    month = spark.read.parquet(str(tmp_path / "fact" / "month_start_date=2020-02-01"))
    assert [(r.customer_id, r.date_day.day) for r in month.collect()] == [("1", 1), ("1", 2), ("2", 1), ("2", 2)]
    assert plans[0].index("Generate explode(sequence(run_start") < plans[0].index("Sort")
