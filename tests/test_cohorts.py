"""Cohorts, survival, trends, periods and cleaning on rows worked out by hand. All rows are made up."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from retentia.operators import cohorts, panel, trends
from retentia.operators.staging import stg_acq_orders, stg_activity, stg_customers
from retentia.plans import analysis, kpis
from tests.test_lifecycle import build, day, rows, table

MEMBERS = [
    ("1", "A", "2024-01-10", "2024-02-05"),
    ("1", "A", "2024-04-01", "2024-04-02"),
    ("2", "B", "2024-01-31", "2024-01-31"),
    ("3", "C", "2024-06-01", None),  # open: active until the reference date, 2024-08-16
    ("4", "D", "2018-12-20", "2019-01-05"),  # starts before the calendar, which begins in 2019
    ("5", "E", "2025-03-01", "2025-04-01"),  # after the calendar: a cohort without rows
    ("orphan", "F", "2024-01-01", "2024-01-02"),
]


@pytest.fixture(scope="module")
def b(spark):
    return build(spark, MEMBERS, [("1", "brazil"), ("2", None), ("3", "United Kingdom")], [("1", "a"), ("2", "b"), ("3", "b")])


def month(text):
    return day(f"{text}-01")


def test_cohort_retention(b):
    assert rows(b.cohort_retention) == [
        (month("2018-12"), 1, 1, 1, 1.0),
        (month("2024-01"), 0, 2, 2, 1.0),
        (month("2024-01"), 1, 2, 1, 0.5),
        (month("2024-01"), 3, 2, 1, 0.5),
        *((month("2024-06"), i, 1, 1, 1.0) for i in range(3)),
    ]


def test_cohort_retention_by_segment(b):
    found = rows(cohorts.segment_cohort_retention(b.customer_master, b.runs_attr, b.params).filter("cohort_month = '2024-01-01'"))
    assert found == [(month("2024-01"), "Brazil", "a", i, 1, 1, 0, 1.0) for i in (0, 1, 3)] + [(month("2024-01"), "Unknown", "b", 0, 1, 1, 0, 1.0)]


def test_cohort_curve_and_matrix(b):
    curve = analysis.cohort_curve_frame(b, months=2)
    assert rows(curve.filter("cohort_year = 2024"), "cohort_label", "month_index") == [("2024-01", 0), ("2024-01", 1), ("2024-06", 0), ("2024-06", 1), ("2024-06", 2)]
    wide = {r[0]: tuple(r)[1:] for r in analysis.cohort_matrix_frame(b, months=3).collect()}
    assert wide == {"2018-12": (2018, None, 1.0, None, None), "2024-01": (2024, 1.0, 0.5, None, 0.5), "2024-06": (2024, 1.0, 1.0, 1.0, None)}


def test_survival_by_segment(b):
    # Focus segments: customer 1 (last active on day 83) and customer 3 (day 76).
    found = {(r.customer_country, r.category, r.day_offset): r.surviving_customers for r in analysis.survival_by_segment_frame(b, min_size=1).collect()}
    assert len(found) == 2 * 181
    assert [found["Brazil", "a", d] for d in (0, 83, 84)] == [1, 1, 0]
    assert [found["United Kingdom", "b", d] for d in (76, 77)] == [1, 0]
    assert analysis.survival_by_segment_frame(b, min_size=2).count() == 0


def test_segment_trends_end_at_the_peak_of_all_customers(spark):
    # On 2024-03-03 three customers are active, two of them in no focus segment.
    activity = [("1", "A", "2024-03-01", "2024-03-09"), ("2", "B", "2024-03-03", "2024-03-03"), ("3", "C", "2024-03-03", "2024-03-03"), ("4", "D", "2024-03-02", "2024-03-02")]
    b = build(spark, activity, [("1", "Brazil"), ("2", "Peru"), ("3", "Brazil"), ("4", "UNITED KINGDOM")], [("1", "a"), ("2", "a"), ("4", "b")])
    trend = analysis.segment_trend_frame(b)
    march = lambda d: dt.date(2024, 3, d)
    assert rows(trend) == [(march(1), "Brazil", "a", 1), (march(2), "Brazil", "a", 1), (march(2), "United Kingdom", "b", 1), (march(3), "Brazil", "a", 1), (march(3), "United Kingdom", "b", 0)]
    dense = {(r.date_day.day, r.customer_country, r.category): (r.active_customers, r.active_7d_ma) for r in trends.dense_segment_trend(trend, b.params).collect()}
    assert len(dense) == 3 * 2 * 2
    assert dense[3, "United Kingdom", "b"] == (0, pytest.approx(1 / 3)) and dense[1, "United Kingdom", "a"] == (0, 0)


def test_estimates_are_exact_for_few_rows(b):
    active = {str(r[0])[:7]: r[1] for r in kpis.approx_active_frame(b).collect()}
    assert (active["2019-01"], active["2019-02"], active["2024-01"], active["2024-08"]) == (1, 0, 2, 1)
    # Category b: periods of 0 and 76 days.
    found = {r.category: tuple(r)[1:] for r in kpis.approx_durations_frame(b).collect()}
    assert found["b"] == (2, 0, 76, 76) and found["a"][0] == 2


@pytest.mark.parametrize(
    ("terms", "periods"),
    [
        # Closed then open: the open term makes the period active, the closed one ends it.
        ([("01-01", "01-10"), ("01-11", None)], [("01-01", "01-10", True, 9, 2)]),
        ([("01-01", None), ("03-01", "03-10")], [("01-01", None, True, 228, 1), ("03-01", "03-10", False, 9, 1)]),
        ([("01-01", None), ("01-01", "01-10")], [("01-01", "01-10", True, 9, 2)]),
        ([("09-01", None)], [("09-01", None, True, -16, 1)]),
        ([("01-01", "01-10"), ("01-01", "01-10")], [("01-01", "01-10", False, 9, 2)]),
        ([("01-01", "01-10"), ("01-12", "01-20")], [("01-01", "01-10", False, 9, 1), ("01-12", "01-20", False, 8, 1)]),
    ],
)
def test_subscription_periods(spark, terms, periods):
    date = lambda d: d and f"2024-{d}"
    b = build(spark, [("1", "A", date(start), date(end)) for start, end in terms])
    expected = [(day(date(s)), e and day(date(e)), *rest) for s, e, *rest in periods]
    assert rows(b.subscription_periods, "start_date", "end_date", "is_active", "duration_days", "activity_rows") == expected


def test_labels_and_dates_are_cleaned(spark):
    customers = table(spark, "customers", [("\t7 ", None), ("7", " BRAZIL "), ("8", "United Kingdom"), ("8", "Brazil"), ("9", "Portugal"), ("10", "  ")])
    assert rows(stg_customers(customers)) == [("10", None), ("7", "Brazil"), ("8", "Brazil"), ("9", "Portugal")]
    assert rows(stg_acq_orders(table(spark, "acq_orders", [("1", "  "), ("2", "\ta")]))) == [("1", "Unknown"), ("2", "a")]
    dates = [("2024-1-5", "2024-01-05"), ("2024-02-30", None), ("2024-01-05x", None), (" ", None), ("2024-01-05", "not-a-date"), ("2024-01-05", "2024-01-04")]
    found = stg_activity(table(spark, "activity", [("1", f"S{i}", *d) for i, d in enumerate(dates)]))
    flags = rows(found, "subscription_id", "is_valid_interval", "is_zero_duration", "is_from_date_parse_error")
    assert flags == [("S0", 1, 1, 0), ("S1", 0, 0, 1), ("S2", 0, 0, 1), ("S3", 0, 0, 0), ("S4", 1, 0, 0), ("S5", 0, 0, 0)]


def test_active_months_come_once_without_a_set_of_all_pairs(spark):
    days = [("1", "2024-01-30", "2024-02-02", 1), ("1", "2024-02-03", "2024-02-09", 0), ("1", "2024-02-10", "2024-02-11", 2), ("1", "2024-02-12", "2024-04-01", 1), ("2", "2024-02-05", "2024-02-06", 1)]
    runs = spark.createDataFrame(days, "customer_id string, run_start string, run_end string, subscription_count long")
    months = panel.active_months(runs.withColumns({c: F.to_date(c) for c in ("run_start", "run_end")}))
    assert sorted((r.customer_id, r.activity_month.month) for r in months.collect()) == [("1", 1), ("1", 2), ("1", 3), ("1", 4), ("2", 2)]
    assert "Aggregate" not in months._jdf.queryExecution().optimizedPlan().toString()


def test_activity_texts_are_trimmed_once_for_all_uses(spark):
    raw = table(spark, "activity", [(" 1", "S ", "\t2024-1-05 ", "0000-01-01"), ("1", "S", "2024", " "), ("1", "S", " ", "2024-02-30")])
    typed = stg_activity(raw)
    assert [(r.from_date, r.to_date, r.is_from_date_parse_error) for r in typed.collect()] == [(dt.date(2024, 1, 5), None, 0), (None, None, 1), (None, None, 0)]
    assert typed._jdf.queryExecution().optimizedPlan().toString().lower().count("trim(") <= 8


def test_builds_bound_the_shuffled_data_of_a_task(spark):
    build(spark, MEMBERS)
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"
