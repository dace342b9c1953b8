"""Movements, renewals, histories and restatements on rows worked out by hand or by plain loops. All rows are made up."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from retentia.operators import deliveries, lifecycle
from retentia.params import DEFAULT
from retentia.plans import lifecycle as jobs
from retentia.plans.build import RetentionBuild
from retentia.sources.landing import RAW_SCHEMAS


def day(text):
    return dt.date.fromisoformat(text)


def table(spark, name, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[name])


def build(spark, activity, customers=(), categories=()):
    ids = sorted({a[0] for a in activity} | {c[0] for c in customers})
    countries, groups = dict(customers), dict(categories)
    raw = {
        "customers": table(spark, "customers", [(i, countries.get(i)) for i in ids if i != "orphan"]),
        "acq_orders": table(spark, "acq_orders", [(i, groups.get(i)) for i in ids]),
        "activity": table(spark, "activity", activity),
    }
    return RetentionBuild(spark, raw, DEFAULT)


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def test_neighbouring_runs_of_equal_count_are_one(spark):
    # The second subscription starts the day after the first ends: one run of count 1.
    b = build(spark, [("1", "A", "2024-01-01", "2024-01-10"), ("1", "B", "2024-01-11", "2024-01-20"), ("1", "C", "2024-01-15", "2024-01-16"), ("orphan", "D", "2024-01-01", None)])
    spans = [("2024-01-01", "2024-01-14", 1), ("2024-01-15", "2024-01-16", 2), ("2024-01-17", "2024-01-20", 1), ("2024-01-21", "2024-12-31", 0)]
    expected = [("1", day(s), day(e), n, (day(e) - day(s)).days + 1) for s, e, n in spans]
    assert rows(lifecycle.constant_runs(b.runs_attr)) == expected


def test_monthly_movements(spark):
    activity = [
        ("1", "A", "2018-06-01", "2019-02-10"),  # active before the calendar, lost in February
        ("1", "B", "2019-04-20", "2019-04-30"),  # returns in April, lost in May
        ("2", "C", "2019-01-05", "2019-01-20"),  # comes and goes between two month ends: no movement
        ("2", "D", "2019-02-03", "2019-03-31"),  # not new in February, as first seen in January
        ("3", "E", "2019-03-31", "2019-03-31"),  # new on the last day of March
    ]
    b = build(spark, activity, [("1", "UK")], [("1", "a"), ("2", "b"), ("3", "b")])
    found = rows(lifecycle.monthly_movements(b.subscription_periods, b.customer_master, b.params))
    month = lambda m: dt.date(2019, m, 1)
    assert found == [
        (month(1), "UK", "a", 1, 0, 0, 0, 1, 0.0),
        (month(2), "UK", "a", 1, 0, 0, 1, 0, 1.0),
        (month(2), "Unknown", "b", 0, 0, 1, 0, 1, None),
        (month(3), "Unknown", "b", 1, 1, 0, 0, 2, 0.0),
        (month(4), "UK", "a", 0, 0, 1, 0, 1, None),
        (month(4), "Unknown", "b", 2, 0, 0, 2, 0, 1.0),
        (month(5), "UK", "a", 1, 0, 0, 1, 0, 1.0),
    ]


def test_monthly_movements_add_up(spark, sf0001):
    b = RetentionBuild.from_path(spark, sf0001)
    found = lifecycle.monthly_movements(b.subscription_periods, b.customer_master, b.params)
    assert found.filter("closing_active != opening_active + new_customers + returned_customers - lost_customers").count() == 0
    by_month = {r[0]: (r[1], r[2]) for r in found.groupBy("month_start_date").agg(F.sum("opening_active"), F.sum("closing_active")).collect()}
    daily = {r.date_day: r.active_customers for r in b.daily_counts.collect()}
    assert max(by_month) == dt.date(2024, 7, 1)
    for month, (_, closing) in by_month.items():
        after = (month + dt.timedelta(days=32)).replace(day=1)
        assert closing == daily[after - dt.timedelta(days=1)]
        assert after not in by_month or by_month[after][0] == closing


def test_outcomes_of_terms(spark):
    activity = [
        ("1", "A", "2024-01-01", "2024-01-31"),  # renewed: the next term starts the day after
        ("1", "A", " 2024-2-1", "2024-02-20"),  # returned in May; written twice below
        ("1 ", "A", "2024-02-01", "2024-02-20"),
        ("1", "A", "2024-05-01", "2024-08-15"),  # lost: the next term starts after the reference date
        ("1", "A", "2024-08-20", None),
        ("1", "B", "2024-01-01", "2024-08-16"),  # ends on the reference date: not due
        ("2", "C", "2024-01-01", "2024-03-01"),  # renewed by an overlapping term
        ("2", "C", "2024-02-01", None),
        ("orphan", "D", "2024-01-01", "2024-02-01"),
    ]
    b = build(spark, activity, categories=[("1", "a")])
    found = rows(lifecycle.renewal_rates(b.valid_activity, b.dim_customer, b.params))
    assert found == [("Unknown", 1, 1, 1, 0, 0, 1.0), ("a", 1, 1, 1, 0, 0, 1.0), ("a", 2, 1, 0, 1, 0, 0.0), ("a", 3, 1, 0, 0, 1, 0.0)]


def test_subscriptions_due_for_outreach(spark):
    start = lambda tenure: str(DEFAULT.as_of - dt.timedelta(days=tenure))
    tenures = [74, 75, 90, 91, 165, 270]
    activity = [("1", f"S{t}", start(t), None) for t in tenures] + [("1", "ended", start(80), start(1)), ("1", "today", start(80), start(0))]
    b = build(spark, activity)
    from retentia.operators.intervals import continuous_periods

    found = lifecycle.outreach_due(continuous_periods(b.valid_activity, b.params), b.dim_customer, b.params)
    due = [("S165", 180, 15), ("S270", 270, 0), ("S75", 90, 15), ("S90", 90, 0), ("today", 90, 10)]
    assert rows(found, "subscription_id", "milestone_day", "days_left") == due
    assert found.filter("milestone_date != date_add(start_date, milestone_day)").count() == 0


def test_only_gaps_to_all_earlier_periods_are_returns(spark):
    activity = [
        ("1", "A", "2024-01-01", "2024-01-10"),
        ("1", "A", "2024-03-01", "2024-03-10"),  # a return
        ("2", "B", "2024-01-01", "2024-06-30"),
        ("2", "B", "2024-02-01", "2024-02-05"),
        ("2", "B", "2024-04-01", "2024-04-05"),  # a period of its own, inside the first one: no return
        ("3", "C", "2024-02-01", None),
        ("3", "C", "2024-05-01", "2024-05-02"),  # after an open period: no return
    ]
    b = build(spark, activity)
    found = rows(lifecycle.reactivation_rates(b.subscription_periods, b.cohort_month))
    assert found == [(day("2024-01-01"), 2, 1, 0.5), (day("2024-02-01"), 1, 0, 0.0)]


def test_weekly_cohorts(spark):
    # 2024-01-03 is a Wednesday; the cohort's week starts on New Year's Day.
    activity = [("1", "A", "2024-01-03", "2024-01-08"), ("1", "A", "2024-01-23", "2024-01-23"), ("2", "B", "2024-01-07", "2024-01-07"), ("3", "C", "2025-02-04", None)]
    b = build(spark, activity)
    week = day("2024-01-01")
    assert rows(lifecycle.weekly_retention(b.customer_master, b.runs_attr)) == [(week, 0, 2, 2, 1.0), (week, 1, 2, 1, 0.5), (week, 3, 2, 1, 0.5)]


def test_country_history(spark):
    at = lambda d: dt.datetime(2024, 9, d)
    customers = table(spark, "customers", [("1", "brazil"), ("2", None), ("3", "Peru")])
    feed = table(spark, "customer_feed", [
        ("1", "BRAZIL ", at(1), 1),  # the same country: no new version
        (" 1", None, at(2), 2),
        ("1", "Chile", at(3), 3),
        ("1", "Bolivia", at(3), 3),  # delivered together: the smaller one counts
        ("2", " ", at(4), 4),  # still missing
        ("4", None, at(5), 5),
        ("4", "UK", at(6), 6),
    ])
    found = rows(deliveries.country_history(customers, feed))
    assert found == [
        ("1", 1, "Brazil", None, at(2), False),
        ("1", 2, None, at(2), at(3), False),
        ("1", 3, "Bolivia", at(3), None, True),
        ("2", 1, None, None, None, True),
        ("3", 1, "Peru", None, None, True),
        ("4", 1, None, at(5), at(6), False),
        ("4", 2, "UK", at(6), None, True),
    ]


def plain_restatements(activity, feed, extract, as_of):
    """Merges all earlier batches anew for each batch and compares first and last activity."""

    def bounds(delivered):
        newest = {}
        for r in delivered:
            order = (r[4], r[5], r[3] is None, r[3] or "")
            newest[r[:3]] = max(newest.get(r[:3], (order, r)), (order, r), key=lambda x: x[0])
        merged = [r for r in activity if r[:3] not in newest] + [r for _, r in newest.values()]
        found = defaultdict(list)
        for r in merged:
            if r[0].strip() and r[1] and r[2] and (r[3] is None or r[3] >= r[2]):
                found[r[0]].append((day(r[2]), day(r[3]) if r[3] else as_of))
        return {c: (min(a for a, _ in own), max(b for _, b in own)) for c, own in found.items()}

    for batch in sorted({r[5] for r in feed}):
        earlier, own = [r for r in feed if r[5] < batch], [r for r in feed if r[5] == batch]
        restated = [r for r in own if r[2] and day(r[2]) < extract]
        before, after = bounds(earlier), bounds(earlier + restated)
        moves = [[abs((after[c][i] - before[c][i]).days) for c in before.keys() & after.keys()] for i in (0, 1)]
        yield batch, len({r[:3] for r in own}), len({r[:3] for r in restated}), *(f for m in moves for f in (sum(x > 0 for x in m), sum(m)))


@pytest.mark.parametrize("seed", [1, 2])
def test_restatements_equal_merging_batch_by_batch(spark, seed):
    draw = random.Random(seed)
    extract, as_of = day("2024-03-01"), day("2024-04-30")
    date = lambda: f"2024-{draw.randint(1, 4):02d}-{draw.randint(1, 28):02d}"
    starts = [date() for _ in range(5)] + [None]
    term = lambda: (draw.choice(["1", "2", "3", ""]), draw.choice(["A", "B", None]), draw.choice(starts), draw.choice([None, date(), date()]))
    activity = [term() for _ in range(25)]
    batches = [draw.randint(20240801, 20240812) for _ in range(60)]
    feed = [(*term(), dt.datetime(2024, 8, 1) + dt.timedelta(days=b - 20240801, hours=draw.randint(0, 30)), b) for b in batches]
    found = deliveries.restatement_report(table(spark, "activity", activity), table(spark, "activity_feed", feed), extract, as_of)
    assert rows(found) == list(plain_restatements(activity, feed, extract, as_of))


def plain_days(activity, categories):
    """Per customer the category, the first day and whether each day up to the reference date is active."""
    found = {}
    for customer in {a[0] for a in activity}:
        own = [(day(s), day(e) if e else DEFAULT.as_of) for c, _, s, e in activity if c == customer]
        first = min(s for s, _ in own)
        days = [first + dt.timedelta(days=i) for i in range((DEFAULT.as_of - first).days + 1)]
        found[customer] = (categories.get(customer, "Unknown"), [any(s <= d <= e for s, e in own) for d in days])
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_curves_equal_a_count_of_every_day(spark, seed):
    draw = random.Random(seed)
    date = lambda: DEFAULT.as_of - dt.timedelta(days=draw.randint(-20, 500))
    terms = [(str(draw.randint(1, 12)), draw.choice("AB"), *sorted((date(), date()))) for _ in range(40)]
    activity = [(c, s, str(start), None if draw.random() < 0.1 else str(min(end, start + dt.timedelta(days=60)))) for c, s, start, end in terms]
    categories = {str(i): draw.choice("ab") for i in range(1, 11)}
    b = build(spark, [*activity, activity[0]], categories=list(categories.items()))
    value, waiting = defaultdict(lambda: [0, 0, 0, 0]), defaultdict(lambda: [0, 0])
    for category, active in plain_days(activity, categories).values():
        for n, now in enumerate(active[:365]):
            before = active[n - 1] if n else now
            for i, x in enumerate((True, now, before and not now, now and not before)):
                value[category, n][i] += x
        for last in (i for i in range(len(active) - 1) if active[i] and not active[i + 1]):
            for n in range(1, min(365, len(active) - 1 - last) + 1):
                waiting[category, n][0] += 1
                if active[last + n]:
                    waiting[category, n][1] += 1
                    break

    curve = lifecycle.value_curve(b.valid_activity, b.customer_master, b.params).collect()
    assert {(r[0], r[1]): list(r[2:6]) for r in curve} == value and len(curve) == len(value)
    returns = lifecycle.return_curve(b.valid_activity, b.customer_master, b.params).collect()
    assert {(r[0], r[1]): list(r[2:4]) for r in returns} == waiting and len(returns) == len(waiting)
    for category in {r.category for r in curve}:
        total = 0.0
        for r in sorted((r for r in curve if r.category == category), key=lambda r: r.day_offset):
            total += r.active_customers / r.observed_customers
            assert r.expected_active_days == pytest.approx(total)
        away = 1.0
        for r in sorted((r for r in returns if r.category == category), key=lambda r: r.dormant_day):
            away *= 1 - r.returned_lapses / r.waiting_lapses
            assert r.cumulative_return_rate == pytest.approx(1 - away)


@pytest.mark.parametrize("job", [jobs.customer_value_curve, jobs.win_back_window, jobs.customer_activity_runs, jobs.customer_movements_monthly, jobs.term_renewal_rates, jobs.renewal_outreach_due, jobs.reactivation_rate_by_cohort, jobs.cohort_retention_by_week])
def test_jobs_run_on_raw_tables(spark, sf0001, job):
    assert job(spark, sf0001).count() > 0
