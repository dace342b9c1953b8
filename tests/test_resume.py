"""Feed merges, landing and streams go on where an earlier run ended, and apply no batch twice."""

import datetime as dt

import pytest

from retentia.plans import feeds
from retentia.sources import RAW_SCHEMAS

# Made-up rows for the test: padded ids, repeated rows, and later batches that restate earlier ones.
CUSTOMERS = [("1", "UK"), ("1", "UK"), (" 2", "Brazil"), ("3", None)]
ACTIVITY = [("1", "S1", "2024-01-01", None), ("1", "S1", "2024-01-01", None), ("2", "S2", "2024-02-01", "2024-03-01"), ("3", None, "x", None)]
CUSTOMER_FEED = [("2 ", "UK", 1), ("4", "Brazil", 1), ("1", None, 2), ("2", "Brazil", 3), ("4", "UK", 3)]
ACTIVITY_FEED = [("1 ", "S1", "2024-01-01", "2024-05-01", 1), ("5", "S5", "2024-06-01", None, 2), ("1", "S1", "2024-01-01", "2024-07-01", 3), ("3", None, "x", "y", 3)]
MERGED_CUSTOMERS = [("1", None), ("2", "Brazil"), ("3", None), ("4", "UK")]
MERGED_ACTIVITY = [("1", "S1", "2024-01-01", "2024-07-01"), ("2", "S2", "2024-02-01", "2024-03-01"), ("3", None, "x", "y"), ("5", "S5", "2024-06-01", None)]


@pytest.fixture(scope="module")
def delivered(spark, tmp_path_factory):
    """Table folders by the last batch delivered so far."""

    def tables(last: int) -> str:
        base = str(tmp_path_factory.mktemp(f"until-{last}"))
        feed = lambda rows: [(*r[:-1], dt.datetime(2025, 1, r[-1]), r[-1]) for r in rows if r[-1] <= last]
        frames = {"customers": CUSTOMERS, "activity": ACTIVITY, "customer_feed": feed(CUSTOMER_FEED), "activity_feed": feed(ACTIVITY_FEED)}
        for name, rows in frames.items():
            columns = [f.name for f in RAW_SCHEMAS[name]]
            assert columns[-2:] == ["received_at", "batch_id"] or "feed" not in name
            spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(f"{base}/{name}.parquet")
        return base

    return {last: tables(last) for last in (0, 2, 3)}


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize(
    ("job", "merged"),
    [
        (feeds.merge_activity_feed, MERGED_ACTIVITY),
        (feeds.upsert_customer_feed, MERGED_CUSTOMERS),
    ],
)
def test_batches_merge_once_over_several_runs(spark, delivered, tmp_path, job, merged):
    target = str(tmp_path / "table")
    assert len(rows(job(spark, delivered[0], target))) == 4
    for last in (2, 3, 3):
        found = rows(job(spark, delivered[last], target))
    assert found == rows(job(spark, delivered[3])) == sorted(merged, key=repr)


@pytest.mark.parametrize(("job", "merged"), [(feeds.merge_activity_feed, MERGED_ACTIVITY), (feeds.upsert_customer_feed, MERGED_CUSTOMERS)])
def test_a_merge_stopped_before_its_log_entry_is_redone(spark, delivered, tmp_path, monkeypatch, job, merged):
    target = str(tmp_path / "table")
    job(spark, delivered[2], target)
    with monkeypatch.context() as stopped:
        stopped.setattr(feeds, "_log", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            job(spark, delivered[3], target)
    assert rows(job(spark, delivered[3], target)) == sorted(merged, key=repr)


@pytest.mark.parametrize("job", [feeds.land_feed_batches])
def test_deliveries_count_once_over_several_runs(spark, delivered, tmp_path, job):
    target = str(tmp_path / "landing")
    assert rows(job(spark, delivered[0], target)) == []
    for last in (2, 3, 3):
        found = rows(job(spark, delivered[last], target))
    assert found and found == rows(job(spark, delivered[3]))


def test_a_batch_lands_as_one_file_however_many_tasks_read_the_feed(spark, tmp_path):
    rows = [(str(i), "UK", dt.datetime(2025, 1, 1 + i % 3), i % 3) for i in range(60)]
    feed = spark.createDataFrame(rows, RAW_SCHEMAS["customer_feed"]).repartition(6)
    assert feeds.land_batches(spark, feed, str(tmp_path)) == [0, 1, 2]
    assert {b: len(list((tmp_path / "rows" / f"batch_id={b}").glob("*.parquet"))) for b in range(3)} == {0: 1, 1: 1, 2: 1}
    assert spark.read.parquet(str(tmp_path / "rows")).count() == 60
