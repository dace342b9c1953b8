"""Trends end at the day with the largest total over all segments."""

from retentia.operators.trends import cut_at_peak


def test_segments_are_cut_at_the_earliest_peak_without_one_task_for_all(spark, capsys):
    rows = [("2024-01-01", "a", 5), ("2024-01-02", "a", 4), ("2024-01-02", "b", 4), ("2024-01-03", "b", 8), ("2024-01-04", "a", 7)]
    df = spark.createDataFrame(rows, "day string, segment string, active long").selectExpr("date(day) AS date_day", "segment", "active")
    cut = cut_at_peak(df, "active")
    assert sorted((str(r.date_day), r.segment, r.active) for r in cut.collect()) == rows[:3]
    assert cut_at_peak(df.limit(0), "active").count() == 0
    cut.explain()
    assert "Window" not in capsys.readouterr().out
