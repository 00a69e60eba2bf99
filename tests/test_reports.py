"""Report figures on hand-built predictions (edge cases) and against SQL over the tables."""

import datetime as dt

import pytest

from aspectra.config import ASPECTS
from aspectra.operators import reports as R
from aspectra.operators.window import trailing_window

AS_OF = "2024-01-31 00:00:00"
SCHEMA = ("id long, review string, " + ", ".join(f"pred_{a} int" for a in ASPECTS)
          + ", processed_at timestamp_ntz, model_version string")


def row(i, ts, general, price=-1, quality=-1):
    codes = {a: -1 for a in ASPECTS}
    codes.update(general=general, price=price, quality=quality)
    return (i, f"r{i}", *[codes[a] for a in ASPECTS], ts, None)


@pytest.fixture(scope="module")
def preds(spark):
    # Stored predictions made up for the test, placed around the window edges.
    t = dt.datetime
    rows = [
        row(1, t(2024, 1, 30, 23, 0, 0), 1, price=2),          # exactly on the 1-hour cutoff: kept
        row(2, t(2024, 1, 30, 22, 59, 59, 999999), 0),         # one microsecond earlier: left out
        row(3, t(2024, 2, 1, 0, 0, 0), 2, price=3),            # after as_of: kept
        row(4, t(2024, 1, 30, 23, 30, 0), None, price=-1),     # NULL code; a minute of only -1 prices
        row(5, t(2024, 1, 30, 23, 30, 0), 3, price=-1),        # unknown code
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_window_bounds(preds):
    ids = sorted(r["id"] for r in trailing_window(preds, AS_OF, 1).collect())
    assert ids == [1, 3, 4, 5]


def test_overall_stats_and_empty_window(preds):
    r = R.overall_stats(trailing_window(preds, AS_OF, 1)).first()
    assert (r["total_reviews"], r["positive_reviews"], r["negative_reviews"], r["neutral_reviews"]) == (4, 1, 0, 1)
    empty = R.overall_stats(trailing_window(preds, "2030-01-01 00:00:00", 1)).collect()
    assert [tuple(e) for e in empty] == [(0, 0, 0, 0)]
    assert R.aspect_comparison(trailing_window(preds, "2030-01-01 00:00:00", 1)).count() == 0
    assert R.sentiment_shares(trailing_window(preds, "2030-01-01 00:00:00", 1)).count() == 0


def test_distribution_null_last_and_labels(preds):
    rows = R.sentiment_distribution(trailing_window(preds, AS_OF, 1), "general").collect()
    assert [r["sentiment"] for r in rows] == [1, 2, 3, None]
    assert [r["sentiment_label"] for r in rows] == ["Positive", "Neutral", None, None]


def test_comparison_zero_not_null(preds):
    rows = {r["aspect"]: r for r in R.aspect_comparison(trailing_window(preds, AS_OF, 1)).collect()}
    assert len(rows) == 8
    assert rows["general"]["positive"] == 1 and rows["general"]["negative"] == 0
    assert rows["shipping"]["positive"] == 0


def test_shares_sum_to_one(preds):
    rows = R.sentiment_shares(trailing_window(preds, AS_OF, 24)).collect()
    for a in ASPECTS:
        assert sum(r["share"] for r in rows if r["aspect"] == a) == pytest.approx(1.0)


def test_trend_minute_with_only_none(preds):
    rows = {r["time"]: r for r in R.sentiment_trend(trailing_window(preds, AS_OF, 24)).collect()}
    m = rows[dt.datetime(2024, 1, 30, 23, 30)]
    assert m["avg_price"] is None and m["review_count"] == 2 and m["avg_general"] == 3.0


def test_trend_with_a_score_map(spark):
    t = dt.datetime(2024, 1, 1, 0, 0)
    df = spark.createDataFrame([row(1, t, 1), row(2, t, 2), row(3, t, 0), row(4, t, -1), row(5, t, 3)], SCHEMA)
    raw = R.sentiment_trend(df).first()
    assert raw["avg_general"] == pytest.approx((1 + 2 + 0 + 3) / 4)
    mapped = R.sentiment_trend(df, scores={0: -1.0, 1: 1.0, 2: 0.0}).first()
    assert mapped["avg_general"] == pytest.approx(0.0) and mapped["avg_price"] is None
    assert mapped["review_count"] == 5


def test_recent_reviews_tie_break(spark):
    t = dt.datetime(2024, 1, 1, 0, 0)
    df = spark.createDataFrame([row(i, t, 1) for i in range(1, 6)], SCHEMA)
    assert [r["id"] for r in R.recent_reviews(df, 3).collect()] == [5, 4, 3]


def test_all_windows_monotone(preds):
    rows = R.overall_stats_all_windows(preds, AS_OF).orderBy("hours").collect()
    assert [r["hours"] for r in rows] == [1, 6, 12, 24, 168, 720]
    totals = [r["total_reviews"] for r in rows]
    assert totals == sorted(totals) and totals[0] == 4


def test_dashboard_figures_equal_their_queries(preds):
    window = trailing_window(preds, AS_OF, 24)
    figs = R.dashboard_refresh(window).collect()
    total = [f["value"] for f in figs if f["figure"] == "total"]
    assert total == [float(R.overall_stats(window).first()["total_reviews"])]
    counts = {(f["aspect"], f["sentiment"]): f["value"] for f in figs if f["figure"] == "count"}
    shares = {(r["aspect"], r["sentiment"]): float(r["count"]) for r in R.sentiment_shares(window).collect()}
    assert counts == shares


def test_window_prunes_date_partitions(spark, preds, tmp_path, capsys):
    from pyspark.sql import functions as F

    path = str(tmp_path / "by_day")
    preds.withColumn("day", F.to_date("processed_at")).write.partitionBy("day").parquet(path)
    table = spark.read.parquet(path)
    window = trailing_window(table, AS_OF, 1)
    window.explain()
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(day" in plan and "day#" in plan.split("PartitionFilters")[1]
    assert sorted(r["id"] for r in window.collect()) == [1, 3, 4, 5]


def test_drift_shows_codes_that_are_not_predicted(preds):
    labels = preds.sparkSession.createDataFrame([[1] * len(ASPECTS)], ", ".join(f"{a} int" for a in ASPECTS))
    rows = {(str(r["day"]), r["aspect"], r["sentiment"]): r for r in R.prediction_drift(preds, labels).collect()}
    assert len(rows) == 2 * 8 * 4
    missing = rows["2024-02-01", "general", 1]
    assert (missing["predictions"], missing["predicted_share"], missing["drift"]) == (0, 0.0, -1.0)
    assert rows["2024-02-01", "price", 1]["predicted_share"] is None  # its only code is unknown


def test_refresh_scans_once(preds, tmp_path, capsys):
    preds.write.parquet(str(tmp_path / "rows"))
    R.dashboard_refresh(preds.sparkSession.read.parquet(str(tmp_path / "rows"))).explain()
    assert capsys.readouterr().out.count("FileScan") == 1


@pytest.mark.parametrize("n", [1, 2, 4, 9])
def test_recent_reviews_read_the_newest_folders(spark, preds, tmp_path, n):
    from pyspark.sql import functions as F

    preds.withColumn("day", F.to_date("processed_at")).write.partitionBy("day").parquet(str(tmp_path / "days"))
    for old in (tmp_path / "days" / "day=2024-01-30").glob("*.parquet"):
        if n == 1:
            old.write_bytes(old.read_bytes()[:-8] + b"\0\0\0\0PAR1")  # damaged on purpose: reading it would fail
    table = spark.read.schema(preds.schema.add("day", "date")).parquet(str(tmp_path / "days"))
    assert [r["id"] for r in R.recent_reviews(table, n).collect()] == [3, 5, 4, 1, 2][:n]
