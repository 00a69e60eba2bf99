"""Report figures over stored predictions.

All figures are plain aggregations.  Where a figure needs every aspect, the
8 prediction columns are aggregated side by side in one pass and only the
small aggregated result is reshaped, so the scan never multiplies the rows
before the shuffle.  Where groups are open-ended (unknown codes, NULL), the
rows are unpivoted and grouped; map-side partial aggregation then shrinks
them to a few rows per task before anything is exchanged.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, functions as F

from aspectra.config import ASPECTS, DISPLAY_NAMES, REPORT_WINDOWS, pred_col
from aspectra.functions.codes import code_label
from aspectra.functions.text import clean_tokens
from aspectra.operators.window import (day_of, hour_of, minute_of, window_start)


def _count_where(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def long_codes(predictions: DataFrame, keys: list[str] = ()) -> DataFrame:
    """One row per (input row, aspect): ``keys``, aspect, sentiment (the stored code)."""
    wide = predictions.select(*keys, *[F.col(pred_col(a)).alias(a) for a in ASPECTS])
    return wide.unpivot(list(keys), list(ASPECTS), "aspect", "sentiment")


def overall_stats(window: DataFrame) -> DataFrame:
    """One row: all window rows, then rows whose general code is 1, 0, 2."""
    g = F.col(pred_col("general"))
    return window.agg(
        F.count(F.lit(1)).alias("total_reviews"),
        _count_where(g == 1).alias("positive_reviews"),
        _count_where(g == 0).alias("negative_reviews"),
        _count_where(g == 2).alias("neutral_reviews"),
    )


def sentiment_distribution(window: DataFrame, aspect: str) -> DataFrame:
    """Rows per stored code of one aspect, with code names; NULL code sorts last."""
    if aspect not in ASPECTS:
        raise ValueError(f"unknown aspect {aspect!r}")
    return (window.groupBy(F.col(pred_col(aspect)).alias("sentiment"))
            .agg(F.count(F.lit(1)).alias("count"))
            .select("sentiment", "count", code_label(F.col("sentiment")).alias("sentiment_label"))
            .orderBy(F.asc_nulls_last("sentiment")))


def aspect_comparison(window: DataFrame) -> DataFrame:
    """Positive, negative and neutral counts of all aspects from one aggregation.

    Eight rows when the window has rows, none when it is empty.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for a in ASPECTS:
        c = F.col(pred_col(a))
        aggs += [_count_where(c == 1).alias(f"{a}__p"), _count_where(c == 0).alias(f"{a}__n"),
                 _count_where(c == 2).alias(f"{a}__u")]
    wide = window.agg(*aggs).where(F.col("_rows") > 0)
    rows = F.inline(F.array(*[
        F.struct(F.lit(a).alias("aspect"), F.col(f"{a}__p").alias("positive"),
                 F.col(f"{a}__n").alias("negative"), F.col(f"{a}__u").alias("neutral"))
        for a in ASPECTS]))
    return wide.select(rows)


def sentiment_shares(window: DataFrame) -> DataFrame:
    """Each stored code's count and share of the window rows, per aspect."""
    counts = (long_codes(window).groupBy("aspect", "sentiment")
              .agg(F.count(F.lit(1)).alias("count")))
    total = F.sum("count").over(Window.partitionBy("aspect"))
    return counts.select("aspect", "sentiment", code_label(F.col("sentiment")).alias("sentiment_label"),
                         "count", (F.col("count") / total).alias("share"))


def _avg_known(code: Column, scores: Mapping[int, float] | None = None) -> Column:
    if scores is None:
        return F.avg(F.when(code >= 0, code).cast("double"))
    items = [x for c, v in scores.items() for x in (F.lit(int(c)), F.lit(float(v)))]
    return F.avg(F.try_element_at(F.create_map(*items), code)) if items else F.avg(F.lit(None).cast("double"))


def sentiment_trend(window: DataFrame, time_col: str = "processed_at",
                    scores: Mapping[int, float] | None = None) -> DataFrame:
    """Per minute: average code for price, quality, general, and rows.

    By default the raw codes >= 0 are averaged, so neutral (2) counts above
    positive (1).  ``scores`` maps codes to the values to average instead
    (for example {0: -1.0, 1: 1.0, 2: 0.0}); codes it does not name are left out."""
    return (window.groupBy(minute_of(F.col(time_col)).alias("time"))
            .agg(_avg_known(F.col(pred_col("price")), scores).alias("avg_price"),
                 _avg_known(F.col(pred_col("quality")), scores).alias("avg_quality"),
                 _avg_known(F.col(pred_col("general")), scores).alias("avg_general"),
                 F.count(F.lit(1)).alias("review_count"))
            .orderBy("time"))


def _newest_days(rows: DataFrame, n: int, day_col: str) -> DataFrame:
    """The newest date folders that hold ``n`` rows.  The folders' names are known without reading any file."""
    found, days = 0, {m[1] for path in rows.inputFiles() if (m := re.search(f"/{day_col}=([0-9-]+)/", path))}
    for day in sorted(days, reverse=True):
        found += rows.where(F.col(day_col) == F.lit(day).cast("date")).count()
        if found >= n:
            return rows.where(F.col(day_col) >= F.lit(day).cast("date"))
    return rows


def recent_reviews(predictions: DataFrame, n: int = 10, day_col: str = "day") -> DataFrame:
    """The n newest rows by processing time, ties broken by greater id.

    The texts are read for the newest rows only.  In a table with a folder for each date (a ``day`` column),
    the newest folders that hold n rows are enough.  There, the n-th newest time is found from the times alone,
    and the filter on it skips all row groups with older rows."""
    rows = predictions
    if day_col in rows.columns:
        rows = _newest_days(rows, int(n), day_col)
    oldest = rows.select("processed_at").orderBy(F.desc("processed_at")).limit(int(n)).agg(F.min("processed_at")).first()[0]
    if oldest is not None:
        rows = rows.where(F.col("processed_at") >= F.lit(oldest).cast("timestamp_ntz"))
    cols = ["id", "review", *[pred_col(a) for a in ASPECTS], "processed_at"]
    return rows.select(*cols).orderBy(F.desc("processed_at"), F.desc("id")).limit(int(n))


def label_sentiments(window: DataFrame) -> DataFrame:
    """Window rows in display form: code names and the report's column names."""
    return window.select(
        "id", F.col("processed_at").alias("Time"), F.col("review").alias("Review"),
        *[code_label(F.col(pred_col(a))).alias(DISPLAY_NAMES[a]) for a in ASPECTS])


def overall_stats_all_windows(predictions: DataFrame, as_of=None,
                              windows: tuple[int, ...] = REPORT_WINDOWS) -> DataFrame:
    """Headline counts for every report window from one scan.

    The scan is limited to the widest window; each narrower window is a
    conditional count inside the same aggregation.
    """
    widest = predictions.where(F.col("processed_at") >= window_start(as_of, max(windows)))
    g = F.col(pred_col("general"))
    aggs = []
    for h in windows:
        inside = F.col("processed_at") >= window_start(as_of, h)
        aggs += [_count_where(inside).alias(f"t{h}"), _count_where(inside & (g == 1)).alias(f"p{h}"),
                 _count_where(inside & (g == 0)).alias(f"n{h}"),
                 _count_where(inside & (g == 2)).alias(f"u{h}")]
    rows = F.inline(F.array(*[
        F.struct(F.lit(h).cast("int").alias("hours"), F.col(f"t{h}").alias("total_reviews"),
                 F.col(f"p{h}").alias("positive_reviews"), F.col(f"n{h}").alias("negative_reviews"),
                 F.col(f"u{h}").alias("neutral_reviews"))
        for h in windows]))
    return widest.agg(*aggs).select(rows)


def hourly_aspect_trend(window: DataFrame, time_col: str = "processed_at") -> DataFrame:
    """Per UTC hour and aspect: rows, positive/negative/neutral counts, mean known code.

    All 8 aspects are aggregated side by side per hour, then reshaped.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for a in ASPECTS:
        c = F.col(pred_col(a))
        aggs += [_count_where(c == 1).alias(f"{a}__p"), _count_where(c == 0).alias(f"{a}__n"),
                 _count_where(c == 2).alias(f"{a}__u"), _avg_known(c).alias(f"{a}__avg")]
    per_hour = window.groupBy(hour_of(F.col(time_col)).alias("hour")).agg(*aggs)
    rows = F.inline(F.array(*[
        F.struct(F.lit(a).alias("aspect"), F.col("_rows").alias("rows"),
                 F.col(f"{a}__p").alias("positive"), F.col(f"{a}__n").alias("negative"),
                 F.col(f"{a}__u").alias("neutral"), F.col(f"{a}__avg").alias("avg_code"))
        for a in ASPECTS]))
    return per_hour.select("hour", rows)


def model_version_report(predictions: DataFrame) -> DataFrame:
    """Daily counts and shares of each aspect's stored codes per scoring model version."""
    longs = long_codes(predictions.select(day_of(F.col("processed_at")).alias("day"),
                                          "model_version", *[pred_col(a) for a in ASPECTS]),
                       ["day", "model_version"])
    counts = (longs.groupBy("day", "model_version", "aspect", "sentiment")
              .agg(F.count(F.lit(1)).alias("count")))
    total = F.sum("count").over(Window.partitionBy("day", "model_version", "aspect"))
    return counts.select("day", "model_version", "aspect", "sentiment", "count",
                         (F.col("count") / total).alias("share"))


def minute_counts(predictions: DataFrame) -> DataFrame:
    """Rows per minute, aspect and stored code: the counts from which every report figure follows."""
    longs = long_codes(predictions.select(minute_of(F.col("processed_at")).alias("minute"), *[pred_col(a) for a in ASPECTS]), ["minute"])
    return longs.groupBy("minute", "aspect", "sentiment").agg(F.count(F.lit(1)).alias("count"))


def counts_in_window(stored: DataFrame, predictions: DataFrame, start: Column) -> DataFrame:
    """Minute counts of the rows since ``start``: stored ones, and for the minute that ``start`` cuts those of its rows.

    ``stored`` has the counts of all ``predictions``."""
    minute = minute_of(start)
    first_whole = F.when(minute < start, minute + F.make_dt_interval(mins=F.lit(1))).otherwise(start)
    cut = predictions.where((F.col("processed_at") >= start) & (F.col("processed_at") < first_whole))
    return stored.where(F.col("minute") >= first_whole).select("minute", "aspect", "sentiment", "count").unionByName(minute_counts(cut))


def refresh_figures(counts: DataFrame, trend_aspects: tuple[str, ...] = ("price", "quality", "general")) -> DataFrame:
    """Every figure of one report refresh, in long form, from minute counts.

    Each count is turned into its part of every figure, so that one aggregation gives all of them."""
    n, code, aspect = F.col("count"), F.col("sentiment"), F.col("aspect")
    none, no_code, no_minute = F.lit(None).cast("string"), F.lit(None).cast("int"), F.lit(None).cast("timestamp_ntz")

    def part(figure: str, where: Column, value: Column, weight: Column = F.lit(1), aspect: Column = aspect, code: Column = no_code,
             minute: Column = no_minute) -> Column:
        return F.when(where, F.struct(F.lit(figure).alias("figure"), aspect.alias("aspect"), code.alias("sentiment"), minute.alias("minute"),
                                      value.cast("long").alias("value"), weight.cast("long").alias("weight")))

    general, known = aspect == "general", F.coalesce(code >= 0, F.lit(False))
    headline = {"total": F.lit(True), "positive": code == 1, "negative": code == 0, "neutral": code == 2}
    parts = F.array(
        *[part(name, general, F.when(which, n).otherwise(0)) for name, which in headline.items()],
        part("count", F.lit(True), n, code=code),
        part("trend", aspect.isin(*trend_aspects), F.when(known, code * n), F.when(known, n).otherwise(0), minute=F.col("minute")),
        part("trend_count", general, n, aspect=none, minute=F.col("minute")))
    zeros = counts.sparkSession.range(1).select(F.inline(F.array(*[
        part(name, F.lit(True), F.lit(0), aspect=F.lit("general")) for name in headline])))
    figures = counts.select(F.explode(parts).alias("p")).where("p IS NOT NULL").select("p.*").unionByName(zeros).groupBy(
        "figure", "aspect", "sentiment", "minute").agg(F.sum("value").alias("value"), F.sum("weight").alias("weight"))
    figure, value = F.col("figure"), F.col("value").cast("double")
    figures = figures.withColumn("total", F.sum("value").over(Window.partitionBy("figure", "aspect")))
    rows = F.array(F.struct(figure.alias("figure"), F.when(figure == "trend", F.try_divide(value, "weight")).otherwise(value).alias("value")),
                   F.when(figure == "count", F.struct(F.lit("share").alias("figure"), (value / F.col("total")).alias("value"))))
    return figures.select("aspect", "sentiment", "minute", F.explode(rows).alias("r")).where("r IS NOT NULL").select(
        "r.figure", "aspect", "sentiment", "minute", "r.value")


def dashboard_refresh(window: DataFrame) -> DataFrame:
    """Every figure of one report refresh, in long form, from one scan of the window's rows."""
    return refresh_figures(minute_counts(window))


def prediction_drift(predictions: DataFrame, test_labels: DataFrame) -> DataFrame:
    """Per UTC day, aspect and code: the share of predictions with that code against the
    share of test labels with it; only the four valid codes count on either side.

    Each day with predictions has a row for all 8 x 4 pairs, so a code that is no longer
    predicted shows with 0.  The shares of an aspect without any valid code on a day are
    null.  The label side holds at most 8 x 4 rows and joins without a shuffle."""
    per_day = predictions.groupBy(day_of(F.col("processed_at")).alias("day")).agg(*[
        F.array(*[_count_where(F.col(pred_col(a)) == code) for code in range(-1, 3)]).alias(a) for a in ASPECTS])
    daily = per_day.select("day", F.inline(F.array(*[
        F.struct(F.lit(a).alias("aspect"), F.lit(code).alias("sentiment"), F.col(a)[code + 1].alias("n"),
                 F.aggregate(a, F.lit(0).cast("long"), lambda total, n: total + n).alias("total"))
        for a in ASPECTS for code in range(-1, 3)])))
    daily = daily.withColumn("predicted_share", F.try_divide("n", "total"))
    labels = (test_labels.select(*ASPECTS).unpivot([], list(ASPECTS), "aspect", "sentiment")
              .where(F.col("sentiment").between(-1, 2))
              .groupBy("aspect", "sentiment").agg(F.count(F.lit(1)).alias("m")))
    labels = labels.withColumn("label_share", F.col("m") / F.sum("m").over(Window.partitionBy("aspect")))
    out = daily.join(F.broadcast(labels.select("aspect", "sentiment", "label_share")),
                     ["aspect", "sentiment"], "left")
    return out.select("day", "aspect", F.col("sentiment").cast("int").alias("sentiment"),
                      F.col("n").alias("predictions"), "predicted_share",
                      F.coalesce("label_share", F.lit(0.0)).alias("label_share"),
                      (F.col("predicted_share") - F.coalesce("label_share", F.lit(0.0))).alias("drift"))


def _opinions(keys: list[str], rows: DataFrame) -> DataFrame:
    """Per ``keys`` and aspect: reviews, and those with the codes positive, negative and neutral."""
    per = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("reviews"), *[
        F.struct(*[_count_where(F.col(pred_col(a)) == code).alias(name)
                   for name, code in (("positive", 1), ("negative", 0), ("neutral", 2))]).alias(a) for a in ASPECTS])
    return per.select(*keys, "reviews", F.inline(F.array(*[
        F.struct(F.lit(a).alias("aspect"), *[F.col(f"{a}.{n}").alias(n) for n in ("positive", "negative", "neutral")])
        for a in ASPECTS])))


def aspect_word_sentiment(predictions: DataFrame) -> DataFrame:
    """Per aspect and cleaned word: rows holding the word that are negative, positive and neutral on the aspect."""
    words = predictions.select(F.explode(F.array_distinct(clean_tokens(F.col("review")))).alias("word"),
                               *[pred_col(a) for a in ASPECTS])
    total = F.col("negative") + F.col("positive") + F.col("neutral")
    return _opinions(["word"], words).where(total > 0).select(
        "aspect", "word", "negative", "positive", "neutral", (F.col("negative") / total).alias("negative_share"))


def minute_opinions(predictions: DataFrame, time_col: str) -> DataFrame:
    """Per minute and aspect: reviews, and how many are positive, negative and neutral."""
    return _opinions(["minute"], predictions.withColumn("minute", minute_of(F.col(time_col))))
