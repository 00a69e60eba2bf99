"""Report jobs over the stored predictions table ``sentiment_analysis``.

Each job accepts ``as_of`` (a timestamp, None for now, or ``"latest"`` for
the newest processing time in the table) and the window length in hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aspectra.config import ASPECTS, normalize_window
from aspectra.operators import reports
from aspectra.operators.window import minute_of, trailing_window as _window, window_start
from aspectra.plans.common import (LABEL_CASE_SQL, LATEST, PRED_LIST_SQL, long_sql,
                                   resolve_as_of, window_sql)
from aspectra.plans.streaming import live_sentiment_rollup
from aspectra.plans.text import clean_tokens_sql
from aspectra.session import new_work_dir
from aspectra.sources.tables import read_table
from aspectra.streaming import rollup


def _predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sentiment_analysis")


def _window_of(spark, tables_dir, as_of, hours) -> DataFrame:
    preds = _predictions(spark, tables_dir)
    return _window(preds, resolve_as_of(preds, as_of), normalize_window(hours))


def trailing_window(spark: SparkSession, tables_dir: str, as_of=LATEST, hours: int = 24) -> DataFrame:
    """Stored predictions processed in the last ``hours`` before ``as_of`` (no upper bound)."""
    return _window_of(spark, tables_dir, as_of, hours)


TRAILING_WINDOW_SQL = window_sql(24)


def label_sentiments(spark: SparkSession, tables_dir: str, as_of=LATEST, hours: int = 24) -> DataFrame:
    """Window rows in display form (code names, report column names)."""
    return reports.label_sentiments(_window_of(spark, tables_dir, as_of, hours))


LABEL_SENTIMENTS_SQL = (
    "SELECT id, processed_at AS \"Time\", review AS \"Review\", "
    + ", ".join(LABEL_CASE_SQL.format(c=f"pred_{a}") + f" AS \"{n}\""
                for a, n in zip(ASPECTS, ["Price", "Shipping", "Outlook", "Quality", "Size",
                                          "Service", "General", "Others"]))
    + f" FROM ({window_sql(24)}) w")


def overall_stats(spark: SparkSession, tables_dir: str, as_of=LATEST, hours: int = 1) -> DataFrame:
    """Headline counts of a window: all rows; positive, negative, neutral by the general aspect."""
    return reports.overall_stats(_window_of(spark, tables_dir, as_of, hours))


def _overall_sql(source: str) -> str:
    return ("SELECT count(*) AS total_reviews, "
            "count(CASE WHEN pred_general = 1 THEN 1 END) AS positive_reviews, "
            "count(CASE WHEN pred_general = 0 THEN 1 END) AS negative_reviews, "
            f"count(CASE WHEN pred_general = 2 THEN 1 END) AS neutral_reviews FROM {source}")


OVERALL_STATS_SQL = _overall_sql(f"({window_sql(1)}) w")


def sentiment_distribution(spark: SparkSession, tables_dir: str, as_of=LATEST, hours: int = 1,
                           aspect: str = "price") -> DataFrame:
    """Rows per stored code of one aspect in a window, with code names."""
    return reports.sentiment_distribution(_window_of(spark, tables_dir, as_of, hours), aspect)


SENTIMENT_DISTRIBUTION_SQL = (
    "SELECT pred_price AS sentiment, count(*) AS count, "
    + LABEL_CASE_SQL.format(c="pred_price")
    + f" AS sentiment_label FROM ({window_sql(1)}) w GROUP BY pred_price ORDER BY sentiment NULLS LAST")


def aspect_comparison(spark: SparkSession, tables_dir: str, as_of=LATEST, hours: int = 24) -> DataFrame:
    """Positive, negative and neutral counts for all aspects in a window."""
    return reports.aspect_comparison(_window_of(spark, tables_dir, as_of, hours))


ASPECT_COMPARISON_SQL = f"WITH w AS ({window_sql(24)}) " + " UNION ALL ".join(
    f"SELECT '{a}' AS aspect, count(CASE WHEN pred_{a} = 1 THEN 1 END) AS positive, "
    f"count(CASE WHEN pred_{a} = 0 THEN 1 END) AS negative, "
    f"count(CASE WHEN pred_{a} = 2 THEN 1 END) AS neutral FROM w HAVING count(*) > 0"
    for a in ASPECTS)


def sentiment_shares(spark: SparkSession, tables_dir: str, as_of=LATEST, hours: int = 24) -> DataFrame:
    """Each code's share of the window within each aspect."""
    return reports.sentiment_shares(_window_of(spark, tables_dir, as_of, hours))


SENTIMENT_SHARES_SQL = (
    f"WITH w AS ({window_sql(24)}), l AS ({long_sql('w')}) "
    "SELECT aspect, sentiment, " + LABEL_CASE_SQL.format(c="sentiment") + " AS sentiment_label, "
    "count(*) AS count, count(*) / sum(count(*)) OVER (PARTITION BY aspect) AS share "
    "FROM l GROUP BY aspect, sentiment")


def sentiment_trend(spark: SparkSession, tables_dir: str, as_of=LATEST, hours: int = 24,
                    scores: dict[int, float] | None = None) -> DataFrame:
    """Per-minute average codes of price, quality and general, with the minute's row count
    (``scores`` optionally maps codes to the values averaged)."""
    return reports.sentiment_trend(_window_of(spark, tables_dir, as_of, hours), scores=scores)


def _avg_known_sql(c: str) -> str:
    return f"avg(CASE WHEN {c} >= 0 THEN {c} END)"


SENTIMENT_TREND_SQL = (
    "SELECT date_trunc('minute', processed_at) AS time, "
    f"{_avg_known_sql('pred_price')} AS avg_price, {_avg_known_sql('pred_quality')} AS avg_quality, "
    f"{_avg_known_sql('pred_general')} AS avg_general, count(*) AS review_count "
    f"FROM ({window_sql(24)}) w GROUP BY 1 ORDER BY 1")


def recent_reviews(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n newest stored predictions, regardless of any window."""
    return reports.recent_reviews(_predictions(spark, tables_dir), n)


RECENT_REVIEWS_SQL = (f"SELECT id, review, {PRED_LIST_SQL}, processed_at FROM sentiment_analysis "
                      "ORDER BY processed_at DESC, id DESC LIMIT 10")


def overall_stats_all_windows(spark: SparkSession, tables_dir: str, as_of=LATEST) -> DataFrame:
    """Headline counts for the six report windows from one scan."""
    preds = _predictions(spark, tables_dir)
    return reports.overall_stats_all_windows(preds, resolve_as_of(preds, as_of))


OVERALL_STATS_ALL_WINDOWS_SQL = " UNION ALL ".join(
    f"SELECT CAST({h} AS INTEGER) AS hours, * FROM ({_overall_sql(f'({window_sql(h)}) w{h}')})"
    for h in (1, 6, 12, 24, 168, 720))


def hourly_aspect_trend(spark: SparkSession, tables_dir: str, as_of=LATEST, hours: int = 720) -> DataFrame:
    """Hour-by-hour counts and mean code of every aspect over a long window."""
    preds = _predictions(spark, tables_dir)
    return reports.hourly_aspect_trend(_window(preds, resolve_as_of(preds, as_of), hours))


HOURLY_ASPECT_TREND_SQL = (
    f"WITH w AS ({window_sql(720)}), "
    "l AS (" + long_sql("w", keys="date_trunc('hour', processed_at) AS hour") + ") "
    "SELECT hour, aspect, count(*) AS rows, count(CASE WHEN sentiment = 1 THEN 1 END) AS positive, "
    "count(CASE WHEN sentiment = 0 THEN 1 END) AS negative, "
    "count(CASE WHEN sentiment = 2 THEN 1 END) AS neutral, "
    f"{_avg_known_sql('sentiment')} AS avg_code FROM l GROUP BY hour, aspect")


def model_version_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily code counts and shares per aspect and scoring model version."""
    return reports.model_version_report(_predictions(spark, tables_dir))


MODEL_VERSION_REPORT_SQL = (
    "WITH l AS (" + long_sql("sentiment_analysis",
                             keys="CAST(processed_at AS DATE) AS day, model_version") + ") "
    "SELECT day, model_version, aspect, sentiment, count(*) AS count, "
    "count(*) / sum(count(*)) OVER (PARTITION BY day, model_version, aspect) AS share "
    "FROM l GROUP BY day, model_version, aspect, sentiment")


def dashboard_refresh(spark: SparkSession, tables_dir: str, as_of=LATEST, hours: int = 24) -> DataFrame:
    """Every figure of one report refresh, in long form, from one pass over the window."""
    return reports.dashboard_refresh(_window_of(spark, tables_dir, as_of, hours))


def refresh_from_rollup(spark: SparkSession, tables_dir: str, as_of=LATEST, hours: int = 24,
                        rollup_dir: str | None = None) -> DataFrame:
    """The figures of ``dashboard_refresh`` from the live rollup's counts: of the predictions themselves, only the rows
    of the minute that the window cuts are read.

    ``rollup_dir`` is the folder of a rollup that has read all predictions; without one, it runs first."""
    if rollup_dir is None:
        rollup_dir = new_work_dir(spark, "rollup")
        live_sentiment_rollup(spark, tables_dir, rollup_dir)
    preds = _predictions(spark, tables_dir)
    start = window_start(resolve_as_of(preds, as_of), normalize_window(hours))
    stored = rollup.current_counts(spark, rollup_dir, minute_of(start))
    return reports.refresh_figures(reports.counts_in_window(stored, preds, start))


DASHBOARD_REFRESH_SQL = (
    f"WITH w AS ({window_sql(24)}), "
    "l AS (" + long_sql("w", keys="date_trunc('minute', processed_at) AS minute") + "), "
    "t AS (" + _overall_sql("w") + ") "
    "SELECT 'total' AS figure, 'general' AS aspect, CAST(NULL AS INTEGER) AS sentiment, "
    "CAST(NULL AS TIMESTAMP) AS minute, CAST(total_reviews AS DOUBLE) AS value FROM t "
    "UNION ALL SELECT 'positive', 'general', NULL, NULL, CAST(positive_reviews AS DOUBLE) FROM t "
    "UNION ALL SELECT 'negative', 'general', NULL, NULL, CAST(negative_reviews AS DOUBLE) FROM t "
    "UNION ALL SELECT 'neutral', 'general', NULL, NULL, CAST(neutral_reviews AS DOUBLE) FROM t "
    "UNION ALL SELECT 'count', aspect, sentiment, NULL, CAST(count(*) AS DOUBLE) FROM l "
    "GROUP BY aspect, sentiment "
    "UNION ALL SELECT 'share', aspect, sentiment, NULL, count(*) / sum(count(*)) OVER (PARTITION BY aspect) "
    "FROM l GROUP BY aspect, sentiment "
    "UNION ALL SELECT 'trend', aspect, NULL, minute, avg(CASE WHEN sentiment >= 0 THEN sentiment END) "
    "FROM l WHERE aspect IN ('price', 'quality', 'general') GROUP BY minute, aspect "
    "UNION ALL SELECT 'trend_count', NULL, NULL, date_trunc('minute', processed_at), "
    "CAST(count(*) AS DOUBLE) FROM w GROUP BY 4")


def prediction_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of each predicted code per aspect against its share among test labels."""
    from aspectra.operators.evaluation import test_labels

    labels = test_labels(read_table(spark, tables_dir, "labelled_reviews"))
    return reports.prediction_drift(_predictions(spark, tables_dir), labels)


_DAILY = ("WITH l AS (" + long_sql("sentiment_analysis", keys="CAST(processed_at AS DATE) AS day") + "), "
          "c AS (SELECT day, aspect, sentiment, count(*) AS n FROM l WHERE sentiment BETWEEN -1 AND 2 "
          "GROUP BY ALL), "
          "d AS (SELECT g.day, a.aspect, s.sentiment, coalesce(c.n, 0) AS n FROM (SELECT DISTINCT day FROM l) g "
          "CROSS JOIN (SELECT DISTINCT aspect FROM l) a CROSS JOIN (SELECT unnest([-1, 0, 1, 2]) AS sentiment) s "
          "LEFT JOIN c ON c.day IS NOT DISTINCT FROM g.day AND c.aspect = a.aspect AND c.sentiment = s.sentiment), "
          "t AS (SELECT DISTINCT review_id, " + ", ".join(ASPECTS) + " FROM labelled_reviews "
          "WHERE dataset = 'test'), "
          "tl AS (" + " UNION ALL ".join(f"SELECT '{a}' AS aspect, {a} AS sentiment FROM t" for a in ASPECTS)
          + "), m AS (SELECT aspect, sentiment, count(*) AS m FROM tl WHERE sentiment BETWEEN -1 AND 2 "
          "GROUP BY ALL), ms AS (SELECT aspect, sentiment, m / sum(m) OVER (PARTITION BY aspect) AS label_share "
          "FROM m) ")
PREDICTION_DRIFT_SQL = (
    _DAILY + "SELECT d.day, d.aspect, CAST(d.sentiment AS INTEGER) AS sentiment, d.n AS predictions, "
    "d.n / nullif(sum(d.n) OVER (PARTITION BY d.day, d.aspect), 0) AS predicted_share, "
    "coalesce(ms.label_share, 0.0) AS label_share, "
    "d.n / nullif(sum(d.n) OVER (PARTITION BY d.day, d.aspect), 0) - coalesce(ms.label_share, 0.0) AS drift "
    "FROM d LEFT JOIN ms USING (aspect, sentiment)")


def aspect_word_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which words go with negative, positive and neutral reviews of each aspect."""
    return reports.aspect_word_sentiment(_predictions(spark, tables_dir))


ASPECT_WORD_SENTIMENT_SQL = (
    f"WITH w AS (SELECT unnest(list_distinct({clean_tokens_sql('review')})) AS word, {PRED_LIST_SQL} "
    "FROM sentiment_analysis), l AS (" + long_sql("w", keys="word") + "), "
    "g AS (SELECT aspect, word, count(CASE WHEN sentiment = 0 THEN 1 END) AS negative, "
    "count(CASE WHEN sentiment = 1 THEN 1 END) AS positive, count(CASE WHEN sentiment = 2 THEN 1 END) AS neutral "
    "FROM l WHERE sentiment BETWEEN 0 AND 2 GROUP BY aspect, word) "
    "SELECT *, negative / (negative + positive + neutral) AS negative_share FROM g")
