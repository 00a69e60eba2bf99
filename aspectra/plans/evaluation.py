"""Evaluation jobs over labelled test reviews and stored model outputs (head_scores)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from aspectra.config import ASPECTS
from aspectra.operators import evaluation as ev
from aspectra.operators import registry as reg
from aspectra.operators.cleaning import distinct_reviews
from aspectra.operators.dataset import split_dataset as _split
from aspectra.sources.tables import read_table


def _tables(spark, tables_dir):
    return (read_table(spark, tables_dir, "labelled_reviews"), read_table(spark, tables_dir, "head_scores"))


def default_version(spark: SparkSession, tables_dir: str, version: str | None) -> str | None:
    """The given version, else the registry's production model."""
    if version is not None:
        return version
    return reg.production_version(read_table(spark, tables_dir, "model_versions"))


def two_newest_scored(spark: SparkSession, tables_dir: str) -> list[str]:
    """The two newest versions (by name, which encodes training time) with stored outputs."""
    hs = read_table(spark, tables_dir, "head_scores")
    rows = hs.select("version").distinct().orderBy(F.desc("version")).limit(2).collect()
    return [r["version"] for r in rows]


def decode_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """8 sentiment codes per stored (review, version) output; first maximum wins."""
    return ev.decode_scores(read_table(spark, tables_dir, "head_scores"))


def expand_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded codes spread into one pred_<aspect> column each."""
    return ev.expand_predictions(ev.decode_scores(read_table(spark, tables_dir, "head_scores")))


def _confusion(spark, tables_dir, version=None) -> DataFrame:
    labelled, hs = _tables(spark, tables_dir)
    return ev.confusion_counts(ev.evaluation_rows(ev.test_labels(labelled), ev.scored_codes(hs, version)))


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows per version, aspect, true code and predicted code."""
    return _confusion(spark, tables_dir)


def aspect_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per version and aspect: evaluated rows and accuracy."""
    return ev.aspect_metrics(_confusion(spark, tables_dir)).select("version", "aspect", "rows", "accuracy")


def aspect_weighted_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per version and aspect: support-weighted F1."""
    return ev.aspect_metrics(_confusion(spark, tables_dir)).select("version", "aspect", "weighted_f1")


def per_class_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall, F1 and support of each code, per version and aspect."""
    return ev.per_class_report(_confusion(spark, tables_dir))


def evaluate_model(spark: SparkSession, tables_dir: str, version: str | None = None) -> DataFrame:
    """Registry-layout test metrics of one version (default: the production model; no row if there is none)."""
    v = default_version(spark, tables_dir, version)
    labelled, hs = _tables(spark, tables_dir)
    return ev.evaluate_versions(labelled, hs.where(F.col("version") == F.lit(v).cast("string")))


def evaluate_all_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scored version ranked by mean test accuracy and F1."""
    labelled, hs = _tables(spark, tables_dir)
    return ev.evaluate_all_versions(labelled, hs)


def version_agreement(spark: SparkSession, tables_dir: str, version_a: str | None = None,
                      version_b: str | None = None) -> DataFrame:
    """How often two versions agree per aspect (default: the two newest scored versions)."""
    if version_a is None or version_b is None:
        newest = two_newest_scored(spark, tables_dir) + [None, None]
        version_a = version_a or newest[0]
        version_b = version_b or newest[1]
    return ev.version_agreement(read_table(spark, tables_dir, "head_scores"), version_a, version_b)


def training_summary(spark: SparkSession, tables_dir: str, version: str | None = None) -> DataFrame:
    """Training and validation row counts, scored validation rows, validation loss, epochs."""
    v = default_version(spark, tables_dir, version)
    labelled, hs = _tables(spark, tables_dir)
    parts = _split(labelled).groupBy().agg(
        F.count(F.when(F.col("part") == "train", 1)).alias("train_rows"),
        F.count(F.when(F.col("part") == "validation", 1)).alias("validation_rows"))
    validation = distinct_reviews(
        labelled.where(F.col("dataset") == "train").join(
            _split(labelled).where(F.col("part") == "validation"), "review_id", "left_semi"), *ASPECTS)
    losses = ev.head_losses(validation, hs, v)
    notes = reg.parse_training_notes(read_table(spark, tables_dir, "model_versions")
                                     .where(F.col("version") == v)).select("epochs")
    epochs = notes.select(F.max("epochs")).scalar()
    return parts.select(
        F.lit(v).alias("version"), F.col("train_rows").cast("long").alias("train_rows"),
        F.col("validation_rows").cast("long").alias("validation_rows"),
        losses.select("scored_rows").scalar().alias("scored_rows"),
        losses.select("val_loss").scalar().alias("val_loss"), epochs.cast("long").alias("epochs"))


def compare_models(spark: SparkSession, tables_dir: str, candidate: str | None = None,
                   production: str | None = "registry") -> DataFrame:
    """Whether a candidate (default: the newest registered model) beats production on the test set."""
    registry = read_table(spark, tables_dir, "model_versions")
    if candidate is None:
        candidate = reg.latest_candidate(registry).first()["version"]
    if registry.where(F.col("version") == candidate).isEmpty():
        raise reg.RegistryError(f"candidate {candidate!r} is not registered")
    if production == "registry":
        production = reg.production_version(registry)
    labelled, hs = _tables(spark, tables_dir)
    cand = ev.evaluate_versions(labelled, hs, candidate)
    prod = ev.evaluate_versions(labelled, hs, production) if production else None
    return reg.compare_decision(cand, prod, candidate, production)


# DuckDB statements of the same results.
_CODES_SQL = "list_transform(scores, lambda h: CAST(list_position(h, list_max(h)) - 2 AS INTEGER))"
_TEST = f"SELECT DISTINCT review_id, {', '.join(ASPECTS)} FROM labelled_reviews WHERE dataset = 'test'"
_PRED = f"SELECT DISTINCT review_id, version, {_CODES_SQL} AS codes FROM head_scores WHERE scores IS NOT NULL"
_EVAL = " UNION ALL ".join(
    f"SELECT p.version, t.review_id, '{a}' AS aspect, t.{a} AS truth, p.codes[{i + 1}] AS prediction "
    f"FROM t JOIN p USING (review_id) WHERE t.{a} BETWEEN -1 AND 2" for i, a in enumerate(ASPECTS))
_CONF = "SELECT version, aspect, truth, prediction, count(*) AS n FROM e GROUP BY ALL"


def _class_sums() -> str:
    parts = []
    for j, c in enumerate((-1, 0, 1, 2)):
        parts += [f"sum(CASE WHEN truth = {c} THEN n ELSE 0 END) AS s{j}",
                  f"sum(CASE WHEN prediction = {c} THEN n ELSE 0 END) AS p{j}",
                  f"sum(CASE WHEN truth = {c} AND prediction = {c} THEN n ELSE 0 END) AS t{j}"]
    return ", ".join(parts)


def _f1_sql(j: int) -> str:
    return (f"(CASE WHEN s{j} + p{j} = 0 THEN CAST(0 AS DOUBLE) "
            f"ELSE CAST(2 AS DOUBLE) * t{j} / (s{j} + p{j}) END)")


_WF1 = ("(" + " + ".join(f"s{j} * {_f1_sql(j)}" for j in range(4)) + ") / ("
        + " + ".join(f"s{j}" for j in range(4)) + ")")
_METRICS = (f"SELECT version, aspect, CAST(sum(n) AS BIGINT) AS rows, "
            f"sum(CASE WHEN truth = prediction THEN n ELSE 0 END) / sum(n) AS accuracy, {_class_sums()} "
            "FROM c GROUP BY version, aspect")


def eval_ctes(predictions_sql: str) -> str:
    """The evaluation's common table expressions over test labels ``t`` and the
    (review_id, version, codes) rows of ``predictions_sql``."""
    return (f"WITH t AS ({_TEST}), p AS ({predictions_sql}), e AS ({_EVAL}), c AS ({_CONF}), "
            f"mm AS ({_METRICS}), m AS (SELECT version, aspect, rows, accuracy, {_WF1} AS weighted_f1 FROM mm) ")


EVAL_CTES = eval_ctes(_PRED)

DECODE_SCORES_SQL = f"SELECT DISTINCT review_id, version, {_CODES_SQL} AS codes FROM head_scores"
EXPAND_PREDICTIONS_SQL = (
    "SELECT review_id, version, " + ", ".join(f"codes[{i + 1}] AS pred_{a}" for i, a in enumerate(ASPECTS))
    + f" FROM ({DECODE_SCORES_SQL})")
CONFUSION_COUNTS_SQL = EVAL_CTES + "SELECT version, aspect, truth, prediction, n FROM c"
ASPECT_ACCURACY_SQL = EVAL_CTES + "SELECT version, aspect, rows, accuracy FROM m"
ASPECT_WEIGHTED_F1_SQL = EVAL_CTES + "SELECT version, aspect, weighted_f1 FROM m"

_PER_CLASS = " UNION ALL ".join(
    f"SELECT version, aspect, {c} AS sentiment, CAST(s{j} AS BIGINT) AS support, "
    f"CAST(p{j} AS BIGINT) AS predicted, "
    f"CASE WHEN p{j} = 0 THEN CAST(0 AS DOUBLE) ELSE t{j} / p{j} END AS precision, "
    f"CASE WHEN s{j} = 0 THEN CAST(0 AS DOUBLE) ELSE t{j} / s{j} END AS recall, {_f1_sql(j)} AS f1 FROM g"
    for j, c in enumerate((-1, 0, 1, 2)))
PER_CLASS_REPORT_SQL = (
    EVAL_CTES + ", asp AS (SELECT unnest(['" + "', '".join(ASPECTS) + "']) AS aspect), "
    "g0 AS (SELECT v.version, asp.aspect FROM (SELECT DISTINCT version FROM c) v, asp), "
    "g AS (SELECT g0.version, g0.aspect, "
    + ", ".join(f"coalesce({k}{j}, 0) AS {k}{j}" for j in range(4) for k in "spt")
    + " FROM g0 LEFT JOIN mm USING (version, aspect)) " + _PER_CLASS)


def _mean_sql(cols: list[str]) -> str:
    total = " + ".join(f"coalesce({c}, CAST(0 AS DOUBLE))" for c in cols)
    count = " + ".join(f"(CASE WHEN {c} IS NULL THEN 0 ELSE 1 END)" for c in cols)
    return f"CASE WHEN ({count}) = 0 THEN NULL ELSE ({total}) / ({count}) END"


_ACC = [f"accuracy_{a}" for a in ASPECTS]
_F1 = [f"f1_score_{a}" for a in ASPECTS]
_WIDE = ("SELECT version, "
         + ", ".join(f"max(CASE WHEN aspect = '{a}' THEN accuracy END) AS accuracy_{a}" for a in ASPECTS) + ", "
         + ", ".join(f"max(CASE WHEN aspect = '{a}' THEN weighted_f1 END) AS f1_score_{a}" for a in ASPECTS)
         + " FROM m GROUP BY version")
REGISTRY_LAYOUT_SQL = (f"SELECT version, {', '.join(_ACC)}, {_mean_sql(_ACC)} AS avg_accuracy, "
                       f"{', '.join(_F1)}, {_mean_sql(_F1)} AS avg_f1_score FROM ({_WIDE})")
PRODUCTION_VERSION_SQL = ("(SELECT version FROM model_versions WHERE is_production "
                          "ORDER BY created_at DESC NULLS LAST, version DESC LIMIT 1)")
EVALUATE_MODEL_SQL = (EVAL_CTES + f", r AS ({REGISTRY_LAYOUT_SQL}) "
                      f"SELECT * FROM r WHERE version = {PRODUCTION_VERSION_SQL}")
EVALUATE_ALL_VERSIONS_SQL = (
    EVAL_CTES + f", r AS ({REGISTRY_LAYOUT_SQL}), "
    "s AS (SELECT version, count(*) AS scored_rows FROM p JOIN t USING (review_id) GROUP BY version), "
    "v AS (SELECT DISTINCT version FROM p) "
    "SELECT v.version, CAST(coalesce(s.scored_rows, 0) AS BIGINT) AS scored_rows, r.avg_accuracy, r.avg_f1_score, "
    "CAST(row_number() OVER (ORDER BY r.avg_accuracy DESC NULLS LAST, r.avg_f1_score DESC NULLS LAST, "
    "v.version DESC) AS INTEGER) AS rank FROM v LEFT JOIN s USING (version) LEFT JOIN r USING (version)")
_NEWEST = "(SELECT DISTINCT version FROM head_scores ORDER BY version DESC LIMIT 1 OFFSET {k})"
VERSION_AGREEMENT_SQL = (
    f"WITH p AS ({_PRED}), a AS (SELECT review_id, codes FROM p WHERE version = {_NEWEST.format(k=0)}), "
    f"b AS (SELECT review_id, codes FROM p WHERE version = {_NEWEST.format(k=1)}), "
    "j AS (SELECT a.codes AS ca, b.codes AS cb FROM a JOIN b USING (review_id)) "
    + " UNION ALL ".join(
        f"SELECT '{a}' AS aspect, count(*) AS rows, count(CASE WHEN ca[{i + 1}] = cb[{i + 1}] THEN 1 END) AS agree, "
        f"CASE WHEN count(*) = 0 THEN NULL ELSE count(CASE WHEN ca[{i + 1}] = cb[{i + 1}] THEN 1 END) / count(*) END "
        "AS agreement FROM j" for i, a in enumerate(ASPECTS)))

# DuckDB statement of the training summary of the production model.
_LOSSES = ", ".join(
    f"avg(CASE WHEN {a} BETWEEN -1 AND 2 THEN -ln(greatest(scores[{k + 1}][{a} + 2], 1e-7)) END) AS l{k}"
    for k, a in enumerate(ASPECTS))
_ALL_NULL = " AND ".join(f"l{k} IS NULL" for k in range(len(ASPECTS)))
_LOSS_SUM = " + ".join(f"coalesce(l{k}, 0)" for k in range(len(ASPECTS)))
TRAINING_SUMMARY_SQL = (
    f"WITH t AS (SELECT DISTINCT review_id, {', '.join(ASPECTS)} FROM labelled_reviews WHERE dataset = 'train'), "
    "p AS (SELECT *, CASE WHEN substr(md5('42:' || CAST(review_id AS VARCHAR)), 1, 8) < '33333333' "
    "THEN 'validation' ELSE 'train' END AS part FROM t), "
    f"s AS (SELECT DISTINCT review_id, scores FROM head_scores WHERE version = {PRODUCTION_VERSION_SQL} "
    "AND scores IS NOT NULL), "
    f"l AS (SELECT count(*) AS scored_rows, {_LOSSES} FROM p JOIN s USING (review_id) WHERE part = 'validation'), "
    "n AS (SELECT CASE WHEN starts_with(notes, 'Training metrics: ') AND json_valid(substr(notes, 19)) "
    f"THEN TRY_CAST(substr(notes, 19)->>'$.epochs' AS BIGINT) END AS epochs FROM model_versions "
    f"WHERE version = {PRODUCTION_VERSION_SQL}) "
    f"SELECT {PRODUCTION_VERSION_SQL} AS version, (SELECT count(*) FROM p WHERE part = 'train') AS train_rows, "
    "(SELECT count(*) FROM p WHERE part = 'validation') AS validation_rows, scored_rows, "
    f"CASE WHEN {_ALL_NULL} THEN NULL ELSE {_LOSS_SUM} END AS val_loss, "
    "(SELECT max(epochs) FROM n) AS epochs FROM l")

# DuckDB statement of the comparison of the newest registered model with production.
COMPARE_MODELS_SQL = (
    EVAL_CTES + f", r AS ({REGISTRY_LAYOUT_SQL}), "
    "k AS (SELECT (SELECT version FROM model_versions ORDER BY created_at DESC NULLS LAST, version DESC LIMIT 1) "
    f"AS cv, {PRODUCTION_VERSION_SQL} AS pv), "
    "j AS (SELECT k.cv, k.pv, rc.avg_accuracy AS ca, rc.avg_f1_score AS cf, rc.version IS NOT NULL AS c_ok, "
    "rp.avg_accuracy AS pa, rp.avg_f1_score AS pf, rp.version IS NOT NULL AS p_ok FROM k "
    "LEFT JOIN r rc ON rc.version = k.cv LEFT JOIN r rp ON rp.version = k.pv) "
    "SELECT cv AS candidate_version, pv AS production_version, ca AS candidate_accuracy, cf AS candidate_f1, "
    "pa AS production_accuracy, pf AS production_f1, "
    "c_ok AND (pv IS NULL OR (p_ok AND coalesce(ca > pa AND cf > pf, false))) AS wins, "
    "CASE WHEN NOT c_ok THEN 'candidate failed to load' "
    "WHEN pv IS NOT NULL AND NOT p_ok THEN 'production failed to load' "
    "WHEN pv IS NULL THEN 'no production model' END AS reason FROM j")


def served_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How right each model version was in service: stored predictions against test reviews with the same text."""
    tests = distinct_reviews(read_table(spark, tables_dir, "labelled_reviews").where(F.col("dataset") == "test"),
                             "review", *ASPECTS)
    counts = ev.served_confusion(read_table(spark, tables_dir, "sentiment_analysis"), tests)
    return ev.aspect_metrics(counts).select(F.col("version").alias("model_version"), "aspect",
                                            F.col("rows").alias("pairs"), "accuracy", "weighted_f1")


# DuckDB statement of the served accuracy, pair by pair.
_PAIRS = " UNION ALL ".join(
    f"SELECT s.model_version, '{a}' AS aspect, t.{a} AS truth, s.pred_{a} AS prediction FROM sentiment_analysis s "
    f"JOIN t ON t.review = s.review WHERE t.{a} BETWEEN -1 AND 2" for a in ASPECTS)
SERVED_ACCURACY_SQL = (
    f"WITH t AS (SELECT DISTINCT review_id, review, {', '.join(ASPECTS)} FROM labelled_reviews WHERE dataset = 'test'), "
    f"e AS ({_PAIRS}), g AS (SELECT model_version, aspect, count(*) AS pairs, "
    "count(CASE WHEN truth = prediction THEN 1 END) / count(*) AS accuracy, "
    + ", ".join(f"count(CASE WHEN truth = {c} THEN 1 END) AS s{c + 1}, count(CASE WHEN prediction = {c} THEN 1 END) AS p{c + 1}, "
                f"count(CASE WHEN truth = {c} AND prediction = {c} THEN 1 END) AS t{c + 1}" for c in range(-1, 3))
    + " FROM e GROUP BY model_version, aspect) SELECT model_version, aspect, pairs, accuracy, ("
    + " + ".join(f"s{j} * CASE WHEN s{j} + p{j} = 0 THEN 0 ELSE 2.0 * t{j} / (s{j} + p{j}) END" for j in range(4))
    + ") / (s0 + s1 + s2 + s3) AS weighted_f1 FROM g")
