"""Model jobs: vocabulary, encoding, scoring, storage, training and stored-model evaluation."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from aspectra.config import ASPECTS, MAX_LEN, VOCAB_CAP
from aspectra.functions import text as TX
from aspectra.operators import evaluation as ev
from aspectra.operators import model as M
from aspectra.operators import scoring as S
from aspectra.operators import training as TR
from aspectra.operators.cleaning import tokens_of, with_clean
from aspectra.operators.dataset import training_part
from aspectra.operators.partitioning import spread
from aspectra.operators.vocab import build_vocabulary as _build_vocabulary
from aspectra.operators.vocab import unknown_token_share as _unknown_share
from aspectra.plans.evaluation import REGISTRY_LAYOUT_SQL, default_version, eval_ctes
from aspectra.plans.text import CLEAN_TOKENS_SQL, clean_tokens_sql
from aspectra.session import new_work_dir
from aspectra.sources.tables import read_table


def _labelled(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "labelled_reviews")


def _review_scan(spark, tables_dir) -> DataFrame:
    """(review_id, review) straight from the scan: per-row work runs on its splits and
    each job keeps one row per id afterwards (copies give equal results)."""
    return spread(_labelled(spark, tables_dir).select("review_id", "review"))


def stored_model(spark: SparkSession, tables_dir: str, version: str | None, strict: bool = True
                 ) -> M.LinearModel:
    v = default_version(spark, tables_dir, version)
    return M.load_linear_model(read_table(spark, tables_dir, "vocabulary"),
                               read_table(spark, tables_dir, "model_weights"), v, MAX_LEN, strict)


def _vocab_tokens(spark, tables_dir, version) -> list[str]:
    v = default_version(spark, tables_dir, version)
    vocab = read_table(spark, tables_dir, "vocabulary").where(F.col("version") == v)
    rows = M.checked_collect(vocab.select("id", "token"), f"vocabulary {v}")
    if not rows:
        raise M.ModelLoadError(f"vocabulary {v} is empty")
    tokens = [""] * (max(r["id"] for r in rows) + 1)
    for r in rows:
        tokens[r["id"]] = r["token"]
    return tokens


def train_rows(labelled: DataFrame) -> DataFrame:
    """Training reviews of the split's train part, one per id, with cleaned tokens.

    Cleaning runs on the scan's splits before the de-duplication shuffle, which
    then carries the shorter cleaned text."""
    rows = spread(training_part(labelled, "train", 42, "review", *ASPECTS, distinct=False))
    cleaned = with_clean(rows).select("review_id", *ASPECTS, "cleaned").distinct()
    return cleaned.withColumn("tokens", tokens_of(F.col("cleaned")))


def build_vocabulary(spark: SparkSession, tables_dir: str, cap: int = VOCAB_CAP) -> DataFrame:
    """Capped, frequency-ranked vocabulary of the training part."""
    return _build_vocabulary(train_rows(_labelled(spark, tables_dir)), cap)


def encode_tokens(spark: SparkSession, tables_dir: str, version: str | None = None) -> DataFrame:
    """Vocabulary ids of every cleaned review's tokens (default: the production model's vocabulary)."""
    tokens = _vocab_tokens(spark, tables_dir, version)
    reviews = _review_scan(spark, tables_dir)
    return reviews.select("review_id", S.encode_ids(TX.clean_tokens(F.col("review")), tokens, spark)
                          .alias("ids")).distinct()


def pad_sequences(spark: SparkSession, tables_dir: str, version: str | None = None,
                  max_len: int = MAX_LEN) -> DataFrame:
    """Model input: the first max_len ids, right-padded with 0."""
    return encode_tokens(spark, tables_dir, version).select(
        "review_id", S.pad_ids(F.col("ids"), max_len).alias("input_ids"))


def score_reviews(spark: SparkSession, tables_dir: str, version: str | None = None) -> DataFrame:
    """8 codes per labelled review under a stored linear model (default: production)."""
    model = stored_model(spark, tables_dir, version)
    reviews = _review_scan(spark, tables_dir)
    return (S.with_codes(reviews, model)
            .select("review_id", F.lit(model.version).alias("model_version"), "codes").distinct())


def score_with_fallback(spark: SparkSession, tables_dir: str, version: str | None = None) -> DataFrame:
    """Scoring that never fails the job: failed rows get eight -1 codes and an error."""
    v = default_version(spark, tables_dir, version)
    try:
        model, error = stored_model(spark, tables_dir, v, strict=False), None
    except M.ModelLoadError as exc:
        model, error = None, str(exc)
    reviews = _review_scan(spark, tables_dir)
    return (S.with_codes_or_fallback(reviews, model, load_error=error)
            .select("review_id", "codes", "error").distinct())


def batch_scoring(spark: SparkSession, tables_dir: str, version: str | None = None,
                  output: str | None = None) -> DataFrame:
    """Rescore every stored prediction with a chosen version and write the codes as a table."""
    model = stored_model(spark, tables_dir, version)
    preds = spread(read_table(spark, tables_dir, "sentiment_analysis").select("id", "review", "processed_at"))
    scored = S.with_codes(preds, model)
    out = scored.select("id", *[F.get("codes", i).alias(f"pred_{a}") for i, a in enumerate(ASPECTS)],
                        F.lit(model.version).alias("model_version"), "processed_at")
    path = output or new_work_dir(spark, "batch-scoring")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def evaluate_stored_model(spark: SparkSession, tables_dir: str, version: str | None = None) -> DataFrame:
    """Registry-layout test metrics of a stored model, scoring the test reviews itself."""
    labelled = _labelled(spark, tables_dir)
    try:
        model = stored_model(spark, tables_dir, version)
    except M.ModelLoadError:
        return ev.registry_layout(spark.createDataFrame(
            [], "version string, aspect string, rows bigint, accuracy double, weighted_f1 double"))
    return evaluate_linear_model(labelled.where(F.col("dataset") == "test"), model)


def scored_labelled(rows: DataFrame, model: M.LinearModel) -> DataFrame:
    """One row per review id of labelled ``rows`` (a scan) with its labels and codes.

    Scoring runs on the scan's splits; copies are dropped after scoring."""
    scored = S.with_codes(spread(rows.select("review_id", "review", *ASPECTS)), model)
    return scored.select("review_id", *ASPECTS, "codes").distinct().withColumn("version", F.lit(model.version))


def evaluate_linear_model(rows: DataFrame, model: M.LinearModel) -> DataFrame:
    """Registry-layout metrics of ``model`` on labelled ``rows`` (a scan of labelled reviews)."""
    return ev.registry_layout(ev.aspect_metrics(ev.confusion_counts(
        ev.evaluation_rows_of(scored_labelled(rows, model)))))


def validation_loss(rows: DataFrame, model: M.LinearModel) -> float | None:
    """Sum over the 8 heads of the mean softmax cross-entropy on labelled ``rows``
    (rows whose label is outside -1..2 are left out per head)."""
    from aspectra.functions.codes import valid_code

    reviews = spread(rows.select("review_id", "review", *ASPECTS))
    raw = reviews.select("review_id", *ASPECTS, S.score_tokens_raw(
        TX.clean_tokens(F.col("review")), model, rows.sparkSession).alias("_raw")).distinct()
    means = raw.agg(*[F.avg(F.when(valid_code(F.col(a)), S.head_cross_entropy(F.col("_raw"), F.col(a), k)))
                      .alias(a) for k, a in enumerate(ASPECTS)]).first()
    present = [means[a] for a in ASPECTS if means[a] is not None]
    return float(sum(present)) if present else None


def unknown_token_share(spark: SparkSession, tables_dir: str, version: str | None = None) -> DataFrame:
    """Daily share of scored-review words the serving vocabulary does not know."""
    v = default_version(spark, tables_dir, version)
    vocab = read_table(spark, tables_dir, "vocabulary").where(F.col("version") == v)
    preds = spread(read_table(spark, tables_dir, "sentiment_analysis").select("review", "processed_at"))
    return _unknown_share(preds.withColumn("tokens", TX.clean_tokens(F.col("review"))), vocab)


def model_store(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Save every stored model (one folder per version) and load it back."""
    root = root or new_work_dir(spark, "model-store")
    vocab = read_table(spark, tables_dir, "vocabulary")
    weights = read_table(spark, tables_dir, "model_weights")
    parts = [weights.select("version", "token_id", F.lit("").alias("token"), "weights", F.lit(0).alias("max_len")).limit(0)]
    for version in M.save_all_versions(root, vocab, weights, MAX_LEN):
        path = M.store_path(root, version)
        tokens, rows, meta = (spark.read.parquet(os.path.join(path, t)) for t in ("vocabulary", "weights", "meta"))
        parts.append(rows.join(tokens.select(F.col("id").alias("token_id"), "token"), "token_id", "left")
                     .join(meta.select("version", "max_len"), how="cross")  # one row
                     .select("version", "token_id", "token", "weights", "max_len"))
    return reduce(DataFrame.unionByName, parts)


def model_loader(spark: SparkSession, tables_dir: str, state_dir: str | None = None):
    """A function that loads a version: a model trained under ``state_dir`` if there is one, else a stored table's."""
    vocab = read_table(spark, tables_dir, "vocabulary")
    weights = read_table(spark, tables_dir, "model_weights")

    def load(version: str) -> M.LinearModel:
        if state_dir is not None:
            try:
                return M.load_stored_model(spark, os.path.join(state_dir, "models"), version)
            except M.ModelLoadError as exc:
                if "PATH_NOT_FOUND" not in str(exc):
                    raise
        return M.load_linear_model(vocab, weights, version)

    return load


def _trained(spark, tables_dir, learner: str, cap: int, **kw):
    labelled = _labelled(spark, tables_dir)
    rows = train_rows(labelled).cache()
    vocab = _build_vocabulary(rows, cap).select("token", "id").cache()
    if learner == "logistic":
        weights = TR.logistic_weights(rows, vocab, MAX_LEN, **kw)
    else:
        weights = TR.naive_bayes_weights(rows, vocab, MAX_LEN)
    return labelled, rows, vocab, weights


def _store(spark, vocab, weights, version, store_root) -> str:
    root = store_root or new_work_dir(spark, "models")
    M.save_model_frames(root, version, vocab, weights, MAX_LEN)
    return root


def train_naive_bayes(spark: SparkSession, tables_dir: str, version: str = "candidate",
                      store_root: str | None = None, cap: int = VOCAB_CAP) -> DataFrame:
    """Multinomial naive Bayes per aspect, stored under ``version``; returns its weight rows."""
    _, rows, vocab, weights = _trained(spark, tables_dir, "naive_bayes", cap)
    root = _store(spark, vocab, weights, version, store_root)
    rows.unpersist()
    return spark.read.parquet(os.path.join(M.store_path(root, version), "weights")).join(
        spark.read.parquet(os.path.join(M.store_path(root, version), "vocabulary"))
        .select(F.col("id").alias("token_id"), "token"), "token_id").select("token_id", "token", "weights")


def train_logistic_model(spark: SparkSession, tables_dir: str, version: str = "candidate-logistic",
                         store_root: str | None = None, cap: int = VOCAB_CAP, max_iter: int = 40,
                         reg_param: float = 1e-3) -> DataFrame:
    """Softmax regression per aspect on token counts, stored under ``version``."""
    _, rows, vocab, weights = _trained(spark, tables_dir, "logistic", cap, max_iter=max_iter,
                                       reg_param=reg_param)
    root = _store(spark, vocab, weights, version, store_root)
    rows.unpersist()
    return spark.read.parquet(os.path.join(M.store_path(root, version), "weights")).join(
        spark.read.parquet(os.path.join(M.store_path(root, version), "vocabulary"))
        .select(F.col("id").alias("token_id"), "token"), "token_id").select("token_id", "token", "weights")


def test_quality(labelled: DataFrame, model: M.LinearModel) -> DataFrame:
    """Per aspect on valid test labels: rows, accuracy, weighted F1 and the majority baseline."""
    rows = ev.evaluation_rows_of(scored_labelled(labelled.where(F.col("dataset") == "test"), model))
    metrics = ev.aspect_metrics(ev.confusion_counts(rows))
    per_label = rows.groupBy("aspect", "truth").agg(F.count(F.lit(1)).alias("n"))
    baseline = per_label.groupBy("aspect").agg((F.max("n") / F.sum("n")).alias("baseline"))
    return metrics.join(baseline, "aspect").select("aspect", "rows", "accuracy", "weighted_f1", "baseline")


def train_aspect_model(spark: SparkSession, tables_dir: str, learner: str = "naive_bayes",
                       version: str = "candidate", store_root: str | None = None,
                       cap: int = VOCAB_CAP) -> DataFrame:
    """Train a candidate (default naive Bayes), store it, and report test quality
    against the majority-class baseline per aspect."""
    labelled, rows, vocab, weights = _trained(spark, tables_dir, learner, cap)
    root = _store(spark, vocab, weights, version, store_root)
    rows.unpersist()
    model = M.load_stored_model(spark, root, version)
    return test_quality(labelled, model)


# DuckDB statements of the same results.
_V = ("(SELECT version FROM model_versions WHERE is_production "
      "ORDER BY created_at DESC NULLS LAST, version DESC LIMIT 1)")
_CLEAN = f"SELECT review_id, {CLEAN_TOKENS_SQL} AS tokens FROM (SELECT DISTINCT review_id, review FROM labelled_reviews)"
_ENCODE = (
    f"WITH c AS ({_CLEAN}), e AS (SELECT review_id, unnest(tokens) AS token, "
    "generate_subscripts(tokens, 1) AS pos FROM c), "
    f"v AS (SELECT token, id FROM vocabulary WHERE version = {_V}) "
    "SELECT c.review_id, CAST(coalesce(list(coalesce(v.id, 1) ORDER BY e.pos) FILTER (WHERE e.token IS NOT NULL), "
    "[]) AS INTEGER[]) AS ids FROM c LEFT JOIN e USING (review_id) LEFT JOIN v ON v.token = e.token "
    "GROUP BY c.review_id")
ENCODE_TOKENS_SQL = _ENCODE
PAD_SEQUENCES_SQL = (
    f"SELECT review_id, CAST((ids || list_transform(range(750), lambda i: 0))[1:750] AS BIGINT[]) AS input_ids "
    f"FROM ({_ENCODE})")
_TRAIN = ("SELECT DISTINCT review_id, review FROM labelled_reviews WHERE dataset = 'train' AND "
          "substr(md5('42:' || CAST(review_id AS VARCHAR)), 1, 8) >= '33333333'")
BUILD_VOCABULARY_SQL = (
    f"WITH c AS (SELECT {CLEAN_TOKENS_SQL} AS tokens FROM ({_TRAIN})), "
    "t AS (SELECT unnest(tokens) AS token FROM c), "
    "k AS (SELECT token, count(*) AS count FROM t GROUP BY token ORDER BY count DESC, token DESC LIMIT 9998) "
    "SELECT '' AS token, 0 AS id, CAST(NULL AS BIGINT) AS count UNION ALL "
    "SELECT '[UNK]', 1, NULL UNION ALL "
    "SELECT token, CAST(row_number() OVER (ORDER BY count DESC, token DESC) + 1 AS INTEGER), count FROM k")
# Naive Bayes weights from counts: token positions per (id, aspect slot), class
# totals, and row counts per class for the biases.
_NB_ROWS = (f"SELECT DISTINCT review_id, review, {', '.join(ASPECTS)} FROM labelled_reviews "
            "WHERE dataset = 'train' AND substr(md5('42:' || CAST(review_id AS VARCHAR)), 1, 8) >= '33333333'")
_NB_SLOTS = " UNION ALL ".join(
    f"SELECT tid, {k * 4} + {a} + 1 AS slot FROM ids WHERE {a} BETWEEN -1 AND 2" for k, a in enumerate(ASPECTS))
_NB_CLASS_ROWS = " UNION ALL ".join(
    f"SELECT {k * 4} + {a} + 1 AS slot, count(*) AS n FROM r WHERE {a} BETWEEN -1 AND 2 GROUP BY {a}"
    for k, a in enumerate(ASPECTS))
_NB_ASPECT_ROWS = " UNION ALL ".join(
    f"SELECT {k} AS k, count(*) AS n FROM r WHERE {a} BETWEEN -1 AND 2" for k, a in enumerate(ASPECTS))
TRAIN_NAIVE_BAYES_SQL = (
    f"WITH v AS ({BUILD_VOCABULARY_SQL}), "
    f"r AS (SELECT *, {CLEAN_TOKENS_SQL} AS tokens FROM ({_NB_ROWS})), "
    f"p AS (SELECT {', '.join(ASPECTS)}, unnest(tokens[1:{MAX_LEN}]) AS token FROM r), "
    "ids AS (SELECT p.*, coalesce(v.id, 1) AS tid FROM p LEFT JOIN v ON v.token = p.token AND v.id >= 2), "
    f"s AS ({_NB_SLOTS}), "
    "cnt AS (SELECT tid, slot, count(*) AS c FROM s GROUP BY tid, slot), "
    "tot AS (SELECT slot, count(*) AS t FROM s GROUP BY slot), "
    "g AS (SELECT unnest(range(32)) AS slot), "
    "n AS (SELECT count(*) AS n FROM v), "
    f"cr AS ({_NB_CLASS_ROWS}), ar AS ({_NB_ASPECT_ROWS}), "
    "body AS (SELECT v.id AS token_id, v.token, "
    "list(ln((coalesce(cnt.c, 0) + 1) / (coalesce(tot.t, 0) + n.n - 1)) ORDER BY g.slot) AS weights "
    "FROM v, g, n LEFT JOIN cnt ON cnt.tid = v.id AND cnt.slot = g.slot LEFT JOIN tot ON tot.slot = g.slot "
    "WHERE v.id >= 1 GROUP BY v.id, v.token), "
    "bias AS (SELECT list(ln((coalesce(cr.n, 0) + 1) / (coalesce(ar.n, 0) + 4)) ORDER BY g.slot) AS weights "
    "FROM g LEFT JOIN cr ON cr.slot = g.slot LEFT JOIN ar ON ar.k = g.slot // 4) "
    "SELECT CAST(token_id AS INTEGER) AS token_id, token, weights FROM body UNION ALL "
    "SELECT 0, (SELECT token FROM v WHERE id = 0), weights FROM bias")

# Linear scoring: the bias row plus one weights row per token position (first
# 750, unknown words as id 1), then the first maximum of each head.
_SCORE_HEADS = ", ".join(
    f"CAST(list_position(list(x ORDER BY slot) FILTER (WHERE slot BETWEEN {4 * k} AND {4 * k + 3}), "
    f"list_max(list(x) FILTER (WHERE slot BETWEEN {4 * k} AND {4 * k + 3}))) - 2 AS INTEGER)"
    for k in range(len(ASPECTS)))


def linear_codes_sql(texts: str, key: str) -> str:
    """Statement giving (key, 8 codes) for every row of ``texts`` (columns key, review)."""
    return (
        f"WITH c AS (SELECT {key}, {CLEAN_TOKENS_SQL} AS tokens FROM ({texts})), "
        f"e AS (SELECT {key}, unnest(tokens[1:{MAX_LEN}]) AS token FROM c), "
        f"vv AS (SELECT token, id FROM vocabulary WHERE version = {_V}), "
        f"w AS (SELECT token_id, weights FROM model_weights WHERE version = {_V}), "
        f"ids AS (SELECT e.{key}, coalesce(vv.id, 1) AS tid FROM e LEFT JOIN vv ON vv.token = e.token), "
        f"parts AS (SELECT ids.{key}, unnest(generate_series(0, 31)) AS slot, unnest(w.weights) AS x "
        "FROM ids JOIN w ON w.token_id = ids.tid WHERE ids.tid <> 0 "
        f"UNION ALL SELECT c.{key}, unnest(generate_series(0, 31)), unnest(w.weights) "
        "FROM c, w WHERE w.token_id = 0), "
        f"sums AS (SELECT {key}, slot, sum(x) AS x FROM parts GROUP BY {key}, slot) "
        f"SELECT {key}, [{_SCORE_HEADS}] AS codes FROM sums GROUP BY {key}")


SCORE_REVIEWS_SQL = (
    f"SELECT review_id, {_V} AS model_version, codes FROM "
    f"({linear_codes_sql('SELECT DISTINCT review_id, review FROM labelled_reviews', 'review_id')})")
# With every weights row of the model present, nothing falls back.
SCORE_WITH_FALLBACK_SQL = (
    "SELECT review_id, codes, CAST(NULL AS VARCHAR) AS error FROM "
    f"({linear_codes_sql('SELECT DISTINCT review_id, review FROM labelled_reviews', 'review_id')})")
BATCH_SCORING_SQL = (
    f"SELECT s.id, {', '.join(f'codes[{i + 1}] AS pred_{a}' for i, a in enumerate(ASPECTS))}, "
    f"{_V} AS model_version, s.processed_at FROM sentiment_analysis s "
    f"JOIN ({linear_codes_sql('SELECT id, review FROM sentiment_analysis', 'id')}) USING (id)")
_TEST_TEXTS = "SELECT DISTINCT review_id, review FROM labelled_reviews WHERE dataset = 'test'"
EVALUATE_STORED_MODEL_SQL = (
    eval_ctes(f"SELECT review_id, {_V} AS version, codes FROM ({linear_codes_sql(_TEST_TEXTS, 'review_id')})")
    + f", r AS ({REGISTRY_LAYOUT_SQL}) SELECT * FROM r")

MODEL_STORE_SQL = (
    f"SELECT w.version, w.token_id, v.token, w.weights, {MAX_LEN} AS max_len FROM model_weights w "
    "LEFT JOIN vocabulary v ON v.version = w.version AND v.id = w.token_id")
UNKNOWN_TOKEN_SHARE_SQL = (
    f"WITH c AS (SELECT CAST(processed_at AS DATE) AS day, "
    f"{clean_tokens_sql('review')} AS tokens FROM sentiment_analysis), "
    f"v AS (SELECT DISTINCT token FROM vocabulary WHERE version = {_V}), "
    "e AS (SELECT day, unnest(tokens) AS token FROM c), "
    "r AS (SELECT day, count(*) AS rows FROM c GROUP BY day), "
    "u AS (SELECT day, count(*) AS tokens, count(CASE WHEN v.token IS NULL THEN 1 END) AS unknown_tokens "
    "FROM e LEFT JOIN v USING (token) GROUP BY day) "
    "SELECT r.day, r.rows, CAST(coalesce(u.tokens, 0) AS BIGINT) AS tokens, "
    "CAST(coalesce(u.unknown_tokens, 0) AS BIGINT) AS unknown_tokens, "
    "CASE WHEN coalesce(u.tokens, 0) = 0 THEN NULL ELSE u.unknown_tokens / u.tokens END AS unknown_share "
    "FROM r LEFT JOIN u USING (day)")
