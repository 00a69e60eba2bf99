"""Model evaluation as distributed aggregates.

Every metric derives from one confusion table: counts per (version, aspect,
truth, prediction).  The heavy work is one join of test labels with model
outputs, followed by an aggregation whose map-side partial step reduces each
task's rows to at most versions x 8 x 16 groups; all metrics are computed
from that small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from aspectra.config import ASPECTS, CODES
from aspectra.functions.codes import decode_heads, valid_code
from aspectra.operators.cleaning import distinct_reviews

EPSILON = 1e-7


def decode_scores(head_scores: DataFrame) -> DataFrame:
    """One row per distinct (review_id, version): the 8 codes (NULL for NULL scores)."""
    # Rows sharing (review_id, version) are copies, so whole decoded rows are
    # de-duplicated with a hash aggregate that combines copies map-side.
    return head_scores.select("review_id", "version", decode_heads(F.col("scores")).alias("codes")).distinct()


def expand_predictions(codes: DataFrame, codes_col: str = "codes") -> DataFrame:
    """Spread the codes array into one pred_<aspect> column per aspect."""
    keep = [c for c in codes.columns if c != codes_col]
    return codes.select(*keep, *[F.get(F.col(codes_col), i).alias(f"pred_{a}")
                                 for i, a in enumerate(ASPECTS)])


def scored_codes(head_scores: DataFrame, version: str | None = None) -> DataFrame:
    """Distinct (review_id, version, codes) with non-NULL scores, optionally one version."""
    hs = head_scores.where(F.col("scores").isNotNull())
    if version is not None:
        hs = hs.where(F.col("version") == version)
    return decode_scores(hs)


def evaluation_rows(test_labels: DataFrame, predictions: DataFrame) -> DataFrame:
    """Long evaluation rows: version, review_id, aspect, truth, prediction.

    ``test_labels`` holds one row per review_id with the 8 label columns;
    ``predictions`` holds (review_id, version, codes).  Rows whose label is
    NULL or outside -1..2 are left out per aspect."""
    joined = test_labels.join(predictions, "review_id")
    wide = joined.select("version", "review_id", *[
        F.struct(F.col(a).alias("truth"), F.get(F.col("codes"), i).alias("prediction")).alias(a)
        for i, a in enumerate(ASPECTS)])
    longs = wide.unpivot(["version", "review_id"], list(ASPECTS), "aspect", "pair")
    return (longs.select("version", "review_id", "aspect", F.col("pair.truth").alias("truth"),
                         F.col("pair.prediction").alias("prediction"))
            .where(valid_code(F.col("truth"))))


def evaluation_rows_of(scored: DataFrame, version_col: str = "version") -> DataFrame:
    """Long evaluation rows from rows that carry both the 8 labels and the codes."""
    wide = scored.select(version_col, "review_id", *[
        F.struct(F.col(a).alias("truth"), F.get(F.col("codes"), i).alias("prediction")).alias(a)
        for i, a in enumerate(ASPECTS)])
    longs = wide.unpivot([version_col, "review_id"], list(ASPECTS), "aspect", "pair")
    return (longs.select(F.col(version_col).alias("version"), "review_id", "aspect",
                         F.col("pair.truth").alias("truth"), F.col("pair.prediction").alias("prediction"))
            .where(valid_code(F.col("truth"))))


def test_labels(labelled: DataFrame, dataset: str = "test") -> DataFrame:
    return distinct_reviews(labelled.where(F.col("dataset") == dataset), *ASPECTS)


def confusion_counts(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("version", "aspect", "truth", "prediction")
            .agg(F.count(F.lit(1)).alias("n")))


def served_confusion(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Confusion counts of stored predictions against labelled reviews with the same text.

    Both sides are counted per text before they meet, so a text that was scored
    or labelled many times costs a few rows, not a row per pair."""
    counted = F.count(F.lit(1))
    stored = predictions.groupBy("review", "model_version", *[f"pred_{a}" for a in ASPECTS]).agg(counted.alias("stored"))
    labelled = labels.groupBy("review", *ASPECTS).agg(counted.alias("labelled"))
    longs = stored.join(labelled, "review").select(
        F.col("model_version").alias("version"), (F.col("stored") * F.col("labelled")).alias("pairs"),
        F.inline(F.array(*[F.struct(F.lit(a).alias("aspect"), F.col(a).alias("truth"), F.col(f"pred_{a}").alias("prediction"))
                           for a in ASPECTS])))
    return (longs.where(valid_code(F.col("truth"))).groupBy("version", "aspect", "truth", "prediction")
            .agg(F.sum("pairs").alias("n")))


def _sum_where(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("long")


def _class_aggs(prefix: str = "") -> list[Column]:
    aggs = []
    for j, c in enumerate(CODES):
        aggs += [_sum_where(F.col("truth") == c).alias(f"{prefix}s{j}"),
                 _sum_where(F.col("prediction") == c).alias(f"{prefix}p{j}"),
                 _sum_where((F.col("truth") == c) & (F.col("prediction") == c)).alias(f"{prefix}t{j}")]
    return aggs


def _f1(t: Column, s: Column, p: Column) -> Column:
    return F.when((s + p) == 0, F.lit(0.0)).otherwise(2.0 * t / (s + p))


def weighted_f1_expr(prefix: str = "") -> Column:
    """sum_c s_c * F1_c / sum_c s_c, summed in class order for reproducible rounding."""
    num = None
    den = None
    for j in range(len(CODES)):
        s, p, t = (F.col(f"{prefix}{k}{j}") for k in "spt")
        term = s * _f1(t, s, p)
        num = term if num is None else num + term
        den = s if den is None else den + s
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(num / den)


def aspect_metrics(confusion: DataFrame) -> DataFrame:
    """Per (version, aspect): rows, accuracy and support-weighted F1."""
    per = confusion.groupBy("version", "aspect").agg(
        F.sum("n").cast("long").alias("rows"),
        _sum_where(F.col("truth") == F.col("prediction")).alias("correct"),
        *_class_aggs())
    return per.select("version", "aspect", "rows",
                      (F.col("correct") / F.col("rows")).alias("accuracy"),
                      weighted_f1_expr().alias("weighted_f1"))


def per_class_report(confusion: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support for all four codes of every aspect, per version.

    Twelve class counts per (version, aspect) come from one small aggregation;
    every aspect of a version appears, with zeros where nothing was evaluated."""
    stats = confusion.groupBy("version", "aspect").agg(*_class_aggs())
    grid = confusion.select("version").distinct().select(
        "version", F.explode(F.array(*[F.lit(a) for a in ASPECTS])).alias("aspect"))
    names = [f"{k}{j}" for j in range(len(CODES)) for k in "spt"]
    full = grid.join(stats, ["version", "aspect"], "left").fillna(0, subset=names)

    def ratio(num: Column, den: Column) -> Column:
        return F.when(den == 0, F.lit(0.0)).otherwise(num / den)

    structs = []
    for j, c in enumerate(CODES):
        s, p, t = (F.col(f"{k}{j}") for k in "spt")
        structs.append(F.struct(F.lit(c).alias("sentiment"), s.alias("support"), p.alias("predicted"),
                                ratio(t, p).alias("precision"), ratio(t, s).alias("recall"),
                                _f1(t, s, p).alias("f1")))
    return full.select("version", "aspect", F.inline(F.array(*structs)))


def _mean_of(cols: list[Column]) -> Column:
    """Mean of the non-NULL values, added in the given order; NULL when all are NULL."""
    total = None
    count = None
    for c in cols:
        total = F.coalesce(c, F.lit(0.0)) if total is None else total + F.coalesce(c, F.lit(0.0))
        present = F.when(c.isNotNull(), F.lit(1)).otherwise(F.lit(0))
        count = present if count is None else count + present
    return F.when(count == 0, F.lit(None).cast("double")).otherwise(total / count)


REGISTRY_METRICS: tuple[str, ...] = (
    *[f"accuracy_{a}" for a in ASPECTS], "avg_accuracy",
    *[f"f1_score_{a}" for a in ASPECTS], "avg_f1_score",
)


def registry_layout(metrics: DataFrame) -> DataFrame:
    """Per version, the 16 per-aspect metrics and their two means, as stored in the registry."""
    wide = metrics.groupBy("version").agg(
        *[F.max(F.when(F.col("aspect") == a, F.col("accuracy"))).alias(f"accuracy_{a}") for a in ASPECTS],
        *[F.max(F.when(F.col("aspect") == a, F.col("weighted_f1"))).alias(f"f1_score_{a}") for a in ASPECTS])
    return wide.select(
        "version", *[f"accuracy_{a}" for a in ASPECTS],
        _mean_of([F.col(f"accuracy_{a}") for a in ASPECTS]).alias("avg_accuracy"),
        *[f"f1_score_{a}" for a in ASPECTS],
        _mean_of([F.col(f"f1_score_{a}") for a in ASPECTS]).alias("avg_f1_score"))


def evaluate_versions(labelled: DataFrame, head_scores: DataFrame, version: str | None = None
                      ) -> DataFrame:
    """Registry-layout test metrics of one version (or every version with scores)."""
    codes = scored_codes(head_scores, version)
    metrics = registry_layout(aspect_metrics(confusion_counts(evaluation_rows(test_labels(labelled), codes))))
    return codes.select("version").distinct().join(metrics, "version", "left")


def evaluate_all_versions(labelled: DataFrame, head_scores: DataFrame) -> DataFrame:
    """Every scored version ranked by mean test accuracy, then mean F1, then version."""
    tests = test_labels(labelled)
    preds = scored_codes(head_scores)
    metrics = registry_layout(aspect_metrics(confusion_counts(evaluation_rows(tests, preds))))
    scored = (preds.join(tests.select("review_id"), "review_id").groupBy("version")
              .agg(F.count(F.lit(1)).alias("scored_rows")))
    versions = preds.select("version").distinct()
    ranked = (versions.join(scored, "version", "left").join(metrics, "version", "left")
              .select("version", F.coalesce("scored_rows", F.lit(0)).cast("long").alias("scored_rows"),
                      "avg_accuracy", "avg_f1_score"))
    order = Window.orderBy(F.desc_nulls_last("avg_accuracy"), F.desc_nulls_last("avg_f1_score"),
                           F.desc("version"))
    return ranked.withColumn("rank", F.row_number().over(order).cast("int"))


def version_agreement(head_scores: DataFrame, version_a: str, version_b: str) -> DataFrame:
    """Per aspect: reviews scored by both versions, how many get equal codes, and the share."""
    a = scored_codes(head_scores, version_a).select("review_id", F.col("codes").alias("a"))
    b = scored_codes(head_scores, version_b).select("review_id", F.col("codes").alias("b"))
    both = a.join(b, "review_id")
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count(F.when(F.get("a", i) == F.get("b", i), 1)).alias(f"agree_{i}")
             for i in range(len(ASPECTS))]
    rows = F.inline(F.array(*[
        F.struct(F.lit(asp).alias("aspect"), F.col("_rows").alias("rows"),
                 F.col(f"agree_{i}").alias("agree"),
                 F.when(F.col("_rows") == 0, F.lit(None).cast("double"))
                 .otherwise(F.col(f"agree_{i}") / F.col("_rows")).alias("agreement"))
        for i, asp in enumerate(ASPECTS)]))
    return both.agg(*aggs).select(rows)


def head_losses(labelled_part: DataFrame, head_scores: DataFrame, version: str) -> DataFrame:
    """Sum over heads of the mean cross-entropy -ln(max(p_true, 1e-7)) on scored rows.

    One row with scored_rows and val_loss (NULL when nothing is scored)."""
    scores = (head_scores.where((F.col("version") == version) & F.col("scores").isNotNull())
              .select("review_id", "scores").distinct())
    joined = labelled_part.join(scores, "review_id")
    aggs = [F.count(F.lit(1)).alias("scored_rows")]
    for i, a in enumerate(ASPECTS):
        label = F.col(a)
        p = F.get(F.get(F.col("scores"), i), (label + 1).cast("int"))
        loss = -F.log(F.greatest(p, F.lit(EPSILON)))
        aggs.append(F.avg(F.when(valid_code(label), loss)).alias(f"loss_{i}"))
    per = joined.agg(*aggs)
    total = None
    any_present = None
    for i in range(len(ASPECTS)):
        c = F.col(f"loss_{i}")
        total = F.coalesce(c, F.lit(0.0)) if total is None else total + F.coalesce(c, F.lit(0.0))
        any_present = c.isNotNull() if any_present is None else (any_present | c.isNotNull())
    return per.select(F.col("scored_rows").cast("long").alias("scored_rows"),
                      F.when(any_present, total).alias("val_loss"))
