"""Evaluation metrics: worked example, MLlib cross-check, decoding ties."""

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from aspectra.operators import evaluation as ev

# Labels and predictions made up for the test.
TRUTH = [-1, -1, -1, 0, 0, 1, 1, 1]
PRED = [-1, -1, 0, 0, 1, 1, 1, 2]


@pytest.fixture(scope="module")
def confusion(spark):
    rows = [("v", i, "price", t, p) for i, (t, p) in enumerate(zip(TRUTH, PRED))]
    df = spark.createDataFrame(rows, "version string, review_id int, aspect string, truth int, prediction int")
    return df, ev.confusion_counts(df)


def test_accuracy_and_weighted_f1(confusion):
    _, conf = confusion
    row = ev.aspect_metrics(conf).first()
    assert row["rows"] == 8
    assert row["accuracy"] == pytest.approx(0.625)
    assert row["weighted_f1"] == pytest.approx(0.675)


def test_agrees_with_mllib(confusion):
    df, conf = confusion
    labelled = df.select((F.col("truth") + 1).cast("double").alias("label"),
                         (F.col("prediction") + 1).cast("double").alias("prediction"))
    acc = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(labelled)
    f1 = MulticlassClassificationEvaluator(metricName="f1").evaluate(labelled)
    row = ev.aspect_metrics(conf).first()
    assert row["accuracy"] == pytest.approx(acc)
    assert row["weighted_f1"] == pytest.approx(f1)


def test_per_class_report_law(confusion):
    _, conf = confusion
    rows = ev.per_class_report(conf).where("aspect = 'price'").collect()
    assert len(rows) == 4
    weighted = sum(r["support"] * r["f1"] for r in rows) / sum(r["support"] for r in rows)
    assert weighted == pytest.approx(0.675)
    by_code = {r["sentiment"]: r for r in rows}
    assert by_code[2]["support"] == 0 and by_code[2]["predicted"] == 1 and by_code[2]["recall"] == 0.0
    other = ev.per_class_report(conf).where("aspect = 'shipping'").collect()
    assert len(other) == 4 and all(r["support"] == 0 and r["f1"] == 0.0 for r in other)


def test_registry_layout_skips_missing_aspects(confusion):
    _, conf = confusion
    row = ev.registry_layout(ev.aspect_metrics(conf)).first()
    assert row["accuracy_price"] == pytest.approx(0.625)
    assert row["accuracy_shipping"] is None
    assert row["avg_accuracy"] == pytest.approx(0.625)


def test_decode_first_maximum(spark):
    heads = [[0.1, 0.4, 0.4, 0.1], [0.25] * 4, [0.0, 0.0, 0.0, 1.0], [0.3, 0.2, 0.2, 0.3]] * 2
    df = spark.createDataFrame([(1, "v", heads), (2, "v", None), (1, "v", heads)],
                               "review_id long, version string, scores array<array<double>>")
    got = {r["review_id"]: r["codes"] for r in ev.decode_scores(df).collect()}
    assert got[1] == [0, -1, 2, -1, 0, -1, 2, -1]
    assert got[2] is None
    assert ev.decode_scores(df).count() == 2
