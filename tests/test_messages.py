"""Message decoding, quarantine and publishing; labelled CSV scanning."""

import json
import os
import tempfile

import pytest

from aspectra.sources import csv_reviews, messages

# Message values made up for the test, covering every kind of bad message.
VALUES = [
    ('{"review":"ổn","x":1}', "ổn", None),
    ('{"review":12}', "12", None),
    ('{"review":"nan"}', "nan", None),
    ('{"review": 1e5}', "1e5", None),
    ('{"x":2,"review":-1.50}', "-1.50", None),
    ('{"review":true}', "true", None),
    ('{"review":"a"} junk', None, "malformed"),
    ('{"review":"a"}, 1', None, "malformed"),
    ('{"review":"a"}{}', None, "malformed"),
    ('{"review":"a"},"#end#"', None, "malformed"),
    ('{"review":"a"},"#end#",null', None, "malformed"),
    ('{"review":"a\\u00e9\\ud83d\\ude0d"}', "aé😍", None),
    ('{"Review":"a"}', None, "missing review"),
    ('{"review":null}', None, "missing review"),
    ('{"other":1}', None, "missing review"),
    ("{bad", None, "malformed"),
    ('{"review":"truncated', None, "malformed"),
    ("", None, "malformed"),
    (None, None, "malformed"),
    ('﻿{"review":"a"}', None, "malformed"),
    ("[1, 2]", None, "malformed"),
]


@pytest.fixture(scope="module")
def msgs(spark):
    rows = [(0, i, None if v is None else v.encode("utf-8")) for i, (v, _, _) in enumerate(VALUES)]
    return spark.createDataFrame(rows, "partition int, offset long, value binary")


def test_decode(msgs):
    got = {r["offset"]: (r["review"], r["valid"]) for r in messages.decode_messages(msgs).collect()}
    for i, (_, review, _) in enumerate(VALUES):
        assert got[i] == (review, review is not None), VALUES[i]


def test_quarantine_splits_exactly(msgs):
    rejects = {r["offset"]: r for r in messages.quarantine(msgs).collect()}
    valid = {r["offset"] for r in messages.decode_messages(msgs).where("valid").collect()}
    assert not (set(rejects) & valid)
    assert set(rejects) | valid == set(range(len(VALUES)))
    for i, (raw, _, reason) in enumerate(VALUES):
        if reason:
            assert rejects[i]["reason"] == reason
            assert rejects[i]["value"] == raw


def test_publish_round_trip(spark):
    reviews = ["tốt\nlắm", 'he said "ok"', "", "  spaces  ", "😍", None, "nan"]
    df = spark.createDataFrame(list(enumerate(reviews)), "review_id long, review string")
    out = {r["review_id"]: r for r in messages.to_messages(df).collect()}
    for i, text in enumerate(reviews):
        payload = json.loads(out[i]["value"])
        assert list(payload) == ["review"]
        assert payload["review"] == text
        assert out[i]["message_key"] is None


def _write(folder, name, content):
    path = os.path.join(folder, name)
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part.csv"), "w", encoding="utf-8") as f:
        f.write(content)
    return path


def test_csv_scan_binds_by_name(spark):
    folder = tempfile.mkdtemp(prefix="aspectra-csv-test-")
    good = _write(folder, "train",
                  "price,Review,extra,shipping,OUTLOOK,quality,size,shop_service,general,others\n"
                  '1,"line one\nline two",x,0,-1,-1,-1,-1,-1,-1\n'
                  '3,"she said ""hi""",x,,2,-1,-1,-1,-1,abc\n'
                  '0,"",x,0,0,0,0,0,0,0\n'
                  '0,,x,0,0,0,0,0,0,0\n')
    rows = csv_reviews.read_review_csv(spark, good, "train").collect()
    assert [r["review"] for r in rows] == ["line one\nline two", 'she said "hi"', "", None]
    assert rows[0]["price"] == 1 and rows[1]["price"] == 3 and rows[1]["shipping"] is None
    assert rows[1]["others"] is None and rows[0]["dataset"] == "train"
    assert rows[1]["outlook"] == 2


def test_csv_missing_column_refused(spark):
    folder = tempfile.mkdtemp(prefix="aspectra-csv-test-")
    bad = _write(folder, "test", "Review,Price,Shipping\nabc,1,1\n")
    with pytest.raises(csv_reviews.CsvSchemaError):
        csv_reviews.read_review_csv(spark, bad, "test")


def test_validate_dataset_counts_and_missing_columns(spark):
    from aspectra.operators.dataset import validate_dataset

    labels = ", ".join(f"{a} int" for a in ("price", "shipping", "outlook", "quality", "size", "shop_service",
                                            "general", "others"))
    rows = [(1, "ok", *([0] * 8), "train"), (1, "ok", *([0] * 8), "train"), (2, None, 3, *([0] * 7), "train"),
            (3, "x", None, *([0] * 7), "train")]
    df = spark.createDataFrame(rows, f"review_id long, review string, {labels}, dataset string")
    got = {r["dataset"]: r for r in validate_dataset(df).collect()}
    assert (got["train"]["row_count"], got["train"]["null_review_count"], got["train"]["bad_label_count"]) == (4, 1, 2)
    assert got["train"]["passed"] is True
    assert got["test"]["row_count"] == 0 and got["test"]["passed"] is False
    missing = validate_dataset(df.drop("others").withColumnRenamed("price", "PRICE")).collect()
    assert all(r["missing_columns"] == ["others"] and r["passed"] is False for r in missing)
