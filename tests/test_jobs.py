"""Model jobs over whole tables against brute-force Python statements of the same results."""

import hashlib
import json
import math
import os

import numpy as np
import pandas as pd
import pytest

from aspectra.config import ASPECTS, MAX_LEN, SPLIT_SEED, VALIDATION_THRESHOLD
from aspectra.plans import evaluation, models, streaming
from tests.test_text import plain_python_clean

NEAR_TIE = 1e-9


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def small(request, data_dir):
    return os.path.join(data_dir, request.param)


def table(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def production(spark, small):
    return evaluation.default_version(spark, small, None)


@pytest.fixture(scope="module")
def model(small, production):
    vocab = table(small, "vocabulary")
    vocab = vocab[vocab["version"] == production]
    weights = table(small, "model_weights")
    weights = weights[weights["version"] == production]
    w = np.zeros((int(vocab["id"].max()) + 1, 32))
    for tid, row in zip(weights["token_id"], weights["weights"]):
        w[int(tid)] = np.asarray(row, dtype=float)
    return dict(zip(vocab["token"], vocab["id"].astype(int))), w


def brute_codes(text, model):
    """Codes and a near-tie flag per aspect: bias row plus one weight row per token position."""
    token_ids, w = model
    _, tokens = plain_python_clean(text)
    ids = [token_ids.get(t, 1) for t in tokens][:MAX_LEN]
    scores = w[0] + sum((w[i] for i in ids if i != 0), np.zeros(32))
    heads = scores.reshape(8, 4)
    codes = [int(np.argmax(h)) - 1 for h in heads]
    ties = [float(np.sort(h)[-1] - np.sort(h)[-2]) < NEAR_TIE for h in heads]
    return codes, ties


def weighted_f1(truth, pred):
    total = 0.0
    for c in set(truth):
        tp = sum(1 for t, p in zip(truth, pred) if t == c and p == c)
        support = sum(1 for t in truth if t == c)
        predicted = sum(1 for p in pred if p == c)
        total += support * (2 * tp / (support + predicted) if support + predicted else 0.0)
    return total / len(truth)


def brute_metrics(rows, model):
    """Per aspect: (rows, accuracy, weighted F1, any near tie) over (text, labels) pairs."""
    scored = [(labels, *brute_codes(text, model)) for text, labels in rows]
    out = {}
    for k, a in enumerate(ASPECTS):
        kept = [(labels[k], codes[k], ties[k]) for labels, codes, ties in scored
                if labels[k] is not None and not pd.isna(labels[k]) and -1 <= labels[k] <= 2]
        truth = [int(t) for t, _, _ in kept]
        pred = [p for _, p, _ in kept]
        acc = sum(1 for t, p in zip(truth, pred) if t == p) / len(truth) if truth else None
        out[a] = (len(truth), acc, weighted_f1(truth, pred) if truth else None, any(x for _, _, x in kept))
    return out


def test_batch_scoring_matches_brute_force(spark, small, model, production):
    got = {r["id"]: r for r in models.batch_scoring(spark, small).collect()}
    preds = table(small, "sentiment_analysis")
    assert set(got) == set(preds["id"])
    for rid, text, at in zip(preds["id"], preds["review"], preds["processed_at"]):
        row = got[rid]
        assert row["model_version"] == production
        assert row["processed_at"] == at.to_pydatetime()
        codes, ties = brute_codes(text, model)
        for k, a in enumerate(ASPECTS):
            if not ties[k]:
                assert row[f"pred_{a}"] == codes[k], (text, a)


def test_evaluate_stored_model_matches_brute_force(spark, small, model, production):
    labelled = table(small, "labelled_reviews")
    tests = labelled[labelled["dataset"] == "test"].drop_duplicates("review_id")
    rows = [(t, list(labels)) for t, labels in zip(tests["review"], tests[list(ASPECTS)].itertuples(index=False))]
    want = brute_metrics(rows, model)
    got = models.evaluate_stored_model(spark, small).collect()
    assert len(got) == 1 and got[0]["version"] == production
    for a in ASPECTS:
        n, acc, f1, tie = want[a]
        if not tie:
            assert got[0][f"accuracy_{a}"] == pytest.approx(acc)
            assert got[0][f"f1_score_{a}"] == pytest.approx(f1)
    assert got[0]["avg_accuracy"] == pytest.approx(sum(got[0][f"accuracy_{a}"] for a in ASPECTS) / 8)


def test_replay_through_the_stream_equals_brute_force(spark, small, model):
    labelled = table(small, "labelled_reviews")
    tests = labelled[(labelled["dataset"] == "test")].drop_duplicates("review_id")
    tests = tests[tests["review"].notna()]
    rows = [(t, list(labels)) for t, labels in zip(tests["review"], tests[list(ASPECTS)].itertuples(index=False))]
    want = brute_metrics(rows, model)
    got = {r["aspect"]: r for r in streaming.replay_evaluation(spark, small).collect()}
    assert set(got) == set(ASPECTS)
    for a in ASPECTS:
        n, acc, f1, tie = want[a]
        assert got[a]["rows"] == n
        if not tie:
            assert got[a]["accuracy"] == pytest.approx(acc)
            assert got[a]["weighted_f1"] == pytest.approx(f1)


def test_training_summary_matches_brute_force(spark, small, production):
    labelled = table(small, "labelled_reviews")
    train = labelled[labelled["dataset"] == "train"].drop_duplicates("review_id")

    def part(rid):
        digest = hashlib.md5(f"{SPLIT_SEED}:{rid}".encode()).hexdigest()[:8]
        return "validation" if digest < VALIDATION_THRESHOLD else "train"

    parts = train["review_id"].map(part)
    validation = train[parts == "validation"]
    hs = table(small, "head_scores")
    hs = hs[(hs["version"] == production) & hs["scores"].notna()].drop_duplicates("review_id")
    scored = validation.merge(hs[["review_id", "scores"]], on="review_id")
    loss = 0.0
    for k, a in enumerate(ASPECTS):
        terms = [-math.log(max(float(s[k][int(lab) + 1]), 1e-7)) for s, lab in zip(scored["scores"], scored[a])
                 if not pd.isna(lab) and -1 <= lab <= 2]
        loss += sum(terms) / len(terms) if terms else 0.0
    registry = table(small, "model_versions")
    notes = registry.loc[registry["version"] == production, "notes"].iloc[0]
    epochs = None
    if isinstance(notes, str) and "{" in notes:
        epochs = json.loads(notes[notes.index("{"):]).get("epochs")

    got = evaluation.training_summary(spark, small).collect()
    assert len(got) == 1
    row = got[0]
    assert row["version"] == production
    assert row["train_rows"] == int((parts == "train").sum())
    assert row["validation_rows"] == len(validation)
    assert row["scored_rows"] == len(scored)
    assert row["val_loss"] == (pytest.approx(loss) if len(scored) else None)
    assert row["epochs"] == epochs


def test_weekly_job_registers_decides_and_promotes_consistently(spark, small, tmp_path):
    import datetime as dt

    from aspectra.operators import registry as reg
    from aspectra.operators.registry_store import RegistryStore
    from aspectra.plans import retrain
    from aspectra.sources.tables import read_table

    clock = dt.datetime(2024, 4, 7, 2, 0, 0)
    state = str(tmp_path / "state")
    before = reg.production_version(read_table(spark, small, "model_versions"))
    decision = retrain.retrain_and_promote(spark, small, clock=clock, state_dir=state).collect()
    assert len(decision) == 1
    d = decision[0]
    assert d["candidate_version"] == "v_20240407_020000" and d["production_version"] == before
    candidate = (d["candidate_accuracy"], d["candidate_f1"])
    production = (d["production_accuracy"], d["production_f1"]) if d["production_accuracy"] is not None else None
    assert d["decision"] == retrain.promotion_decision(candidate, before, production, True)

    registry = RegistryStore(read_table(spark, small, "model_versions"), state).current()
    flags = {r["version"]: r["is_production"] for r in registry.select("version", "is_production").collect()}
    assert d["candidate_version"] in flags
    after = reg.production_version(registry)
    assert after == (d["candidate_version"] if d["decision"] == "promote" else before)
    assert sum(1 for v in flags.values() if v) == (1 if after else 0)
