"""One joint fit of all aspects' softmax regressions.

Each pass over the reviews gives the losses and gradients of all heads together.
Tasks add up the gradient of their own reviews, Spark adds these sums per word, and
the driver receives one row per word of the vocabulary.  Every head then takes its own
step (limited-memory BFGS with step halving), so one pass serves them all."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from aspectra.config import ASPECTS, NUM_CLASSES
from aspectra.operators.model import WIDTH
from aspectra.session import ship_package

#: Steps remembered for the curvature.
MEMORY = 10
#: token_id of the row that carries the losses.
LOSS_ROW = -1


def review_sums(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The summed gradient of each word, of the biases (word 0), and the losses of all heads.

    Batches have a list of token ids and a class (null: no valid label) per aspect."""
    gradient, losses = np.zeros_like(weights), np.zeros(WIDTH)
    for batch in batches:
        n = batch.num_rows
        lengths = batch.column("ids").value_lengths().to_numpy(zero_copy_only=False)
        ids, rows = batch.column("ids").flatten().to_numpy(), np.repeat(np.arange(n), lengths)
        for k, aspect in enumerate(ASPECTS):
            truth = batch.column(aspect).fill_null(-1).to_numpy()
            heads = range(k * NUM_CLASSES, (k + 1) * NUM_CLASSES)
            scores = np.stack([weights[0, h] + np.bincount(rows, weights[ids, h], n) for h in heads])
            scores -= scores.max(axis=0)
            log_p = scores - np.log(np.exp(scores).sum(axis=0))
            valid = np.flatnonzero(truth >= 0)
            losses[k] -= log_p[truth[valid], valid].sum()
            error = np.exp(log_p)
            error[truth[valid], valid] -= 1
            error[:, truth < 0] = 0
            for h, e in zip(heads, error):
                gradient[:, h] += np.bincount(ids, e[rows], len(weights))
                gradient[0, h] += e.sum()
    used = np.flatnonzero(gradient.any(axis=1))
    sums = np.concatenate([losses[None], gradient[used]])
    yield pa.record_batch({"token_id": pa.array(np.append(LOSS_ROW, used), pa.int32()),
                           "sums": pa.FixedSizeListArray.from_arrays(sums.ravel(), WIDTH).cast(pa.list_(pa.float64()))})


def direction(gradient: np.ndarray, steps: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Downhill, scaled by the curvature seen in ``steps``: changes of the point and of its gradient."""
    way, shares = -gradient, []
    for moved, turned in reversed(steps):
        shares.append((moved * way).sum() / (moved * turned).sum())
        way = way - shares[-1] * turned
    if not steps:
        return way / max(1.0, np.linalg.norm(way))
    moved, turned = steps[-1]
    way = way * ((moved * turned).sum() / (turned * turned).sum())
    for (moved, turned), share in zip(steps, reversed(shares)):
        way = way + moved * (share - (turned * way).sum() / (moved * turned).sum())
    return way


def minimise(passes: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], start: np.ndarray, max_iter: int,
             tolerance: float = 1e-6) -> np.ndarray:
    """The lowest points found for several functions side by side, with ``max_iter`` passes after the first.

    ``start`` and the gradients have the functions along the first axis."""
    point = start.copy()
    loss, gradient = passes(point)
    steps: list[list] = [[] for _ in point]
    way, size = np.stack([direction(g, []) for g in gradient]), np.ones(len(point))
    moving = np.ones(len(point), bool)
    for _ in range(max_iter):
        trial = point + size[:, None, None] * way
        new_loss, new_gradient = passes(trial)
        for k in np.flatnonzero(moving):
            if not new_loss[k] <= loss[k] + 1e-4 * size[k] * (gradient[k] * way[k]).sum():
                size[k] /= 2
                continue
            moved, turned = trial[k] - point[k], new_gradient[k] - gradient[k]
            moving[k] = loss[k] - new_loss[k] > tolerance * abs(loss[k])
            if (moved * turned).sum() > 0:
                steps[k] = [*steps[k], (moved, turned)][-MEMORY:]
            point[k], loss[k], gradient[k] = trial[k], new_loss[k], new_gradient[k]
            way[k], size[k] = direction(gradient[k], steps[k]) if moving[k] else 0, 1
        if not moving.any():
            break
    return point


def fit(features: DataFrame, class_counts: np.ndarray, n_words: int, max_iter: int, reg_param: float) -> np.ndarray:
    """``n_words`` x 32 weights, biases in row 0, of the heads' mean cross-entropy plus a ridge penalty.

    ``features``: ids and a class per aspect, stored or cached, as each pass reads them again.
    ``class_counts``: valid labels per aspect and class.  The biases of classes without any stay very low."""
    spark = features.sparkSession
    ship_package(spark)
    labelled = np.maximum(1, class_counts.sum(axis=1))
    # Common words bend the loss more than rare ones; in these units all bend it about equally.
    seen = np.zeros(n_words)
    rows = features.select(F.explode("ids").alias("id")).groupBy("id").count().toArrow()
    seen[rows["id"].to_numpy()] = rows["count"].to_numpy()
    seen[0] = labelled.max()
    unit = (1 / np.sqrt(seen / labelled.max() / 8 + reg_param + 1e-9))[:, None]

    def passes(scaled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        heads = scaled * unit
        weights = spark.sparkContext.broadcast(heads.transpose(1, 0, 2).reshape(n_words, WIDTH))
        rows = (features.mapInArrow(lambda batches: review_sums(batches, weights.value), "token_id int, sums array<double>")
                .groupBy("token_id").agg(F.array(*[F.sum(F.get("sums", F.lit(s))) for s in range(WIDTH)]).alias("sums")).toArrow())
        weights.destroy()
        sums = np.zeros((n_words + 1, WIDTH))  # the losses come last
        sums[rows["token_id"].to_numpy()] = rows["sums"].combine_chunks().flatten().to_numpy().reshape(-1, WIDTH)
        gradient = sums[:-1].reshape(n_words, len(ASPECTS), NUM_CLASSES).transpose(1, 0, 2) / labelled[:, None, None]
        gradient[:, 1:] += reg_param * heads[:, 1:]
        return sums[LOSS_ROW, :len(ASPECTS)] / labelled + reg_param / 2 * (heads[:, 1:] ** 2).sum(axis=(1, 2)), gradient * unit

    start = np.zeros((len(ASPECTS), n_words, NUM_CLASSES))
    start[:, 0] = np.where(class_counts > 0, np.log(np.maximum(class_counts, 1) / labelled[:, None]), -1e9)
    return (minimise(passes, start / unit, max_iter) * unit).transpose(1, 0, 2).reshape(n_words, WIDTH)
