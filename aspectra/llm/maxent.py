"""A hashed maximum-entropy language model over words.

A text's tokens are its lower-cased words (A-Z only) and one end token.  Every
word belongs to a class, by its last letters, and to a member of the class, by
its hash.  The probability of a word is

    P(class | context) * P(member | class, context) * (c + 1) / (Z + 1)

Both softmax factors are log-linear in hashed features: the last word, the last
two together, and the classes of the last four (n-grams and skips).  The last
factor is the word's share of its member's training tokens, where c is its count
and Z the sum of c + 1 over the member's words; one part is left for words never
seen.  So the probabilities of all words add up to one.

Training goes once over all training texts.  In each round every task starts from
the common weights, updates them on its own texts, and the changes are averaged
per feature over the tasks that met it.  The weights have a fixed size.  Word
counts grow with the corpus: only words frequent enough to be few are sent to all
tasks (at most ``FREQUENT``), and the others are joined.

Words are told apart by 64-bit hashes.  Null texts count as empty and have the end
token alone.  Rows with null or repeated ids are scored one by one."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from aspectra.llm.bytetext import TextSlice, combine, mix64, slices
from aspectra.session import new_work_dir, ship_package

CLASSES = MEMBERS = 32
FEATURES = 1 << 13
FREQUENT = 1 << 20
ROUNDS = 2
RATE = 0.15
BATCH = 8192

#: Of each weight table, the rows without hashing and the number of features that lie there.
OUTER, INNER = (4 * (CLASSES + 1), 4), (CLASSES, 1)

_END = np.uint64(0x5851F42D4C957F2D)
_START = np.uint64(0x14057B7EF767814F)


class Tokens:
    """Tokens of a slice with their classes, members and context features."""

    def __init__(self, part: TextSlice) -> None:
        ends = part.word_offsets[1:]
        self.word = np.insert(part.word_hashes, ends, _END)
        tail = part.span_hashes(np.maximum(part.word_starts, part.word_ends - 3), part.word_ends)
        self.cls = np.insert((tail % np.uint64(CLASSES)).astype(np.int64), ends, int(_END % np.uint64(CLASSES)))
        self.member = (mix64(self.word) % np.uint64(MEMBERS)).astype(np.int64)
        self.bucket = self.cls * MEMBERS + self.member
        self.offsets = part.word_offsets + np.arange(part.n_docs + 1)
        self.place = np.arange(len(self.word)) - np.repeat(self.offsets[:-1], np.diff(self.offsets))

    def before(self, values: np.ndarray, distance: int, start) -> np.ndarray:
        """Each token's predecessor at a distance; ``start`` where the text has none."""
        out = np.full(len(values), start, values.dtype)
        out[distance:] = values[:-distance] if distance < len(values) else out[distance:]
        out[self.place < distance] = start
        return out

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the two weight tables that are active for each token."""
        last, second = self.before(self.word, 1, _START), self.before(self.word, 2, _START)
        near = [self.before(self.cls, d, CLASSES) + (CLASSES + 1) * (d - 1) for d in (1, 2, 3, 4)]
        first_free = 4 * (CLASSES + 1)
        hashed = [first_free + (h % np.uint64(FEATURES - first_free)).astype(np.int64) for h in (last, combine([last, second]))]
        own = np.uint64(1) + self.cls.astype(np.uint64)
        inner = [self.cls, CLASSES + self.cls * (CLASSES + 1) + near[0],
                 2048 + (combine([last, own]) % np.uint64(FEATURES - 2048)).astype(np.int64)]
        return np.stack(near + hashed, 1), np.stack(inner, 1)


def _one_hot(rows: np.ndarray, dense: int) -> np.ndarray:
    """The features of the first ``dense`` weight rows as a small matrix; there are few, and every token has some."""
    out = np.zeros((len(rows), dense), np.float32)
    for i in range(rows.shape[1]):
        out[np.arange(len(rows)), rows[:, i]] = 1
    return out


def _log_softmax(weights: np.ndarray, near: np.ndarray, rows: np.ndarray) -> np.ndarray:
    logits = near @ weights[: near.shape[1]]
    for i in range(rows.shape[1]):
        logits += weights[rows[:, i]]
    logits -= logits.max(1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(1, keepdims=True))


def _update(weights: np.ndarray, scale: np.ndarray, seen: np.ndarray, dense: int, split: int, rows: np.ndarray,
            target: np.ndarray) -> None:
    """One adaptive gradient step on a batch of tokens; the first ``split`` features lie in the ``dense`` first rows."""
    near, rows = _one_hot(rows[:, :split], dense), rows[:, split:]
    step = -np.exp(_log_softmax(weights, near, rows))
    step[np.arange(len(target)), target] += 1
    flat = rows.T.ravel().astype(np.uint16)
    order = np.argsort(flat, kind="stable")
    first = np.flatnonzero(np.diff(flat[order].astype(np.int32), prepend=-1))
    touched = np.concatenate([np.arange(dense), flat[order[first]]])
    gradient = np.concatenate([near.T @ step, np.add.reduceat(step[order % len(target)], first, axis=0)])
    scale[touched] += (gradient ** 2).mean(1)
    seen[touched] += np.concatenate([near.sum(0), np.diff(np.append(first, len(flat)))])
    weights[touched] += RATE * gradient / np.sqrt(scale[touched])[:, None]


def train(texts: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Weights of both factors, fitted to all rows of ``texts`` (one column): an array of 2 tables."""
    spark = texts.sparkSession
    ship_package(spark)
    model = np.zeros((2, FEATURES, CLASSES), np.float32)
    size = model.nbytes

    for k in range(rounds):
        common = spark.sparkContext.broadcast(model)

        def learn(batches):
            weights, scale = common.value.copy(), np.ones((2, FEATURES), np.float32)
            seen = np.zeros((2, FEATURES), np.float32)
            for batch in batches:
                for _, _, part in slices(batch.column(0), fold_case=True):
                    tokens = Tokens(part)
                    outer, inner = tokens.features()
                    for i in range(0, len(outer), BATCH):
                        _update(weights[0], scale[0], seen[0], *OUTER, outer[i:i + BATCH], tokens.cls[i:i + BATCH])
                        _update(weights[1], scale[1], seen[1], *INNER, inner[i:i + BATCH], tokens.member[i:i + BATCH])
            if seen.any():
                change = (weights - common.value) * seen[:, :, None]
                yield pa.RecordBatch.from_arrays([pa.array([change.tobytes() + seen.tobytes()], pa.binary())], ["sums"])

        def add(a: bytes, b: bytes) -> bytes:
            return (np.frombuffer(a, np.float32) + np.frombuffer(b, np.float32)).tobytes() if a and b else a or b

        part = texts.where(F.pmod(F.xxhash64(texts.columns[0]), F.lit(rounds)) == k)
        sums = part.mapInArrow(learn, "sums binary").rdd.map(lambda r: bytes(r[0])).treeAggregate(b"", add, add)
        common.unpersist()
        if sums:
            change = np.frombuffer(sums[:size], np.float32).reshape(model.shape)
            seen = np.frombuffer(sums[size:], np.float32).reshape(2, FEATURES, 1)
            model = model + change / np.maximum(seen, 1)
    return model


def count_words(texts: DataFrame) -> DataFrame:
    """Training counts: word (hash), bucket, c."""
    ship_package(texts.sparkSession)

    def run(batches):
        for batch in batches:
            words, buckets = [], []
            for _, _, part in slices(batch.column(0), fold_case=True):
                tokens = Tokens(part)
                words.append(tokens.word)
                buckets.append(tokens.bucket)
            if words:
                word, bucket = np.concatenate(words), np.concatenate(buckets)
                order = np.argsort(word)
                first = np.flatnonzero(np.concatenate([[True], word[order][1:] != word[order][:-1]])) if len(word) else order
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word[order[first]].view(np.int64)), pa.array(bucket[order[first]].astype(np.int32)),
                     pa.array(np.diff(np.append(first, len(word))))], ["word", "bucket", "c"])

    return (texts.mapInArrow(run, "word long, bucket int, c long").groupBy("word")
            .agg(F.min("bucket").alias("bucket"), F.sum("c").alias("c")))


def score(docs: DataFrame, held_out, rounds: int = ROUNDS) -> DataFrame:
    """Train on the documents where ``held_out`` is false and score all of them.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (add-one counts of single words) and score, the
    model's log10 probability of the text."""
    spark = docs.sparkSession
    work = new_work_dir(spark, "language-model")
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    texts = rows.where("not held_out").select("text")
    count_words(texts).write.parquet(f"{work}/counts")
    counts = spark.read.parquet(f"{work}/counts")
    totals = {r["bucket"]: (r["c"], r["v"]) for r in counts.groupBy("bucket").agg(
        F.sum("c").alias("c"), F.count("*").alias("v")).collect()}
    n, v = (sum(t[i] for t in totals.values()) for i in (0, 1))
    room = np.ones(CLASSES * MEMBERS)
    for bucket, (c, types) in totals.items():
        room[bucket] += c + types
    # No more than FREQUENT words can have this share of all tokens.
    often = F.col("c") * FREQUENT >= n
    known = counts.where(often).select("word", "c").toPandas().sort_values("word")
    shared = spark.sparkContext.broadcast((train(texts, rounds), np.log10(room), known["word"].to_numpy(np.int64),
                                           known["c"].to_numpy(np.int64)))

    def run(batches):
        weights, room, known, count = shared.value
        for batch in batches:
            for row, end, part in slices(batch.column(1), fold_case=True):
                tokens = Tokens(part)
                outer, inner = tokens.features()
                value = -room[tokens.bucket]
                for table, (dense, split), rows, target in ((weights[0], OUTER, outer, tokens.cls),
                                                            (weights[1], INNER, inner, tokens.member)):
                    for i in range(0, len(rows), BATCH):
                        some = rows[i:i + BATCH]
                        logs = _log_softmax(table, _one_hot(some[:, :split], dense), some[:, split:])
                        value[i:i + BATCH] += logs[np.arange(len(some)), target[i:i + BATCH]] / np.log(10)
                word = tokens.word.view(np.int64)
                at = np.minimum(np.searchsorted(known, word), max(len(known) - 1, 0))
                found = known[at] == word if len(known) else np.zeros(len(word), bool)
                logs = np.where(found, np.log10(count[at] + 1.0), 0) if len(known) else np.zeros(len(word))
                bounds = tokens.offsets
                rare = np.concatenate([[0], np.cumsum(~found)])[bounds].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), batch.column(2).slice(row, end - row), pa.array(np.diff(bounds)),
                     pa.array(part.per_doc(found, bounds)), pa.array(np.add.reduceat(logs, bounds[:-1])),
                     pa.array(np.add.reduceat(value, bounds[:-1])),
                     pa.ListArray.from_arrays(pa.array(rare), pa.array(word[~found]))],
                    ["doc_id", "held_out", "n_tokens", "n_known", "counts", "context", "rare"])

    (rows.select("doc_id", "text", "held_out")
     .mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, "
                      "n_known long, counts double, context double, rare array<long>")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{work}/scored"))
    scored = spark.read.parquet(f"{work}/scored")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts.where(~often).select("word", "c"), "word")
            .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("c") + 1)).alias("logs")))
    counted = F.col("counts") + F.coalesce("logs", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(int(n)).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * float(np.log10(n + v + 1))).alias("base_score"),
        (counted + F.col("context")).alias("score"))
