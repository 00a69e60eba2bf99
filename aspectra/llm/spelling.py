"""Spelling variants: words that differ by one letter, and the common word behind each rare one.

Words are runs of Latin letters (A-Z, a-z, U+00C0 to U+00FF), with A-Z in lower case.  Two
words are near if one inserted, deleted or replaced code point turns one into the other.

Near words have almost the same letters: their letter counts differ by 1 in sum if a letter
was inserted or deleted, and by at most 2 if one was replaced.  So each length has a k-d
tree over the letter counts of its words.  A word searches the tree of its own length within
a distance of 2 and that of the next length within 1, and every branch whose box is farther
away is left out.  The order of the letters then decides.  The upper part of the trees, from
a bounded sample of the words, only deals the words out to tasks; each task builds the lower
part over the words it gets.  All words are searched.

A word's form is the most frequent of its near words, if that is at least ``times`` as
frequent as the word itself.  Its root is what the forms lead to.

Null and empty texts have no words.  Repeated rows count each time.  Extra columns are
ignored."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from aspectra.llm.bytetext import TextSlice, slices
from aspectra.session import new_work_dir, ship_package

#: Letter counts of a word: a to z, then all other letters in a few classes.
CLASSES = 32
#: Words of usual length that a task holds in its part of a tree, and most words in a leaf below that.
CELL, LEAF = 20_000, 16
#: About this many words at most decide how the trees are split between tasks.
SAMPLE = 200_000

# A tree is a leaf number, or a letter class, the largest count on its left side, and the two sides.
Tree = int | tuple[int, int, "Tree", "Tree"]


def letters(part: TextSlice) -> TextSlice:
    """The slice with runs of Latin letters as its words."""
    small = part.data | 0x20
    lead = part.data == 0xC3  # begins U+00C0 to U+00FF; never a second byte
    letter = ((small >= 97) & (small <= 122) & (part.data < 0x80)) | lead
    letter[1:] |= lead[:-1]
    part.space = ~letter
    return part


def count_words(docs: DataFrame, min_length: int) -> DataFrame:
    """How often each word of ``min_length`` code points or more occurs in all texts: word, n."""
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in batches:
            for _, _, part in slices(batch.column(0), fold_case=True):
                letters(part)
                points = np.append(0, np.cumsum(part.data & 0xC0 != 0x80))
                long = points[part.word_ends] - points[part.word_starts] >= min_length
                _, one, n = np.unique(part.word_hashes[long], return_index=True, return_counts=True)
                text = part.data.tobytes()
                words = [text[a:b].decode() for a, b in zip(part.word_starts[long][one].tolist(), part.word_ends[long][one].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(n)], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letter_counts(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lengths and letter counts of words; counts beyond 255 are cut, which never moves words apart."""
    sizes = np.array([len(w) for w in words], np.int64)
    code = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    kind = np.where((code >= 97) & (code <= 122), code - 97, 26 + code % (CLASSES - 26))
    counts = np.bincount(np.repeat(np.arange(len(words)), sizes) * CLASSES + kind, minlength=len(words) * CLASSES)
    return sizes, np.minimum(counts, 255).reshape(-1, CLASSES).astype(np.int16)


def grow(points: np.ndarray, leaf: int) -> tuple[Tree, np.ndarray]:
    """A tree with at most ``leaf`` points in each leaf (more only if they are equal), and each point's leaf."""
    place, leaves = np.zeros(len(points), np.int64), 0

    def split(rows: np.ndarray) -> Tree:
        nonlocal leaves
        if len(rows) > leaf:
            own = points[rows]
            k = int(own.var(axis=0).argmax())
            at = min(int(np.median(own[:, k])), int(own[:, k].max()) - 1)
            left = own[:, k] <= at
            if left.any():
                return k, at, split(rows[left]), split(rows[~left])
        place[rows] = leaves
        leaves += 1
        return leaves - 1

    return split(np.arange(len(points))), place


def search(tree: Tree, points: np.ndarray, radius: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The leaves whose boxes lie within the points' radius: leaf, points and their distances to the box.

    A point's own leaf is the one at distance 0."""
    low, high = np.zeros(points.shape[1], np.int64), np.full(points.shape[1], 1 << 14)
    stack = [(tree, np.arange(len(points)), np.zeros(len(points), np.int64), low, high)]
    while stack:
        node, rows, gap, low, high = stack.pop()
        if isinstance(node, int):
            yield node, rows, gap
            continue
        k, at, *sides = node
        x = points[rows, k]
        outside = np.maximum(np.maximum(low[k] - x, x - high[k]), 0)
        for side, (a, b) in zip(sides, ((low[k], min(high[k], at)), (max(low[k], at + 1), high[k]))):
            now = gap - outside + np.maximum(np.maximum(a - x, x - b), 0)
            near = now <= radius[rows]
            if near.any():
                low2, high2 = low.copy(), high.copy()
                low2[k], high2[k] = a, b
                stack.append((side, rows[near], now[near], low2, high2))


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which rows of two tables of code points differ by one edit; ``long`` has as many columns or one more."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    head = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= short.shape[1]


def near_pairs(words: list[str], own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Near words, each pair once, as two columns of row numbers.

    Those in ``own`` have one length and are compared with all; the others have the same length or one less."""
    sizes, points = letter_counts(words)
    home, found = np.flatnonzero(own), [np.zeros((2, 0), np.int64)]
    if not len(home):
        return found[0]
    size = sizes[home[0]]
    codes = {n: np.frombuffer("".join(words[i] for i in np.flatnonzero(sizes == n)).encode("utf-32-le"), np.uint32).reshape(-1, n)
             for n in np.unique(sizes).tolist()}
    line = np.empty(len(words), np.int64)
    for n in codes:
        line[sizes == n] = np.arange(len(codes[n]))
    tree, place = grow(points[home], LEAF)
    order = np.argsort(place, kind="stable")
    bounds = np.searchsorted(place[order], np.arange(place.max() + 2))
    radius = np.where(sizes == size, 2, 1)
    for leaf, rows, _ in search(tree, points, radius):
        members = home[order[bounds[leaf]:bounds[leaf + 1]]]
        for n in np.unique(sizes[rows]).tolist():
            some = rows[sizes[rows] == n]
            for part in np.array_split(some, len(some) * len(members) // (1 << 16) + 1):
                apart = np.abs(points[part][:, None] - points[members][None]).sum(axis=2)
                a, b = np.nonzero(apart <= (2 if n == size else 1))
                a, b = part[a], members[b]
                once = ~own[a] | (a < b)
                a, b = a[once], b[once]
                right = one_edit(codes[n][line[a]], codes[size][line[b]])
                found.append(np.stack([a[right], b[right]]))
    return np.concatenate(found, axis=1)


def _upper_trees(words: DataFrame) -> dict[int, tuple[int, Tree]]:
    """For each length of the sampled words, the first number of its cells and the tree that leads to them."""
    share = words.count() // SAMPLE + 1
    sample = [r.word for r in words.where(F.pmod(F.xxhash64("word"), F.lit(share)) == 0).select("word").collect()]
    sizes, points = letter_counts(sample)
    trees, cells = {}, 0
    for size in np.unique(sizes).tolist():
        most = max(CELL * min(1.0, 16 / size) / share, 1)
        tree, place = grow(points[sizes == size], int(most))
        trees[size] = cells, tree
        cells += int(place.max()) + 1
    return trees


def near_words(words: DataFrame) -> DataFrame:
    """Each word with each of its near words: word, near, near_n.  ``words`` has distinct words and their counts: word, n."""
    trees = _upper_trees(words)

    def deal(batches):
        """Each word goes to its own cell, and to all others that may hold near words; of two cells of a tree, to the later one."""
        for batch in batches:
            sizes, points = letter_counts(batch.column(0).to_pylist())
            for size in np.unique(sizes).tolist():
                some = np.flatnonzero(sizes == size)
                for tree_size, radius in ((size, 2), (size + 1, 1)):
                    first, tree = trees.get(tree_size, (-tree_size, 0))  # lengths without a sampled word have one cell
                    home = np.zeros(len(some), np.int64)
                    found = [(leaf, rows, gap == 0) for leaf, rows, gap in search(tree, points[some], np.full(len(some), radius))]
                    for leaf, rows, inside in found:
                        home[rows[inside]] = leaf
                    for leaf, rows, inside in found:
                        own = inside & (tree_size == size)
                        keep = own | (home[rows] < leaf) if tree_size == size else np.ones(len(rows), bool)
                        taken = pa.array(some[rows[keep]])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(taken), first + leaf)), batch.column(0).take(taken), batch.column(1).take(taken),
                             pa.array(own[keep])], ["cell", "word", "n", "own"])

    def compare(table: pa.Table) -> pa.Table:
        a, b = near_pairs(table.column("word").to_pylist(), table.column("own").to_numpy())
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
        return pa.table({"word": table.column("word").take(pa.array(a)), "near": table.column("word").take(pa.array(b)),
                         "near_n": table.column("n").take(pa.array(b))})

    return (words.select("word", "n").mapInArrow(deal, "cell long, word string, n long, own boolean")
            .groupBy("cell").applyInArrow(compare, "word string, near string, near_n long"))


def _roots(forms: DataFrame, work: str) -> DataFrame:
    """Where the forms lead to from each word: word, root.  Every pass doubles the steps taken."""
    spark, step = forms.sparkSession, 0
    forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")).write.parquet(f"{work}/roots-0")
    while True:
        roots = spark.read.parquet(f"{work}/roots-{step}")
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        step += 1
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots.drop("moved").join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).write.parquet(f"{work}/roots-{step}")


def spelling_variants(docs: DataFrame, min_length: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """All words of ``min_length`` code points and ``min_count`` occurrences: word, form, root, n, n_near (near words) and form_n."""
    spark = docs.sparkSession
    work = new_work_dir(spark, "spelling")
    count_words(docs, min_length).where(F.col("n") >= min_count).write.parquet(f"{work}/words")
    words = spark.read.parquet(f"{work}/words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")).write.parquet(f"{work}/near")
    enough = -F.col("best.rank") >= times * F.col("n")
    (words.join(spark.read.parquet(f"{work}/near"), "word", "left")
     .select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(enough, F.col("best.near")).alias("form"),
             F.when(enough, -F.col("best.rank")).alias("form_n")).write.parquet(f"{work}/forms"))
    forms = spark.read.parquet(f"{work}/forms")
    return forms.join(_roots(forms.where("form is not null"), work), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
