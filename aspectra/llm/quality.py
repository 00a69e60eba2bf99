"""Quality rules for web text, run as a cascade that stops at the first rejection.

Each rule looks at the documents that all earlier rules kept.  ``order_rules``
measures every rule on a sample, its seconds and the share that it rejects, and
puts the rules that reject most per second first.  The order changes how much
work is done, never which documents are kept.

A null text counts as empty and has no words, so the shortest-text rule rejects
it.  Other columns play no part."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from aspectra.llm.bytetext import TextSlice, mix64, slices
from aspectra.session import ship_package

#: Rows that the order of the rules is measured on; it has no effect on results.
SAMPLE_ROWS = 500
MIN_WORDS = 50

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def word_chars(part: TextSlice) -> np.ndarray:
    """Code points in words."""
    return part.per_doc(~part.space & ((part.data & 0xC0) != 0x80), part.offsets)


def symbols(part: TextSlice) -> np.ndarray:
    """Characters of ``# * $ % & | < >``."""
    return part.per_doc(_SYMBOL[part.data], part.offsets)


def _repeated(keys: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per key, whether an equal one stands earlier in its document, and whether any other does."""
    keys = mix64(keys + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    earlier, other = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    other[order[1:]] |= same
    other[order[:-1]] |= same
    return earlier, other


def duplicate_lines(part: TextSlice) -> np.ndarray:
    """Lines with a word that equal an earlier line of their document."""
    breaks = np.flatnonzero(part.data == 0x0A)
    starts = np.union1d(part.offsets[:-1], breaks + 1)
    starts = starts[starts < len(part.data)]
    ends = np.minimum(np.append(starts[1:], len(part.data)), len(part.data))
    ends = ends - (part.data[ends - 1] == 0x0A)
    filled = np.searchsorted(part.word_starts, ends) > np.searchsorted(part.word_starts, starts)
    starts, ends = starts[filled], ends[filled]
    doc = np.searchsorted(part.offsets, starts, "right") - 1
    earlier, _ = _repeated(part.span_hashes(starts, ends), doc)
    return np.bincount(doc[earlier], minlength=part.n_docs)


def repeated_words(part: TextSlice) -> np.ndarray:
    """Words in runs of three words that occur twice or more in the document."""
    keys, first = part.windows(3)
    _, other = _repeated(keys, np.searchsorted(part.word_offsets, first, "right") - 1)
    covered = np.zeros(len(part.word_starts), bool)
    for i in range(3):
        covered[first[other] + i] = True
    return part.per_doc(covered, part.word_offsets)


def _lines(part: TextSlice) -> np.ndarray:
    return 1 + part.per_doc(part.data == 0x0A, part.offsets)


class Rule(NamedTuple):
    """``rejects`` marks the documents of a slice that fail the rule."""

    name: str
    rejects: Callable[[TextSlice], np.ndarray]


#: Thresholds as in published rule sets for web text; each leaves ordinary prose alone.
RULES = (
    Rule("too few words", lambda t: t.n_words < MIN_WORDS),
    Rule("odd mean word length", lambda t: (word_chars(t) < 2 * t.n_words) | (word_chars(t) > 15 * t.n_words)),
    Rule("many symbols", lambda t: 10 * symbols(t) > t.n_words),
    Rule("repeated lines", lambda t: 10 * duplicate_lines(t) > 4 * _lines(t)),
    Rule("repeated phrases", lambda t: 100 * repeated_words(t) > 50 * t.n_words),
)


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejections per second on a sample of ``rows`` documents, best first."""
    texts = pa.array([r[0] for r in docs.select("text").take(rows)], pa.string())
    gain = {}
    for rule in rules:
        began = time.perf_counter()
        hits = sum(int(rule.rejects(part).sum()) for _, _, part in slices(texts))
        gain[rule.name] = hits / max(time.perf_counter() - began, 1e-9)
    return sorted(rules, key=lambda rule: -gain[rule.name])


def passes(text: Column, rules: Sequence[Rule]) -> Column:
    """Whether a text passes all rules.  Each rule sees only what the ones before it kept."""
    ship_package(SparkSession.active())

    @F.arrow_udf("boolean")
    def run(texts: pa.Array) -> pa.Array:
        kept = np.ones(len(texts), bool)
        for row, end, part in slices(texts):
            alive = np.arange(row, end)
            for rule in rules:
                bad = rule.rejects(part)
                kept[alive[bad]] = False
                if bad.any():
                    alive, part = alive[~bad], part.take(~bad)
                if not len(alive):
                    break
        return pa.array(kept)

    return run(text)


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The documents that pass all rules, with all their columns."""
    return docs.where(passes(F.col("text"), order_rules(docs, rules)))


def measures(text: Column) -> Column:
    """Counts behind the rules: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    @F.arrow_udf(", ".join(f"{n} long" for n in names))
    def run(texts: pa.Array) -> pa.Array:
        rows = [(part.n_words, word_chars(part), symbols(part), duplicate_lines(part), repeated_words(part))
                for _, _, part in slices(texts)]
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*rows)] or [np.zeros(0, np.int64)] * len(names)
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names)

    return run(text)


def measured(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Every document's counts and the verdict of the cascade: doc_id, the counts, kept."""
    return (docs.select("doc_id", measures(F.col("text")).alias("m"), passes(F.col("text"), order_rules(docs, rules))
                        .alias("kept")).select("doc_id", "m.*", "kept"))
