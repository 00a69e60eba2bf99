import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aspectra.llm import maxent
from tests.llm.rows import frame, odd_documents


def test_scores_against_counts(spark):
    rows = odd_documents()
    docs = frame(spark, rows)
    held = F.col("doc_id") % 3 == 0
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    tokens = {r[0]: [*re.findall(r"[^\x20\x09-\x0D]+", (r[1] or "").translate(fold)), None] for r in rows}
    counts = Counter(t for d, ts in tokens.items() if d % 3 for t in ts)
    total = sum(counts.values())
    got = maxent.score(docs, held).collect()
    assert len(got) == len(rows)
    for r in got:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            r.doc_id % 3 == 0, len(own), sum(counts[t] > 0 for t in own), total)
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_empty_table(spark):
    assert maxent.score(frame(spark, odd_documents()).where("false"), F.lit(False)).count() == 0
