"""From raw documents to packed sequences: each stage reaches the result."""

import random

import corpus_pipeline
from tests.llm.rows import SCHEMA, prose


def test_packed_sequences_follow_the_source_mix(spark):
    # Made-up documents of a large and a small source, which weigh 3 to 1 in the mix while both last.
    rng = random.Random(8)
    rows = [(i, prose(rng, 60), "en", "small" if i % 10 == 0 else "large", 0, i, "id") for i in range(8000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = corpus_pipeline.mixed_sources(spark, docs, "").localCheckpoint()
    packed = corpus_pipeline.packed_sequences(spark, mixed, "").collect()
    order = [r.doc_id % 10 == 0 for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset))]
    assert len(order) == 8000
    assert 0.2 < sum(order[:2400]) / 2400 < 0.3
    assert sum(order[4000:]) < 20
