"""Made-up documents for tests: odd rows, copies, shared passages and clashing column names."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, length long, id string"


def prose(rng: random.Random, n: int, vocabulary: int = 4000) -> str:
    """Random made-up words, with a line break now and then."""
    return " ".join(f"w{rng.randrange(vocabulary)}" + "\n" * (rng.random() < 0.02) for _ in range(n))


def odd_documents(seed: int = 5) -> list[tuple]:
    rng = random.Random(seed)
    base = prose(rng, 400)
    texts = [None, "", " ", "\n\n", "a", "one two", "It's «été» — naïve,\n\nOK?  <|endoftext|>\t\x1c 漢字 x y", base, base,
             base + " tail", base.upper(), prose(rng, 12000), "same " * 3000, "x" * 5000]
    texts += [prose(rng, rng.randrange(1, 300)) for _ in range(30)]
    ids = [*range(len(texts))]
    rng.shuffle(ids)
    return [(7 * i, t, None if i % 3 else "en", None if i % 5 == 0 else "s1", None if t is None else len(t), i, "id")
            for i, t in zip(ids, texts)]


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
