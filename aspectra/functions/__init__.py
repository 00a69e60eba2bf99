"""Column-level building blocks: text cleaning, code decoding and labels."""
