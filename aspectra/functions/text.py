"""Review cleaning as native Spark expressions.

Cleaning runs in four steps, in this order: normalise, split into tokens,
expand slang, remove stop words.  Each step is a Column-to-Column function,
so the whole cleaner stays inside the JVM (no Python round trip) and works
the same way on batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, functions as F

from aspectra.functions.lexicons import SLANG, STOP_WORDS, VIETNAMESE_LETTERS


# Private-use code points carry no letters: input text holding them loses them
# to word breaks either way.
_PRIVATE_USE_START, _PRIVATE_USE_END = 0xE000, 0xF8FF


def _letters_only(text: Column, letters: str) -> Column:
    """Lower-cased text with every run of characters other than a-z and ``letters``
    turned into one space.

    Java's regular expressions test a class of two ranges quickly, but slow
    down several times once a class also lists single letters, and the 67
    Vietnamese letters are single letters.  For the length of the expression
    they are therefore stood in for by a contiguous block of private-use code
    points, so the class is a-z plus one range: about three times faster, with
    the same result."""
    # Spark lower-cases with the full Unicode mapping, which turns the dotted
    # capital I into two code points; map it first so the result matches
    # simple lower-casing.
    lowered = F.lower(F.translate(F.coalesce(text, F.lit("")), "\u0130", "i"))
    extra = "".join(c for c in dict.fromkeys(letters) if not "a" <= c <= "z")
    if not extra:
        return F.regexp_replace(lowered, "[^a-z]+", " ")
    if (len(extra) > _PRIVATE_USE_END - _PRIVATE_USE_START + 1
            or any(_PRIVATE_USE_START <= ord(c) <= _PRIVATE_USE_END for c in extra)):
        raise ValueError("letters to keep must be at most 6,400 and not private-use code points")
    stand_ins = "".join(chr(_PRIVATE_USE_START + i) for i in range(len(extra)))
    cleared = F.regexp_replace(lowered, f"[{chr(_PRIVATE_USE_START)}-{chr(_PRIVATE_USE_END)}]", " ")
    kept = F.regexp_replace(F.translate(cleared, extra, stand_ins), f"[^a-z{stand_ins[0]}-{stand_ins[-1]}]+", " ")
    return F.translate(kept, stand_ins, extra)


def normalize_text(text: Column, letters: str = VIETNAMESE_LETTERS) -> Column:
    """NULL becomes ''; lower-case; every run of non-letters becomes one space; trim.

    Digits, underscores, punctuation, emoji, all whitespace (no-break space
    included) and combining marks separate words.  There is no Unicode
    normalisation, so decomposed accents split words.
    """
    return F.trim(_letters_only(text, letters))


def tokenize(normalized: Column) -> Column:
    """Split normalised text at single spaces; '' gives an empty array."""
    return F.when(normalized == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(normalized, " "))


def _slang_map(slang: Mapping[str, str]) -> Column:
    items = []
    for key, value in slang.items():
        items += [F.lit(key), F.lit(value)]
    return F.create_map(*items)


def expand_slang(tokens: Column, slang: Mapping[str, str] = SLANG) -> Column:
    """Replace each token equal to a slang key by its value, without recursion."""
    if not slang:
        return tokens
    mapping = _slang_map(slang)
    return F.transform(tokens, lambda t: F.coalesce(F.try_element_at(mapping, t), t))


def remove_stopwords(tokens: Column, stop_words: Iterable[str] = STOP_WORDS) -> Column:
    """Drop tokens that are stop words, keeping order and repeats of the rest."""
    stop = [F.lit(w) for w in dict.fromkeys(stop_words)]
    if not stop:
        return tokens
    stop_array = F.array(*stop)
    return F.filter(tokens, lambda t: ~F.array_contains(stop_array, t))


def clean_tokens(text: Column, slang: Mapping[str, str] = SLANG,
                 stop_words: Iterable[str] = STOP_WORDS,
                 letters: str = VIETNAMESE_LETTERS) -> Column:
    """All four cleaning steps: raw text to the model's tokens.

    Equivalent to remove_stopwords(expand_slang(tokenize(normalize_text(text)))),
    arranged so the regular expression runs once per row: the untrimmed text
    is split, and the empty pieces at its ends are dropped together with the
    stop words."""
    pieces = F.split(_letters_only(text, letters), " ")
    expanded = expand_slang(pieces, slang)
    stop = [F.lit(w) for w in dict.fromkeys(stop_words)]
    stop_array = F.array(*stop) if stop else F.array().cast("array<string>")
    return F.filter(expanded, lambda t: (t != F.lit("")) & ~F.array_contains(stop_array, t))


def join_tokens(tokens: Column) -> Column:
    """Tokens joined with one space ('' for none)."""
    return F.array_join(tokens, " ")
