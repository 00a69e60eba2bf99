"""Expressions over sentiment codes and class scores."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from aspectra.config import CODE_NAMES


def code_label(code: Column) -> Column:
    """Display name of a code; NULL for unknown codes and NULL."""
    mapping = F.create_map(*[x for k, v in CODE_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, code)


def head_code(head: Column) -> Column:
    """Code of one head's class scores: first maximal position (0-based) minus 1."""
    return (F.array_position(head, F.array_max(head)) - 2).cast("int")


def decode_heads(scores: Column) -> Column:
    """8 x 4 class scores to 8 codes; NULL scores give NULL."""
    return F.transform(scores, head_code)


def valid_code(code: Column) -> Column:
    """True when a label is one of the four codes -1..2."""
    return code.isNotNull() & code.between(-1, 2)
