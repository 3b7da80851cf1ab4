"""Column expressions shared by the operators that run on built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

#: White space between words: the space and the control characters tab to carriage return.
SPACE = "[\\x20\\x09-\\x0D]+"

_BLOCK = 256


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, b: a + b)


def totals_before(numbers: Column) -> Column:
    """For each element of an array of longs, the sum of those before it.
    Works in blocks, so that long arrays don't take quadratic time."""
    inside = lambda block: F.transform(block, lambda _, i: total(F.slice(block, F.lit(1), i)))

    def joined(blocks: Column, sums: Column) -> Column:
        return F.flatten(F.transform(blocks, lambda block, b: let(
            total(F.slice(sums, F.lit(1), b)), lambda before: F.transform(inside(block), lambda x: x + before))))

    starts = F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / _BLOCK).cast("int"))
    blocks = F.transform(starts, lambda b: F.slice(numbers, b * _BLOCK + 1, F.lit(_BLOCK)))
    split = let(blocks, lambda x: let(F.transform(x, total), lambda sums: joined(x, sums)))
    return F.when(F.size(numbers) <= _BLOCK, inside(numbers)).otherwise(split)


def words(text: Column) -> Column:
    """Words of a text, in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")
