"""Array expressions from built-in functions that stay fast on very long arrays and texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonecraft.functions.values import let

# Characters of the pieces in which a text is cut to read parts of it.
PIECE = 4096


def _fold_before(values: Column, start: Column, add: Callable[[Column, Column], Column]) -> Column:
    zero = F.struct(start.alias("at"), F.array().cast("array<int>").alias("before"))
    return F.aggregate(values, zero, lambda state, v: F.struct(
        add(state["at"], v).alias("at"), F.concat(state["before"], F.array(state["at"])).alias("before")))["before"]


def running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """For each int of an array, all ints before it added up with ``add`` (0 for the first).

    A fold copies the array it builds at each step.  So the values are folded in
    groups of about the square root of their number, which start from the totals
    of the groups before them.
    """
    def in_groups(v: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(v))).cast("int")
        groups = F.transform(F.sequence(F.lit(1), F.size(v), size), lambda i: F.slice(v, i, size))
        return let(groups, lambda g: F.flatten(F.zip_with(
            g, _fold_before(F.transform(g, lambda x: F.aggregate(x, F.lit(0), add)), F.lit(0), add),
            lambda group, start: _fold_before(group, start, add))))

    return let(values, lambda v: F.when(F.size(v) > 0, in_groups(v)).otherwise(F.array().cast("array<int>")))


def pieces(text: Column) -> Column:
    """The text in pieces, for ``part``."""
    return F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{PIECE}}}+"), F.lit(0))


def entries(values: Column, first: Column, last: Column) -> Column:
    """The entries from ``first`` to ``last`` (from 0) that an array has.  ``slice`` would copy the whole array."""
    return F.transform(F.sequence(F.greatest(first, F.lit(0)), F.greatest(F.least(last, F.size(values) - 1), F.greatest(first, F.lit(0)))),
                       lambda i: F.get(values, i))


def part(cut: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` (from 0) to before ``end`` of a text given as its pieces.

    Taking a substring of the whole text would count characters from its start.
    """
    first = F.floor(start / PIECE).cast("int")
    own = F.array_join(entries(cut, first, F.floor(end / PIECE).cast("int")), "")
    return F.substring(own, start - first * PIECE + 1, F.greatest(end - start, F.lit(0)))
