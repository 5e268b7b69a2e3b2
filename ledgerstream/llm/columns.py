"""Column expressions that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A run of characters other than ASCII white space, for Java and Python.
WORD = r"[^ \t-\r]+"

_TOTALS_BLOCK = 1000


def whole_text(text: str) -> Column:
    """The text column, null read as empty."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    A column named inside a lambda is computed again for every element when
    the optimizer merges projections; a bound lambda variable is not.
    """
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text in order; none for an empty text."""
    return F.array_remove(F.split(text, r"[ \t-\r]+", -1), "")


def running_totals(numbers: Column) -> Column:
    """The sum of each element of an int array and all before it.

    Totals are built in blocks, so that the copying done by array appends
    stays small for arrays of any length.
    """
    empty = F.array().cast("array<int>")

    def totals(values: Column) -> Column:
        return F.aggregate(
            values, empty,
            lambda done, x: F.concat(done, F.array(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)) + x)))

    def from_blocks(blocks: Column) -> Column:
        sums = F.transform(blocks, lambda b: F.try_element_at(b, F.lit(-1)))
        return let(totals(sums), lambda ends: F.flatten(F.transform(
            blocks, lambda b, k: F.transform(
                b, lambda x: x + F.when(k > 0, F.get(ends, k - 1)).otherwise(0)))))

    return let(numbers, lambda xs: F.when(F.size(xs) == 0, empty).otherwise(let(
        F.transform(
            F.sequence(F.lit(0), F.floor((F.size(xs) - 1) / _TOTALS_BLOCK).cast("int")),
            lambda k: totals(F.slice(xs, k * _TOTALS_BLOCK + 1, F.lit(_TOTALS_BLOCK)))),
        from_blocks)))


def matches(text: Column, pattern: str) -> Column:
    """All matches of a Java pattern, leftmost first, without overlaps.

    An array of (start, end, value, before): code point offsets, the matched text, and
    up to 400 characters before it, from behind the third last match on.  The pattern
    must not match the empty string.
    """
    fields = "array<struct<start:int,end:int,value:string,before:string>>"

    def located(found: Column) -> Column:
        return let(F.split(text, pattern, -1), lambda gaps: let(
            running_totals(F.transform(
                found, lambda m, k: F.length(m) + F.length(F.get(gaps, k)))),
            lambda ends: F.transform(found, lambda m, k: F.struct(
                (F.get(ends, k) - F.length(m)).alias("start"),
                F.get(ends, k).alias("end"),
                m.alias("value"),
                F.right(F.concat_ws("", F.get(gaps, k - 2), F.get(found, k - 2), F.get(gaps, k - 1), F.get(found, k - 1),
                                    F.get(gaps, k)), F.lit(400)).alias("before")))))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(
        F.size(found) == 0, F.array().cast(fields)).otherwise(located(found).cast(fields)))


def span_text(spans: Column, kinds: tuple[str, ...]) -> Column:
    """An array of (start, kind, end) as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
