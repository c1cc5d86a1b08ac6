"""Positions of pattern matches, as column expressions.

A span is a struct of start and end in code points (end exclusive), the rank
and name of its kind, and the matched text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256

SPANS = "array<struct<start:int,rank:int,kind:string,end:int,value:string>>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), use)[0]


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, x: a + x)


def matches(text: Column, pattern: Column, kind: str, rank: int) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` in ``text``, in order; none for null.

    The text between matches and the matches themselves give the lengths to
    add up.  Sums run over blocks of ``BLOCK`` matches first, so thousands of
    matches in one text stay cheap.  A pattern must not match the empty text.
    """

    def place(parts: Column) -> Column:
        gaps, hits = parts["gaps"], parts["hits"]
        lengths = F.zip_with(gaps, hits, lambda g, h: F.length(g) + F.coalesce(F.length(h), F.lit(0)))
        blocks = lambda n: F.sequence(F.lit(0), F.floor((F.size(n) - 1) / BLOCK).cast("int"))
        return let(lengths, lambda n: let(
            F.transform(blocks(n), lambda b: total(F.slice(n, b * BLOCK + 1, F.lit(BLOCK)))),
            lambda sums: let(
                F.transform(blocks(n), lambda b: total(F.slice(sums, F.lit(1), b))),
                lambda before: F.transform(hits, lambda hit, i: let(
                    before[F.floor(i / BLOCK).cast("int")]
                    + total(F.slice(n, F.floor(i / BLOCK).cast("int") * BLOCK + 1, i % BLOCK))
                    + F.length(gaps[i]),
                    lambda start: F.struct(
                        start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                        (start + F.length(hit)).alias("end"), hit.alias("value")),
                )),
            ),
        ))

    parts = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("hits"))
    return F.when(F.rlike(text, pattern), let(parts, place)).otherwise(F.array().cast(SPANS)).cast(SPANS)


def matches_of(text: Column, patterns: dict[str, str], valid: dict[str, Callable[[Column], Column]]) -> Column:
    """Matches of each kind that its check accepts, by start and then in the order of ``patterns``."""

    def accepted(kind: str, rank: int) -> Column:
        return F.filter(matches(text, F.lit(patterns[kind]), kind, rank), lambda s: valid[kind](s["value"]))

    return F.array_sort(F.concat(*(accepted(kind, rank) for rank, kind in enumerate(patterns)))).cast(SPANS)


def apart_from(spans: Column, others: Column) -> Column:
    """Those spans that overlap none of the others."""
    return F.filter(spans, lambda s: ~F.exists(others, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas in order."""
    said = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(said, ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
