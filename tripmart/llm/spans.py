"""Places of regular-expression matches in a text, found inside Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters kept of the text before and after a match.
CONTEXT = 40
#: Matches placed together. Growing an array copies it, so short ones are grown and then joined.
RUN = 256


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def find_spans(text: Column, pattern: str, accept: Callable[[Column], Column]) -> Column:
    """The accepted non-overlapping matches from left to right: an array of (start, end, value, before, after).

    start and end count code points, end exclusive. `before` and `after` hold up to
    CONTEXT characters between the match and its neighbouring matches. The pattern
    must not match the empty string, and its groups should be possessive, as
    backtracking over a long text can exhaust the regex engine.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    parts = F.arrays_zip(found.alias("value"), F.slice(gaps, 1, F.size(found)).alias("before"), F.slice(gaps, 2, F.size(found)).alias("after"))
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string,after:string>>")

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["before"])
        end = start + F.length(part["value"])
        span = F.struct(
            start.alias("start"),
            end.alias("end"),
            part["value"].alias("value"),
            F.right(part["before"], F.lit(CONTEXT)).alias("before"),
            F.left(part["after"], F.lit(CONTEXT)).alias("after"),
        )
        spans = F.when(accept(part["value"]), F.array_append(done["spans"], span)).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    def runs(parts: Column) -> Column:
        def place(done: Column, first: Column) -> Column:
            begin = F.struct(done["at"].alias("at"), none.alias("spans"))
            run = F.aggregate(F.slice(parts, first, F.lit(RUN)), begin, step)
            return let(run, lambda r: F.struct(r["at"].alias("at"), F.array_append(done["runs"], r["spans"]).alias("runs")))

        firsts = F.sequence(F.lit(1), F.greatest(F.size(parts), F.lit(1)), F.lit(RUN))
        start = F.struct(F.lit(0).alias("at"), F.slice(F.array(none), 1, 0).alias("runs"))
        return F.flatten(F.aggregate(firsts, start, place, lambda done: done["runs"]))

    return let(parts, runs)


def overlaps_any(span: Column, blocks: Column) -> Column:
    """Whether a span shares a character with any in `blocks`, as made by `in_blocks`."""
    near = lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"])
    return F.exists(blocks, lambda b: near(b) & F.exists(b["spans"], near))


def in_blocks(spans: Column) -> Column:
    """Spans in blocks of neighbours (start, end, spans), so that a search can pass over most of them."""

    def block(ordered: Column, first: Column) -> Column:
        own = F.slice(ordered, first, F.lit(RUN))
        end = F.array_max(F.transform(own, lambda s: s["end"]))
        return let(own, lambda o: F.struct(F.get(o, F.lit(0))["start"].alias("start"), end.alias("end"), o.alias("spans")))

    firsts = lambda ordered: F.sequence(F.lit(1), F.greatest(F.size(ordered), F.lit(1)), F.lit(RUN))
    return let(F.array_sort(spans), lambda ordered: F.transform(firsts(ordered), lambda first: block(ordered, first)))
