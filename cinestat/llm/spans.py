"""Positions of pattern matches in a text, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from cinestat.llm.common import let

SPANS = "array<struct<start: bigint, end: bigint, kind: string, value: string>>"


def match_spans(text: Column, pattern: str | Column, kind: str) -> Column:
    """Leftmost, non-overlapping matches as (start, end, kind, value), in code
    points with the end exclusive. ``pattern``, one for all rows or a column,
    must not match empty text.

    The text between matches comes from splitting at them; the lengths of
    both, added up, give the positions.
    """
    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["between"])
        end = start + F.length(piece["value"])
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(F.struct(
            start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), piece["value"].alias("value")))).alias("spans"))

    none = F.array().cast(SPANS)

    def place(found: Column) -> Column:
        between = F.split(text, pattern, -1)
        pieces = F.zip_with(F.slice(between, 1, F.size(found)), found,
                            lambda b, v: F.struct(b.alias("between"), v.alias("value")))
        begin = F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("spans"))
        return F.aggregate(pieces, begin, step, lambda s: s["spans"])

    # Most texts have no match, and the split is only made where one is.
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
               lambda found: F.when(F.size(found) > 0, place(found)).otherwise(none))


def in_order(spans: Column, kinds: list[str]) -> Column:
    """Spans by start, then by the place of their kind in ``kinds``."""
    place = F.array(*map(F.lit, kinds))
    keyed = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(place, s["kind"]).alias("place"), s.alias("span")))
    return F.array_sort(keyed)["span"]


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
