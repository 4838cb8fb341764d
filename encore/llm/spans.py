"""Find regular-expression matches with their positions, inside the JVM.

Spark returns matched texts but no positions. Splitting a text by the same expression
gives what lies between matches, and running lengths of both give the positions. They
count code points from 0, with the end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ``before`` holds up to 30 characters between the last match of the same kind and this one.
SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string,before:string>"


def chunks(items: Column) -> Column:
    """A list cut into about as many pieces as each has items."""
    step = F.greatest(F.ceil(F.sqrt(F.size(items))).cast("int"), F.lit(1))
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), step), lambda i: F.slice(items, i, step))


def walk(items: Column, kind: str, step: Callable[..., tuple[Column, Column, Column]],
         view: Callable[[Column, Column], Column] | None = None) -> Column:
    """Go through ``items`` with a running position ``at`` and gather values of type ``kind`` in ``found``.

    ``step`` gets the position and an item and returns the next position, whether a value is
    added, and the value. Adding to a list copies it, so values are gathered piece by piece:
    a text with four times the matches takes about four times as long. ``view`` may work out
    something from a piece's first position and its items; ``step`` then gets it as well.
    """
    none = F.expr(f"cast(array() as array<{kind}>)")

    def piece(state: Column, part: Column) -> Column:
        def over(*seen: Column) -> Column:
            def one(inner: Column, item: Column) -> Column:
                at, some, value = step(inner["at"], item, *seen)
                return F.struct(at.alias("at"), F.when(some, F.array_append(inner["found"], value)).otherwise(inner["found"]).alias("found"))

            return F.aggregate(part, F.struct(state["at"].alias("at"), none.alias("found")), one,
                               lambda s: F.struct(s["at"].alias("at"), F.array_append(state["found"], s["found"]).alias("found")))

        return over() if view is None else F.get(F.transform(F.array(view(state["at"], part)), lambda seen: over(seen)), 0)

    start = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as array<array<{kind}>>)").alias("found"))
    whole = lambda given: F.aggregate(chunks(given), start, piece, lambda s: F.struct(s["at"].alias("at"), F.flatten(s["found"]).alias("found")))
    return F.get(F.transform(F.array(items), whole), 0)  # the list is worked out once


def no_spans() -> Column:
    return F.expr(f"cast(array() as array<{SPAN}>)")


def find_spans(text: Column, pattern: str, kind: str, rank: int, *, near: Column | None = None,
               group: int = 0, keep: Callable[[Column], Column] | None = None) -> Column:
    """Spans of all leftmost, non-overlapping matches, in order.

    ``value`` is the given group of the match, and ``keep`` tells by it which spans stay.
    ``near`` is a cheap test that every text with a match passes; others are not searched.
    ``text`` must not be null.
    """
    between = F.split(text, pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    lists = [between.alias("gap"), whole.alias("match")]
    if group:
        lists.append(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def step(at: Column, x: Column) -> tuple[Column, Column, Column]:
        start = at + F.char_length(x["gap"])
        end = start + F.coalesce(F.char_length(x["match"]), F.lit(0))
        return end, x["match"].isNotNull(), F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                                                     x["value" if group else "match"].alias("value"), F.right(x["gap"], F.lit(30)).alias("before"))

    found = walk(F.arrays_zip(*lists), SPAN, step)["found"]
    if keep is not None:
        found = F.filter(found, lambda s: keep(s["value"]))
    return F.when(text.rlike(pattern) if near is None else near, found).otherwise(no_spans())


def in_order(*lists: Column) -> Column:
    """All spans by start, then rank."""
    return F.array_sort(F.concat(*lists))


def overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def apart_from(spans: Column, others: Column) -> Column:
    """The spans that overlap none of ``others``, which are in order."""
    reach = lambda part: F.struct(F.array_min(F.transform(part, lambda s: s["start"])).alias("start"),
                                  F.array_max(F.transform(part, lambda s: s["end"])).alias("end"), part.alias("part"))
    free = lambda parts: F.filter(spans, lambda s: ~F.exists(parts, lambda p: overlaps(s, p) & F.exists(p["part"], lambda o: overlaps(s, o))))
    return F.when(F.size(others) == 0, spans).otherwise(F.get(F.transform(F.array(F.transform(chunks(others), reach)), free), 0))


def written(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)
