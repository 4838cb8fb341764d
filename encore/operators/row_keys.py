"""The column combinations that identify a row of a table without declared keys.

Two different rows show a set of columns in which they differ, and every key has to contain
one of these columns. The smallest sets that meet all differences known so far are the
candidates. One Spark job groups the rows by every candidate; where a group holds two rows,
their difference is new and rules the candidate out. Once no candidate fails, the candidates
are exactly the minimal keys. Only sets of columns reach the driver, never rows.

Two rows that agree on a candidate also agree on the columns that all candidates share. So
the rows are first grouped by these alone, and only rows that are not alone in their group
are grouped by every candidate. A look at a small part of a large table finds most
differences, and with them the shared columns, beforehand; the whole table then decides.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored

# A first look takes about this many rows for each of the most varied columns.
FIRST_LOOK_ROWS = 50_000


def smallest_hitting_sets(differences: Iterable[frozenset[str]]) -> set[frozenset[str]]:
    """All minimal sets that share an element with each of the given ones."""
    found = {frozenset()}
    for difference in sorted(set(differences), key=len):
        hit = {s for s in found if s & difference}
        all_hit = hit | {s | {c} for s in found - hit for c in difference}
        found = {s for s in all_hit if not any(smaller < s for smaller in all_hit)}
    return found


def _differences(rows: DataFrame, candidates: Iterable[frozenset[str]]) -> set[frozenset[str]]:
    """Columns in which two rows differ that agree on all columns of some candidate."""
    whole = F.struct(*rows.columns)
    groups = (rows.groupingSets([sorted(c) for c in candidates], *rows.columns)
              .agg(F.count(F.lit(1)).alias("_n"), F.min(whole).alias("_a"), F.max(whole).alias("_b")).where("_n > 1"))
    differ = F.array_compact(F.array(*[F.when(~F.equal_null(F.col("_a")[c], F.col("_b")[c]), c) for c in rows.columns]))
    return {frozenset(r.differ) for r in groups.select(differ.alias("differ")).distinct().collect()}


def _alike(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """The rows that agree with another one on all of ``columns``."""
    columns = sorted(columns)
    shared = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*[F.col(c).alias(f"_{c}") for c in columns])
    return rows.join(shared, reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]), "left_semi")


def _first_look(rows: DataFrame, size: int) -> DataFrame | None:
    """All rows that hold some of the values of the most varied columns, or None for a small
    table. Rows that hardly differ share most values, so they are found together."""
    counts = rows.agg(F.count(F.lit(1)).alias("_n"), *[F.approx_count_distinct(c).alias(c) for c in rows.columns]).first().asDict()
    parts = counts.pop("_n") // size
    varied = sorted(counts, key=counts.get, reverse=True)[:4]
    some = [F.col(c).isNotNull() & (F.pmod(F.xxhash64(c), F.lit(parts)) == 0) for c in varied]
    return rows.where(reduce(or_, some)) if parts > len(varied) else None


def _all_differences(rows: DataFrame, known: set[frozenset[str]]) -> set[frozenset[str]]:
    """``known`` and so many more differences that the smallest sets meeting them are keys of ``rows``."""
    known, passed, shared = set(known), set(), frozenset()
    while True:
        candidates = smallest_hitting_sets(known)
        # Later candidates contain earlier ones, so the shared columns only grow.
        if frozenset.intersection(*candidates) > shared:
            shared = frozenset.intersection(*candidates)
            rows = stored(_alike(rows, shared), "alike-rows")
        new = _differences(rows, candidates - passed) if candidates - passed else set()
        if not new:
            return known
        known |= new
        passed |= {c for c in candidates if all(c & d for d in new)}


def minimal_keys(table: DataFrame) -> list[list[str]]:
    """Every minimal key over the distinct rows of ``table``, columns in the table's order.

    NULLs equal each other and text is compared exactly. A table with fewer than two distinct
    rows has the empty key."""
    rows = stored(table.distinct(), "distinct-rows")
    look = _first_look(rows, FIRST_LOOK_ROWS)
    part = rows if look is None else stored(look, "first-look")
    # Rows that differ in one column only show at once which columns no key can spare.
    known = _differences(part, [frozenset(rows.columns) - {c} for c in rows.columns])
    if look is not None:
        known = _all_differences(part, known)
    return sorted([c for c in rows.columns if c in key] for key in smallest_hitting_sets(_all_differences(rows, known)))
