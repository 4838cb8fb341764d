"""Catalogue songs that a misspelled title and artist most likely meant.

At most two edits in both texts together leave three cases: the title is right, the artist
is right, or each has one edit. A text with k edits still holds one of k + 1 pieces of the
right text unchanged, moved by k places at most. Keys made of one exact text and a piece of
the other, or of one piece of each, therefore meet for every pair in question. The edit
distance is computed for those pairs only, and a popular artist or title makes no hot key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import match_key

MOST_EDITS = 2


def _piece(text: Column, length: Column, number: int, edits: int, moved: int = 0) -> Column:
    """Hash of one of the ``edits + 1`` pieces that a text of this length has, read ``moved`` places on; NULL outside."""
    start = F.floor(length * number / (edits + 1)).cast("int")
    size = F.floor(length * (number + 1) / (edits + 1)).cast("int") - start
    inside = (length >= 0) & (start + moved >= 0) & (start + moved + size <= F.char_length(text))
    return F.when(inside, F.xxhash64(length, F.lit(number), text.substr(start + moved + 1, size)))


def held_pieces(text: Column, edits: int) -> Column:
    """The pieces of a right text."""
    return F.array(*[_piece(text, F.char_length(text), i, edits) for i in range(edits + 1)])


def sought_pieces(text: Column, edits: int) -> Column:
    """Every piece that a right text within ``edits`` of this one may share with it.

    Some unchanged piece i has at most i edits before it and at most ``edits - i`` behind it,
    which bounds how far it moved, counted from either end."""
    found = [_piece(text, F.char_length(text) - longer, i, edits, moved)
             for longer in range(-edits, edits + 1) for i in range(edits + 1)
             for moved in range(max(-i, longer - edits + i), min(i, longer + edits - i) + 1)]
    return F.array_distinct(F.array_compact(F.array(*found)))


def _keys(title: str, artist: str, pieces: Callable[[Column, int], Column]) -> Column:
    t, a = F.col(title), F.col(artist)
    right_title = F.transform(pieces(a, MOST_EDITS), lambda p: F.xxhash64(F.lit(0), t, p))
    right_artist = F.transform(pieces(t, MOST_EDITS), lambda p: F.xxhash64(F.lit(1), a, p))
    one_each = F.flatten(F.transform(pieces(t, 1), lambda p: F.transform(pieces(a, 1), lambda q: F.xxhash64(F.lit(2), p, q))))
    return F.explode(F.array_distinct(F.concat(right_title, right_artist, one_each)))


def suggest_songs(unmatched: DataFrame, catalogue: DataFrame) -> DataFrame:
    """For each (song, artist) of ``unmatched``, the (title, artist_name) of ``catalogue`` with the fewest edits.

    Case, Unicode composition and stray white space count as no edit. Ties are all returned; pairs
    with nothing within two edits give no row. Other columns of ``unmatched`` are kept."""
    wrong = unmatched.withColumn("_song", match_key("song")).withColumn("_artist", match_key("artist"))
    right = (catalogue.select("title", "artist_name").dropna().distinct()
             .withColumn("_title", match_key("title")).withColumn("_name", match_key("artist_name")))
    sought = wrong.select("_song", "_artist").distinct().withColumn("_key", _keys("_song", "_artist", sought_pieces))
    held = right.select("_title", "_name").distinct().withColumn("_key", _keys("_title", "_name", held_pieces))
    in_song = F.levenshtein("_song", "_title", MOST_EDITS)
    in_artist = F.levenshtein("_artist", "_name", MOST_EDITS)  # -1: more edits than that
    close = (sought.join(held, "_key").where((in_song >= 0) & (in_artist >= 0) & (in_song + in_artist <= MOST_EDITS))
             .select("_song", "_artist", "_title", "_name", (in_song + in_artist).alias("edits")).distinct())
    fewest = F.min("edits").over(Window.partitionBy("_song", "_artist"))
    best = close.withColumn("_fewest", fewest).where("edits = _fewest").drop("_fewest")
    return wrong.join(best, ["_song", "_artist"]).join(right, ["_title", "_name"]).drop("_song", "_artist", "_title", "_name")
