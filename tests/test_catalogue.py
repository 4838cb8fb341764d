"""Merged songs, artist payouts and misspelled songs against reference SQL, laws and brute force."""

from __future__ import annotations

import random
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from encore.operators import merged_songs, misspellings
from encore.plans import catalogue
from helpers import assert_same, duck

SONGS = "song_id string, artist_id string, title string, artist_name string"


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_merged_fact_and_payouts_equal_reference_sql(spark, data_root, data):
    folder = f"{data_root}/{data}"
    assert_same(catalogue.merge_duplicate_songs(spark, folder), duck(folder), catalogue.MERGE_DUPLICATE_SONGS_SQL)
    assert_same(catalogue.artist_payout_shares(spark, folder), duck(folder), catalogue.ARTIST_PAYOUT_SHARES_SQL)


def test_songs_merge_through_chains(spark):
    rows = [("c", "9", "one", "x"), ("b", "8", "one", "x"), ("b", "7", "two", "x"), ("a", "6", "two", "x"), ("a", "5", "three", "y"),
            ("d", "1", "ONE", "x"), ("e", None, "one", "x"), (None, "1", "one", "x"), ("f", "1", None, "x"), ("c", "9", "one", "x")]
    found = merged_songs.merged_song_ids(spark.createDataFrame(rows, SONGS)).collect()
    assert sorted(map(tuple, found)) == [("a", "a", "5"), ("b", "a", "5"), ("c", "a", "5"), ("d", "d", "1")]
    assert merged_songs.merged_song_ids(spark.createDataFrame([], SONGS)).count() == 0


def test_subscriptions_add_up_to_paying_listeners(spark):
    nov, dec = 1_763_000_000_000, 1_765_000_000_000
    plays = [(nov, 1, "paid", "a"), (nov + 1, 1, " PAID", "a"), (nov + 2, 1, "paid", "b"), (nov, 2, "paid", "b"), (nov, 3, "free", "a"),
             (nov, 3, None, "a"), (dec, 1, "paid", "a")]
    found = merged_songs.artist_payout_shares(spark.createDataFrame(plays, "start_time long, user_id int, level string, artist_id string")).collect()
    assert sorted((str(r.month_start), r.artist_id, r.plays, r.listeners, round(r.subscriptions, 9)) for r in found) == [
        ("2025-11-01", "a", 2, 1, round(2 / 3, 9)), ("2025-11-01", "b", 2, 2, round(4 / 3, 9)), ("2025-12-01", "a", 1, 1, 1.0)]


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _plain(text: str) -> str:
    return " ".join(unicodedata.normalize("NFC", text).split()).lower()


def _nearest(wrong, right):
    """Distances of all pairs, computed one by one."""
    best = defaultdict(list)
    for song, artist in wrong:
        for title, name in right:
            texts = [_plain(t) for t in (song, title, artist, name)]
            if abs(len(texts[0]) - len(texts[1])) + abs(len(texts[2]) - len(texts[3])) <= 2:
                n = _edits(*texts[:2]) + _edits(*texts[2:])
                if n <= 2:
                    best[song, artist].append((n, title, name))
    return sorted((*pair, title, name, n) for pair, found in best.items() for n, title, name in found if n == min(found)[0])


def test_suggestions_equal_the_distances_of_all_pairs(spark):
    rng = random.Random(11)

    def text() -> str:
        return "".join(rng.choice("abé😀 ") for _ in range(rng.randrange(8)))

    wrong, right = ({(text(), text()) for _ in range(250)} for _ in range(2))
    wrong |= {("", ""), (" A  b", "B"), ("x" * 300 + "y", "Long"), ("éa", "a")}
    right |= {("a", ""), ("a B ", "b"), ("x" * 299, "long"), ("éA", "a")}
    found = misspellings.suggest_songs(spark.createDataFrame(sorted(wrong), "song string, artist string"),
                                       spark.createDataFrame([*sorted(right), *sorted(right), (None, "a"), ("a", None)], "title string, artist_name string"))
    assert sorted((r.song, r.artist, r.title, r.artist_name, r.edits) for r in found.collect()) == _nearest(wrong, right)


def test_suggestions_for_stored_plays(spark, data_root):
    folder = f"{data_root}/odd"
    found = catalogue.misspelled_song_suggestions(spark, folder)
    con = duck(folder)
    usable = "title IS NOT NULL AND artist_name IS NOT NULL"
    right = set(con.sql(f"SELECT title, artist_name FROM staged_songs WHERE {usable} AND song_id IS NOT NULL AND artist_id IS NOT NULL").fetchall())
    plays = {(s, a): n for s, a, n in con.sql(f"""
        SELECT song, artist, count(*) FROM staged_events WHERE page = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL AND song IS NOT NULL
        AND artist IS NOT NULL AND (song, artist) NOT IN (SELECT (title, artist_name) FROM staged_songs WHERE {usable}) GROUP BY ALL""").fetchall()}
    rows = found.collect()
    assert rows and sorted(tuple(r)[:5] for r in rows) == _nearest(plays, right)
    assert all(r.plays == plays[r.song, r.artist] for r in rows)
    assert found.groupBy("song", "artist", "title", "artist_name").count().where(F.col("count") > 1).isEmpty()
