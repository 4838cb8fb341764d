"""License scans: a positional index of rare words over license texts.

License texts are kept as passages, so a change in one doesn't shift the words of the next.
Each passage has a key phrase that must stand in a file in full, and is indexed by the two
words of that phrase that are rarest in the scanned files. Every place of an indexed word in
a file tells where the passage would have to begin; beginnings that both words agree on are
candidates, and there all words of the passage are compared at their relative places. So no
passage is missed, whatever else the file holds.
Short license names are found as phrases in any case.
All steps are DataFrame functions; only word counts of the index leave the executors.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: License names and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Passages of license texts: label, key phrase, words.
NOTICES = [
    ("agpl", "gnu affero general public license", "it under the terms of the gnu affero general public license as published by the free software foundation"),
    ("apache", "apache license", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("apache", "without warranties or conditions of any kind", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied"),
    ("boost", "any person or organization obtaining a copy", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("bsd", "source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("bsd", "redistributions of source code must retain", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    ("bsd", "redistributions in binary form must reproduce", "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution"),
    ("cc-by", "creative commons attribution", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc0", "waived all copyright and related or neighboring rights", "to the extent possible under law the person who associated cc0 with this work has waived all copyright and related or neighboring rights to this work"),
    ("epl", "eclipse public license", "this program and the accompanying materials are made available under the terms of the eclipse public license"),
    ("gpl", "free software foundation", "it under the terms of the gnu general public license as published by the free software foundation"),
    ("isc", "and or distribute this software", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "gnu lesser general public license", "it under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "included in all copies or substantial portions", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("mpl", "mozilla public license", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "free and unencumbered software", "this is free and unencumbered software released into the public domain"),
    ("unlicense", "dedicate any and all copyright interest", "the author or authors of this software dedicate any and all copyright interest in the software to the public domain"),
    ("zlib", "held liable for any damages arising from the use", "in no event will the authors be held liable for any damages arising from the use of this software"),
    ("zlib", "must not be misrepresented", "the origin of this software must not be misrepresented you must not claim that you wrote the original software"),
]

#: The share of a notice's words that must agree.
LEAST = 0.7


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def texts_array(words: list[str]) -> Column:
    return F.split(F.lit(" ".join(words)), " ")


def rare_words(files: DataFrame) -> list[tuple[str, str]]:
    """The two words of each notice's key phrase that stand in the fewest files (column ``words``)."""
    vocabulary = sorted({w for _, key, _ in NOTICES for w in key.split()})
    rows = (files.select(F.explode(F.array_intersect("words", texts_array(vocabulary))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect())
    times = dict.fromkeys(vocabulary, 0) | {r.word: r.n for r in rows}
    return [tuple(sorted(set(key.split()), key=lambda w: (times[w], w))[:2]) for _, key, _ in NOTICES]


def phrase_places(words: Column, phrase: str) -> Column:
    """Where the phrase's words stand one after the other (word numbers from 0)."""
    parts = phrase.split()
    here = lambda i: F.forall(F.array(*[F.struct(F.lit(k).alias("k"), F.lit(w).alias("w")) for k, w in enumerate(parts)]),
                              lambda p: F.get(words, i + p["k"]) == p["w"])
    start = lambda i: (F.get(words, i) == parts[0]) & F.coalesce(here(i), F.lit(False))
    places = F.filter(F.sequence(F.lit(0), F.size(words) - 1), start)
    possible = F.array_contains(words, parts[0]) & F.array_contains(words, parts[-1])
    return F.when(possible, places).otherwise(F.expr("cast(array() as array<int>)"))


def notice_matches(words: Column, rare: list[tuple[str, str]]) -> Column:
    """array<struct<label, score>> of the notices found, score being the share of words that agree."""
    key_from = [len(notice[: notice.index(key)].split()) for _, key, notice in NOTICES]
    postings = [F.array(*[F.struct(F.lit(pair[i]).alias("word"), F.lit(n).alias("notice"), F.lit(key_from[n] + NOTICES[n][1].split().index(pair[i])).alias("place"))
                          for n, pair in enumerate(rare)]) for i in range(2)]
    notices = F.array(*[F.struct(F.lit(label).alias("label"), texts_array(notice.split()).alias("words"),
                                 F.lit(key_from[n]).alias("key_from"), F.lit(len(key.split())).alias("key_words"))
                        for n, (label, key, notice) in enumerate(NOTICES)])
    # Only files that hold all words of a key phrase are searched.
    keys = [sorted(set(key.split())) for _, key, _ in NOTICES]
    present = F.array_intersect(texts_array(sorted({w for key in keys for w in key})), words)
    possible = F.exists(F.array(present), lambda p: reduce(or_, [reduce(and_, [F.array_contains(p, w) for w in key]) for key in keys]))

    # A notice and the place where it would begin, as one number; beginnings may lie before the text.
    def begins(entries: Column, indexed: list[str]) -> Column:
        places = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.get(words, i).isin(indexed))
        return F.flatten(F.transform(places, lambda i: F.transform(
            F.filter(entries, lambda e: e["word"] == F.get(words, i)),
            lambda e: e["notice"].cast("long") * (1 << 32) + i - e["place"] + 1000)))

    agreed = F.array_intersect(*[begins(entries, sorted({pair[i] for pair in rare})) for i, entries in enumerate(postings)])

    def judge(code: Column) -> Column:
        notice, begin = F.get(notices, F.floor(code / (1 << 32)).cast("int")), (code % (1 << 32)).cast("int") - 1000
        agree = F.transform(notice["words"], lambda w, k: F.coalesce(F.when(begin + k >= 0, F.get(words, begin + k)) == w, F.lit(False)))
        key = F.forall(F.slice(agree, notice["key_from"] + 1, notice["key_words"]), lambda a: a)
        share = F.size(F.filter(agree, lambda a: a)) / F.size(agree)
        return F.struct(notice["label"].alias("label"), F.when(key, share).otherwise(0.0).alias("score"))

    return F.when(possible, F.filter(F.transform(agreed, judge), lambda m: m["score"] >= LEAST)).otherwise(
        F.expr("cast(array() as array<struct<label:string,score:double>>)"))


def find_licenses(docs: DataFrame, *, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``row`` (the kept columns), ``n_words``, ``phrases`` (array of label and place, a word
    number) and ``notices`` (array of label and score).

    Null and empty texts have no words and no licenses.
    """
    keep = docs.columns if keep is None else keep
    files = docs.select(F.struct(*[docs[c] for c in keep]).alias("row"), words_of(F.coalesce(docs[text_col].cast("string"), F.lit(""))).alias("words"))
    rare = rare_words(files.select("words"))
    words = F.col("words")

    def labelled(phrase: str) -> Column:
        return F.transform(phrase_places(words, phrase), lambda i: F.struct(F.lit(PHRASES[phrase]).alias("label"), i.alias("place")))

    phrases = F.concat(*map(labelled, PHRASES))
    return files.select("row", F.size("words").cast("long").alias("n_words"), phrases.alias("phrases"), notice_matches(words, rare).alias("notices"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document, from names and from notices."""
    found = find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"), keep=["doc_id"])
    places = F.transform("phrases", lambda p: p["place"].cast("long"))
    listed = lambda labels: F.concat_ws(",", F.array_sort(F.array_distinct(labels)))
    return found.select("row.doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
                        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
                        listed(F.col("phrases.label")).alias("base_labels"),
                        listed(F.concat("phrases.label", "notices.label")).alias("labels"),
                        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.score"), F.lit(0.0))).alias("score"))
