"""Personal data spans against a plain statement of the strict formats. All values are made up."""

from __future__ import annotations

import re
import time

import pytest
from pyspark.sql import functions as F

from encore.llm import personal_data
from encore.llm.spans import written

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]
            found += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}")] if good else []
    return ",".join(f[2] for f in sorted(found))


TEXTS = ["3000000000.1.1.1 and 0000000255.1.1.1, 256.1.1.1 1.2.3.4.5", "a@b.c, x@y ü@é.de é@b.co.uk.", "4111 1111 1111 1111 or 4111-1111-1111-1112",
         "+49 (30) 1234567, +1 2 3", "", None, "\U0001f600 me@home.org \U0001f600 10.0.0.1"]


def test_strict_spans_and_masks(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    found = personal_data.find_personal_data(df).select("row.doc_id", written(F.col("strict")).alias("s")).collect()
    assert {r.doc_id: r.s for r in found} == {i: plain_spans(t or "") for i, t in enumerate(TEXTS)}
    clean = {r.doc_id: r.text for r in personal_data.mask_personal_data(df).collect()}
    assert clean[5] is None and clean[4] == "" and clean[6] == "\U0001f600 <email> \U0001f600 <ip>"


@pytest.mark.parametrize("data", ["odd", "sf0.001"])
def test_strict_spans_of_documents(spark, data_root, data):
    docs = spark.read.parquet(f"{data_root}/{data}/documents.parquet")
    want = {(r.doc_id, plain_spans(r.text or "")) for r in docs.collect()}
    found = personal_data.find_personal_data(docs, keep=["doc_id"]).select("row.doc_id", written(F.col("strict")).alias("s"))
    assert {tuple(r) for r in found.collect()} == want


def test_time_follows_the_number_of_matches(spark):
    def seconds(n):
        df = spark.createDataFrame([(" ".join(f"user{i}@mail.example 555-{i:07d}" for i in range(n)),)], "text string")
        begin = time.monotonic()
        assert personal_data.mask_personal_data(df).first().text.count("<email>") == n
        return time.monotonic() - begin

    seconds(100)
    assert seconds(8000) < 8 * seconds(2000)
