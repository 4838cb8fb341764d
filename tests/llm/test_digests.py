"""Counts and digests per document against the same rules applied text by text in plain Python."""

from __future__ import annotations

import re
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from encore.llm import decontamination, licenses, personal_data, secret_scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def texts(folder):
    table = pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"]).to_pydict()
    return {i: t or "" for i, t in zip(table["doc_id"], table["text"], strict=True)}


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def digest(spans, kinds):
    return sha256(",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted((a, kinds.index(k), k, b) for k, a, b in spans)).encode()).hexdigest()


def compare(found, texts, kinds, search):
    rows = found.select("doc_id", *[f"n_{k}" for k in kinds], "base_sha256").collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = search(texts[row.doc_id])
        assert tuple(row)[1:] == (*[sum(s[0] == k for s in spans) for k in kinds], digest(spans, kinds)), row.doc_id


def test_secrets(spark, folder, texts):
    assign = re.compile(r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")

    def search(text):
        return ([("assign", *m.span()) for m in assign.finditer(text) if len(m[1]) >= 8]
                + [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
                + [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])

    compare(secret_scan.document_secrets(spark, folder), texts, ["assign", "access", "hex"], search)


def luhn(number):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(number))) % 10 == 0


def test_personal_data(spark, folder, texts):
    def search(text):
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        cards = [m for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 14 <= len(digits(m)) <= 19 and luhn(digits(m))]
        return ([("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
                + [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
                + [("card", *m.span()) for m in cards]
                + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m)) <= 15])

    compare(personal_data.document_personal_data(spark, folder), texts, ["email", "ip", "card", "phone"], search)


def test_licenses(spark, folder, texts):
    for row in licenses.document_licenses(spark, folder).collect():
        found = words(texts[row.doc_id])
        places = [(i, i + len(p.split()) - 1, label) for p, label in PHRASES.items() for i in range(len(found)) if found[i: i + len(p.split())] == p.split()]
        assert (row.n_words, row.n_base, row.base_labels) == (len(found), len(places), ",".join(sorted({p[2] for p in places}))), row.doc_id
        assert row.first_word == min((p[0] for p in places), default=None)
        assert {p[2] for p in places} <= set(row.labels.split(","))


def test_contamination(spark, folder, texts):
    items = pq.read_table(f"{folder}/benchmark.parquet").to_pydict()
    windows = {}
    for item, text in zip(items["item_id"], items["text"], strict=True):
        w = words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i: i + 13]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    for row in decontamination.document_contamination(spark, folder).collect():
        w, hit, found = words(texts[row.doc_id]), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if tuple(w[i: i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(w[i: i + n])]
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256, row.contaminated) == (
            len(w), len(hit), len(found), sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(w)), row.doc_id
