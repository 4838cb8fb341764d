"""Encoding texts takes memory that doesn't grow with them."""

from __future__ import annotations

import random
import string
import tracemalloc

import corpus_pipeline
from encore.llm import tokens


def random_words(n: int, seed: int) -> str:
    """Words made up for the test."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(string.ascii_letters, k=pick.randint(3, 12))) for _ in range(n))


def test_an_encoder_keeps_its_size_and_its_answers(monkeypatch):
    vocabulary = tokens.read_vocabulary(tokens.tokenizer_file())
    text = random_words(300, 1)
    expected = tokens.text_encoder(vocabulary)(text).tolist()
    monkeypatch.setattr(tokens, "REMEMBERED", 200)
    encode = tokens.text_encoder(vocabulary)
    assert encode(text).tolist() == encode(text).tolist() == expected
    tracemalloc.start()
    for seed in range(2, 22):
        encode(random_words(1000, seed))
    grown = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert grown < 500_000


def test_a_task_that_tokenizes_keeps_one_python_worker(spark):
    docs = spark.createDataFrame([(1, "one text"), (2, ""), (3, None)], "doc_id long, text string")
    done = corpus_pipeline.tokenized_documents(spark, docs, "")
    assert done._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    rows = {r.doc_id: r for r in done.collect()}
    assert [rows[i].text for i in (1, 2, 3)] == ["one text", "", None]
    assert len(rows[1].token_ids) == 2 and rows[2].token_ids == rows[3].token_ids == []
