"""Connected components of long chains and odd links."""

from __future__ import annotations

from encore.operators.components import linked_components


def test_a_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i * 7 % 251, (i + 1) * 7 % 251) for i in range(250)], "a int, b int")
    assert {r.component for r in linked_components(links, "a", "b").collect()} == {0}


def test_own_links_and_nulls(spark):
    links = spark.createDataFrame([(5, 5), (None, 3), (9, 8), (8, 9)], "a int, b int")
    assert {(r.node, r.component) for r in linked_components(links, "a", "b").collect()} == {(5, 5), (8, 8), (9, 8)}
