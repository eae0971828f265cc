"""Benchmarks too large for one automaton."""

import random

import pytest

from courtline.llm import decontaminate


@pytest.mark.parametrize("cut", [False, True])
def test_benchmark_in_blocks_finds_the_same(spark, monkeypatch, cut):
    rng = random.Random(6)
    items = [(i, " ".join(rng.choices("abcdefgh", k=rng.randint(1, 40)))) for i in range(30)] + [(3, "a b"), (None, "c"), (40, None)]
    docs = [(i, " ".join(rng.choices("abcdefgh", k=30)) + f". X {items[i % 30][1]}; y {items[i * 7 % 30][1]}") for i in range(50)]
    docs += [(60, None), (61, ""), (62, docs[1][1]), (1, docs[1][1])]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = lambda: sorted((tuple(r) for r in decontaminate.find_contamination(table, benchmark, cut=cut).collect()), key=repr)
    whole = found()
    assert any(r[3] for r in whole)
    monkeypatch.setattr(decontaminate, "MAX_ITEM_BYTES", 300)
    assert found() == whole
