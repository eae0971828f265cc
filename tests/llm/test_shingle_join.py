"""The bound that keeps unlike sets from verification, and components of any number of links."""

from __future__ import annotations

import random

import numpy as np
import pytest

from courtline.llm import components
from courtline.llm.shingle_join import CountVectorTree, count_vector, part_digests, points_of


@pytest.mark.parametrize("n", [300, 1000, 5000])
def test_unlike_sets_do_not_pass_the_bound(n):
    rng = np.random.default_rng(n)
    points = points_of([count_vector(rng.integers(0, 1 << 63, n + i).astype(np.uint64)) for i in range(150)])
    tree = CountVectorTree(points, 0.8)
    passed = sum(len(tree.near(i)) - 1 for i in range(len(points)))
    assert passed < 0.01 * len(points) * (len(points) - 1)


def test_alike_sets_of_different_length_pass_the_bound():
    grams = np.random.default_rng(1).integers(0, 1 << 63, 1100).astype(np.uint64)
    for size in (900, 1000, 1025, 1100):  # around 1024, vectors double in length
        points = points_of([count_vector(grams[:size]), count_vector(grams)])
        assert 1 in CountVectorTree(points, size / 1100).near(0)


@pytest.mark.parametrize("percent", [80, 90])
def test_few_digests_join_all_similar_sets(percent):
    rng, sizes, listed = np.random.default_rng(percent), [*range(5, 70), 127, 128, 129, 255, 256, 257, 511, 512, 513, 900, 2500], []
    for common in sizes:
        grams = rng.integers(0, 1 << 63, 2 * common).astype(np.uint64)
        differ = common * (100 - percent) // percent  # the pair is as unlike as it may be
        for own in {0, differ // 2, differ} if differ else ():
            a, b = np.delete(grams[:common + differ], np.s_[common + own:]), np.delete(grams[:common + differ], np.s_[common:common + own])
            found = [part_digests(np.sort(x), percent / 100) for x in (a, b)]
            assert len(np.intersect1d(*found))
            listed += [len(f) / len(x) for f, x in zip(found, (a, b)) if len(x) > 200]
    assert np.mean(listed) < 1.5 * (100 - percent) / percent


@pytest.mark.parametrize("one_task", [1_000_000, 0])
def test_components(spark, monkeypatch, one_task):
    monkeypatch.setattr(components, "ONE_TASK", one_task)
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 160)] + [(rng.randrange(400, 900), rng.randrange(400, 900)) for _ in range(250)] + [(7, 7), (5, -3)]
    group = {n: n for link in links for n in link if link[0] != link[1]}
    for a, b in links * 2:
        if a != b:
            low, high = sorted((group[a], group[b]))
            group = {n: low if g == high else g for n, g in group.items()}
    got = components.connected_components(spark.createDataFrame(links, "a long, b long")).distinct().collect()
    assert {r["node"]: r["component"] for r in got} == group and len(got) == len(group)
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
