"""The paged feed reader fetches exactly the pages the total asks for, in
parallel, and lands each page's raw body."""

import json

import pytest

from mosaico.sources.feed import land_feed, page_count, read_feed


@pytest.mark.parametrize("total,pages", [(0, 0), (50, 1), (51, 2), (None, 0), (1, 1)])
def test_page_count(total, pages):
    assert page_count(total) == pages


@pytest.mark.parametrize("total", [0, 50, 51, 120])
def test_reads_every_page_once(spark, total):
    n = page_count(total)
    # Made-up pages.
    bodies = {p: json.dumps({"total_itens": total, "data": [{"idchamado": f"t{p}-{i}"}
                                                             for i in range(3)]})
              for p in range(1, max(n, 1) + 1)}
    got = read_feed(spark, bodies.__getitem__, pages_per_partition=1)
    rows = sorted((r.page, r.body) for r in got.collect())
    assert rows == [(p, bodies[p]) for p in range(1, n + 1)]
    if n:
        assert got.rdd.getNumPartitions() == n


def test_land_feed_keeps_raw_bodies(spark, scratch):
    # Made-up pages, one of them broken on purpose.
    bodies = {1: '{"total_itens": 60, "data": []}', 2: "not json at all"}
    landed = land_feed(spark, bodies.__getitem__, f"{scratch}/landed")
    assert sorted((r.page, r.body) for r in landed.collect()) == sorted(bodies.items())
