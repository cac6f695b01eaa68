"""Groups of persons who share accounts."""

import datetime as dt
import random

from retailstar.operators.components import connected_components


def _smallest_linked(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in links:
        if a is not None and b is not None:
            a, b = sorted((find(a), find(b)))
            parent[b] = a
    return {x: find(x) for x in parent if find(x) != x}


def test_components_equal_union_find(spark):
    rnd = random.Random(3)
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(90)]
    hub = [("hub", f"h{i}") for i in range(200)]
    loose = [(f"r{rnd.randrange(150)}", f"r{rnd.randrange(150)}") for _ in range(90)]
    links = chain + hub + loose + loose[:5] + [("c005", None), (None, None)]
    rnd.shuffle(links)
    got = connected_components(spark.createDataFrame(links, "a string, b string")).collect()
    assert {r.node: r.component for r in got} == _smallest_linked(links) and len(got) == len(_smallest_linked(links))


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).collect() == []
