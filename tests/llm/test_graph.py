"""Connected components against a plain search, in one piece and in many."""

import random

import pytest

from vigilo.llm.graph import components


def smallest_reached(links):
    near = {}
    for a, b in links:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    out = {}
    for first in sorted(near):
        todo = [] if first in out else [first]
        while todo:
            if (x := todo.pop()) not in out:
                out[x] = first
                todo += near[x]
    return out


@pytest.mark.parametrize("piece", [1 << 19, 40])
def test_components_match_a_search(spark, piece):
    draw = random.Random(5)
    links = [(draw.randrange(150), draw.randrange(150)) for _ in range(90)] + [(i, i + 1) for i in range(200, 230)] + [(7, 7), (None, 3), (3, None), (200, 201)]
    found = components(spark.createDataFrame(links, "a long, b long"), piece).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == smallest_reached(links)


def test_components_of_text_ids_and_of_nothing(spark):
    links = [("b", "é"), ("z", "é"), ("c", "d")]
    found = components(spark.createDataFrame(links, "a string, b string")).collect()
    assert {r.node: r.component for r in found} == smallest_reached(links)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
