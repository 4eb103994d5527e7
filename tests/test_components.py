"""Connected components on long chains, stars, loops and empty input."""

from __future__ import annotations

import random

from tickerlake.operators.components import connected_components
from tickerlake.session import work_folder


def _components(spark, edges):
    rows = connected_components(spark, spark.createDataFrame(edges, "a long, b long"),
                                work_folder(spark, "components")).collect()
    assert len({r.node for r in rows}) == len(rows)
    return {r.node: r.component for r in rows}


def test_long_chain_is_one_component(spark):
    names = list(range(1000))
    random.Random(3).shuffle(names)
    assert _components(spark, list(zip(names, names[1:]))) == dict.fromkeys(range(1000), 0)


def test_stars_loops_repeats_and_null_ends(spark):
    edges = [(1, n) for n in range(2, 40)] + [(50, 51), (51, 50), (60, 60), (None, 7), (52, 51)]
    expected = dict.fromkeys(range(1, 40), 1) | dict.fromkeys((50, 51, 52), 50)
    assert _components(spark, edges) == expected


def test_no_edges(spark):
    assert _components(spark, []) == {}
