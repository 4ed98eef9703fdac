"""Connected components of graphs that need many turns or have a busy node."""

from __future__ import annotations

from wordtide.operators import components


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(1000, 1000 + i) for i in range(1, 40)] + [(7, 7)]
    roots = {r.node: r.root for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({roots[i] for i in range(61)}) == 1 and len({roots[1000 + i] for i in range(40)}) == 1
    assert roots[0] != roots[1000]
