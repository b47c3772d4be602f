"""Test connected components against a pure-Python reference implementation."""

import random

from hitloom.llm.components import connected_components
from tests.builders import values
from tests.llm.builders import frame


def reference_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )


def test_labels_components_by_min_node_in_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1300)),
        (7, 7),
        (900, 900),
    ]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)]
    result = connected_components(
        frame(
            spark, "node long, other long", [*edges, *edges[:9], (None, 5), (800, None)]
        )
    )
    assert values(result) == reference_components(edges)


def test_empty_input_returns_no_rows(spark):
    assert values(connected_components(frame(spark, "a string, b string", []))) == []
