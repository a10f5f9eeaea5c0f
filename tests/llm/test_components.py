"""Connected components against a plain search."""

import random

import pytest

from ledgerline.llm.components import connected_components


def smallest_of_components(edges):
    names = {node: node for edge in edges for node in edge}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            least = min(names[a], names[b])
            changed |= names[a] != least or names[b] != least
            names[a] = names[b] = least
    return names


@pytest.mark.parametrize(
    "edges",
    [
        [],
        [(3, 3)],
        [(k + 1, k) for k in range(60)],  # one long chain
        [(0, k) for k in range(1, 40)] + [(100, k) for k in range(101, 120)] + [(39, 119)],
        [(random.Random(k).randrange(300), random.Random(-k - 1).randrange(300)) for k in range(220)],
    ],
)
def test_components(spark, edges):
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    expected = smallest_of_components([e for e in edges if e[0] != e[1]])
    assert len(found) == len(expected) and {r.node: r.component for r in found} == expected
