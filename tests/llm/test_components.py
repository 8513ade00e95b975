"""Connected components against a plain search."""

import random

from runledger.llm.components import connected


def plain_roots(links: list[tuple[int, int]]) -> dict[int, int]:
    root = {node: node for link in links for node in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return {node: least for node, least in root.items() if node != least}


def test_chains_hubs_and_rings(spark):
    draw = random.Random(5)
    chain = [(i, i + 1) for i in range(100, 140)]
    hub = [(300, i) for i in range(200, 260)]
    ring = [(i, 400 + (i + 1) % 9) for i in range(400, 409)]
    mixed = [(draw.randrange(500, 600), draw.randrange(500, 600)) for _ in range(60)]
    links = [*chain, *hub, *ring, *mixed, (7, 7), (100, 101), (101, 100)]
    found = connected(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted((r.node, r.root) for r in found) == sorted(plain_roots(links).items())


def test_no_links(spark):
    assert connected(spark.createDataFrame([], "a long, b long")).collect() == []
