"""Connected components, and the customer identities built on them."""

import random

from strata.operators.components import connected_components


def brute_force(links):
    group = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_components_match_brute_force(spark):
    random.seed(3)
    links = [(random.randrange(120), random.randrange(120)) for _ in range(70)] + [(i, i + 1) for i in range(200, 240)]
    links = [(a, b) for a, b in links if a != b]
    rows = spark.createDataFrame(links + links[:5] + [(1, None), (999, 999)], "a bigint, b bigint")
    assert {r.node: r.component for r in connected_components(rows).collect()} == brute_force(links)


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0
