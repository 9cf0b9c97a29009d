import random

from churnscope.llm.graph import connected_components


def components_by_search(links):
    near, found = {}, {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    for start in sorted(near):
        stack = [start] if start not in found else []
        while stack:
            node = stack.pop()
            if node not in found:
                found[node] = start
                stack += near[node]
    return found


def test_components_of_chains_hubs_and_random_links(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(500, 501 + i) for i in range(80)]
    loose = [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)]
    links = chain + hub + loose + [(7, 7), (101, 100)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "src long, dst long")).collect()}
    assert got == components_by_search(links)


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0
