"""Connected components equal those found by a plain walk over the links."""

import random

from tierscope.llm.components import components


def _roots(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    roots = {}
    for start in sorted(near):
        todo = [] if start in roots else [start]
        while todo:
            node = todo.pop()
            if node not in roots:
                roots[node] = start
                todo += near[node]
    return {(node, root) for node, root in roots.items() if node != root}


def test_components_of_a_hub_a_chain_and_random_links(spark):
    draw = random.Random(5)
    links = [(700, n) for n in range(300, 1100)] + [(n, n + 1) for n in range(2000, 2040)]
    links += [(draw.randrange(3000, 3400), draw.randrange(3000, 3400)) for _ in range(150)] + [(7, 7), (300, 700)]
    found = components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == _roots(links)


def test_components_of_no_links(spark):
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
