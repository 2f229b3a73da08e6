"""Graph searches against plain Python on small made-up graphs."""

import random
from itertools import combinations

import pytest

from skewer.operators import communities, paths
from tests.oracle import assert_same_rows, rows_of_spark


def graph(seed):
    """Random links with long ways, circles, self-links, repeats and null ends."""
    rng = random.Random(seed)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(90)]
    links += [(100 + i, 101 + i) for i in range(8)] + [(108, 103), (200, 200), (None, 7), (7, None)]
    links += [(x, 0) for x in range(30)] + links[:20]
    return links


def clean(links):
    return [link for link in links if None not in link]


def reached(links, start):
    after = {}
    for src, dst in clean(links):
        after.setdefault(src, set()).add(dst)
    found, edge, step = {start: 0}, [start], 0
    while edge:
        step += 1
        edge = [y for y in {y for x in edge for y in after.get(x, ())} if y not in found]
        found.update(dict.fromkeys(edge, step))
    return found


def frame(spark, links):
    return spark.createDataFrame(links, "src long, dst long").repartition(5)


def test_distances_equal_a_plain_search(spark):
    links = graph(1)
    starts = [0, 100, 200]
    got = paths.distances(frame(spark, links), spark.createDataFrame([(x, x) for x in starts], "start long, node long"))
    assert sorted(rows_of_spark(got)) == sorted((s, n, d) for s in starts for n, d in reached(links, s).items())


def test_most_linked_nodes(spark):
    links = graph(1)
    count = {n: sum(dst == n for _, dst in clean(links)) for link in clean(links) for n in link}
    want = sorted(count, key=lambda n: (-count[n], n))[:10]
    assert [n for n, in rows_of_spark(paths.most_linked(frame(spark, links)))] == want


@pytest.mark.parametrize("seed,small_part", [(2, 20_000), (3, 12)])
def test_strong_components_equal_mutual_reach(spark, seed, small_part):
    links = graph(seed)
    nodes = {n for link in clean(links) for n in link}
    reach = {n: reached(links, n) for n in nodes}
    same = {n: [m for m in reach[n] if n in reach[m]] for n in nodes}
    got = paths.strong_components(frame(spark, links), small_part)
    assert sorted(rows_of_spark(got)) == sorted((n, min(same[n]), len(same[n])) for n in nodes)


def around(links):
    near = {n: set() for link in clean(links) for n in link}
    for src, dst in clean(links):
        if src != dst:
            near[src].add(dst)
            near[dst].add(src)
    return near


def test_triangles_equal_brute_force(spark):
    links = graph(5) + [(a, b) for a, b in combinations(range(300, 308), 2)]
    near = around(links)
    want = []
    for node, others in near.items():
        n = sum(b in near[a] for a, b in combinations(others, 2))
        pairs = len(others) * (len(others) - 1) / 2
        want.append((node, len(others), n, n / pairs if pairs else None))
    got = rows_of_spark(communities.triangles(frame(spark, links)))
    assert_same_rows(got, want)


def test_core_numbers_equal_peeling(spark):
    links = graph(6) + [(a, b) for a, b in combinations(range(300, 308), 2)] + [(300, 1), (301, 2)]
    near, core, level = around(links), {}, 0
    while near:
        level = max(level, min(map(len, near.values())))
        for node in [n for n, others in near.items() if len(others) <= level]:
            core[node] = level
            for other in near.pop(node):
                near[other].discard(node)
    assert sorted(rows_of_spark(communities.core_numbers(frame(spark, links)))) == sorted(core.items())


def test_a_graph_without_links(spark):
    none = frame(spark, [(None, 1)])
    for job in (paths.strong_components, communities.triangles, communities.core_numbers):
        assert job(none).collect() == []


def test_late_rounds_of_core_numbers_look_at_few_nodes(spark, monkeypatch):
    seen, lowered = [], communities._lowered

    def counted(pairs, nodes, values):
        seen.append(nodes.count())
        return lowered(pairs, nodes, values)

    monkeypatch.setattr(communities, "_lowered", counted)
    ring, tail = [(i, (i + 1) % 60) for i in range(60)], [(0, 100), (100, 101), (101, 102), (102, 103)]
    rows = dict(map(tuple, communities.core_numbers(frame(spark, ring + tail)).collect()))
    assert rows == {**{i: 2 for i in range(60)}, **{i: 1 for i in range(100, 104)}}
    assert seen[0] == 64 and max(seen[1:]) <= 3
