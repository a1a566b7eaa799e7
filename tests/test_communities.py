"""Friend communities against the Louvain method, run in sequence on one machine."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from orchard.operators.communities import friend_communities
from orchard.operators.graph import neighbours
from orchard.plans import graph as jobs
from orchard.sources.tables import SCHEMAS, read_table


def modularity(pairs: set[tuple[int, int]], group: dict[int, int]) -> float:
    """``pairs`` holds every friendship in both directions."""
    degrees = Counter(group[a] for a, _ in pairs)
    inside = sum(group[a] == group[b] for a, b in pairs)
    return inside / len(pairs) - sum((d / len(pairs))**2 for d in degrees.values())


def louvain(pairs: set[tuple[int, int]], seed: int) -> dict[int, int]:
    draw = random.Random(seed)
    weights = Counter(pairs)
    label = {a: a for a, _ in pairs}
    while True:
        near, degree = defaultdict(dict), Counter()
        for (a, b), w in weights.items():
            degree[a] += w
            near[a] |= {b: w} if a != b else {}
        group, total = {a: a for a in degree}, Counter(degree)
        moved = True
        while moved:
            moved = False
            for a in draw.sample(sorted(degree), len(degree)):
                links = Counter()
                for b, w in near[a].items():
                    links[group[b]] += w
                total[group[a]] -= degree[a]
                gain = lambda g: links[g] - degree[a] * total[g] / len(pairs)
                best = max(sorted(links), key=gain, default=group[a])
                if gain(best) > gain(group[a]) + 1e-9:
                    group[a], moved = best, True
                total[group[a]] += degree[a]
        if len(set(group.values())) == len(degree):
            return label
        label = {a: group[g] for a, g in label.items()}
        merged = Counter()
        for (a, b), w in weights.items():
            merged[group[a], group[b]] += w
        weights = merged


def check(found: list, pairs: set[tuple[int, int]], share: float) -> None:
    group = {r["user_id"]: r["community"] for r in found}
    assert len(found) == len(group) and group.keys() == {a for a, _ in pairs}
    assert all(group[c] == c and c <= u for u, c in group.items())
    assert modularity(pairs, group) >= share * max(modularity(pairs, louvain(pairs, seed)) for seed in range(10))


def test_modularity_of_the_table_reaches_that_of_louvain(spark, sf001):
    pairs = {tuple(r) for r in neighbours(read_table(spark, sf001, "adjacency")).collect()}
    check(jobs.friend_communities(spark, sf001).collect(), pairs, 0.95)


def test_separate_circles_pairs_and_users_without_friends(spark):
    circles = [range(10 * i, 10 * i + 6) for i in range(4)]
    rows = [(a, [b for b in circle if b != a] + [a, a, None]) for circle in circles for a in circle]
    rows += [(50, [51]), (52, None), (53, []), (54, [54])]
    rows[0] = (0, [*rows[0][1], 10])
    found = friend_communities(spark.createDataFrame(rows, SCHEMAS["adjacency"])).collect()
    assert {tuple(r) for r in found} == {(a, circle[0]) for circle in circles for a in circle} | {(50, 50), (51, 50)}


def test_no_friendships(spark):
    assert friend_communities(spark.createDataFrame([(1, None)], SCHEMAS["adjacency"])).count() == 0
