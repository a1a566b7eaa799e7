"""Graph jobs against their reference SQL, hand-computed cases and properties."""

from __future__ import annotations

import random

import pytest
from conftest import assert_same_rows, duck_rows

from orchard.operators import graph as ops
from orchard.plans import graph as jobs
from orchard.sources.tables import SCHEMAS

CASES = [
    ("mutual_friends", jobs.MUTUAL_FRIENDS_SQL),
    ("mutual_friend_lists", jobs.MUTUAL_FRIEND_LISTS_SQL),
    ("mutual_friend_counts", jobs.MUTUAL_FRIEND_COUNTS_SQL),
    ("mutual_friend_histogram", jobs.MUTUAL_FRIEND_HISTOGRAM_SQL),
    ("top_mutual_pairs", jobs.TOP_MUTUAL_PAIRS_SQL),
    ("top_mutual_pair_profiles", jobs.TOP_MUTUAL_PAIR_PROFILES_SQL),
    ("pair_repeated_friend_counts", jobs.PAIR_REPEATED_FRIEND_COUNTS_SQL),
    ("closest_friend_per_user", jobs.CLOSEST_FRIEND_PER_USER_SQL),
    ("export_mutual_friends_text", jobs.EXPORT_MUTUAL_FRIENDS_TEXT_SQL),
    ("friend_edges", jobs.FRIEND_EDGES_SQL),
    ("clean_adjacency", jobs.CLEAN_ADJACENCY_SQL),
    ("adjacency_from_edges", jobs.ADJACENCY_FROM_EDGES_SQL),
    ("one_sided_friendships", jobs.ONE_SIDED_FRIENDSHIPS_SQL),
    ("triangle_count", jobs.TRIANGLE_COUNT_SQL),
    ("degree_distribution", jobs.DEGREE_DISTRIBUTION_SQL),
    ("users_without_profiles", jobs.USERS_WITHOUT_PROFILES_SQL),
    ("friend_suggestions", jobs.FRIEND_SUGGESTIONS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf001), duck_rows(sf001, sql))


@pytest.fixture
def small(spark):
    rows = [(1, [2, 3, 10]), (2, [1, 3, 10]), (3, [1, 2, 4]), (4, [3]), (5, []), (10, [1, 2])]
    return spark.createDataFrame(rows, SCHEMAS["adjacency"])


def _rows(df):
    return sorted(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_mutual_lists_hand_case(small):
    assert _rows(ops.mutual_friend_lists(small)) == [
        (1, 2, (3, 10)), (1, 3, (2,)), (1, 10, (2,)), (2, 3, (1,)), (2, 10, (1,)), (3, 4, ())]


def test_histogram_hand_case(small):
    assert _rows(ops.mutual_friend_histogram(small)) == [(0, 1), (1, 4), (2, 1)]


def test_top_pairs_ties_and_profiles(spark, small):
    assert _rows(ops.top_mutual_pairs(small, 2)) == [(1, 2, 2), (1, 3, 1)]
    profiles = spark.createDataFrame([(1, "Ada", "Stone", "1 Elm St"), (2, " bo", None, "2 Elm")],
                                     "user_id long, first_name string, last_name string, address string")
    got = _rows(ops.top_mutual_pair_profiles(small, profiles, 2))
    assert got == [(1, 2, 2, "Ada", "Stone", "1 Elm St", " bo", None, "2 Elm")]


def test_one_directional_listing_forms_a_pair(spark):
    rows = [(1, [2, 3, 10]), (2, [1, 3, 10]), (3, [1, 2, 4]), (4, [3]), (10, [1, 2]), (6, [1, 2])]
    adj = spark.createDataFrame(rows, SCHEMAS["adjacency"])
    got = {(r.user_a, r.user_b): list(r.mutual) for r in ops.mutual_friend_lists(adj).collect()}
    assert got[(1, 6)] == [2] and got[(2, 6)] == [1]


def test_dirty_lists(spark):
    rows = [(1, [2, 2, 1, None, 3]), (2, [1, 3, 3]), (3, None), (4, []), (5, [5])]
    adj = spark.createDataFrame(rows, SCHEMAS["adjacency"])
    clean, rejects = ops.clean_adjacency(adj)
    assert _rows(clean) == [(1, (2, 3), 2), (2, (1, 3), 2)]
    assert _rows(rejects) == [(3, "null_list"), (4, "empty_list"), (5, "empty_list")]
    # Raw lists [2,2,1,None,3] and [1,3,3]: 1, 2 and 3 each occur twice or more.
    assert _rows(ops.pair_repeated_friend_counts(adj)) == [(1, 2, 3)]
    assert _rows(ops.degree_distribution(adj)) == [(0, 2), (2, 2)]


def test_random_graph_properties(spark):
    rng = random.Random(7)
    n = 60
    edges = {(a, b) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.12}
    lists = {u: [] for u in range(n)}
    for a, b in edges:
        lists[a].append(b)
        lists[b].append(a)
    adj = spark.createDataFrame([(u, f) for u, f in lists.items()], SCHEMAS["adjacency"])
    counts = {(r.user_a, r.user_b): r.mutual_count for r in ops.mutual_friend_counts(adj).collect()}
    brute = {(a, b): len(set(lists[a]) & set(lists[b])) for a, b in edges}
    assert counts == brute
    triangles = sum(1 for a, b in edges for c in range(b + 1, n) if (a, c) in edges and (b, c) in edges)
    row = ops.triangle_count(adj).collect()[0]
    assert (row.triangles, row.edges) == (triangles, len(edges))
    assert sum(counts.values()) == 3 * triangles


def _brute_suggestions(lists: dict, n: int) -> list[tuple]:
    nbr: dict[int, set] = {}
    for u, friends in lists.items():
        for f in friends or []:
            if f is not None and f != u:
                nbr.setdefault(u, set()).add(f)
                nbr.setdefault(f, set()).add(u)
    out = []
    for u in nbr:
        scores = {}
        for w in nbr[u]:
            for v in nbr[w]:
                if v != u and v not in nbr[u]:
                    scores[v] = scores.get(v, 0) + 1
        best = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[:n]
        out.extend((u, i + 1, v, c) for i, (v, c) in enumerate(best))
    return sorted(out)


@pytest.mark.parametrize("hub_degree", [1, 3, 8, None])
def test_friend_suggestions_match_brute_force(spark, hub_degree):
    rng = random.Random(11)
    users = list(range(1, 81))
    lists = {}
    for u in users:
        # Users 1 and 2 are listed by most others; ids above 80 have no row.
        friends = [f for f in users if f != u and rng.random() < 0.05]
        if u > 2 and rng.random() < 0.6:
            friends.append(1)
        if u > 2 and rng.random() < 0.5:
            friends.append(2)
        if rng.random() < 0.2:
            friends += [u, friends[0] if friends else u, None, 90 + u % 5]
        lists[u] = friends
    lists[7], lists[8] = None, []
    adj = spark.createDataFrame(list(lists.items()), SCHEMAS["adjacency"])
    for n in (1, 3, 10):
        got = sorted(tuple(r) for r in ops.friend_suggestions(adj, n, hub_degree, block_ids=8).collect())
        assert got == _brute_suggestions(lists, n), (hub_degree, n)


@pytest.mark.parametrize("long_list", [0, 4, 1000])
def test_short_and_long_lists_give_the_same_pairs(spark, monkeypatch, long_list):
    monkeypatch.setattr(ops, "LONG_LIST", long_list)
    rng = random.Random(2)
    lists = {u: [rng.choice([*range(40), None]) for _ in range(rng.randint(0, 12))] for u in range(40)}
    lists[3] = [*range(40)] * 2
    adj = spark.createDataFrame(list(lists.items()), SCHEMAS["adjacency"])
    clean = {u: {x for x in f if x is not None and x != u} for u, f in lists.items()}
    pairs = [(a, b) for a in lists for b in range(a + 1, 40) if clean[a] and clean[b] and (b in clean[a] or a in clean[b])]
    assert _rows(ops.mutual_friend_lists(adj)) == [(a, b, tuple(sorted(clean[a] & clean[b]))) for a, b in pairs]
    both = {(a, b): [x for x in lists[a] + lists[b] if x is not None] for a, b in pairs}
    assert _rows(ops.pair_repeated_friend_counts(adj)) == [
        (a, b, sum(f.count(x) > 1 for x in set(f))) for (a, b), f in both.items()]


def test_friends_of_ordinary_pairs_are_not_shuffled_one_by_one(spark, sf001, monkeypatch):
    monkeypatch.setattr(ops, "LONG_LIST", 1 << 40)  # leaves the branch for long lists empty
    pairs = ops.pairs_with(users := ops.users_with_lists(jobs._adjacency(spark, sf001)), ["n_friends"])
    plan = ops._side_by_side(pairs, users, "n_friends", ["friends"])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode") == 1  # the listings that make the pairs


@pytest.mark.parametrize("sent_list", [0, 4, 100])
def test_lists_sent_at_once_and_later_give_the_same_pairs(spark, monkeypatch, sent_list):
    monkeypatch.setattr(ops, "SENT_LIST", sent_list)
    monkeypatch.setattr(ops, "LONG_LIST", 8)
    rng = random.Random(5)
    lists = {u: {x for x in range(45) if x != u and rng.random() < (0.7 if u < 3 else 0.12)} for u in range(40)}
    adj = spark.createDataFrame([(u, [*f]) for u, f in lists.items()], SCHEMAS["adjacency"])
    assert _rows(ops.mutual_friend_lists(adj)) == [
        (a, b, tuple(sorted(lists[a] & lists[b]))) for a in lists for b in range(a + 1, 40)
        if lists[a] and lists[b] and (b in lists[a] or a in lists[b])]


def test_pairs_that_list_each_other_are_compared_in_one_shuffle(spark):
    adj = spark.createDataFrame([(1, [2, 3]), (2, [1, 3]), (3, [1, 2, 4]), (4, [1, 3])], SCHEMAS["adjacency"])
    # Only 4 lists 1 without being listed by it.
    assert _rows(ops._met_pairs(ops.users_with_lists(adj)).select("user_a", "user_b", "mutual")) == [
        (1, 2, (3,)), (1, 3, (2,)), (1, 4, None), (2, 3, (1,)), (3, 4, (1,))]


def test_shared_friends_are_counted_once_per_pair(spark, small, scratch):
    ops.friend_suggestions(small, hub_degree=10, work_dir=scratch)
    pairs = spark.read.parquet(f"{scratch}/light_pairs")
    # 1 and 4 share 3, and 3 and 10 share 1 and 2; the others are friends themselves.
    assert _rows(pairs.where("NOT friends").select("u", "v", "light")) == [(1, 4, 1), (2, 4, 1), (3, 10, 2)]
    assert pairs.where("u >= v").isEmpty()


def test_counts_of_mutual_friends_keep_no_lists(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ops, "run_dir", lambda _, job: f"{tmp_path}/{job}")
    # Users 1 and 2 list each other, 3 lists 1 only, and user 4 has a list that isn't sent to others.
    friends = {1: [2, 5, 6], 2: [1, 5, 6, 7], 3: [1, 6], 4: [1, *range(5, 200)]}
    df = spark.createDataFrame(list(friends.items()), "user_id long, friends array<long>")
    found = {(r.user_a, r.user_b): r.mutual_count for r in ops.mutual_friend_counts(df).collect()}
    assert found == {(1, 2): 2, (1, 3): 1, (1, 4): 2}
    stored = spark.read.parquet(f"{tmp_path}/mutual_count/pairs")
    assert stored.schema["mutual"].dataType.simpleString() == "bigint"
