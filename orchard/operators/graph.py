"""Friendship-graph operators over adjacency lists (``user_id``, ``friends``).

Two notions of friendship are used, as each job defines:

* **listed pairs** (mutual-friend jobs): both users have a non-empty cleaned list
  and at least one list contains the other; nothing is made symmetric;
* **undirected edges** (edge list, triangles, rebuilt adjacency): any listing in
  either direction, including ids that have no adjacency row.

Mutual friends of a pair are the intersection of two lists. Users with at most ``SENT_LIST``
friends send their list along with each listing, so most pairs are found and compared in one
shuffle. For the others, the *shorter* list is sent to the user with the longer one and compared
there as an array. Where the longer list has more than ``LONG_LIST`` ids, reading it once per
pair would cost too much: those pairs expand their shorter list and probe the longer one
with an equi-join on ``(user, friend)``, whose keys spread a hub over many partitions. Hub lists
are never copied.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.functions.lists import clean_friends
from orchard.session import run_dir
from orchard.sources.sinks import write_table

PAIR = ["user_a", "user_b"]
#: Longer lists are probed id by id, not read as a whole for each pair.
LONG_LIST = 1000
#: Longer lists are sent only where they are the shorter one of a pair.
SENT_LIST = 100


# ---------------------------------------------------------------- list cleaning

def clean_lists(adjacency: DataFrame) -> DataFrame:
    """``user_id, friends, n_friends`` for every row; ``friends`` is the cleaned set
    (null for a null list)."""
    cleaned = clean_friends(F.col("friends"), F.col("user_id"))
    return adjacency.select("user_id", cleaned.alias("friends")).withColumn("n_friends", F.size("friends"))


def clean_adjacency(adjacency: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validated adjacency and its rejects.

    Returns ``(clean, rejects)``: ``clean`` has one row per user whose cleaned list is
    non-empty (``user_id, friends, n_friends``); ``rejects`` names the users left out
    with reason ``null_list`` or ``empty_list``.
    """
    lists = clean_lists(adjacency)
    clean = lists.where(F.col("n_friends") > 0).select(
        "user_id", "friends", F.col("n_friends").cast("int").alias("n_friends"))
    reason = (F.when(F.col("friends").isNull(), F.lit("null_list"))
              .when(F.col("n_friends") == 0, F.lit("empty_list")))
    rejects = lists.select("user_id", reason.alias("reason")).where(F.col("reason").isNotNull())
    return clean, rejects


def users_with_lists(adjacency: DataFrame) -> DataFrame:
    """Users whose cleaned list is non-empty: ``user_id, friends, n_friends``."""
    return clean_adjacency(adjacency)[0]


# ---------------------------------------------------------------- pairs

def pairs_with(users: DataFrame, attrs: Sequence[str] = ()) -> DataFrame:
    """Listed friend pairs among ``users`` (``user_id, friends`` plus scalar ``attrs``).

    A pair ``(user_a < user_b)`` exists when both users are rows of ``users`` and at
    least one list contains the other. Each attribute ``c`` comes back as ``c_a`` and
    ``c_b``. One join (listing to the listed user's row) and one aggregation.
    """
    listed = users.select(F.col("user_id").alias("u"), F.explode("friends").alias("v"),
                          *[F.col(c).alias(f"u_{c}") for c in attrs])
    target = users.select(F.col("user_id").alias("v"), *[F.col(c).alias(f"v_{c}") for c in attrs])
    joined = listed.join(target, "v")
    a_is_u = F.col("u") < F.col("v")
    picks = []
    for c in attrs:
        picks.append(F.any_value(F.when(a_is_u, F.col(f"u_{c}")).otherwise(F.col(f"v_{c}"))).alias(f"{c}_a"))
        picks.append(F.any_value(F.when(a_is_u, F.col(f"v_{c}")).otherwise(F.col(f"u_{c}"))).alias(f"{c}_b"))
    keys = [F.least("u", "v").alias("user_a"), F.greatest("u", "v").alias("user_b")]
    if not picks:
        return joined.select(*keys).distinct()
    return joined.groupBy(*keys).agg(*picks)


def _orient(pairs: DataFrame, size_a: str, size_b: str) -> DataFrame:
    """Add ``s`` (the endpoint with the shorter list) and ``l`` (the other)."""
    a_small = F.col(size_a) <= F.col(size_b)
    return pairs.withColumn("s", F.when(a_small, F.col("user_a")).otherwise(F.col("user_b"))) \
                .withColumn("l", F.when(a_small, F.col("user_b")).otherwise(F.col("user_a")))


def common_friends(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """``user_a, user_b, friend_id`` for each id in both cleaned lists of a pair.

    ``pairs`` have a long list and carry ``n_friends_a``/``n_friends_b``; ``users`` has
    ``user_id, friends, n_friends``.
    The shorter list is expanded and probed against the longer one (see module doc).
    """
    oriented = _orient(pairs, "n_friends_a", "n_friends_b").select(*PAIR, "s", "l")
    expanded = (oriented.join(users.select(F.col("user_id").alias("s"), "friends"), "s")
                .select(*PAIR, "l", F.explode("friends").alias("friend_id")))
    listing = (users.where(F.col("n_friends") > LONG_LIST)
               .select(F.col("user_id").alias("l"), F.explode("friends").alias("friend_id")))
    return expanded.join(listing, ["l", "friend_id"], "left_semi").select(*PAIR, "friend_id")


def _side_by_side(pairs: DataFrame, users: DataFrame, size: str, columns: Sequence[str]) -> DataFrame:
    """``user_a, user_b`` with ``columns`` of both users as ``<column>_s`` and ``<column>_l``, for pairs
    without a long list. ``s`` is the user with the smaller ``size``."""
    def own(side: str) -> DataFrame:
        return users.select(F.col("user_id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns])

    short = pairs.where(F.greatest(f"{size}_a", f"{size}_b") <= LONG_LIST)
    return _orient(short, f"{size}_a", f"{size}_b").select(*PAIR, "s", "l").join(own("s"), "s").drop("s").join(own("l"), "l")


def _with_long_list(pairs: DataFrame, size: str) -> DataFrame:
    return pairs.where(F.greatest(f"{size}_a", f"{size}_b") > LONG_LIST)


def _met_pairs(users: DataFrame) -> DataFrame:
    """Listed pairs with ``mutual`` where it could be told at once, or else with both sizes.

    Each listing goes to the listed user. The one with the smaller id brings its list, and the two
    are compared there. A listing by the other user only matters if it isn't returned. Those pairs
    and pairs with a list of more than ``SENT_LIST`` ids are left open, and may come twice.
    """
    short = F.when(F.col("n_friends") <= SENT_LIST, F.col("friends"))
    listed = (users.select(F.col("user_id").alias("u"), F.col("n_friends").alias("n_u"), short.alias("ids"), "friends")
              .select("u", "n_u", "ids", F.explode("friends").alias("v"))
              .withColumn("ids", F.when(F.col("u") < F.col("v"), F.col("ids"))))
    own = users.select(F.col("user_id").alias("v"), F.col("n_friends").alias("n_v"), short.alias("own"))
    first = F.col("u") < F.col("v")
    mutual = F.array_intersect("ids", "own")  # in the order of the first list
    returned = ~first & (F.col("n_u") <= SENT_LIST) & F.coalesce(F.array_contains("own", F.col("u")), F.lit(False))
    return listed.join(own, "v").where(~returned).select(
        F.least("u", "v").alias("user_a"), F.greatest("u", "v").alias("user_b"),
        F.when(mutual.isNull(), F.when(first, F.col("n_u")).otherwise(F.col("n_v"))).alias("n_friends_a"),
        F.when(mutual.isNull(), F.when(first, F.col("n_v")).otherwise(F.col("n_u"))).alias("n_friends_b"),
        mutual.alias("mutual"))


def _per_pair(adjacency: DataFrame, name: str, of_list: Callable[[Column], Column], of_ids: Column,
              of_none: Column) -> DataFrame:
    """Every listed friend pair with what ``of_list`` makes of its list of mutual friends, as ``name``.

    ``of_ids`` makes the same of rows with a ``friend_id`` each, and ``of_none`` is its value without any.
    Lists and pairs are written once to the session's shared folder, as several steps read them.
    """
    work = run_dir(adjacency.sparkSession, name)
    users = write_table(users_with_lists(adjacency), f"{work}/lists")
    met = write_table(_met_pairs(users).withColumn("mutual", of_list(F.col("mutual"))), f"{work}/pairs")
    # Stored, so that their size is known: where few pairs are open, only their users' lists are shuffled.
    pairs = write_table(met.where(F.col("mutual").isNull()).drop("mutual").distinct(), f"{work}/open")
    members = users.join(pairs.select(F.explode(F.array(*PAIR)).alias("user_id")), "user_id", "left_semi")
    long = _with_long_list(pairs, "n_friends")
    found = common_friends(long, members).groupBy(*PAIR).agg(of_ids.alias("mutual"))
    mutual = of_list(F.array_intersect("friends_s", "friends_l"))
    return (met.where(F.col("mutual").isNotNull()).select(*PAIR, "mutual")
            .unionByName(_side_by_side(pairs, members, "n_friends", ["friends"]).select(*PAIR, mutual.alias("mutual")))
            .unionByName(long.join(found, PAIR, "left").select(*PAIR, F.coalesce("mutual", of_none).alias("mutual")))
            .withColumnRenamed("mutual", name))


def mutual_friend_lists(adjacency: DataFrame) -> DataFrame:
    """Every listed friend pair with its ascending list of mutual friends (empty kept)."""
    return _per_pair(adjacency, "mutual", lambda ids: ids, F.array_sort(F.collect_list("friend_id")),
                     F.array().cast("array<bigint>"))


def mutual_friend_counts(adjacency: DataFrame) -> DataFrame:
    """Every listed friend pair with its number of mutual friends (zeros kept)."""
    return _per_pair(adjacency, "mutual_count", lambda ids: F.array_size(ids).cast("long"), F.count("friend_id"),
                     F.lit(0).cast("long"))


def mutual_friend_histogram(adjacency: DataFrame) -> DataFrame:
    """How many listed friend pairs have each number of mutual friends, zero included."""
    return mutual_friend_counts(adjacency).groupBy("mutual_count").agg(F.count(F.lit(1)).alias("n_pairs"))


def normalise_pairs(spark, pairs: Iterable[tuple[int, int]]) -> DataFrame:
    """Requested id pairs in ascending order, repeats collapsed."""
    rows = sorted({(min(a, b), max(a, b)) for a, b in pairs if a != b})
    return spark.createDataFrame(rows, "user_a bigint, user_b bigint")


DEFAULT_PAIRS = [(1, 2), (1, 3), (2, 10), (3, 4), (10, 11)]


def mutual_friends(adjacency: DataFrame, pairs: Iterable[tuple[int, int]] = DEFAULT_PAIRS) -> DataFrame:
    """Mutual friends of the requested pairs that are listed friend pairs.

    The requested pairs are a job parameter of bounded size, so they are broadcast
    and the two list lookups are map-side joins against the adjacency scan.
    """
    requested = F.broadcast(normalise_pairs(adjacency.sparkSession, pairs))
    users = users_with_lists(adjacency).select("user_id", "friends")
    side_a = users.select(F.col("user_id").alias("user_a"), F.col("friends").alias("fa"))
    side_b = users.select(F.col("user_id").alias("user_b"), F.col("friends").alias("fb"))
    with_a = requested.join(side_a, "user_a")
    joined = F.broadcast(with_a).join(side_b, "user_b")
    is_pair = F.array_contains("fa", F.col("user_b")) | F.array_contains("fb", F.col("user_a"))
    return joined.where(is_pair).select(*PAIR, F.array_sort(F.array_intersect("fa", "fb")).alias("mutual"))


def top_mutual_pairs(adjacency: DataFrame, k: int = 10) -> DataFrame:
    """The k listed pairs with the most mutual friends (ties by user_a, user_b)."""
    return (mutual_friend_counts(adjacency)
            .orderBy(F.desc("mutual_count"), F.asc("user_a"), F.asc("user_b")).limit(k))


def top_mutual_pair_profiles(adjacency: DataFrame, profiles: DataFrame, k: int = 10) -> DataFrame:
    """The top-k pairs with both users' names and addresses; pairs missing a profile drop."""
    top = top_mutual_pairs(adjacency, k)
    pa = profiles.select(F.col("user_id").alias("user_a"), F.col("first_name").alias("a_first_name"),
                         F.col("last_name").alias("a_last_name"), F.col("address").alias("a_address"))
    pb = profiles.select(F.col("user_id").alias("user_b"), F.col("first_name").alias("b_first_name"),
                         F.col("last_name").alias("b_last_name"), F.col("address").alias("b_address"))
    # ``top`` has at most k rows and profiles one row per user, so both joins broadcast
    # a k-bounded side and stream the profile table.
    with_a = F.broadcast(top).join(pa, "user_a")
    both = F.broadcast(with_a).join(pb, "user_b")
    return both.select("user_a", "user_b", "mutual_count", "a_first_name", "a_last_name", "a_address",
                       "b_first_name", "b_last_name", "b_address") \
               .orderBy(F.desc("mutual_count"), F.asc("user_a"), F.asc("user_b"))


def raw_id_counts(adjacency: DataFrame) -> DataFrame:
    """``user_id, id, n``: multiplicity of each non-null id in a user's list as stored
    (repeats and the user's own id kept). One aggregation keyed by ``(user_id, id)``,
    so a long list is spread over many keys rather than handled as one array."""
    return (adjacency.select("user_id", F.explode("friends").alias("id"))
            .where(F.col("id").isNotNull())
            .groupBy("user_id", "id").agg(F.count(F.lit(1)).alias("n")))


def _raw_sets(adjacency: DataFrame) -> DataFrame:
    """Users with a list: ``user_id, friends, ids, repeats, n_raw, n_rep``. ``ids`` are the distinct ids
    of the list as stored, and ``repeats`` those that it holds twice or more, both with their sizes."""
    ids = F.array_sort(F.filter("friends", lambda x: x.isNotNull()))
    # In a sorted list, a repeated id equals the next one.
    pairs = F.zip_with(ids, F.slice(ids, F.lit(2), F.greatest(F.size(ids), F.lit(0))), lambda x, y: F.when(x == y, x))
    cleaned = clean_friends(F.col("friends"), F.col("user_id"))
    return adjacency.where(F.size(cleaned) > 0).select(
        "user_id", cleaned.alias("friends"), F.array_distinct(ids).alias("ids"),
        F.array_distinct(F.filter(pairs, lambda x: x.isNotNull())).alias("repeats"),
    ).select("*", F.size("ids").alias("n_raw"), F.size("repeats").alias("n_rep"))


def pair_repeated_friend_counts(adjacency: DataFrame) -> DataFrame:
    """Per listed pair: distinct ids occurring at least twice across both raw lists.

    These are the ids that both lists hold, and those that one of them repeats. For pairs with a
    long list, ids of the shorter raw list ``s`` are expanded and looked up in the longer one, ``l``;
    those only in ``l`` count when it repeats them, which is ``repeats(l)`` minus those seen in ``s``.
    """
    users = _raw_sets(adjacency)
    pairs = pairs_with(users, ["n_raw", "n_rep"])
    twice = F.array_union(F.array_union("repeats_s", "repeats_l"), F.array_intersect("ids_s", "ids_l"))
    short = (_side_by_side(pairs, users, "n_raw", ["ids", "repeats"])
             .select(*PAIR, F.size(twice).cast("long").alias("repeated_count")))

    oriented = _orient(_with_long_list(pairs, "n_raw"), "n_raw_a", "n_raw_b")
    rep_l = F.when(F.col("l") == F.col("user_a"), F.col("n_rep_a")).otherwise(F.col("n_rep_b"))
    ids = F.concat(F.transform("ids", lambda x: F.struct(x.alias("x"), F.lit(False).alias("again"))),
                   F.transform("repeats", lambda x: F.struct(x.alias("x"), F.lit(True).alias("again"))))
    expanded = (oriented.select(*PAIR, "s", "l", rep_l.alias("rep_l"))
                .join(users.select(F.col("user_id").alias("s"), "ids", "repeats"), "s")
                .select(*PAIR, "l", "rep_l", F.inline(ids)))
    probe = raw_id_counts(adjacency.where(F.size("friends") > LONG_LIST)).toDF("l", "x", "n_l")
    hits = expanded.join(probe, ["l", "x"], "left").withColumn("n_l", F.coalesce("n_l", F.lit(0)))
    # An id of s counts if l has it too, or else if s repeats it.
    per_pair = hits.groupBy(*PAIR).agg(
        F.any_value("rep_l").alias("rep_l"),
        F.count_if(F.col("again") == (F.col("n_l") == 0)).alias("both"),
        F.count_if(~F.col("again") & (F.col("n_l") >= 2)).alias("rep_l_seen"))
    count = F.col("both") + F.col("rep_l") - F.col("rep_l_seen")
    return short.unionByName(per_pair.select(*PAIR, count.cast("long").alias("repeated_count")))


def _both_ways(df: DataFrame, a: str, b: str, first: str, second: str,
               keep: Sequence[str] = ()) -> DataFrame:
    """Each row twice, as ``(first=a, second=b)`` and ``(first=b, second=a)``, from a
    single scan of ``df`` (an explode, not a union that would compute ``df`` twice)."""
    ways = F.array(F.struct(F.col(a).alias(first), F.col(b).alias(second), *keep),
                   F.struct(F.col(b).alias(first), F.col(a).alias(second), *keep))
    return df.select(F.explode(ways).alias("_w")).select("_w.*")


def closest_friend_per_user(adjacency: DataFrame) -> DataFrame:
    """For each user in a listed pair: the partner with the most mutual friends
    (ties to the smallest id). A partial aggregation, so no user's pairs are gathered."""
    counts = mutual_friend_counts(adjacency)
    # Both orientations of each pair from one pass over the counts.
    both = _both_ways(counts, "user_a", "user_b", "user_id", "friend_id", ["mutual_count"])
    best = F.max(F.struct(F.col("mutual_count"), (-F.col("friend_id")).alias("neg")))
    return both.groupBy("user_id").agg(best.alias("b")).select(
        "user_id", (-F.col("b.neg")).alias("friend_id"), F.col("b.mutual_count").alias("mutual_count"))


def mutual_friend_lines(adjacency: DataFrame) -> DataFrame:
    """Each listed pair as a text line ``a<TAB>b<TAB>m1,m2,...``."""
    lists = mutual_friend_lists(adjacency)
    line = F.concat_ws("\t", F.col("user_a").cast("string"), F.col("user_b").cast("string"),
                       F.array_join("mutual", ","))
    return lists.select(line.alias("line"), *PAIR)


# ---------------------------------------------------------------- undirected graph

def listings(adjacency: DataFrame) -> DataFrame:
    """Distinct ``(lister, listed)`` listings: non-null ids other than the lister's own."""
    return (adjacency.select(F.col("user_id").alias("lister"),
                             F.explode(clean_friends(F.col("friends"), F.col("user_id"))).alias("listed")))


def friend_edges(adjacency: DataFrame) -> DataFrame:
    """Undirected edges ``user_a < user_b`` with whether both sides list each other."""
    lst = listings(adjacency)
    forward = (F.col("lister") < F.col("listed")).cast("int")
    return (lst.groupBy(F.least("lister", "listed").alias("user_a"),
                        F.greatest("lister", "listed").alias("user_b"))
            .agg((F.max(forward) != F.min(forward)).alias("reciprocal")))


def adjacency_from_edges(adjacency: DataFrame) -> DataFrame:
    """Symmetric lists rebuilt from all listings in either direction (ids without rows included)."""
    both = _both_ways(listings(adjacency), "lister", "listed", "user_id", "friend_id")
    return (both.groupBy("user_id")
            .agg(F.array_sort(F.collect_set("friend_id")).alias("friends")))


def one_sided_friendships(adjacency: DataFrame) -> DataFrame:
    """Listings whose reverse listing is absent, flagged by whether the listed id has a row."""
    lst = listings(adjacency)
    reverse = lst.select(F.col("listed").alias("lister"), F.col("lister").alias("listed"))
    rows = adjacency.select(F.col("user_id").alias("listed"), F.lit(True).alias("listed_has_row"))
    return (lst.join(reverse, ["lister", "listed"], "left_anti")
            .join(rows, "listed", "left")
            .select("lister", "listed", F.coalesce("listed_has_row", F.lit(False)).alias("listed_has_row")))


def triangle_count(adjacency: DataFrame) -> DataFrame:
    """Number of triangles and of undirected edges.

    Every edge is listed at its user with fewer friends, so that a hub lists next to none and
    nobody more than the square root of twice the edges. Two edges listed at the same user are a
    triangle if a third one joins their other ends.
    """
    edges = friend_edges(adjacency).select("user_a", "user_b")
    degrees = edges.select(F.explode(F.array("user_a", "user_b")).alias("user")).groupBy("user").agg(F.count("*").alias("n"))
    known = edges.join(degrees.toDF("user_a", "n_a"), "user_a").join(degrees.toDF("user_b", "n_b"), "user_b")
    fewer = F.col("n_a") <= F.col("n_b")  # user_a is the smaller id
    listed = known.select(F.when(fewer, F.col("user_a")).otherwise(F.col("user_b")).alias("user"),
                          F.when(fewer, F.col("user_b")).otherwise(F.col("user_a")).alias("end"))
    ends = listed.toDF("user", "user_a").join(listed.toDF("user", "user_b"), "user").where("user_a < user_b")
    closed = ends.join(edges, ["user_a", "user_b"]).select(F.lit(1).alias("c"), F.lit(0).alias("e"))
    marks = closed.unionByName(edges.select(F.lit(0).alias("c"), F.lit(1).alias("e")))
    return marks.agg(F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("triangles"), F.sum("e").cast("long").alias("edges"))


def degree_distribution(adjacency: DataFrame) -> DataFrame:
    """Number of users per cleaned-list size (null lists left out, empty lists as 0)."""
    lists = clean_lists(adjacency).where(F.col("friends").isNotNull())
    return (lists.groupBy(F.col("n_friends").cast("int").alias("n_friends"))
            .agg(F.count(F.lit(1)).alias("n_users")))


def users_without_profiles(adjacency: DataFrame, profiles: DataFrame) -> DataFrame:
    """Adjacency users with no profile row, and whether they have a usable list."""
    lists = clean_lists(adjacency)
    return (lists.join(profiles.select("user_id"), "user_id", "left_anti")
            .select("user_id", F.coalesce(F.col("n_friends") > 0, F.lit(False)).alias("has_list")))


# ---------------------------------------------------------------- friend suggestions

def neighbours(adjacency: DataFrame) -> DataFrame:
    """Undirected neighbour rows ``x, y`` (both directions, each once) from all listings."""
    return _both_ways(listings(adjacency), "lister", "listed", "x", "y").distinct()


def _ranked_members(sigs: DataFrame, block_ids: int) -> DataFrame:
    """``S, v, r``: members of each heavy-friend set ``S`` with their 0-based rank by id.

    Ranks inside a set are built from id blocks of ``block_ids`` consecutive ids: a
    row number inside each (set, block) group - at most ``block_ids`` rows - plus the
    number of members in the set's earlier blocks, so no task holds a whole set.
    """
    blocked = sigs.withColumn("blk", F.floor(F.col("v") / F.lit(block_ids)))
    local = F.row_number().over(Window.partitionBy("S", "blk").orderBy("v"))
    sizes = blocked.groupBy("S", "blk").agg(F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy("S").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("S", "blk", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("off"))
    return (blocked.withColumn("local", local).join(offsets, ["S", "blk"])
            .select("S", "v", (F.col("off") + F.col("local") - 1).alias("r")))


def friend_suggestions(adjacency: DataFrame, n: int = 10, hub_degree: int | None = None,
                       block_ids: int = 1 << 16, work_dir: str | None = None) -> DataFrame:
    """Per user, the ``n`` non-friends sharing the most friends: ``user_id, rank,
    candidate_id, mutual_count`` (ties to the smaller candidate id).

    Friendship is undirected over all listings. The shared-friend count of ``(u, v)``
    sums over common friends ``w``; listing every pair of ``w``'s friends costs
    ``deg(w)^2``, which a hub makes quadratic in the table. So friends are split by
    degree at ``hub_degree`` (default: the square root of the neighbour-row count,
    which leaves at most that many heavy friends):

    * light friends (degree <= threshold) emit their friend pairs, at most
      ``threshold`` rows per neighbour row, summed per pair;
    * heavy friends contribute ``|H(u) & H(v)|``, with ``H(x)`` the sorted set of x's
      heavy friends - a short array, never a hub's list.

    A candidate reached through a light friend gets its light count plus that
    intersection. Candidates reached only through heavy friends score the
    intersection alone, which depends only on ``H(v)``: users are grouped by their
    set ``S``, and for each ``(u, S)`` only the ``n + k`` lowest-id members of ``S``
    are read, ``k`` counting members that ``u`` must skip (itself, its friends and
    light-reached users), found by a range join on rank buckets. The top ``n`` per
    user is a row-number limit, which Spark applies per partition before the shuffle.

    The neighbour rows, light pair counts and heavy-friend sets each feed several
    branches, so they are written once under ``work_dir`` (default: a fresh folder
    under the shared checkpoint folder) and read back, not recomputed per branch.
    """
    work = work_dir.rstrip("/") if work_dir else run_dir(adjacency.sparkSession, "friend_suggestions")
    nb = write_table(neighbours(adjacency), f"{work}/neighbours")
    if hub_degree is None:
        hub_degree = max(1, math.isqrt(nb.count()))
    degree = nb.groupBy(F.col("x").alias("w")).agg(F.count(F.lit(1)).alias("deg"))
    mids = nb.select(F.col("x").alias("w"), F.col("y").alias("v")).join(degree, "w")
    light = mids.where(F.col("deg") <= hub_degree).select("w", "v")
    heavy = mids.where(F.col("deg") > hub_degree).select(F.col("w").alias("h"), "v")

    sigs = write_table(heavy.groupBy("v").agg(F.array_sort(F.collect_list("h")).alias("S")),
                       f"{work}/heavy_sets")
    friend_rows = nb.select(F.col("x").alias("u"), F.col("y").alias("v"))

    # Shared light friends per pair u < v; each light friend adds at most deg^2 / 2 rows. Friends
    # are marked in the same pass. Only pairs in which both have heavy friends meet heavy sets later.
    marked = light.join(sigs.select("v", F.lit(True).alias("has")), "v", "left").select(
        "w", "v", F.col("has").isNotNull().alias("has"))
    shared = (marked.toDF("w", "u", "has_u").join(marked, "w").where("u < v")
              .select("u", "v", F.lit(1).alias("light"), (F.col("has_u") & F.col("has")).alias("both")))
    friends = friend_rows.where("u < v").select("u", "v", F.lit(0).alias("light"), F.lit(None).cast("boolean").alias("both"))
    light_pairs = write_table(shared.unionByName(friends).groupBy("u", "v").agg(
        F.sum("light").alias("light"), F.min("light").alias("least"), F.max("both").alias("both"))
        .where("light > 0").select("u", "v", "light", (F.col("least") == 0).alias("friends"), "both"),
        f"{work}/light_pairs")
    light_rows = _both_ways(light_pairs.where("both"), "u", "v", "u", "v")

    hu = sigs.select(F.col("v").alias("u"), F.col("S").alias("Hu"))
    hv = sigs.select("v", F.col("S").alias("Hv"))
    strangers = light_pairs.where(~F.col("friends"))
    with_heavy = (strangers.where("both").join(hu, "u").join(hv, "v")
                  .select("u", "v", (F.col("light") + F.size(F.array_intersect("Hu", "Hv"))).alias("cnt")))
    via_light = _both_ways(strangers.where(~F.col("both")).select("u", "v", F.col("light").alias("cnt"))
                           .unionByName(with_heavy), "u", "v", "u", "v", ["cnt"])

    # Heavy-only candidates. k(u, S) may count a skipped member twice (a friend also
    # reached through a light friend); a larger prefix only reads a few more rows.
    skipped = (friend_rows.unionByName(light_rows)
               .unionByName(nb.select(F.col("x").alias("u"), F.col("x").alias("v")).distinct()))
    skips = (skipped.join(sigs, "v").groupBy("u", "S").agg(F.count(F.lit(1)).alias("k")))
    sig_keys = sigs.select("S").distinct()
    sets_of_u = (hu.select("u", "Hu", F.explode("Hu").alias("h"))
                 .join(sig_keys.select("S", F.explode("S").alias("h")), "h")
                 .select("u", "Hu", "S").distinct()
                 .join(skips, ["u", "S"], "left")
                 .select("u", "S", F.size(F.array_intersect("Hu", "S")).alias("cnt"),
                         (F.lit(n) + F.coalesce("k", F.lit(0))).alias("m")))
    bucket = max(2 * n, 1)
    wants = sets_of_u.withColumn("j", F.explode(F.sequence(F.lit(0), F.floor((F.col("m") - 1) / bucket))))
    members = _ranked_members(sigs, block_ids).withColumn("j", F.floor(F.col("r") / bucket))
    via_heavy = (wants.join(members, ["S", "j"]).where(F.col("r") < F.col("m"))
                 .where(F.col("u") != F.col("v"))
                 .join(friend_rows, ["u", "v"], "left_anti")
                 .join(light_rows, ["u", "v"], "left_anti")
                 .select("u", "v", "cnt"))

    order = Window.partitionBy("u").orderBy(F.desc("cnt"), F.asc("v"))
    ranked = via_light.unionByName(via_heavy).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).select(
        F.col("u").alias("user_id"), F.col("rank").cast("int").alias("rank"),
        F.col("v").alias("candidate_id"), F.col("cnt").cast("long").alias("mutual_count"))
