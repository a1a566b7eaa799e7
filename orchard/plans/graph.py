"""Runnable friendship-graph jobs over the ``adjacency`` (and ``profiles``) tables.

Each ``*_SQL`` constant states the job's result in plain SQL (DuckDB dialect, default
parameters) over tables registered under their names; the tests compare against it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators import communities
from orchard.operators import graph as ops
from orchard.plans.common import output_dir, store
from orchard.sources.sinks import write_delimited, write_lines
from orchard.sources.tables import read_table


def _adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "adjacency")


def mutual_friends(spark: SparkSession, data_dir: str,
                   pairs: Iterable[tuple[int, int]] = ops.DEFAULT_PAIRS) -> DataFrame:
    """Mutual friends of the requested pairs (a job parameter)."""
    return ops.mutual_friends(_adjacency(spark, data_dir), pairs)


def mutual_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.mutual_friend_lists(_adjacency(spark, data_dir))


def mutual_friend_counts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Mutual-friend count of every listed pair, written as a Parquet table."""
    out = output_dir(spark, "mutual_friend_counts", output)
    return store(ops.mutual_friend_counts(_adjacency(spark, data_dir)), f"{out}/table")


def mutual_friend_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of friend pairs for each count of mutual friends."""
    return ops.mutual_friend_histogram(_adjacency(spark, data_dir))


def top_mutual_pairs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ops.top_mutual_pairs(_adjacency(spark, data_dir), k)


def top_mutual_pair_profiles(spark: SparkSession, data_dir: str, k: int = 10,
                             output: str | None = None) -> DataFrame:
    """Top pairs with profiles, also written as one headerless TSV file in rank order."""
    out = output_dir(spark, "top_mutual_pair_profiles", output)
    result = store(ops.top_mutual_pair_profiles(_adjacency(spark, data_dir),
                                                read_table(spark, data_dir, "profiles"), k),
                   f"{out}/table")
    write_delimited(result, f"{out}/text", mode="overwrite", single_file=True,
                    order_by=[F.desc("mutual_count"), "user_a", "user_b"])
    return result


def pair_repeated_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.pair_repeated_friend_counts(_adjacency(spark, data_dir))


def closest_friend_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.closest_friend_per_user(_adjacency(spark, data_dir))


def export_mutual_friends_text(spark: SparkSession, data_dir: str, output: str | None = None,
                               overwrite: bool = False, single_file: bool = False) -> DataFrame:
    """Write every pair's mutual list as ``a<TAB>b<TAB>m1,m2`` lines.

    Fails when the folder exists unless ``overwrite``; ``single_file`` writes one file
    sorted by ``user_a, user_b``. Returns the written lines.
    """
    out = output_dir(spark, "export_mutual_friends_text", output)
    lines = ops.mutual_friend_lines(_adjacency(spark, data_dir))
    write_lines(lines, f"{out}/text", mode="overwrite" if overwrite else "errorifexists",
                single_file=single_file, order_by=["user_a", "user_b"] if single_file else None)
    return spark.read.text(f"{out}/text").select(F.col("value").alias("line"))


def friend_suggestions(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per user, up to ``n`` non-friends ranked by shared friends."""
    return ops.friend_suggestions(_adjacency(spark, data_dir), n)


def friend_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The community of every user, with many friendships inside and few between them."""
    return communities.friend_communities(_adjacency(spark, data_dir))


def friend_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.friend_edges(_adjacency(spark, data_dir))


def clean_adjacency(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Validated adjacency; users left out are written with their reason to a reject table."""
    out = output_dir(spark, "clean_adjacency", output)
    clean, rejects = ops.clean_adjacency(_adjacency(spark, data_dir))
    store(rejects, f"{out}/rejects")
    return store(clean, f"{out}/clean")


def adjacency_from_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.adjacency_from_edges(_adjacency(spark, data_dir))


def one_sided_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.one_sided_friendships(_adjacency(spark, data_dir))


def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.triangle_count(_adjacency(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.degree_distribution(_adjacency(spark, data_dir))


def users_without_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.users_without_profiles(_adjacency(spark, data_dir), read_table(spark, data_dir, "profiles"))


# Reference SQL ---------------------------------------------------------------

_USERS = """
clean AS (
  SELECT user_id,
         list_sort(list_distinct(list_filter(friends, lambda x: x IS NOT NULL AND x <> user_id))) AS f
  FROM adjacency WHERE friends IS NOT NULL),
users AS (SELECT user_id, f FROM clean WHERE len(f) > 0),
pairs AS (
  SELECT DISTINCT least(u.user_id, u.v) AS user_a, greatest(u.user_id, u.v) AS user_b
  FROM (SELECT user_id, unnest(f) AS v FROM users) u JOIN users w ON w.user_id = u.v),
mutual AS (
  SELECT p.user_a, p.user_b, list_sort(list_intersect(a.f, b.f)) AS m, a.f AS fa, b.f AS fb
  FROM pairs p JOIN users a ON a.user_id = p.user_a JOIN users b ON b.user_id = p.user_b)
"""

MUTUAL_FRIEND_LISTS_SQL = f"WITH {_USERS} SELECT user_a, user_b, m AS mutual FROM mutual"

MUTUAL_FRIEND_COUNTS_SQL = (f"WITH {_USERS} SELECT user_a, user_b, CAST(len(m) AS BIGINT) AS mutual_count "
                            "FROM mutual")

MUTUAL_FRIENDS_SQL = f"""WITH {_USERS}
SELECT user_a, user_b, m AS mutual FROM mutual
WHERE (user_a, user_b) IN (SELECT * FROM (VALUES (1, 2), (1, 3), (2, 10), (3, 4), (10, 11)))
"""

TOP_MUTUAL_PAIRS_SQL = f"""WITH {_USERS}
SELECT user_a, user_b, CAST(len(m) AS BIGINT) AS mutual_count FROM mutual
ORDER BY mutual_count DESC, user_a, user_b LIMIT 10
"""

TOP_MUTUAL_PAIR_PROFILES_SQL = f"""WITH {_USERS},
top AS (SELECT user_a, user_b, CAST(len(m) AS BIGINT) AS mutual_count FROM mutual
        ORDER BY mutual_count DESC, user_a, user_b LIMIT 10)
SELECT t.user_a, t.user_b, t.mutual_count, a.first_name, a.last_name, a.address,
       b.first_name, b.last_name, b.address
FROM top t JOIN profiles a ON a.user_id = t.user_a JOIN profiles b ON b.user_id = t.user_b
"""

PAIR_REPEATED_FRIEND_COUNTS_SQL = f"""WITH {_USERS},
raw AS (SELECT user_id, coalesce(list_filter(friends, lambda x: x IS NOT NULL), []) AS r FROM adjacency),
both_lists AS (
  SELECT m.user_a, m.user_b, list_concat(ra.r, rb.r) AS r
  FROM mutual m JOIN raw ra ON ra.user_id = m.user_a JOIN raw rb ON rb.user_id = m.user_b),
ids AS (SELECT user_a, user_b, unnest(r) AS x FROM both_lists),
reps AS (SELECT user_a, user_b, count(*) AS c FROM
         (SELECT user_a, user_b, x FROM ids GROUP BY ALL HAVING count(*) >= 2) GROUP BY ALL)
SELECT m.user_a, m.user_b, CAST(coalesce(r.c, 0) AS BIGINT) AS repeated_count
FROM mutual m LEFT JOIN reps r USING (user_a, user_b)
"""

CLOSEST_FRIEND_PER_USER_SQL = f"""WITH {_USERS},
counts AS (SELECT user_a, user_b, CAST(len(m) AS BIGINT) AS c FROM mutual),
both_sides AS (SELECT user_a AS u, user_b AS f, c FROM counts
               UNION ALL SELECT user_b, user_a, c FROM counts)
SELECT u AS user_id, arg_max(f, (c, -f)) AS friend_id, max(c) AS mutual_count
FROM both_sides GROUP BY u
"""

EXPORT_MUTUAL_FRIENDS_TEXT_SQL = f"""WITH {_USERS}
SELECT concat(user_a, chr(9), user_b, chr(9), array_to_string(m, ',')) AS line FROM mutual
"""

_LISTINGS = """
listings AS (
  SELECT DISTINCT user_id AS lister, x AS listed
  FROM (SELECT user_id, unnest(friends) AS x FROM adjacency) WHERE x IS NOT NULL AND x <> user_id)
"""

FRIEND_EDGES_SQL = f"""WITH {_LISTINGS}
SELECT least(lister, listed) AS user_a, greatest(lister, listed) AS user_b, count(*) = 2 AS reciprocal
FROM listings GROUP BY ALL
"""

CLEAN_ADJACENCY_SQL = """
SELECT user_id, f AS friends, CAST(len(f) AS INTEGER) AS n_friends FROM (
  SELECT user_id,
         list_sort(list_distinct(list_filter(friends, lambda x: x IS NOT NULL AND x <> user_id))) AS f
  FROM adjacency WHERE friends IS NOT NULL) WHERE len(f) > 0
"""

ADJACENCY_FROM_EDGES_SQL = f"""WITH {_LISTINGS}
SELECT user_id, list_sort(list_distinct(list(friend_id))) AS friends FROM (
  SELECT lister AS user_id, listed AS friend_id FROM listings
  UNION ALL SELECT listed, lister FROM listings) GROUP BY user_id
"""

ONE_SIDED_FRIENDSHIPS_SQL = f"""WITH {_LISTINGS}
SELECT l.lister, l.listed, l.listed IN (SELECT user_id FROM adjacency) AS listed_has_row
FROM listings l ANTI JOIN listings r ON r.lister = l.listed AND r.listed = l.lister
"""

TRIANGLE_COUNT_SQL = f"""WITH {_LISTINGS},
edges AS (SELECT DISTINCT least(lister, listed) AS a, greatest(lister, listed) AS b FROM listings)
SELECT (SELECT count(*) FROM edges e1 JOIN edges e2 ON e1.b = e2.a
        JOIN edges e3 ON e3.a = e1.a AND e3.b = e2.b) AS triangles,
       (SELECT count(*) FROM edges) AS edges
"""

DEGREE_DISTRIBUTION_SQL = """
SELECT CAST(len(list_distinct(list_filter(friends, lambda x: x IS NOT NULL AND x <> user_id))) AS INTEGER)
         AS n_friends, count(*) AS n_users
FROM adjacency WHERE friends IS NOT NULL GROUP BY 1
"""

USERS_WITHOUT_PROFILES_SQL = """
SELECT user_id,
       coalesce(len(list_filter(friends, lambda x: x IS NOT NULL AND x <> user_id)) > 0, false) AS has_list
FROM adjacency WHERE user_id NOT IN (SELECT user_id FROM profiles)
"""

FRIEND_SUGGESTIONS_SQL = f"""WITH {_LISTINGS},
nb AS (SELECT lister AS x, listed AS y FROM listings UNION SELECT listed, lister FROM listings),
cand AS (
  SELECT p.y AS user_id, q.y AS candidate_id, count(*) AS mutual_count
  FROM nb p JOIN nb q ON p.x = q.x AND p.y <> q.y
  WHERE NOT EXISTS (SELECT 1 FROM nb e WHERE e.x = p.y AND e.y = q.y)
  GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY mutual_count DESC, candidate_id) AS rank
  FROM cand)
SELECT user_id, CAST(rank AS INTEGER) AS rank, candidate_id, mutual_count FROM ranked WHERE rank <= 10
"""

MUTUAL_FRIEND_HISTOGRAM_SQL = f"""
SELECT mutual_count, count(*) AS n_pairs FROM ({MUTUAL_FRIEND_COUNTS_SQL}) GROUP BY mutual_count
"""
