"""Near-duplicates, exact search and benchmark passages against direct computations."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash

from orchard.llm import decontamination, simhash, topk
from orchard.llm.components import connected_components


def fingerprint(text: str | None, size: int = 4) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def lowest_linked(values: dict[int, int], most: int) -> dict[int, int]:
    root = {}
    for start in sorted(values):
        found = [] if start in root else [start]
        while found:
            node = found.pop()
            if node not in root:
                root[node] = start
                found += [i for i, v in values.items() if i not in root and (v ^ values[node]).bit_count() <= most]
    return root


def test_near_duplicates_match_all_pairs(spark):
    draw = random.Random(2)
    base = [draw.choices("Red green BLUE dark äther low high of the in".split(), k=draw.randint(0, 90)) for _ in range(40)]
    texts = [" ".join(w) for w in base]
    for words in base * 3:  # near copies, made up by replacing words
        other = [w if draw.random() > 0.02 else "new" for w in words]
        texts.append("\t".join(other))
    texts += [None, "", " \n", "one", "one two", "x " * 40_000]
    rows = [(i, t, "clash", None) for i, t in enumerate(texts)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, root int"))
    values = {i: fingerprint(t) for i, t, *_ in rows}
    roots = lowest_linked(values, 4)
    assert {tuple(r) for r in found.collect()} == {(i, f"{v:016x}", roots[i]) for i, v in values.items()}
    assert len(set(roots.values())) < len(texts) - 30


def test_near_duplicates_of_odd_tables(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = spark.createDataFrame([(2, "a b"), (2, "a b"), (None, "a b"), (7, None)], schema)
    zero = "0" * 16
    assert sorted((r["doc_id"], r["fingerprint"] == zero, r["component_id"]) for r in
                  simhash.near_duplicates(rows).na.fill(-1).collect()) == [(-1, False, 2), (2, False, 2), (2, False, 2), (7, True, 7)]


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 40)] + [(3, 3), (None, 4), (41, 40)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 100 for i in range(100, 161)} | {i: 5 for i in range(5, 40)} | {40: 40, 41: 40}


def test_top_k_matches_sorting_all_scores(spark):
    draw = np.random.default_rng(4)
    vectors = draw.integers(-2, 3, (700, 5)) / 64 * 3 + 0.001  # few values, so many ties
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(1000, None, "x"), (1020, [1.0, None, 0.0, 0.0, 0.0], "x"), (1040, [float("nan")] * 5, "x"),
           (None, [1.0] * 5, "x"), (1060, [float("inf")] * 5, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")
    found = topk.quantised(table, "vec_id", "embedding", scale=64)
    whole = np.floor(64 * vectors).astype(int)
    expected = []
    for q in range(0, 700, 20):
        scores = whole @ whole[q]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != q)[:20]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    got = topk.top_k(found, found.where("id % 20 = 0"), k=20, block_rows=16)
    assert sorted(map(tuple, got.collect())) == expected


def test_top_k_of_small_tables(spark):
    table = spark.createDataFrame([(20, [1]), (20, [1]), (3, [4]), (5, [4])], "id long, vector array<long>")
    assert sorted(map(tuple, topk.top_k(table, table.where("id = 20")).collect())) == [(20, 1, 3, 4), (20, 2, 5, 4)]
    assert topk.top_k(table.limit(0), table.limit(0)).count() == 0


def test_benchmark_passages_with_replaced_words(spark):
    draw = random.Random(8)
    word = lambda: "".join(draw.choices("abcdefgh", k=5))
    items = [[word() for _ in range(40)] for _ in range(8)]
    benchmark = [(i, " ".join(w), "x") for i, w in enumerate(items)] + [(90, None, "x"), (91, "too short", "x"), (None, "a b", "x")]
    noise = lambda: [word() for _ in range(30)]
    docs, expected = [], set()
    for i, words in enumerate(items):
        changed = [w if k % 9 else "other" for k, w in enumerate(words)]  # made-up substitutions
        docs += [(i, " ".join(noise() + words + noise())), (i + 10, ", ".join(noise() + changed).upper()),
                 (i + 20, " ".join(words[:12] + noise())), (i + 30, " ".join(noise()))]
        expected |= {(i, i), (i + 10, i)}
    docs += [(50, None), (51, ""), (52, " ".join(noise() * 3000 + items[0])), (None, "x y")]
    expected.add((52, 0))
    found = decontamination.benchmark_passages(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(benchmark, "item_id long, text string, doc_id string"), block_items=3).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected
    exact = next(r for r in found if r["doc_id"] == 3)
    assert (exact["first_word"], exact["words"], exact["equal_words"]) == (30, 40, 40)
    empty = spark.createDataFrame([], "doc_id long, item_id long, text string")
    assert decontamination.benchmark_passages(empty, empty).count() == 0


def test_longest_passage_matches_all_stretches():
    draw = np.random.default_rng(5)
    patterns = [[1] * 10 + [0] * 3 + [1] * 10, [k % 5 < 4 for k in range(50)], [0, 0, 0], []]
    patterns += [draw.random(n) < share for n in range(17, 26) for share in (0.6, 0.8, 0.85, 0.9) for _ in range(10)]
    for equal in (np.array(p, bool) for p in patterns):
        start, length, count = decontamination.overlap(equal, np.ones(len(equal), bool), 1 - 0.8)
        found = [int(equal[i:j].sum()) for i in range(len(equal)) for j in range(i + 1, len(equal) + 1)
                 if 5 * equal[i:j].sum() >= 4 * (j - i)]
        assert count == max(found, default=0) == equal[start:start + length].sum() and 5 * count >= 4 * length


def test_passages_with_many_replaced_words(spark):
    item = [f"w{k}" for k in range(50)]
    spread = [w if k % 5 < 4 else "other" for k, w in enumerate(item)]  # made-up substitutions
    middle = item[:10] + ["other"] * 3 + item[13:23]
    docs = spark.createDataFrame([(1, " ".join(spread)), (2, " ".join(middle))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = decontamination.benchmark_passages(docs, benchmark)
    assert sorted(map(tuple, found.collect())) == [(1, 7, 0, 49, 40), (2, 7, 0, 23, 20)]


def test_texts_of_one_word_are_searched_in_proportion_to_their_length(monkeypatch):
    searches = []
    whole = decontamination.overlap
    monkeypatch.setattr(decontamination, "overlap", lambda *a: searches.append(1) or whole(*a))
    items = pa.array([b"0 " * 40], pa.binary())
    index = decontamination.benchmark_seeds(np.array([1]), items)
    for words in (4000, 16000):
        searches.clear()
        found = decontamination.passages(pa.array([b"0 " * words, b"", b"0 " * 12], pa.binary()), index, 13, 0.2)
        assert sorted(p[2:] for p in found) == [(at, 40, 40) for at in range(0, words, 40)]
        assert len(searches) <= words / 10


def test_masks_hit_every_pattern_of_replaced_words():
    # Longer passages can be cut into parts of 16 to 31 words, one of which has 80% equal words too.
    for words in range(14, 32):
        replaced = words - max(13, -(-4 * words // 5))
        chosen = np.array(list(combinations(range(words), replaced)), np.int64).reshape(-1, replaced)
        equal = (1 << words) - 1 - (1 << chosen).sum(axis=1)
        for mask in decontamination.MASKS:
            read = sum(1 << i for i in mask)
            for at in range(words - decontamination.SPAN + 1):
                equal = equal[equal >> at & read != read]
        assert not len(equal)


def test_every_copy_of_an_item_is_reported(spark):
    item = [f"w{k}" for k in range(40)]
    gap = [f"gap{k}" for k in range(20)]
    texts = [item + gap + item, item[:20] * 2, item[:15] + gap[:10] + item[25:], ["same"] * 100]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "same " * 40)], "item_id long, text string")
    found = sorted(map(tuple, decontamination.benchmark_passages(docs, benchmark).collect()))
    assert found[:6] == [(0, 7, 0, 40, 40), (0, 7, 60, 40, 40), (1, 7, 0, 20, 20), (1, 7, 20, 20, 20),
                         (2, 7, 0, 15, 15), (2, 7, 25, 15, 15)]
    assert sum(r[3] for r in found[6:]) == 100
