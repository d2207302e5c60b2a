"""Exact, near and line deduplication against brute force over small made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shardex.llm import near_dedup as N
from shardex.llm.exact_dedup import group_equal_texts, name_documents
from shardex.llm.line_dedup import drop_shared_lines, keep_bitmaps, kept_lines

LONG = "a shared passage that is well over forty characters long"
SCHEMA = "doc_id long, text string, keep string, doc long"


def frame(spark, rows):
    """Documents with two more columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)


ODD = [(1, None), (2, ""), (3, "ab" * 9000), (4, "ab" * 9000), (5, "ab" * 8999 + "ac"), (6, "é\U0001f600" * 30), (7, "é\U0001f600" * 30), (8, "x"), (None, "x")]


def test_equal_texts_share_a_group(spark):
    got = {r.text_sha256: (r.keep_id, r.group_size) for r in group_equal_texts(frame(spark, ODD)).collect()}
    want = defaultdict(list)
    for i, t in ODD:
        want[hashlib.sha256((t or "").encode()).hexdigest()].append(i)
    assert got == {h: (max(i for i in ids if i is not None), len(ids)) for h, ids in want.items()}


@pytest.mark.parametrize("hashed", [F.xxhash64, lambda c: F.xxhash64(c) % 3])
def test_names_tell_texts_apart_even_if_hashes_collide(spark, hashed):
    rng = random.Random(1)
    rows = [(i, "".join(rng.choices("ab", k=rng.randint(0, 9)))) for i in range(200)]
    named = name_documents(frame(spark, rows), block_chars=2, hashed=hashed).collect()
    text, by_name = dict(rows), defaultdict(set)
    for r in named:
        by_name[r.n_blocks, r.name].add(text[r.doc_id])
    assert all(len(texts) == 1 for texts in by_name.values()) and len(by_name) == len(set(text.values()))


def groups_of(prints: list[int], radius: int) -> list[int]:
    """Smallest index of each point's group, by comparing all pairs."""
    up = list(range(len(prints)))

    def top(i):
        while up[i] != i:
            i = up[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                a, b = sorted((top(i), top(j)))
                up[b] = a
    return [top(i) for i in range(len(prints))]


def test_local_groups_equal_all_pairs(monkeypatch):
    monkeypatch.setattr(N, "BRUTE_FORCE", 16)
    rng = random.Random(2)
    seeds = [rng.getrandbits(64) for _ in range(150)]
    points = sorted({s ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for s in seeds for _ in range(4)})
    got = N.local_groups(np.array(points, np.uint64), 2)
    assert got.tolist() == groups_of(points, 2)


def test_every_pair_in_the_radius_meets_in_a_shard():
    rng = random.Random(3)
    points = np.array([rng.getrandbits(64) for _ in range(2000)], np.uint64)
    near = points ^ np.uint64(1 << 5) ^ np.uint64(1 << 40)
    tree = N.build_tree(points, 2, 1.0, shard_size=100)
    a, b = (set(zip(*map(np.ndarray.tolist, tree.shards(p, 2)), strict=True)) for p in (points, near))
    assert len(tree.child) > 20 and {i for i, _ in a & b} == set(range(2000))


def test_a_tenth_of_a_small_table_is_enough_to_deal_it(spark, monkeypatch):
    rng, sizes, build = random.Random(7), [], N.build_tree
    points = sorted({s ^ (1 << rng.randrange(62)) for s in [rng.getrandbits(62) for _ in range(1000)] for _ in range(2)})
    monkeypatch.setattr(N, "build_tree", lambda sample, radius, scale: sizes.append(len(sample)) or build(sample, radius, scale, shard_size=200))
    links = N.linked_groups(spark.createDataFrame([(p,) for p in points], "fingerprint long"), 2)
    got = {r.vertex: r.root for r in N.connected(links).collect()}
    assert [got.get(p, p) for p in points] == [points[g] for g in groups_of(points, 2)]
    assert 0 < sizes[0] < len(points) / 5


def test_near_duplicate_groups_equal_brute_force(spark):
    rng = random.Random(4)
    base = [" ".join(rng.choices("abcdefghij", k=400)) for _ in range(12)]
    rows = [(i, (base[i % 12] + " zz" * (i // 12)).upper() if i % 2 else base[i % 12] + " zz" * (i // 12)) for i in range(48)]
    rows += [(90, None), (91, " \n"), (92, "one two"), (93, "one two"), (93, "one two")]

    def simhash(text):
        words = (text or "").lower().split()
        runs = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [simhash(t) for _, t in rows]
    top = groups_of(prints, 2)
    want = sorted((i, p, min(rows[k][0] for k in range(len(rows)) if top[k] == g)) for (i, _), p, g in zip(rows, prints, top, strict=True))
    got = N.near_duplicate_groups(frame(spark, rows)).collect()
    assert sorted((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got) == want


def test_long_chains_of_links_end_at_the_smallest_vertex(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(60)] + [(101, 100), (100, 101)], "a long, b long")
    assert {(r.vertex, r.root) for r in N.connected(links).collect()} == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}


def test_shared_lines_stay_in_the_last_document_only(spark):
    rows = [(i, f"own {i}\n  {LONG.upper() if i % 2 else LONG}\t\nshort") for i in range(7)] + [(6, f"{LONG}\n{LONG}"), (None, LONG), (20, None), (21, ""), (22, "é" * 39)]
    got = drop_shared_lines(frame(spark, rows))
    want = [(i, t if i == 6 or t is None or LONG not in t.lower() else "\n".join(x for x in t.split("\n") if LONG not in x.lower())) for i, t in rows]
    assert sorted(map(repr, ((r.doc_id, r.text) for r in got.collect()))) == sorted(map(repr, want))
    assert got.columns == ["doc_id", "text", "keep", "doc"]


def test_a_line_spread_over_many_tasks_is_settled(spark):
    text = {i: f"{LONG}\n{i} {'y' * 40}" for i in range(400)}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        bitmaps = keep_bitmaps(frame(spark, text.items()).repartition(5)).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r.doc: kept_lines(text[r.doc].encode(), r.keep)[1].decode() for r in bitmaps} == {i: text[i].split("\n")[1] for i in range(399)}


@pytest.mark.parametrize("job", [group_equal_texts, N.near_duplicate_groups, drop_shared_lines, keep_bitmaps])
def test_empty_tables_give_empty_results(spark, job):
    assert job(frame(spark, [])).count() == 0
