"""Group near-duplicate documents by SimHash fingerprints, with vantage-point trees.

Documents with the same fingerprint are merged first.  A vantage-point tree, built from a bounded
sample, deals the distinct fingerprints into shards by their Hamming distance from vantage points.
A fingerprint so close to a shard's boundary that a partner may lie across it goes to both sides,
so every pair within the radius meets in some shard.  Inside a shard the same splitting goes on
until brute force is cheap.  Shards return a link from each fingerprint to its local group, never
all pairs, and the groups are then joined across shards.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardex.llm.texts import TextWork, map_texts
from shardex.session import ensure_checkpoint_dir

SAMPLE, LARGEST_SHARE = 200_000, 0.1
SHARD_SIZE = 4096
BRUTE_FORCE = 1024
CANDIDATES = 8


def simhash(text: bytes, shingle: int = 3) -> bytes:
    """64-bit SimHash (8 bytes, big end first) of the word shingles, repeats included; A-Z count as a-z."""
    words = text.lower().split()
    if not words:
        return bytes(8)
    n = max(1, len(words) - shingle + 1)
    joined = b" ".join(words)
    size = np.fromiter(map(len, words), np.int64, len(words))
    end = np.cumsum(size + 1) - 1
    begin, last = (end - size)[:n].tolist(), end[-n:].tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(begin, last)])
    votes = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(n, 8), axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * votes > n).tobytes()


def fingerprints(docs: DataFrame, keys: list[str], text: str, shingle: int) -> DataFrame:
    """The keys and ``fingerprint``, the SimHash as a signed 64-bit number."""

    def start() -> TextWork:
        return lambda texts: [[int.from_bytes(simhash(t, shingle), "big", signed=True) for t in texts]]

    return map_texts(docs, keys, text, start, {"fingerprint": "long"})


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def choose_split(points: np.ndarray, radius: int, rng: np.random.Generator) -> tuple[np.uint64, int] | None:
    """The vantage point and inner distance that leave the least work, or None if no split pays.

    Points no farther than the inner distance go inside, the others outside; those within
    ``radius`` inside the boundary go outside too.
    """
    best, choice = 0.85 * len(points) ** 2, None
    for v in points[rng.integers(0, len(points), CANDIDATES)]:
        up_to = np.cumsum(np.bincount(distance(points, v), minlength=65)).astype(float)
        band = up_to - np.r_[np.zeros(radius), up_to[:-radius]] if radius else 0
        work = up_to**2 + (len(points) - up_to + band) ** 2
        m = int(work[:-1].argmin())
        if work[m] < best:
            best, choice = work[m], (v, m)
    return choice


@dataclass
class Tree:
    """Vantage points, inner distances and children by node; a node without children is a shard."""

    vantage: np.ndarray
    inner: np.ndarray
    child: np.ndarray

    def shards(self, points: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of each point, once for every shard that it belongs to, and that shard."""
        index, node, done = np.arange(len(points)), np.zeros(len(points), np.int64), []
        while len(index):
            leaf = self.child[node, 0] < 0
            done.append((index[leaf], node[leaf]))
            index, node = index[~leaf], node[~leaf]
            d = distance(points[index], self.vantage[node]).astype(int)
            outside, near = d > self.inner[node], d > self.inner[node] - radius
            index = np.r_[index[~outside], index[near]]
            node = np.r_[self.child[node[~outside], 0], self.child[node[near], 1]]
        return np.concatenate([i for i, _ in done]), np.concatenate([n for _, n in done])


def build_tree(sample: np.ndarray, radius: int, scale: float, shard_size: int = SHARD_SIZE) -> Tree:
    """Split the sample until a shard, ``scale`` times as large in the whole table, is small enough."""
    rng, nodes, open_ = np.random.default_rng(0), [], [(sample, -1, 0)]
    child: list[list[int]] = []
    while open_:
        points, parent, side = open_.pop()
        if parent >= 0:
            child[parent][side] = len(nodes)
        split = choose_split(points, radius, rng) if len(points) * scale > shard_size and len(points) >= 16 else None
        nodes.append(split or (np.uint64(0), 0))
        child.append([-1, -1])
        if split:
            d = distance(points, split[0]).astype(int)
            at = len(nodes) - 1
            open_ += [(points[d <= split[1]], at, 0), (points[d > split[1] - radius], at, 1)]
    return Tree(np.array([v for v, _ in nodes], np.uint64), np.array([m for _, m in nodes]), np.array(child))


def _merge(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of the pairs (a, b); ``group`` points to a smaller member, or to itself."""
    while True:
        while not np.array_equal(up := group[group], group):
            group[:] = up
        a, b = group[a], group[b]
        if not (apart := a != b).any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))


def local_groups(points: np.ndarray, radius: int) -> np.ndarray:
    """For distinct fingerprints, the index of a linked one that stands for its group within these points."""
    rng, group, open_ = np.random.default_rng(0), np.arange(len(points)), [np.arange(len(points))]
    while open_:
        own = open_.pop()
        split = choose_split(points[own], radius, rng) if len(own) > BRUTE_FORCE else None
        if split:
            d = distance(points[own], split[0]).astype(int)
            open_ += [own[d <= split[1]], own[d > split[1] - radius]]
            continue
        step = max(1, BRUTE_FORCE**2 // max(1, len(own)))
        for at in range(0, len(own), step):
            i, j = np.nonzero(distance(points[own[at : at + step], None], points[None, own[at:]]) <= radius)
            if len(i) > min(step, len(own) - at):
                _merge(group, own[at + i], own[at + j])
    _merge(group, np.zeros(0, np.int64), np.zeros(0, np.int64))
    return group


def linked_groups(prints: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct fingerprints (column ``fingerprint``) within the radius."""
    n = prints.count()
    share = min(LARGEST_SHARE, SAMPLE / max(1, n))
    # A hash picks the sample, so it is the same when a lost task runs again.
    picked = prints.filter(F.pmod(F.xxhash64("fingerprint"), F.lit(1_000_000)) < int(share * 1_000_000)).select("fingerprint")
    sample = np.array([r[0] for r in picked.collect()], np.int64).view(np.uint64)
    tree = build_tree(np.sort(sample), radius, n / max(1, len(sample)))

    def deal(batches):
        for batch in batches:
            own = batch.column(0).to_numpy()
            index, shard = tree.shards(own.view(np.uint64), radius)
            yield pa.RecordBatch.from_arrays([pa.array(own[index]), pa.array(shard)], ["fingerprint", "shard"])

    def search(rows: pa.Table) -> pa.Table:
        own = np.sort(rows.column("fingerprint").to_numpy())
        group = local_groups(own.view(np.uint64), radius)
        linked = group != np.arange(len(own))
        return pa.table({"a": own[linked], "b": own[group[linked]]})

    dealt = prints.select("fingerprint").mapInArrow(deal, "fingerprint long, shard long")
    return dealt.groupBy("shard").applyInArrow(search, "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """``vertex`` and ``root``, the smallest vertex that its links reach, for every vertex with a link.

    Each turn first points the larger neighbours of every vertex to its smallest neighbour, then
    the smaller ones.  Neither step makes more links than it gets, and paths shrink fast.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct().checkpoint()
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct().checkpoint()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = smaller.unionByName(least.toDF("a", "b")).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.unionByName(edges.select("b", F.col("b").alias("root")).distinct().toDF("a", "b")).toDF("vertex", "root")
        seen = state


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, one row per row.

    Documents link when their fingerprints differ in at most ``radius`` bits; the component's id is
    the smallest ``doc_id`` that links reach.  Texts without words, null ones included, have
    fingerprint 0 and link like any other.  Missing ids take part but never name a component
    unless all its ids are missing.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), ["doc_id"], "text", shingle).checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = connected(linked_groups(prints, radius))
    rooted = prints.join(roots, F.col("fingerprint") == F.col("vertex"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(rooted.join(firsts, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprint_text(column: str = "fingerprint"):
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(column)), 16, "0")
