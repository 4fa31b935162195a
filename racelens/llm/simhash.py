"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint sums up the word shingles of a text in 64 bits; texts that share most
shingles differ in few bits. Fingerprints that link at r bits or fewer agree in k of
r + k parts of their bits at least, so the values of any k parts name a shard and every link
lies within some shard. The more fingerprints there are, the larger is k, so shards stay
small while each fingerprint goes to a fixed number of them. There the fingerprints form a BK-tree: a child hangs on its
parent by their bit distance, and a search for distance r around a value at distance d
from a node follows only its edges from d - r to d + r.

A shard hands on a chain that connects its groups, not all pairs. The groups of all
shards are joined by repeated least-neighbour steps on the cluster.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racelens.llm.shared import saved

SEED = 42
#: Fingerprints of a shard that are searched together; larger shards are split, each part against each.
SHARD_SIZE = 30_000
#: Parts that name a shard are added until evenly spread fingerprints give shards of no more than this.
EVEN_SHARD = 4_000
MOST_PARTS = 3
HASHES_AT_ONCE = 100_000


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The fingerprint of one text as a signed 64-bit integer; 0 for a text without words."""
    words = (text or b"").lower().split()  # of bytes: A-Z, and ASCII white space
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths) - 1
    starts = (ends - lengths + 1)[:n].tolist()
    ends = ends[-n:].tolist()
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for i in range(0, n, HASHES_AT_ONCE):
        part = slice(i, i + HASHES_AT_ONCE)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[part], ends[part], strict=True)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (signed 64-bit) of every row."""

    def compute(batches):
        for batch in batches:
            values = [fingerprint(x.as_py(), shingle) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(compute, "doc_id long, fingerprint long")


class BKForest:
    """One BK-tree for each group of different values; ``groups`` ascends."""

    def __init__(self, groups: np.ndarray, values: np.ndarray):
        self.values = values
        _, first, self.group = np.unique(groups, return_index=True, return_inverse=True)
        self.roots = first
        keys, children = [], []
        rest, owner = np.delete(np.arange(len(values)), first), np.delete(self.roots[self.group], first)
        while len(rest):  # a level of all trees at a time
            key = owner * 65 + np.bitwise_count(values[rest] ^ values[owner])
            order = np.argsort(key, kind="stable")
            rest, key = rest[order], key[order]
            new = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            keys.append(key[new])
            children.append(rest[new])
            owner = np.repeat(rest[new], np.diff(np.r_[new, len(key)]))
            rest, owner = np.delete(rest, new), np.delete(owner, new)
        key, child = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (keys, children))
        order = np.argsort(key)
        self.edges, self.children = key[order], child[order]

    def near(self, queries: np.ndarray, radius: int):
        """Pairs (query, node) of places at most ``radius`` bits apart, a level at a time."""
        nodes = self.roots[self.group[queries]]
        while len(queries):
            apart = np.bitwise_count(self.values[queries] ^ self.values[nodes]).astype(np.int64)
            hit = apart <= radius
            yield queries[hit], nodes[hit]
            low = np.searchsorted(self.edges, nodes * 65 + np.maximum(apart - radius, 0))
            n = np.searchsorted(self.edges, nodes * 65 + np.minimum(apart + radius, 64), side="right") - low
            queries = np.repeat(queries, n)
            nodes = self.children[np.arange(len(queries)) - np.repeat(np.cumsum(n) - n - low, n)]


def _join_groups(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Gives all members of the groups that the pairs connect the smallest label among them."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        open_ = low != high
        if not open_.any():
            return labels
        a, b = a[open_], b[open_]
        np.minimum.at(labels, high[open_], low[open_])
        while (labels[labels] != labels).any():
            labels = labels[labels]


def linked(shards: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect every group of linked values within a shard, one less than its members."""
    order = np.lexsort((values, shards))
    shards, values = shards[order], values[order]
    new = np.r_[True, (shards[1:] != shards[:-1]) | (values[1:] != values[:-1])][:len(values)]
    shards, values = shards[new], values[new]
    forest, labels = BKForest(shards, values.view(np.uint64)), np.arange(len(values))
    size = np.bincount(forest.group)[forest.group] if len(values) else labels
    # Large shards take fewer queries at once, so that the pairs under search stay bounded.
    step = np.cumsum(np.minimum(size, 4096)) // (1 << 21)
    queries = np.flatnonzero(size > 1)
    for part in np.split(queries, np.flatnonzero(np.diff(step[queries])) + 1):
        for a, b in forest.near(part, radius):
            labels = _join_groups(labels, a, b)
    member = np.flatnonzero(labels != np.arange(len(labels)))
    return values[member], values[labels[member]]


def _link_shards(radius: int):
    def link(batches):
        def out(held):
            a, b = linked(*(np.concatenate(x) for x in zip(*held, strict=True)), radius)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        held, n = [], 0  # whole shards only
        for batch in batches:
            shard, value = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            if n > 500_000 and shard[0] != shard[-1]:
                cut = int(np.argmax(shard != shard[0]))
                yield out([*held, (shard[:cut], value[:cut])])
                held, n, shard, value = [], 0, shard[cut:], value[cut:]
            held.append((shard, value))
            n += len(shard)
        if held:
            yield out(held)

    return link


def shard_masks(n: int, radius: int) -> list[int]:
    """The bits, as signed 64-bit masks, that name the shards of each of ``n`` fingerprints."""
    named = next(k for k in range(1, MOST_PARTS + 1) if k == MOST_PARTS or n >> 64 * k // (radius + k) <= EVEN_SHARD)
    edges = [round(i * 64 / (radius + named)) for i in range(radius + named + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [x - (x >> 63 << 64) for x in map(sum, combinations(parts, named))]


def links(values: DataFrame, radius: int) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all different values of ``fingerprint`` linked at
    ``radius`` bits or fewer."""
    part = F.array(*(F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")).alias("bits"))
                     for i, mask in enumerate(shard_masks(values.count(), radius))))
    rows = values.select("fingerprint", F.explode(part).alias("key"))
    large = rows.groupBy("key").count().where(F.col("count") > SHARD_SIZE)
    own, other = F.pmod(F.xxhash64("fingerprint"), F.col("n")), F.col("other")
    split = rows.join(large.select("key", F.ceil(2 * F.col("count") / SHARD_SIZE).alias("n")), "key", "left").select(
        "fingerprint", "key", F.coalesce("n", F.lit(1)).alias("n"))
    split = split.select("fingerprint", "key", "n", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("other"))
    shard = F.xxhash64("key", F.least(own, other), F.greatest(own, other))  # two that meet are searched as one
    return split.select(shard.alias("shard"), "fingerprint").repartition("shard").sortWithinPartitions(
        "shard").mapInArrow(_link_shards(radius), "a long, b long")


def components(pairs: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node of ``a``, ``b`` except roots.

    Alternates two steps until nothing changes: each node's larger neighbours, then
    its smaller ones, are tied to the least of its neighbourhood. Each step keeps what is
    connected and shortens the ways to the root, so few rounds suffice.
    """
    def state(df):
        row = df.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        return tuple(row)

    edges = pairs.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node <> root")
    edges = saved(edges.distinct(), "links")
    before = None
    while (now := state(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        large = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        large = saved(large.distinct(), "links")
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").select(F.explode(F.array(
            F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")),
        )).alias("edge")).select("edge.*").where("node <> root")
        edges = saved(small.distinct(), "links")
    return edges


def near_duplicates(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed 64-bit) and ``component_id`` of every row.

    ``component_id`` is the smallest ``doc_id`` that links of ``radius`` bits or fewer
    lead to, the document's own included. Texts with fewer than ``shingle`` words count
    as one shingle; a null text or one without words has fingerprint 0 and links like
    any other. Repeated rows are kept. Rows without a ``doc_id`` take part, but name a
    component only where it has no other document, and then it is null. Other columns
    are ignored.
    """
    prints = saved(fingerprints(docs, shingle), "fingerprints")
    values = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = components(links(values.select("fingerprint"), radius)).select(F.col("node").alias("fingerprint"), "root")
    member = values.join(roots, "fingerprint", "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    named = member.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(member.join(named, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")
