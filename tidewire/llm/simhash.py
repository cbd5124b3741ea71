"""Near-duplicate texts by SimHash fingerprints.

A fingerprint has a bit set where more than half of the hashes of a text's
word shingles have it set, so texts that share most shingles get fingerprints
that differ in few bits.  Texts are linked when their fingerprints differ in
at most ``radius`` bits; groups are the connected components of these links.

Fingerprints are cut into ``radius + 2`` blocks of bits.  Two of them within
the radius agree on at least two whole blocks, so for each pair of blocks the
fingerprints that agree on it form a shard.  A shard is searched with a
BK-tree: children are keyed by their distance to the parent, and only those
within the radius of the searched distance are followed.  Large shards are cut
into several trees of bounded size, each searched by the whole shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewire.llm.components import components, local_components, stored
from tidewire.llm.rows import with_computed
from tidewire.llm.words import text_bytes

SEED = 42
TREE_ROWS = 20_000
SEARCHED_AT_ONCE = 1024


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 4, into: str = "fingerprint",
                      carry: list[str] | None = None) -> DataFrame:
    """``docs`` with the 64-bit SimHash of each text.

    Words are runs of anything but ASCII white space, with A-Z lower-cased;
    shingles are ``shingle`` consecutive words joined by a space, repeats
    included.  A shorter text is one shingle; a null or empty text gets zero.
    """
    def start() -> Callable:
        from xxhash import xxh64_intdigest

        def fingerprint(text: bytes) -> int:
            joined = b" ".join(text.lower().split())
            if not joined:
                return 0
            cuts = np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == 32)
            begins, ends = np.append(0, cuts + 1), np.append(cuts, len(joined))
            if len(begins) > shingle:
                begins, ends = begins[:1 - shingle or None], ends[shingle - 1:]
            else:
                begins, ends = begins[:1], ends[-1:]
            hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(begins.tolist(), ends.tolist())], dtype="<u8")
            votes = np.zeros(64, dtype=np.int64)
            for at in range(0, len(hashes), 1 << 16):
                bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                votes += bits.sum(axis=0, dtype=np.int64)
            return int.from_bytes(np.packbits(2 * votes > len(hashes), bitorder="little").tobytes(), "little", signed=True)

        def compute(column: pa.Array) -> list[pa.Array]:
            data, offsets = text_bytes(column)
            whole, at = data.tobytes(), offsets.tolist()
            return [pa.array([fingerprint(whole[a:b]) for a, b in zip(at, at[1:])], type=pa.int64())]
        return compute

    return with_computed(docs, text, [T.StructField(into, T.LongType())], start, carry)


class Forest:
    """BK-trees, one for each group of distinct fingerprints, built level by level."""

    def __init__(self, prints: np.ndarray, groups: np.ndarray):
        self.prints = prints
        self.groups, self.roots, under = np.unique(groups, return_index=True, return_inverse=True)
        at, rest = self.roots[under], np.arange(len(prints))
        keys, nodes = [], []
        placed = self.roots
        while True:
            waiting = np.ones(len(prints), dtype=bool)
            waiting[placed] = False
            keep = waiting[rest]
            rest, at = rest[keep], at[keep]
            if not len(rest):
                break
            key = at * 65 + np.bitwise_count(prints[rest] ^ prints[at])
            found, first, which = np.unique(key, return_index=True, return_inverse=True)
            placed = rest[first]
            keys.append(found)
            nodes.append(placed)
            at = placed[which]
        keys = np.concatenate([*keys, np.empty(0, dtype=np.int64)]).astype(np.int64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.nodes = np.concatenate([*nodes, np.empty(0, dtype=np.int64)]).astype(np.int64)[order]

    def within(self, prints: np.ndarray, groups: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """``(searched, found)`` index pairs at most ``radius`` bits apart in the same group."""
        root = np.minimum(np.searchsorted(self.groups, groups), len(self.groups) - 1)
        who = np.flatnonzero(self.groups[root] == groups)
        node = self.roots[root[who]]
        searched, found = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
        while len(who):
            apart = np.bitwise_count(prints[who] ^ self.prints[node]).astype(np.int64)
            near = apart <= radius
            searched.append(who[near])
            found.append(node[near])
            low = np.searchsorted(self.keys, node * 65 + np.maximum(apart - radius, 0))
            high = np.searchsorted(self.keys, node * 65 + np.minimum(apart + radius, 64), side="right")
            many = high - low
            skip = np.cumsum(many) - many
            child = np.arange(int(many.sum())) - np.repeat(skip - low, many)
            who, node = np.repeat(who, many), self.nodes[child]
        return np.concatenate(searched), np.concatenate(found)


def _shards(nodes: DataFrame, radius: int) -> DataFrame:
    """Each fingerprint once for every pair of its blocks, with the shard's key."""
    blocks = radius + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    keys = [F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(signed(masks[a] | masks[b]))))
            for i, (a, b) in enumerate(combinations(range(blocks), 2))]
    return nodes.select("node", "print", F.explode(F.array(*keys)).alias("shard"))


def fingerprint_links(nodes: DataFrame, radius: int = 4, tree_rows: int = TREE_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect the same nodes as all pairs within ``radius``.

    ``nodes`` has a distinct ``print`` for each ``node``.  A tree yields at most
    one link for each fingerprint that searches it, however many are close.
    """
    shards = _shards(nodes, radius)
    large = (shards.groupBy("shard").agg(F.count("*").alias("rows")).where(F.col("rows") > tree_rows)
             .select("shard", F.ceil(F.col("rows") / tree_rows).cast("int").alias("trees")))
    own = F.pmod(F.xxhash64("print"), F.col("trees")).cast("int")
    dealt = (shards.join(large, "shard", "left").withColumn("trees", F.coalesce("trees", F.lit(1)))
             .select("node", "print", "shard", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("trees") - 1)).alias("tree"))
             .select("node", "print", F.xxhash64("shard", "tree").alias("shard"), (F.col("own") == F.col("tree")).alias("member")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        node, prints, shard, member = (table.column(i).to_numpy() for i in range(4))
        order = np.argsort(shard, kind="stable")
        node, prints, shard, member = node[order], prints[order].view(np.uint64), shard[order], member[order]
        _, start, size = np.unique(shard, return_index=True, return_counts=True)
        alone = np.repeat(size == 1, size)
        node, prints, shard, member = node[~alone], prints[~alone], shard[~alone], member[~alone]
        if not member.any():
            return
        inside = np.flatnonzero(member)
        forest = Forest(prints[inside], shard[inside])
        for at in range(0, len(node), SEARCHED_AT_ONCE):
            to = at + SEARCHED_AT_ONCE
            who, found = forest.within(prints[at:to], shard[at:to], radius)
            near, pair = np.unique(np.concatenate([who + at, inside[found]]), return_inverse=True)
            label = local_components(len(near), pair[:len(who)], pair[len(who):])
            linked = np.flatnonzero(label != np.arange(len(near)))
            yield pa.RecordBatch.from_arrays([pa.array(node[near[linked]]), pa.array(node[near[label[linked]]])], names=["a", "b"])

    return dealt.repartition("shard").mapInArrow(search, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
                    radius: int = 4) -> DataFrame:
    """``(key, fingerprint, component)``: the smallest key reachable over links.

    Rows without a key are left out.  Rows with equal fingerprints are linked
    through one node, so copies never meet in pairs.
    """
    prints = stored(with_fingerprints(docs.where(F.col(key).isNotNull()), text, shingle, "print", [key]), "fingerprints")
    nodes = prints.groupBy("print").agg(F.min(F.col(key).cast("long")).alias("node"))
    found = components(fingerprint_links(nodes, radius))
    groups = nodes.join(found, "node", "left").select("print", F.coalesce("component", "node").alias("component"))
    return prints.join(groups, "print").select(key, F.col("print").alias("fingerprint"), "component")
