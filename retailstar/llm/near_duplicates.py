"""Near-duplicate documents by circulant MinHash.

A document is the set of its word shingles.  Its signature needs two random
permutations only: the first scatters the shingles over a ring, the second
ranks the ring's places, and coordinate ``k`` is the least rank after turning
the ring ``k`` places.  Equal runs of coordinates (bands) bring similar
documents together; links are then confirmed on the full sets.

Documents with equal sets are one document until the end.  Band partners are
tied to the band's smallest document, or, where they are unlike it, to those
they resemble, and candidates that hang together form clusters.  Inside a cluster each document's rarest shingles
are indexed: a partner must contain one of them, so most pairs are never
looked at, and pairs already connected need no check.  Clusters of more than
``BLOCK`` documents are compared block against block.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm.components import connected_components
from retailstar.llm.text import documents, written

RING = 1 << 20
BANDS, ROWS = 32, 6
BLOCK = 4096
SKETCHES = 1 << 14
MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                   0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3], np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class Shingler:
    """Turns texts into sorted arrays of distinct 64-bit shingle hashes."""

    def __init__(self, n_words: int):
        self._n = n_words
        self._words: dict[bytes, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        # bytes.lower and bytes.split know ASCII letters and white space only.
        words = (text or "").encode().lower().split()
        if not words:
            return np.empty(0, np.uint64)
        known = self._words
        if len(known) > 500_000:
            known.clear()
        for word in set(words).difference(known):
            known[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        codes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        n = min(self._n, len(words))
        total = np.full(len(words) - n + 1, n, np.uint64)
        for k in range(n):
            total = _mix(total + codes[k:len(codes) - n + 1 + k] * MIXERS[k % len(MIXERS)])
        return np.unique(total)


def signer(seed: int = 7):
    """A function from a shingle set to its ``BANDS * ROWS`` coordinates."""
    width = BANDS * ROWS
    ranks = np.random.default_rng(seed).permutation(RING).astype(np.uint32)
    turns = np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[:width]]), width)

    def sign(shingles: np.ndarray) -> np.ndarray:
        places = _mix(shingles + np.uint64(seed)) & np.uint64(RING - 1)
        least = np.full(width, RING, np.uint32)
        for start in range(0, len(places), 4096):
            np.minimum(least, turns[places[start:start + 4096]].min(axis=0), out=least)
        return least
    return sign


def signatures(docs: DataFrame, n_words: int) -> DataFrame:
    """Per row: doc_id, n_shingles, a digest of the set, its bands and a
    sketch of one bit per coordinate.  Texts without words have no bands."""
    def sign_all(batches):
        shingle, sign = Shingler(n_words), signer()
        weights = MIXERS[np.arange(ROWS)]
        for batch in batches:
            rows = {"n_shingles": [], "digest": [], "bands": [], "sketch": []}
            for text in batch.column("text"):
                found = shingle(text.as_py())
                least = sign(found)
                bands = _mix((least.reshape(BANDS, ROWS).astype(np.uint64) * weights).sum(axis=1)
                             + np.arange(BANDS, dtype=np.uint64) * MIXERS[-1]) if len(found) else found
                rows["n_shingles"].append(len(found))
                rows["digest"].append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                rows["bands"].append(bands.view(np.int64))
                rows["sketch"].append(np.packbits((least & 1).astype(bool)).view(np.int64))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array(rows["n_shingles"], pa.int64()),
                "digest": pa.array(rows["digest"], pa.binary()), "bands": pa.array(rows["bands"], pa.list_(pa.int64())),
                "sketch": pa.array(rows["sketch"], pa.list_(pa.int64()))})
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign_all, "doc_id long, n_shingles long, digest binary, bands array<long>, sketch array<long>")


def alike(ids: np.ndarray, sketches: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Links that connect just what all pairs of sketches with at most
    ``limit`` differing bits connect."""
    free, links = np.arange(len(ids)), []
    while len(free):
        queue, free = [free[0]], free[1:]
        while queue and len(free):
            x = queue.pop()
            near = np.bitwise_count(sketches[free] ^ sketches[x]).sum(axis=1) <= limit
            links += [(int(ids[x]), int(ids[y])) for y in free[near]]
            queue += free[near].tolist()
            free = free[~near]
    return links


def candidates(sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) that connect all documents with a common band whose
    sketches leave room for the wanted similarity.

    Each document is compared with the smallest one of its bands.  Those unlike
    it may still resemble each other, or one that is tied to it: the former are
    compared among themselves, the latter differ from the smallest by no more
    than both steps together and are tied to it too.
    """
    # Half of the unequal coordinates differ in their bit; allow 4.5 deviations.
    width, p = BANDS * ROWS, (1 - similarity) / 2
    limit = math.ceil(width * p + 4.5 * math.sqrt(width * p * (1 - p)))
    bands = sets.select("doc_id", F.explode("bands").alias("band"))
    first = bands.groupBy("band").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    pairs = (bands.join(first, "band").where("a < doc_id").groupBy("a", F.col("doc_id").alias("b"))
             .agg(F.collect_list("band").alias("bands")))
    side = sets.select("doc_id", "sketch")
    differing = sum((F.bit_count(F.col("x")[i].bitwiseXOR(F.col("y")[i])) for i in range(width // 64)), F.lit(0))
    pairs = written(sets.sparkSession, pairs.join(side.toDF("a", "x"), "a").join(side.toDF("b", "y"), "b")
                    .select("a", "b", "bands", differing.alias("apart"), F.when(differing > limit, F.col("y")).alias("sketch")), "pairs")
    near = pairs.where(F.col("apart") <= limit)
    far = pairs.where(F.col("apart") > limit).withColumn("band", F.explode("bands"))
    reach = near.select(F.explode("bands").alias("band"), "apart").groupBy("band").agg(F.max("apart").alias("reach"))
    between = far.join(reach, "band").where(F.col("apart") <= F.col("reach") + limit)

    # Each document meets every block of its band once.
    blocks = far.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select(
        "band", F.ceil(F.col("n") / SKETCHES).alias("blocks"))
    own = F.pmod(F.xxhash64("b"), F.col("blocks"))
    others = (far.select("band", "b", "sketch").join(blocks, "band").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("band", "b", "sketch", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))

    def compare(band: pa.Table) -> pa.Table:
        sketches = band["sketch"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(band), -1)
        found = alike(band["b"].to_numpy(), sketches, limit)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})
    return (near.select("a", "b").unionByName(between.select("a", "b"))
            .unionByName(others.groupBy("band", "i", "j").applyInArrow(compare, "a long, b long")).distinct())


def link(ids: np.ndarray, sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Links that connect just what all links of at least ``similarity``
    connect, found by a search that leaves out documents already reached."""
    tokens, flat = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    coded = np.split(flat, np.cumsum(sizes)[:-1])
    rarity = np.bincount(flat, minlength=len(tokens))
    # Whoever overlaps enough with a set contains one of its rarest tokens.
    rare = [c[np.argsort(rarity[c], kind="stable")[:len(c) - math.ceil(similarity * len(c) - 1e-9) + 1]] for c in coded]
    owner = np.repeat(np.arange(len(sets)), [len(r) for r in rare])
    token = np.concatenate(rare)
    order = np.argsort(token, kind="stable")
    owner, ends = owner[order], np.cumsum(np.bincount(token, minlength=len(tokens)))
    starts = np.concatenate([[0], ends[:-1]])
    free, here, links = np.ones(len(sets), bool), np.zeros(len(tokens), bool), []
    for root in range(len(sets)):
        if not free[root]:
            continue
        free[root] = False
        queue = [root]
        while queue:
            x = queue.pop()
            lists = [owner[starts[t]:ends[t]] for t in coded[x][starts[coded[x]] < ends[coded[x]]]]
            near = np.unique(np.concatenate(lists)) if lists else np.empty(0, int)
            near = near[free[near]]
            near = near[np.minimum(sizes[near], sizes[x]) >= similarity * np.maximum(sizes[near], sizes[x]) - 1e-9]
            here[coded[x]] = True
            for y in near:
                shared = int(here[coded[y]].sum())
                if shared >= similarity * (sizes[x] + sizes[y] - shared) - 1e-9:
                    free[y] = False
                    queue.append(y)
                    links.append((int(ids[x]), int(ids[y])))
            here[coded[x]] = False
    return links


def confirmed_links(docs: DataFrame, clusters: DataFrame, n_words: int, similarity: float, block: int) -> DataFrame:
    """Links (a, b) confirmed on full sets inside each cluster (node, component)."""
    sizes = clusters.groupBy("component").agg(F.ceil((F.count("*") + 1) / block).alias("blocks"))
    members = clusters.union(clusters.select("component", "component").distinct()).join(sizes, "component")
    # Each document meets every block of its cluster once.
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    members = (members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("node", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    # Texts are exchanged at any size, so that disk use grows in proportion.
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").hint("merge").join(members, "node")

    def compare(cluster: pa.Table) -> pa.Table:
        cluster, shingle = cluster.sort_by("node"), Shingler(n_words)
        found = link(cluster["node"].to_numpy(), [shingle(t.as_py()) for t in cluster["text"]], similarity)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})
    return texts.groupBy("component", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, n_words: int = 5, similarity: float = 0.8, block: int = BLOCK) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    Documents are linked when their shingle sets have at least this Jaccard
    similarity; the component is named by the smallest id reachable.  A text
    shorter than a shingle counts as one; texts without words, NULL texts and
    rows without an id are linked with nothing.
    """
    spark = docs.sparkSession
    signed = written(spark, signatures(docs, n_words), "signatures")
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    firsts = filled.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = filled.select("doc_id", "digest").join(firsts, "digest").where("doc_id != first").select(
        F.col("doc_id").alias("b"), F.col("first").alias("a"))
    sets = (filled.join(firsts, "digest").where("doc_id = first").select("doc_id", "bands", "sketch")
            .dropDuplicates(["doc_id"]))
    clusters = connected_components(candidates(sets, similarity), "clusters")
    links = confirmed_links(docs, clusters, n_words, similarity, block)
    found = connected_components(links.unionByName(copies), "components")
    return (signed.select("doc_id", "n_shingles").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def first_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document, the smallest id, of every component."""
    extra = (near_duplicates(docs, **options).where("component_id != doc_id")
             .select(F.col("doc_id").alias("_extra")).distinct())
    return docs.join(extra, docs["doc_id"] == F.col("_extra"), "left_anti")


def group_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents whose three-word shingle sets overlap by 85%."""
    return near_duplicates(documents(spark, root), n_words=3, similarity=0.85).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
