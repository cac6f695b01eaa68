"""Removing byte strings that repeat across documents, with suffix arrays.

Every string of ``WINDOW`` bytes is filed under its minimizer, the least hash
of the short grams inside it, so equal strings meet under the same key
wherever they stand.  Consecutive strings with one minimizer form a region.
Regions whose key occurs in one document only cannot repeat and are left out
early; of equal regions only the first document counts.  The rest is packed
into blocks by key, and each block's suffix array shows which strings occur in
which first document.  A key with more bytes than a block can hold, as at the
edges of a very common passage, has its strings grouped one by one instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailstar.llm.near_duplicates import MIXERS, _mix
from retailstar.llm.text import documents, written

WINDOW, GRAM = 50, 20
BLOCK_BYTES = 4 << 20
KEY_BYTES = 2 << 20


def _words(data: np.ndarray, count: int, at: int = 0) -> np.ndarray:
    """The eight bytes from each of ``count`` places on, as one integer."""
    return np.ndarray((count,), "<u8", data, at, (1,))


def regions(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, first and last start of each run of strings with one minimizer."""
    if len(data) < WINDOW:
        return np.empty(0, np.uint64), np.empty(0, int), np.empty(0, int)
    count = len(data) - GRAM + 1
    least = _mix(_words(data, count) * MIXERS[0] + _words(data, count, GRAM - 8) * MIXERS[1])
    span, width = 1, WINDOW - GRAM + 1
    while span < width:
        step = min(span, width - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return least[first], first, np.append(first[1:], len(least)) - 1


def suffix_array(data: np.ndarray, depth: int = WINDOW) -> np.ndarray:
    """All suffixes in order of at least their first ``depth`` bytes.

    Two-stage sorting: only suffixes smaller than their successor are sorted
    directly; every other one starts with a byte no smaller than its successor
    does, and takes its place as a scan over the buckets passes the successor.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(depth + 8, np.uint8)])
    # Runs of one byte compare by the byte after them; the end is smallest.
    change = np.append(np.flatnonzero(data[1:] != data[:-1]), n - 1)
    after = change[np.searchsorted(change, np.arange(n))]
    smaller = np.flatnonzero((after < n - 1) & (padded[after + 1] > data))
    # The end compares like zero bytes; of equals the later, shorter one is first.
    smaller = smaller[::-1]
    smaller = smaller[np.argsort(np.ndarray((n,), f"S{depth}", padded, 0, (1,))[smaller], kind="stable")]
    starts = np.searchsorted(data[smaller], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    if n:
        waiting[data[-1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        part = np.concatenate(waiting[byte]) if waiting[byte] else np.empty(0, int)
        bucket = []
        while len(part):
            bucket.append(part)
            part = part[part > 0] - 1
            part = part[data[part] == byte]
        bucket.append(smaller[starts[byte]:starts[byte + 1]])
        placed = np.concatenate(bucket)
        out.append(placed)
        before = placed[placed > 0] - 1
        before = before[data[before] > byte]
        before = before[np.argsort(data[before], kind="stable")]
        cuts = np.flatnonzero(np.diff(data[before])) + 1
        for group in np.split(before, cuts) if len(before) else []:
            waiting[data[group[0]]].append(group)
    return np.concatenate(out)


def first_owners(texts: list[bytes], owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every string of ``WINDOW`` bytes in the texts: its text, its start
    there and the smallest owner of any text that contains it."""
    data = np.frombuffer(b"\0".join(texts) + b"\0" * 8, np.uint8)
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes + 1) - sizes - 1
    text = np.repeat(np.arange(len(texts)), sizes - WINDOW + 1)
    start = np.arange(len(text)) - np.repeat(np.cumsum(sizes - WINDOW + 1) - (sizes - WINDOW + 1), sizes - WINDOW + 1) + begins[text]
    owner = np.full(len(data), -1)
    owner[start] = text
    order = suffix_array(data)
    order = order[owner[order] >= 0]
    # Neighbours whose common prefix covers the window hold the same string.
    same = np.ones(len(order) - 1, bool)
    for at in [*range(0, WINDOW - 7, 8), WINDOW - 8]:
        word = _words(data, len(data) - 7 - at, at)
        same &= word[order[1:]] == word[order[:-1]]
    group = np.flatnonzero(np.concatenate([[True], ~same]))
    least = np.minimum.reduceat(owners[owner[order]], group)
    found = np.empty(len(data), np.int64)
    found[order] = np.repeat(least, np.diff(np.append(group, len(order))))
    return text, start - begins[text], found[start]


def _merged(parts: Iterator[pa.RecordBatch], limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += part.nbytes
        if size >= limit:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, size = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _packed(docs: DataFrame) -> DataFrame:
    """(doc_id, data): texts as compressed bytes, to travel light."""
    def pack(batches):
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            data = [squeeze((t.as_py() or "").encode()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(data, pa.binary())], ["doc_id", "data"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, "doc_id long, data binary")


def _shared_keys(docs: DataFrame) -> DataFrame:
    """(doc_id, keys): minimizers that occur in two documents or more."""
    def scan(batches):
        for batch in batches:
            for doc, text in zip(batch.column("doc_id"), batch.column("text")):
                keys = np.unique(regions(np.frombuffer((text.as_py() or "").encode(), np.uint8))[0])
                if len(keys):
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.repeat(doc, len(keys))], ["key", "doc_id"])

    def repeated(batches):
        # A sorted key is shared if the row before or after has it too.  The
        # last row waits for the next batch.
        last, seen = None, False
        for batch in batches:
            rows = pa.Table.from_batches([last, batch] if last else [batch])
            if not len(rows):
                continue
            key = rows["key"].to_numpy()
            same = np.concatenate([[seen], key[1:] == key[:-1], [False]])
            yield from rows.slice(0, len(rows) - 1).filter(pa.array((same[1:] | same[:-1])[:-1])).to_batches()
            last, seen = rows.slice(len(rows) - 1).combine_chunks().to_batches()[0], bool(same[-2])
        if seen:
            yield last
    keys = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda b: _merged(scan(b)), "key long, doc_id long")
    shared = keys.repartition("key").sortWithinPartitions("key").mapInArrow(repeated, "key long, doc_id long")
    return shared.groupBy("doc_id").agg(F.collect_list("key").alias("keys"))


def _shared_regions(packed: DataFrame, keys: DataFrame) -> DataFrame:
    """The regions of shared keys: doc_id, start, key and digest.

    The bytes of equal regions come once from each task, with the smallest
    document of the task, as tasks see their documents in order.
    """
    def cut(batches):
        expand, seen = zstandard.ZstdDecompressor().decompress, set()
        for batch in batches:
            for doc, data, wanted in zip(*(batch.column(c) for c in ("doc_id", "data", "keys"))):
                text = expand(data.as_py())
                key, first, last = regions(np.frombuffer(text, np.uint8))
                hit = np.isin(key.view(np.int64), wanted.values.to_numpy())
                found = [text[a:b + WINDOW] for a, b in zip(first[hit], last[hit])]
                digests = [xxhash.xxh3_64_intdigest(region) for region in found]
                for i, digest in enumerate(digests):
                    if digest in seen:
                        found[i] = None
                    seen.add(digest)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(doc, len(found)), pa.array(first[hit], pa.int32()), pa.array(key[hit].view(np.int64)),
                     pa.array(np.array(digests, np.uint64).view(np.int64)), pa.array(found, pa.binary())],
                    ["doc_id", "start", "key", "digest", "region"])
    return packed.join(keys, "doc_id").sortWithinPartitions("doc_id").mapInArrow(
        lambda b: _merged(cut(b)), "doc_id long, start int, key long, digest long, region binary")


def _owned_strings(firsts: DataFrame) -> DataFrame:
    """For every region (key, digest, region, owner) its spans of strings, each
    with the smallest owner of any region that contains them.

    Equal strings are reduced in each task before they meet, so neither a
    common string nor a common key fills one task.
    """
    regions = firsts.groupBy("key", "digest").agg(F.min("owner").alias("owner"), F.first("region").alias("region"))
    strings = (regions.withColumn("from", F.explode(F.sequence(F.lit(0), F.octet_length("region") - WINDOW)))
               .withColumn("string", F.expr(f"substring(region, from + 1, {WINDOW})")))
    # Read back, the owners are exchanged anew, and Spark can split a skewed join.
    least = written(firsts.sparkSession, strings.groupBy("string").agg(F.min("owner").alias("owner")), "strings")
    # Consecutive strings of one region with one owner make one span.
    region = Window.partitionBy("key", "digest").orderBy("from")
    owned = strings.drop("owner").join(least, "string").select("key", "digest", "from", "owner")
    owned = owned.withColumn("new", (F.col("owner") != F.lag("owner", 1, -1).over(region)).cast("int"))
    owned = owned.withColumn("span", F.sum("new").over(region)).groupBy("key", "digest", "span").agg(
        F.min("from").alias("from"), (F.max("from") + WINDOW).alias("to"), F.first("owner").alias("owner"))
    return owned.groupBy("key", "digest").agg(F.collect_list(F.struct("from", "to", "owner")).alias("owned"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, the (from, to) byte ranges covered by strings
    that also start in a document with a smaller id; no row without any."""
    spark = docs.sparkSession
    found = written(spark, _shared_regions(_packed(docs), _shared_keys(docs)), "regions")
    sizes = found.groupBy("key").agg(F.sum(F.octet_length("region")).alias("size"))
    large = F.col("size") > KEY_BYTES
    # The keys over the limit are few: each has its share of all bytes.
    total, crowded = sizes.agg(F.sum(F.when(~large, F.col("size"))), F.collect_list(F.when(large, F.col("key")))).first()
    total = total or 0
    blocks = F.pmod(F.xxhash64("key"), F.lit(max(1, math.ceil(total / BLOCK_BYTES)))).alias("block")
    firsts = found.where("region is not null").select("key", "digest", "region", F.col("doc_id").alias("owner"), blocks)

    def compare(block: pa.Table) -> pa.Table:
        # Of a region sent by several tasks, the smallest document's stays.
        block = block.sort_by([("digest", "ascending"), ("owner", "ascending")])
        digest = block["digest"].to_numpy()
        block = block.filter(pa.array(np.concatenate([[True], digest[1:] != digest[:-1]])))
        text, start, owner = first_owners(block["region"].to_pylist(), block["owner"].to_numpy())
        # Consecutive strings of one region with one owner make one span.
        first = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (owner[1:] != owner[:-1])]))
        last = np.append(first[1:], len(text)) - 1
        spans = pa.StructArray.from_arrays([pa.array(start[first], pa.int32()), pa.array(start[last] + WINDOW, pa.int32()),
                                            pa.array(owner[first])], ["from", "to", "owner"])
        ends = np.searchsorted(text[first], np.arange(len(block) + 1))
        return pa.table({"key": block["key"], "digest": block["digest"],
                         "owned": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans)})
    crowd = F.col("key").isin(crowded)
    owned = firsts.where(~crowd).groupBy("block").applyInArrow(
        compare, "key long, digest long, owned array<struct<from: int, to: int, owner: long>>")
    if crowded:
        owned = owned.unionByName(_owned_strings(firsts.where(crowd)))
    # One row per region, so a common region meets as many rows as it has places.
    spans = F.expr("transform(filter(owned, o -> o.owner < doc_id),"
                   " o -> named_struct('from', bigint(start + o.from), 'to', bigint(start + o.to)))").alias("spans")
    return (found.select("doc_id", "start", "key", "digest").join(owned, ["key", "digest"]).select("doc_id", spans)
            .where(F.size("spans") > 0).groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans")))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every document's text bytes with repeated strings cut out.

    Returns doc_id, n_bytes, n_removed, n_spans (runs removed) and ``kept``.
    A string of ``WINDOW`` bytes is removed where it also starts in a document
    with a smaller id.  NULL texts are empty; rows without an id, or repeating
    one, neither lose bytes to each other nor make others lose any twice.
    """
    data = F.coalesce(F.col("text"), F.lit(""))
    # Of documents with equal texts, all but the first go whole.
    same = docs.where("doc_id is not null").groupBy(F.sha2(data, 256).alias("same")).agg(F.min("doc_id").alias("first"))
    same = written(docs.sparkSession, docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.sha2(data, 256).alias("same"))
                   .join(same, "same").where("doc_id > first").select("doc_id").distinct(), "copies")
    firsts = docs.where("doc_id is not null").join(same, "doc_id", "left_anti")
    spans = repeated_spans(firsts).unionByName(same.select("doc_id", F.expr("array(named_struct('from', 0L, 'to', -1L))").alias("spans")))

    def cut(batches):
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = []
            for doc, packed, found in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "data", "spans"))):
                text = expand(packed)
                gone = np.zeros(len(text) + 1, np.int64)
                for span in found or []:
                    if span["to"] < 0 and len(text) < WINDOW:
                        continue
                    gone[span["from"]] += 1
                    gone[span["to"]] -= 1
                gone = np.cumsum(gone)[:len(text)] > 0
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                rows.append((doc, len(text), len(text) - len(kept), int(np.count_nonzero(np.diff(gone, prepend=False) & gone)), kept))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows) if rows else [[]] * 5, (*[pa.int64()] * 4, pa.binary()))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return _packed(docs).join(spans, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def dedup_documents(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without repeated strings, as a digest."""
    return without_repeats(documents(spark, root)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
