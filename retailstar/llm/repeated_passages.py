"""Removing passages of words that repeat across documents, by block anchors.

Every document's text is cut into non-overlapping blocks of ``ANCHOR`` words,
and these are indexed.  Every rolling window of as many words, of every
document, probes the index.  Any passage of ``PASSAGE`` words holds one whole
block wherever it stands, so a shared passage cannot escape.  From each hit the
match is extended: all passages around it are looked up whole, and those that
overlap grow together into the longest exact repeats.

Documents are worked on in packs.  A pack asks about each distinct window once,
so a passage in very many documents is no more than one question of each pack,
and gets one bit per question back.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm.text import documents, written
from retailstar.llm.token_files import _text_batches

PASSAGE, ANCHOR = 13, 7  # a passage of 2 n - 1 words holds a whole block of n
PACK_BYTES = 8 << 20
BUCKET_BYTES = 32 << 20  # of text whose windows are compared in one task
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_ODD = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


def _packs(docs: DataFrame) -> DataFrame:
    """Runs of documents as one row each, with their compressed texts."""
    def pack(batches):
        from pyspark import TaskContext
        number, squeeze = TaskContext.get().partitionId() << 32, zstandard.ZstdCompressor(level=3).compress
        for ids, texts in _text_batches(batches, PACK_BYTES):
            data = [t.encode() for t in texts]
            yield pa.RecordBatch.from_pydict({
                "pack": [number], "doc_ids": pa.array([ids], pa.list_(pa.int64())),
                "sizes": pa.array([[len(t) for t in data]], pa.list_(pa.int64())), "texts": [squeeze(b"".join(data))]})
            number += 1
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pack, "pack long, doc_ids array<long>, sizes array<long>, texts binary")


class Pack:
    """The words of a pack in a row, and their windows as hashes."""

    def __init__(self, row: dict, buckets: int):
        data, at, number = zstandard.ZstdDecompressor().decompress(row["texts"]), 0, {}
        self.ids, self.words, self.buckets = row["doc_ids"], [], np.uint64(buckets)
        sizes, codes = [], []
        for size in row["sizes"]:
            found = _WORD.findall(data[at:at + size])
            codes.append(np.array([number.setdefault(w, len(number)) for w in found], np.int64))
            self.words += found
            sizes.append(len(found))
            at += size
        self.sizes = np.array(sizes, np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self._hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in number], np.uint64)[np.concatenate(codes)]
        self._doc = np.repeat(np.arange(len(sizes)), self.sizes)
        self._owner = np.array([-1 if i is None else i for i in self.ids], np.int64)
        self._named = np.array([i is not None for i in self.ids], bool)

    def _windows(self, size: int, odd: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash of ``size`` words from each on, and whether one document,
        which has an id, holds them all."""
        count = max(0, len(self.words) - size + 1)
        out = np.zeros(count, np.uint64)
        for i in range(size):
            out = out * np.uint64(odd) + self._hashes[i:i + count]
        doc = self._doc[:count]
        return out, (doc == self._doc[size - 1:size - 1 + count]) & self._named[doc]

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(32)) * self.buckets >> np.uint64(32)

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each window as bucket << 32 | 32 more bits; the distinct ones of
        valid windows, whether one is a block, and whether it stands twice."""
        hashes, valid = self._windows(ANCHOR, _ODD[0])
        codes = self._bucket(hashes) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)
        place = np.arange(len(codes)) - self.starts[self._doc[:len(codes)]]
        marked = np.sort((codes << np.uint64(1) | (place % ANCHOR == 0))[valid])
        distinct = marked >> np.uint64(1)
        first = np.flatnonzero(np.append(True, distinct[1:] != distinct[:-1])[:len(distinct)])
        last = np.append(first[1:], len(distinct)) - 1 if len(first) else first
        return np.where(valid, codes, np.uint64(2**64 - 1)), distinct[first], (marked[last] & np.uint64(1)).astype(bool), last > first

    def passages(self, hits: np.ndarray) -> tuple[np.ndarray, ...]:
        """The passages around the hits: where each starts, its number among
        the distinct ones, and these ones' buckets, hashes and first owners."""
        codes, distinct, _, _ = self.anchors()
        at = np.searchsorted(distinct, codes)
        known = at < len(distinct)
        known[known] = hits[at[known]]
        upto = np.append(0, np.cumsum(known))
        hashes, valid = self._windows(PASSAGE, _ODD[1])
        starts = np.flatnonzero(valid & (upto[PASSAGE - ANCHOR + 1:][:len(valid)] > upto[:len(valid)]))
        # The bucket comes from another hash, so both count when comparing.
        hashes, bucket = hashes[starts], self._bucket(self._windows(PASSAGE, _ODD[2])[0][starts])
        order = np.lexsort((hashes, bucket))
        new = np.append(True, (np.diff(hashes[order]) != 0) | (np.diff(bucket[order]) != 0))[:len(order)]
        first, number = np.flatnonzero(new), np.empty(len(order), np.int64)
        number[order] = np.cumsum(new) - 1
        owners = self._owner[self._doc[starts]]
        least = np.minimum.reduceat(owners[order], first) if len(first) else owners
        return starts, number, bucket[order][first], hashes[order][first], least

    def repeated(self, hits: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """Which words are covered by a passage of a document with a smaller id."""
        starts, number, _, _, least = self.passages(hits)
        gone = starts[earlier[number] | (self._owner[self._doc[starts]] > least[number])]
        change = np.zeros(len(self.words) + PASSAGE + 1, np.int64)
        change[gone] += 1
        change[gone + PASSAGE] -= 1
        return np.cumsum(change)[:len(self.words)] > 0


def _questions(pack: int, buckets: np.ndarray, keys: np.ndarray, notes: np.ndarray) -> pa.RecordBatch:
    """Sorted keys with their notes, a row for each bucket."""
    first = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1])[:len(buckets)])
    squeeze, ends = zstandard.ZstdCompressor(level=1).compress, np.append(first[1:], len(buckets))
    return pa.RecordBatch.from_pydict({
        "pack": np.full(len(first), pack), "bucket": buckets[first].astype(np.int64),
        "keys": pa.array([keys[i:j].tobytes() for i, j in zip(first, ends)], pa.binary()),
        "notes": pa.array([squeeze(notes[i:j].tobytes()) for i, j in zip(first, ends)], pa.binary())})


QUESTIONS = "pack long, bucket long, keys binary, notes binary"


def _answers(questions: DataFrame, name: str, key: str, note: str,
             judge: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """(pack, ``name``): a bit for each question of a pack, in its order.

    ``judge`` gets the notes in order of their keys, where each key begins and
    how often it comes.
    """
    def compare(table: pa.Table) -> pa.Table:
        expand = zstandard.ZstdDecompressor().decompress
        held = table["keys"].to_pylist()
        keys = np.frombuffer(b"".join(held), key)
        notes = np.frombuffer(b"".join([expand(x) for x in table["notes"].to_pylist()]), note)
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
        yes = np.empty(len(keys), bool)
        yes[order] = judge(notes[order], first, np.diff(np.append(first, len(keys))))
        ends = np.cumsum([len(x) // keys.itemsize for x in held])
        return pa.table({"pack": table["pack"], "bucket": table["bucket"], "n": np.diff(np.append(0, ends)),
                         "bits": [np.packbits(x).tobytes() for x in np.split(yes, ends[:-1])]})
    bits = questions.groupBy("bucket").applyInArrow(compare, "pack long, bucket long, n long, bits binary")
    return bits.groupBy("pack").agg(F.sort_array(F.collect_list(F.struct("bucket", "n", "bits"))).alias(name))


def _unpacked(answers: list[dict] | None) -> np.ndarray:
    return np.concatenate([np.zeros(0, bool), *(np.unpackbits(np.frombuffer(x["bits"], np.uint8), count=x["n"]).astype(bool)
                                                for x in answers or [])])


def _shared(notes: np.ndarray, first: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Windows that are a block somewhere (1) and stand in two places (2 if in
    one pack)."""
    seen = np.bitwise_or.reduceat(notes, first)
    return np.repeat((seen & 1 > 0) & ((times > 1) | (seen & 2 > 0)), times)


def _owned_earlier(owners: np.ndarray, first: np.ndarray, times: np.ndarray) -> np.ndarray:
    return np.repeat(np.minimum.reduceat(owners, first), times) < owners


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every document's words without those of passages seen before.

    Returns doc_id, n_words, n_removed, ``spans`` (the removed runs as word
    positions from, to) and ``kept``, the other words joined by a space.  A
    word goes if it is covered by ``PASSAGE`` consecutive words that also stand
    in a document with a smaller id.  NULL and empty texts have no words; rows
    without an id, or with equal ids, take no words from each other.
    """
    spark = docs.sparkSession
    packs = written(spark, _packs(docs), "packs")
    size = packs.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    buckets = math.ceil((size + 1) / BUCKET_BYTES)

    def probe(batches):
        for batch in batches:
            for row in batch.to_pylist():
                _, codes, is_block, twice = Pack(row, buckets).anchors()
                yield _questions(row["pack"], codes >> np.uint64(32), codes.astype(np.uint32), is_block + 2 * twice.astype(np.uint8))
    hits = written(spark, _answers(packs.mapInArrow(probe, QUESTIONS), "hits", "<u4", "u1", _shared), "anchor-hits")

    def extend(batches):
        for batch in batches:
            for row in batch.to_pylist():
                _, _, bucket, hashes, least = Pack(row, buckets).passages(_unpacked(row["hits"]))
                yield _questions(row["pack"], bucket, hashes, least)
    earlier = _answers(packs.join(hits, "pack").mapInArrow(extend, QUESTIONS), "earlier", "<u8", "<i8", _owned_earlier)

    def cut(batches):
        for batch in batches:
            for row in batch.to_pylist():
                pack = Pack(row, buckets)
                gone = pack.repeated(_unpacked(row["hits"]), _unpacked(row["earlier"]))
                rows = []
                for doc, at, size in zip(pack.ids, pack.starts.tolist(), pack.sizes.tolist()):
                    mine = gone[at:at + size]
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], mine, [0]]))).reshape(-1, 2).tolist()
                    rows.append((doc, size, int(mine.sum()), [{"from": i, "to": j} for i, j in edges],
                                 b" ".join(compress(pack.words[at:at + size], (~mine).tolist()))))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())])),
                    pa.binary()))], ["doc_id", "n_words", "n_removed", "spans", "kept"])
    return (packs.join(hits.join(earlier, "pack", "left"), "pack", "left").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, spans array<struct<from:long,to:long>>, kept binary")
        .withColumn("kept", F.col("kept").cast("string")))


def dedup_passages(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without repeated passages, as a digest."""
    return without_repeated_passages(documents(spark, root)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
