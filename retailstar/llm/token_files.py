"""Token-id files with random access to single documents.

Documents are tokenized in ascending id order and packed into rows of a
Parquet table.  Each document's ids are compressed on their own, so a short
document is read by decompressing only its frame, with a Zstandard dictionary
trained on serialized id arrays making up for the missing context.  A pack
holds ``doc_ids``, an ``offsets`` index into ``frames`` and the hash of the
dictionary it needs, which lies beside the packs.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retailstar.llm.text import documents
from retailstar.session import scratch_path

PACK_BYTES = 4 << 20
CACHED_PIECES = 500_000
# White space as the tokenizer's own splitting pattern sees it.
_WS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECE = re.compile(f"[{_WS}]*[^{_WS}]+|[{_WS}]+")


class Encoder:
    """Encodes texts to little-endian 32-bit ids, each distinct piece once.

    Byte-level tokenizers never join a token across the end of a word, so a
    text's ids are those of its pieces (white space and the word after it) in
    turn.  The string of a special token in a text gives that token's id.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._ids: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self._ids) > CACHED_PIECES:
            self._ids.clear()
        split = [_PIECE.findall(text) for text in texts]
        new = list({p for pieces in split for p in pieces if p not in self._ids})
        for piece, coded in zip(new, self._tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self._ids[piece] = np.array(coded.ids, "<u4").tobytes()
        return [b"".join(map(self._ids.__getitem__, pieces)) for pieces in split]


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """A Zstandard dictionary for serialized id arrays; when there are too few
    samples to train on, their own bytes serve as one."""
    samples = [s for s in samples if s]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def _text_batches(batches: Iterator[pa.RecordBatch], limit: int = 4 << 20):
    """(ids, texts) in runs of about ``limit`` bytes; NULL texts are empty."""
    for batch in batches:
        start, held = 0, 0
        ids, texts = batch.column("doc_id"), batch.column("text")
        sizes = pc.binary_length(texts).fill_null(0).to_pylist()
        for end, size in enumerate(sizes, 1):
            held += size
            if held >= limit or end == len(sizes):
                yield (ids.slice(start, end - start).to_pylist(),
                       [t or "" for t in texts.slice(start, end - start).to_pylist()])
                start, held = end, 0


PACKS = ("part int, pack int, n_tokens long, dictionary string, doc_ids array<long>, "
         "offsets array<long>, frames binary")


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0,
                      dictionary_bytes: int = 64 << 10, sample_rows: int = 1000) -> None:
    """Tokenize ``docs`` (doc_id, text) in ascending id order into ``path``.

    Each document ends with ``end_id``; a NULL or empty text has only that.
    NULL ids come first; rows with equal ids stay separate documents.  The
    dictionary is trained on at most ``sample_rows`` texts.
    """
    spark = docs.sparkSession

    def sample_ids(batches):
        encoder = Encoder(tokenizer_file)
        for _, texts in _text_batches(batches):
            yield pa.RecordBatch.from_pydict({"ids": encoder.encode(texts)})

    # Texts of ordinary length from all over the table, chosen by hash.
    few = (docs.where(F.length("text").between(1, 20_000)).select("doc_id", "text")
           .orderBy(F.xxhash64("doc_id")).limit(sample_rows))
    samples = [bytes(r[0]) for r in few.mapInArrow(sample_ids, "ids binary").collect()]
    dictionary = train_dictionary(samples, dictionary_bytes)
    digest = hashlib.sha256(dictionary).hexdigest()
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches):
        from pyspark import TaskContext
        encoder = Encoder(tokenizer_file)
        part, number = TaskContext.get().partitionId(), 0
        squeeze = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        doc_ids, frames, offsets, tokens = [], [], [0], 0

        def flush():
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "pack": pa.array([number], pa.int32()),
                "n_tokens": [tokens], "dictionary": [digest], "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "offsets": [offsets], "frames": [b"".join(frames)]})
        for ids, texts in _text_batches(batches):
            for doc_id, coded in zip(ids, encoder.encode(texts)):
                coded += end
                frame = squeeze(coded)
                doc_ids.append(doc_id)
                frames.append(frame)
                offsets.append(offsets[-1] + len(frame))
                tokens += len(coded) // 4
            if offsets[-1] >= PACK_BYTES:
                yield flush()
                number += 1
                doc_ids, frames, offsets, tokens = [], [], [0], 0
        if doc_ids:
            yield flush()

    spark.createDataFrame([(digest, dictionary)], "dictionary string, content binary").coalesce(1).write.parquet(
        f"{path}/dictionary")
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(pack, PACKS).write.parquet(f"{path}/packs"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file: doc_id, ``start`` (ids of all documents
    before it), ``n_tokens`` and its ``ids`` as little-endian 32-bit integers.
    """
    digest, dictionary = spark.read.parquet(f"{path}/dictionary").first()
    if hashlib.sha256(dictionary).hexdigest() != digest:
        raise ValueError(f"the dictionary of {path} does not match its hash")
    dictionary = bytes(dictionary)
    packs = spark.read.schema(PACKS).parquet(f"{path}/packs")
    # Offsets from one total per written part, then within the part.
    parts = (packs.groupBy("part").agg(F.sum("n_tokens").alias("_sum"))
             .select("part", (F.sum("_sum").over(Window.orderBy("part")) - F.col("_sum")).alias("_before")))
    starts = (packs.select("part", "pack", "n_tokens").join(parts, "part")
              .select("part", "pack", (F.col("_before") - F.col("n_tokens")
                                       + F.sum("n_tokens").over(Window.partitionBy("part").orderBy("pack"))).alias("start")))

    def unpack(batches):
        open_frame = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary"] != digest:
                    raise ValueError("a pack was written with another dictionary")
                frames, offsets, start = row["frames"], row["offsets"], row["start"]
                ids = [open_frame(frames[a:b]) for a, b in zip(offsets, offsets[1:])]
                sizes = np.array([len(x) // 4 for x in ids], np.int64)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": start + np.cumsum(sizes) - sizes,
                    "n_tokens": sizes, "ids": pa.array(ids, pa.binary())})
    return packs.join(starts, ["part", "pack"]).drop("n_tokens").mapInArrow(
        unpack, "doc_id long, start long, n_tokens long, ids binary")


def tokenize_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token-id files and summarize what reads back."""
    path = scratch_path(spark, "token-files")
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(documents(spark, root), path, tokenizer_file)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
