"""How two tokenizers cut the same texts: which of their tokens overlap.

Both tokenizers' tokens are rows of a sparse matrix whose columns are the bytes
of the text.  One matrix times the other transposed links tokens that share
bytes; the same product over groups, the stretches between places where both
cut, links tokens that share a group.

Neither tokenizer joins a word to the white space after it, so each distinct
word of a block of documents is compared once.  A block's pairs of token ids
are counted over the corpus, and the counts return to the block to score its
documents.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from retailstar.llm.text import documents, written
from retailstar.llm.token_files import _WS, _text_batches

BLOCK_BYTES = 8 << 20
# A word starts at the space or line break before it, and holds all other
# white space up to the next such start.
_OTHER = _WS.replace(r"\t-\r ", r"\t\x0b-\r")
_WORD = re.compile(f"[ \n][{_WS}]*(?:[^{_WS}]++(?:[{_OTHER}][{_WS}]*)?)*")


@dataclass
class Csr:
    """A sparse 0/1 matrix: row i has the columns cols[starts[i]:starts[i + 1]]."""
    starts: np.ndarray
    cols: np.ndarray

    def transposed(self, width: int) -> Csr:
        order = np.argsort(self.cols, kind="stable")
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        return Csr(np.searchsorted(self.cols[order], np.arange(width + 1)), rows[order])


def product(left: Csr, right: Csr, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and values of left x right, which has ``width`` columns.

    By Gustavson's rule, row i is the sum of those rows of ``right`` that row i
    of ``left`` names.
    """
    sizes = np.diff(right.starts)[left.cols]
    rows = np.repeat(np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts)), sizes)
    ends = np.cumsum(sizes)
    cols = right.cols[np.arange(len(rows)) + np.repeat(right.starts[left.cols] - ends + sizes, sizes)]
    cells, values = np.unique(rows * width + cols, return_counts=True)
    return cells // max(width, 1), cells % max(width, 1), values


@dataclass
class Words:
    """What the tokens of a list of words have in common, by word and by link."""
    good: np.ndarray     # whether both tokenizers give the word's own bytes
    sums: np.ndarray     # per word: tokens of both, groups, overlapping pairs, pairs in a group
    groups: list[str]    # per word: ids by group, as in a1,a2|b1;a3|b2
    pairs: np.ndarray    # per overlap, in order of words: a_id << 32 | b_id


class Aligner:
    """Compares a byte-level tokenizer with one of pieces that mark spaces.

    Special tokens' strings inside a text are ordinary text for both.
    """

    def __init__(self, byte_file: str, piece_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        self._a = Tokenizer.from_file(byte_file)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_file=piece_file)
        # Byte-level tokens write visible Latin-1 characters as themselves and
        # the other bytes, in order, as the characters from 256 on.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        names = [self._a.id_to_token(i) or "" for i in range(self._a.get_vocab_size())]
        self._a_bytes = [bytes(byte.get(c, 0) for c in name) for name in names]
        names = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self._b_bytes = [bytes([int(name[3:5], 16)]) if self._b.is_byte(i) else name.replace("▁", " ").encode()
                         for i, name in enumerate(names)]
        if any(re.search(f"[^{_WS}] |\n", name.replace("▁", " ")) for name in names):
            raise ValueError(f"{piece_file} has pieces that go beyond a word")
        self._a_sizes, self._b_sizes = (np.array([len(x) for x in t]) for t in (self._a_bytes, self._b_bytes))

    def _piece_ids(self, words: list[str]) -> list[list[int]]:
        # The tokenizer puts a space before each text: it stands for the word's
        # own, or is dropped again before a line break.
        coded = self._b.encode([w[1:] if w[0] == " " else w for w in words], num_threads=1)
        space = self._b.piece_to_id("▁")
        return [[space] if w == " " else ids[1:] if w[0] == "\n" else ids for w, ids in zip(words, coded)]

    def compare(self, words: list[str]) -> Words:
        # The library's own results are large, so only a few words' exist at once.
        a = [x.ids for i in range(0, len(words), 10_000)
             for x in self._a.encode_batch_fast(words[i:i + 10_000], add_special_tokens=False)]
        b = self._piece_ids(words)
        good = np.array([b"".join([self._a_bytes[i] for i in x]) == word == b"".join([self._b_bytes[i] for i in y])
                         for x, y, word in zip(a, b, (w.encode() for w in words))], bool)
        a, b = ([x if ok else [] for x, ok in zip(ids, good)] for ids in (a, b))
        a_word, b_word = (np.repeat(np.arange(len(words)), [len(x) for x in ids]) for ids in (a, b))
        a, b = (np.array([i for x in ids for i in x], np.int64) for ids in (a, b))
        a_ends, b_ends = np.cumsum(self._a_sizes[a]), np.cumsum(self._b_sizes[b])
        size = int(a_ends[-1]) if len(a) else 0
        a_token, b_token, _ = product(Csr(np.append(0, a_ends), np.arange(size)),
                                      Csr(np.append(0, b_ends), np.arange(size)).transposed(size), len(b))
        cuts = np.intersect1d(a_ends, b_ends)
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        shared, _, _ = product(Csr(np.arange(len(a) + 1), a_group),
                               Csr(np.arange(len(b) + 1), b_group).transposed(len(cuts)), len(b))
        group_word = a_word[np.searchsorted(a_ends, cuts)]
        sums = np.stack([np.bincount(x, minlength=len(words)) for x in (
            a_word, b_word, group_word, a_word[a_token], a_word[shared])], 1)
        # Every id is followed by what separates it from the next one.
        a_mark = np.where(np.append(a_group[1:] != a_group[:-1], True)[:len(a)], "|", ",").tolist()
        b_mark = np.where(np.append(b_group[1:] != b_group[:-1], True)[:len(b)], ";", ",").tolist()
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable").tolist()
        marked = [f"{i}{m}" for i, m in zip(a.tolist() + b.tolist(), a_mark + b_mark)]
        ends = np.cumsum(sums[:, 0] + sums[:, 1]).tolist()
        marked = [marked[i] for i in order]
        groups = ["".join(marked[i:j])[:-1] for i, j in zip([0, *ends], ends)]
        return Words(good, sums, groups, a[a_token] << 32 | b[b_token])


BLOCKS = ("block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_shared long, groups_sha256 string, "
          "words binary, starts binary, links binary, pairs array<struct<a_id:int,b_id:int,n:long>>")
RESULT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
          "groups_sha256 string, n_shared long")
_KINDS = [("block", pa.int64()), ("doc_id", pa.int64()), *((c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links", "n_shared")),
          ("groups_sha256", pa.string()), *((c, pa.binary()) for c in ("words", "starts", "links")),
          ("pairs", pa.list_(pa.struct([("a_id", pa.int32()), ("b_id", pa.int32()), ("n", pa.int64())])))]


def _align_block(aligner: Aligner, block: int, ids: list, texts: list[str]) -> Iterator[pa.RecordBatch]:
    """A row per document with the words it has, and one with the block's words
    (``starts`` into ``links``, which point into ``pairs``)."""
    number: dict[str, int] = {}
    found = [np.array([number.setdefault(w, len(number)) for w in _WORD.findall(f" {text}")] if text else [], np.int32)
             for text in texts]
    words = aligner.compare(list(number))
    found = [x if words.good[x].all() else x[:0] for x in found]
    sums = np.array([words.sums[x].sum(0) for x in found], np.int64).reshape(-1, 5)
    digests = [hashlib.sha256(";".join([words.groups[i] for i in x.tolist()]).encode()).hexdigest() if len(x) else ""
               for x in found]
    n, empty = len(ids), pa.nulls
    yield pa.RecordBatch.from_arrays(
        [pa.repeat(pa.scalar(block, pa.int64()), n), pa.array(ids, pa.int64()), *(pa.array(c) for c in sums.T), pa.array(digests, pa.string()),
         pa.array([x.tobytes() for x in found], pa.binary()), *(empty(n, kind) for _, kind in _KINDS[9:])],
        [c for c, _ in _KINDS])
    times = np.bincount(np.concatenate(found), minlength=len(number))
    pairs, links = np.unique(words.pairs, return_inverse=True)
    counts = np.bincount(links, np.repeat(times, words.sums[:, 3]), len(pairs)).astype(np.int64)
    starts = np.append(0, np.cumsum(words.sums[:, 3]))
    table = pa.StructArray.from_arrays([pa.array((pairs >> 32).astype(np.int32)), pa.array((pairs & 0xFFFFFFFF).astype(np.int32)),
                                        pa.array(counts)], ["a_id", "b_id", "n"])
    last = {"block": pa.array([block], pa.int64()), "starts": pa.array([starts.astype(np.int32).tobytes()], pa.binary()),
            "links": pa.array([links.astype(np.int32).tobytes()], pa.binary()),
            "pairs": pa.ListArray.from_arrays(pa.array([0, len(pairs)], pa.int32()), table)}
    yield pa.RecordBatch.from_arrays([last.get(c, empty(1, kind)) for c, kind in _KINDS], [c for c, _ in _KINDS])


def _score_block(rows: pa.Table, counts: pa.Table) -> pa.Table:
    """The block's documents with the corpus-wide counts of their links."""
    is_doc = rows["starts"].is_null()
    docs, (block,) = rows.filter(is_doc), rows.filter(rows["starts"].is_valid()).to_pylist()
    starts, links = np.frombuffer(block["starts"], "<i4"), np.frombuffer(block["links"], "<i4")
    scores = np.zeros((2, len(block["pairs"])), np.int64)
    scores[:, counts["place"].to_numpy()] = counts["best"].to_numpy(), counts["total"].to_numpy()
    upto = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(scores[:, links], 1)], 1)
    by_word = upto[:, starts[1:]] - upto[:, starts[:-1]]
    best, total = np.array([by_word[:, np.frombuffer(x.as_py(), "<i4")].sum(1) for x in docs["words"]], np.int64).reshape(-1, 2).T
    return docs.append_column("n_best", pa.array(best)).append_column("count_sum", pa.array(total)).select(
        [c.split()[0] for c in RESULT.split(", ")])


def align(docs: DataFrame, byte_file: str, piece_file: str) -> tuple[DataFrame, DataFrame]:
    """Compare two tokenizers over ``docs`` (doc_id, text).

    The first table has a row per document: its tokens (``n_a``, ``n_b``),
    groups, overlapping token pairs (``n_links``), pairs within a group
    (``n_shared``), how many links are the most frequent one of their B token
    (``n_best``), the corpus-wide counts of its links added up, and a digest of
    the ids by group.  The second has the corpus-wide number of overlaps
    ``total`` of each pair (a_id, b_id), and whether it is ``best`` for b_id.

    NULL and empty texts, and texts that either tokenizer changes, have no
    tokens: zeros and an empty digest.  Repeated rows count each.
    """
    spark = docs.sparkSession

    def blocks(batches):
        from pyspark import TaskContext
        aligner, block = Aligner(byte_file, piece_file), TaskContext.get().partitionId() << 32
        for ids, texts in _text_batches(batches, BLOCK_BYTES):
            yield from _align_block(aligner, block, ids, texts)
            block += 1
    rows = written(spark, docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(blocks, BLOCKS), "aligned")
    pairs = rows.where("pairs is not null").select(F.col("block").alias("of"), F.posexplode("pairs").alias("place", "pair")).select(
        "of", "place", "pair.*").where("n > 0")
    # No B token has more partners than tokenizer A has tokens.
    most = F.max("total").over(Window.partitionBy("b_id"))
    totals = written(spark, pairs.groupBy("a_id", "b_id").agg(F.sum("n").alias("total")).withColumn("best", F.col("total") == most),
                     "token-links")
    counts = pairs.join(totals, ["a_id", "b_id"]).select("of", "place", "total", F.col("best").cast("long"))
    return rows.groupBy("block").cogroup(counts.groupBy("of")).applyInArrow(_score_block, RESULT), totals


def align_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token alignment of every document by the tokenizer files of a folder."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align(documents(spark, root), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))[0]
