import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from corpus import documents, odd_texts, prose, save
from retailstar.llm import token_alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def tokenizers():
    a = Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=FILES[1])


def spans(tokens):
    """(id, from, to) of each (id, bytes)."""
    out, at = [], 0
    for i, data in tokens:
        out.append((i, at, at + len(data)))
        at += len(data)
    return out


def tokens_of(text, tokenizers):
    """Both tokenizations of a whole text as spans, or none."""
    a, b = tokenizers
    coded, whole = a.encode(f" {text}", add_special_tokens=False), f" {text}".encode()
    # A token's bytes, one character for each.
    table = {c: i for i, c in enumerate([*map(chr, range(256, 289)), *map(chr, range(33, 127)), *map(chr, range(289, 323)),
                                         *map(chr, range(161, 173)), chr(323), *map(chr, range(174, 256))])}
    first = [(i, bytes(table[c] for c in t)) for i, t in zip(coded.ids, coded.tokens)]
    second = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
              for i in b.encode(text)]
    if not text or any(b"".join(d for _, d in x) != whole for x in (first, second)):
        return [], []
    return spans(first), spans(second)


def brute_force(texts, tokenizers):
    coded = [tokens_of(t or "", tokenizers) for t in texts]
    links = [[(i, j) for i, s, e in a for j, u, v in b if s < v and u < e] for a, b in coded]
    count, best = Counter(x for ls in links for x in ls), defaultdict(int)
    for (_, j), n in count.items():
        best[j] = max(best[j], n)
    out = {}
    for k, ((a, b), ls) in enumerate(zip(coded, links)):
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = ["|".join(",".join(str(i) for i, _, e in x if s < e <= c) for x in (a, b)) for s, c in zip([0, *cuts], cuts)]
        out[k] = (len(a), len(b), len(groups), len(ls), sum(count[x] == best[x[1]] for x in ls), sum(count[x] for x in ls),
                  hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "",
                  sum(sum(s < e <= c for _, _, e in a) * sum(s < e <= c for _, _, e in b) for s, c in zip([0, *cuts], cuts)))
    return out


def test_alignment_matches_whole_texts(spark, tmp_path, monkeypatch, tokenizers):
    spaces = ["", " ", "  ", "\n", " \n", "\n ", "\n\n ", "\t", "\r\n", "\x85", "\xa0 ", " ", "　", "\x1c"]
    texts = [t for t in odd_texts() if len(t or "") < 10_000]
    texts += [f"{a}Don't{b}42x!;{a}{b}é{a}́漢字{b}" for a in spaces for b in spaces]
    texts += ["lower ▁ mark", "<s> </s> <unk> <0x0A> <|endoftext|>", "\0 zero", "🙂👩‍👩‍👧 ok", "===" * 50, "ﬁ ½", "﻿bom", "x y"]
    texts += [prose(i, 30) for i in range(20)]
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 3000)
    root = save(spark, tmp_path, documents=documents(spark, texts).repartition(3))
    rows = token_alignment.align_documents(spark, root).collect()
    assert len(rows) == len(texts)
    expected = brute_force(texts, tokenizers)
    assert {r.doc_id: tuple(r[1:]) for r in rows} == expected
    assert expected[texts.index("lower ▁ mark")][0] == 0 < expected[texts.index("\0 zero")][0]


def test_long_texts_extra_columns_and_missing_ids(spark, tokenizers):
    rows = [(None, prose(1, 40_000), 1, "x"), (2, None, 1, "x"), (2, "same", 1, "x"), (2, "same", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block int, n_a string")
    found, links = token_alignment.align(docs, *FILES)
    found = sorted(found.collect(), key=lambda r: r.n_a)
    assert [r.doc_id for r in found] == [2, 2, 2, None] and found[0].n_links == 0 and found[1] == found[2]
    assert found[3].n_a == len(tokenizers[0].encode(" " + rows[0][1], add_special_tokens=False).ids)
    assert links.agg({"total": "sum"}).first()[0] == sum(r.n_links for r in found)


def test_empty_tables(spark):
    found, links = token_alignment.align(documents(spark, []), *FILES)
    assert found.count() == links.count() == 0


def test_product_adds_the_rows_that_are_named():
    rnd = np.random.default_rng(5)
    left, right = rnd.integers(0, 2, (6, 9)), rnd.integers(0, 2, (7, 9))
    csr = [token_alignment.Csr(np.append(0, np.cumsum(m.sum(1))), np.nonzero(m)[1]) for m in (left, right)]
    rows, cols, values = token_alignment.product(csr[0], csr[1].transposed(9), 7)
    out = np.zeros((6, 7), int)
    out[rows, cols] = values
    assert (out == left @ right.T).all()
