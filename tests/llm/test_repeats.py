import hashlib
import random

import numpy as np
import pytest

from corpus import documents, odd_texts, prose, save
from retailstar.llm import repeats


@pytest.mark.parametrize("text", [b"", b"a", b"aaaa", b"banana", b"abab" * 30, b"\0\0a\0\0a", bytes(range(256)) * 3,
                                  "né à né à".encode() * 9, random.Random(1).randbytes(3000), b"x" * 700 + b"y" + b"x" * 700])
def test_suffix_array_orders_by_the_first_bytes(text):
    order = repeats.suffix_array(np.frombuffer(text, np.uint8)).tolist()
    assert sorted(order) == list(range(len(text)))
    starts = [text[i:i + repeats.WINDOW] for i in order]
    assert starts == sorted(starts)


def brute_force(texts):
    seen, out = {}, {}
    data = [(t or "").encode() for t in texts]
    for i, d in enumerate(data):
        for s in range(len(d) - 49):
            seen.setdefault(d[s:s + 50], i)
    for i, d in enumerate(data):
        gone = [False] * len(d)
        for s in range(len(d) - 49):
            if seen[d[s:s + 50]] < i:
                gone[s:s + 50] = [True] * 50
        kept = bytes(b for b, g in zip(d, gone) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(d), len(d) - len(kept), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_removed_bytes_match_brute_force(spark, tmp_path):
    rnd = random.Random(4)
    passage, licence = prose(50, 60), "é" * 30 + prose(51, 8)
    texts = odd_texts()[:-2] + ["x" * 60, "x" * 49, "ab" * 200, "ba" * 40, licence, licence[:49]]
    for i in range(60):
        words = prose(i % 45, 80, 3000).split()
        words[rnd.randrange(80)] = f"edit{i}"
        if i % 3 == 0:
            words.insert(rnd.randrange(80), rnd.choice([passage, licence, passage[7:70]]))
        texts.append(" ".join(words))
    root = save(spark, tmp_path, documents=documents(spark, texts).repartition(4))
    rows = repeats.dedup_documents(spark, root).collect()
    assert {r.doc_id: tuple(r[1:]) for r in rows} == brute_force(texts)
    assert len(rows) == len(texts)


def test_crowded_keys_are_not_gathered_in_one_block(spark, monkeypatch):
    monkeypatch.setattr(repeats, "KEY_BYTES", 2000)
    largest, first_owners = spark.sparkContext.accumulator(0), repeats.first_owners

    def measured(texts, owners):
        largest.add(sum(map(len, texts)))
        return first_owners(texts, owners)
    monkeypatch.setattr(repeats, "first_owners", measured)
    passage = prose(60, 30)
    texts = [f"{prose(100 + i, 12, 9000)} {passage} {prose(300 + i, 12, 9000)}" for i in range(120)] + [prose(100, 12, 9000)]
    rows = repeats.without_repeats(documents(spark, texts).repartition(3)).collect()
    expected = brute_force(texts)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in rows} == expected
    # The regions at both edges of the passage differ in every document.
    assert largest.value < 120 * repeats.WINDOW


def test_strings_of_a_region_come_as_spans_in_one_row(spark):
    text = prose(70, 40).encode()[:120]
    regions = [(1, 1, text[:90], 7), (1, 1, text[:90], 3), (1, 2, text[20:120], 5), (1, 3, text[30:85], 1)]
    rows = repeats._owned_strings(spark.createDataFrame(regions, "key long, digest long, region binary, owner long")).collect()
    assert {r.digest: sorted((o["from"], o.to, o.owner) for o in r.owned) for r in rows} == {
        1: [(0, 79, 3), (30, 85, 1), (36, 90, 3)], 2: [(0, 59, 3), (10, 65, 1), (16, 70, 3), (21, 100, 5)], 3: [(0, 55, 1)]}
    assert len(rows) == 3


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "y" * 80), (None, "y" * 80), (3, "y" * 80), (3, "y" * 80)], "doc_id long, text string")
    assert [r.n_removed for r in repeats.without_repeats(docs).collect()] == [0] * 4
    assert repeats.without_repeats(docs.limit(0)).count() == 0
