import random

import numpy as np
import pytest

from corpus import WORD, documents, odd_texts, prose, save
from retailstar.llm import components, near_duplicates as near


def shingles(text, n):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_force(texts, n, percent):
    sets = [shingles(t, n) for t in texts]
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


def edited(text, share, seed):
    rnd = random.Random(seed)
    return " ".join(f"e{rnd.randrange(10**6)}" if rnd.random() < share else w for w in text.split())


def family_texts():
    """Texts and copies edited lightly or heavily, most of them in one family."""
    texts = odd_texts() + ["ONE", "Two  words", "two words", "\x1cone", "É e", "é E"]
    for i in range(40):
        texts += [prose(i, 100 + 5 * i, 5000)] + [edited(prose(i, 100 + 5 * i, 5000), k / 100, k) for k in (1, 2, 4, 8)]
    texts += [edited(prose(999, 150, 5000), (k % 12) / 100, k) for k in range(150)]
    return texts


def test_components_match_brute_force(spark, tmp_path):
    texts = family_texts()
    root = save(spark, tmp_path, documents=documents(spark, texts).repartition(5))
    rows = near.group_documents(spark, root).collect()
    expected = brute_force(texts, 3, 85)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_large_clusters_are_compared_in_blocks(spark):
    texts = family_texts()
    rows = near.near_duplicates(documents(spark, texts), 3, 0.85, block=20).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force(texts, 3, 85)


@pytest.mark.parametrize("block", [near.SKETCHES, 7])
def test_candidates_connect_whatever_resembles_in_a_band(spark, monkeypatch, block):
    monkeypatch.setattr(near, "SKETCHES", block)
    rng = np.random.default_rng(5)
    # Families of sketches, each a few steps of 12 bits from one to the next.
    bits = []
    for _ in range(12):
        row = rng.integers(0, 2, 192)
        for _ in range(5):
            row = row.copy()
            row[rng.choice(192, 12, replace=False)] ^= 1
            bits.append(row)
    bits = np.array(bits)[rng.permutation(60)]
    bands = rng.integers(0, 3, 60)
    rows = [(i, [int(b)], np.packbits(r).view(np.int64).tolist()) for i, (b, r) in enumerate(zip(bands, bits))]
    sets = spark.createDataFrame(rows, "doc_id long, bands array<long>, sketch array<long>")
    found = components.connected_components(near.candidates(sets, 0.85), "found").collect()
    root = {i: i for i in range(60)} | {r.node: r.component for r in found}
    alike = [(i, j) for i in range(60) for j in range(i) if bands[i] == bands[j] and (bits[i] != bits[j]).sum() <= 28]
    assert len(alike) > 20
    assert all(root[i] == root[j] for i, j in alike)
    assert len(set(root.values())) > 12


def test_one_document_of_each_component_stays(spark):
    docs = documents(spark, family_texts()).withColumnRenamed("lang", "component_id")
    kept = near.first_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, c) in brute_force(family_texts(), 5, 80).items() if i == c}


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (1, "a b c"), (1, "a b c")], "doc_id long, text string")
    assert near.first_of_each(docs).count() == 4
    assert near.near_duplicates(docs.limit(0)).count() == 0


def test_signature_coordinates_estimate_similarity():
    sign = near.signer()
    rng = np.random.default_rng(1)
    shared, a, b = (rng.integers(0, 2**63, n).astype(np.uint64) for n in (3000, 500, 500))
    equal = (sign(np.concatenate([shared, a])) == sign(np.concatenate([shared, b]))).mean()
    assert equal == pytest.approx(0.75, abs=0.1)


def test_connected_components_of_chains(spark):
    rnd = random.Random(3)
    chain = list(range(60))
    rnd.shuffle(chain)
    edges = list(zip(chain, chain[1:])) + [(100, 101), (102, 101), (103, 103)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"), "chain").collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(1, 60)} | {101: 100, 102: 100}
