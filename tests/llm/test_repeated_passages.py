import random

import pytest

from corpus import WORD, documents, odd_texts, prose
from retailstar.llm import repeated_passages


def brute_force(rows):
    """(n_words, n_removed, spans, kept) of each (doc_id, text)."""
    size, first, out = repeated_passages.PASSAGE, {}, []
    split = [(doc, WORD.findall(text or "")) for doc, text in rows]
    for doc, words in split:
        for i in range(len(words) - size + 1 if doc is not None else 0):
            key = tuple(words[i:i + size])
            first[key] = min(doc, first.get(key, doc))
    for doc, words in split:
        gone = [False] * len(words)
        for i in range(len(words) - size + 1 if doc is not None else 0):
            if first[tuple(words[i:i + size])] < doc:
                gone[i:i + size] = [True] * size
        edges = [i for i in range(len(words) + 1) if (i > 0 and gone[i - 1]) != (i < len(words) and gone[i])]
        out.append((doc, len(words), sum(gone), list(zip(edges[::2], edges[1::2])),
                    " ".join(w for w, g in zip(words, gone) if not g)))
    return sorted(out, key=str)


def result(docs):
    return sorted(((r.doc_id, r.n_words, r.n_removed, [tuple(s) for s in r.spans], r.kept)
                   for r in repeated_passages.without_repeated_passages(docs).collect()), key=str)


@pytest.mark.parametrize("pack, bucket", [(8 << 20, 32 << 20), (2000, 3000)])
def test_removed_words_match_brute_force(spark, monkeypatch, pack, bucket):
    monkeypatch.setattr(repeated_passages, "PACK_BYTES", pack)
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", bucket)
    rnd = random.Random(4)
    passage, loop = prose(50, 60), "a b " * 30
    texts = odd_texts()[:-2] + [loop, "b " + loop, passage, "　".join(passage.split())]
    texts += [" ".join(prose(7, 40).split()[i:i + n]) for i in range(9) for n in (12, 13, 14)]
    for i in range(120):
        words = prose(i % 70, 70, 3000).split()
        words[rnd.randrange(70)] = f"edit{i}"
        if i % 3 == 0:
            cut = sorted(rnd.sample(range(60), 2))
            words.insert(rnd.randrange(70), " ".join(passage.split()[cut[0]:cut[1]]))
        texts.append("\n".join(words))
    rnd.shuffle(texts)
    assert result(documents(spark, texts).repartition(5)) == brute_force(list(enumerate(texts)))


def test_missing_and_repeated_ids(spark):
    text = prose(1, 20)
    rows = [(None, text), (None, text), (3, text), (3, text), (-4, "x " + text), (9, None), (9, "")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, pack int, bits string")
    assert result(docs.repartition(3)) == brute_force(rows)


def test_long_texts_and_empty_tables(spark):
    texts = [prose(2, 60_000, 9000), "start " + prose(2, 60_000, 9000) + " end"]
    found = result(documents(spark, texts))
    assert [r[2:4] for r in found] == [(0, []), (60_000, [(1, 60_001)])]
    assert result(documents(spark, [])) == []
