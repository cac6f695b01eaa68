import zlib
from collections import Counter, defaultdict

import pytest

from corpus import WORD, documents, odd_texts, prose, save
from retailstar.llm import mixing, shards


def test_shards_hold_every_row_once_and_counts_differ_by_one(spark, tmp_path):
    texts = odd_texts() + [prose(i, 30) for i in range(90)]
    root = save(spark, tmp_path, documents=documents(spark, texts))
    rows = shards.shard_documents(spark, root).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law) == (len(data) + 1, zlib.crc32(data), "rows")
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[k]) for k in range(8)]
    assert max(sizes) - min(sizes) <= 1


def test_shuffle_repeats_whatever_the_partitioning(spark):
    docs = documents(spark, [prose(i, 20) for i in range(200)]).withColumnRenamed("lang", "shard")

    def places(df):
        out = shards.shuffle_into_shards(df, 4, bucket_bytes=4000)
        return {r.doc_id: (r.shard, r.slot) for r in out.collect()}
    first = places(docs)
    assert first == places(docs.repartition(7)) and len(first) == 200
    order = [d for d, _ in sorted(first.items(), key=lambda kv: (kv[1][1], kv[1][0]))]
    assert order != sorted(order)
    # Neighbours in the input end up far apart.
    place = {d: i for i, d in enumerate(order)}
    assert sum(abs(place[i] - place[i + 1]) for i in range(199)) / 199 > 40


def test_sharding_an_empty_table(spark):
    assert shards.shuffle_into_shards(documents(spark, []), 8).count() == 0


@pytest.mark.parametrize("sizes", [[100, 100, 100], [10, 1000, 1000, 5], [0, 7], [5]])
def test_targets_share_all_words_within_the_limit(sizes):
    targets = mixing.target_words(sizes, (5, 2, 1), 3)
    assert sum(targets) == pytest.approx(sum(sizes))
    assert all(t <= 3 * s + 1e-9 for t, s in zip(targets, sizes))
    free = [(t, (5, 2, 1)[i % 3]) for i, (t, s) in enumerate(zip(targets, sizes)) if t < 3 * s - 1e-9]
    assert len({round(t / w, 6) for t, w in free}) <= 1


def test_mixture_meets_its_targets(spark, tmp_path):
    texts = odd_texts() + [prose(i, 40 + i % 50) for i in range(300)]
    root = save(spark, tmp_path, documents=documents(spark, texts, ("a", "b", "b", "b", None, "é")))
    rows = mixing.mix_documents(spark, root).collect()
    size = {i: len(WORD.findall(t or "")) for i, t in enumerate(texts)}
    assert {r.doc_id: r["size"] for r in rows} == size
    assert all(0 <= r.taken <= 3 * r["size"] for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(abs(taken[k] - t) <= 1 for k, t in target.items())
    assert sorted(rows) == sorted(mixing.mix_documents(spark, root).collect())


def test_schedule_follows_the_shares_all_along(spark):
    needed = [500, 300, 0, 200]
    rows = mixing.schedule(spark, needed).orderBy("slot").collect()
    ranks = defaultdict(list)
    for r in rows:
        ranks[r.src].append(r["rank"])
    assert all(sorted(ranks[i]) == list(range(n)) for i, n in enumerate(needed))
    for end in (50, 200, 600):
        seen = Counter(r.src for r in rows[:end])
        assert all(abs(seen[i] - end * n / 1000) <= 5 for i, n in enumerate(needed))


def test_mixed_corpus_repeats_scarce_sources_and_keeps_columns(spark):
    docs = documents(spark, [prose(i, 50) for i in range(120)] + [None], ("a", "b", "b", "b", "b", "b"))
    mixed = mixing.mixed_corpus(docs)
    assert mixed.columns == docs.columns
    copies = Counter(r.source for r in mixed.collect())
    # a: a sixth of the words, five sevenths of the weight, three times at most.
    assert abs(copies["a"] - 60) <= 1 and abs(copies["b"] - 60) <= 1


def test_mixing_an_empty_table(spark):
    assert mixing.mix_sources(documents(spark, []).selectExpr("doc_id", "source", "0L as size")).count() == 0


def test_scheduled_blocks_hold_the_weights_in_every_stretch(spark):
    sizes = {(i, source): 100 + i % 300 for i, source in enumerate(["a", "b", None] * 400)}
    docs = spark.createDataFrame([(i, s, n) for (i, s), n in sizes.items()], "doc_id long, source string, size long")
    blocks = mixing.mixture(docs).collect()
    slots = defaultdict(list)
    for b in sorted(blocks, key=lambda b: (b.slot, b.part)):
        slots[b.slot].append(b)
    # Each slot is one source's, and its documents follow one another.
    assert max(slots) <= len(slots) + 6  # a few surplus slots stay empty
    assert all(len({b.source for b in s}) == 1 and [b.part for b in s] == [sum(x.words for x in s[:i]) for i in range(len(s))]
               for s in slots.values())
    order = [slots[i][0].source for i in sorted(slots)]
    for start in range(0, len(order) - 160, 40):
        shares = Counter(order[start:start + 160])
        assert abs(shares["a"] - 100) <= 3 and abs(shares["b"] - 40) <= 3 and abs(shares[None] - 20) <= 3
    taken = Counter()
    for b in blocks:
        taken[b.doc_id, b.source] += b.words
    assert taken == {(r.doc_id, r.source): r.taken for r in mixing.mix_sources(docs).where("taken > 0").collect()}
