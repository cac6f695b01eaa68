from corpus import WORD, documents, odd_texts, prose, save
from retailstar.llm import quality_rules


def statistics(text):
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    places = set()
    seen = {}
    for i, w in enumerate(windows):
        seen.setdefault(w, []).append(i)
    for at in seen.values():
        if len(at) > 1:
            places.update(i + k for i in at for k in range(3))
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(places))


def corpus(spark, root):
    """Good prose, and made-up junk: marked words and shouted words."""
    texts, labels = [], []
    for i in range(240):
        text = prose(i, 60 + i % 40, 3000)
        if i % 6 == 0:
            text = " ".join(w + "%%%" for w in text.split())
        elif i % 6 == 1:
            text = " ".join(w.upper() + "!!" for w in text.split())
        texts.append(text)
        labels.append((i, int(i % 6 > 1), 0))
    extra = odd_texts() + ["a b c a b c", "a b a b a b\nx\nx\n \n \nx", "\U0001f600 # | é\r\nx\r\nx", prose(5, 40) + " " + prose(5, 40)]
    return texts, extra, save(spark, root, documents=documents(spark, texts + extra),
                              labels=spark.createDataFrame(labels[:200], "doc_id long, quality int, toxic int"))


def test_statistics_and_learned_rules(spark, tmp_path):
    texts, extra, root = corpus(spark, tmp_path)
    rows = {r.doc_id: r for r in quality_rules.judge_documents(spark, root).collect()}
    assert len(rows) == len(texts) + len(extra)
    for i, text in enumerate(texts + extra):
        r, expected = rows[i], statistics(text or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, i
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert not (r.base_failed and r.kept)
    # Held-out documents: the last forty have no labels.
    held = range(200, 240)
    assert sum(rows[i].kept == (i % 6 > 1) for i in held) == 40


def test_without_labels_only_the_base_test_rejects(spark, tmp_path):
    texts, _, root = corpus(spark, tmp_path)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality_rules.learn_rules(docs, none) == []
    kept = quality_rules.keep_good(docs.withColumnRenamed("lang", "n_words"), none)
    assert kept.columns == ["doc_id", "text", "n_words", "source", "n_chars"]
    assert kept.where("doc_id < 240 and n_words = 'en'").count() == len(texts)
