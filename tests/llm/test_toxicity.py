from corpus import documents, odd_texts, prose
from retailstar.llm import toxicity


def test_chain_finds_held_out_toxic_documents(spark):
    """Made-up abuse: plain insults, and invented words with a common start."""
    texts, toxic = [], []
    for i in range(400):
        words = prose(i, 60, 2000).split()
        if i % 5 == 0:
            words[10:10] = ["Idiot,", "moron"] if i % 2 else [f"vexu{'abcdefghij'[i % 7]}{'klmnopq'[i % 6]}"] * 2
        texts.append(" ".join(words))
        toxic.append(int(i % 5 == 0))
    docs = documents(spark, texts + odd_texts()).withColumnRenamed("lang", "toxic")
    labels = spark.createDataFrame([(i, 1, toxic[i]) for i in range(300)], "doc_id long, quality int, toxic int")
    chain = toxicity.train(docs, labels)
    rows = {r.doc_id: r for r in toxicity.score(docs, chain).collect()}
    assert len(rows) == len(texts) + len(odd_texts())
    held_out = range(300, 400)
    assert sum((rows[i].toxic >= 0.5) == bool(toxic[i]) for i in held_out) >= 98
    assert all(rows[i].toxic < 0.5 for i in range(400, len(rows)))
    assert rows[305].insult > 0.5 > rows[300].insult and rows[300].hostile > 0.5 > rows[305].hostile


def test_nothing_to_learn_from(spark):
    docs = documents(spark, odd_texts())
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    assert toxicity.train(docs, labels) is None
    assert toxicity.score(docs, None).where("toxic = 0").count() == len(odd_texts())
