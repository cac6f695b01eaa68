"""The whole way from documents to shards, on documents made up for the test."""

import pytest

import corpus_pipeline
from corpus import documents, odd_texts, prose, save

LABELS = "doc_id long, quality int, toxic int"
ITEM = prose(900, 30, 5000)


def test_stages_keep_clean_documents_once(spark, tmp_path):
    clean = [prose(i, 80, 5000) for i in range(60)]
    copies = [clean[3], clean[3] + " end", clean[7]]
    leaks = [f"{prose(500 + i, 60, 5000)} {ITEM} {prose(600 + i, 60, 5000)}" for i in range(3)]
    texts = clean + copies + leaks + [t for t in odd_texts() if len(t or "") < 1000]
    docs = documents(spark, texts, sources=("web",))
    # A row that comes twice, as some tables have them.
    root = save(spark, tmp_path, documents=docs.unionByName(docs.where("doc_id = 5")), labels=spark.createDataFrame([], LABELS),
                benchmark=spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string"))
    rows = corpus_pipeline.run(spark, root).collect()
    found = [r.doc_id for r in rows]
    # One of the odd texts is long enough to be clean prose.
    assert set(found) == {*range(60), texts.index(prose(1, 60))}
    assert len(found) - len(set(found)) <= 1
    assert {r.shard for r in rows} <= set(range(8))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_empty_tables_and_keep_columns(spark, tmp_path, name, stage):
    docs = documents(spark, [])
    root = save(spark, tmp_path, documents=docs, labels=spark.createDataFrame([], LABELS),
                benchmark=spark.createDataFrame([], "item_id long, text string"))
    out = stage(spark, docs, root)
    assert out.count() == 0 and (name == "shards" or out.columns == docs.columns)
