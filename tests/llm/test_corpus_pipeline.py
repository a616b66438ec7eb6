"""The stages from raw documents to training sequences, one after the other."""

import corpus_pipeline
from tests.llm.helpers import DOCUMENTS, ODD, prose


def stored(spark, folder, docs):
    """A corpus of ``docs`` and a benchmark of one made-up item."""
    rows = [(k, text, lang, "s", 0, "k", "d", "i") for k, (text, lang) in enumerate(docs)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", prose(99, 40))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def stages(spark, root):
    """What every stage but the last keeps, and what the last returns."""
    docs, kept = spark.read.parquet(f"{root}/documents.parquet"), []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == columns
        kept.append({r.doc_id for r in docs.collect()})
    return kept, corpus_pipeline.STAGES[-1][1](spark, docs, root)


def test_each_stage_drops_what_it_is_for(spark, tmp_path):
    clean = [prose(k, 300) for k in range(6)]
    near = " ".join(clean[0].split()[:-3])
    docs = [(t, "en") for t in clean] + [(clean[1].replace(" ", "\n", 9), "en"), (near, "en"), (prose(50, 20) + " " + prose(99, 40), "en"), ("12345 --- 678", None)]
    root = stored(spark, tmp_path / "corpus", docs)
    kept, packed = stages(spark, root)
    everything = set(range(len(docs)))
    assert kept == [everything - {9}, everything - {9, 6}, everything - {9, 6, 7}, everything - {9, 6, 7, 8}]
    assert {r.doc_id for r in packed.collect()} == set(range(6))
    assert {r.doc_id for r in corpus_pipeline.run(spark, root).collect()} == set(range(6))


def test_odd_texts_pass_through(spark, tmp_path):
    root = stored(spark, tmp_path / "odd", [(text, None) for text in ODD])
    kept, packed = stages(spark, root)
    assert kept[0] == {k for k, text in enumerate(ODD) if text and any(c.isalpha() for c in text)}
    assert {r.doc_id for r in packed.collect()} == kept[-1]


def test_no_documents(spark, tmp_path):
    root = stored(spark, tmp_path / "none", [])
    kept, packed = stages(spark, root)
    assert kept == [set()] * 4 and packed.count() == 0
