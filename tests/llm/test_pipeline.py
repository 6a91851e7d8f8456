import random

import numpy as np

import corpus_pipeline
from accessflow.llm.sequence_packing import pack_documents

WORDS = [f"word{i}" for i in range(300)]


def prose(seed, n):
    dice = random.Random(seed)
    return " ".join(dice.choice(WORDS) + "." * (k % 9 == 8) for k in range(n)) + "."


def corpus(spark, folder, rows):
    """A small made-up corpus whose documents have columns that operators use inside."""
    docs = spark.createDataFrame(
        [(i, text, i % 3, f"k{i}", len(text or "")) for i, text in rows],
        "doc_id long, text string, n_removed int, _key string, n_chars int")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(900, 30))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return docs


def test_stages_keep_clean_documents_and_all_columns(spark, scratch):
    clean = [(i, prose(i, 120)) for i in range(12)]
    passage = "\n".join(prose(800 + i, 30) for i in range(3))
    copies = [(20, clean[3][1]), (21, clean[4][1].replace("word7", "other"))]
    odd = [(30, None), (31, ""), (32, " \n")]
    sharing = [(40, f"{prose(40, 90)}\n{passage}"), (41, f"{prose(41, 90)}\n{passage}")]
    leaking = [(50, f"{prose(50, 60)} {prose(900, 30)} {prose(51, 60)}")]
    docs = corpus(spark, scratch, clean + copies + odd + sharing + leaking)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, scratch)
        assert docs.columns == columns, name
    left = {r.doc_id: r for r in docs.collect()}
    assert set(left) == {i for i, _ in clean + sharing}
    assert all(left[i].text == text and left[i].n_removed == i % 3 for i, text in clean)
    assert left[41].text == sharing[1][1].split("\n")[0] and left[41].n_chars == len(left[41].text)

    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in packed} == set(left)
    sequences = {}
    for r in sorted(pack_documents(docs, with_ids=True).collect(), key=lambda r: (r.sequence_id, r.offset)):
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length and r.offset == len(sequences.setdefault(r.sequence_id, []))
        sequences[r.sequence_id].extend(ids.tolist())
    assert all(len(s) <= 2048 for s in sequences.values())


def test_an_empty_corpus_gives_no_sequences(spark, scratch):
    corpus(spark, scratch, [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
