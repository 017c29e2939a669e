"""The pipeline from raw documents to packed sequences on a few made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, cuts string, left int, doc string, n_chars int"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up texts: copies, near copies, repeated and benchmark passages, and odd rows."""
    pick = random.Random(2)
    words = lambda n: [f"word{pick.randrange(3000)}" for _ in range(n)]
    base, passage, item = words(200), words(60), words(30)
    near = [*base[:100], "other", *base[101:]]
    texts = {
        1: words(150),
        2: base,
        3: base,
        4: near,
        5: [*words(80), *passage],
        6: [*words(40), *passage, *words(40)],
        7: [*words(50), *item, *words(50)],
        8: item,
    }
    rows = [(i, " ".join(x)) for i, x in texts.items()] + [(9, None), (10, ""), (11, "..."), (1, " ".join(texts[1]))]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, x, "c", 4, "d", len(x or "")) for i, x in rows], SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, " ".join(item)), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, docs, texts


def test_each_stage_works_on_what_the_last_one_kept(spark, corpus):
    folder, docs, texts = corpus
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == [x.split()[0] for x in SCHEMA.split(", ")], name
        kept[name] = {r.doc_id: r for r in docs.collect()}
    good, single, unique, clean = kept.values()
    assert set(good) == set(range(1, 12))
    assert set(single) == set(good) - {3, 4}
    assert unique[6].text.split() == texts[6][:40] + texts[6][100:]
    assert unique[5].text.split() == texts[5]
    assert set(unique) - set(clean) == {8}
    assert clean[7].text.split() == texts[7][:50] + texts[7][80:]
    assert clean[9].text is None and clean[11].text == "..."
    assert all(r.n_chars == len(r.text or "") and (r.cuts, r.left, r.doc) == ("c", 4, "d") for r in clean.values())


def test_whole_run_and_an_empty_table(spark, corpus, tmp_path):
    folder, docs, _ = corpus
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == {1, 2, 5, 6, 7, 9, 10, 11}
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, folder)
        assert empty.count() == 0
