"""Every stage of the corpus pipeline, and the whole run, on made-up documents."""

import random

import pytest

import corpus_pipeline

WORDS = [a + b + c for a in ("ba", "ke", "lo", "mi") for b in ("dor", "fen", "gal", "hum") for c in ("a", "is", "um")]


def prose(pick, words=80):
    return " ".join(pick.choices(WORDS, k=words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables with toxic texts, a repeated line, copies, a benchmark passage and odd rows."""
    pick, path = random.Random(9), str(tmp_path_factory.mktemp("corpus"))
    texts = {i: prose(pick) for i in range(300)}
    toxic = set(range(0, 300, 3))
    for i in toxic:
        texts[i] += " you vile wretch"
    line, item = prose(pick, 20), prose(pick, 30)
    texts |= {1: f"{texts[1]}\n{line}", 2: f"{line}\n{texts[2]}", 4: texts[1], 5: f"{texts[5]} {item}", 7: texts[8] + " and more", 10: "", 11: "多" * 300}
    rows = [(i, t, "en", "s", len(t)) for i, t in texts.items()] + [(8, texts[8], "en", "s", len(texts[8])), (301, None, None, None, None), (None, prose(pick), "en", "s", 5)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, toxic


def test_stages_remove_what_they_are_for(spark, folder):
    path, toxic = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns = docs.columns
    stages = dict(corpus_pipeline.STAGES)
    ids = lambda df: [r["doc_id"] for r in df.select("doc_id").collect()]

    clean = stages["toxicity"](spark, docs, path).cache()
    assert clean.columns == columns and set(ids(clean)) == set(range(302)) - toxic - {300}
    unrepeated = stages["line_dedup"](spark, clean, path).cache()
    texts = {r["doc_id"]: r["text"] for r in unrepeated.collect()}
    assert unrepeated.columns == columns and 4 not in texts and "\n" in texts[1] and "\n" not in texts[2]
    single = stages["near_dedup"](spark, clean, path)
    assert single.columns == columns and sorted(ids(single)) == sorted(set(range(302)) - toxic - {300, 4, 8})
    unseen = stages["decontamination"](spark, clean, path)
    assert unseen.columns == columns and set(ids(clean)) - set(ids(unseen)) == {5}
    assert set(ids(stages["packing"](spark, clean, path))) == set(ids(clean))


def test_the_whole_run_packs_what_all_stages_keep(spark, folder):
    path, toxic = folder
    packed = corpus_pipeline.run(spark, path).collect()
    assert {r["doc_id"] for r in packed} == set(range(302)) - toxic - {300, 4, 5, 8}
    assert len({(r["doc_id"], r["piece"]) for r in packed}) == len(packed)
