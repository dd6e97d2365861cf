"""The corpus pipeline from end to end on made-up documents."""

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, docs, corpus, tmp_path_factory):
    """Made-up documents with labels that call a few of them toxic, one invented secret, and clashing column names."""
    out = tmp_path_factory.mktemp("corpus")
    secret = spark.createDataFrame([(5001, "some words before password = hunter2hunter2hunter2 and words after it", "en", "src1", 70, 3)], docs.schema)
    docs.unionByName(secret).withColumnRenamed("score", "_score").write.parquet(f"{out}/documents.parquet")
    labels = [(row[0], 1, int(row[0] % 5 == 0)) for row in corpus]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    return str(out)


def test_stages_do_what_they_say(spark, folder, corpus):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, folder).cache()
        assert docs.columns == before.columns, name
        if name == "near duplicates":
            texts = [r.text for r in docs.collect() if r.text and len(r.text) > 50]
            assert len(texts) == len({t.lower().replace("  ", " ").removesuffix(" end") for t in texts})
        if name == "secrets":
            assert docs.count() == before.count() and docs.where("text LIKE '%hunter2%'").isEmpty()
    assert not docs.isEmpty()


def test_whole_pipeline(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert "ids" in found.columns and "text" not in found.columns and found.where("size(ids) > 0").count() > 20
