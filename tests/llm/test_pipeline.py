"""The corpus pipeline: a run on small tables, and one that is stopped and started again."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelterscope.llm.exact_dedup import exact_groups


def test_stages_leave_one_encoded_document_per_text(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    done = corpus_pipeline.run(spark, folder, str(tmp_path / "run"))
    assert set(docs.columns) - {"text"} < set(done.columns) and "ids" in done.columns
    rows = done.select("doc_id", "source", "ids").collect()
    kept = {r.doc_id for r in exact_groups(docs).where("kept").collect()}
    assert rows and {r.doc_id for r in rows} <= kept
    assert len({tuple(r.ids) for r in rows}) >= 0.99 * len({r.doc_id for r in rows})


def test_a_stopped_run_goes_on(spark, tmp_path, monkeypatch):
    spark.range(5).write.parquet(str(tmp_path / "documents.parquet"))
    calls = []

    def add(name, fails=()):
        def stage(spark, docs, sf_dir):
            calls.append(name)
            if calls.count(name) in fails:
                # The job fails while it writes, as when a cluster is lost.
                return docs.withColumn(name, F.raise_error(F.lit("lost")).cast("long"))
            return docs.withColumn(name, F.col("id") + 1)

        return stage

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("a", add("a")), ("b", add("b", fails=(1,)))])
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "run"))
    done = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "run"))
    assert sorted(tuple(r) for r in done.collect()) == [(i, i + 1, i + 1) for i in range(5)]
    assert calls == ["a", "b", "b"]
