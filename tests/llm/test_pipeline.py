"""The pipeline's stages keep the documents' columns and take effect."""

import os

import corpus_pipeline
from pitchside.llm import jobs
from pitchside.llm.decontamination import find_contamination
from pitchside.llm.simhash import simhash_components


def test_stages_on_stored_documents_with_nulls(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = jobs.read(spark, base, "documents")
    out = docs
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before, out = out, jobs.materialise(stage(spark, out, base), "stage")
        kept[name] = out
        if name != "sharding":
            assert out.schema.simpleString() == docs.schema.simpleString()
        if name in ("toxicity", "near duplicates", "decontamination"):
            assert 0 < out.count() < before.count() and out.exceptAll(before).count() == 0
    assert find_contamination(kept["decontamination"], jobs.read(spark, base, "benchmark")).where("n_hit > 0").count() == 0
    groups = simhash_components(kept["near duplicates"])
    assert groups.where("doc_id <> component_id").count() == 0
    assert out.count() == kept["mixing"].count() and out.select("shard").distinct().count() == 24
