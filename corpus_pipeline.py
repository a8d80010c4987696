"""From raw documents to training shards: the corpus operators in the order of a training-data build.

Every stage takes all that its predecessor kept, written as Parquet and read again, so a lost executor or a
restarted stage never goes back to the beginning. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchside.llm import jobs
from pitchside.llm.decontamination import remove_contaminated
from pitchside.llm.mixing import mix_documents
from pitchside.llm.sharding import shard_documents
from pitchside.llm.simhash import keep_one_per_component
from pitchside.llm.storage import materialise
from pitchside.llm.toxicity import remove_toxic, train


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that a classifier, fitted to the labels not held out, scores 0.7 or more."""
    labels = jobs.read(spark, sf_dir, "labels")
    return remove_toxic(docs, train(docs, labels.where(~jobs.held_out(labels["doc_id"]))), threshold=0.7)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group whose SimHash fingerprints are linked by at most 4 bits."""
    return keep_one_per_component(docs, words=4, distance=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that repeat ten words in a row of a benchmark item."""
    return remove_contaminated(docs, jobs.read(spark, sf_dir, "benchmark"), window=10)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that their sources meet the target weights, in training order."""
    return mix_documents(docs)


def deal_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds each row's shard and its place there, after a uniform shuffle."""
    return shard_documents(docs, jobs.SHARDS)


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
