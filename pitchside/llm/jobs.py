"""Applies each corpus operator to a whole table and reports what it did with every row.

Every job takes a session and the folder with the tables ``documents`` (doc_id, text, lang, source),
``pages`` (page_id, url, html), ``benchmark`` (item_id, text) and ``labels`` (doc_id, toxic).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm import decontamination, exact_dedup, merkle, mixing, passages, ranked_search, sharding, simhash, token_files, toxicity, vector_search, warc, wrappers
from pitchside.llm.storage import materialise

SHARDS = 24


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def run_main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page, found with wrappers inferred for each host."""
    return wrappers.main_texts(read(spark, base_dir, "pages"))


def run_simhash_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint over four-word shingles and its near-duplicate component."""
    return simhash.simhash_components(read(spark, base_dir, "documents"), words=4, distance=4)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training, to measure the classifier."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxicity_model(spark: SparkSession, base_dir: str) -> toxicity.Model:
    """The classifier, from the documents and labels that are not held out."""
    return toxicity.train(*[read(spark, base_dir, name).where(~held_out(F.col("doc_id"))) for name in ("documents", "labels")])


def run_toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity score, with 0.7 as the least score of a toxic one."""
    scored = toxicity.score_documents(read(spark, base_dir, "documents"), toxicity_model(spark, base_dir))
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def run_page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes all pages to WARC archives and lists the records that are read back."""
    records = warc.read_archives(warc.write_archives(read(spark, base_dir, "pages")), payloads=False)
    return records.select(F.col("page_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast("long").alias("refers_to"))


def run_document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deals all documents into 24 shards with equal row counts; the size is that of the text and its length field."""
    text = F.coalesce("text", F.lit(""))
    documents = read(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.shard_documents(documents, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def run_exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's group of equal texts and whether it stays."""
    return exact_dedup.exact_duplicates(read(spark, base_dir, "documents"))


def run_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the bytes of 100-byte strings that start earlier in the corpus."""
    return passages.repeated_passages(read(spark, base_dir, "documents"), length=100)


def run_source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document the mix takes, and the training positions of its copies, in training order."""
    sizes = materialise(read(spark, base_dir, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "document-sizes")
    plan = mixing.plan_mix(sizes, F.col("size"))
    return plan.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.size("positions")).alias("taken"),
                       "positions").orderBy(F.get("positions", F.lit(0)).asc_nulls_last())


def run_token_files(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encodes all documents, writes their ids as plane files, and lists what the files hold."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    manifest = token_files.write_token_files(read(spark, base_dir, "documents"), path, end_id=2, by_word=True)
    return token_files.read_token_files(manifest, tokens=False)


def run_benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which words of every document repeat ten-word windows of benchmark items."""
    found = decontamination.find_contamination(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        "longest_hit")


def run_dataset_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """A Merkle proof for every document, checked after a seventh of the rows got a wrong ``n_chars``."""
    documents = read(spark, base_dir, "documents")
    wrong = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaf = merkle.leaf_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")])
    n_chars = F.when(wrong, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    received = merkle.leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    hashed = documents.select("doc_id", "lang", leaf.alias("leaf"), F.when(wrong, received).alias("received"))
    proofs = merkle.dataset_manifest(hashed, id_col="doc_id", group_col="lang", digest_col="leaf",
                                     carry={"received": F.coalesce("received", "leaf")})
    checked = proofs.withColumn("folded_root", merkle.folded_root("received", "siblings", "sides"))
    return checked.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.sha2("siblings", 256).alias("proof_sha256"),
                          "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def run_ranked_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that score highest for every benchmark item."""
    return ranked_search.ranked_documents(read(spark, base_dir, "benchmark"), read(spark, base_dir, "documents"), k=50)


def run_nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every row whose id is divisible by 20."""
    vectors = read(spark, base_dir, "embeddings")
    return vector_search.nearest_vectors(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)
