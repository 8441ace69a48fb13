"""Corpus jobs: each applies one operator to a whole table of a folder and returns its result.

A folder holds documents, pages, embeddings, benchmark and labels as <table>.parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import byte_pairs, decontamination, languages, pages, ranked_search, shingle_join, simhash, substrings, suffix_tree, toxicity, url_rules, vector_search

SITE_RULES = [
    url_rules.StatedRule("block", "net", "/"),
    url_rules.StatedRule("allow", "example.net", "/en/"),
    url_rules.StatedRule("block", "example.com", "/de/"),
    url_rules.StatedRule("allow", "org", "/fr/"),
]


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def read_codec(folder: str | None = None) -> byte_pairs.BytePairCodec:
    """The multilingual byte-pair vocabulary of a tokenizer folder; TOKENIZER_DIR names the default one."""
    return byte_pairs.BytePairCodec(byte_pairs.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))


def _fold(parts: int) -> Column:
    """A part of the documents from 0 to parts - 1, by a checksum of the id; a null id is in part 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(0))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and length of every web page."""
    return pages.extract_main_text(read_table(spark, folder, "pages"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products among all vectors for every 20th vector id."""
    vectors = vector_search.quantize_vectors(read_table(spark, folder, "embeddings"))
    return vector_search.top_inner_products(vectors.where("id % 20 = 0"), vectors, k=20)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat a benchmark item, with the item and how much of it they hold."""
    return decontamination.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Token count, and checksums of token ids and decoded text, of every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    decoded = byte_pairs.encode_texts(documents, read_codec(), decode=True)
    return byte_pairs.token_digests(decoded).drop("text", "tokens", "decoded")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which stated rule."""
    return url_rules.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), SITE_RULES).drop("url")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labelled ones is held out of training."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(documents, labels, trains=_fold(5) != 0)
    scored = toxicity.score_toxicity(documents, model)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of them is held out of training."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = languages.fit_languages(documents, trains=_fold(4) != 2)
    found = languages.identify_languages(documents.drop("lang"), model)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 4-word shingle sets agree in 85 of 100 shingles, by their smallest id."""
    return shingle_join.group_similar(read_table(spark, folder, "documents"), size=4, percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of every document before and after repeated 20-word passages go, and a checksum of what stays."""
    cleaned = substrings.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document; a seventh of them is held out of training."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    scores = suffix_tree.score_texts(documents, trains=_fold(7) != 2)
    return scores.select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document, and the smallest id among its near copies."""
    return simhash.group_near_copies(read_table(spark, folder, "documents").select("doc_id", "text"))


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
