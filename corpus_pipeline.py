"""Prepares a document table for training: language, near copies, repeated passages, benchmark leaks, tokens.

Each stage takes the documents that the one before it kept and is written as Parquet before the next one reads it.
`documents` has doc_id, text, lang and n_chars; further columns of any name come along. Documents without text, or
without a letter in it, have no language and go in the first stage. Repeated rows are copies of one document: one group,
of which the rows with the smallest id stay. Without documents every stage gives an empty table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import byte_pairs, decontamination, languages, shingle_join, substrings
from tillroll.llm.jobs import read_codec, read_table
from tillroll.session import scratch_folder


def _set_aside(docs: DataFrame, added: tuple[str, ...]) -> tuple[DataFrame, list[Column]]:
    """The documents with their own columns named like those that a step adds under other names, and the way back."""
    names = {name: f"own_{name}" for name in docs.columns if name in added}
    return docs.withColumnsRenamed(names), [F.col(names.get(name, name)).alias(name) for name in docs.columns]


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language the classifier accepts; it learns from the table's own labels, and without any, all stay."""
    model = languages.fit_languages(docs, trains=F.lit(True))
    if not model.labels:
        return docs
    rows, own = _set_aside(docs, ("lang_pred", "lang_score", "lang_accepted"))
    return languages.identify_languages(rows, model).where("lang_accepted").select(own)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80 in 100 of its five-word shingles."""
    groups = shingle_join.group_similar(docs, size=5, percent=80)
    return docs.join(groups.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of 20 words or more that came before; those with nothing left go."""
    rows, own = _set_aside(docs, ("n_words", "n_removed", "factors"))
    cleaned = substrings.remove_repeats(rows).where("n_words > n_removed")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(own)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    leaks = decontamination.find_contamination(docs, read_table(spark, folder, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their token ids, and whether the ids decode to the very text; older columns of these names go."""
    docs = docs.drop("tokens", "decoded", "decodes")
    decoded = byte_pairs.encode_texts(docs, read_codec(), decode=True)
    return decoded.select(*docs.columns, "tokens", (F.col("decoded") == F.col("text").cast("binary")).alias("decodes"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_similar),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; what each keeps is written below the checkpoint folder."""
    shared = scratch_folder(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{shared}/{name}")
        docs = spark.read.parquet(f"{shared}/{name}")
    return docs
