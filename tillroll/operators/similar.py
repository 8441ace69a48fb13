"""Pairs of records with almost the same text, found exactly through shared pieces of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root


def _piece(length: Column, at: int, pieces: int) -> tuple[Column, Column]:
    """First place (from 0) and length of piece ``at`` of a text cut into ``pieces`` of about equal length."""
    base, longer_from = F.floor(length / pieces).cast("int"), pieces - length % pieces
    return base * at + F.greatest(F.lit(0), at - longer_from), base + (at >= longer_from).cast("int")


def _cut_pieces(texts: DataFrame, pieces: int) -> DataFrame:
    """Each text's own pieces."""
    made = []
    for at in range(pieces):
        begin, size = _piece(F.col("length"), at, pieces)
        made.append(F.struct(F.col("length").alias("of"), F.lit(at).alias("at"), F.substring("text", begin + 1, size).alias("piece")))
    return texts.select("block", F.col("text").alias("shorter"), F.explode(F.array(*made)).alias("p")).select("block", "shorter", "p.*")


def _possible_pieces(texts: DataFrame, max_edits: int) -> DataFrame:
    """Every piece that a text at most ``max_edits`` shorter could have in common with each text, near the same place."""
    pieces, made = max_edits + 1, []
    for less in range(pieces):
        of = F.col("length") - less
        for at in range(pieces):
            begin, size = _piece(of, at, pieces)
            # Edits before a piece move it; those after it must make up for the rest of the difference in length.
            for move in range(-((max_edits - less) // 2), (max_edits + less) // 2 + 1):
                fits = (of > 0) & (begin + move >= 0) & (begin + move + size <= F.col("length"))
                made.append(F.when(fits, F.struct(of.alias("of"), F.lit(at).alias("at"), F.substring("text", begin + move + 1, size).alias("piece"))))
    possible = F.array_distinct(F.array_compact(F.array(*made)))
    return texts.select("block", F.col("text").alias("longer"), F.explode(possible).alias("p")).select("block", "longer", "p.*")


def similar_texts(records: DataFrame, record_id: str, block: str, text: str, max_edits: int = 2) -> DataFrame:
    """All pairs of records of one ``block`` whose ``text`` differs by at most ``max_edits`` characters.

    An edit inserts, deletes or replaces one character. Returns id_a, id_b
    (the smaller id first) and edits. A text cut into ``max_edits`` + 1 pieces
    keeps one of them whole under that many edits, so only texts that share a
    piece near the same place are compared: a block that holds much of the
    table is split by its texts' pieces. Equal texts are compared once, however
    many records have them. Null blocks and null or empty texts match nothing.
    """
    checkpoint_root(records.sparkSession)
    known = (records.select(F.col(record_id).alias("id"), F.col(block).alias("block"), F.col(text).alias("text"))
             .where(F.col("id").isNotNull() & F.col("block").isNotNull() & (F.length("text") > 0)).distinct().checkpoint())
    texts = known.groupBy("block", "text").agg(F.count(F.lit(1)).alias("records")).withColumn("length", F.length("text")).checkpoint()
    met = _cut_pieces(texts, max_edits + 1).join(_possible_pieces(texts, max_edits), ["block", "of", "at", "piece"])
    # Texts of one length find each other from both sides.
    once = (F.length("shorter") < F.length("longer")) | (F.col("shorter") < F.col("longer"))
    near = (met.where(once).select("block", "shorter", "longer", F.levenshtein("shorter", "longer", max_edits).alias("edits"))
            .where(F.col("edits") > 0).distinct())
    same = texts.where(F.col("records") > 1).select("block", F.col("text").alias("shorter"), F.col("text").alias("longer"), F.lit(0).alias("edits"))
    pairs = (near.unionByName(same).join(known.toDF("one", "block", "shorter"), ["block", "shorter"])
             .join(known.toDF("two", "block", "longer"), ["block", "longer"]))
    return (pairs.where((F.col("edits") > 0) | (F.col("one") < F.col("two")))
            .select(F.least("one", "two").alias("id_a"), F.greatest("one", "two").alias("id_b"), "edits").where("id_a <> id_b"))
