"""Exact similarity join of documents on the Jaccard index of their word shingles.

Each document's shingles are XORed into a sketch of 64-bit words, every shingle into one word. A shingle that only
one of two documents has changes one word at most, so the number of differing words never exceeds the symmetric
difference of the two sets. For sets of similar size the threshold bounds that difference by some d; a sketch
longer than d words then has an equal word in both documents (pigeonhole). Documents meet on equal words, per size
band, and meeting pairs are verified on their whole shingle sets.

A group that shares a word is first tested against its smallest id only. Its members are compared with each other
just where that has not connected them already. Groups of copies therefore cost about one test per member. Long texts
with much in common share many words; of the groups with the very same members, one is compared. Before whole sets are
fetched, their sizes and a bit sketch of each, one bit flipped per shingle, have to show that they can be similar.

A phrase that thousands of otherwise different texts repeat makes a crowded group. Sketches are a few words longer than
pigeonhole needs, so similar documents share that many words more. A document in no more crowded groups than that leaves
them: whatever is similar to it also meets it in a group of ordinary size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.words import mix, shingles, slices, split_words
from tillroll.operators.components import connected_components
from tillroll.operators.joins import join_spread

# Sets below this size meet on their smallest shingles instead of sketch words, many of which would be empty.
_SMALL = 64
# Keys that similar sets share at least beyond the first, and the members from which on a key is crowded.
_SLACK = 4
_CROWD = 50
# Length of a bit sketch in longs.
_BITS = 16


class _Bands:
    """Size bands such that similar sets lie in one band or in neighbouring ones."""

    def __init__(self, percent: int, largest: int = 1 << 40):
        self.percent = percent
        cuts = [_SMALL]
        while cuts[-1] < largest:
            cuts.append(max(cuts[-1] + 1, (cuts[-1] - 1) * 100 // percent + 1))
        self.cuts = np.array(cuts)
        self.differ = (self.cuts[1:] - 1) * (100 - percent) // percent
        self.spare = 2 + self.differ // 16
        self.words = self.differ + 1 + self.spare + _SLACK


def _in_class(keys: np.ndarray, number: np.ndarray | int) -> np.ndarray:
    return keys & ~np.uint64(3) | np.uint64(number)


def _sketch_keys(owners: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, bands: _Bands, lower: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and key of each sketch word of the sets in band b, for their meeting with band b - lower and up.

    Empty words are left out: a sketch has `spare` words more for them, so similar documents share enough filled ones.
    Only a set with more empty words than that keeps them all. The last two bits of a key tell the bands it is for
    from the other ones of the same document.
    """
    band = np.searchsorted(bands.cuts, sizes, "right") - 1 - lower
    length = np.where(band >= 0, bands.words[np.maximum(band, 0)], 0)
    base = np.cumsum(length) - length
    used = length[owners] > 0
    owners, hashes = owners[used], hashes[used]
    words = np.zeros(int(length.sum()), np.uint64)
    np.bitwise_xor.at(words, base[owners] + (mix(hashes) % length[owners].astype(np.uint64)).astype(np.int64), hashes)
    text = np.repeat(np.arange(len(sizes)), length)
    empty = np.bincount(text[words == 0], minlength=len(sizes))
    kept = (words != 0) | (empty > bands.spare[np.maximum(band, 0)])[text]
    place = np.arange(len(words)) - base[text]
    keys = mix(words[kept] ^ mix((band[text] * 1_000_003 + place + 1).astype(np.uint64)[kept]))
    return text[kept], _in_class(keys, (band[text][kept] & 1).astype(np.uint64))


def _small_keys(owners: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest shingles of small sets: if two are similar, they have 1 + _SLACK of these in common, or all that they share."""
    first = np.cumsum(sizes) - sizes
    rank = np.arange(len(owners)) - first[owners]
    most = sizes - (sizes * percent + 99) // 100 + 1 + _SLACK
    kept = (sizes * percent <= (_SMALL - 1) * 100)[owners] & (rank < most[owners])
    return owners[kept], _in_class(hashes[kept], 2)


def _fold_ids(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    return documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))


def _meeting_keys(texts: DataFrame, size: int, percent: int) -> DataFrame:
    bands = _Bands(percent)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            owners, hashes = shingles(split_words(batch.column("text"), lower=True), size)
            sizes = np.bincount(owners, minlength=batch.num_rows)
            ids = batch.column("doc_id").to_numpy()
            for text, key in (*(_sketch_keys(owners, hashes, sizes, bands, lower) for lower in (0, 1)), _small_keys(owners, hashes, sizes, percent)):
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(ids[text])], ["key", "doc_id"])

    return texts.where("doc_id is not null and text is not null").mapInArrow(keys, "key long, doc_id long")


def _meetings(keys: DataFrame) -> DataFrame:
    """Each key's documents after its smallest one, which is `first`; keys of one document vanish."""

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, first = None, 0
        for batch in batches:
            key, ids = batch.column("key").to_numpy(), batch.column("doc_id").to_numpy()
            if not len(key):
                continue
            new = np.concatenate([[key[0] != last], key[1:] != key[:-1]])
            begins = np.maximum.accumulate(np.where(new, np.arange(len(key)), -1))
            firsts = np.where(begins >= 0, ids[begins], first)
            last, first = key[-1], firsts[-1]
            kept = firsts != ids
            yield pa.RecordBatch.from_arrays([pa.array(x[kept]) for x in (key, firsts, ids)], ["key", "first", "doc_id"])

    return keys.repartition("key").sortWithinPartitions("key", "doc_id").mapInArrow(follow, "key long, first long, doc_id long")


def shingle_sets(documents: DataFrame, size: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: doc_id, n_shingles, a 128-bit digest of the set (empty sets have none), and a bit sketch."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            owners, hashes = shingles(split_words(batch.column("text"), lower=True), size)
            sizes = np.bincount(owners, minlength=batch.num_rows)
            sums = np.zeros((2, batch.num_rows), np.uint64)
            flips = np.zeros(batch.num_rows * _BITS, np.uint64)
            np.bitwise_xor.at(flips, owners * _BITS + (hashes % np.uint64(_BITS)).astype(np.int64), np.uint64(1) << (hashes >> np.uint64(58)))
            full = sizes > 0
            if full.any():
                begins = (np.cumsum(sizes) - sizes)[full]
                sums[0, full], sums[1, full] = np.add.reduceat(hashes, begins), np.add.reduceat(mix(hashes + np.uint64(1)), begins)
            digests = [pa.array(row.view(np.int64), mask=~full) for row in (*sums, *np.ascontiguousarray(flips.reshape(-1, _BITS).T))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), *digests], names)

    names = ["doc_id", "n_shingles", "digest", "digest2", *(f"bits{x}" for x in range(_BITS))]
    return _fold_ids(documents, doc_id, text).mapInArrow(describe, ", ".join(f"{name} long" for name in names))


def _member_sets(members: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """Whole shingle sets (doc_id, shingles) of some documents."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            owners, hashes = shingles(split_words(batch.column("text"), lower=True), size)
            offsets = np.searchsorted(owners, np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "shingles"])

    return texts.join(members, "doc_id", "left_semi").mapInArrow(sets, "doc_id long, shingles array<long>").checkpoint()


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (first, doc_id) whose shingle sets reach the threshold."""
    both = pairs.join(sets, "doc_id").join(sets.select(F.col("doc_id").alias("first"), F.col("shingles").alias("others")), "first")
    common = F.size(F.array_intersect("shingles", "others"))
    return both.where(common * 100 >= (F.size("shingles") + F.size("others") - common) * percent).select("first", "doc_id")


def _verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (first, doc_id) whose whole shingle sets reach the threshold."""
    if pairs.isEmpty():
        return pairs
    return _similar(pairs, _member_sets(pairs.select(F.explode(F.array("first", "doc_id")).alias("doc_id")).distinct(), texts, size), percent)


def _shape() -> Column:
    """Size and bit sketch of a set."""
    return F.struct("n_shingles", *[f"bits{x}" for x in range(_BITS)])


def _may_be_similar(x: str, y: str, percent: int) -> Column:
    """Sizes are close enough, and the bit sketches differ in no more bits than the sets may differ in shingles."""
    bits = sum((F.bit_count(F.col(f"{x}.bits{n}").bitwiseXOR(F.col(f"{y}.bits{n}"))) for n in range(_BITS)), F.lit(0))
    one, two = F.col(f"{x}.n_shingles"), F.col(f"{y}.n_shingles")
    return (F.least(one, two) * 100 >= F.greatest(one, two) * percent) & (bits * (100 + percent) <= (one + two) * (100 - percent))


def _unsettled(met: DataFrame, roots: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """Members (key, doc_id, root) of the keys whose documents are not all connected yet, each set of members once."""
    crowded = met.groupBy("key").agg(F.count("*").alias("others")).where("others > 1").select("key")
    members = met.select("key", F.explode(F.array("first", "doc_id")).alias("id")).distinct().join(crowded, "key", "left_semi")
    members = members.join(roots, "id", "left").select("key", F.col("id").alias("doc_id"), F.coalesce("root", "id").alias("root")).checkpoint()

    crowded = F.count("*").over(Window.partitionBy("key")) > _CROWD
    kind = F.col("key").bitwiseAND(F.lit(3))
    slack = F.least(F.lit(_SLACK), F.ceil(F.col("n_shingles") * percent / 100) - 1)
    counted = members.join(known.select("doc_id", "n_shingles"), "doc_id").withColumn("crowded", crowded).withColumn("kind", kind)
    counted = counted.withColumn("crowds", F.count_if("crowded").over(Window.partitionBy("doc_id", "kind")))
    members = counted.where(~F.col("crowded") | (F.col("crowds") > slack)).select("key", "doc_id", "root").checkpoint()

    digests = [F.bit_xor(F.xxhash64("doc_id")).alias("a"), F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("b")]
    apart = members.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"), *digests).where("low < high")
    return members.join(apart.groupBy("n", "a", "b").agg(F.min("key").alias("key")), "key", "left_semi")


def group_similar(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest id it is linked with directly or not.

    Two documents are linked when their sets of `size`-word shingles, A-Z in lower case, share at least `percent`
    hundredths of their union; every such link counts. A text of fewer words is one shingle; one without words,
    or null, has none and stays alone. Ids must be whole numbers; a row without one has no component. Rows that
    repeat an id are one document with several texts. Shingles are compared by 64-bit hashes.
    """
    texts = _fold_ids(documents, doc_id, text)
    sets = shingle_sets(documents, size, doc_id, text).checkpoint()
    known = sets.where("doc_id is not null and n_shingles > 0")
    copies = known.groupBy("digest", "digest2").agg(F.min("doc_id").alias("own"), F.count("*").alias("members"))
    copies = copies.where("members > 1").select("digest", F.col("digest2").alias("same2"), "own")
    twins = join_spread(known.select("doc_id", "digest", "digest2"), copies, "digest").where("digest2 = same2 and doc_id != own").select("doc_id", "own").checkpoint()

    met = _meetings(_meeting_keys(texts, size, percent))
    own = F.coalesce("own", "doc_id").alias("doc_id")
    met = met.join(twins, "doc_id", "left").select("key", "first", own)
    met = met.join(twins.toDF("first", "own"), "first", "left").select("key", F.coalesce("own", "first").alias("first"), "doc_id")
    met = met.where("first != doc_id").distinct().checkpoint()
    shapes = known.select("doc_id", _shape().alias("shape"))
    pairs = join_spread(met.select("first", "doc_id").distinct().checkpoint(), shapes.toDF("first", "x"), "first").join(shapes.toDF("doc_id", "y"), "doc_id")
    links = _verified(pairs.where(_may_be_similar("x", "y", percent)).select("first", "doc_id").checkpoint(), texts, size, percent)
    roots = connected_components(links)

    members = _unsettled(met, roots, known, percent).join(shapes, "doc_id").checkpoint()
    one, two = (members.toDF(*(f"{side}_{c}" for c in members.columns)) for side in ("x", "y"))
    apart = (F.col("x_key") == F.col("y_key")) & (F.col("x_doc_id") < F.col("y_doc_id")) & (F.col("x_root") != F.col("y_root"))
    rest = one.join(two, apart & _may_be_similar("x_shape", "y_shape", percent)).select(F.col("x_doc_id").alias("first"), F.col("y_doc_id").alias("doc_id")).distinct()
    late = _verified(rest.join(met.select("first", "doc_id"), ["first", "doc_id"], "left_anti").checkpoint(), texts, size, percent)
    roots = connected_components(roots.toDF("doc_id", "first").unionByName(late).unionByName(twins.toDF("doc_id", "first")))
    answer = sets.select("doc_id", "n_shingles").join(roots.toDF("doc_id", "root"), "doc_id", "left")
    return answer.select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
