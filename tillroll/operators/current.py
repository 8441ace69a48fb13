"""Current tables: the latest version of every record, by business key.

A record re-sent with changed values appears again under the same key in a
later (or sometimes an earlier) extract file, and whole files are sometimes
delivered twice. The current version of a key is the row with the latest
``extracted_at``; ties go to the greatest ``src_file`` and then the greatest
``src_line``. Rows equal in (src_file, src_line) are identical, so the pick
is unique and does not depend on row order or on how the rows were batched.

The pick is a ``max`` over a struct led by those three columns. Unlike a
``row_number`` window it aggregates map-side: each task keeps one row per key
before the shuffle, so a key with millions of versions, or a file delivered
many times, never lands whole in one task. ``max`` is also associative, which
is what makes incremental and streaming upserts equal to one full merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.sources.tables import read_table, table_buckets, write_buckets, write_table

VERSION_ORDER = ("extracted_at", "src_file", "src_line")
_VERSION = "_version"


def latest_versions(clean: DataFrame, key: str, columns: list[str] | None = None) -> DataFrame:
    """Keep, per non-null ``key``, the latest version of the row.

    ``columns`` limits the output to the columns a consumer needs (the key and
    lineage are always kept); only those columns are read and shuffled.
    """
    wanted = list(clean.columns) if columns is None else list(columns)
    payload = [c for c in clean.columns if c in wanted and c != key and c not in VERSION_ORDER]
    version = F.struct(*[F.col(c) for c in VERSION_ORDER], *[F.col(c) for c in payload])
    merged = (clean.where(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.max(version).alias(_VERSION)))
    out = [c for c in clean.columns if c == key or c in payload or c in VERSION_ORDER]
    return merged.select([F.col(key) if c == key else F.col(f"{_VERSION}.{c}").alias(c) for c in out])


def merge_into_current(current: DataFrame | None, updates: DataFrame, key: str) -> DataFrame:
    """Upsert cleaned ``updates`` into a ``current`` table: newest version wins.

    Because the pick is a maximum, merging batch by batch in any order, or
    merging the same batch twice, gives the same table as one merge of all rows.
    """
    combined = updates if current is None else current.unionByName(updates.select(current.columns))
    return latest_versions(combined, key)


def upsert_table(updates: DataFrame, root: str, name: str, key: str, buckets: int = 16) -> None:
    """Merge cleaned ``updates`` into a written current table, rewriting only the key buckets they fall into.

    ``buckets`` holds for a new table; an existing one keeps its number. Choose
    it so that a bucket is some hundred MB. Updates without a key change
    nothing, and nothing is written for them unless the table is new.
    """
    spark = updates.sparkSession
    written = table_buckets(spark, root, name)
    current = None if written else read_table(spark, root, name)
    if written:
        buckets = int(next(iter(written)).rsplit("-", 1)[1])
    bucket = F.concat(F.pmod(F.xxhash64(key), F.lit(buckets)).cast("string"), F.lit(f"-of-{buckets}"))
    if not written and current is None:
        # nothing to look up, so the updates are read only once
        write_buckets(merge_into_current(None, updates, key).withColumn("bucket", bucket), root, name)
        if not table_buckets(spark, root, name):
            write_table(merge_into_current(None, updates.limit(0), key), root, name)
        return
    # at most one row per bucket
    touched = [row.bucket for row in updates.where(F.col(key).isNotNull()).select(bucket.alias("bucket")).distinct().collect()]
    if written:
        paths = [written[b] for b in touched if b in written]
        current = spark.read.parquet(*paths) if paths else None
    if touched:
        write_buckets(merge_into_current(current, updates, key).withColumn("bucket", bucket), root, name)


def current_table(clean: DataFrame, table: str, columns: list[str] | None = None) -> DataFrame:
    """Current table from already cleaned rows."""
    return latest_versions(clean, schemas.KEYS[table], columns)


def current_from_raw(raw: DataFrame, table: str, columns: list[str] | None = None) -> DataFrame:
    """Current table straight from raw rows: merge first, then clean the survivors.

    Which version of a key is current depends only on the cleaned key and the
    lineage columns, and cleaning is a function of the row alone. So only the
    key is cleaned before the shuffle; the other requested columns travel as
    raw text and are cleaned after the merge, once per current row rather
    than once per version, spread over the reduce tasks whatever the layout
    of the input files. The result equals ``current_table(clean_table(raw))``.
    """
    from tillroll.operators.cleaning import LINEAGE, apply_text_stage, clean_expressions, raw_inputs

    key = schemas.KEYS[table]
    exprs = clean_expressions(table)
    business = schemas.business_columns(table)
    wanted = business if columns is None else [c for c in columns if c in business]
    outputs = [c for c in business if c in wanted and c != key]
    needed = sorted({r for c in outputs for r in raw_inputs(table, c)} - {key})
    keyed = (apply_text_stage(raw.select(key, *LINEAGE, *needed), [key])
             .select(exprs[key].alias(key), *needed, *LINEAGE))
    merged = apply_text_stage(latest_versions(keyed, key), needed)
    return merged.select(F.col(key), *[exprs[c].alias(c) for c in outputs], *LINEAGE)


# --- reference SQL -------------------------------------------------------------
# Current tables written independently as DuckDB SQL (a row_number pick rather
# than a struct maximum): common table expressions current_<table>, preceded
# by the clean_<table> expressions they read.

def _current_sql(table: str) -> str:
    key = schemas.KEYS[table]
    return (f"current_{table} AS (SELECT * EXCLUDE (_pick) FROM (SELECT *, row_number() OVER ("
            f"PARTITION BY {key} ORDER BY extracted_at DESC, src_file DESC, src_line DESC) AS _pick "
            f"FROM clean_{table} WHERE {key} IS NOT NULL) WHERE _pick = 1)")


def _tables_sql() -> str:
    from tillroll.operators.cleaning import CLEAN_TABLES_SQL

    parts = [CLEAN_TABLES_SQL[t] for t in schemas.TABLES] + [_current_sql(t) for t in schemas.TABLES]
    return "WITH " + ",\n".join(parts) + "\n"


# Prefix for any query over clean_<table> and current_<table>.
CURRENT_TABLES_SQL = _tables_sql()
