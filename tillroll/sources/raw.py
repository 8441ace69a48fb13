"""Raw extract tables: all-text business columns plus lineage, read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas


def raw_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{schemas.raw_table_name(table)}.parquet"


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one landed raw table (``raw_<table>.parquet`` under ``folder``).

    Columns are selected and cast by the declared raw schema, so a landed
    table with extra columns or another column order reads the same, and the
    scan keeps column pruning and filter pushdown.
    """
    df = spark.read.parquet(raw_path(folder, table))
    schema = schemas.raw_schema(table)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {table: read_raw(spark, folder, table) for table in schemas.TABLES}


def apply_schema(df: DataFrame, schema: T.StructType, keep_unknown: bool = True) -> DataFrame:
    """Give a table its declared columns and types, matching columns by name.

    Declared columns come first, converted with ``try_cast`` (unconvertible
    values become null); a declared column the input lacks is added as null;
    undeclared columns follow unchanged unless ``keep_unknown`` is false.
    """
    have = set(df.columns)
    declared = [(F.col(f.name).try_cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType))
                .alias(f.name) for f in schema.fields]
    extra = [c for c in df.columns if c not in set(schema.fieldNames())] if keep_unknown else []
    return df.select(*declared, *extra)
