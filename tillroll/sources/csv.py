"""CSV extract folders: header files read with the declared all-text schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas


def read_csv_extracts(spark: SparkSession, folder: str, table: str, multiline: bool = True) -> DataFrame:
    """Read a folder of CSV extracts of ``table``: business columns as text, plus ``src_file``.

    The schema is declared, never inferred, and checked against every file's
    header (``enforceSchema`` off), so a file whose columns differ by name or
    order fails loudly instead of loading shifted values. Quoted fields keep
    commas, doubled quotes and line breaks (``multiLine``: a file is then
    read whole by one task; extracts are many small files, so the folder still
    spreads over all tasks). White space inside values is kept. ``src_file``
    is the file name, taken from the scan's file metadata.
    """
    schema = schemas.raw_schema(table, lineage=False)
    df = (spark.read.schema(schema)
          .option("header", True)
          .option("enforceSchema", False)
          .option("multiLine", multiline)
          .option("quote", '"')
          .option("escape", '"')
          .option("mode", "FAILFAST")
          .csv(folder))
    return df.select(*schema.fieldNames(), F.col("_metadata.file_name").alias("src_file"))


def read_csv(spark: SparkSession, path: str, schema=None, multiline: bool = False) -> DataFrame:
    """Read CSV files with a header; with no ``schema`` the column types are inferred.

    Inference costs an extra pass over the files and guesses per column, so
    declared schemas are preferred for recurring loads. Quoted fields may hold
    commas and doubled quotes; set ``multiline`` when they also hold line breaks.
    """
    reader = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
              .option("multiLine", multiline))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)
