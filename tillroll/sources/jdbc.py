"""Export of cleaned tables to a relational database over JDBC.

Each table is replaced (dropped and created by Spark's JDBC writer) with
identifier columns declared as VARCHAR(50). Identifiers are checked first,
with one aggregate per table, so a table holding a longer identifier is
reported and skipped rather than failing half-way through its insert. One
table's failure does not stop the others. Every executor must reach the
database; writes use Spark's batched inserts, one connection per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas

EXPORT_REPORT = "table_name string, rows_written bigint, error string"


def identifier_types(df: DataFrame, limit: int = schemas.IDENTIFIER_MAX_LENGTH) -> str:
    return ", ".join(f"{c} VARCHAR({limit})" for c in schemas.IDENTIFIERS if c in df.columns)


def longest_identifier(df: DataFrame) -> int:
    cols = [c for c in schemas.IDENTIFIERS if c in df.columns]
    if not cols:
        return 0
    row = df.agg(F.greatest(*[F.max(F.char_length(c)) for c in cols], F.lit(0)).alias("n")).first()
    return int(row["n"] or 0)


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], url: str,
                  properties: dict[str, str], batch_size: int = 10_000) -> DataFrame:
    """Replace each database table with the given cleaned rows; report rows written or the error."""
    report = []
    for name, df in tables.items():
        try:
            longest = longest_identifier(df)
            if longest > schemas.IDENTIFIER_MAX_LENGTH:
                raise ValueError(f"identifier of {longest} characters exceeds "
                                 f"VARCHAR({schemas.IDENTIFIER_MAX_LENGTH})")
            options = {**properties, "createTableColumnTypes": identifier_types(df),
                       "batchsize": str(batch_size), "truncate": "false"}
            df.write.jdbc(url, name, "overwrite", options)
            written = df.sparkSession.read.jdbc(url, name, properties=properties).count()
            report.append((name, written, None))
        except Exception as exc:
            report.append((name, None, f"{type(exc).__name__}: {exc}"))
    return spark.createDataFrame(report, EXPORT_REPORT)
