"""Writing and reading the job's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a DataFrame as a temporary view and return it."""
    df.createOrReplaceTempView(name)
    return df


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a Parquet table in full; there is no incremental mode."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def export_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write a report as CSV with a header and no index column.

    Values keep their outer whitespace, quotes are escaped by doubling and
    NULL is an empty field.  ``single_file`` coalesces to one part file and is
    meant for bounded reports only.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read back what ``export_csv`` wrote; a line break inside a value stays
    part of its row."""
    return spark.read.option("header", True).option("multiLine", True).option("quote", '"').option("escape", '"').csv(path)
