"""Publishing cleaned views and replacing stored report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a cleaned dataset under a session view name; it is recomputed on each read."""
    df.createOrReplaceTempView(name)
    return df


def publish_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace a stored Parquet table in full and return a scan of what was written.

    Overwrite mode makes reruns idempotent: a run stopped part-way leaves no
    second copy, because the next run replaces the folder again. Reading the
    table back cuts the lineage for later steps.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace a database table in full."""
    writer = df.write.mode("overwrite").format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
