"""Raw feed scans with declared schemas, and a partitioned JDBC reader."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginflow.schemas import RAW_SCHEMAS

FEEDS = tuple(RAW_SCHEMAS)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_source(spark: SparkSession, name: str, location: str, fmt: str = "parquet") -> DataFrame:
    """Scan one raw feed by logical name from a file location with its declared schema.

    Only the columns a query uses are read: Catalyst prunes the projection down
    to the Parquet scan, and filters are pushed into it.
    """
    schema = RAW_SCHEMAS[name]
    if fmt in ("parquet", "orc", "avro"):
        check_schema(name, schema, spark.read.format(fmt).load(location).schema)
    return spark.read.schema(schema).format(fmt).load(location)


def check_schema(name: str, declared: T.StructType, found: T.StructType) -> None:
    """Raise ``ValueError`` naming the declared columns that a feed lacks or stores with another type.

    Read with the declared schema alone, such a column would silently be NULL.
    """
    types = {f.name: f.dataType.simpleString() for f in found.fields}
    wrong = [
        f"{f.name} ({types.get(f.name, 'missing')}, expected {f.dataType.simpleString()})"
        for f in declared.fields
        if types.get(f.name) != f.dataType.simpleString()
    ]
    if wrong:
        raise ValueError(f"feed {name} does not match its declared schema: {', '.join(wrong)}")


def read_catalog_source(spark: SparkSession, name: str, table: str) -> DataFrame:
    """Read a raw feed registered in the session catalog (any format), conformed to its declared schema."""
    return conform(spark.table(table), RAW_SCHEMAS[name])


@dataclass(frozen=True)
class Feeds:
    """Locations of the raw feeds: ``{root}/{name}.parquet`` unless overridden."""

    root: str
    pattern: str = "{root}/{name}.parquet"

    def path(self, name: str) -> str:
        return self.pattern.format(root=self.root.rstrip("/"), name=name)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return read_source(spark, name, self.path(name))


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    schema: T.StructType,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a database table in parallel ranges of a numeric column.

    Each of ``num_partitions`` tasks issues its own range query, so every source
    row lands in exactly one partition; rows outside the bounds fall into the
    first or last range. The result is conformed to the declared schema.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return conform(reader.load(), schema)
