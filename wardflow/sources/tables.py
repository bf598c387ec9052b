"""Stored tables: typed reads, absent-table fallbacks, writes and SQL names.

Parquet is the default format; any format Spark can read and write with
overwrite semantics can be passed instead.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardflow.schemas import DIM_DEPARTMENT, DIM_PATIENT, FACT


def read_table(spark: SparkSession, path: str, schema: StructType | None = None,
               fmt: str = "parquet", infer: bool = True) -> DataFrame:
    """Batch scan of a stored table, cast to the declared schema when given.

    With ``infer=False`` the declared schema is handed to the reader, so no
    footer is read to infer one (for tables this library wrote itself).
    """
    if schema is not None and not infer:
        # Partition columns come last from the reader; restore the declared order.
        return spark.read.schema(schema).format(fmt).load(path).select(*schema.fieldNames())
    df = spark.read.format(fmt).load(path)
    if schema is None:
        return df
    present = set(df.columns)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) if f.name in present
                       else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_or_empty(spark: SparkSession, path: str, schema: StructType,
                  fmt: str = "parquet", infer: bool = True) -> DataFrame:
    """The table if it exists, otherwise a typed empty frame."""
    try:
        return read_table(spark, path, schema, fmt, infer)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return empty_frame(spark, schema)
        raise


def table_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    try:
        spark.read.format(fmt).load(path).schema
        return True
    except AnalysisException:
        return False


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write a table; with partition_by, overwrite replaces only the partitions written."""
    w = df.write.format(fmt).mode(mode)
    if fmt == "parquet":
        w = w.option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    w.save(path)


def partition_values(spark: SparkSession, path: str, column: str) -> dict[str, str]:
    """The values a table is partitioned by, each with its folder's name."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    names = [f.getPath().getName() for f in folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)]
    return {name.partition("=")[2]: name for name in names if name.startswith(f"{column}=")}


def write_partitioned(df: DataFrame, path: str, column: str, fmt: str = "parquet",
                      mode: str = "overwrite") -> None:
    """Write rows partitioned by ``column``.

    The rebalance hint groups each value's rows into few tasks so a partition
    is written as few files, and lets AQE split a value that is too large for
    one task and merge small ones.
    """
    write_table(df.hint("rebalance", column), path, fmt, mode, [column])


# SQL name and declared schema of each served table.
STAR_TABLES = {
    "dim_patient": DIM_PATIENT,
    "dim_department": DIM_DEPARTMENT,
    "fact_patient_flow": FACT,
}


def register_star_tables(spark: SparkSession, paths: dict[str, str],
                         fmt: str = "parquet") -> dict[str, DataFrame]:
    """Expose the dimensions and the fact table as typed SQL names over their files."""
    frames = {}
    for name, schema in STAR_TABLES.items():
        df = read_or_empty(spark, paths[name], schema, fmt)
        df.createOrReplaceTempView(name)
        frames[name] = df
    return frames
