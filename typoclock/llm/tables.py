"""Reading the corpus tables and storing what several steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from typoclock.sources.storage import new_run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    A lost executor then costs only the tasks after this point, several readers
    share one computation, and the planner knows the table's real size.
    """
    path = f"{new_run_dir(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def extended(schema: StructType, **added: str) -> StructType:
    """``schema`` with further columns, given as name=type."""
    return StructType([*schema.fields, *StructType.fromDDL(", ".join(f"{n} {t}" for n, t in added.items())).fields])
