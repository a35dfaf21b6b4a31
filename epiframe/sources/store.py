"""Stored tables: tables replaced as a whole, and tables that grow by batches.

Both are plain Parquet folders.  ``replace_table`` writes the new table beside the old one and swaps them when it is
complete.  A :class:`BatchTable` keeps each batch's rows in a partition of its own; writing a batch
again replaces that partition only, and the partitions are the record of the batches applied.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _rename(spark: SparkSession, source: str, target: str) -> None:
    files, path = _file_system(spark, source)
    if not files.rename(path, _file_system(spark, target)[1]):
        raise OSError(f"cannot rename {source} to {target}")


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the Parquet table at ``path`` and read it back.

    An earlier table stays in place until the new one is complete, also if the job stops halfway.  It is then kept beside the new one,
    as ``<path>.replaced-<number>``, for a retention rule to remove.
    """
    spark, number, path = df.sparkSession, uuid.uuid4().hex, path.rstrip("/")
    df.write.parquet(f"{path}.new-{number}")
    files, old = _file_system(spark, path)
    if files.exists(old):
        _rename(spark, path, f"{path}.replaced-{number}")
    _rename(spark, f"{path}.new-{number}", path)
    return spark.read.parquet(path)


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table partitioned by the batch that brought its rows."""

    spark: SparkSession
    path: str
    schema: T.StructType

    def applied_batches(self) -> set[str]:
        """Ids of the batches whose rows are stored."""
        files, path = _file_system(self.spark, self.path)
        names = [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []
        return {name.removeprefix(f"{BATCH}=") for name in names if name.startswith(f"{BATCH}=")}

    def read(self) -> DataFrame:
        """All rows, with the batch they came in."""
        schema = T.StructType([*self.schema.fields, T.StructField(BATCH, T.StringType())])
        if not self.applied_batches():
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def write(self, rows: DataFrame, batch: str | None = None) -> None:
        """Store rows that carry their ``batch_id``, or all belong to ``batch``; each batch replaces its earlier rows, others stay.

        Rows of several batches are gathered by batch first, to give few files.  Those of one batch are written where they are.
        """
        if batch is None:
            placed = rows.select(*self.schema.fieldNames(), BATCH).hint("rebalance", BATCH)
        else:
            placed = rows.select(*self.schema.fieldNames(), F.lit(batch).alias(BATCH))
        placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(self.path)
