"""Binary files on any storage that Spark can write to.

Spark has a reader for whole binary files but no writer.  Its text writer puts
a row's bytes into the file as they are and a separator after each row, so formats made of blocks with a fixed end mark
can be written with it, under Spark's own commit protocol: a lost or repeated task leaves no partial file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_blocks(blocks: DataFrame, path: str, end_mark: bytes, blocks_per_file: int) -> None:
    """Write the one binary column of ``blocks``, ``end_mark`` after each, in the order of its partitions.

    Sorted by name, the files follow the order of the rows.
    """
    (
        blocks.select(F.col(blocks.columns[0]).cast("string").alias("value"))
        .write.option("encoding", "ISO-8859-1")
        .option("lineSep", end_mark.decode("latin-1"))
        .option("maxRecordsPerFile", blocks_per_file)
        .text(path)
    )


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """``(path, content)`` of every file; each must fit into a task's memory."""
    return spark.read.format("binaryFile").load(path).select("path", "content")
