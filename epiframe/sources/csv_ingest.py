"""Load delimited report files with a header row into raw text tables.

Columns bind by the names in each file's header, never by position, so files
may order their columns differently and carry extra ones.  Files are grouped
by header layout and each group is read with one distributed CSV scan; the
headers themselves are a single line per file, read from the file system.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.schema import CASES, VACCINATIONS, PanelSpec
from epiframe.sources.store import replace_table


#: Files whose header lines are read at the same time.
HEADER_READERS = 16


class MissingColumnError(ValueError):
    """A report file lacks a required column."""


def _files(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out: list[str] = []
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        fs = hp.getFileSystem(conf)
        st = fs.getFileStatus(hp)
        if st.isDirectory():
            it = fs.listFiles(hp, True)
            while it.hasNext():
                f = it.next().getPath()
                name = f.getName()
                if not name.startswith(("_", ".")):
                    out.append(f.toString())
        else:
            out.append(st.getPath().toString())
    return sorted(out)


def _header(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(hp)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine() or ""
    finally:
        stream.close()


def read_report_files(
    spark: SparkSession, paths: Sequence[str], required: Sequence[str], sep: str = ","
) -> DataFrame:
    """Rows of all files, with exactly the ``required`` columns as verbatim text.

    An empty field becomes NULL; a file missing a required column fails the job.
    """
    layouts: dict[str, list[str]] = defaultdict(list)
    files = _files(spark, paths)
    with ThreadPoolExecutor(max_workers=HEADER_READERS) as pool:
        for f, header in zip(files, pool.map(lambda f: _header(spark, f), files), strict=True):
            layouts[header].append(f)
    parts: list[DataFrame] = []
    for header, group in sorted(layouts.items()):
        df = (
            spark.read.option("header", True)
            .option("sep", sep)
            .option("inferSchema", False)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("escape", '"')
            .option("mode", "FAILFAST")
            .csv(group)
        )
        missing = [c for c in required if c not in df.columns]
        if missing:
            raise MissingColumnError(f"report files {group[:3]} lack columns {missing}")
        parts.append(df.select(*[F.nullif(F.col(c).cast("string"), F.lit("")).alias(c) for c in required]))
    if not parts:
        raise FileNotFoundError(f"no report files under {list(paths)}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_report_files(
    spark: SparkSession, paths: Sequence[str], spec: PanelSpec, target: str, sep: str = ","
) -> DataFrame:
    """Read report files by header and store them as the raw table at ``target`` (replacing it)."""
    return replace_table(read_report_files(spark, paths, spec.raw_columns, sep), target)


def ingest_case_files(spark: SparkSession, paths: Sequence[str], target: str) -> DataFrame:
    return ingest_report_files(spark, paths, CASES, target)


def ingest_vaccination_files(spark: SparkSession, paths: Sequence[str], target: str) -> DataFrame:
    return ingest_report_files(spark, paths, VACCINATIONS, target)
