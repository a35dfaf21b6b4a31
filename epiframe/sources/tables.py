"""Readers for the raw report tables and the parameter table.

Tables are Parquet datasets named ``case_reports``, ``vaccination_reports``
and ``run_params`` inside one folder.  Only the named columns are selected,
so the scan reads just what a query needs and extra columns are ignored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.schema import CASES, VACCINATIONS, PanelSpec, RunParams

CASE_TABLE = "case_reports"
VAX_TABLE = "vaccination_reports"
PARAMS_TABLE = "run_params"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _raw(spark: SparkSession, tables_dir: str, name: str, spec: PanelSpec) -> DataFrame:
    df = read_table(spark, tables_dir, name)
    cols = [F.col(c).cast("string").alias(c) for c in spec.raw_columns]
    if "release_ts" in df.columns:
        cols.append(F.col("release_ts"))
    return df.select(*cols)


def read_case_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw case reports: 18 text columns plus ``release_ts`` when present."""
    return _raw(spark, tables_dir, CASE_TABLE, CASES)


def read_vaccination_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw vaccination reports: 10 text columns plus ``release_ts`` when present."""
    return _raw(spark, tables_dir, VAX_TABLE, VACCINATIONS)


def read_params(spark: SparkSession, tables_dir: str) -> RunParams:
    """Run parameters from the one-row ``run_params`` table."""
    return RunParams.from_table(read_table(spark, tables_dir, PARAMS_TABLE))
