"""Readers of the input tables, one Parquet dataset per table under a folder.

Each reader selects its columns by name so that the scan reads only what the
job needs (column pruning reaches the Parquet reader).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import FACT_COLUMNS, FACT_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it has fewer input splits than the
    default parallelism (a few large files with one row group each), so the
    per-row text work that follows is not done by a handful of tasks. A
    scan of many files is left as it is: no extra shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales lines (``transacoes``): file name, line number and the
    content columns as text."""
    return spread(read_table(spark, data_dir, "transacoes"))


def read_engagement_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw engagement records (``engajamento``): file, stream position and
    the JSON object text."""
    return spread(read_table(spark, data_dir, "engajamento").select("arquivo", "seq", "registro"))


def read_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fact table (``fato_vendas``) with its columns in order."""
    return read_table(spark, data_dir, "fato_vendas")


def conform_fact_columns(df: DataFrame) -> DataFrame:
    """The 14 fact columns in their fixed order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA.fields])


def read_address_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded answers of the address service (``ceps_api``)."""
    return read_table(spark, data_dir, "ceps_api").select(
        F.col("cep").alias("chave"), "tentativa", "status", "corpo"
    )


def read_holiday_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded answers of the holiday service (``feriados_api``), keyed by
    the year as decimal text."""
    return read_table(spark, data_dir, "feriados_api").select(
        F.col("ano").cast("string").alias("chave"), "tentativa", "status", "corpo"
    )


__all__ = [
    "FACT_COLUMNS",
    "conform_fact_columns",
    "read_address_answers",
    "read_engagement_records",
    "read_fact_table",
    "read_holiday_answers",
    "read_sales_lines",
    "read_table",
    "table_path",
]
