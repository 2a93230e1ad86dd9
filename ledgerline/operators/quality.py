"""Checks and documented queries over the stored fact table.

The audit computes all its counts in one aggregation over the table (row
count, exact distinct ids, unmasked CPFs) plus a schema check, and reports
the first failed check in a fixed order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ledgerline.session import new_run_folder
from ledgerline.schemas import MASKED_CPF_PATTERN


class AuditError(ValueError):
    """A fact table check failed; the message names the check."""


def unmasked(c: str = "cpf_aluno") -> F.Column:
    """True for a non-null id that is not wholly in the masked form; a null
    id passes."""
    return F.col(c).isNotNull() & ~F.col(c).rlike(MASKED_CPF_PATTERN)


def audit_counts(facts: DataFrame) -> DataFrame:
    """One row: total_registros_destino, ids_distintos,
    colunas_nome_aluno, cpfs_nao_mascarados and status, the first failure
    among 'duplicate_ids', 'name_column', 'unmasked_cpf', else 'ok'."""
    has_name = 1 if "nome_aluno" in facts.columns else 0
    counts = facts.agg(
        F.count("*").alias("total_registros_destino"),
        F.count_distinct("id_transacao").alias("ids_distintos"),
        F.lit(has_name).cast("bigint").alias("colunas_nome_aluno"),
        F.count_if(unmasked()).cast("bigint").alias("cpfs_nao_mascarados"),
    )
    status = (
        F.when(F.col("total_registros_destino") != F.col("ids_distintos"), "duplicate_ids")
        .when(F.col("colunas_nome_aluno") != 0, "name_column")
        .when(F.col("cpfs_nao_mascarados") != 0, "unmasked_cpf")
        .otherwise("ok")
    )
    return counts.withColumn("status", status)


AUDIT_MESSAGES = {
    "duplicate_ids": "fact table holds repeated transaction ids",
    "name_column": "fact table holds a nome_aluno column",
    "unmasked_cpf": "fact table holds CPFs that are not masked",
}


def enforce_audit(findings: dict) -> dict:
    """Raise ``AuditError`` naming the failed check unless status is ok."""
    status = findings["status"]
    if status != "ok":
        raise AuditError(f"audit failed: {status}: {AUDIT_MESSAGES[status]}")
    return findings


def audit_facts(facts: DataFrame, raise_on_failure: bool = True) -> dict:
    """Run the audit (one action) and return its findings as a dict,
    raising on the first failed check unless told not to."""
    findings = audit_counts(facts).first().asDict()
    return enforce_audit(findings) if raise_on_failure else findings


def unique_key_check(facts: DataFrame) -> DataFrame:
    """One row: total, distintos (exact distinct non-null ids), ok."""
    return facts.agg(
        F.count("*").alias("total"), F.count_distinct("id_transacao").alias("distintos")
    ).withColumn("ok", F.col("total") == F.col("distintos"))


def forbidden_column_check(spark: SparkSession, facts: DataFrame, column: str = "nome_aluno") -> DataFrame:
    """One row: tem_nome_aluno (the stored table has the column), colunas."""
    return spark.createDataFrame(
        [(column in facts.columns, len(facts.columns))], "tem_nome_aluno boolean, colunas bigint"
    )


def masked_check(facts: DataFrame) -> DataFrame:
    """One row: invalidos (rows with an unmasked non-null CPF), ok."""
    return facts.agg(F.count_if(unmasked()).cast("bigint").alias("invalidos")).withColumn(
        "ok", F.col("invalidos") == 0
    )


def fail_when_not_ok(check: DataFrame, what: str) -> DataFrame:
    """Return the one-row check, raising ``AuditError`` when ``ok`` is false."""
    row = check.first()
    if not row["ok"]:
        raise AuditError(f"check failed: {what}: {row.asDict()}")
    return check


def count_rows(facts: DataFrame) -> DataFrame:
    """Documented query: the row count, repeats included."""
    return facts.agg(F.count("*").alias("total"))


def duplicate_keys(facts: DataFrame) -> DataFrame:
    """Documented query: ids stored more than once, with their counts."""
    return (
        facts.filter(F.col("id_transacao").isNotNull())
        .groupBy("id_transacao")
        .agg(F.count("*").alias("quantidade"))
        .filter("quantidade > 1")
    )


def stored_columns(spark: SparkSession, facts: DataFrame) -> DataFrame:
    """Documented query: stored columns with their 1-based position."""
    rows = [(i + 1, name) for i, name in enumerate(facts.columns)]
    schema = T.StructType([T.StructField("posicao", T.IntegerType()), T.StructField("coluna", T.StringType())])
    return spark.createDataFrame(rows, schema)


def unmasked_ids(facts: DataFrame) -> DataFrame:
    """Documented query: the stored CPFs that are not masked."""
    return facts.filter(unmasked()).select("cpf_aluno")


def with_positions(df: DataFrame, order: str, name: str = "posicao") -> DataFrame:
    """Rows of ``df`` in ``order`` (binary text order) with ``name``, a
    1-based position without gaps; equal values in any order.

    The position is computed without moving all rows to one task: rows are
    range-partitioned, sorted and written once with their partition and place;
    a row's position is its rank within its partition plus the rows of the
    partitions before it (a running sum over one row per partition). Rows and
    partition sizes are both read from what was written: sorting twice could
    cut the partitions elsewhere."""
    folder = new_run_folder(df.sparkSession, "sorted")
    ordered = df.repartitionByRange(order).sortWithinPartitions(order)
    ordered.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_pos")).write.parquet(folder)
    rows = df.sparkSession.read.parquet(folder)
    sizes = rows.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_pos").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    # One row per partition, so the offsets table is bounded by the
    # partition count and safe to broadcast.
    offsets = sizes.select("_part", (F.coalesce(before, F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    placed = rows.join(F.broadcast(offsets), "_part").withColumn(name, (F.col("_pos") + F.col("_shift")).cast("bigint"))
    return placed.drop("_part", "_pos", "_shift")


def ordered_facts(facts: DataFrame) -> DataFrame:
    """Documented query: the whole table ordered by id, with ``posicao``."""
    return with_positions(facts, "id_transacao")
