"""Conforming report rows to the fact table and merging them by id.

The fact table is keyed by ``id_transacao``. An upsert replaces every row
of an id present in the batch by the batch row (all columns, nulls
included) and inserts new ids; nothing is deleted. Without a table format
that supports MERGE, the merged table is computed set-based (anti join plus
union) and published as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schemas import FACT_COLUMNS, FACT_SCHEMA, FACT_TEXT_LIMITS


class DuplicateKeyError(ValueError):
    """A batch holds one transaction id more than once."""


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN and infinite values of float columns into SQL nulls."""
    fixes = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DoubleType | T.FloatType):
            c = F.col(f.name)
            fixes[f.name] = F.when(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), c)
    return df.withColumns(fixes) if fixes else df


def _fit_decimal(name: str, precision: int, scale: int) -> F.Column:
    """Round half away from zero to ``scale`` places; a value that does not
    fit decimal(precision, scale) fails the query, naming the column."""
    rounded = F.round(F.col(name).cast("decimal(38,10)"), scale)
    limit = F.lit(10 ** (precision - scale)).cast("decimal(38,0)")
    return (
        F.when(F.abs(rounded) >= limit, F.raise_error(F.lit(f"{name} does not fit decimal({precision},{scale})")))
        .otherwise(rounded)
        .cast(f"decimal({precision},{scale})")
    )


def _fit_text(name: str, limit: int) -> F.Column:
    c = F.col(name).cast("string")
    return F.when(F.length(c) > limit, F.raise_error(F.lit(f"{name} is longer than {limit} characters"))).otherwise(c)


def conform_types(report: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Coerce report rows to the fact types and lengths. Money and metrics
    round to two places; overflow or over-long text fails the query naming
    the column. Decimals of the fact type fit as they are. ``keep`` columns (such
    as arquivo, linha) lead the output."""
    out = []
    for f in FACT_SCHEMA.fields:
        if isinstance(f.dataType, T.DecimalType) and report.schema[f.name].dataType != f.dataType:
            out.append(_fit_decimal(f.name, f.dataType.precision, f.dataType.scale).alias(f.name))
        elif f.name in FACT_TEXT_LIMITS:
            out.append(_fit_text(f.name, FACT_TEXT_LIMITS[f.name]).alias(f.name))
        else:
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return report.select(*(keep or []), *out)


def latest_row_per_id(batch: DataFrame, order: list[str]) -> DataFrame:
    """One row per id_transacao: the one greatest in ``order`` columns.
    Few ids repeat, so the rows are brought together first: sorting them for a
    partial aggregation would cost more than it saves."""
    others = [c for c in batch.columns if c != "id_transacao"]
    latest = F.max_by(F.struct(*others), F.struct(*order)).alias("_latest")
    return batch.repartition("id_transacao").groupBy("id_transacao").agg(latest).select(
        "id_transacao", *[F.col(f"_latest.{c}").alias(c) for c in others]
    )


def fail_on_repeated_ids(batch: DataFrame) -> None:
    """Fail before merging when the batch holds an id twice."""
    row = batch.groupBy("id_transacao").count().filter("count > 1").agg(F.count("*").alias("n")).first()
    if row["n"]:
        raise DuplicateKeyError(f"{row['n']} transaction ids appear more than once in the batch")


def upsert_by_key(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Every target row whose id is not in the batch, unchanged (repeats
    stay), plus every batch row. Ids compare as exact text."""
    batch = batch.select(*FACT_COLUMNS)
    kept = target.select(*FACT_COLUMNS).join(batch.select("id_transacao"), "id_transacao", "left_anti")
    return kept.unionByName(batch)


def files_with_repeated_ids(report: DataFrame) -> DataFrame:
    """Export files holding one id on two or more lines (column arquivo)."""
    return report.groupBy("arquivo", "id_transacao").count().filter("count > 1").select("arquivo").distinct()


def loadable_rows(report: DataFrame, repeating: DataFrame | None = None) -> DataFrame:
    """Report rows of the files that can be loaded: a file holding one id
    twice loads nothing. ``repeating`` gives these files (arquivo) if they are
    known; a list of file names is small, so the rows stay where they are."""
    repeating = files_with_repeated_ids(report) if repeating is None else repeating
    return report.join(F.broadcast(repeating), "arquivo", "left_anti")


def without_newer_content(batch: DataFrame, target: DataFrame) -> DataFrame:
    """The batch rows whose id the target doesn't already have from the same
    export file (arquivo) or a newer one."""
    loaded = target.select("id_transacao", F.col("arquivo").alias("_loaded")).filter("_loaded IS NOT NULL")
    newer = (batch["id_transacao"] == loaded["id_transacao"]) & (loaded["_loaded"] >= batch["arquivo"])
    return batch.join(loaded, newer, "left_anti")


def apply_files_in_order(target: DataFrame, report: DataFrame) -> DataFrame:
    """The fact table after upserting each file's report rows, file by file
    in ascending ``arquivo`` order, computed in one pass.

    Each upsert replaces all columns of an id, so the final row of an id is
    the one from the greatest loadable file holding it; files with a
    repeated id are skipped. This equals the sequential loads without one
    job per file."""
    batch = latest_row_per_id(loadable_rows(report), ["arquivo"]).select(*FACT_COLUMNS)
    return upsert_by_key(target, batch)


def upsert_change_counts(target: DataFrame, batch: DataFrame) -> DataFrame:
    """One row: inseridos (batch ids absent from the target), atualizados
    (batch ids present), removidos (target rows replaced, repeats counted),
    inalterados (target rows kept) and total_final (rows after the upsert).
    Both sides are reduced to one row per id before the full join."""
    target_ids = target.groupBy("id_transacao").agg(F.count("*").alias("_rows"))
    batch_ids = batch.select("id_transacao").distinct().withColumn("_in_batch", F.lit(True))
    marked = target_ids.join(batch_ids, "id_transacao", "full")
    in_batch = F.coalesce(F.col("_in_batch"), F.lit(False))
    rows = F.coalesce(F.col("_rows"), F.lit(0))
    kept = F.sum(F.when(~in_batch, rows).otherwise(0))
    return marked.agg(
        F.count_if(in_batch & F.col("_rows").isNull()).cast("bigint").alias("inseridos"),
        F.count_if(in_batch & F.col("_rows").isNotNull()).cast("bigint").alias("atualizados"),
        F.sum(F.when(in_batch, rows).otherwise(0)).cast("bigint").alias("removidos"),
        kept.cast("bigint").alias("inalterados"),
        (kept + F.count_if(in_batch)).cast("bigint").alias("total_final"),
    )


def load_history(target: DataFrame, loadable: DataFrame) -> DataFrame:
    """What loading the files one by one, in ascending order, does to the
    target: per arquivo, ids_novos, ids_alterados and ids_regravados (absent
    before, there with other content, with the same) and ``acrescimo``, by how
    many rows the table grows. Content is all columns but the processing time; an
    id with several rows before counts as changed. Contents are compared by their
    digests, so that only these are moved."""
    content = F.unhex(F.md5(F.to_json(F.struct(*[c for c in FACT_COLUMNS if c not in ("id_transacao", "data_processamento_utc")]))))
    stored = target.groupBy("id_transacao").agg(F.count("*").alias("_rows"), F.first(content).alias("_stored"))
    earlier = F.lag("_content").over(Window.partitionBy("id_transacao").orderBy("arquivo"))
    rows = loadable.select("arquivo", "id_transacao", content.alias("_content")).withColumn("_earlier", earlier)
    rows = rows.join(stored, "id_transacao", "left")
    before = F.when(F.col("_earlier").isNotNull(), 1).otherwise(F.coalesce("_rows", F.lit(0)))
    same = (before == 1) & F.col("_content").eqNullSafe(F.coalesce("_earlier", "_stored"))
    return rows.groupBy("arquivo").agg(
        F.count_if(before == 0).alias("ids_novos"),
        F.count_if((before > 0) & ~same).alias("ids_alterados"),
        F.count_if(same).alias("ids_regravados"),
        F.sum(1 - before).alias("acrescimo"),
    )
