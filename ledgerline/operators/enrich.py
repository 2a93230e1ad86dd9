"""Joins that enrich clean sales: engagement, address and holiday flag."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import standardize as S


def engagement_metrics(clean_engagement: DataFrame) -> DataFrame:
    """The two join keys and two metrics of the clean engagement."""
    return clean_engagement.select("cpf_padronizado", "mes_referencia", "horas_assistidas", "percentual_conclusao")


def engagement_of_months(clean_engagement: DataFrame, sales: DataFrame) -> DataFrame:
    """The engagement of the months in which there are ``sales``. Some days' sales
    need little of a long history, which needn't be moved to join them."""
    months = sales.select("mes_referencia").distinct()
    return clean_engagement.join(F.broadcast(months), "mes_referencia", "left_semi")


def join_engagement(sales: DataFrame, clean_engagement: DataFrame) -> DataFrame:
    """Left join on (cpf_padronizado, mes_referencia). Engagement is unique
    per pair, so every sale appears exactly once; no match gives nulls.

    Both sides grow with the data, so this is a shuffled join on the pair;
    a hot buyer is spread over months, and adaptive skew handling splits
    any remaining hot partition on the sales side."""
    return sales.join(engagement_metrics(clean_engagement), ["cpf_padronizado", "mes_referencia"], "left")


def join_address(sales: DataFrame, address_lookup: DataFrame) -> DataFrame:
    """Add cidade, uf, bairro by exact postal code; unknown gives nulls.
    Adaptive execution broadcasts the lookup if its measured size is small."""
    lookup = address_lookup.select(F.col("cep").alias("cep_cobranca"), "cidade", "uf", "bairro")
    return sales.join(lookup, "cep_cobranca", "left")


def holiday_dates(holiday_lookup: DataFrame) -> DataFrame:
    """One row per (ano, holiday date text) of the lookup, repeats removed."""
    return (
        holiday_lookup.select("ano", F.explode("datas").alias("_feriado"))
        .filter(F.col("_feriado").startswith(F.format_string("%04d-", F.col("ano"))))
        .select("_feriado")
        .distinct()
    )


def flag_holidays(sales: DataFrame, holiday_lookup: DataFrame) -> DataFrame:
    """Add ``venda_em_feriado``: true exactly when the sale date's
    yyyy-MM-dd text is in the holiday set of its own year; never null.

    The holiday side has at most 366 rows per calendar year in the lookup,
    a size bound independent of the sales, so it is broadcast."""
    dates = holiday_dates(holiday_lookup)
    flagged = sales.withColumn("_dia", S.iso_date_text("data_transacao")).join(
        F.broadcast(dates), F.col("_dia") == F.col("_feriado"), "left"
    )
    return flagged.withColumn("venda_em_feriado", F.col("_feriado").isNotNull()).drop("_dia", "_feriado")


def stamp_processing_time(df: DataFrame, instant: datetime) -> DataFrame:
    """Put one fixed processing instant on every row. The instant is chosen
    once per run and passed in, so recomputing or retrying any part of the
    run gives the same value (``current_timestamp`` would not)."""
    return df.withColumn("data_processamento_utc", F.lit(instant).cast("timestamp"))


def mask_taxpayer_ids(df: DataFrame, source: str = "cpf_padronizado", target: str = "cpf_aluno") -> DataFrame:
    """Replace the buyer id by its mask; only digits four to nine remain."""
    # A column of their own lets the digits be taken out once per row.
    return df.withColumn("_digits", S.ascii_digits(source)).withColumn(target, S.mask_from_digits("_digits")).drop("_digits")
