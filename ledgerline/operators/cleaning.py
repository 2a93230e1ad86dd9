"""Cleaning of raw sales lines and raw engagement records.

Sales: names are made canonical, required columns checked, values
standardized, and every export file holding an unusable line is rejected
whole. Engagement: record members are read as text, standardized, records
without keys dropped, and only the newest record per student and month kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import payloads as P
from ledgerline.functions import standardize as S
from ledgerline.schemas import (
    ENGAGEMENT_FIELDS,
    OPTIONAL_ENGAGEMENT_FIELDS,
    RAW_SALES_COLUMNS,
    REQUIRED_ENGAGEMENT_FIELDS,
    REQUIRED_SALES_COLUMNS,
    SALES_ALIASES,
)
from ledgerline.sources.delimited import MALFORMED


class MissingColumnsError(ValueError):
    """A source lacks required columns; the message lists them sorted."""


class InvalidBatchError(ValueError):
    """A batch holds unusable lines and must not be written."""


# ---------------------------------------------------------------- sales


def sales_lines_from_table(raw: DataFrame, null_tokens: list[str] | None = None) -> DataFrame:
    """Raw sales lines of a table with spreadsheet null tokens turned into
    nulls in every content column; ``arquivo`` and ``linha`` pass through."""
    text = {f.name for f in raw.schema.fields if f.dataType.typeName() == "string"}
    content = [c for c in raw.columns if c not in ("arquivo", "linha")]
    return raw.select(
        "arquivo", "linha", *[S.null_tokens_to_null(c, null_tokens).alias(c) if c in text else F.col(c) for c in content]
    )


def rename_aliases(df: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Give aliased columns their canonical names (valor_brl -> valor,
    plano_adquirido -> curso). A frame holding both an alias and its
    canonical name is an error naming both."""
    aliases = SALES_ALIASES if aliases is None else aliases
    clashes = [(a, c) for a, c in aliases.items() if a in df.columns and c in df.columns]
    if clashes:
        named = ", ".join(f"{a} and {c}" for a, c in clashes)
        raise ValueError(f"sales source holds both an alias and its canonical column: {named}")
    return df.withColumnsRenamed({a: c for a, c in aliases.items() if a in df.columns})


def missing_columns(present: list[str], required: list[str]) -> list[str]:
    return sorted(set(required) - set(present))


def require_columns(present: list[str], required: list[str], source: str) -> None:
    """Raise ``MissingColumnsError`` with the sorted missing names."""
    missing = missing_columns(present, required)
    if missing:
        raise MissingColumnsError(f"required columns missing in {source}: {missing}")


def add_optional_columns(df: DataFrame, optional: dict[str, str]) -> DataFrame:
    """Add each absent optional column as a typed null."""
    absent = {c: F.lit(None).cast(t) for c, t in optional.items() if c not in df.columns}
    return df.withColumns(absent) if absent else df


def standardize_sales(lines: DataFrame) -> DataFrame:
    """Standardized values of every sales line, with one flag per defect.

    Input: ``arquivo``, ``linha`` and the raw content columns (aliases or
    canonical names), null tokens already null. Output columns: arquivo,
    linha, id_transacao, cpf_aluno, cpf_padronizado, nome_aluno,
    data_transacao, mes_referencia, valor, curso, cep_cobranca, sem_id,
    sem_cpf, sem_data, sem_cep, malformada, invalida.
    """
    df = rename_aliases(lines)
    require_columns(df.columns, REQUIRED_SALES_COLUMNS, "transacoes")
    df = add_optional_columns(df, {"nome_aluno": "string"})
    if MALFORMED not in df.columns:
        df = df.withColumn(MALFORMED, F.lit(False))
    # Two projections: the intermediate texts are computed once per line
    # and then parsed (Spark keeps an expensive expression that is used
    # several times in its own projection instead of repeating it).
    texts = df.select(
        "arquivo",
        "linha",
        "id_transacao",
        "cpf_aluno",
        "nome_aluno",
        "curso",
        S.ascii_digits("cpf_aluno").alias("_cpf_digits"),
        S.date_text("data_transacao").alias("_date_text"),
        S.amount_text("valor").alias("_amount_text"),
        S.ascii_digits("cep_cobranca").alias("_cep_digits"),
        F.col(MALFORMED).alias("malformada"),
    )
    std = texts.select(
        "arquivo",
        "linha",
        "id_transacao",
        "cpf_aluno",
        S.cpf_from_digits("_cpf_digits").alias("cpf_padronizado"),
        "nome_aluno",
        S.date_from_text("_date_text").alias("data_transacao"),
        S.amount_from_text("_amount_text").alias("valor"),
        "curso",
        S.cep_from_digits("_cep_digits").alias("cep_cobranca"),
        "malformada",
    ).withColumn("mes_referencia", S.month_key("data_transacao"))
    return std.withColumns(
        {
            "sem_id": F.col("id_transacao").isNull(),
            "sem_cpf": F.col("cpf_padronizado").isNull(),
            "sem_data": F.col("data_transacao").isNull(),
            "sem_cep": F.col("cep_cobranca").isNull(),
        }
    ).withColumn(
        "invalida", F.col("sem_id") | F.col("sem_cpf") | F.col("sem_data") | F.col("sem_cep") | F.col("malformada")
    )


CLEAN_SALES_COLUMNS = [
    "arquivo",
    "linha",
    "id_transacao",
    "cpf_aluno",
    "cpf_padronizado",
    "nome_aluno",
    "data_transacao",
    "mes_referencia",
    "valor",
    "curso",
    "cep_cobranca",
]


def rejected_files(standardized: DataFrame) -> DataFrame:
    """Per export file holding unusable lines: their count and the count of
    each defect (one line may count under several)."""
    bad = standardized.filter("invalida")
    return bad.groupBy("arquivo").agg(
        F.count("*").alias("linhas_invalidas"),
        F.count_if("sem_id").alias("sem_id"),
        F.count_if("sem_cpf").alias("sem_cpf"),
        F.count_if("sem_data").alias("sem_data"),
        F.count_if("sem_cep").alias("sem_cep"),
    )


def rejections_by_month(standardized: DataFrame) -> DataFrame:
    """Per export month in the files' names: files, those with unusable lines,
    and these lines. Files named otherwise share a row with a null month."""
    files = standardized.groupBy("arquivo").agg(F.count_if("invalida").alias("_bad"))
    name = r"^transacoes_([0-9]{4})([0-9]{2})[0-9]{2}_[0-9]{2}\.csv$"
    month = F.when(F.col("arquivo").rlike(name), F.regexp_replace("arquivo", name, "$1-$2"))
    return files.groupBy(month.alias("mes_exportacao")).agg(
        F.count("*").alias("arquivos"),
        F.count_if(F.col("_bad") > 0).alias("arquivos_rejeitados"),
        F.sum("_bad").alias("linhas_invalidas"),
    )


def accepted_lines(standardized: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Lines of export files without any unusable line.

    The rejected-file list has one name per file, far smaller than the lines, so
    it is broadcast. Left to choose, Spark judges it by the size of the lines, and
    moves all of them by file when they are many."""
    bad_files = standardized.filter("invalida").select("arquivo").distinct()
    return standardized.join(F.broadcast(bad_files), "arquivo", "left_anti").select(*(columns or CLEAN_SALES_COLUMNS))


def clean_transactions(lines: DataFrame) -> DataFrame:
    """Typed clean sales: one row per line of an accepted export file."""
    return accepted_lines(standardize_sales(lines))


@dataclass
class SalesCheck:
    rejected_files: int
    invalid_lines: int


def check_sales(standardized: DataFrame) -> SalesCheck:
    """Count rejected files and unusable lines with one aggregate."""
    row = (
        standardized.filter("invalida")
        .agg(F.count_distinct("arquivo").alias("f"), F.count("*").alias("n"))
        .first()
    )
    return SalesCheck(int(row["f"] or 0), int(row["n"] or 0))


def fail_on_invalid_lines(standardized: DataFrame) -> None:
    """Fail the batch, giving the number of unusable lines, when any exists."""
    check = check_sales(standardized)
    if check.invalid_lines:
        raise InvalidBatchError(
            f"{check.invalid_lines} unusable sales lines in {check.rejected_files} export files"
        )


# ---------------------------------------------------------------- engagement


def engagement_fields(records: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Members of each JSON record as text: arquivo, seq, the members and
    ``registro_invalido`` (true when the record is not a valid JSON object,
    its members then being null)."""
    fields = ENGAGEMENT_FIELDS if fields is None else fields
    # Unpacked from an array, so that filters and later columns don't parse again.
    parsed = records.select("arquivo", "seq", F.explode(F.array(P.parsed_record("registro", fields))).alias("_parsed"))
    record = P.only_item("_parsed")
    return parsed.select(
        "arquivo",
        "seq",
        *[P.member_text(record, f).alias(f) for f in fields],
        record.isNull().alias("registro_invalido"),
    )


def engagement_members_present(records: DataFrame, fields: list[str]) -> dict[str, bool]:
    """For each member name: does at least one valid record carry it (even
    with a null value)? The search ends at the first record that does."""
    if not records.filter(F.forall(F.array(*map(F.lit, fields)), lambda f: P.has_member("registro", f))).isEmpty():
        return dict.fromkeys(fields, True)
    return {f: not records.filter(P.has_member("registro", f)).isEmpty() for f in fields}


def standardize_engagement(fields: DataFrame) -> DataFrame:
    """seq, cpf_padronizado, mes_referencia (first seven characters, not
    validated), horas_assistidas decimal(10,2), percentual_conclusao
    decimal(5,2); rows keep their count."""
    fields = add_optional_columns(fields, {c: "string" for c in OPTIONAL_ENGAGEMENT_FIELDS})
    require_columns(fields.columns, REQUIRED_ENGAGEMENT_FIELDS, "engajamento")
    # Unpacked from an array, so that a filter on the key doesn't take them out again.
    digits = F.explode(F.array(S.ascii_digits("cpf_aluno")))
    return fields.select("*", digits.alias("_cpf_digits")).select(
        "seq",
        S.cpf_from_digits("_cpf_digits").alias("cpf_padronizado"),
        S.truncate_month("mes_referencia").alias("mes_referencia"),
        S.coerce_metric("horas_assistidas", 10).alias("horas_assistidas"),
        S.coerce_metric("percentual_conclusao", 5).alias("percentual_conclusao"),
    )


def drop_null_keys(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Drop rows whose key columns are null; keep all others, repeats too."""
    return df.dropna(subset=keys or ["cpf_padronizado", "mes_referencia"])


def keep_last(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """One row per key: the whole row with the greatest ``order`` value.

    Written as an aggregate of ``max_by`` so that each map task keeps only
    its newest row per key before the shuffle: a hot key (one buyer holding
    a large share of records) never sends all its rows to one task. One
    ``max_by`` per column, not one of a struct, lets Spark aggregate numbers by
    hash, without sorting the rows; all of them pick the same row. The
    result does not depend on how rows are split or ordered in storage."""
    return df.groupBy(*keys).agg(*[F.max_by(c, order).alias(c) for c in df.columns if c not in keys])


def clean_engagement(fields: DataFrame) -> DataFrame:
    """Newest clean engagement per (cpf_padronizado, mes_referencia):
    cpf_padronizado, mes_referencia, horas_assistidas, percentual_conclusao,
    seq, from the members of the records. Cleaning happens before
    de-duplication."""
    rows = drop_null_keys(standardize_engagement(fields))
    latest = keep_last(rows, ["cpf_padronizado", "mes_referencia"], "seq")
    return latest.select("cpf_padronizado", "mes_referencia", "horas_assistidas", "percentual_conclusao", "seq")


__all__ = [
    "CLEAN_SALES_COLUMNS",
    "InvalidBatchError",
    "MissingColumnsError",
    "RAW_SALES_COLUMNS",
    "accepted_lines",
    "add_optional_columns",
    "check_sales",
    "clean_engagement",
    "clean_transactions",
    "drop_null_keys",
    "engagement_fields",
    "engagement_members_present",
    "fail_on_invalid_lines",
    "keep_last",
    "missing_columns",
    "rejected_files",
    "rename_aliases",
    "require_columns",
    "sales_lines_from_table",
    "standardize_engagement",
    "standardize_sales",
]
