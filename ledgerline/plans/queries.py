"""Jobs over a folder of input tables, one function per job.

Each function takes ``(spark, data_dir)``: ``data_dir`` holds the input
tables (transacoes, engajamento, fato_vendas, ceps_cache, ceps_api,
feriados_cache, feriados_api), one Parquet dataset each. Jobs that publish
tables write below a fresh folder of ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import standardize as S
from ledgerline.operators import cleaning as C
from ledgerline.operators import enrich as E
from ledgerline.operators import lookups as L
from ledgerline.operators import merge as M
from ledgerline.operators import quality as Q
from ledgerline.operators.lookups import Fetch
from ledgerline.plans import pipeline as PL
from ledgerline.plans.context import RunContext, export_date
from ledgerline.schemas import FACT_COLUMNS, OPTIONAL_ENGAGEMENT_FIELDS, RAW_SALES_COLUMNS
from ledgerline.session import parse_instant
from ledgerline.sources import tables
from ledgerline.sources.delimited import read_delimited_exports
from ledgerline.sources.json_exports import read_json_exports

# ================================================================ fact table


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_fact_table(spark, data_dir)


def count_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of the fact table, repeats included."""
    return Q.count_rows(_facts(spark, data_dir))


def find_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids stored more than once, with their row counts."""
    return Q.duplicate_keys(_facts(spark, data_dir))


def list_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored fact table columns with their 1-based positions."""
    return Q.stored_columns(spark, _facts(spark, data_dir))


def list_unmasked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored CPFs that are not in the masked form."""
    return Q.unmasked_ids(_facts(spark, data_dir))


def list_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole fact table ordered by id with a gap-free position."""
    return Q.ordered_facts(tables.conform_fact_columns(_facts(spark, data_dir)))


def scan_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored fact row, all 14 columns, as stored."""
    return tables.conform_fact_columns(_facts(spark, data_dir))


def check_unique_key(spark: SparkSession, data_dir: str, raise_on_failure: bool = False) -> DataFrame:
    """total, distintos and ok for the fact table ids. With
    ``raise_on_failure`` the job fails when ok is false."""
    check = Q.unique_key_check(_facts(spark, data_dir))
    return Q.fail_when_not_ok(check, "repeated transaction ids") if raise_on_failure else check


def check_forbidden_columns(spark: SparkSession, data_dir: str, raise_on_failure: bool = True) -> DataFrame:
    """Does the stored fact table have a student name column? Fails when it
    does (unless told not to)."""
    facts = _facts(spark, data_dir)
    check = Q.forbidden_column_check(spark, facts)
    if raise_on_failure and "nome_aluno" in facts.columns:
        raise Q.AuditError("check failed: the fact table holds a nome_aluno column")
    return check


def check_masked(spark: SparkSession, data_dir: str, raise_on_failure: bool = False) -> DataFrame:
    """invalidos (rows with an unmasked CPF) and ok. With
    ``raise_on_failure`` the job fails when ok is false."""
    check = Q.masked_check(_facts(spark, data_dir))
    return Q.fail_when_not_ok(check, "unmasked CPFs") if raise_on_failure else check


def audit_facts(spark: SparkSession, data_dir: str, raise_on_failure: bool = False) -> DataFrame:
    """One-row audit of the stored fact table with the first failed check
    as status. With ``raise_on_failure`` the job fails naming the check."""
    findings = Q.audit_counts(_facts(spark, data_dir))
    if raise_on_failure:
        Q.enforce_audit(findings.first().asDict())
    return findings


def create_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take over the stored fact table as the first version of a versioned
    table (created empty and typed when there is none) and read it back;
    running it again changes nothing."""
    ctx = RunContext(spark, data_dir)
    PL.create_fact_table(ctx, ctx.given_facts_path())
    return PL.create_fact_table(ctx, ctx.given_facts_path())


# ================================================================ raw sales lines


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.sales_lines_from_table(tables.read_sales_lines(spark, data_dir))


def rename_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales lines with canonical column names, values untouched."""
    return C.rename_aliases(tables.read_sales_lines(spark, data_dir))


def extract_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """ASCII digits of every raw CPF and postal code ('' for null)."""
    return _lines(spark, data_dir).select(
        "arquivo", "linha", S.ascii_digits("cpf_aluno").alias("cpf_digitos"), S.ascii_digits("cep_cobranca").alias("cep_digitos")
    )


def standardize_cpf(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir).select("arquivo", "linha", S.standardize_cpf("cpf_aluno").alias("cpf_padronizado"))


def mask_taxpayer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir).select("arquivo", "linha", S.mask_cpf("cpf_aluno").alias("cpf_mascarado"))


def standardize_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir).select("arquivo", "linha", S.standardize_cep("cep_cobranca").alias("cep_cobranca"))


def standardize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir).select("arquivo", "linha", S.standardize_date("data_transacao").alias("data_transacao"))


def standardize_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir).select("arquivo", "linha", S.standardize_amount("valor_brl").alias("valor"))


def derive_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir).select(
        "arquivo", "linha", S.month_key(S.standardize_date("data_transacao")).alias("mes_referencia")
    )


def format_iso_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir).select(
        "arquivo", "linha", S.iso_date_text(S.standardize_date("data_transacao")).alias("data_iso")
    )


def raw_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw content column: total lines, missing values (null or null
    token) and present values that can't be used, amounts too large for the
    fact table among them. One pass."""
    raw = tables.read_sales_lines(spark, data_dir)
    usable = {
        "cpf_aluno": lambda v: S.standardize_cpf(v).isNotNull(),
        "data_transacao": lambda v: S.standardize_date(v).isNotNull(),
        "valor_brl": S.is_amount,
        "cep_cobranca": lambda v: S.standardize_cep(v).isNotNull(),
    }
    aggs = [F.count("*").alias("total")]
    for c in RAW_SALES_COLUMNS:
        value = S.null_tokens_to_null(c)
        aggs.append(F.count_if(value.isNull()).alias(f"{c}__nulos"))
        bad = value.isNotNull() & ~usable[c](value) if c in usable else F.lit(False)
        aggs.append(F.count_if(bad).alias(f"{c}__invalidos"))
    counts = raw.agg(*aggs)
    stacked = ", ".join(f"'{c}', total, `{c}__nulos`, `{c}__invalidos`" for c in RAW_SALES_COLUMNS)
    return counts.selectExpr(f"stack({len(RAW_SALES_COLUMNS)}, {stacked}) as (coluna, total, nulos, invalidos)").select(
        "coluna", F.col("total").cast("bigint"), F.col("nulos").cast("bigint"), F.col("invalidos").cast("bigint")
    )


def reject_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export files holding unusable lines, with the count per defect."""
    return C.rejected_files(C.standardize_sales(_lines(spark, data_dir)))


def rejected_files_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrived and rejected export files per month, with unusable lines."""
    return C.rejections_by_month(C.standardize_sales(_lines(spark, data_dir)))


def batch_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids repeated inside one export file, which make that file's load
    fail; repeats across files are not listed."""
    return (
        _lines(spark, data_dir)
        .filter(F.col("id_transacao").isNotNull())
        .groupBy("arquivo", "id_transacao")
        .agg(F.count("*").alias("linhas"))
        .filter("linhas > 1")
    )


def require_columns(spark: SparkSession, data_dir: str, raise_on_failure: bool = True) -> DataFrame:
    """Which required columns the raw sources carry; fails with the sorted
    missing names (unless told not to). Sales are checked on the column
    names, engagement on the members of valid records (one aggregate)."""
    sales_cols = C.rename_aliases(tables.read_sales_lines(spark, data_dir)).columns
    required_sales = ["id_transacao", "cpf_aluno", "data_transacao", "valor", "curso", "cep_cobranca"]
    present = C.engagement_members_present(tables.read_engagement_records(spark, data_dir), ["cpf_aluno", "mes_referencia"])
    rows = [("transacoes", c, c in sales_cols) for c in required_sales]
    rows += [("engajamento", c, present[c]) for c in ["cpf_aluno", "mes_referencia"]]
    if raise_on_failure:
        C.require_columns(sales_cols, required_sales, "transacoes")
        C.require_columns([c for c, ok in present.items() if ok], ["cpf_aluno", "mes_referencia"], "engajamento")
    return spark.createDataFrame(rows, "fonte string, coluna string, presente boolean")


# ================================================================ clean sales


def _ctx(spark: SparkSession, data_dir: str) -> RunContext:
    return RunContext(spark, data_dir)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed clean sales of the accepted export files."""
    return _ctx(spark, data_dir).clean_sales


def distinct_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.distinct_postal_codes(_ctx(spark, data_dir).clean_sales)


def distinct_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.distinct_years(_ctx(spark, data_dir).clean_sales)


def missing_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postal codes (tipo 'cep') and years (tipo 'ano') of the clean sales
    that the saved lookups lack."""
    ctx = _ctx(spark, data_dir)
    return L.missing_lookup_keys(ctx.clean_sales, ctx.saved_addresses(), ctx.saved_holidays())


def join_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    joined = E.join_engagement(ctx.clean_sales, ctx.clean_engagement)
    return joined.select(
        "arquivo", "linha", "id_transacao", "cpf_padronizado", "mes_referencia", "horas_assistidas", "percentual_conclusao"
    )


def sales_with_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean sale with its masked CPF, clean values and that month's
    engagement of the student; no name and no full CPF."""
    ctx = _ctx(spark, data_dir)
    joined = E.mask_taxpayer_ids(E.join_engagement(ctx.clean_sales, ctx.clean_engagement))
    return joined.select(
        "arquivo",
        "linha",
        "id_transacao",
        "cpf_aluno",
        "data_transacao",
        "mes_referencia",
        "valor",
        "curso",
        "cep_cobranca",
        "horas_assistidas",
        "percentual_conclusao",
    )


def engagement_coverage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale month: clean sale lines, lines with an engagement report of
    the same student and month, and the hours they carry."""
    ctx = _ctx(spark, data_dir)
    eng = E.engagement_metrics(ctx.clean_engagement).withColumn("_match", F.lit(True))
    joined = ctx.clean_sales.join(eng, ["cpf_padronizado", "mes_referencia"], "left")
    return joined.groupBy("mes_referencia").agg(
        F.count("*").alias("vendas"),
        F.count_if(F.col("_match").isNotNull()).cast("bigint").alias("com_engajamento"),
        F.coalesce(F.sum("horas_assistidas"), F.lit(0)).cast("decimal(22,2)").alias("horas_total"),
    )


def late_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales exported two or more days after the sale date."""
    clean = _ctx(spark, data_dir).clean_sales
    delay = F.datediff(export_date("arquivo"), F.col("data_transacao"))
    return clean.select("arquivo", "linha", "id_transacao", "data_transacao", delay.cast("int").alias("dias_atraso")).filter(
        "dias_atraso >= 2"
    )


def corrected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales sent in more than one accepted export file, with the number of
    distinct versions of their content (nulls equal to nulls)."""
    clean = _ctx(spark, data_dir).clean_sales
    content = F.struct("cpf_padronizado", "data_transacao", "valor", "curso", "cep_cobranca")
    return (
        clean.groupBy("id_transacao")
        .agg(
            F.count_distinct("arquivo").alias("arquivos"),
            F.count_distinct(content).alias("versoes"),
            F.max("arquivo").alias("ultimo_arquivo"),
        )
        .filter("arquivos >= 2")
    )


def mask_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked CPFs shared by two or more students."""
    clean = _ctx(spark, data_dir).clean_sales
    return (
        clean.withColumn("cpf_mascarado", S.mask_cpf("cpf_padronizado"))
        .groupBy("cpf_mascarado")
        .agg(F.count_distinct("cpf_padronizado").alias("cpfs"), F.count("*").alias("vendas"))
        .filter("cpfs >= 2")
    )


def approx_distinct_students_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per sale month (HyperLogLog++, 1% relative
    standard error; fixed-size state per month whatever the volume)."""
    clean = _ctx(spark, data_dir).clean_sales
    return clean.groupBy("mes_referencia").agg(
        F.approx_count_distinct("cpf_padronizado", rsd=0.01).cast("double").alias("alunos")
    )


def approx_amount_quantiles_by_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the amount per course
    (Greenwald-Khanna sketch, rank error at most 1/10000 of the lines)."""
    clean = _ctx(spark, data_dir).clean_sales.filter(F.col("curso").isNotNull() & F.col("valor").isNotNull())
    q = F.percentile_approx(F.col("valor").cast("double"), [0.5, 0.9], 10000)
    return clean.groupBy("curso").agg(q.alias("_q")).select(
        "curso", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def stamp_processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run instant on every clean sale."""
    ctx = _ctx(spark, data_dir)
    return E.stamp_processing_time(ctx.clean_sales, ctx.instant).select("arquivo", "linha", "data_processamento_utc")


# ================================================================ engagement


def scan_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement members as text, with a flag for broken records."""
    return _ctx(spark, data_dir).engagement_fields


def add_optional_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = C.add_optional_columns(_ctx(spark, data_dir).engagement_fields, {c: "string" for c in OPTIONAL_ENGAGEMENT_FIELDS})
    return fields.select("seq", "horas_assistidas", "percentual_conclusao")


def truncate_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).engagement_fields.select("seq", S.truncate_month("mes_referencia").alias("mes_referencia"))


def coerce_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).engagement_fields.select(
        "seq",
        S.coerce_metric("horas_assistidas", 10).alias("horas_assistidas"),
        S.coerce_metric("percentual_conclusao", 5).alias("percentual_conclusao"),
    )


def nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics as double where no value is NaN or infinite."""
    fields = _ctx(spark, data_dir).engagement_fields
    return M.nan_to_null(
        fields.select(
            "seq",
            S.metric_as_double("horas_assistidas").alias("horas_assistidas"),
            S.metric_as_double("percentual_conclusao").alias("percentual_conclusao"),
        )
    )


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).engagement_rows.select(
        "seq", "cpf_padronizado", "mes_referencia", "horas_assistidas", "percentual_conclusao"
    )


def clean_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).clean_engagement


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _ctx(spark, data_dir).engagement_rows
    return C.keep_last(rows, ["cpf_padronizado", "mes_referencia"], "seq").select(
        "cpf_padronizado", "mes_referencia", "horas_assistidas", "percentual_conclusao", "seq"
    )


def project_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.engagement_metrics(_ctx(spark, data_dir).clean_engagement)


def engagement_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student-months reported more than once and whether the newest report
    changed a metric compared with the oldest (nulls compared as values)."""
    rows = _ctx(spark, data_dir).engagement_rows
    metrics = F.struct("horas_assistidas", "percentual_conclusao")
    per_key = rows.groupBy("cpf_padronizado", "mes_referencia").agg(
        F.count("*").alias("registros"),
        F.max_by(metrics, "seq").alias("_new"),
        F.min_by(metrics, "seq").alias("_old"),
    )
    same = F.col("_new.horas_assistidas").eqNullSafe(F.col("_old.horas_assistidas")) & F.col(
        "_new.percentual_conclusao"
    ).eqNullSafe(F.col("_old.percentual_conclusao"))
    return per_key.filter("registros >= 2").select("cpf_padronizado", "mes_referencia", "registros", (~same).alias("mudou"))


# ================================================================ lookups


def scan_lookup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both saved lookups as one table of (tipo, chave) entries; an absent
    or unreadable lookup contributes no rows."""
    ctx = _ctx(spark, data_dir)
    return _lookup_entries(ctx.saved_addresses(), ctx.saved_holidays())


def _lookup_entries(addresses: DataFrame, holidays: DataFrame) -> DataFrame:
    a = addresses.select(
        F.lit("cep").alias("tipo"), F.col("cep").alias("chave"), "cidade", "uf", "bairro", F.lit(None).cast("array<string>").alias("datas")
    )
    h = holidays.select(
        F.lit("feriado").alias("tipo"),
        F.col("ano").cast("string").alias("chave"),
        F.lit(None).cast("string").alias("cidade"),
        F.lit(None).cast("string").alias("uf"),
        F.lit(None).cast("string").alias("bairro"),
        F.col("datas").cast("array<string>").alias("datas"),
    )
    return a.unionByName(h)


def extract_address_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.address_answers(tables.read_address_answers(spark, data_dir))


def extract_holiday_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.holiday_answers(tables.read_holiday_answers(spark, data_dir))


def resolve_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers for the postal codes the saved lookup lacks; fails when one
    cannot be resolved."""
    ctx = _ctx(spark, data_dir)
    resolved = PL.resolve_missing_addresses(ctx, ctx.clean_sales)
    L.fail_on_unresolved(resolved, "cep", "postal codes")
    return resolved.select("cep", "status", "tentativas", "cidade", "uf", "bairro")


def resolve_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date sets for the years the saved lookup lacks; fails when one
    cannot be resolved."""
    ctx = _ctx(spark, data_dir)
    resolved = PL.resolve_missing_holidays(ctx, ctx.clean_sales)
    L.fail_on_unresolved(resolved, "ano", "holiday years")
    return resolved.select("ano", "tentativas", "datas")


def retry_lookup_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.retry_rounds(tables.read_address_answers(spark, data_dir))


def refresh_address_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extended, published address lookup."""
    ctx = _ctx(spark, data_dir)
    return PL.refresh_address_lookup(ctx, ctx.clean_sales)


def refresh_holiday_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extended, published holiday lookup."""
    ctx = _ctx(spark, data_dir)
    return PL.refresh_holiday_lookup(ctx, ctx.clean_sales)


def refresh_lookups_by_fetch(
    spark: SparkSession, data_dir: str, fetch_address: Fetch, fetch_holidays: Fetch, backoff_seconds: float = 1.0
) -> DataFrame:
    """Refresh both lookups by asking the given functions for what they lack;
    returns the log of requests."""
    ctx = _ctx(spark, data_dir)
    return PL.refresh_lookups_by_fetch(ctx, ctx.clean_sales, fetch_address, fetch_holidays, backoff_seconds=backoff_seconds)


def publish_lookup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the refreshed address lookup as the next version and read
    the newest complete version back."""
    ctx = _ctx(spark, data_dir)
    PL.refresh_address_lookup(ctx, ctx.clean_sales)
    return ctx.store("ceps").read()


def extend_lookup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both lookups extended with the newly resolved keys, as entries."""
    ctx = _ctx(spark, data_dir)
    lookups = PL.refresh_lookups(ctx, ctx.clean_sales)
    return _lookup_entries(lookups.addresses, lookups.holidays)


def join_address(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    addresses = PL.refresh_address_lookup(ctx, ctx.clean_sales)
    return E.join_address(ctx.clean_sales, addresses).select("arquivo", "linha", "cep_cobranca", "cidade", "uf", "bairro")


def flag_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    holidays = PL.refresh_holiday_lookup(ctx, ctx.clean_sales)
    return E.flag_holidays(ctx.clean_sales, holidays).select("arquivo", "linha", "data_transacao", "venda_em_feriado")


def unknown_postal_code_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postal codes the address service does not know, with their sales."""
    ctx = _ctx(spark, data_dir)
    addresses = PL.refresh_address_lookup(ctx, ctx.clean_sales)
    unknown = addresses.filter(F.col("cidade").isNull() & F.col("uf").isNull() & F.col("bairro").isNull())
    return (
        ctx.clean_sales.join(unknown.select(F.col("cep").alias("cep_cobranca")), "cep_cobranca", "left_semi")
        .groupBy("cep_cobranca")
        .agg(F.count("*").alias("vendas"))
    )


def stale_fact_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored facts whose address differs from the current lookup."""
    ctx = _ctx(spark, data_dir)
    current = PL.refresh_address_lookup(ctx, ctx.clean_sales).select(
        F.col("cep").alias("cep_cobranca"),
        F.col("cidade").alias("cidade_atual"),
        F.col("uf").alias("uf_atual"),
        F.col("bairro").alias("bairro_atual"),
    )
    facts = tables.read_fact_table(spark, data_dir).select("id_transacao", "cep_cobranca", "cidade", "uf", "bairro")
    same = (
        F.col("cidade").eqNullSafe(F.col("cidade_atual"))
        & F.col("uf").eqNullSafe(F.col("uf_atual"))
        & F.col("bairro").eqNullSafe(F.col("bairro_atual"))
    )
    return facts.join(current, "cep_cobranca").filter(~same).select(
        "id_transacao", "cep_cobranca", "cidade", "uf", "bairro", "cidade_atual", "uf_atual", "bairro_atual"
    )


# ================================================================ report and load


def _report(spark: SparkSession, data_dir: str) -> tuple[RunContext, PL.TransformResult]:
    ctx = _ctx(spark, data_dir)
    return ctx, PL.build_sales_report(ctx)


def build_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean sale enriched, masked and stamped (with arquivo, linha);
    the 14-column report CSV is published as a side product."""
    return _report(spark, data_dir)[1].report


def project_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir)[1].report.select(*FACT_COLUMNS)


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    report = _report(spark, data_dir)[1].report.select("arquivo", "linha", "id_transacao")
    return Q.with_positions(report, "id_transacao")


def write_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report CSV and read it back with the fact schema."""
    ctx, _ = _report(spark, data_dir)
    return PL.read_report(ctx)


def scan_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published report CSV back with the fixed schema."""
    ctx, _ = _report(spark, data_dir)
    return PL.read_report(ctx)


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.conform_types(_report(spark, data_dir)[1].report, keep=["arquivo", "linha"])


def _upsert_batch(report: DataFrame) -> DataFrame:
    """Report rows keeping, per id, the one with the greatest (arquivo, linha)."""
    return M.latest_row_per_id(M.conform_types(report, keep=["arquivo", "linha"]), ["arquivo", "linha"])


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest report row per id into the stored fact table; only
    these rows are written."""
    ctx, transform = _report(spark, data_dir)
    PL.create_fact_table(ctx, ctx.given_facts_path())
    store = PL.fact_store(ctx)
    store.publish_changes(_upsert_batch(transform.report))
    return store.read()


def upsert_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx, transform = _report(spark, data_dir)
    return M.upsert_change_counts(ctx.given_facts(), _upsert_batch(transform.report))


def _loaded(spark: SparkSession, data_dir: str, instant=None) -> tuple[RunContext, PL.LoadResult]:
    ctx = RunContext(spark, data_dir, instant=instant)
    transform = PL.build_sales_report(ctx)
    return ctx, PL.load_facts(ctx, transform.report, seed=ctx.given_facts_path())


def load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table after loading every accepted file in file order."""
    return _loaded(spark, data_dir)[1].facts


def compact_fact_table(spark: SparkSession, data_dir: str, keep: int = 0) -> DataFrame:
    """Load every accepted file, fold the changes into one complete version of
    the fact table and remove what it supersedes; ``keep`` earlier versions stay
    readable. Returns the table read back."""
    ctx, _ = _loaded(spark, data_dir)
    PL.fact_store(ctx).compact(keep)
    return PL.final_facts(ctx)


def monthly_revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = _loaded(spark, data_dir)[1].facts
    return facts.groupBy("mes_referencia", "uf").agg(
        F.count("*").alias("vendas"), F.sum("valor").cast("decimal(22,2)").alias("receita")
    )


def holiday_sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = _loaded(spark, data_dir)[1].facts
    return facts.groupBy(F.year("data_transacao").cast("int").alias("ano"), "venda_em_feriado").agg(
        F.count("*").alias("vendas"), F.sum("valor").cast("decimal(22,2)").alias("receita")
    )


def _counted_together(frames: list[DataFrame], keys: list[str]) -> DataFrame:
    """The distinct rows of some frames with the same columns, and how often each
    frame holds them (_n0, _n1 and so on). Every frame is read once, and rows are
    moved once, by ``keys``: more grouping by these and other columns is local."""
    rows = [df.select("*", F.lit(i).alias("_frame")) for i, df in enumerate(frames)]
    together = reduce(DataFrame.unionByName, rows).repartition(*keys)
    return together.groupBy(*frames[0].columns).agg(*[F.count_if(F.col("_frame") == i).alias(f"_n{i}") for i in range(len(frames))])


def rerun_idempotence_check(spark: SparkSession, data_dir: str, other_instant: str = "2026-06-01T12:00:00Z") -> DataFrame:
    """Load everything, then load the same files again onto the result:
    with the same instant (published as the next version) and with another
    instant (ignoring the processing time). Counts the rows that differ as
    multisets; both counts must be 0."""
    ctx, first = _loaded(spark, data_dir)
    facts = first.facts
    report = ctx.store("stage_relatorio").read()
    again = PL.load_facts(ctx, report).facts
    restamped = E.stamp_processing_time(report, parse_instant(other_instant))
    again_other = M.apply_files_in_order(facts, M.conform_types(restamped, keep=["arquivo"]))
    counted = _counted_together([facts, again, again_other], ["id_transacao"])
    unstamped = counted.groupBy(*[c for c in FACT_COLUMNS if c != "data_processamento_utc"]).agg(
        F.sum("_n0").alias("_rows"),
        F.sum(F.abs(F.col("_n0") - F.col("_n1"))).alias("_same_instant"),
        F.abs(F.sum("_n0") - F.sum("_n2")).alias("_other_instant"),
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return unstamped.agg(
        total("_rows").alias("linhas"), total("_same_instant").alias("diferencas"), total("_other_instant").alias("diferencas_sem_carimbo")
    )


def extract_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the extract step; the stage tables are published."""
    r = PL.extract_sources(_ctx(spark, data_dir))
    return spark.createDataFrame(
        [(r.transacoes_extraidas, r.engajamentos_extraidos, r.arquivos_rejeitados, r.linhas_invalidas)],
        "transacoes_extraidas bigint, engajamentos_extraidos bigint, arquivos_rejeitados bigint, linhas_invalidas bigint",
    )


def stage_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both stage tables, read them back and compare, as
    multisets with names and types, with what was written. Sales are compared
    with their flag, those of rejected files too, so accepted ones are equal if
    all are, and no rejected file has to be found again."""
    ctx = _ctx(spark, data_dir)
    r = PL.extract_sources(ctx)
    flagged = [*PL.STAGE_SALES_COLUMNS, "invalida"]
    written_sales, sales = ctx.standardized_sales.select(*flagged), ctx.store("stage_transacoes").read().select(*flagged)
    rows = []
    for name, keys, count, written, back in [
        ("transacoes", ["arquivo", "linha"], r.transacoes_extraidas, written_sales, sales),
        ("engajamento", ["cpf_padronizado", "mes_referencia"], r.engajamentos_extraidos, ctx.clean_engagement, r.engagement),
    ]:
        same = written.drop("invalida").schema == back.drop("invalida").schema and _counted_together([written, back], keys).filter("_n0 != _n1").isEmpty()
        rows.append((name, count, same))
    return spark.createDataFrame(rows, "tabela string, registros bigint, iguais boolean")


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of every stage of one whole run."""
    ctx = _ctx(spark, data_dir)
    extract = PL.extract_sources(ctx)
    transform = PL.build_sales_report(ctx, extract)
    load = PL.load_facts(ctx, transform.report, seed=ctx.given_facts_path())
    audit = Q.audit_counts(load.facts).first()
    row = (
        extract.transacoes_extraidas,
        extract.engajamentos_extraidos,
        transform.registros_transformados,
        transform.ceps_em_cache,
        transform.anos_feriados_em_cache,
        load.registros_carregados,
        audit["total_registros_destino"],
        audit["ids_distintos"],
    )
    return spark.createDataFrame(
        [row],
        "transacoes_extraidas bigint, engajamentos_extraidos bigint, registros_transformados bigint, "
        "ceps_em_cache bigint, anos_feriados_em_cache bigint, registros_carregados bigint, "
        "total_registros_destino bigint, ids_distintos bigint",
    )


def run_daily_batches(spark: SparkSession, data_dir: str, unit: str = "year") -> DataFrame:
    """Run the daily job over every export file in order (one run per
    ``unit`` of files) and return the final fact table."""
    ctx = _ctx(spark, data_dir)
    PL.run_daily_batches(ctx, unit=unit)
    return PL.final_facts(ctx)


def run_from_export_files(
    spark: SparkSession, data_dir: str, sales_path: str, engagement_path: str, unit: str = "year", name_from: str = "file"
) -> DataFrame:
    """The daily job from folders of raw export files, sales as CSV and
    engagement as JSON, to the final fact table. ``data_dir`` holds the fact
    table, the saved lookups and the recorded answers."""
    ctx = RunContext(spark, data_dir)
    # Every file is read once, by one task; the runs read tables.
    lines, members = ctx.store("linhas_lidas"), ctx.store("registros_lidos")
    lines.publish(read_delimited_exports(spark, sales_path, name_from=name_from))
    members.publish(read_json_exports(spark, engagement_path, name_from=name_from))
    ctx = RunContext(spark, data_dir, ctx.root, ctx.instant, lines=lines.read(), members=members.read())
    PL.run_daily_batches(ctx, unit=unit)
    return PL.final_facts(ctx)


def resume_daily_batches(spark: SparkSession, data_dir: str, unit: str = "year", stop_after: int = 1) -> DataFrame:
    """Stop after ``stop_after`` runs, then resume from the ledger of
    finished files in the same working folder; returns the final table."""
    ctx = _ctx(spark, data_dir)
    PL.run_daily_batches(ctx, unit=unit, stop_after=stop_after)
    resumed = RunContext(spark, data_dir, root=ctx.root, instant=ctx.instant)
    PL.run_daily_batches(resumed, unit=unit)
    return PL.final_facts(resumed)
