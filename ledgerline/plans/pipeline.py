"""The daily job: extract, transform (enrich), load and audit.

Every step publishes what it writes as a new version of a table under the
run's working folder, so a step that fails leaves the previous version
readable and a step that is repeated after a failure gives the same result.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import cleaning as C
from ledgerline.operators import enrich as E
from ledgerline.operators import lookups as L
from ledgerline.operators import merge as M
from ledgerline.operators import quality as Q
from ledgerline.plans.context import RunContext
from ledgerline.schemas import FACT_COLUMNS, FACT_SCHEMA
from ledgerline.sources.report_csv import read_report_csv, write_report_csv
from ledgerline.sources.versioned import KeyedTable

log = logging.getLogger(__name__)

STAGE_SALES_COLUMNS = [c for c in C.CLEAN_SALES_COLUMNS if c not in ("nome_aluno", "cpf_aluno")]


# ---------------------------------------------------------------- extract


@dataclass
class ExtractResult:
    transacoes_extraidas: int
    engajamentos_extraidos: int
    arquivos_rejeitados: int
    linhas_invalidas: int
    sales: DataFrame
    engagement: DataFrame


def check_sources(ctx: RunContext, engagement: bool = True) -> None:
    """Fail with the sorted missing names before any other work: the sales
    columns (after alias renaming) and, when ``engagement``, the members
    carried by at least one valid engagement record (one aggregate)."""
    columns = C.rename_aliases(ctx.sales_lines.limit(0)).columns
    C.require_columns(columns, ["id_transacao", "cpf_aluno", "data_transacao", "valor", "curso", "cep_cobranca"], "transacoes")
    if engagement:
        present = ctx.engagement_members_present(["cpf_aluno", "mes_referencia"])
        C.require_columns([k for k, v in present.items() if v], ["cpf_aluno", "mes_referencia"], "engajamento")


def extract_sources(ctx: RunContext, stage_engagement: bool = True) -> ExtractResult:
    """Read both sources, clean them, write the stage tables (without names
    or raw CPFs) and count what each holds.

    The sales lines are standardized and written once, with their defect flags.
    That table is checked before it becomes visible. Unusable lines reject their
    whole export file: rejected files are counted and logged, and left out when
    the stage table is read."""
    eng_store = ctx.store("stage_engajamento")
    stage_engagement = stage_engagement or not eng_store.exists()
    check_sources(ctx, engagement=stage_engagement)
    found: list[C.SalesCheck] = []
    store = ctx.store("stage_transacoes")
    store.publish(ctx.standardized_sales.drop("nome_aluno", "cpf_aluno"), check=lambda written: found.append(C.check_sales(written)))
    check = found[0]
    if check.invalid_lines:
        log.warning("%d unusable lines reject %d export files", check.invalid_lines, check.rejected_files)
    sales = C.accepted_lines(store.read(), STAGE_SALES_COLUMNS)
    if stage_engagement:
        eng_store.publish(ctx.clean_engagement)
    engagement = eng_store.read()
    return ExtractResult(sales.count(), engagement.count(), check.rejected_files, check.invalid_lines, sales, engagement)


# ---------------------------------------------------------------- lookups


@dataclass
class LookupResult:
    addresses: DataFrame
    holidays: DataFrame
    new_addresses: int
    new_years: int


def _publish_resolved(ctx: RunContext, name: str, resolved: DataFrame) -> DataFrame:
    store = ctx.store(name)
    store.publish(resolved)
    return store.read()


def _publish_missing_keys(ctx: RunContext, clean_sales: DataFrame, addresses: DataFrame, holidays: DataFrame) -> Callable[[str, str], DataFrame]:
    """Write the keys of ``clean_sales`` that the lookups lack, from one scan of
    the sales. Returns a function that gives those of a tipo as the named column."""
    keys = ctx.store("chaves_faltantes")
    keys.publish(L.missing_lookup_keys(clean_sales, addresses, holidays))
    missing = keys.read()
    return lambda tipo, name: missing.filter(F.col("tipo") == tipo).select(F.col("chave").alias(name))


def resolve_missing_addresses(ctx: RunContext, clean_sales: DataFrame, answers: DataFrame | None = None) -> DataFrame:
    """Resolve the postal codes of ``clean_sales`` that the saved lookup
    lacks. The outcome (a small table, one row per missing key) is written
    once to the run folder and read back, so later checks and the publish
    do not rescan the sales."""
    answers = ctx.address_answers if answers is None else answers
    missing = L.missing_keys(L.distinct_postal_codes(clean_sales), ctx.saved_addresses(), "cep")
    return _publish_resolved(ctx, "resolved_ceps", L.resolve_addresses(missing, answers))


def resolve_missing_holidays(ctx: RunContext, clean_sales: DataFrame, answers: DataFrame | None = None) -> DataFrame:
    """Resolve the years of ``clean_sales`` that the saved lookup lacks,
    written once to the run folder as ``resolve_missing_addresses``."""
    answers = ctx.holiday_answers if answers is None else answers
    missing = L.missing_keys(L.distinct_years(clean_sales), ctx.saved_holidays(), "ano")
    return _publish_resolved(ctx, "resolved_feriados", L.resolve_holidays(missing, answers))


def _publish_extended(ctx: RunContext, name: str, saved: DataFrame, resolved: DataFrame) -> tuple[DataFrame, int]:
    store = ctx.store(name)
    added = resolved.count()
    if added or not store.exists():
        store.publish(L.extend_lookup(saved, resolved))
    return store.read(), added


def refresh_address_lookup(ctx: RunContext, clean_sales: DataFrame) -> DataFrame:
    """Extend and publish the address lookup; fails, publishing nothing,
    when a needed postal code cannot be resolved."""
    saved = ctx.saved_addresses()
    resolved = resolve_missing_addresses(ctx, clean_sales)
    L.fail_on_unresolved(resolved, "cep", "postal codes")
    return _publish_extended(ctx, "ceps", saved, resolved)[0]


def refresh_holiday_lookup(ctx: RunContext, clean_sales: DataFrame) -> DataFrame:
    """Extend and publish the holiday lookup; fails, publishing nothing,
    when a needed year cannot be resolved."""
    saved = ctx.saved_holidays()
    resolved = resolve_missing_holidays(ctx, clean_sales)
    L.fail_on_unresolved(resolved, "ano", "holiday years")
    return _publish_extended(ctx, "feriados", saved, resolved)[0]


def refresh_lookups(ctx: RunContext, clean_sales: DataFrame) -> LookupResult:
    """Extend both saved lookups with the keys of ``clean_sales`` they lack
    and publish both; if any key of either fails, nothing is published."""
    saved_addr, saved_hol = ctx.saved_addresses(), ctx.saved_holidays()
    missing = _publish_missing_keys(ctx, clean_sales, saved_addr, saved_hol)
    resolved_addr = _publish_resolved(ctx, "resolved_ceps", L.resolve_addresses(missing("cep", "cep"), ctx.address_answers))
    resolved_hol = _publish_resolved(ctx, "resolved_feriados", L.resolve_holidays(missing("ano", "ano"), ctx.holiday_answers))
    L.fail_on_unresolved(resolved_addr, "cep", "postal codes")
    L.fail_on_unresolved(resolved_hol, "ano", "holiday years")
    addresses, new_addr = _publish_extended(ctx, "ceps", saved_addr, resolved_addr)
    holidays, new_years = _publish_extended(ctx, "feriados", saved_hol, resolved_hol)
    return LookupResult(addresses, holidays, new_addr, new_years)


def refresh_lookups_by_fetch(
    ctx: RunContext, clean_sales: DataFrame, fetch_address: L.Fetch, fetch_holidays: L.Fetch, **requests
) -> DataFrame:
    """Extend and publish both lookups by asking live services, through the
    given functions (such as ``lookups.http_fetcher``), for the keys that they
    lack. Returns one row per request: tipo, chave, tentativa, status.

    All answers are written before they are judged, so no later step asks
    again. If a key of either lookup fails, neither is published, and the next
    refresh asks for all of them anew. ``requests`` are options of
    ``lookups.request_answers``. A task that is lost with its executor repeats
    its own requests."""
    saved_addr, saved_hol = ctx.saved_addresses(), ctx.saved_holidays()
    missing = _publish_missing_keys(ctx, clean_sales, saved_addr, saved_hol)
    asked = {}
    for tipo, fetch in (("cep", fetch_address), ("ano", fetch_holidays)):
        asked[tipo] = ctx.store(f"respostas_{tipo}")
        asked[tipo].publish(L.request_answers(missing(tipo, "chave"), fetch, **requests))
    addresses = L.resolve_addresses(missing("cep", "cep"), asked["cep"].read())
    holidays = L.resolve_holidays(missing("ano", "ano"), asked["ano"].read())
    L.fail_on_unresolved(addresses, "cep", "postal codes")
    L.fail_on_unresolved(holidays, "ano", "holiday years")
    _publish_extended(ctx, "ceps", saved_addr, addresses)
    _publish_extended(ctx, "feriados", saved_hol, holidays)
    log = [answers.read().select(F.lit(tipo).alias("tipo"), "chave", "tentativa", "status") for tipo, answers in asked.items()]
    return log[0].unionByName(log[1])


# ---------------------------------------------------------------- transform


def enrich_sales(clean_sales: DataFrame, clean_engagement: DataFrame, addresses: DataFrame, holidays: DataFrame, instant) -> DataFrame:
    """Report rows: arquivo, linha and the 14 fact columns. Every clean sale
    gives exactly one row: the engagement of its student and month, the
    address of its postal code, the holiday flag of its date, the masked CPF
    and the run instant."""
    rows = E.join_engagement(clean_sales, clean_engagement)
    rows = E.join_address(rows, addresses)
    rows = E.flag_holidays(rows, holidays)
    rows = E.mask_taxpayer_ids(rows)
    rows = E.stamp_processing_time(rows, instant)
    return rows.select("arquivo", "linha", *FACT_COLUMNS)


@dataclass
class TransformResult:
    report: DataFrame
    relatorio_final_path: str
    registros_transformados: int
    ceps_em_cache: int
    anos_feriados_em_cache: int


def build_sales_report(ctx: RunContext, extract: ExtractResult | None = None) -> TransformResult:
    """Refresh and publish both lookups, enrich every clean sale, publish
    the report rows (with arquivo, linha) as a stage table and the 14-column
    report CSV sorted by id."""
    extract = extract or extract_sources(ctx)
    lookups = refresh_lookups(ctx, extract.sales)
    report = enrich_sales(extract.sales, extract.engagement, lookups.addresses, lookups.holidays, ctx.instant)
    report_store = ctx.store("stage_relatorio")
    report_store.publish(report)
    report = report_store.read()
    csv_store = ctx.store("relatorio_final")
    csv_store.publish(report, writer=lambda df, path: write_report_csv(ctx.spark, df, path))
    return TransformResult(
        report,
        csv_store.current_path(),
        report.count(),
        lookups.addresses.count(),
        lookups.holidays.count(),
    )


def read_report(ctx: RunContext) -> DataFrame | None:
    """The current report CSV read back with the fact schema."""
    return ctx.store("relatorio_final").read(lambda path: read_report_csv(ctx.spark, path))


# ---------------------------------------------------------------- load


def fact_store(ctx: RunContext) -> KeyedTable:
    """The fact table. Its rows note the export file that they come from."""
    source = T.StructType([T.StructField("arquivo", T.StringType())])
    return KeyedTable(ctx.spark, ctx.path("fato_vendas"), "id_transacao", FACT_SCHEMA, notes=source)


def create_fact_table(ctx: RunContext, seed: str | None = None) -> DataFrame:
    """Create the typed fact table if absent, leaving an existing one and
    its rows untouched. It begins as the stored table at the path ``seed``,
    which is read where it is, or empty."""
    store = fact_store(ctx)
    if not store.exists():
        if seed is None:
            store.publish(ctx.spark.createDataFrame([], FACT_SCHEMA))
        else:
            store.adopt(seed)
    return store.read()


@dataclass
class LoadResult:
    facts: DataFrame
    registros_carregados: int
    version: int


def load_facts(ctx: RunContext, report: DataFrame, seed: str | None = None, handled: DataFrame | None = None, late: bool = False) -> LoadResult:
    """Upsert each file's report rows into the fact table, in ascending
    file order. Only these rows are written, as one set of changes, together
    with the files that are now finished: those of ``handled``, which may hold
    rejected ones, or else of the report. Files with a repeated id load nothing;
    values are conformed to the fact types first (overflow fails the load).

    Files that come ``late``, after newer ones, replace only what no file as new
    as they are has loaded."""
    store = fact_store(ctx)
    create_fact_table(ctx, seed)
    conformed = M.conform_types(report, keep=["arquivo"])
    # Found once: both the rows and their count need these files.
    repeating = ctx.store("arquivos_com_ids_repetidos")
    repeating.publish(M.files_with_repeated_ids(conformed))
    loadable = M.loadable_rows(conformed, repeating.read())
    files = (conformed if handled is None else handled).select("arquivo").distinct()
    rows = M.latest_row_per_id(loadable, ["arquivo"])
    if late:
        rows = M.without_newer_content(rows, store.read(notes=True))
    version = store.publish_changes(rows, done=files)
    return LoadResult(store.read(), loadable.count(), version)


_HISTORY_COUNTS = ["linhas", "ids_novos", "ids_alterados", "ids_regravados"]
HISTORY_SCHEMA = T.StructType(
    [T.StructField("versao", T.LongType()), T.StructField("arquivo", T.StringType()), *[T.StructField(c, T.LongType()) for c in _HISTORY_COUNTS]]
)


def history_store(ctx: RunContext) -> KeyedTable:
    return KeyedTable(ctx.spark, ctx.path("fato_historico"), "versao", HISTORY_SCHEMA)


def record_history(ctx: RunContext, report: DataFrame) -> None:
    """Add to the fact table's history what loading the report's files, one
    after the other, will do to it. To be called before ``load_facts``. The
    history has a table of its own, so compacting the facts doesn't shorten it."""
    store, target = history_store(ctx), create_fact_table(ctx)
    if not store.exists():
        start = target.agg(F.lit(0).alias("versao"), F.lit(None).alias("arquivo"), F.count("*").alias("linhas"))
        store.publish(start.select("*", *[F.lit(0).alias(c) for c in _HISTORY_COUNTS[1:]]))
    last = store.read().agg(F.max(F.struct("versao", "linhas")).alias("last")).first()["last"]
    files = M.load_history(target, M.loadable_rows(M.conform_types(report, keep=["arquivo"])))
    # One row per export file, so a single task can number them.
    order = Window.orderBy("arquivo")
    rows = files.withColumn("versao", F.row_number().over(order) + last["versao"])
    store.publish_changes(rows.withColumn("linhas", F.sum("acrescimo").over(order) + last["linhas"]))


# ---------------------------------------------------------------- audit


def audit_step(facts: DataFrame, raise_on_failure: bool = False) -> dict:
    """Audit the loaded table; a failure is logged (and raised on request)."""
    findings = Q.audit_facts(facts, raise_on_failure=False)
    if findings["status"] != "ok":
        log.warning("audit after load: %s", findings)
        if raise_on_failure:
            Q.enforce_audit(findings)
    return findings


# ---------------------------------------------------------------- daily runs

# Export-name patterns that group files into runs (file, day, month, year).
RUN_UNIT_PATTERNS = {
    "file": r"^(.*)$",
    "day": r"_([0-9]{8})_",
    "month": r"_([0-9]{6})[0-9]{2}_",
    "year": r"_([0-9]{4})[0-9]{4}_",
}


def run_key(unit: str) -> F.Column:
    """Run key of an export file for a run ``unit``."""
    return F.regexp_extract("arquivo", RUN_UNIT_PATTERNS[unit], 1)


def planned_runs(lines: DataFrame, unit: str = "month") -> list[Row]:
    """The runs of some sales lines in ascending order, each with the first and
    last of its export files and their number. A run takes the files of one
    ``unit`` (file, day, month or year). Only one row per run reaches the driver."""
    files = lines.groupBy("arquivo").agg(run_key(unit).alias("run"))
    runs = files.groupBy("run").agg(F.min("arquivo").alias("first"), F.max("arquivo").alias("last"), F.count("*").alias("files"))
    return runs.orderBy("run").collect()


def _with_needed_engagement(extract: ExtractResult) -> ExtractResult:
    return replace(extract, engagement=E.engagement_of_months(extract.engagement, extract.sales))


@dataclass
class DailyRun:
    run: str
    files: int
    loaded: int
    audit: dict


def run_daily_batches(ctx: RunContext, unit: str = "month", stop_after: int | None = None) -> list[DailyRun]:
    """Run extract, transform, load and audit for the export files in
    ascending order, one run per ``unit`` of files, resuming from the
    ledger of finished files kept with the fact table.

    Within a run, files are applied in file order exactly as one run per
    file would (see ``merge.apply_files_in_order``), so the final table does
    not depend on ``unit``. Engagement is the whole engagement table and is
    staged once. A file enters the ledger in the same atomic step that
    publishes its table version. ``stop_after`` ends after that many runs
    (a planned stop)."""
    create_fact_table(ctx, ctx.given_facts_path())
    done = fact_store(ctx).read_done()
    todo = ctx.sales_lines if done is None else ctx.sales_lines.join(done, "arquivo", "left_anti")
    results = []
    stage_engagement = not ctx.store("stage_engajamento").exists()
    for i, run in enumerate(planned_runs(todo, unit)):
        if stop_after is not None and i >= stop_after:
            break
        # The range lets the scan skip data of other runs.
        lines = todo.filter(F.col("arquivo").between(run["first"], run["last"]) & (run_key(unit) == F.lit(run["run"])))
        run_ctx = ctx.for_lines(lines)
        extract = extract_sources(run_ctx, stage_engagement=stage_engagement)
        stage_engagement = False
        transform = build_sales_report(run_ctx, _with_needed_engagement(extract))
        load = load_facts(run_ctx, transform.report, handled=lines)
        audit = audit_step(load.facts)
        results.append(DailyRun(run["run"], run["files"], load.registros_carregados, audit))
        log.info("run %s: %d lines, %d loaded, audit %s", run["run"], extract.transacoes_extraidas, load.registros_carregados, audit["status"])
    return results


def load_missed_files(ctx: RunContext, missed: Column, stage_engagement: bool = True) -> dict:
    """Load the export files that the condition ``missed`` on arquivo picks, after
    newer ones may have been loaded, and audit the table. No other file is read
    again. The table becomes what loading all files in order would have made it.

    Without ``stage_engagement``, the engagement that this working folder has
    staged is used as it is, if there is any."""
    found = ctx.sales_lines.filter(missed)
    span = found.agg(F.min("arquivo").alias("first"), F.max("arquivo").alias("last")).first()
    # The range lets the scan skip data of other files.
    lines = found.filter(F.col("arquivo").between(span["first"], span["last"]))
    run = ctx.for_lines(lines)
    extract = _with_needed_engagement(extract_sources(run, stage_engagement=stage_engagement))
    return audit_step(load_facts(run, build_sales_report(run, extract).report, handled=lines, late=True).facts)


def final_facts(ctx: RunContext) -> DataFrame:
    return fact_store(ctx).read()
