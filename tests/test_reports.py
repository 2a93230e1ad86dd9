"""Reports and mending jobs against reference SQL and their own laws."""

import hashlib
import hmac
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import quality as Q
from ledgerline.plans import pipeline as PL
from ledgerline.plans import queries
from ledgerline.plans import reference_sql as R
from ledgerline.plans import reports as RP
from ledgerline.plans.compare import differences
from ledgerline.plans.context import RunContext

CASES = [
    (RP.engagement_retention_by_cohort, R.COHORT_RETENTION_SQL),
    (RP.course_engagement_report, R.COURSE_ENGAGEMENT_SQL),
    (RP.revenue_restatements, R.REVENUE_RESTATEMENTS_SQL),
    (RP.student_summary, R.STUDENT_TOTALS_SQL),
    (RP.refresh_fact_engagement, R.CURRENT_FACT_ENGAGEMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert differences(job(spark, data_dir), data_dir, sql) == []


def test_repaired_facts_pass_the_audit(spark, small_dir):
    repaired = RP.repair_fact_table(spark, small_dir)
    assert differences(repaired, small_dir, R.REPAIRED_FACTS_SQL) == []
    assert Q.audit_facts(repaired)["status"] == "ok"


def test_history_adds_up(spark, small_dir):
    rows = RP.fact_versions_history(spark, small_dir).orderBy("versao").collect()
    assert [r.versao for r in rows] == list(range(len(rows))) and rows[0].arquivo is None
    assert [r.arquivo for r in rows[1:]] == sorted(r.arquivo for r in rows[1:])
    assert rows[-1].linhas == queries.load_facts(spark, small_dir).count()
    lines = {r.arquivo: r["count"] for r in queries.clean_transactions(spark, small_dir).groupBy("arquivo").count().collect()}
    assert all(r.ids_novos + r.ids_alterados + r.ids_regravados == lines[r.arquivo] for r in rows[1:])


def test_refresh_costs(spark, small_dir):
    rows = {(r.tipo, r.estado): r for r in RP.lookup_refresh_costs(spark, small_dir).collect()}
    missing = queries.missing_lookup_keys(spark, small_dir).groupBy("tipo").count().collect()
    assert {r.tipo: r["count"] for r in missing} == {tipo: rows[tipo, "quente"].chaves for tipo in ("cep", "ano")}
    assert rows["cep", "fria"].pedidos >= rows["cep", "fria"].chaves > rows["cep", "quente"].chaves


def test_pseudonym_is_an_hmac(spark):
    # A made-up CPF.
    cpf = "482.917.365-00"
    got = spark.createDataFrame([(cpf,)], "c string").select(RP.pseudonym("c", "key")).first()[0]
    assert got == hmac.new(b"key", cpf.encode(), hashlib.sha256).hexdigest()


@pytest.mark.parametrize("folder,days", [("sf0.001", ("2024-03-01", "2024-03-31")), ("odd", ("2000-01-01", "2024-06-30"))])
def test_missed_days_are_loaded_as_if_in_order(spark, data_root, folder, days):
    data_dir = os.path.join(data_root, folder)
    table = RP.backfill_missed_days(spark, data_dir, *days)
    assert differences(table, data_dir, R.FACT_SOURCE_FILES_SQL) == []
    expected = queries.load_facts(spark, data_dir)
    assert table.drop("arquivo").exceptAll(expected).count() == expected.exceptAll(table.drop("arquivo")).count() == 0


def test_backfill_again_changes_nothing(spark, small_dir):
    ctx = RunContext(spark, small_dir)
    PL.load_facts(ctx, PL.build_sales_report(ctx).report, seed=ctx.given_facts_path())
    store = PL.fact_store(ctx)
    before = store.read(notes=True)
    PL.load_missed_files(ctx, F.col("arquivo") < "transacoes_202406")
    assert store.read(notes=True).exceptAll(before).count() == before.exceptAll(store.read(notes=True)).count() == 0
    PL.load_missed_files(ctx, F.lit(False))
    store.compact()
    assert store.read(notes=True).filter("arquivo IS NOT NULL").count() > 0


def test_backfill_uses_the_staged_engagement(spark, small_dir, monkeypatch):
    staged = []
    load = PL.load_missed_files

    def observed(ctx, missed, **options):
        load(ctx, missed, **options)
        staged.append(ctx.store("stage_engajamento").current_version())

    monkeypatch.setattr(PL, "load_missed_files", observed)
    RP.backfill_missed_days(spark, small_dir)
    assert staged == [1]
