"""Whole-run invariants over the smallest tables."""

import os

from pyspark.sql import functions as F

from ledgerline.operators import enrich as E
from ledgerline.plans import pipeline as PL
from ledgerline.plans import queries as Q
from ledgerline.plans.context import RunContext
from ledgerline.schemas import FACT_COLUMNS
from ledgerline.sources import tables


def multiset(df):
    return sorted(tuple(r) for r in df.select(*FACT_COLUMNS).collect())


def test_report_keeps_every_clean_sale_and_hides_names(spark, small_dir):
    ctx = RunContext(spark, small_dir)
    transform = PL.build_sales_report(ctx)
    assert transform.registros_transformados == ctx.clean_sales.count()
    assert "nome_aluno" not in transform.report.columns and "cpf_padronizado" not in transform.report.columns
    assert transform.report.filter("venda_em_feriado is null").count() == 0
    back = PL.read_report(ctx)
    assert multiset(back) == multiset(transform.report)


def test_daily_runs_equal_one_load_and_resume(spark, small_dir):
    loaded = Q.load_facts(spark, small_dir)
    by_year = Q.run_daily_batches(spark, small_dir, unit="year")
    assert multiset(by_year) == multiset(loaded)
    resumed = Q.resume_daily_batches(spark, small_dir, unit="year", stop_after=2)
    assert multiset(resumed) == multiset(loaded)


def test_only_engagement_of_the_sales_months_is_joined(spark):
    engagement = spark.createDataFrame([("a", "2024-01"), ("b", "2024-02"), ("c", None)], "cpf_padronizado string, mes_referencia string")
    sales = spark.createDataFrame([("2024-02",), ("2024-02",), ("2024-03",), (None,)], "mes_referencia string")
    assert [r["cpf_padronizado"] for r in E.engagement_of_months(engagement, sales).collect()] == ["b"]


def test_rerun_changes_nothing(spark, small_dir):
    row = Q.rerun_idempotence_check(spark, small_dir).collect()[0]
    assert row["linhas"] > 0 and row["diferencas"] == 0 and row["diferencas_sem_carimbo"] == 0


def test_stage_comparison_cleans_each_line_twice_at_most(spark, small_dir, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    def counted(value):
        read.add(1)
        return value

    lines = tables.read_sales_lines(spark, small_dir)
    watched = lines.withColumn("cpf_aluno", F.udf(counted, "string").asNondeterministic()("cpf_aluno"))
    monkeypatch.setattr(tables, "read_sales_lines", lambda *_: watched)
    rows = {r["tabela"]: r for r in Q.stage_roundtrip(spark, small_dir).collect()}
    assert rows["transacoes"]["iguais"] and rows["engajamento"]["iguais"]
    # Once to write the lines, once to compare them.
    assert read.value == 2 * lines.count()


def test_load_looks_for_repeated_ids_once(spark, small_dir):
    ctx = RunContext(spark, small_dir)
    report = PL.build_sales_report(ctx).report
    read = spark.sparkContext.accumulator(0)

    def counted(value):
        read.add(1)
        return value

    watched = report.withColumn("id_transacao", F.udf(counted, "string").asNondeterministic()("id_transacao"))
    load = PL.load_facts(ctx, watched, seed=ctx.given_facts_path())
    assert 0 < load.registros_carregados <= report.count()
    # Once to look for repeated ids, once to load the rows.
    assert read.value <= 2 * report.count()
