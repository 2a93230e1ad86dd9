"""Plan shape of the core jobs: no Python evaluation, no cartesian product or
nested-loop join, and scans that read only the needed columns."""

import re

import pytest

from ledgerline.operators import cleaning as C
from ledgerline.operators import enrich as E
from ledgerline.operators import merge as M
from ledgerline.plans import queries as Q
from ledgerline.schemas import FACT_SCHEMA
from ledgerline.sources.delimited import read_delimited_exports

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [Q.clean_transactions, Q.clean_engagement, Q.sales_with_engagement, Q.engagement_coverage_by_month, Q.raw_quality_profile, Q.late_sales],
    ids=lambda j: j.__name__,
)
def test_no_python_or_cartesian(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    for name in FORBIDDEN:
        assert name not in text


def test_reject_side_reads_only_key_columns(spark, small_dir):
    text = plan_text(Q.clean_transactions(spark, small_dir))
    # The rejected-file side needs only the four key columns and the file.
    assert re.search(r"FileScan parquet \[arquivo#\d+,id_transacao#\d+,cpf_aluno#\d+,data_transacao#\d+,cep_cobranca#\d+\]", text)


def test_fact_queries_prune_columns(spark, small_dir):
    text = plan_text(Q.list_unmasked(spark, small_dir))
    assert re.search(r"FileScan parquet \[cpf_aluno#\d+\]", text)


def test_frames_are_compared_with_one_shuffle(spark):
    one = spark.createDataFrame([("a", 1), ("a", 1), ("b", None)], "id string, n int")
    other = spark.createDataFrame([("a", 1), ("b", None), ("c", 2)], "id string, n int")
    counted = Q._counted_together([one, other], ["id"])
    assert sorted(tuple(r) for r in counted.filter("_n0 != _n1").collect()) == [("a", 1, 2, 1), ("c", 2, 0, 1)]
    again = counted.groupBy("id").agg({"_n0": "sum"})
    assert again._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0].count("Exchange") == 1


@pytest.fixture()
def large_tables(spark):
    """Joins are planned as for tables too large to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_lines_stay_in_place_when_files_are_rejected(spark, large_tables):
    columns = [*C.CLEAN_SALES_COLUMNS, "invalida"]
    lines = spark.createDataFrame([(*"a1", *["x"] * 9, False), (*"b1", *["x"] * 9, True), (*"b2", *["x"] * 9, False)], ", ".join(f"{c} string" for c in columns[:-1]) + ", invalida boolean")
    accepted = C.accepted_lines(lines)
    assert "SortMergeJoin" not in plan_text(accepted)
    assert [r["arquivo"] for r in accepted.collect()] == ["a"]


def test_lines_stay_in_place_when_numbered(spark, scratch, large_tables):
    with open(f"{scratch}/a.csv", "w") as out:
        out.write("id_transacao;cpf_aluno\nT1;1\nT2;2\n")
    lines = read_delimited_exports(spark, scratch, ["id_transacao", "cpf_aluno"])
    assert "SortMergeJoin" not in plan_text(lines)
    assert sorted((r["linha"], r["id_transacao"]) for r in lines.collect()) == [(1, "T1"), (2, "T2")]


def test_rows_stay_in_place_when_files_repeat_ids(spark, large_tables):
    report = spark.createDataFrame([("a", "T1"), ("b", "T1"), ("b", "T1"), ("b", "T2")], "arquivo string, id_transacao string")
    loadable = M.loadable_rows(report)
    assert "SortMergeJoin" not in plan_text(loadable)
    assert [tuple(r) for r in loadable.collect()] == [("a", "T1")]


def test_values_of_the_fact_types_are_not_rounded_again(spark):
    conformed = M.conform_types(spark.createDataFrame([], FACT_SCHEMA))
    assert conformed.schema.names == FACT_SCHEMA.names
    assert "does not fit" not in conformed._jdf.queryExecution().analyzed().toString()


def test_texts_are_searched_once_per_row(spark):
    sales = spark.createDataFrame([("123.456.789-01",)], "cpf_padronizado string").repartition(1)
    masked = E.mask_taxpayer_ids(sales)
    assert masked._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace") == 1
    assert masked.first()["cpf_aluno"] == "***.456.789-**"
    # A function applied to each item of an array runs outside generated code.
    record = '{"cpf_aluno": 1234567890, "mes_referencia": "2024-01", "x": "-1, 2", "horas_assistidas": 1.50}'
    records = spark.createDataFrame([("a.json", 1, record)], "arquivo string, seq bigint, registro string").repartition(1)
    rows = C.standardize_engagement(C.engagement_fields(records))
    assert "lambda" not in rows._jdf.queryExecution().optimizedPlan().toString()
    assert (rows.first()["cpf_padronizado"], str(rows.first()["horas_assistidas"])) == ("012.345.678-90", "1.50")
