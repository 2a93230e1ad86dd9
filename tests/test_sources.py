import os
from decimal import Decimal
from datetime import date, datetime

import pytest

from ledgerline.schemas import FACT_SCHEMA
from ledgerline.sources.delimited import read_delimited_exports
from ledgerline.sources.report_csv import read_report_csv, write_report_csv
from ledgerline.sources.versioned import VersionedTable, read_or_empty


def test_versioned_publish_and_failed_write_keeps_previous(spark, scratch):
    store = VersionedTable(spark, os.path.join(scratch, "t"))
    assert store.read() is None
    store.publish(spark.createDataFrame([(1,)], "x int"))
    store.publish(spark.createDataFrame([(2,), (3,)], "x int"))
    assert sorted(r["x"] for r in store.read().collect()) == [2, 3]
    bad = spark.createDataFrame([(1,)], "x int").selectExpr("raise_error('boom') as x")
    with pytest.raises(Exception):
        store.publish(bad)
    assert store.current_version() == 2
    assert sorted(r["x"] for r in store.read().collect()) == [2, 3]


def test_missing_or_unreadable_lookup_reads_empty(spark, scratch):
    schema = "cep string, cidade string"
    from pyspark.sql.types import StructType, StructField, StringType
    st = StructType([StructField("cep", StringType()), StructField("cidade", StringType())])
    assert read_or_empty(spark, os.path.join(scratch, "absent"), st).count() == 0
    broken = os.path.join(scratch, "broken.parquet")
    with open(broken, "w") as fh:
        fh.write("{not parquet")
    assert read_or_empty(spark, broken, st).count() == 0
    del schema


def test_delimited_exports(spark, scratch):
    # A made-up export: quotes, separators and a line break inside fields,
    # Latin-1 accents, a null token, a short line and a line with an extra field.
    text = (
        "id_transacao;cpf_aluno;nome_aluno;data_transacao;valor_brl;plano_adquirido;cep_cobranca\n"
        'T1;123;"João ""JJ"" Silva; Jr";15/01/2024;"R$ 1,00";"Ciência\nDados";69305-120\n'
        "T2;NA;Maria;16/01/2024;2,00;Python;69305120\n"
        "T3;456;Ana;17/01/2024\n"
        "T4;789;Bia;18/01/2024;3,00;SQL;69305120;extra\n"
    )
    folder = os.path.join(scratch, "exports")
    os.makedirs(folder)
    with open(os.path.join(folder, "transacoes_20240115_00.csv"), "w", encoding="latin-1") as fh:
        fh.write(text)
    rows = {r["linha"]: r for r in read_delimited_exports(spark, folder).collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert rows[1]["arquivo"] == "transacoes_20240115_00.csv"
    assert rows[1]["nome_aluno"] == 'João "JJ" Silva; Jr' and rows[1]["plano_adquirido"] == "Ciência\nDados"
    assert rows[2]["cpf_aluno"] is None
    assert rows[3]["valor_brl"] is None and rows[3]["_linha_malformada"] is False
    assert rows[4]["_linha_malformada"] is True


def test_report_csv_round_trip(spark, scratch):
    ts = datetime(2026, 1, 1)  # naive: the session time zone is UTC
    rows = [
        ("000000011222", "***.917.365-**", date(2024, 1, 1), "2024-01", Decimal("100.00"), 'Curso, "A"\nB', "69305120", None, "SP", "", True, None, Decimal("150.00"), ts),
        ("T0001", None, date(2024, 1, 2), "2024-01", None, None, "00000007", "C", None, None, False, Decimal("1.50"), None, ts),
    ]
    df = spark.createDataFrame(rows, FACT_SCHEMA)
    path = os.path.join(scratch, "report")
    write_report_csv(spark, df, path)
    back = read_report_csv(spark, path)
    # The text format has one spelling for empty and null: both read as null.
    expected = [tuple(None if v == "" else v for v in r) for r in rows]
    assert sorted(tuple(r) for r in back.collect()) == sorted(expected)


def test_report_csv_writes_instants_in_utc(spark, scratch):
    row = ("T1", None, date(2024, 1, 1), "2024-01", None, None, "69305120", None, None, None, False, None, None, datetime(2026, 1, 1, 3, 4, 5, 60))
    df = spark.createDataFrame([row], FACT_SCHEMA)
    path = os.path.join(scratch, "report_zone")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        write_report_csv(spark, df, path)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert spark.read.text(path).filter("value LIKE 'T1,%'").first()["value"].endswith(",2026-01-01T03:04:05.000060Z")
