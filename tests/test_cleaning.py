import json
from datetime import date
from decimal import Decimal
from random import Random

import pytest

from ledgerline.operators import cleaning as C

SALES_SCHEMA = (
    "arquivo string, linha bigint, id_transacao string, cpf_aluno string, nome_aluno string, "
    "data_transacao string, valor_brl string, plano_adquirido string, cep_cobranca string"
)


def sales(spark, rows):
    return C.sales_lines_from_table(spark.createDataFrame(rows, SALES_SCHEMA))


def test_refund_typed_with_lost_zeros(spark):
    # A made-up refund: CPF and postal code lost a zero, the date has its month first.
    rows = [("x.csv", 9, "000000000042", "1234567890", None, "12/31/2022 08:00", "-R$\u00a07,5", " Xadrez ", "4.030-110")]
    out = C.clean_transactions(sales(spark, rows)).collect()[0]
    assert (out["cpf_padronizado"], out["cep_cobranca"]) == ("012.345.678-90", "04030110")
    assert (out["data_transacao"], out["mes_referencia"], out["valor"]) == (date(2022, 12, 31), "2022-12", Decimal("-7.50"))


def test_missing_column_names_sorted(spark):
    df = spark.createDataFrame([("a.csv", 1, "T1", "x")], "arquivo string, linha bigint, id_transacao string, cpf_aluno string")
    with pytest.raises(C.MissingColumnsError, match=r"\['cep_cobranca', 'curso', 'data_transacao', 'valor'\]"):
        C.clean_transactions(df)


def test_alias_and_canonical_together_is_an_error(spark):
    df = spark.createDataFrame([("1", "2")], "valor_brl string, valor string")
    with pytest.raises(ValueError, match="valor_brl and valor"):
        C.rename_aliases(df)


def test_each_defect_rejects_its_file(spark):
    # Made-up lines: file k has a good line and one with the k-th defect.
    good = ["T7", "98765432100", None, "2023-07-09", "3", "c", "69900001"]
    defects = {"sem_id": (0, None), "sem_cpf": (1, "987"), "sem_data": (3, "30/02/2023"), "sem_cep": (6, "-")}
    rows = [("ok.csv", 1, *good)]
    for name, (at, value) in defects.items():
        rows += [(name, 1, *good), (name, 2, *[value if i == at else v for i, v in enumerate(good)])]
    std = C.standardize_sales(sales(spark, rows))
    assert [r["arquivo"] for r in C.accepted_lines(std).collect()] == ["ok.csv"]
    found = {r["arquivo"]: r.asDict() for r in C.rejected_files(std).collect()}
    assert found.keys() == defects.keys()
    for name, row in found.items():
        assert row["linhas_invalidas"] == 1 and [d for d in defects if row[d]] == [name]


def test_rejections_by_month_count_every_file(spark):
    name = "transacoes_2023{}_{:02d}.csv".format
    rows = [(name("0105", 1), "x"), (name("0130", 2), None), (name("0130", 2), None), (name("0201", 1), "x"), ("other.csv", None)]
    lines = [(file, i, id, "98765432100", None, "2023-01-05", "3", "c", "69900001") for i, (file, id) in enumerate(rows)]
    out = C.rejections_by_month(C.standardize_sales(sales(spark, lines))).collect()
    assert {tuple(r) for r in out} == {("2023-01", 2, 1, 2), ("2023-02", 1, 0, 0), (None, 1, 1, 1)}


def records(spark, rows):
    return spark.createDataFrame(rows, "arquivo string, seq bigint, registro string")


def test_latest_report_of_each_student_and_month(spark):
    # Made-up reports in random order, some without hours, compared with a plain loop.
    random = Random(5)
    expected, rows = {}, []
    for seq in range(300):
        student, month, hours = random.randrange(4), random.randrange(1, 4), random.choice([None, 1, 2.25, 40])
        record = {"cpf_aluno": f"5550001112{student}", "mes_referencia": f"2021-0{month}", "horas_assistidas": hours}
        rows.append(("e.json", seq, json.dumps(record)))
        expected[f"555.000.111-2{student}", f"2021-0{month}"] = None if hours is None else Decimal(str(hours))
    random.shuffle(rows)
    out = C.clean_engagement(C.engagement_fields(records(spark, rows))).collect()
    assert {(r["cpf_padronizado"], r["mes_referencia"]): r["horas_assistidas"] for r in out} == expected


def test_keep_last_ignores_storage_order(spark):
    rows = [(f"k{i % 7}", i, i * 10) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, seq bigint, v bigint")
    expected = {f"k{j}": max(i for i in range(500) if i % 7 == j) * 10 for j in range(7)}
    for parts in (1, 3, 17):
        shuffled = df.repartition(parts).orderBy("v", ascending=False)
        got = {r["k"]: r["v"] for r in C.keep_last(shuffled, ["k"], "seq").collect()}
        assert got == expected


def test_engagement_fields_text_and_invalid_flag(spark):
    rows = [
        ("e", 1, '{"cpf_aluno": 48291736500, "mes_referencia": " 2024-01", "horas_assistidas": 7.3, "dispositivo": {"so": "x"}}'),
        ("e", 2, '{"cpf_aluno": "1'),
    ]
    out = C.engagement_fields(records(spark, rows)).orderBy("seq").collect()
    assert (out[0]["cpf_aluno"], out[0]["mes_referencia"], out[0]["horas_assistidas"], out[0]["percentual_conclusao"]) == (
        "48291736500", " 2024-01", "7.3", None,
    )
    assert out[0]["registro_invalido"] is False
    assert out[1]["registro_invalido"] is True and out[1]["cpf_aluno"] is None


def test_record_members_keep_their_literals(spark):
    # Made-up records, some of them broken on purpose.
    cases = {
        '{"horas_assistidas": 1.50, "cpf_aluno": 48291736500}': ("1.50", "48291736500"),
        '{"cpf_aluno": "a, 2.50 \\"3.10\\"", "horas_assistidas" : -1e2 }': ("-1e2", 'a, 2.50 "3.10"'),
        '{"cpf_aluno": ":5", "horas_assistidas": {"k": [1.50, "x"]}}': ('{"k":[1.50,"x"]}', ":5"),
        '{"outro": 1}': (None, None),
        '{"cpf_aluno": "1"} lixo': None,
        '{"cpf_aluno": 1}, {"cpf_aluno": 2}': None,
        "{'cpf_aluno': '1'}": None,
        '{"cpf_aluno": 007}': None,
        '[{"cpf_aluno": 1}]': None,
        "null": None,
        "": None,
    }
    rows = [("e.json", seq, record) for seq, record in enumerate([*cases, None])]
    records = spark.createDataFrame(rows, "arquivo string, seq bigint, registro string")
    found = C.engagement_fields(records).orderBy("seq").collect()
    read = [None if r["registro_invalido"] else (r["horas_assistidas"], r["cpf_aluno"]) for r in found]
    assert read == [*cases.values(), None]
    assert all(r["cpf_aluno"] is None for r in found if r["registro_invalido"])


def test_newest_record_is_kept_without_sorting(spark):
    rows = [("a", 1, Decimal("1.00"), None), ("a", 2, None, Decimal("5.00")), ("b", 1, None, None)]
    df = spark.createDataFrame(rows, "k string, seq bigint, h decimal(10,2), p decimal(5,2)")
    kept = C.keep_last(df, ["k"], "seq")
    assert sorted(map(tuple, kept.collect())) == [("a", 2, None, Decimal("5.00")), ("b", 1, None, None)]
    assert "Sort" not in kept._jdf.queryExecution().executedPlan().toString()


def test_key_filter_does_not_standardize_again(spark):
    # Made-up metrics with and without blanks around them.
    record = '{"cpf_aluno": "482.917.365-00", "mes_referencia": "2024-01-09", "horas_assistidas": " 7.5 ", "percentual_conclusao": 40}'
    records = spark.range(1).selectExpr("'e.json' AS arquivo", "id AS seq", f"'{record}' AS registro")
    kept = C.drop_null_keys(C.standardize_engagement(C.engagement_fields(records)))
    assert [tuple(r) for r in kept.collect()] == [(0, "482.917.365-00", "2024-01", Decimal("7.50"), Decimal("40.00"))]
    filters = [line for line in kept._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line]
    assert filters and not any("regexp_replace" in line for line in filters)
