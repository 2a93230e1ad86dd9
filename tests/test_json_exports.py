"""Engagement exports as JSON files. All records are made up for the tests."""

import os

import pytest

from ledgerline.operators import cleaning as C
from ledgerline.sources.json_exports import read_json_exports


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
        out.write(text)


def test_members_are_read_as_written_and_in_order(spark, scratch):
    write(scratch, "b.json", '[\n{"cpf_aluno": 4829173650, "mes_referencia": "2024-01", "horas_assistidas": 1.50},\n {"cpf_aluno": " x ", "percentual_conclusao": 1e2, "outro": {"a": [1, "2"]}}]\n')
    write(scratch, "a.json", "[]")
    write(scratch, "c.json", '[{"cpf_aluno": null, "horas_assistidas": {"h": 2.0, "t": "3"}}]')
    rows = read_json_exports(spark, scratch).orderBy("seq").collect()
    assert [(r.arquivo, *r.seq, *r[2:]) for r in rows] == [
        ("b.json", "b.json", 0, "4829173650", "2024-01", "1.50", None),
        ("b.json", "b.json", 1, " x ", None, None, "1e2"),
        ("c.json", "c.json", 0, None, None, '{"h":2.0,"t":"3"}', None),
    ]


def test_long_export_without_numbers(spark, scratch):
    record = '{"cpf_aluno": "482.917.365-00", "mes_referencia": "2024-01", "horas_assistidas": "1", "percentual_conclusao": null}'
    write(scratch, "a.json", "[" + ",".join([record] * 30_000) + "]")
    assert read_json_exports(spark, scratch).where("cpf_aluno = '482.917.365-00' AND horas_assistidas = '1'").count() == 30_000


@pytest.mark.parametrize("text", ['[{"cpf_aluno": "1"}', '[{"cpf_aluno": "1"}] x', " ", '{"cpf_aluno": "1"}', "[1]"])
def test_broken_export_fails_naming_the_file(spark, scratch, text):
    write(scratch, "broken.json", text)
    with pytest.raises(Exception, match="broken.json"):
        read_json_exports(spark, scratch).collect()


def test_newest_report_is_in_the_greatest_file(spark, scratch):
    report = '{{"cpf_aluno": "48291736500", "mes_referencia": "2024-01", "horas_assistidas": {}}}'
    write(scratch, "m_202402.json", "[" + report.format(1) + "," + report.format(2) + "]")
    write(scratch, "m_202403.json", "[" + report.format(3) + "," + report.format("null") + "]")
    row = C.clean_engagement(read_json_exports(spark, scratch)).first()
    assert (row.cpf_padronizado, row.horas_assistidas, *row.seq) == ("482.917.365-00", None, "m_202403.json", 1)
