import os

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.payloads import address_fields
from ledgerline.operators import enrich as E
from ledgerline.operators import lookups as L
from ledgerline.plans import pipeline as PL
from ledgerline.plans.context import RunContext

ANSWERS = "chave string, tentativa int, status int, corpo string"


def test_retry_then_decide(spark):
    answers = spark.createDataFrame(
        [
            ("69900001", 1, 503, ""),
            ("69900001", 2, 200, '{"city": "Porto Claro", "state": "QX", "neighborhood": "", "bairro": "Farol"}'),
            ("69900001", 2, 200, '{"city": "Porto Claro", "state": "QX", "neighborhood": "", "bairro": "Farol"}'),
            ("31313131", 1, 404, "not found"),
            ("42424242", 1, 500, ""), ("42424242", 2, 502, ""), ("42424242", 3, 503, ""), ("42424242", 4, 504, ""),
            ("53535353", 1, 200, '{"cidade": "Ilh'),
            ("64646464", 1, 400, "bad"),
        ],
        ANSWERS,
    )
    keys = spark.createDataFrame([(k,) for k in ["69900001", "31313131", "42424242", "53535353", "64646464", "75757575"]], "cep string")
    got = {r["cep"]: r for r in L.resolve_addresses(keys, answers).collect()}
    assert (got["69900001"]["status"], got["69900001"]["tentativas"], got["69900001"]["cidade"], got["69900001"]["uf"], got["69900001"]["bairro"]) == (
        200, 2, "Porto Claro", "QX", "Farol",
    )
    assert (got["31313131"]["status"], got["31313131"]["cidade"], got["31313131"]["falha"]) == (404, None, None)
    assert got["75757575"]["status"] == 404 and got["75757575"]["falha"] is None
    assert got["42424242"]["falha"] == "every attempt failed" and got["42424242"]["tentativas"] == 4
    assert got["53535353"]["falha"] == "body is not a JSON object"
    assert got["64646464"]["falha"] == "status 400"
    with pytest.raises(L.LookupFailure, match="3 postal codes"):
        L.fail_on_unresolved(L.resolve_addresses(keys, answers), "cep", "postal codes")


def test_holidays_distinct_sorted_and_404_fails(spark):
    answers = spark.createDataFrame(
        [
            ("2024", 1, 200, '[{"date": "2024-12-25"}, {"date": "2024-01-01"}, {"date": "2024-12-25", "name": "x"}]'),
            ("2025", 1, 503, ""),
            ("2025", 2, 200, "[]"),
            ("2017", 1, 404, ""),
            ("2026", 1, 200, '[{"name": "no date"}]'),
            ("2027", 1, 200, '{"date": "2027-01-01"}'),
        ],
        ANSWERS,
    )
    years = spark.createDataFrame([(y,) for y in [2024, 2025, 2017, 2026, 2027]], "ano int")
    got = {r["ano"]: r for r in L.resolve_holidays(years, answers).collect()}
    assert got[2024]["datas"] == ["2024-01-01", "2024-12-25"] and got[2024]["falha"] is None
    assert got[2025]["datas"] == [] and got[2025]["tentativas"] == 2 and got[2025]["falha"] is None
    assert got[2017]["falha"] == "status 404"
    assert got[2026]["falha"] is not None and got[2027]["falha"] is not None


def test_warm_lookup_asks_nothing(spark):
    calls = spark.sparkContext.accumulator(0)

    def fetch(key):
        calls.add(1)
        return 200, '{"city": "X", "state": "YY", "neighborhood": "Z"}'

    saved = spark.createDataFrame([("69900001", "Porto Claro", "QX", "Farol"), ("31313131", None, None, None)], "cep string, cidade string, uf string, bairro string")
    keys = spark.createDataFrame([("69900001",), ("31313131",)], "cep string")
    missing = L.missing_keys(keys, saved, "cep")
    answers = L.request_answers(missing.select(F.col("cep").alias("chave")), fetch, partitions=2, backoff_seconds=0)
    assert answers.count() == 0
    assert calls.value == 0


def test_live_requests_retry_transient_statuses(spark, scratch):
    def fetch(key):
        # Made-up service: the first call per key fails, later calls succeed.
        import os
        marker = os.path.join(scratch, f"called-{key}")
        if not os.path.exists(marker):
            open(marker, "w").close()
            return 503, ""
        return 200, '{"city": "C", "state": "S", "neighborhood": "N"}'

    keys = spark.createDataFrame([("11111111",)], "chave string")
    answers = L.request_answers(keys, fetch, partitions=1, backoff_seconds=0).cache()
    statuses = [r["status"] for r in answers.orderBy("tentativa").collect()]
    assert statuses == [503, 200]
    resolved = L.resolve_addresses(keys.withColumnRenamed("chave", "cep"), answers).collect()[0]
    assert (resolved["status"], resolved["tentativas"], resolved["cidade"]) == (200, 2, "C")


def test_holiday_flag_never_null_and_counts_repeats_once(spark):
    holidays = spark.createDataFrame([(2024, ["2024-01-01", "2024-01-01", "2024-12-25"])], "ano int, datas array<string>")
    rows = spark.createDataFrame(
        [(1, "2024-01-01"), (2, "2024-01-02"), (3, "2023-01-01"), (4, "2024-12-25")], "linha int, d string"
    ).select("linha", F.to_date("d").alias("data_transacao"))
    out = {r["linha"]: r["venda_em_feriado"] for r in E.flag_holidays(rows, holidays).collect()}
    assert out == {1: True, 2: False, 3: False, 4: True}


def test_address_join_keeps_rows(spark):
    lookup = spark.createDataFrame([("69900001", "Porto Claro", "QX", "Farol"), ("31313131", None, None, None)], "cep string, cidade string, uf string, bairro string")
    rows = spark.createDataFrame([(1, "69900001"), (2, "31313131"), (3, "86868686"), (4, "69900001")], "linha int, cep_cobranca string")
    out = {r["linha"]: r["cidade"] for r in E.join_address(rows, lookup).collect()}
    assert out == {1: "Porto Claro", 2: None, 3: None, 4: "Porto Claro"}


def test_retry_rounds(spark):
    answers = spark.createDataFrame(
        [("a", 1, 503, ""), ("a", 2, 200, "{}"), ("b", 1, 500, ""), ("b", 2, 500, ""), ("b", 3, 500, ""), ("b", 4, 500, ""), ("c", 1, 200, "{bad")],
        ANSWERS,
    )
    got = {r["cep"]: (r["rodadas"], r["resultado"], r["valido"]) for r in L.retry_rounds(answers).collect()}
    assert got == {"a": (2, "200", True), "b": (4, "falha", None), "c": (1, "200", False)}


def test_only_text_members_name_an_address(spark):
    bodies = ['{"city": 7, "cidade": "Porto Claro", "state": "", "uf": "QX", "bairro": ["x"]}', "{", "[]"]
    df = spark.createDataFrame([(b,) for b in bodies], "corpo string")
    out = [tuple(r[0]) for r in df.select(address_fields("corpo")).collect()]
    assert out == [("Porto Claro", "QX", None), (None, None, None), (None, None, None)]


def stub_service(log, answers):
    """Answers made up for the tests; writes a line per request to a file."""
    asked = {}

    def fetch(key):
        with open(log, "a") as out:
            out.write(f"{key}\n")
        asked[key] = asked.get(key, 0) + 1
        return answers(key)[asked[key] - 1]

    return fetch


def test_refresh_by_fetch_asks_for_missing_keys_once(spark, small_dir, scratch):
    ctx = RunContext(spark, small_dir)
    sales = ctx.clean_sales.select("cep_cobranca", "data_transacao").limit(200).cache()
    saved = {r.cep for r in ctx.saved_addresses().collect()}
    needed = {r.cep_cobranca for r in sales.collect()} - saved
    log = os.path.join(scratch, "log")
    odd = sorted(needed)[:2]
    found = (200, '{"city": "X", "state": "SP"}')
    address = stub_service(log, lambda cep: [(503, ""), found] if cep == odd[0] else [(404, "")] if cep == odd[1] else [found])
    days = [(200, '[{"date": "2024-01-01"}]')]
    # One key fails: nothing is published, of the other lookup neither.
    failing = stub_service(log, lambda _: [(400, "")])
    with pytest.raises(L.LookupFailure):
        PL.refresh_lookups_by_fetch(ctx, sales, address, failing, backoff_seconds=0)
    assert not ctx.store("ceps").exists() and not ctx.store("feriados").exists()
    open(log, "w").close()
    requests = PL.refresh_lookups_by_fetch(ctx, sales, address, stub_service(log, lambda _: days), backoff_seconds=0)
    ceps = [tuple(r)[1:] for r in requests.collect() if r.tipo == "cep"]
    assert sorted(ceps) == sorted([(c, 1, 503 if c == odd[0] else 404 if c == odd[1] else 200) for c in needed] + [(odd[0], 2, 200)])
    with open(log) as source:
        assert len(source.readlines()) == requests.count()
    assert {tuple(r) for r in ctx.saved_addresses().collect() if r.cep in odd} == {(odd[0], "X", "SP", None), (odd[1], None, None, None)}
    assert PL.refresh_lookups_by_fetch(ctx, sales, failing, failing, backoff_seconds=0).count() == 0


def test_both_lookups_are_refreshed_from_one_scan(spark, small_dir):
    ctx = RunContext(spark, small_dir)
    read = spark.sparkContext.accumulator(0)

    def counted(value):
        read.add(1)
        return value

    sales = ctx.clean_sales.select("data_transacao", F.udf(counted, "string").asNondeterministic()("cep_cobranca").alias("cep_cobranca"))
    lookups = PL.refresh_lookups(ctx, sales)
    assert lookups.addresses.count() > 0 and lookups.holidays.count() > 0
    assert read.value == sales.count()
