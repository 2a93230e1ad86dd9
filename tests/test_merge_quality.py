from datetime import date, datetime
from decimal import Decimal
import itertools

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import merge as M
from ledgerline.operators import quality as Q
from ledgerline.schemas import FACT_COLUMNS, FACT_SCHEMA

T0 = datetime(2025, 1, 1)  # naive: the session time zone is UTC
T1 = datetime(2026, 1, 1)


def fact(i, cpf="***.917.365-**", mes="2024-01", valor="10.00", ts=T0, curso="c"):
    return (i, cpf, date(2024, 1, 2), mes, Decimal(valor) if valor else None, curso, "69305120", "X", "SP", "B", False, None, None, ts)


def facts(spark, rows):
    return spark.createDataFrame(rows, FACT_SCHEMA)


def as_set(df):
    return sorted(tuple(r) for r in df.select(*FACT_COLUMNS).collect())


def test_upsert_replaces_all_rows_of_an_id_with_nulls_and_new_month(spark):
    target = facts(spark, [fact("T1"), fact("T1", valor="11.00"), fact("T2"), fact("T3")])
    batch = facts(spark, [fact("T1", mes="2024-02", valor=None, ts=T1), fact("T9", ts=T1)])
    out = as_set(M.upsert_by_key(target, batch))
    assert out == sorted([tuple(fact("T1", mes="2024-02", valor=None, ts=T1)), tuple(fact("T2")), tuple(fact("T3")), tuple(fact("T9", ts=T1))])
    assert as_set(M.upsert_by_key(M.upsert_by_key(target, batch), batch)) == out


def test_repeated_id_in_batch_fails(spark):
    batch = facts(spark, [fact("T1"), fact("T1")])
    with pytest.raises(M.DuplicateKeyError):
        M.fail_on_repeated_ids(batch)


def sequential_loads(target_rows, files):
    """Brute force: apply files one at a time in name order."""
    table = list(target_rows)
    for name in sorted(files):
        rows = files[name]
        ids = [r[0] for r in rows]
        if len(ids) != len(set(ids)):
            continue
        table = [r for r in table if r[0] not in set(ids)] + list(rows)
    return sorted(table)


def test_files_in_order_equal_sequential_loads(spark):
    target = [fact("T1"), fact("T1", valor="2.00"), fact("T5")]
    files = {
        "f_20240102_00.csv": [fact("T1", valor="3.00"), fact("T2", valor="4.00")],
        "f_20240101_00.csv": [fact("T1", valor="5.00"), fact("T3", valor="6.00")],
        "f_20240103_00.csv": [fact("T2", valor="7.00"), fact("T2", valor="8.00")],
        "f_20240104_00.csv": [fact("T3", valor=None, mes="2023-12")],
    }
    report = spark.createDataFrame(
        [(name, *r) for name, rows in files.items() for r in rows],
        "arquivo string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FACT_SCHEMA.fields),
    )
    got = as_set(M.apply_files_in_order(facts(spark, target), report))
    assert got == sequential_loads(target, files)


def test_conform_types_rounds_and_fails_on_overflow(spark):
    df = spark.createDataFrame([("T1", "1.005", "150", "12.345")], "id_transacao string, valor string, percentual_conclusao string, horas_assistidas string")
    full = df.select(
        *[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in FACT_COLUMNS]
    )
    row = M.conform_types(full).collect()[0]
    assert (row["valor"], row["percentual_conclusao"], row["horas_assistidas"]) == (Decimal("1.01"), Decimal("150.00"), Decimal("12.35"))
    too_big = full.withColumn("percentual_conclusao", F.lit("1000"))
    with pytest.raises(Exception, match="percentual_conclusao does not fit"):
        M.conform_types(too_big).collect()
    too_long = full.withColumn("uf", F.lit("SPX"))
    with pytest.raises(Exception, match="uf is longer than 2"):
        M.conform_types(too_long).collect()


def test_nan_to_null(spark):
    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (1.5,), (None,)], "x double")
    assert [r["x"] for r in M.nan_to_null(df).collect()] == [None, None, 1.5, None]


def test_audit_order_and_mask_pattern(spark):
    ok = facts(spark, [fact("T1"), fact("T2", cpf=None)])
    assert Q.audit_facts(ok)["status"] == "ok"
    dup = facts(spark, [fact("T1"), fact("T1"), fact("T2", cpf="482.917.365-00")])
    with pytest.raises(Q.AuditError, match="duplicate_ids"):
        Q.audit_facts(dup)
    unmasked = facts(spark, [fact("T1", cpf="***.917.365-**\n"), fact("T2", cpf="x***.917.365-**")])
    findings = Q.audit_facts(unmasked, raise_on_failure=False)
    assert (findings["status"], findings["cpfs_nao_mascarados"]) == ("unmasked_cpf", 2)
    named = facts(spark, [fact("T1")]).withColumn("nome_aluno", F.lit("n"))
    assert Q.audit_facts(named, raise_on_failure=False)["status"] == "name_column"


def test_positions_are_gap_free_in_id_order(spark):
    ids = [f"T{i:04d}" for i in range(300)] + ["000123", "T0005"]
    df = spark.createDataFrame([(i,) for i in ids], "id_transacao string").repartition(7)
    rows = Q.with_positions(df, "id_transacao").collect()
    assert sorted(r["posicao"] for r in rows) == list(range(1, len(ids) + 1))
    by_pos = [r["id_transacao"] for r in sorted(rows, key=lambda r: r["posicao"])]
    assert by_pos == sorted(ids)


def test_positions_keep_every_wide_row(spark):
    # Column pruning must not change how many rows are seen.
    df = spark.range(60_000).select(F.format_string("T%07d", F.pmod(F.xxhash64("id"), F.lit(10**7))).alias("id_transacao"), F.sha2(F.col("id").cast("string"), 512).alias("wide"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("16", "200"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            rows = sorted((r["posicao"], r["id_transacao"]) for r in Q.with_positions(df, "id_transacao").where("wide IS NOT NULL").collect())
            assert [p for p, _ in rows] == list(range(1, 60_001))
            assert [i for _, i in rows] == sorted(i for _, i in rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_change_counts(spark):
    target = facts(spark, [fact("T1"), fact("T1"), fact("T2")])
    batch = facts(spark, [fact("T1"), fact("T3")])
    row = M.upsert_change_counts(target, batch).collect()[0]
    assert tuple(row) == (1, 1, 2, 1, 3)


def test_latest_row_per_id_sorts_after_the_shuffle_only(spark):
    batch = spark.createDataFrame([("a", "f1", 1), ("a", "f2", 2), ("b", "f1", 3)], "id_transacao string, arquivo string, n int")
    latest = M.latest_row_per_id(batch, ["arquivo"])
    assert sorted(map(tuple, latest.select("id_transacao", "n").collect())) == [("a", 2), ("b", 3)]
    plan = latest._jdf.queryExecution().sparkPlan().toString()
    before_shuffle = plan.partition("Exchange")[2]
    assert before_shuffle and "SortAggregate" not in before_shuffle
