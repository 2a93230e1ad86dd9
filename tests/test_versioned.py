"""Tables of a complete version and changes. The small rows are made up."""

import os

import pytest
from pyspark.sql import types as T

from ledgerline.plans import pipeline as PL
from ledgerline.plans.context import RunContext
from ledgerline.sources import versioned
from ledgerline.sources.versioned import KeyedTable, VersionedTable

SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("n", T.LongType())])


@pytest.fixture()
def table(spark, scratch):
    return KeyedTable(spark, scratch, "id", SCHEMA)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def files(folder):
    return {os.path.join(at, name) for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_changes_leave_earlier_files_alone(spark, table, scratch):
    table.publish(frame(spark, [("a", 1), ("a", 2), ("b", 3), ("c", None)]))
    first = files(scratch)
    table.publish_changes(frame(spark, [("b", None), ("d", 5)]), done=frame(spark, [("file 1", 1)]).select("id"))
    table.publish_changes(frame(spark, [("d", 6)]), done=frame(spark, [("file 2", 1)]).select("id"))
    # Repeated keys that no load touched stay; null replaces a value.
    expected = [("a", 1), ("a", 2), ("b", None), ("c", None), ("d", 6)]
    assert rows(table.read()) == sorted(expected, key=str)
    assert first < files(scratch)
    assert rows(table.read(version=2)) == sorted([*expected[:4], ("d", 5)], key=str)
    assert rows(table.read_done()) == [("file 1",), ("file 2",)]
    assert table.compact() == [] and rows(table.read()) == sorted(expected, key=str)
    assert rows(table.read_done()) == [("file 1",), ("file 2",)]
    kept = files(scratch)
    assert not first & kept and len(os.listdir(os.path.join(scratch, "data"))) == 1
    assert table.compact() == [] and files(scratch) == kept
    table.publish_changes(frame(spark, [("a", 9)]))
    assert ("a", 9) in rows(table.read()) and table.read().count() == 4


def test_kept_versions_stay_readable(spark, table):
    table.publish(frame(spark, [("a", 1)]))
    for n in (2, 3):
        table.publish_changes(frame(spark, [("a", n)]))
    table.compact(keep=1)
    assert [rows(table.read(version=v)) for v in (3, 4)] == [[("a", 3)], [("a", 3)]]
    table.compact()
    assert table.read(version=3) is None and rows(table.read()) == [("a", 3)]


def test_compaction_that_stopped_midway_is_finished(spark, table, scratch, monkeypatch):
    table.publish(frame(spark, [("a", 1)]))
    table.publish_changes(frame(spark, [("b", 2)]))

    def stop(*_):
        raise OSError("stopped for the test")

    with monkeypatch.context() as m:
        m.setattr(versioned._Fs, "delete", stop)
        with pytest.raises(OSError):
            table.compact()
    assert rows(table.read()) == [("a", 1), ("b", 2)]
    assert table.compact() == [] and rows(table.read()) == [("a", 1), ("b", 2)]
    assert len(os.listdir(os.path.join(scratch, "data"))) == 1


def test_files_of_others_are_never_removed(spark, table, scratch, monkeypatch):
    given = os.path.join(scratch, "given")
    frame(spark, [("a", 1), ("b", 1)]).write.parquet(given)
    before = files(given)
    table.adopt(given)
    table.publish_changes(frame(spark, [("b", 2)]))
    monkeypatch.setattr(versioned, "_written", set())
    left = table.compact()
    # Written by an "earlier run": named, not removed.
    assert len(left) == 1 and files(given) == before
    assert rows(table.read()) == [("a", 1), ("b", 2)]


def test_failed_check_publishes_nothing(spark, scratch):
    table = VersionedTable(spark, scratch)

    def check(written):
        assert written.count() == 0

    with pytest.raises(AssertionError):
        table.publish(frame(spark, [("a", 1)]), check=check)
    assert not table.exists()


def test_one_file_load_writes_its_rows_only(spark, small_dir):
    ctx = RunContext(spark, small_dir)
    PL.create_fact_table(ctx, ctx.given_facts_path())
    arquivo = ctx.clean_sales.agg({"arquivo": "max"}).first()[0]
    run = ctx.for_files(spark.createDataFrame([(arquivo,)], "arquivo string"))
    transform = PL.build_sales_report(run)
    load = PL.load_facts(run, transform.report)
    written = spark.read.parquet(os.path.join(ctx.root, "fato_vendas", "data", "*", "table"))
    assert written.count() == load.registros_carregados == transform.registros_transformados > 0
    before = sorted(map(tuple, load.facts.collect()), key=str)
    assert PL.fact_store(ctx).compact() == []
    assert sorted(map(tuple, PL.final_facts(ctx).collect()), key=str) == before
