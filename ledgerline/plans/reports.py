"""Reports over sales, engagement and the fact table, and jobs that mend it.

As in ``queries``, each function takes ``(spark, data_dir)``. A sale that was
sent again counts once, as its last line in file order has it.
"""

from __future__ import annotations

import unicodedata
from datetime import datetime

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import standardize as S
from ledgerline.operators import lookups as L
from ledgerline.operators import merge as M
from ledgerline.operators import quality as Q
from ledgerline.plans import pipeline as PL
from ledgerline.plans.context import RunContext, export_date
from ledgerline.schemas import FACT_COLUMNS, MASKED_CPF_PATTERN

MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"


def _latest_sales(ctx: RunContext) -> DataFrame:
    return M.latest_row_per_id(ctx.clean_sales.drop("nome_aluno", "cpf_aluno"), ["arquivo", "linha"])


def _months(month: str) -> Column:
    """Months since year 0 of a yyyy-MM text."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")


# ---------------------------------------------------------------- fact table


def repair_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per transaction id, the one processed last, with every CPF masked.
    Published only if it passes the audit."""
    ctx = RunContext(spark, data_dir)
    facts = M.latest_row_per_id(ctx.given_facts(), ["data_processamento_utc"])
    kept = F.col("cpf_aluno").rlike(MASKED_CPF_PATTERN)
    facts = facts.withColumn("cpf_aluno", F.when(kept, F.col("cpf_aluno")).otherwise(S.mask_cpf("cpf_aluno")))
    store = PL.fact_store(ctx)
    store.publish(facts.select(*FACT_COLUMNS), check=Q.audit_facts)
    return store.read()


def with_current_engagement(facts: DataFrame, students: DataFrame, engagement: DataFrame, instant: datetime) -> DataFrame:
    """``facts`` with the metrics that ``engagement`` now has for their student
    and month, and ``mudou``: whether one differs. ``students`` gives the student
    (cpf_padronizado) of each id, which the stored mask doesn't; rows without one
    stay. Only rows that differ take the ``instant``."""
    metrics = ["horas_assistidas", "percentual_conclusao"]
    current = engagement.select("cpf_padronizado", "mes_referencia", F.struct(*metrics).alias("_new"))
    rows = facts.join(students.select("id_transacao", "cpf_padronizado"), "id_transacao", "left").join(current, ["cpf_padronizado", "mes_referencia"], "left")
    same = F.lit(True)
    for m in metrics:
        same = same & F.col(m).eqNullSafe(F.col(f"_new.{m}"))
    rows = rows.withColumn("mudou", F.col("cpf_padronizado").isNotNull() & ~same)
    changed = {m: F.when(F.col("mudou"), F.col(f"_new.{m}")).otherwise(F.col(m)) for m in metrics}
    stamp = F.when(F.col("mudou"), F.lit(instant).cast("timestamp")).otherwise(F.col("data_processamento_utc"))
    return rows.withColumns({**changed, "data_processamento_utc": stamp}).select(*facts.columns, "mudou")


def refresh_fact_engagement(spark: SparkSession, data_dir: str, instant: datetime | str | None = None) -> DataFrame:
    """Bring the engagement of stored facts up to date without loading their
    sales again. Only the rows of ids that change are written."""
    ctx = RunContext(spark, data_dir, instant=instant)
    PL.create_fact_table(ctx, ctx.given_facts_path())
    store = PL.fact_store(ctx)
    facts = store.read(notes=True)
    rows = with_current_engagement(facts, _latest_sales(ctx), ctx.clean_engagement, ctx.instant)
    # Changed rows replace all rows of their id, so these go together.
    together = rows.withColumn("mudou", F.max("mudou").over(Window.partitionBy("id_transacao")))
    store.publish_changes(together.filter("mudou"))
    return store.read()


def backfill_missed_days(spark: SparkSession, data_dir: str, first: str = "2024-03-01", last: str = "2024-03-31") -> DataFrame:
    """Load the export files of some days, both included, after all others are
    in the fact table. Returns the table with the file that each row comes from;
    rows that no file loaded have none."""
    ctx = RunContext(spark, data_dir)
    missed = F.coalesce(export_date("arquivo").between(F.to_date(F.lit(first)), F.to_date(F.lit(last))), F.lit(False))
    others = ctx.for_lines(ctx.sales_lines.filter(~missed))
    PL.load_facts(others, PL.build_sales_report(others).report, seed=ctx.given_facts_path())
    PL.load_missed_files(ctx, missed, stage_engagement=False)
    return PL.fact_store(ctx).read(notes=True)


def fact_versions_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loaded export file: the table's rows after it and how many of its ids
    were new, changed or the same. The history outlives compaction."""
    ctx = RunContext(spark, data_dir)
    PL.create_fact_table(ctx, ctx.given_facts_path())
    transform = PL.build_sales_report(ctx)
    PL.record_history(ctx, transform.report)
    PL.load_facts(ctx, transform.report)
    PL.fact_store(ctx).compact()
    return PL.history_store(ctx).read()


# ---------------------------------------------------------------- lookups


def lookup_refresh_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys to ask for, requests and failed keys of a refresh of each lookup,
    with nothing saved (fria) and with what is saved now (quente)."""
    ctx = RunContext(spark, data_dir)
    sales = ctx.clean_sales
    parts = []
    for tipo, keys, key, saved, resolve, answers in (
        ("cep", L.distinct_postal_codes(sales), "cep", ctx.saved_addresses(), L.resolve_addresses, ctx.address_answers),
        ("ano", L.distinct_years(sales), "ano", ctx.saved_holidays(), L.resolve_holidays, ctx.holiday_answers),
    ):
        known = saved.select(key).distinct().withColumn("_saved", F.lit(True))
        asked = resolve(keys, answers).join(known, key, "left")
        for estado, counted in (("fria", F.lit(True)), ("quente", F.col("_saved").isNull())):
            parts.append(
                asked.filter(counted).agg(
                    F.lit(tipo).alias("tipo"),
                    F.lit(estado).alias("estado"),
                    F.count("*").alias("chaves"),
                    F.coalesce(F.sum("tentativas"), F.lit(0)).cast("bigint").alias("pedidos"),
                    F.count("falha").alias("falhas"),
                )
            )
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


# ---------------------------------------------------------------- reports


def engagement_retention_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of first purchase and months since then: how many of these
    students watched anything, and for how long."""
    ctx = RunContext(spark, data_dir)
    students = _latest_sales(ctx).groupBy("cpf_padronizado").agg(F.min("mes_referencia").alias("coorte"))
    sizes = students.groupBy("coorte").agg(F.count("*").alias("alunos"))
    active = ctx.clean_engagement.filter((F.col("horas_assistidas") > 0) & F.col("mes_referencia").rlike(MONTH))
    since = (_months("mes_referencia") - _months("coorte")).alias("meses_desde")
    months = active.join(students, "cpf_padronizado").select("coorte", since, "horas_assistidas").filter("meses_desde >= 0")
    counts = months.groupBy("coorte", "meses_desde").agg(F.count("*").alias("ativos"), F.sum("horas_assistidas").cast("decimal(22,2)").alias("horas"))
    return counts.join(sizes, "coorte").select("coorte", "meses_desde", "alunos", "ativos", "horas")


def _course_names(names: pd.Series) -> pd.Series:
    """One spelling per course: trimmed, in small letters and composed."""
    return names.map(lambda name: unicodedata.normalize("NFC", name.strip().lower()) or None, na_action="ignore")


def course_engagement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per course: sales, revenue and buyers, and how much these studied in the
    month of purchase, each student and month once."""
    ctx = RunContext(spark, data_dir)
    named = F.pandas_udf(_course_names, "string")
    sales = _latest_sales(ctx).withColumn("curso", named("curso"))
    # Reduced before the join, which then meets each student and month once.
    bought = sales.groupBy("curso", "cpf_padronizado", "mes_referencia").agg(F.count("*").alias("vendas"), F.sum("valor").alias("receita"))
    studied = ctx.clean_engagement.select("cpf_padronizado", "mes_referencia", "horas_assistidas", F.col("percentual_conclusao").alias("conclusao"), F.lit(1).alias("relato"))
    return bought.join(studied, ["cpf_padronizado", "mes_referencia"], "left").groupBy("curso").agg(
        F.sum("vendas").alias("vendas"),
        F.sum("receita").cast("decimal(22,2)").alias("receita"),
        F.count_distinct("cpf_padronizado").alias("alunos"),
        F.count("relato").alias("alunos_mes"),
        F.coalesce(F.sum("horas_assistidas"), F.lit(0)).cast("decimal(22,2)").alias("horas_total"),
        (F.sum("conclusao").cast("double") / F.nullif(F.count("conclusao"), F.lit(0))).alias("conclusao_media"),
    )


def pseudonym(c: str, key: str) -> Column:
    """HMAC-SHA-256 of a text column under a secret key, in hexadecimal."""
    block = key.encode()
    if len(block) > 64:
        raise ValueError("the key is longer than 64 bytes")
    block = block.ljust(64, b"\0")
    inner = F.sha2(F.concat(F.lit(bytes(b ^ 0x36 for b in block)), F.col(c).cast("binary")), 256)
    return F.sha2(F.concat(F.lit(bytes(b ^ 0x5C for b in block)), F.unhex(inner)), 256)


def student_summary(spark: SparkSession, data_dir: str, key: str = "chave-de-teste") -> DataFrame:
    """Purchases and study activity per student, under a pseudonym that is
    unique and stays the same as long as the key does. Set a secret ``key``
    outside tests."""
    ctx = RunContext(spark, data_dir)
    bought = _latest_sales(ctx).groupBy("cpf_padronizado").agg(
        F.count("*").alias("compras"),
        F.sum("valor").cast("decimal(22,2)").alias("gasto"),
        F.min("data_transacao").alias("primeira_compra"),
        F.max("data_transacao").alias("ultima_compra"),
    )
    active = F.when(F.col("horas_assistidas") > 0, F.col("mes_referencia"))
    studied = ctx.clean_engagement.filter(F.col("mes_referencia").rlike(MONTH)).groupBy("cpf_padronizado").agg(
        F.count(active).alias("meses_ativos"), F.max(active).alias("ultimo_mes_ativo"), F.sum("horas_assistidas").alias("horas_total")
    )
    zero = lambda c: F.coalesce(c, F.lit(0))
    return bought.join(studied, "cpf_padronizado", "full").select(
        pseudonym("cpf_padronizado", key).alias("aluno"),
        zero("compras").alias("compras"),
        "gasto",
        "primeira_compra",
        "ultima_compra",
        zero("meses_ativos").alias("meses_ativos"),
        "ultimo_mes_ativo",
        zero("horas_total").cast("decimal(22,2)").alias("horas_total"),
    )


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and revenue of each sale month as known at the end of each export
    month, and the change since the month before."""
    exported = F.date_format(export_date("arquivo"), "yyyy-MM").alias("mes_exportacao")
    lines = RunContext(spark, data_dir).clean_sales.select("arquivo", "linha", "id_transacao", "mes_referencia", "valor", exported).dropna(subset=["mes_exportacao"])
    # What a sale adds when a month's last line of it comes in, it takes away
    # again when a later month has another one.
    last = F.max_by(F.struct("mes_referencia", "valor"), F.struct("arquivo", "linha")).alias("_sale")
    known = lines.groupBy("id_transacao", "mes_exportacao").agg(last)
    known = known.withColumn("_until", F.lead("mes_exportacao").over(Window.partitionBy("id_transacao").orderBy("mes_exportacao")))
    event = lambda month, sign: F.struct(F.col(month).alias("mes_exportacao"), F.lit(sign).alias("sign"))
    events = known.select("_sale.*", F.explode(F.array(event("mes_exportacao", 1), event("_until", -1))).alias("_event")).select("mes_referencia", "valor", "_event.*").dropna(subset=["mes_exportacao"])
    changes = events.groupBy("mes_referencia", "mes_exportacao").agg(
        F.sum("sign").alias("vendas"), F.sum(F.col("valor") * F.col("sign")).alias("receita"), F.sum(F.when(F.col("valor").isNotNull(), F.col("sign"))).alias("valores")
    )
    # Months are few, however many sales there are.
    months = F.array(*[F.lit(r["mes_exportacao"]) for r in lines.select("mes_exportacao").distinct().collect()]).cast("array<string>")
    first = changes.groupBy("mes_referencia").agg(F.min("mes_exportacao").alias("_first"))
    later = F.explode(F.filter(months, lambda month: month >= F.col("_first")))
    grid = first.select("mes_referencia", later.alias("mes_exportacao")).join(changes, ["mes_referencia", "mes_exportacao"], "left")
    order = Window.partitionBy("mes_referencia").orderBy("mes_exportacao")
    so_far = lambda c: F.coalesce(F.sum(c).over(order), F.lit(0))
    totals = grid.select("mes_referencia", "mes_exportacao", so_far("vendas").alias("vendas"), F.when(so_far("valores") > 0, so_far("receita")).cast("decimal(22,2)").alias("receita"))
    before = F.coalesce(F.lag("receita").over(order), F.lit(0))
    return totals.withColumn("variacao", (F.coalesce("receita", F.lit(0)) - before).cast("decimal(22,2)"))
