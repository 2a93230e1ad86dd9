"""The corpus operators applied to a folder of tables.

Each function takes a session and the folder that holds ``documents``,
``labels``, ``benchmark`` or ``embeddings`` as Parquet, and returns one row
per document or vector. Large outputs such as spans and token ids are reduced
to counts and digests that are easy to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination as D
from ledgerline.llm import licenses as L
from ledgerline.llm import near_duplicates as N
from ledgerline.llm import packing, periodic, pieces, search, spans
from ledgerline.llm import personal_data as P
from ledgerline.llm import quality as Q
from ledgerline.llm import secrets as S
from ledgerline.llm import token_files as T
from ledgerline.llm import toxicity as X
from ledgerline.llm import vector_join as V
from ledgerline.session import new_run_folder

END_OF_DOCUMENT = 2
SHARDS = 40


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _span_digest(found: DataFrame, column: str, base: tuple[str, ...]) -> DataFrame:
    """Counts and a digest of the base kinds, and all spans as text."""
    kept = found.withColumn("_base", F.filter(column, lambda s: s["kind"].isin(*base)))
    counts = [spans.count_of(F.col("_base"), kind).alias(f"n_{kind}") for kind in base]
    return kept.select("doc_id", *counts, spans.digest(F.col("_base")).alias("base_sha256"), spans.joined(F.col(column)).alias("spans"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    docs = _table(spark, folder, "documents")
    return _span_digest(P.find_personal_data(docs, P.fit_span_model(docs)), "spans", P.BASE_KINDS)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from its labelled part."""
    docs = _table(spark, folder, "documents")
    return Q.score_quality(docs, Q.fit_quality(docs, _table(spark, folder, "labels")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return D.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    return pieces.encode_texts(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and connected groups of similar vectors."""
    found = V.link_similar_vectors(_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document."""
    found = N.group_near_duplicates(_table(spark, folder, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return _span_digest(S.find_secrets(_table(spark, folder, "documents")), "secrets", S.BASE_KINDS)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from its labelled part."""
    docs = _table(spark, folder, "documents")
    return X.score_toxicity(docs, X.fit_toxicity(docs, _table(spark, folder, "labels")))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to files; describe what they hold."""
    target = new_run_folder(spark, "tokens")
    T.write_token_files(_table(spark, folder, "documents"), target, _tokenizer("word_bpe_49k.json"), END_OF_DOCUMENT)
    return T.read_token_files(spark, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document states."""
    return L.find_licenses(_table(spark, folder, "documents"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that answer each benchmark item best."""
    return search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), 20)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, with shards of nearly equal size."""
    dealt = packing.deal_to_shards(_table(spark, folder, "documents"), SHARDS)
    return dealt.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def periodic_runs(docs: DataFrame) -> DataFrame:
    """How often every document repeats itself at once, where it does so most,
    and digests of all runs and of the text without the repeats."""
    found = periodic.collapse_runs(docs.select("doc_id", "text")).select("doc_id", "repetition.*")

    def stronger(best: Column, run: Column) -> Column:
        # Lengths over periods are compared exactly, as products.
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    none = F.expr("CAST(NULL AS struct<start: bigint, length: bigint, period: bigint>)")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    found = found.withColumn("best", F.aggregate("runs", none, stronger))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
