"""Monthly engagement exports stored as JSON files.

An export is a UTF-8 file that holds one JSON array of records. Such a file
can't be split, so one task reads it whole: exports scale by their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.payloads import array_records
from ledgerline.schemas import ENGAGEMENT_FIELDS


def read_json_exports(spark: SparkSession, path: str, fields: list[str] | None = None, name_from: str = "file") -> DataFrame:
    """Every record of the exports under ``path``: ``arquivo``, ``seq`` and the
    members as text, numbers as written.

    ``seq`` is (file name, position in the file from 0): later exports are
    greater, and so are later records of an export, however files are listed.
    ``name_from`` is as for ``read_delimited_exports``. A file that isn't a valid
    array of objects fails the job, naming the file; one of no bytes is skipped."""
    fields = ENGAGEMENT_FIELDS if fields is None else fields
    name = F.regexp_extract("_metadata.file_path", r"arquivo=([^/]+)/[^/]*$", 1) if name_from == "folder" else F.col("_metadata.file_name")
    files = spark.read.text(path, wholetext=True).select(name.alias("arquivo"), array_records("value", fields).alias("_records"))
    broken = F.raise_error(F.concat(F.lit("not a valid JSON array of records: "), F.col("arquivo")))
    records = files.select("arquivo", F.posexplode(F.coalesce("_records", broken)).alias("_place", "_record"))
    return records.select("arquivo", F.struct("arquivo", F.col("_place").alias("posicao")).alias("seq"), *[F.col(f"_record.{f}").alias(f) for f in fields])


def write_json_exports(records: DataFrame, path: str) -> None:
    """Write records (arquivo, seq and the JSON text registro) as exports, one
    folder ``arquivo=<name>`` per export holding one file, in ``seq`` order."""
    ordered = F.array_sort(F.collect_list(F.struct("seq", "registro")))["registro"]
    files = records.groupBy("arquivo").agg(F.concat(F.lit("["), F.array_join(ordered, ",\n"), F.lit("]")).alias("value"))
    files.repartition("arquivo").write.mode("errorifexists").partitionBy("arquivo").text(path)
