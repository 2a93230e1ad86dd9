"""Daily sales exports stored as delimited text files.

An export is a ``;``-separated, Latin-1 CSV file with a header line, every
column read as text. Fields holding the separator, quotes or line breaks are
quoted with doubled quotes. The file name identifies the export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.standardize import null_tokens_to_null
from ledgerline.schemas import RAW_SALES_COLUMNS

MALFORMED = "_linha_malformada"

EXPORT_OPTIONS = {
    "header": "true",
    "sep": ";",
    "encoding": "ISO-8859-1",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_delimited_exports(
    spark: SparkSession,
    path: str,
    columns: list[str] | None = None,
    options: dict | None = None,
    null_tokens: list[str] | None = None,
    name_from: str = "file",
) -> DataFrame:
    """Read every export under ``path`` as text.

    Returns ``arquivo`` (the export name), ``linha`` (1-based data line in
    its file), the content columns with null tokens turned into nulls, and
    ``_linha_malformada``: true for a line with more fields than the header
    (Spark's CSV reader would silently drop the extra fields). Lines with
    fewer fields are padded with nulls and let through.

    ``name_from`` is ``"file"`` when the export name is the file name, or
    ``"folder"`` for exports written by ``write_delimited_exports``, where it
    is the ``arquivo=<name>`` folder.

    Line numbers come from the scan order without shuffling the lines: an
    export is not splittable (quoted line breaks), so each file is read
    whole, in order, by one task; only one row per file is aggregated.
    """
    columns = RAW_SALES_COLUMNS if columns is None else columns
    opts = {**EXPORT_OPTIONS, **(options or {}), "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_raw"}
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns] + [T.StructField("_raw", T.StringType())])
    raw = spark.read.options(**opts).schema(schema).csv(path)
    if name_from == "folder":
        name = F.regexp_extract(F.col("_metadata.file_path"), r"arquivo=([^/]+)/[^/]*$", 1)
    else:
        name = F.col("_metadata.file_name")
    scanned = raw.select(
        *columns,
        "_raw",
        F.col("_metadata.file_path").alias("_file"),
        name.alias("arquivo"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    # First scan position of each file (one row per file).
    starts = scanned.groupBy("_file").agg(F.min("_pos").alias("_start"))
    dequoted = F.regexp_replace(F.col("_raw"), r'"([^"]|"")*"', "")
    separators = F.length(dequoted) - F.length(F.regexp_replace(dequoted, ";", ""))
    too_many = F.col("_raw").isNotNull() & (separators >= len(columns))
    return scanned.join(F.broadcast(starts), "_file").select(
        "arquivo",
        (F.col("_pos") - F.col("_start") + 1).alias("linha"),
        *[null_tokens_to_null(c, null_tokens).alias(c) for c in columns],
        too_many.alias(MALFORMED),
    )


def write_delimited_exports(df: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Write sales lines as exports, one folder ``arquivo=<name>`` per export
    file holding one file, lines in ``linha`` order, in the export dialect:
    ``;``, Latin-1, header, doubled quotes, null as an empty field."""
    columns = RAW_SALES_COLUMNS if columns is None else columns
    (
        df.repartition("arquivo")
        .sortWithinPartitions("arquivo", "linha")
        .select("arquivo", *columns)
        .write.mode("errorifexists")
        .partitionBy("arquivo")
        .options(**{k: v for k, v in EXPORT_OPTIONS.items() if k != "multiLine"}, emptyValue="")
        .csv(path)
    )


__all__ = ["MALFORMED", "EXPORT_OPTIONS", "read_delimited_exports", "write_delimited_exports"]
