"""The sales report as comma-separated UTF-8 text.

The report holds the 14 fact columns in their fixed order with one header
line. Fields holding commas, quotes or line breaks are quoted with doubled
quotes; null is an empty field; dates are yyyy-MM-dd and the processing
instant is ISO-8601 in UTC. Rows are sorted by transaction id: the writer
range-partitions by id, so part files are in id order as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.schemas import FACT_COLUMNS, FACT_SCHEMA

REPORT_OPTIONS = {
    "header": "true",
    "sep": ",",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    # Whatever the session's time zone is, instants are written in UTC.
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    # Keep leading and trailing blanks of text as they are (the writer
    # trims them by default).
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_report_csv(spark: SparkSession, report: DataFrame, path: str) -> None:
    """Write the 14 report columns to a new folder ``path``, sorted by id."""
    report.select(*FACT_COLUMNS).orderBy("id_transacao").write.mode("errorifexists").options(**REPORT_OPTIONS).csv(path)


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a report with the fixed fact schema, never inferring types, so
    postal codes keep leading zeros and numeric-looking ids stay text. Empty
    fields are null; quoted fields may span lines."""
    return (
        spark.read.options(**REPORT_OPTIONS, multiLine="true", mode="FAILFAST")
        .schema(FACT_SCHEMA)
        .csv(path)
    )
