"""Tables and folders that jobs keep while they run."""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame

from ledgerline.session import new_run_folder


def kept(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` below the shared working folder and read it from there,
    so later steps neither compute it again nor depend on any executor."""
    path = new_run_folder(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def mounted(folder: str) -> str:
    """The plain path of a folder that the driver and all executors mount."""
    url = urlparse(folder)
    if url.scheme not in ("", "file"):
        raise ValueError(f"{folder} isn't on a file system that every machine mounts, which memory-mapped files need")
    return url.path
