"""The inputs of one run over a folder of tables, built lazily and once."""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import cleaning as C
from ledgerline.schemas import ADDRESS_LOOKUP_SCHEMA, HOLIDAY_LOOKUP_SCHEMA
from ledgerline.session import new_run_folder, parse_instant
from ledgerline.sources import tables
from ledgerline.sources.versioned import VersionedTable, read_or_empty


@dataclass
class RunContext:
    """Inputs and stores of one run.

    ``data_dir`` holds the input tables (one Parquet dataset per table).
    ``root`` is the run's working folder below ``spark.checkpoint.dir``
    where lookups, stage tables, reports and fact versions are published;
    a fresh one is taken when not given. ``instant`` is the processing
    instant stamped on every loaded row."""

    spark: SparkSession
    data_dir: str
    root: str | None = None
    instant: datetime | str | None = None
    files: DataFrame | None = field(default=None, repr=False)
    lines: DataFrame | None = field(default=None, repr=False)
    members: DataFrame | None = field(default=None, repr=False)

    def __post_init__(self):
        self.instant = parse_instant(self.instant)
        if self.root is None:
            self.root = new_run_folder(self.spark)

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def store(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name))

    # ------------------------------------------------------------ sales

    @cached_property
    def sales_lines(self) -> DataFrame:
        """Raw sales lines (``lines`` when given, else the transacoes
        table), null tokens as null; restricted to ``files`` (a frame of
        arquivo) when given."""
        raw = self.lines if self.lines is not None else tables.read_sales_lines(self.spark, self.data_dir)
        lines = C.sales_lines_from_table(raw)
        if self.files is not None:
            lines = lines.join(self.files.select("arquivo"), "arquivo", "left_semi")
        return lines

    @cached_property
    def standardized_sales(self) -> DataFrame:
        return C.standardize_sales(self.sales_lines)

    @cached_property
    def clean_sales(self) -> DataFrame:
        return C.accepted_lines(self.standardized_sales)

    # ------------------------------------------------------------ engagement

    @cached_property
    def engagement_records(self) -> DataFrame:
        return tables.read_engagement_records(self.spark, self.data_dir)

    @cached_property
    def engagement_fields(self) -> DataFrame:
        """Members of the engagement records: ``members`` when given, else of the
        engajamento table."""
        return C.engagement_fields(self.engagement_records) if self.members is None else self.members

    def engagement_members_present(self, names: list[str]) -> dict[str, bool]:
        """Which members at least one record carries; of given ``members``,
        which have a value."""
        if self.members is None:
            return C.engagement_members_present(self.engagement_records, names)
        return {name: not self.members.filter(F.col(name).isNotNull()).isEmpty() for name in names}

    @cached_property
    def engagement_rows(self) -> DataFrame:
        """Standardized engagement records with both keys (repeats kept)."""
        return C.drop_null_keys(C.standardize_engagement(self.engagement_fields))

    @cached_property
    def clean_engagement(self) -> DataFrame:
        return C.clean_engagement(self.engagement_fields)

    # ------------------------------------------------------------ lookups

    def saved_addresses(self) -> DataFrame:
        """Current address lookup: the newest published version, else the
        lookup saved with the inputs (``ceps_cache``)."""
        current = self.store("ceps").read()
        if current is not None:
            return current
        return read_or_empty(self.spark, tables.table_path(self.data_dir, "ceps_cache"), ADDRESS_LOOKUP_SCHEMA)

    def saved_holidays(self) -> DataFrame:
        """Current holiday lookup, as ``saved_addresses``."""
        current = self.store("feriados").read()
        if current is not None:
            return current
        return read_or_empty(self.spark, tables.table_path(self.data_dir, "feriados_cache"), HOLIDAY_LOOKUP_SCHEMA)

    @cached_property
    def address_answers(self) -> DataFrame:
        return tables.read_address_answers(self.spark, self.data_dir)

    @cached_property
    def holiday_answers(self) -> DataFrame:
        return tables.read_holiday_answers(self.spark, self.data_dir)

    # ------------------------------------------------------------ facts

    def given_facts_path(self) -> str:
        """Where the stored fact table is."""
        return tables.table_path(self.data_dir, "fato_vendas")

    def given_facts(self) -> DataFrame:
        return tables.conform_fact_columns(tables.read_fact_table(self.spark, self.data_dir))

    def for_files(self, files: DataFrame) -> RunContext:
        """The same run restricted to some export files, sharing stores."""
        return RunContext(self.spark, self.data_dir, self.root, self.instant, files, self.lines, self.members)

    def for_lines(self, lines: DataFrame) -> RunContext:
        """The same run over given raw sales lines, sharing stores."""
        return RunContext(self.spark, self.data_dir, self.root, self.instant, None, lines, self.members)


def export_date(arquivo: str = "arquivo") -> F.Column:
    """Export date from a file name transacoes_yyyyMMdd_NN.csv."""
    return F.try_to_date(F.regexp_extract(F.col(arquivo), r"_([0-9]{8})_", 1), "yyyyMMdd")
