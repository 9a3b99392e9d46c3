"""Parse the monthly budget execution text reports, one per jurisdiction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    greatest,
    lit,
    regexp_extract,
    try_element_at,
    when,
)

from cifrario.functions.dates import MONTH_NAMES
from cifrario.functions.numbers import amount, parse_unsigned_int
from cifrario.functions.text import lines, words
from cifrario.plans.job import Outcome, run_on_empty_store
from cifrario.runtime import run_concurrently
from cifrario.sinks.policies import append_new_keys
from cifrario.sinks.store import Store, Table
from cifrario.sources.downloads import filter_by_source
from cifrario.sources.inputs import Inputs
from cifrario.sources.pdf import first_pages
from cifrario.sources.schemas import build_columns_ddl

DOWNLOAD_TYPE = "presupuesto"
# Zero-based index of the jurisdiction line, which is skipped when extracting other fields.
JURISDICTION_LINE = 4
# Code prefix that identifies each spending group's line.
SPENDING_GROUPS = {
    "gastos_en_personal": "100 ",
    "bienes_de_consumo": "200 ",
    "servicios_no_personales": "300 ",
    "bienes_de_uso": "400 ",
}

BUDGET = Table(
    "presupuesto_ejecutado",
    "descarga_id bigint, ruta string, anio int, mes int, jurisdiccion int, "
    + build_columns_ddl("double", SPENDING_GROUPS),
)
# PDF report IDs are assigned independently of download IDs.
PDF_BUDGET = Table(f"{BUDGET.name}_pdf", BUDGET.schema)


def parse_executed_budget(reports: DataFrame) -> DataFrame:
    """Parse each report into one row without a shuffle. Missing spending groups default to 0."""
    report_columns = ["descarga_id", "ruta", "anio"]
    extracted_df = reports.withColumn("_lines", lines("contenido")).select(
        *report_columns,
        _find_last_line("Ministerio").alias("_heading"),
        regexp_extract(get("_lines", JURISDICTION_LINE), "[0-9]+", 0).alias("_digits"),
        *[_find_last_line(code).alias(name) for name, code in SPENDING_GROUPS.items()],
    )
    return extracted_df.select(
        *report_columns,
        _parse_latest_month(col("_heading")).alias("mes"),
        parse_unsigned_int("_digits", max_digits=9).cast("int").alias("jurisdiccion"),
        *[_parse_executed_amount(col(name)).alias(name) for name in SPENDING_GROUPS],
    )


def load_budget_reports(inputs: Inputs, store: Store) -> Outcome:
    """Append one row for each report that has not been loaded yet."""
    rows = parse_executed_budget(
        filter_by_source(inputs.table("descargas"), DOWNLOAD_TYPE)
    )
    return Outcome.of(store, append_new_keys(store, BUDGET, rows, ["descarga_id"]))


def load_pdf_budget_reports(inputs: Inputs, store: Store) -> Outcome:
    """Append one row for each new, valid PDF report, and report the corrupt files.

    Reports that are already loaded are not decoded again; corrupt files are retried on every run.
    """
    files = inputs.table("informes_pdf").withColumnRenamed("contenido", "content")
    if store.has(PDF_BUDGET):
        files = files.join(store.read(PDF_BUDGET), "descarga_id", "left_anti")
    pages, corrupt_files = first_pages(files)
    load_result, _ = run_concurrently(
        lambda: store.add(PDF_BUDGET, parse_executed_budget(pages)),
        lambda: store.report("presupuesto_pdf_danados", corrupt_files),
    )
    return Outcome.of(store, load_result)


def pdf_budget_reports_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month, jurisdiction and executed spending from each valid PDF's first page."""
    return run_on_empty_store(load_pdf_budget_reports, spark, data_dir)


def budget_reports_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month, jurisdiction and executed spending of each budget report."""
    return run_on_empty_store(load_budget_reports, spark, data_dir)


def _find_last_line(prefix: str) -> Column:
    matching_lines = F.filter(
        "_lines",
        lambda line, index: (index != JURISDICTION_LINE) & line.startswith(prefix),
    )
    return try_element_at(matching_lines, lit(-1))


def _parse_latest_month(line: Column) -> Column:
    return greatest(
        *[
            when(line.contains(name.upper()), month)
            for month, name in enumerate(MONTH_NAMES, 1)
        ]
    )


def _parse_executed_amount(line: Column) -> Column:
    """Parse the executed amount, the second-to-last token; the last is its percentage of budget."""
    return when(line.isNull(), 0.0).otherwise(
        amount(try_element_at(words(line), lit(-2)))
    )
