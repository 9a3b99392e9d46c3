"""Tests for jobs that load downloads and readings. All inputs, even malformed, are synthetic."""

import pytest

from cifrario.operators.series import VARIATIONS
from cifrario.plans.budget.reports import parse_executed_budget
from cifrario.plans.exchange import history, quotes
from cifrario.plans.intake.gates import evaluate_reload_rules
from cifrario.plans.prices.inflation import load_online_inflation
from cifrario.plans.transport import offices, registrations, wide_tables
from cifrario.plans.wages.files import load_minimum_wage
from cifrario.plans.wages.pensionable import load_pensionable_pay
from cifrario.sinks.formats import CSV
from cifrario.sinks.store import Table
from cifrario.sources import html
from tests.builders import (
    parse_date,
    make_download,
    make_inputs,
    make_html_page,
    reading,
    collect_sorted,
    table,
)


@pytest.fixture
def run(spark, store):
    catalog = [("Alto Río", "provincia", 18), ("País", "provincia", 1)]
    return lambda job, *downloads: job(
        make_inputs(spark, descargas=downloads, catalogo=catalog), store
    )


def test_html_cell_parsing_ignores_markup_tag_case_and_truncated_last_row(spark):
    markup = (
        '<table><THEAD><TR class="a"><TH>A &amp;nbsp;&amp; <b>B</b></TH><td\n>&nbsp;1\n2 </td></TR>'
        "</THEAD><tr></tr><tr><td></td></tr><tr><td>cut"
    )
    pages_df = table(
        spark,
        "descargas",
        [make_download(1, "parque", markup), make_download(2, "parque", None)],
    )
    assert collect_sorted(html.explode_table_cells(pages_df)) == [
        (0, 0, True, "A &nbsp;& B"),
        (0, 1, False, "1 2"),
        (2, 0, False, ""),
    ]


def test_append_only_file_keeps_first_versions_and_reports_malformed_lines(run, store):
    original = "﻿fecha;compra;venta;\r\n1/2/2024;1,5;NA;\r\nferiado;1;1;\r\n\r\n"
    revised = "fecha;compra;venta;\n1/2/2024;9;9;\n2/2/2024;2\n 2/2/2024 ; 2,5 ;3;"
    downloads = [
        make_download(n, "dolar_csv", text)
        for n, text in enumerate([original, revised, None], 1)
    ]
    outcome = run(history.load_official_history, *downloads)
    assert collect_sorted(outcome.result) == [
        (1, 1, parse_date("2024-02-01"), 1.5, None, 1),
        (1, 2, parse_date("2024-02-02"), 2.5, 3.0, 2),
    ]
    malformed = collect_sorted(
        store.read_report("dolar_oficial_lineas_invalidas"), "ruta", "linea"
    )
    assert malformed == [("dolar_csv/1", "feriado;1;1;"), ("dolar_csv/2", "2/2/2024;2")]


def test_minimum_wage_variations_use_first_line_of_month_as_base(run):
    text = "h\n2022-12-01,100,1,1\n2022-12-15,150,1,1\n2023-12-01,300,1,1"
    outcome = run(load_minimum_wage, make_download(1, "salario_minimo", text))
    variations = collect_sorted(outcome.result, "posicion", *VARIATIONS)
    assert variations == [
        (1, None, None, None),
        (2, 50.0, None, None),
        (3, 100.0, 200.0, 200.0),
    ]


def test_quote_pages_never_update_or_backfill_older_dates(run, store):
    first = make_html_page(
        [["Fecha"], ["3/1/2024", "3"], ["1/1/2024", "-"], ["3/1/2024", "9"]]
    )
    second = make_html_page([["2/1/2024", "2"], ["3/1/2024", "8"], ["4/1/2024", "4,5"]])
    pages = [
        make_download(n, "dolar_html", text)
        for n, text in enumerate([first, "Error", second], 1)
    ]
    outcome = run(history.load_page_history, *pages)
    assert collect_sorted(outcome.result, "fecha", "valor", "descarga_id") == [
        (parse_date("2024-01-01"), None, 1),
        (parse_date("2024-01-03"), 3.0, 1),
        (parse_date("2024-01-04"), 4.5, 3),
    ]
    assert collect_sorted(
        store.read_report("dolar_paginas_sin_tabla"), "descarga_id"
    ) == [(2,)]


def test_rejects_incomplete_posts_and_loads_first_valid_post_per_month(run, store):
    def make_post(download_id: int, title: str, rate: str):
        text = f"<h1>{title}</h1><h2>{rate}</h2><pre>0,1</pre><p>1,0 <b>20,5%</b> y 7,25</p>"
        return make_download(download_id, "ipc_online", text)

    posts = [("Mayo 2024", "pronto"), ("Informe 2024 Mayo 2024", "1%")]
    posts += [("IPC: MAYO 2024", "-4,25%")] * 2
    outcome = run(
        load_online_inflation, *[make_post(n, *p) for n, p in enumerate(posts, 1)]
    )
    assert collect_sorted(outcome.result) == [
        (1, parse_date("2024-05"), -4.25, 20.5, 7.25, 3)
    ]
    assert collect_sorted(
        store.read_report("ipc_online_rechazadas"), "descarga_id"
    ) == [(1,), (2,)]


def make_registration_page(
    download_id: int, *counts: str, year: int | None = 2024, provinces: int = 24
):
    rows = [["encabezado"], ["año"], *[["provincia", *counts]] * provinces]
    return make_download(download_id, "patentamientos", make_html_page(rows), year)


def test_loads_latest_valid_registration_page(run, store):
    invalid_pages = [
        make_registration_page(3, "9", provinces=23),
        make_registration_page(4, "9", year=None),
    ]
    pages = [
        make_registration_page(1, "1"),
        make_registration_page(2, "1.234", "x"),
        *invalid_pages,
    ]
    panel_df = run(registrations.load_registrations, *pages).result
    assert collect_sorted(panel_df.groupBy("cantidad").count()) == [
        (0, 264),
        (1234, 24),
    ]
    rejected_df = store.read_report("patentamientos_paginas_inutiles")
    assert collect_sorted(rejected_df, "descarga_id") == [(3,), (4,)]
    exported_rows = collect_sorted(
        store.read(registrations.HOME_PROVINCE_EXPORT), "fechas", "valores"
    )
    assert exported_rows == [(["2024-01-01"], [1234])]


def test_year_is_refreshed_only_when_record_count_changes(run):
    def refresh_and_count(*pages) -> list[tuple]:
        stored_df = run(registrations.refresh_registration_years, *pages).result
        return collect_sorted(stored_df.groupBy("descarga_id").count())

    other_year_page = make_registration_page(1, "1", year=2023)
    assert refresh_and_count(other_year_page, make_registration_page(2, "1", "2")) == [
        (1, 24),
        (2, 48),
    ]
    revised_page = make_registration_page(3, "7", "8")
    empty_page = make_registration_page(4, "0")
    assert refresh_and_count(revised_page, empty_page) == [(1, 24), (2, 48)]
    smaller_page = make_registration_page(5, "1")
    restored_page = make_registration_page(6, "1", "2")
    assert refresh_and_count(smaller_page, restored_page) == [(1, 24), (6, 48)]


def test_offices_are_upserted_counted_and_exported(run, store):
    first = make_html_page(
        [["Total", "9"], ["7 - NORTE - 2", "1", "2"], ["8 - SUR", "5"]]
    )
    second = make_html_page(
        [["7 - NORTE - 2", "9"], ["7 - NORTE - 2", "1"], ["9 - ESTE"]]
    )
    run(offices.load_office_registrations, make_download(1, "registros", first, 2024))
    outcome = run(
        offices.load_office_registrations, make_download(2, "registros", second, 2024)
    )
    assert outcome.counts == {"inserted": 12, "changed": 1}
    non_null_df = outcome.result.filter("cantidad IS NOT NULL")
    assert collect_sorted(non_null_df, "registro", "cantidad", "descarga_id") == [
        ("NORTE - 2", 1, 2),
        ("SUR", 5, 1),
    ]
    export_table = Table(
        "exportes/patentamientos_por_registro",
        offices.OFFICE_REGISTRATIONS.schema,
        format=CSV,
    )
    assert collect_sorted(store.read(export_table)) == collect_sorted(outcome.result)


def test_fleet_page_updates_only_columns_it_contains(run):
    def make_fleet_page(download_id: int, *rows):
        return make_download(
            download_id, "parque", make_html_page([["TOTAL", "99"], [], *rows]), 2024
        )

    run(
        wide_tables.load_fleet,
        make_fleet_page(2, ["ALTO RÍO", "1"], ["TOTAL", "5"], ["PAÍS", "7"]),
    )
    run(
        wide_tables.load_fleet,
        make_fleet_page(3, ["TOTAL", "x", "6"], ["Alto Río", "8"]),
    )
    stored_df = run(
        wide_tables.load_fleet, make_fleet_page(1, ["ALTO RÍO", "4"])
    ).result
    assert collect_sorted(stored_df, "fecha", "p18", "p22", "total")[:2] == [
        (parse_date("2024-01"), 1, None, None),
        (parse_date("2024-02"), None, None, 6),
    ]


def test_parses_budget_report_lines(spark):
    lines = ["", "Ministerio X ENERO", "", "", "100 de 7", "Ministerio MARZO a FEBRERO"]
    lines += ["200 a 1,00 5%", "200 b\t1.234,56  5% ", "300 c s/d 5%", "4000 d 1,00 5%"]
    contents = ["\r\n".join(lines), None, "\n\n\n\n1234567890"]
    downloads = [
        make_download(n, "presupuesto", text) for n, text in enumerate(contents)
    ]
    reports_df = table(spark, "descargas", downloads)
    assert collect_sorted(parse_executed_budget(reports_df).drop("ruta", "anio")) == [
        (0, 3, 100, 0.0, 1234.56, None, 0.0),
        (1, None, None, 0.0, 0.0, 0.0, 0.0),
        (2, None, None, 0.0, 0.0, 0.0, 0.0),
    ]


def test_evaluates_all_three_reload_rules(spark):
    contents = [None, "h\na\nb", "x\n b\r\na\n", "h\na\na", "h\na", "h\na\nb", ""]
    downloads = [
        make_download(n * 10**6, "dolar_csv", text) for n, text in enumerate(contents)
    ]
    decisions = [
        row[2:]
        for row in collect_sorted(
            evaluate_reload_rules(table(spark, "descargas", downloads))
        )
    ]
    assert decisions == [
        (0, False, False, False),
        (2, True, True, True),
        (2, False, False, False),
        (2, False, False, True),
        (1, False, True, True),
        (2, False, True, True),
        (0, False, True, True),
    ]


def test_keeps_latest_reading_per_day_regardless_of_arrival_order(spark, store):
    def load(*readings):
        return quotes.load_daily_quotes(
            make_inputs(spark, lecturas=readings), store
        ).result

    load(
        reading(5, "mep", "2024-01-01 23:59", "s/c"),
        reading(6, "mep", "2024-01-02 09:00", "1"),
    )
    late_arriving_reading = reading(9, "mep", "2024-01-01 08:00", "2")
    stored_df = load(late_arriving_reading, reading(7, "mep", "2024-01-02 09:00", "3"))
    assert collect_sorted(stored_df, "lectura_id", "valor") == [(5, None), (7, 3.0)]


def test_pensionable_pay_appends_on_change_from_last_value_and_is_idempotent(
    spark, store
):
    series_rows = [
        (1, "ripte", 0, parse_date("2023-11"), 100.0),
        (1, "ripte", 0, parse_date("2023-12"), None),
    ]
    series_rows += [(2, "ripte", 0, parse_date("2023-12"), None)]
    raw_values = ["101,98", "101,99", "s/c", "100,01", "0,00", "101,99"]
    readings = [
        reading(n, "ripte", f"2024-01-0{n} 10:00", text)
        for n, text in enumerate(raw_values, 1)
    ]
    readings += [readings[1], reading(9, "ripte", "2024-01-01 10:00", "5", area=2)]

    def load(input_readings):
        inputs = make_inputs(
            spark, series_mensuales=series_rows, lecturas=input_readings
        )
        return load_pensionable_pay(inputs, store)

    assert collect_sorted(load(readings[:3]).notice) == [(1,)]
    appended_df = load(readings).result.filter("lectura_id IS NOT NULL")
    assert collect_sorted(appended_df, "fecha", "valor", "lectura_id") == [
        (parse_date("2024-01"), 101.99, 2),
        (parse_date("2024-02"), 0.0, 5),
        (parse_date("2024-03"), 101.99, 6),
    ]
    assert collect_sorted(load(readings).notice) == []

    readings += [reading(7, "ripte", "2024-01-07 10:00", "102,00")]
    assert not load(readings).loaded
    series_rows += [(1, "ripte", 0, parse_date("2024-04"), 500.0)]
    assert not load(readings).loaded
