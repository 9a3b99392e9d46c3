"""Tests for workbook jobs, using small synthetic sheets with realistic data quality issues."""

import pytest

from cifrario.plans.activity import construction, estimator, industry
from cifrario.plans.census.indicators import parse_census_indicators
from cifrario.plans.dashboard.indicators import load_dashboard_sheet
from cifrario.plans.employment.sheets import load_employment
from cifrario.plans.households import surveys
from cifrario.plans.prices import sheets as prices
from cifrario.plans.supermarkets.sheets import load_supermarket_turnover
from cifrario.plans.transport.air import AIRPORT_SERIES_EXPORT, load_air_passengers
from tests.builders import parse_date, make_inputs, collect_sorted, sheet, table

CATALOG = [
    ("Norte", "region", 5),
    ("Pan", "subdivision", 1, None, None, 2, 3),
    ("Leche", "subdivision", 2, None, None, 2, 3),
    ("Alto Río", "provincia", 18, 5),
    ("Baja Loma", "provincia", 22, 5),
    ("Zona A", "bloque", 1, 5, 18),
    ("Zona B", "bloque", 2, 5, 22),
]


@pytest.fixture
def run(spark, store):
    return lambda job, cells, **options: job(
        make_inputs(spark, celdas=cells, catalogo=CATALOG), store, **options
    )


def test_price_rows_inherit_region_and_dates_from_preceding_header(run, store):
    rows = {
        0: ["Pan", "9"],
        3: ["Total nacional", "45292", "nota"],
        4: [" Pan ", "100.5", "7"],
        5: ["pan", "1"],
        6: ["Región Norte", "2024-02-01", "2024-02-30"],
        900_000: ["Leche", "///"],
    }
    cells = sheet("ipc", rows, number=2) * 2
    outcome = run(prices.load_price_indices, cells)
    assert collect_sorted(
        outcome.result, "fecha", "id_region", "id_subdivision", "valor"
    ) == [
        (parse_date("2024-01"), 1, 1, 100.5),
        (parse_date("2024-02"), 5, 2, None),
    ]
    assert collect_sorted(store.read_report("ipc_etiquetas_desconocidas")) == [
        (1, 5, "pan")
    ]

    next_month_cells = sheet("ipc", {3: {3: "2024-03-01"}, 4: {3: "120"}}, number=2)
    [load] = run(prices.load_price_indices, cells + next_month_cells).loads
    assert collect_sorted(store.read_load(load), "fecha", "valor") == [
        (parse_date("2024-03"), 120.0)
    ]


def test_inserted_row_shifts_positional_codes_and_is_flagged(spark):
    rows = {
        0: ["Región Norte", "2024-01-01"],
        2: ["Pan", "1"],
        3: ["nota"],
        4: ["Leche", "2"],
    }
    cells_df = table(spark, "celdas", sheet("ipc", rows, 2))
    catalog_df = table(spark, "catalogo", CATALOG)
    parsed_df = prices.parse_values_by_position(cells_df, catalog_df)
    assert collect_sorted(
        parsed_df, "id_subdivision", "valor", "etiqueta_coincide"
    ) == [
        (1, 1.0, True),
        (2, None, False),
    ]


def test_blank_product_cell_does_not_advance_month(run):
    rows = {6: ["Norte", "Yerba", "kg", "1", " ", "///", "3"], 7: ["Norte", ""]}
    cells = sheet("productos", rows)
    outcome = run(prices.load_product_prices, cells)
    expected = [
        (parse_date("2017-06"), 1.0),
        (parse_date("2017-07"), None),
        (parse_date("2017-08"), 3.0),
    ]
    assert collect_sorted(outcome.result, "fecha", "valor") == expected
    assert run(prices.load_product_prices, cells[:4]).counts == {
        "rows_before": 3,
        "rows_after": 1,
    }


def test_supermarket_load_uses_first_block_length_and_reports_missing_blocks(
    run, store
):
    rows = {4: ["Zona A"], 5: {2: "enero", 3: "10"}, 6: {2: "febrero", 3: "s"}}
    rows[8] = ["Zona A", "", "x"]
    cells = sheet("supermercado", rows, 5) + sheet(
        "supermercado", {0: [None]}, 5, workbook=2
    )
    outcome = run(load_supermarket_turnover, cells)
    assert collect_sorted(
        outcome.result, "id_provincia", "fecha", "total_facturacion"
    ) == [
        (18, parse_date("2017-01"), 10.0),
        (18, parse_date("2017-02"), None),
    ]
    missing_blocks = collect_sorted(store.read_report("supermercado_bloques_ausentes"))
    assert missing_blocks == [(1, "Zona B"), (2, "Zona A"), (2, "Zona B")]


def test_employment_sheets_are_joined_by_header_and_truncated_to_shorter(run):
    headers = ["", "ALTO\nRÍO", "Baja Loma", "Alto Río"]
    unadjusted = {1: headers, 2: ["", "1,5", "2", "9"], 8: ["fin"]}
    adjusted = {1: ["", "Otra", "alto  río"], 2: ["", "7", "1.25"], 8: ["fin"]}
    outcome = run(
        load_employment, sheet("sipa", unadjusted, 13) + sheet("sipa", adjusted, 14)
    )
    assert collect_sorted(outcome.result) == [
        (1, parse_date("2009-01"), 18, 1, 1.5, 1.25)
    ]


def test_activity_bulletin_is_due_only_when_both_tables_have_new_rows(run):
    def make_workbook(index_months: int, variation_months: int) -> list[tuple]:
        indices = {5: {2: "100"}, 5 + index_months: ["Fuente"]}
        variations = {5: {3: "x"}, 6 + variation_months: ["Fuente"]}
        return sheet("emae", indices) + sheet("emae", variations, 1)

    first_run = run(estimator.load_activity, make_workbook(2, 1))
    assert collect_sorted(first_run.result, "medida", "sector", "fecha", "valor") == [
        ("indice", 1, parse_date("2004-01"), 100.0),
        ("indice", 1, parse_date("2004-02"), None),
        ("variacion_interanual", 0, parse_date("2004-02"), None),
        ("variacion_mensual", 0, parse_date("2004-02"), 0.0),
    ]
    second_run = run(estimator.load_activity, make_workbook(3, 1))
    assert (first_run.bulletin_due, second_run.loaded, second_run.bulletin_due) == (
        True,
        True,
        False,
    )


def test_incomplete_industry_rows_do_not_advance_month(spark):
    def make_row(text: str) -> dict:
        return dict.fromkeys(industry.SUBSECTOR_COLUMNS.values(), text)

    cells = sheet(
        "ipi",
        {6: make_row("100"), 7: {3: "1"}, 8: make_row("///"), 70_000: make_row("150")},
        2,
    )
    indices_df = industry.parse_national_months(table(spark, "celdas", cells))
    assert collect_sorted(indices_df, "fecha", "textil", "var_mensual_textil") == [
        (parse_date("2016-01"), 100.0, None),
        (parse_date("2016-02"), None, 0.0),
        (parse_date("2016-03"), 150.0, 0.5),
    ]


def test_provincial_industry_appends_newly_finalised_rows(run):
    def load_and_count_appended(*statuses: str) -> int:
        rows = {2 + n: {0: "SEPT-2023", 7: status} for n, status in enumerate(statuses)}
        return (
            run(industry.load_provincial_industry, sheet("ipi_provincial", rows))
            .loads[0]
            .rows
        )

    assert load_and_count_appended("FINALIZADO", "finalizado") == 1
    assert load_and_count_appended("FINALIZADO", "FINALIZADO", "FINALIZADO") == 2
    assert load_and_count_appended("FINALIZADO") == 0


def test_construction_jobs_drop_footer_and_parse_ellipsis_as_zero_change(spark):
    rows = {
        6: ["2024-01-01", "...", "20", "...", "x"],
        7: ["2024-02-01", "1"],
        9: ["Fuente"],
    }
    jobs_df = construction.parse_construction_jobs(
        table(spark, "celdas", sheet("construccion", rows, 1))
    )
    assert collect_sorted(
        jobs_df, "ambito", "cantidad", "var_mensual", "var_interanual"
    ) == [
        ("pais", 20.0, None, None),
        ("provincia", None, 0.0, None),
    ]


def test_air_passengers_are_corrected_and_exported(run, store):
    rows = {
        0: ["Otro", "5"],
        10: {4: "TABLA 11"},
        12: ["Río Ñu", "1.5", " ", "2"],
        70: {2: "9"},
    }
    corrections = {0: ["Río Ñu", "2019-02-01", "1"], 1: ["Río Ñu", "2019-02-01", "7"]}
    corrections[2] = ["Río Ñu", "43497"]
    cells = sheet("aeropuertos", rows) + sheet("aeropuertos", corrections, 1)
    outcome = run(
        load_air_passengers, cells + sheet("aeropuertos", {0: ["TABLA 1"]}, workbook=2)
    )
    assert collect_sorted(
        outcome.result, "aeropuerto", "fecha", "pasajeros", "corregido"
    ) == [
        ("rio_nu", parse_date("2019-01"), 1500.0, False),
        ("rio_nu", parse_date("2019-02"), 7.0, True),
    ]
    assert collect_sorted(store.read_report("aeropuertos_sin_tabla")) == [(2,)]
    exported_df = store.read(AIRPORT_SERIES_EXPORT)
    assert collect_sorted(exported_df, "fechas", "valores") == [
        (["2019-01-01", "2019-02-01"], [1500, 7])
    ]


def test_household_sheets_are_parsed_by_header_and_reloaded_independently(run):
    def make_topic_sheet(sheet_number: int, *rows: list) -> list[tuple]:
        headers = ["Ingreso", "Estado del dato", "Semestre", "Trimestre", "Quintil"]
        return sheet("ecv", dict(enumerate([headers, *rows])), sheet_number)

    currency_row = ["$ 1,234", "FINALIZADO", "1°", "x", "3"]
    percent_row = ["12,5%", "FINALIZADO", "2°"]
    run(
        surveys.load_household_topics,
        make_topic_sheet(1, currency_row)
        + make_topic_sheet(2, currency_row)
        + make_topic_sheet(3, currency_row),
    )
    revised_cells = (
        make_topic_sheet(1, percent_row)
        + make_topic_sheet(2, currency_row, percent_row)
        + make_topic_sheet(3, ["1", "EN REVISIÓN"])
    )
    stored_df = run(surveys.load_household_topics, revised_cells).result
    assert collect_sorted(
        stored_df, "hoja", "periodo", "quintil", "medida", "valor"
    ) == [
        (1, "1°", 3, "Ingreso", 1234.0),
        (2, "1°", 3, "Ingreso", 1234.0),
        (2, "2°", None, "Ingreso", 0.125),
    ]


def test_household_rates_require_non_blank_status(spark):
    rows = {
        1: {0: "1/4/2024", 8: "42,5%", 50: "BORRADOR"},
        2: {8: "1%", 50: " "},
        3: {50: "x"},
    }
    rates_df = surveys.parse_household_rates(table(spark, "celdas", sheet("ecv", rows)))
    assert collect_sorted(rates_df, "fila", "fecha", "tasa_empleo") == [
        (1, parse_date("2024-04"), 0.425),
        (3, None, None),
    ]


def test_census_drops_rows_with_missing_or_invalid_values(spark):
    valid_row = ["18.007", "Capital", "1.272,2 hab.", "2", "-2,6%", "4", *["5"] * 31]
    rows = {
        1: valid_row,
        2: valid_row[:-1],
        3: [*valid_row[:-1], "1,2,3"],
        4: ["1,5", *valid_row[1:]],
    }
    indicators_df = parse_census_indicators(
        table(spark, "celdas", sheet("censo", rows))
    )
    actual = collect_sorted(
        indicators_df, "id_departamento", "poblacion_2010", "variacion_relativa"
    )
    assert actual == [(18007, 1272.2, 2.6)]


def test_dashboard_drops_trailing_empty_months_and_reports_invalid_months(run, store):
    rows = {
        1: ["", "ENE-24", "feb-24", "sept-24", "oct-24"],
        2: ["Combustible", "2,9%", "", "1%"],
    }
    outcome = run(load_dashboard_sheet, sheet("semaforo", rows))
    actual = collect_sorted(outcome.result, "fecha", "combustible")
    assert actual == [(parse_date("2024-01"), 0.029), (parse_date("2024-02"), None)]
    assert collect_sorted(store.read_report("semaforo_meses_invalidos")) == [
        (1, 3, "sept-24")
    ]
