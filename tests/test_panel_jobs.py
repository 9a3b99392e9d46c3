"""Tests for jobs over stored panel data, using small synthetic datasets."""

import pytest

from cifrario.plans import registry
from cifrario.plans.census.population import standardise_population
from cifrario.plans.departments import analysis, loads, revisions, views
from cifrario.plans.employment.indicators import build_regional_headline
from cifrario.plans.expectations.forecasts import load_nowcasts
from cifrario.plans.fuel.exports import export_fuel_files
from cifrario.plans.fuel.sales import load_fuel_sales
from cifrario.plans.intake.replica import copy_table
from cifrario.plans.prices.indices import LEGACY_COLUMN_NAMES, copy_prices_to_legacy
from cifrario.plans.prices.inflation import EnteredRates, compute_cumulative_inflation
from cifrario.plans.supermarkets.deflation import (
    HOME_TOTALS_EXPORT,
    build_deflated_turnover,
)
from tests.builders import parse_date, make_df, make_inputs, collect_sorted, table


def make_panel_row(
    row_number, department=1, jobs=None, wage=None, scope="privado", released="2024-02"
):
    return (
        row_number,
        parse_date(released),
        scope,
        parse_date("2023-01"),
        department,
        18,
        "47",
        jobs,
        wage,
    )


def test_wage_load_appends_and_reports_new_rows(spark, store):
    rows = [
        make_panel_row(1, wage=5),
        make_panel_row(2, scope="total"),
        make_panel_row(3, None, wage=-99),
    ]
    loads.load_department_wages(make_inputs(spark, dp_empleo=rows[:2]), store)
    outcome = loads.load_department_wages(make_inputs(spark, dp_empleo=rows), store)
    assert outcome.rows_written == {"salarios_privado": 1, "salarios_total": 0}
    assert outcome.notice.first().linea == (
        "fila: 3, ambito: privado, fecha: 2023-01-01, id_departamento: null, id_provincia: 18,"
        " clae2: 47, salario: 0"
    )
    assert not loads.load_department_wages(
        make_inputs(spark, dp_empleo=rows[2:]), store
    ).loaded


def test_json_records_are_written_one_per_line(spark, store):
    for rows in ([make_panel_row(1)] * 3, [make_panel_row(2, 2**40, -99)]):
        loads.export_json_records(make_inputs(spark, dp_empleo=rows), store)
    [line] = spark.read.text(store.paths(loads.JSON_EXPORT)).collect()
    assert line.value == (
        '{"ambito":"privado","clae2":"47","fecha":"2023-01-01","id_departamento":1099511627776,'
        '"id_provincia":18,"puestos":-99}'
    )


def test_files_are_truncated_by_row_count_when_releases_are_out_of_order(spark):
    rows = [
        make_panel_row(1),
        make_panel_row(2**40, released="2023-05"),
        make_panel_row(3, scope="total"),
    ]
    truncated_df = loads.truncate_files_before_release(
        table(spark, "dp_empleo", rows), parse_date("2024-01")
    )
    assert collect_sorted(truncated_df, "fila") == [(1,)]


def test_merge_records_action_for_each_key(spark, store):
    initial_rows = [
        make_panel_row(1, 1, 5),
        make_panel_row(2, 2, 5),
        make_panel_row(3, 3),
    ]
    batch = [
        make_panel_row(5, 2, 5),
        make_panel_row(6, 2),
        make_panel_row(7, 3),
        make_panel_row(8, 4),
    ]
    batch += [make_panel_row(9, department=None)]
    revisions.merge_revisions(make_inputs(spark, dp_empleo=initial_rows), store)
    merged_df = revisions.merge_revisions(
        make_inputs(spark, dp_empleo=batch), store
    ).result
    assert collect_sorted(merged_df, "id_departamento", "puestos", "accion") == [
        (1, 5, "conservada"),
        (2, None, "actualizada"),
        (3, None, "igual"),
        (4, None, "insertada"),
    ]
    assert collect_sorted(store.read_report("panel_sin_clave"), "fila") == [(9,)]
    assert not revisions.merge_revisions(
        make_inputs(spark, dp_empleo=initial_rows), store
    ).loaded
    revised_df = store.read(revisions.REVISED_PANEL).drop("fila", "entrega")
    assert collect_sorted(revised_df.drop("accion")) == collect_sorted(
        merged_df.drop("accion")
    )
    assert collect_sorted(revised_df.filter("id_departamento = 1"), "accion") == [
        ("insertada",)
    ]


def test_unknown_scope_is_written_to_separate_table(spark, store):
    rows = [make_panel_row(1), make_panel_row(2, scope="../Público")]
    outcome = loads.load_department_jobs(make_inputs(spark, dp_empleo=rows), store)
    assert collect_sorted(outcome.result, "fila", "ambito") == [
        (1, "privado"),
        (2, "../Público"),
    ]
    assert all(name.isidentifier() for name in outcome.rows_written)
    with pytest.raises(ValueError, match="scopes"):
        loads.get_scopes(table(spark, "dp_empleo", rows), max_others=0)


def test_snapshot_is_not_reloaded_when_only_change_is_null_to_zero(spark, store):
    def refresh(*rows):
        return revisions.refresh_snapshot(make_inputs(spark, dp_empleo=rows), store)

    refresh(make_panel_row(1, 1), make_panel_row(2, 2))
    assert not refresh(make_panel_row(2, 2), make_panel_row(3, 1, 0)).loaded
    outcome = refresh(make_panel_row(4, 1, 7))
    assert collect_sorted(outcome.result, "lado", "id_departamento", "puestos") == [
        ("anterior", 1, 0),
        ("anterior", 2, 0),
        ("nueva", 1, 7),
    ]
    assert collect_sorted(
        store.read(revisions.SNAPSHOT), "id_departamento", "puestos"
    ) == [(1, 7)]


@pytest.mark.parametrize("partitions", [1, 20])
def test_sector_ranks_are_independent_of_partition_count(spark, partitions):
    spark = spark.newSession()
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    job_counts = [*range(1, 70), 2**31 - 1] * 3
    rows = [
        make_panel_row(n, (n * 7919 % 211) << 19, jobs)
        for n, jobs in enumerate(job_counts)
    ]
    ranked_df = analysis.compute_sector_shares(table(spark, "dp_empleo", rows))
    expected_order = sorted(
        (-jobs, department) for _, _, _, _, department, _, _, jobs, _ in rows
    )
    assert collect_sorted(
        ranked_df, "rango", "id_departamento", "parte_del_sector"
    ) == [
        (rank, department, pytest.approx(-100 * negated_jobs / sum(job_counts)))
        for rank, (negated_jobs, department) in enumerate(expected_order, 1)
    ]


def test_panel_views_are_queryable_with_sql(spark, small_tables):
    labelled_df = views.department_labelled_views(spark, small_tables)
    for subject, measure in [("puestos", "puestos"), ("salarios", "salario")]:
        for scope in ("privado", "total"):
            actual_df = spark.sql(f"SELECT sum({measure}) FROM vista_{subject}_{scope}")
            expected_df = (
                labelled_df.filter(labelled_df.ambito == scope).groupBy().sum(measure)
            )
            assert collect_sorted(actual_df) == collect_sorted(expected_df)


@pytest.mark.parametrize(
    "query, view",
    [
        ("price_labelled_view", "vista_ipc"),
        ("employment_labelled_view", "vista_empleo"),
        ("census_labelled_view", "vista_censo"),
    ],
)
def test_labelled_query_is_registered_as_view(spark, small_tables, query, view):
    labelled_df = registry.discover_queries()[query](spark, small_tables)
    assert collect_sorted(spark.sql(f"SELECT * FROM {view}")) == collect_sorted(
        labelled_df
    )


def test_fuel_rows_without_valid_month_are_quarantined(spark, store):
    base_row = {
        "anio": 2024,
        "mes": 1,
        "provincia": "Alto Río",
        "cantidad": float("nan"),
    }
    overrides = [
        {},
        {"provincia": "ALTO RÍO"},
        {"provincia": "S/D"},
        {"mes": 13},
        {"anio": None},
    ]
    rows = [
        {**base_row, "fila": n, **override} for n, override in enumerate(overrides, 1)
    ]
    inputs = make_inputs(
        spark, ventas_combustible=rows, catalogo=[("Alto Río", "provincia", 18)]
    )
    stored_df = load_fuel_sales(inputs, store).result
    assert collect_sorted(
        stored_df, "fila", "id_provincia", "provincia_sin_codigo", "cantidad"
    ) == [
        (1, 18, None, None),
        (2, None, "ALTO RÍO", None),
    ]
    assert collect_sorted(store.read_report("combustible_sin_mes"), "fila") == [
        (4,),
        (5,),
    ]


def test_export_replaces_previous_export_and_includes_file_path_per_row(spark, store):
    export_fuel_files(make_inputs(spark, ventas_combustible=[(1, 2020)]), store)
    exported_df = export_fuel_files(
        make_inputs(spark, ventas_combustible=[(2, 2021), (3,)]), store
    ).result
    assert collect_sorted(exported_df, "fila", "anio", "carpeta") == [
        (2, 2021, 2021),
        (3, None, None),
    ]
    assert "/carpeta=2021/" in exported_df.filter("fila = 2").first().archivo


def test_replica_follows_source_schema_changes(spark, store):
    copy_table(store, make_df(spark, "a int", [(1,)]), "replica")
    new_schema_df = make_df(spark, "load string, `b c` double", [("x", None)] * 2)
    outcome = copy_table(store, new_schema_df, "replica")
    assert (outcome.result.columns, collect_sorted(outcome.result)) == (
        ["load", "b c"],
        [("x", None)] * 2,
    )


def test_legacy_copy_uses_legacy_column_names(spark, store):
    legacy_df = copy_prices_to_legacy(make_inputs(spark, ipc_valores=[]), store).result
    assert legacy_df.columns == list(LEGACY_COLUMN_NAMES.values())


def test_manual_rates_override_stored_source(spark):
    stored_rows = [
        (1, "ipc_online", 0, parse_date("2023-01"), 50.0),
        (1, "ipc_nea", 0, parse_date("2024-03"), 1.0),
    ]
    manual_rates = {"ipc_online": EnteredRates(parse_date("2024-01"), [10, 10.0])}
    inflation_df = compute_cumulative_inflation(
        table(spark, "series_mensuales", stored_rows), manual_rates
    )
    assert collect_sorted(inflation_df, "fecha", "ipc_online_acum", "ipc_nea") == [
        (parse_date("2024-01"), pytest.approx(10), None),
        (parse_date("2024-02"), pytest.approx(21), None),
        (parse_date("2024-03"), None, 1.0),
    ]


def test_home_province_deflated_totals_are_exported_in_date_order(spark, store):
    months = [parse_date("2019-01"), parse_date("2018-12"), parse_date("2018-11")]
    turnover = [
        (7, province, 5, month, 300.0) for month in months for province in (18, 22)
    ]
    prices = [(parse_date("2018-12"), 5, 1, 1, 1, 0, 150.0)] * 2
    inputs = make_inputs(spark, supermercado_encuesta=turnover * 2, ipc_valores=prices)
    build_deflated_turnover(inputs, store)
    exported = collect_sorted(
        store.read(HOME_TOTALS_EXPORT), "id_cadena", "fechas", "valores"
    )
    assert exported == [(7, ["2018-12-01", "2019-01-01"], [200.0, None])]


def test_national_december_baseline_is_used_when_missing_for_provinces(spark):
    rows = [
        (1, parse_date("2023-11"), 18, 1, 1.0),
        (1, parse_date("2024-01"), 18, 1, 2.0),
    ]
    rows += [
        (1, parse_date(month), 1, 2, n)
        for n, month in enumerate(["2023-11", "2023-12", "2024-01"])
    ]
    headline_df = build_regional_headline(table(spark, "sipa_valores", rows)).filter(
        "puestos IS NOT NULL"
    )
    assert collect_sorted(
        headline_df, "id_provincia", "dif_mensual", "dif_acumulada"
    ) == [
        (1, 2000.0, 1000.0),
        (18, 1000.0, None),
    ]


def test_month_ahead_forecast_is_replaced_by_next_survey(spark, store):
    def make_survey(first_row_number: int, date: str) -> list[tuple]:
        return [
            (
                first_row_number + n,
                1,
                parse_date(date),
                "Tipo de cambio",
                "$/USD",
                None,
                float(first_row_number + n),
            )
            for n in range(3)
        ]

    def load(forecasts) -> list[tuple]:
        result_df = load_nowcasts(
            make_inputs(spark, expectativas=forecasts), store
        ).result
        return collect_sorted(result_df, "fecha", "valor", "adelanto")

    december = make_survey(10, "2023-12-29")
    assert load(december) == [
        (parse_date("2023-12-29"), 10.0, False),
        (parse_date("2024-01"), 11.0, True),
    ]
    assert load(december + make_survey(20, "2024-01-31"))[1:] == [
        (parse_date("2024-01-31"), 20.0, False),
        (parse_date("2024-02"), 21.0, True),
    ]


def test_z_scores_of_ragged_and_constant_series(spark):
    array_pairs = [
        ([1, 2, 3], [1, 2, 3, 99]),
        ([1, 2], [7, 7]),
        ([1, 2], [5]),
        ([1], None),
        (None, [1]),
    ]
    rows = [(n, "", 2, "", *pair) for n, pair in enumerate(array_pairs)]
    localities_df = table(spark, "localidades", rows)
    scores_df = standardise_population(localities_df).filter("anio = 1")
    assert collect_sorted(scores_df, "id_departamento", "media", "desvio", "z") == [
        (0, 2.0, 1.0, -1.0),
        (1, 7.0, 0.0, None),
        (2, 5.0, None, None),
        (3, None, None, None),
    ]
