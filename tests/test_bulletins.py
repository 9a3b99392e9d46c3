"""Check published figures against hand-computed values on small synthetic datasets."""

import pytest

from cifrario.plans.activity import industry
from cifrario.plans.activity.estimator import rank_sectors
from cifrario.plans.dashboard.indicators import compute_dashboard
from cifrario.plans.departments.analysis import compute_real_wages
from cifrario.plans.employment.indicators import (
    national_headline,
    compute_national_shares,
    find_record_highs,
)
from cifrario.plans.exchange.quotes import compute_recent_variations
from cifrario.plans.expectations import forecasts
from cifrario.plans.prices.bulletin import (
    build_headlines,
    rank_categories,
    compute_variation_history,
)
from cifrario.plans.prices.indices import compute_national_composite
from cifrario.plans.supermarkets.analysis import compute_cost_of_living_correlations
from cifrario.plans.wages.files import minimum_wage_bulletin
from tests.builders import parse_date, make_download, make_df, reading, table
from tests.comparison import assert_same_rows

VARIATION_COLUMNS = ["var_mensual", "var_interanual", "var_acumulada"]


def price(month, value, region=5, codes=(1, 1, 1), product=0):
    return (parse_date(month), region, *codes, product, value)


def jobs(month, thousands, province=1, kind=8, branch=1):
    return (branch, parse_date(month), province, kind, thousands)


def assert_column_values(df, columns, *expected):
    assert_same_rows(df.select(*columns).collect(), expected)


def test_headline_truncates_and_history_floors_variations(spark):
    index_by_month = {
        "2023-03": 50.0,
        "2023-12": 0.0,
        "2024-02": 100.0,
        "2024-03": 97.61,
    }
    prices_df = table(
        spark, "ipc_valores", [price(*item) for item in index_by_month.items()] * 2
    )
    expected_headline = ("Marzo del 2024", -2.3, 95.2, None)
    assert_column_values(
        build_headlines(prices_df), ["periodo", *VARIATION_COLUMNS], expected_headline
    )
    assert_column_values(
        compute_variation_history(prices_df).filter("fecha > '2024-01-01'"),
        ["fecha", "valor", *VARIATION_COLUMNS],
        (parse_date("2024-01-31"), 0.0, None, None, None),
        (parse_date("2024-02-29"), 100.0, None, None, None),
        (parse_date("2024-03-31"), 97.61, -2.4, 95.2, None),
    )


def test_rankings_break_ties_by_category_and_sort_nulls_last(spark):
    values = {
        1: (None, 100.0, 150.0),
        2: (75.0, 100.0, 150.0),
        3: (160.0, 100.0, 200.0),
    }
    rows = [
        price(month, value, codes=(code, code, code))
        for code, category_values in values.items()
        for month, value in zip(["2023-01", "2023-12", "2024-01"], category_values)
    ]
    rows += [price("2024-01", 1.0, codes=(3, 3, 9)), price("2024-05", 1.0, product=7)]
    catalog_df = table(
        spark, "catalogo", [(name, "categoria", n) for n, name in enumerate("ABC", 1)]
    )
    assert_column_values(
        rank_categories(table(spark, "ipc_valores", rows), catalog_df),
        [
            "puesto",
            "nombre_mensual",
            "var_mensual",
            "nombre_interanual",
            "var_interanual",
        ],
        (1, "C", 100.0, "B", 100.0),
        (2, "A", 50.0, "C", 25.0),
        (3, "B", 50.0, "A", None),
    )


def test_national_composite_weights_non_null_regions(spark):
    values = {1: 999.0, 2: 100.0, 3: 200.0, 4: None}
    rows = [price("2024-01", value, region) for region, value in values.items()] * 2
    composite_df = compute_national_composite(table(spark, "ipc_valores", rows))
    assert_column_values(composite_df, ["valor", "regiones"], (44.7 + 68.4, 2))


def test_activity_ranking_uses_latest_row_per_sector(spark):
    values = [(1, "2023-12", 100.0), (1, "2024-02", 110.0)]
    values += [(2, "2023-11", 80.0), (2, "2023-12", 100.0)]
    rows = [
        (1, "emae", sector, parse_date(month), value) for sector, month, value in values
    ]
    catalog_df = table(
        spark, "catalogo", [("Pesca", "actividad", 1), ("Minas", "actividad", 2)]
    )
    assert_column_values(
        rank_sectors(table(spark, "series_mensuales", rows), catalog_df),
        [
            "nombre",
            *VARIATION_COLUMNS,
            "puesto_mensual",
            "puesto_interanual",
            "puesto_acumulada",
        ],
        ("Pesca", 10.0, None, 10.0, 2, 1, 1),
        ("Minas", 25.0, None, 0.0, 1, 2, 2),
    )


def test_national_employment_shares_and_headline(spark):
    rows = [
        jobs("2023-12", 160.0),
        jobs("2024-01", 200.0009),
        jobs("2024-01", 50.0, kind=2),
    ]
    employment_df = table(spark, "sipa_valores", [*rows, jobs("2024-02", 70.0, kind=2)])
    assert_column_values(
        compute_national_shares(employment_df),
        ["fecha", "empleo_total", "p_privado", "vmensual_total", "vacum_total"],
        (parse_date("2023-12"), 160.0, None, None, None),
        (parse_date("2024-01"), 200.0, 25.0, 25.0, 25.0),
    )
    columns = ["periodo", "puestos", "dif_mensual", "dif_interanual"]
    assert_column_values(
        national_headline(employment_df),
        columns,
        ("Enero del 2024", 200_000, 40_000, None),
    )


def test_record_high_breaks_ties_by_earliest_month(spark):
    national_jobs = {"2023-01": None, "2023-03": 7.25, "2023-11": 7.25, "2024-01": 7.0}
    rows = [jobs(month, value, kind=2) for month, value in national_jobs.items()]
    rows += [jobs("2023-10", 0.0, 18, 1), jobs("2023-05", None, 18, 1, branch=2)]
    rows += [
        jobs("2023-01", 99.0),
        jobs("2023-01", 99.0, 22, 1),
        jobs("2023-01", 99.0, 18, 2),
    ]
    assert_column_values(
        find_record_highs(table(spark, "sipa_valores", rows * 2)),
        ["*"],
        (1, 1, parse_date("2023-03"), "3-2023", 7250.0),
        (1, 18, parse_date("2023-10"), "10-2023", 0.0),
    )


def test_real_wages_weight_departments_by_job_count(spark):
    records = [("2023-01", 1, 1, 100), ("2023-01", 2, 3, 500)]
    records += [("2024-01", 1, 1, 9), ("2024-01", 1, 2, 1000), ("2024-01", 2, -99, 7)]
    rows = [
        (
            n,
            parse_date(month),
            "total",
            parse_date(month),
            department,
            18,
            "47",
            job_count,
            wage,
        )
        for n, (month, department, job_count, wage) in enumerate(records)
    ]
    prices_df = table(
        spark, "ipc_valores", [price("2023-01", 100.0, 8), price("2024-01", 200.0, 8)]
    )
    catalog_df = table(spark, "catalogo", [("Alto Río", "provincia", 18, 8)])
    assert_column_values(
        compute_real_wages(table(spark, "dp_empleo", rows), prices_df, catalog_df),
        ["puestos", "salario", "salario_real", "var_real_interanual"],
        (4, 400.0, 400.0, None),
        (2, 1000.0, 500.0, 25.0),
    )


def test_dashboard_computes_year_over_year_change_per_indicator(spark):
    sales = [(2023, 10.0), (2024, 4.0), (2024, 1.0), (2024, float("nan"))]
    fuel = [
        {"anio": year, "mes": 1, "provincia": "Alto Río", "cantidad": n}
        for year, n in sales
    ]
    turnover = [
        (1, 18, 5, parse_date("2023-01"), 100.0),
        (1, 18, 5, parse_date("2024-01"), 300.0),
    ]
    dashboard_df = compute_dashboard(
        table(spark, "ventas_combustible", fuel),
        table(spark, "supermercado_encuesta", turnover * 2),
        table(spark, "ipc_valores", [price("2023-01", 100.0), price("2024-01", 200.0)]),
        table(
            spark,
            "sipa_valores",
            [jobs("2024-01", 1.5, 18, 1, branch) for branch in (1, 2)],
        ),
        table(spark, "catalogo", [("Alto Río", "provincia", 18)]),
    )
    assert_column_values(
        dashboard_df.filter("year(fecha) = 2024"),
        ["indicador", "valor", "var_interanual"],
        ("combustible", 5.0, -0.5),
        ("supermercados", 150.0, 0.5),
        ("empleo", 3000.0, None),
    )


def test_forecast_errors_use_first_published_value(spark):
    records = [("2024-01-10", "2024-01-31", 12.0), ("2024-01-10", "2024-01-31", 10.0)]
    records += [("2024-01-10", "2024-02-29", 25.0), ("2024-02-09", "2024-02-29", 16.0)]
    rows = [
        (n, 1, parse_date(issued_on), *forecasts.SERIES["ipc"], *rest)
        for n, (issued_on, *rest) in enumerate(records)
    ]
    index_by_month = {"2023-12": 100.0, "2024-01": 110.0, "2024-02": 132.0}
    prices_df = table(
        spark,
        "ipc_valores",
        [price(*item, region=1) for item in index_by_month.items()],
    )
    assert_column_values(
        forecasts.compute_forecast_errors(
            table(spark, "expectativas", rows), prices_df
        ),
        ["horizonte", "pronosticos", "sesgo", "error_absoluto"],
        (0, 2, -1.0, 3.0),
        (1, 1, 5.0, 5.0),
    )


def test_exchange_variations_forward_fill_unparseable_price(spark):
    raw_quotes = {"01-01 10": "1", "03-01 10": "7", "03-01 18": "$ 1.000,00"}
    raw_quotes |= {"03-02 10": "s/c", "03-05 10": "950"}
    rows = [
        reading(n, "blue", f"2024-{read_at}:00", text)
        for n, (read_at, text) in enumerate(raw_quotes.items())
    ]
    assert_column_values(
        compute_recent_variations(table(spark, "lecturas", rows)),
        ["fecha", "precio", "variacion"],
        (parse_date("2024-03-01"), 1000.0, None),
        (parse_date("2024-03-02"), None, 0.0),
        (parse_date("2024-03-05"), 950.0, -5.0),
    )


def test_industry_bulletin_dates_each_metric_independently(spark):
    def make_stored_df(kind, month, **values):
        return make_df(
            spark, kind.schema, [{"libro_id": 1, "fecha": parse_date(month), **values}]
        )

    headline_df = industry.build_national_headline(
        make_stored_df(
            industry.INDICES, "2024-03", textil=90.0, var_mensual_textil=0.25
        ),
        make_stored_df(industry.YEARLY_VARIATIONS, "2024-02", textil=-0.5),
        make_stored_df(industry.CUMULATIVE_VARIATIONS, "2024-01", textil=3.0),
    )
    assert_column_values(
        headline_df.filter("rama = 'textil'"),
        ["fecha_indice", "fecha", "fecha_acumulada", "indice", *VARIATION_COLUMNS],
        (
            parse_date("2024-03"),
            parse_date("2024-02"),
            parse_date("2024-01"),
            90.0,
            25.0,
            -50.0,
            3.0,
        ),
    )
    provincial_df = make_stored_df(
        industry.PROVINCIAL_VARIATIONS, "2023-09", fila=2, var_textil=-0.0325
    )
    textile_df = industry.build_provincial_headline(provincial_df).filter(
        "rama = 'textil'"
    )
    assert_column_values(
        textile_df, ["periodo", "etiqueta"], ("Septiembre del 2023", "-3.25%")
    )


def test_minimum_wage_bulletin_reports_latest_variations(spark, tmp_path):
    wage_by_month = {"2023-02": 100, "2023-12": 150, "2024-01": 200, "2024-02": 300}
    content = "\n".join(
        ["fecha,mes,dia,hora", *(f"{m}-01,{v},1,1" for m, v in wage_by_month.items())]
    )
    downloads_df = table(
        spark, "descargas", [make_download(1, "salario_minimo", content)]
    )
    downloads_df.write.parquet(f"{tmp_path}/descargas.parquet")
    bulletin_df = minimum_wage_bulletin(spark, str(tmp_path))
    assert_column_values(
        bulletin_df,
        ["periodo", *VARIATION_COLUMNS],
        ("Febrero del 2024", 50.0, 200.0, 100.0),
    )


def test_correlation_is_null_for_constant_growth_benchmark(spark):
    months = ["2024-01", "2024-02", "2024-03", "2024-04"]
    constant_growth = [
        (1, "cba_nea", 0, parse_date(m), v)
        for m, v in zip(months, [100.0, 110.0, 121.0, 133.1])
    ]
    price_index = [price(*pair) for pair in zip(months, [100.0, 110.0, 132.0, 132.0])]
    turnover = [
        (1, 18, 5, parse_date(m), v)
        for m, v in zip(months, [100.0, 120.0, 168.0, 168.0])
    ]
    correlations_df = compute_cost_of_living_correlations(
        table(spark, "supermercado_encuesta", turnover),
        table(spark, "series_mensuales", constant_growth),
        table(spark, "ipc_valores", price_index),
    )
    stats = {
        row.referente: (row.correlacion, row.pendiente)
        for row in correlations_df.collect()
    }
    assert stats == {"cba_nea": (None, None), "ipc_nea": pytest.approx((1, 2))}
