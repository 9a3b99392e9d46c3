"""Tests for republished sources (corrected, extended or truncated) and interrupted jobs."""

import itertools
import random
import shutil

import pytest

from cifrario import filesystem
from cifrario.plans import releases
from cifrario.plans.activity.estimator import load_activity
from cifrario.plans.activity.industry import load_provincial_industry
from cifrario.plans.employment.revisions import employment_revisions
from cifrario.plans.fuel.exports import MONTHLY_SERIES_EXPORT, publish_fuel
from cifrario.plans.fuel.sales import load_fuel_sales
from cifrario.plans.prices import release as prices
from cifrario.plans.prices.sheets import load_price_indices
from cifrario.plans.supermarkets.deflation import deflate_turnover
from cifrario.plans.wages.pensionable import load_pensionable_pay
from cifrario.sinks.policies import append_editions
from cifrario.sinks.store import Store, Table
from cifrario.specification import build_expected_sql
from tests.builders import (
    parse_date,
    make_df,
    make_inputs,
    reading,
    collect_sorted,
    sheet,
    table,
)
from tests.comparison import assert_same_rows, connect

PRICE_CATALOG = [
    ("Nivel general", "subdivision", 1, None, None, 1, 1),
    ("Pan", "subdivision", 4, None, None, 2, 3),
    ("General", "categoria", 1),
    ("Alimentos", "categoria", 2),
]
MONTHS = ["2023-10-01", "2023-11-01", "2023-12-01", "2024-01-01"]


def make_price_sheet(sheet_number, general, bread, label="Pan"):
    rows = {0: ["Total nacional", *MONTHS[: len(general)]], 1: [label, *bread]}
    return sheet("ipc", {**rows, 2: ["Nivel general", *general]}, sheet_number)


def make_basket_sheets(*regional_values):
    adult_rows = {
        7 + n: [month, "1", None, "2"]
        for n, month in enumerate(MONTHS[: len(regional_values)])
    }
    region_rows = {
        1 + n: [None, value, value] for n, value in enumerate(regional_values)
    }
    return sheet("canasta", {0: ["Canastas"], **adult_rows}) + sheet(
        "canasta", region_rows, 4
    )


def make_edition(edition, cells):
    return [(workbook, edition, *rest) for workbook, *rest in cells]


def make_general_index_rows(region, **by_month):
    months = {f"{name[1:5]}-{name[5:]}": value for name, value in by_month.items()}
    return [
        (parse_date(month), region, 1, 1, 1, 0, value)
        for month, value in months.items()
    ]


@pytest.fixture
def stopped_before(monkeypatch):
    """Run a job and interrupt it just before it commits a write to the given table."""

    def run(target: Table, job, *args) -> None:
        original_touch = filesystem.touch

        def failing_touch(spark, path):
            if f"/{target.name}/" in path:
                raise InterruptedError
            original_touch(spark, path)

        with monkeypatch.context() as patched, pytest.raises(InterruptedError):
            patched.setattr(filesystem, "touch", failing_touch)
            job(*args)

    return run


def make_provincial_sheet(*statuses):
    rows = {
        2 + n: {0: "ene-2024", 1: f"{n}%", 7: status}
        for n, status in enumerate(statuses)
    }
    return sheet("ipi_provincial", rows)


def make_activity_sheet(num_sectors):
    rows = {row: {2 + n: f"{row}.{n}" for n in range(num_sectors)} for row in (5, 6, 7)}
    return sheet("emae", {**rows, 8: ["Fuente"]})


@pytest.mark.parametrize(
    "job, first, second",
    [
        (
            load_price_indices,
            make_price_sheet(2, "123", "456", label="Pna"),
            make_price_sheet(2, "123", "456")
            + sheet("ipc", {3: ["Nivel general", "7"]}, 2),
        ),
        (
            load_provincial_industry,
            make_provincial_sheet("FINALIZADO", "EN CURSO", "FINALIZADO"),
            make_provincial_sheet("FINALIZADO", "FINALIZADO", "FINALIZADO"),
        ),
        (load_activity, make_activity_sheet(2), make_activity_sheet(3)),
    ],
    ids=["corrected and repeated label", "row finalised late", "new sector"],
)
def test_incremental_load_with_mid_source_inserts_matches_full_load(
    spark, overlapped, job, first, second
):
    def check(job, first, second):
        def load(cells, store):
            return job(make_inputs(spark, celdas=cells, catalogo=PRICE_CATALOG), store)

        store = Store.scratch(spark)
        load(first, store)
        incremental = load(second, store)
        full = load(second, Store.scratch(spark))
        assert incremental.loaded and collect_sorted(
            incremental.result
        ) == collect_sorted(full.result)
        assert not load(first, store).loaded

    overlapped(check)


def test_append_editions_in_batch_matches_sequential_appends(spark, store):
    rng, rows, expected = random.Random(0), [], []
    for group in range(60):
        stored = []
        for edition in sorted(rng.sample(range(20), 6)):
            keys = rng.choices(range(12), k=rng.randrange(9))
            incoming = [(group, edition, key) for key in keys]
            existing_keys = {key for *_, key in stored}
            if len(incoming) > len(stored):
                stored += [row for row in incoming if row[2] not in existing_keys]
            rows += incoming
        expected += stored
    target = Table("editions", "g int, e int, k int")
    incoming = make_df(spark, target.schema, rows)
    for batch_df in incoming.filter("e < 8"), incoming:
        append_editions(store, target, batch_df, "g", "e", ["k"])
    assert collect_sorted(store.read(target)) == sorted(expected)


@pytest.mark.parametrize("unwritten", [prices.MONTHLY_RATES, prices.BULLETINS])
def test_interrupted_price_release_issues_bulletin_exactly_once(
    spark, store, stopped_before, unwritten
):
    general = ["100", "110", "120", "122.868"]
    bread = ["50", "50", "80", "100"]
    # The variation sheet of the second edition lags by one month.
    editions = [
        *make_edition(
            1,
            make_price_sheet(2, general[:2], bread[:2])
            + make_price_sheet(0, "11", "11"),
        ),
        *make_edition(
            2,
            make_price_sheet(2, general[:3], bread[:3])
            + make_price_sheet(0, "11", "11"),
        ),
        *make_edition(
            5, make_price_sheet(2, general, bread) + make_price_sheet(0, "1111", "1111")
        ),
    ]
    inputs = make_inputs(spark, ediciones=editions, catalogo=PRICE_CATALOG)
    stopped_before(unwritten, prices.publish_prices, inputs, store)
    outcome = prices.publish_prices(inputs, store)
    columns = [
        "edicion",
        "puesto",
        "nombre_mensual",
        "var_mensual",
        "periodo",
        "general_acumulada",
    ]
    assert outcome.bulletin_due
    assert collect_sorted(outcome.notice) == collect_sorted(outcome.result)
    assert collect_sorted(outcome.result, *columns) == [
        (1, 1, "General", pytest.approx(10), "Noviembre del 2023", None),
        (1, 2, "Alimentos", 0, "Noviembre del 2023", None),
        (5, 1, "Alimentos", 25, "Enero del 2024", 2.3),
        (5, 2, "General", pytest.approx(2.39), "Enero del 2024", 2.3),
    ]
    turnover_df = table(
        spark, "supermercado_encuesta", [(1, 18, 1, parse_date("2023-12"), 60.0)]
    )
    deflated_df = deflate_turnover(
        turnover_df, prices.read_stored_prices(store, workbook=1)
    )
    assert collect_sorted(deflated_df, "total_facturacion") == [(50,)]


def query_each_edition(connection, source_name, query_name):
    """Run the reference query on each edition and return rows by (workbook, edition), in order."""
    from_clause = f"FROM ediciones WHERE fuente = '{source_name}'"
    editions = connection.sql(
        f"SELECT DISTINCT libro_id, edicion {from_clause} ORDER BY ALL"
    ).fetchall()
    cells_sql = f"SELECT * REPLACE ([libro_id, edicion] AS libro_id) {from_clause}"
    rows = connection.sql(
        f"WITH celdas AS ({cells_sql}) FROM ({build_expected_sql(query_name)})"
    ).fetchall()
    return {key: [row[1:] for row in rows if tuple(row[0]) == key] for key in editions}


def test_price_release_matches_sequential_processing_of_editions(spark, tables):
    expected, connection = [], connect(tables)
    query_names = "price_index_sheet_load", "price_variation_sheet_load"
    query_results = [
        query_each_edition(connection, "ipc", name) for name in query_names
    ]
    for _, keys in itertools.groupby(query_results[0], key=lambda key: key[0]):
        stored = [[], []]
        for key in keys:
            previous_counts = list(map(len, stored))
            for rows, editions in zip(stored, query_results):
                existing_keys = {row[:5] for row in rows}
                if len(editions[key]) > len(rows):
                    rows += [
                        row for row in editions[key] if row[:5] not in existing_keys
                    ]
            if all(len(rows) > count for rows, count in zip(stored, previous_counts)):
                sorted_rows = sorted(
                    stored[0], key=lambda row: (row[5] is not None, row[5] or 0)
                )
                max_per_key = {
                    row[:5]: (*row[:5], 0, row[5]) for row in sorted_rows
                }.values()
                connection.register(
                    "ipc_valores", table(spark, "ipc_valores", max_per_key).toArrow()
                )
                expected += connection.sql(
                    f"""SELECT {key[0]}, {key[1]}, b.*, periodo, h.var_mensual, h.var_interanual,
                      h.var_acumulada
                    FROM ({build_expected_sql("price_category_leaderboards")}) b
                    LEFT JOIN ({build_expected_sql("price_bulletin_headline")}) h
                      ON h.id_region = b.id_region AND id_subdivision = 1"""
                ).fetchall()
    assert expected
    assert_same_rows(prices.price_release(spark, tables).collect(), expected)


def test_employment_revisions_match_sequential_comparison_of_editions(spark, tables):
    expected, last_seen = [], {}
    editions = query_each_edition(connect(tables), "sipa", "employment_sheet_load")
    for (workbook, edition), rows in editions.items():
        for *dimensions, unadjusted, adjusted in rows:
            for measure, value in {"con": unadjusted, "sin": adjusted}.items():
                key = workbook, *dimensions, f"cantidad_{measure}_estacionalidad"
                prev_edition, prev_value = last_seen.get(key, (None, value))
                if prev_value != value:
                    pct_change = (
                        (value / prev_value - 1) * 100
                        if prev_value and value is not None
                        else None
                    )
                    expected.append(
                        (
                            *key[:-1],
                            edition,
                            key[-1],
                            prev_edition,
                            prev_value,
                            value,
                            pct_change,
                        )
                    )
                last_seen[key] = edition, value
    assert expected
    assert_same_rows(employment_revisions(spark, tables).collect(), expected)


def test_late_arriving_prices_backfill_supermarket_release_for_any_region(
    spark, store, tmp_path
):
    rows = {4: {0: "Lejanía"}, 5: {2: "enero", 3: "500"}, 6: {2: "febrero", 3: "660"}}
    catalog_row = ("Lejanía", "bloque", 1, 8, 18)
    base_inputs = {"celdas": sheet("supermercado", rows, 5), "catalogo": [catalog_row]}

    def publish(store, **index_by_month):
        inputs = make_inputs(
            spark,
            ipc_valores=make_general_index_rows(8, **index_by_month),
            **base_inputs,
        )
        return releases.publish_supermarkets(inputs, store)

    assert collect_sorted(
        publish(store, m201701=125.0).result, "total_facturacion"
    ) == [(None,), (400,)]
    backfilled = publish(store, m201701=125.0, m201702=150.0)
    assert collect_sorted(backfilled.result, "total_facturacion") == [(400,), (440,)]

    copied_root = shutil.copytree(
        store.root, tmp_path / "copy", copy_function=shutil.copyfile
    )
    assert not publish(
        Store(spark, str(copied_root)), m201701=125.0, m201702=150.0
    ).loaded


def test_fuel_export_requires_new_rows_and_resumes_after_interruption(spark, store):
    def make_fuel_inputs(*months):
        base_row = {"anio": 2024, "provincia": "Alto Río", "cantidad": 2.5}
        rows = [{**base_row, "fila": n, "mes": month} for n, month in enumerate(months)]
        return make_inputs(
            spark, ventas_combustible=rows, catalogo=[("Alto Río", "provincia", 18)]
        )

    assert not publish_fuel(make_fuel_inputs(13), store).loaded and not store.has(
        MONTHLY_SERIES_EXPORT
    )
    assert publish_fuel(make_fuel_inputs(13, 1, 2), store).bulletin_due
    assert not publish_fuel(make_fuel_inputs(13, 1, 2), store).loaded
    load_fuel_sales(make_fuel_inputs(13, 1, 2, 1), store)
    resumed = publish_fuel(make_fuel_inputs(13, 1, 2, 1), store)
    assert collect_sorted(resumed.result) == [
        (18, [parse_date("2024-01"), parse_date("2024-02")], [5, 2.5])
    ]


def test_pensionable_pay_update_triggers_bulletin_and_reports_late_data(spark, store):
    history = [(1, "ripte", 0, parse_date("2024-01"), 100.0)]
    readings = [
        reading(1, "ripte", "2024-03-01", "101"),
        reading(3, "ripte", "2024-03-03", "120"),
    ]
    load_pensionable_pay(
        make_inputs(spark, series_mensuales=history, lecturas=readings), store
    )

    history += [(1, "ripte", 0, parse_date("2024-02"), 110.0)]
    readings += [
        reading(2, "ripte", "2024-03-02", "110"),
        reading(4, "ripte", "2024-04-01", "130"),
    ]
    updated_inputs = make_inputs(spark, series_mensuales=history, lecturas=readings)
    outcome = load_pensionable_pay(updated_inputs, store)
    assert outcome.bulletin_due and collect_sorted(outcome.result, "valor") == [
        (100,),
        (120,),
        (130,),
    ]
    assert collect_sorted(
        store.read_report("ripte_lecturas_tardias"), "lectura_id"
    ) == [(2,)]
    assert collect_sorted(store.read_report("ripte_meses_ignorados")) == [
        (1, parse_date("2024-02"), 110)
    ]
