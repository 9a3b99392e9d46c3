"""Expose the stored panels to SQL users, with seven views that resolve codes to labels."""

from __future__ import annotations

import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cifrario.operators.reshape import stack
from cifrario.plans.census.population import explode_yearly_population
from cifrario.plans.departments.loads import JOBS, WAGES
from cifrario.plans.departments.panel import SCOPES, loaded_jobs, loaded_wage
from cifrario.plans.job import Outcome
from cifrario.plans.warehouse.keys import (
    CATALOG,
    LOCALITIES,
    SECTOR_CODE_SQL,
    load_dictionaries,
)
from cifrario.runtime import run_concurrently, stage
from cifrario.sinks.policies import append_new_keys
from cifrario.sinks.store import Store, Table
from cifrario.sinks.warehouse import Warehouse
from cifrario.sources.inputs import Inputs
from cifrario.sources.schemas import SCHEMAS


class PanelSpec(NamedTuple):
    """A panel's stored `table`, its key columns (`identity`) and the SQL template of its `view`."""

    table: Table
    identity: tuple[str, ...]
    view: str
    measure: str
    zone: str = "provincia"


CENSUS_VIEW_SQL = """
SELECT f.id_departamento, fecha, p.nombre AS provincia, nombre_departamento AS departamento,
  poblacion
FROM {facts} f
JOIN {localities} l ON l.id_departamento = f.id_departamento AND l.id_departamento <> l.id_provincia
JOIN {catalog} p ON p.dominio = 'provincia' AND p.codigo = l.id_provincia
"""
EMPLOYMENT_VIEW_SQL = """
SELECT id_rama, fecha, p.nombre AS provincia, r.nombre AS registro,
  cantidad_con_estacionalidad, cantidad_sin_estacionalidad
FROM {facts} f
JOIN {catalog} p ON p.dominio = 'provincia' AND p.codigo = f.id_provincia
JOIN {catalog} r ON r.dominio = 'registro' AND r.codigo = f.id_tipo_registro
"""
PRICES_VIEW_SQL = """
SELECT fecha, r.nombre AS region, c.nombre AS categoria, d.nombre AS division,
  s.nombre AS subdivision, id_producto, valor
FROM {facts} f
JOIN {catalog} r ON r.dominio = 'region' AND r.codigo = f.id_region
JOIN {catalog} c ON c.dominio = 'categoria' AND c.codigo = f.id_categoria
JOIN {catalog} d ON d.dominio = 'division' AND d.codigo = f.id_division
JOIN {catalog} s ON s.dominio = 'subdivision' AND s.codigo = f.id_subdivision
"""
DEPARTMENTS_VIEW_SQL = """
SELECT fila, fecha, p.nombre AS provincia, nombre_departamento AS localidad, s.nombre AS sector,
  {measure}
FROM {facts} f
JOIN {localities} l ON l.id_departamento = f.id_departamento
JOIN {catalog} p ON p.dominio = 'provincia' AND p.codigo = l.id_provincia
JOIN {catalog} s ON s.dominio = 'sector' AND s.codigo = {sector_code}
"""

# Each panel is exposed as the view `vista_<name>`.
PANELS = {
    "censo": PanelSpec(
        Table("panel_censo", "id_departamento bigint, fecha date, poblacion bigint"),
        ("id_departamento", "fecha"),
        CENSUS_VIEW_SQL,
        "poblacion",
    ),
    "sipa": PanelSpec(
        Table("panel_sipa", SCHEMAS["sipa_valores"]),
        ("id_rama", "fecha", "id_provincia", "id_tipo_registro"),
        EMPLOYMENT_VIEW_SQL,
        "cantidad_con_estacionalidad",
    ),
    "ipc_valores": PanelSpec(
        Table("panel_ipc", SCHEMAS["ipc_valores"]),
        ("fecha", "id_region", "id_subdivision", "id_producto"),
        PRICES_VIEW_SQL,
        "valor",
        zone="region",
    ),
    **{
        f"{measure}_{scope}": PanelSpec(
            Table(f"panel_{measure}_{scope}", spec.schema),
            ("fila",),
            DEPARTMENTS_VIEW_SQL,
            measure,
        )
        for measure, spec in {"puestos": JOBS, "salario": WAGES}.items()
        for scope in SCOPES
    },
}
# The first load in `warehouse_sql_views` covers only the months before this date.
SECOND_LOAD_START = datetime.date(2023, 7, 1)


def load_warehouse(
    inputs: Inputs, store: Store, row_filter: Column | str = "true"
) -> Outcome:
    """Append new rows to the seven panels, and define their views if `store` is a `Warehouse`.

    A row is new if its key is not stored yet, so late rows are accepted and duplicates in a batch
    are all appended. `row_filter` restricts the source rows. Of the department files, only the
    private and total scopes have panels.
    """
    dimensions = load_dictionaries(inputs, store)
    append_actions = [
        partial(
            append_new_keys,
            store,
            PANELS[name].table,
            df.filter(row_filter),
            PANELS[name].identity,
        )
        for name, df in _offered(inputs).items()
    ]
    loads = [*dimensions.loads, *run_concurrently(*append_actions)]
    if isinstance(store, Warehouse):
        define_views(store)
    return Outcome(dimensions.result, loads, dimensions.counts)


def define_views(warehouse: Warehouse) -> list[str]:
    """Sync the Spark catalog with the stored tables and return the names of newly created views."""
    tables = [CATALOG, LOCALITIES, *(panel.table for panel in PANELS.values())]
    run_concurrently(*[partial(warehouse.register, table) for table in tables])

    def render_view_sql(panel: PanelSpec) -> str:
        return panel.view.format(
            facts=warehouse.sql_name(panel.table.name),
            catalog=warehouse.sql_name(CATALOG.name),
            localities=warehouse.sql_name(LOCALITIES.name),
            measure=panel.measure,
            sector_code=SECTOR_CODE_SQL,
        )

    queries = {
        f"vista_{name}": render_view_sql(panel) for name, panel in PANELS.items()
    }
    return [view for view, sql in queries.items() if warehouse.define_view(view, sql)]


def summarize_views(warehouse: Warehouse) -> DataFrame:
    """Return the current row count and average measure of each view, by zone and year."""
    return stack(
        warehouse.spark.sql(
            f"SELECT '{name}' AS vista, {panel.zone} AS zona, year(fecha) AS anio,"
            f" count(*) AS filas, avg({panel.measure}) AS promedio"
            f" FROM {warehouse.sql_name(f'vista_{name}')} GROUP BY ALL"
        )
        for name, panel in PANELS.items()
    )


def warehouse_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the seven views by zone and year, before and after an incremental load."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    is_before_cutoff = (col("fecha") < SECOND_LOAD_START).eqNullSafe(True)
    snapshots = []
    for load_number, row_filter in enumerate(
        [is_before_cutoff, ~is_before_cutoff], start=1
    ):
        load_warehouse(inputs, warehouse, row_filter)
        snapshots.append(
            stage(
                summarize_views(warehouse).select(lit(load_number).alias("carga"), "*")
            )
        )
    return stack(snapshots)


def _offered(inputs: Inputs) -> dict[str, DataFrame]:
    measure_cols = {"puestos": loaded_jobs(), "salario": loaded_wage()}
    departments_df = inputs.table("dp_empleo").withColumns(measure_cols)
    return {
        "censo": explode_yearly_population(inputs.table("localidades")),
        "sipa": inputs.table("sipa_valores"),
        "ipc_valores": inputs.table("ipc_valores"),
        **{
            f"{measure}_{scope}": departments_df.filter(col("ambito") == scope)
            for measure in measure_cols
            for scope in SCOPES
        },
    }
