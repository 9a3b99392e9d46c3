"""Department panel indicators, computed from the latest record per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, try_divide, when, year

from cifrario.functions.numbers import deflated, percent_change, percent_share
from cifrario.operators.ordering import rank_rows
from cifrario.operators.series import MonthlySeries
from cifrario.plans.census.population import explode_yearly_population
from cifrario.plans.departments.panel import PANEL_KEY, get_latest_records
from cifrario.plans.prices.indices import GENERAL_LEVEL, pivot_regional_indices
from cifrario.sources.catalog import entries
from cifrario.sources.inputs import Inputs


def compute_job_variations(panel: DataFrame) -> DataFrame:
    """Compute calendar-based absolute and percent changes in jobs, plus a 12-row percent change."""
    # Put the most selective key first, because the window sort compares it first.
    series = MonthlySeries(["id_departamento", "clae2", "ambito"])
    valid_jobs = when(col("puestos") >= 0, col("puestos")).alias("puestos")
    baselines = series.by_calendar(col("puestos").cast("bigint"))
    row_lag_change = percent_change("puestos", series.rows_back("puestos", 12))
    return (
        get_latest_records(panel)
        .select("ambito", "id_departamento", "clae2", "fecha", valid_jobs)
        .withColumns(
            {
                **baselines.differences(),
                **baselines.variations(),
                "var_12_filas": row_lag_change,
            }
        )
    )


def compute_sector_shares(panel: DataFrame) -> DataFrame:
    """Compute each department's share and rank in a sector, and the sector's share of its jobs.

    A department has at most one row per sector and month, so it fits in a window partition.
    A sector has one row per department, which is unbounded, so large sectors are
    range-partitioned by job count and department for ranking.
    """
    sector_keys = ["ambito", "fecha", "clae2"]
    department_keys = ["id_departamento", "fecha", "ambito"]
    jobs = get_latest_records(panel).filter("puestos > 0").select(*PANEL_KEY, "puestos")
    order_by = [-col("puestos"), col("id_departamento")]
    department_total = F.sum("puestos").over(Window.partitionBy(*department_keys))
    return rank_rows(
        jobs, sector_keys, order_by, "rango", {"_sector_total": "puestos"}, panel
    ).select(
        *sector_keys,
        "id_departamento",
        "puestos",
        percent_share("puestos", "_sector_total").alias("parte_del_sector"),
        percent_share("puestos", department_total).alias("parte_del_departamento"),
        "rango",
    )


def compute_jobs_per_thousand(panel: DataFrame, localities: DataFrame) -> DataFrame:
    """Compute monthly jobs per thousand inhabitants by department, using that year's population."""
    non_negative_jobs = greatest("puestos", lit(0))
    rate = try_divide(col("puestos") * 1000.0, "poblacion").alias("puestos_cada_mil")
    return (
        get_latest_records(panel.filter("ambito = 'total'"))
        .groupBy("id_departamento", "fecha")
        .agg(F.sum(non_negative_jobs).alias("puestos"))
        .withColumn("anio", year("fecha"))
        .join(
            explode_yearly_population(localities).drop("fecha"),
            ["id_departamento", "anio"],
        )
        .select(
            "id_departamento", "fecha", "id_provincia", "puestos", "poblacion", rate
        )
    )


def compute_real_wages(
    panel: DataFrame, prices: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute each province's job-weighted mean wage, deflated by its region's general index."""
    provinces = entries(catalog, "provincia", "id_region", id_provincia="codigo")
    payroll = F.sum(col("puestos").cast("double") * col("w_mean"))
    keys = ["ambito", "id_provincia"]
    real_wage = deflated("salario", "indice").alias("salario_real")
    prior_year_wage = MonthlySeries(keys).months_back("salario_real", 12)
    return (
        get_latest_records(panel)
        .filter("puestos > 0 AND w_mean > 0")
        .groupBy(*keys, "fecha")
        .agg(
            F.sum("puestos").alias("puestos"),
            (payroll / F.sum("puestos")).alias("salario"),
        )
        .join(provinces, "id_provincia")
        .join(
            pivot_regional_indices(prices, {GENERAL_LEVEL: "indice"}),
            ["id_region", "fecha"],
            "left",
        )
        .select(*keys, "fecha", "puestos", "salario", real_wage)
        .withColumn(
            "var_real_interanual", percent_change("salario_real", prior_year_wage)
        )
    )


def panel_variations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly, yearly and year-to-date changes in jobs by department and sector."""
    return compute_job_variations(Inputs(spark, data_dir).table("dp_empleo"))


def sector_share_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return department shares and ranks by sector, and sector shares by department."""
    return compute_sector_shares(Inputs(spark, data_dir).table("dp_empleo"))


def department_jobs_per_thousand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jobs per thousand inhabitants by department and month."""
    inputs = Inputs(spark, data_dir)
    return compute_jobs_per_thousand(
        inputs.table("dp_empleo"), inputs.table("localidades")
    )


def real_wages_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean wages by province in constant prices, with their real year-over-year change."""
    inputs = Inputs(spark, data_dir)
    return compute_real_wages(
        inputs.table("dp_empleo"), inputs.table("ipc_valores"), inputs.catalog
    )
