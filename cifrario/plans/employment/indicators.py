"""Shares, percent changes and bulletin metrics for registered employment, by economic branch.

Stored values are in thousands. Monthly and yearly changes use lags of one and twelve rows.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    lit,
    month,
    struct,
    try_divide,
    when,
)

from cifrario.functions.display import month_label
from cifrario.functions.numbers import cut_decimals, percent_share
from cifrario.operators.reshape import to_long, to_wide
from cifrario.operators.series import MonthlySeries
from cifrario.plans.census.population import explode_yearly_population
from cifrario.plans.employment.sheets import (
    NATIONAL_PRIVATE,
    NATIONAL_TOTAL,
    PROVINCIAL_PRIVATE,
)
from cifrario.plans.job import Outcome, run_on_empty_store, rebuild_table
from cifrario.sinks.store import Store, Table
from cifrario.sinks.views import publish_view
from cifrario.sources.catalog import (
    HOME_PROVINCE,
    NATION,
    NORTH_EAST_PROVINCES,
    entries,
)
from cifrario.sources.inputs import Inputs
from cifrario.sources.schemas import build_columns_ddl

# The national record types that add up to the total.
RECORD_TYPES = {
    2: "privado",
    3: "publico",
    4: "casas_particulares",
    5: "autonomo",
    6: "monotributo",
    7: "monotributo_social",
}
# Sentinel id_provincia for the regional total.
REGION_TOTAL_CODE = 0
# The years for which the census publishes population estimates.
ESTIMATED_YEARS = range(2010, 2025)

_VARIATION_NAMES = ("vmensual", "vinter", "vacum")
_MONTH_KEY = ["id_rama", "fecha"]
_AREA_COLUMNS = {
    code: f"puestos_{code}" for code in (*NORTH_EAST_PROVINCES, REGION_TOTAL_CODE)
}

NATIONAL_EMPLOYMENT = Table(
    "empleo_nacional",
    "id_rama bigint, fecha date, empleo_total double, "
    + build_columns_ddl(
        "double",
        [
            *[
                f"{prefix}_{name}"
                for prefix in ("empleo", "p")
                for name in RECORD_TYPES.values()
            ],
            *[
                f"{variation}_{name}"
                for name in ("total", "privado")
                for variation in _VARIATION_NAMES
            ],
        ],
    ),
)
REGIONAL_EMPLOYMENT = Table(
    "empleo_regional",
    "id_rama bigint, fecha date, id_provincia int, puestos double, vmensual double,"
    " vinter double, vacum double",
)
JOBS_PER_THOUSAND = Table(
    "puestos_cada_mil",
    "id_rama bigint, id_provincia int, fecha date, poblacion bigint, puestos_cada_mil double",
)


def compute_national_shares(employment: DataFrame) -> DataFrame:
    """Pivot record types and add shares and percent changes, for months with a national total."""
    pivot_columns = {code: f"empleo_{name}" for code, name in RECORD_TYPES.items()}
    monthly_df = to_wide(
        employment.filter(col("id_provincia") == NATION),
        _MONTH_KEY,
        "id_tipo_registro",
        "cantidad_con_estacionalidad",
        {NATIONAL_TOTAL: "empleo_total", **pivot_columns},
        _has_total=bool_or(col("id_tipo_registro") == NATIONAL_TOTAL),
    )
    series = MonthlySeries(["id_rama"])
    metrics = {
        f"p_{name}": percent_share(f"empleo_{name}", "empleo_total")
        for name in RECORD_TYPES.values()
    }
    for name in ("total", "privado"):
        aliases = [f"{variation}_{name}" for variation in _VARIATION_NAMES]
        metrics |= series.by_rows(f"empleo_{name}").variations(aliases)
    return (
        monthly_df.filter("_has_total")
        .drop("_has_total")
        .withColumn("empleo_total", cut_decimals("empleo_total", 3))
        .withColumns(metrics)
    )


def national_headline(employment: DataFrame) -> DataFrame:
    """Return each branch's latest national job count, its changes and shares by record type."""
    series = MonthlySeries(["id_rama"])
    # Totals are in thousands with three decimals, so rounding only removes floating-point error.
    jobs = F.round(col("empleo_total") * 1000).try_cast("bigint")
    job_changes = series.by_rows("puestos").differences(
        ["dif_mensual", "dif_interanual"]
    )
    return (
        compute_national_shares(employment)
        .withColumn("puestos", jobs)
        .withColumns({**job_changes, "_latest": series.is_latest()})
        .filter("_latest")
        .select(
            *_MONTH_KEY,
            month_label("fecha").alias("periodo"),
            "puestos",
            *job_changes,
            col("vmensual_total").alias("var_mensual"),
            col("vinter_total").alias("var_interanual"),
            *[f"p_{name}" for name in RECORD_TYPES.values()],
        )
    )


def compute_regional_variations(employment: DataFrame) -> DataFrame:
    """Compute private jobs and percent changes for each north-eastern province and the region."""
    series = MonthlySeries(["id_rama"])
    metrics_by_area = {
        code: {
            "puestos": jobs_col,
            **series.by_rows(jobs_col).variations(_VARIATION_NAMES),
        }
        for code, jobs_col in _AREA_COLUMNS.items()
    }
    provincial_df = employment.filter(col("id_provincia") != NATION)
    return to_long(
        _pivot_private_jobs(provincial_df), _MONTH_KEY, "id_provincia", metrics_by_area
    )


def build_regional_headline(employment: DataFrame) -> DataFrame:
    """Compute provincial, regional and national changes and shares in the region's latest month."""
    series = MonthlySeries(["id_rama"])
    region_col = _AREA_COLUMNS[REGION_TOTAL_CODE]
    nation_col = f"puestos_{NATION}"
    # Compute the national December baseline before filtering, as the provinces may lack that month.
    monthly_df = (
        _pivot_private_jobs(employment)
        .withColumn("_national_december", series.last_december(nation_col))
        .filter("_has_province")
    )
    baselines = {
        code: series.by_rows(jobs_col) for code, jobs_col in _AREA_COLUMNS.items()
    }
    baselines[NATION] = series.by_rows(nation_col)._replace(
        last_december=col("_national_december")
    )
    shares = {
        code: percent_share(_AREA_COLUMNS[code], region_col)
        for code in NORTH_EAST_PROVINCES
    }
    shares |= {
        REGION_TOTAL_CODE: percent_share(region_col, nation_col),
        NATION: lit(None).cast("double"),
    }
    metrics_by_area = {
        code: {
            "puestos": baseline.value,
            **baseline.differences(),
            "participacion": shares[code],
        }
        for code, baseline in baselines.items()
    }
    flagged_df = monthly_df.withColumn("_latest", series.is_latest())
    latest_df = to_long(
        flagged_df, [*_MONTH_KEY, "_latest"], "id_provincia", metrics_by_area
    ).filter("_latest")
    return latest_df.select(
        "id_rama", "id_provincia", "fecha", *metrics_by_area[NATION]
    )


def find_record_highs(employment: DataFrame) -> DataFrame:
    """Find the peak month of private jobs for the nation and home province, earliest on ties."""
    series_keys = ((NATION, NATIONAL_PRIVATE), (HOME_PROVINCE, PROVINCIAL_PRIVATE))
    jobs_in_thousands = col("cantidad_con_estacionalidad")
    peak = F.min(struct((-jobs_in_thousands).alias("fewest"), "fecha")).alias("_best")
    return (
        employment.filter(f"(id_provincia, id_tipo_registro) IN {series_keys}")
        .filter(
            col("id_provincia").isin(NATION, HOME_PROVINCE)
            & jobs_in_thousands.isNotNull()
        )
        .groupBy("id_rama", "id_provincia")
        .agg(peak)
        .select(
            "id_rama",
            "id_provincia",
            "_best.fecha",
            concat_ws("-", month("_best.fecha"), F.year("_best.fecha")).alias(
                "periodo"
            ),
            (col("_best.fewest") * -1000).alias("puestos"),
        )
    )


def compute_jobs_per_thousand(
    employment: DataFrame, localities: DataFrame
) -> DataFrame:
    """Compute jobs per thousand inhabitants by province, as of 1 January of each year.

    Jobs are seasonally adjusted and summed over all record types.
    """
    year_start_dates = [datetime.date(year, 1, 1) for year in ESTIMATED_YEARS]
    join_keys = ["id_provincia", "fecha"]
    jobs = (
        employment.filter(col("fecha").isin(year_start_dates))
        .select(
            "id_rama", *join_keys, "id_tipo_registro", "cantidad_sin_estacionalidad"
        )
        .distinct()
        .groupBy("id_rama", *join_keys)
        .agg((F.sum("cantidad_sin_estacionalidad") * 1000).alias("puestos"))
    )
    population = explode_yearly_population(
        localities.filter("id_departamento = id_provincia")
    )
    rate = (try_divide("puestos", "poblacion") * 1000).alias("puestos_cada_mil")
    return jobs.join(population, join_keys).select(
        "id_rama", *join_keys, "poblacion", rate
    )


def label_employment(employment: DataFrame, catalog: DataFrame) -> DataFrame:
    """Replace province and record type codes with names, dropping rows with an unknown code."""
    provinces = entries(catalog, "provincia", id_provincia="codigo", provincia="nombre")
    record_types = entries(
        catalog, "registro", id_tipo_registro="codigo", registro="nombre"
    )
    measure_cols = ["cantidad_con_estacionalidad", "cantidad_sin_estacionalidad"]
    return (
        employment.join(provinces, "id_provincia")
        .join(record_types, "id_tipo_registro")
        .select(*_MONTH_KEY, "provincia", "registro", *measure_cols)
    )


def build_national_employment(inputs: Inputs, store: Store) -> Outcome:
    """Rebuild the national employment table."""
    return rebuild_table(
        store,
        NATIONAL_EMPLOYMENT,
        compute_national_shares(inputs.table("sipa_valores")),
    )


def build_regional_employment(inputs: Inputs, store: Store) -> Outcome:
    """Rebuild the regional employment table."""
    return rebuild_table(
        store,
        REGIONAL_EMPLOYMENT,
        compute_regional_variations(inputs.table("sipa_valores")),
    )


def build_jobs_per_thousand(inputs: Inputs, store: Store) -> Outcome:
    """Rebuild the table of jobs per thousand inhabitants."""
    rates = compute_jobs_per_thousand(
        inputs.table("sipa_valores"), inputs.table("localidades")
    )
    return rebuild_table(store, JOBS_PER_THOUSAND, rates)


def employment_national_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national employment by record type, with shares and percent changes."""
    return run_on_empty_store(build_national_employment, spark, data_dir)


def employment_regional_variations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return private jobs and percent changes for the north-eastern provinces and their total."""
    return run_on_empty_store(build_regional_employment, spark, data_dir)


def jobs_per_thousand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered jobs per thousand inhabitants by province and year."""
    return run_on_empty_store(build_jobs_per_thousand, spark, data_dir)


def employment_bulletin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regional table of the employment bulletin."""
    return build_regional_headline(Inputs(spark, data_dir).table("sipa_valores"))


def employment_national_bulletin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national headline metrics of the employment bulletin."""
    return national_headline(Inputs(spark, data_dir).table("sipa_valores"))


def employment_record_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time highs of private employment reported in the bulletin."""
    return find_record_highs(Inputs(spark, data_dir).table("sipa_valores"))


def employment_labelled_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employment with province and record type names, and register it as `vista_empleo`."""
    inputs = Inputs(spark, data_dir)
    labelled = label_employment(inputs.table("sipa_valores"), inputs.catalog)
    return publish_view("vista_empleo", labelled)


def _pivot_private_jobs(employment: DataFrame) -> DataFrame:
    """Pivot by branch and month into `puestos_<code>` columns for provinces, region and nation."""
    is_national = col("id_provincia") == NATION
    private_record_type = when(is_national, NATIONAL_PRIVATE).otherwise(
        PROVINCIAL_PRIVATE
    )
    monthly_df = to_wide(
        employment.filter(col("id_tipo_registro") == private_record_type),
        _MONTH_KEY,
        "id_provincia",
        col("cantidad_con_estacionalidad") * 1000,
        {code: f"puestos_{code}" for code in (*NORTH_EAST_PROVINCES, NATION)},
        _has_province=bool_or(~is_national),
    )
    region_total = sum(col(_AREA_COLUMNS[code]) for code in NORTH_EAST_PROVINCES)
    return monthly_df.withColumn(_AREA_COLUMNS[REGION_TOTAL_CODE], region_total)
