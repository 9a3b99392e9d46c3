"""End-to-end jobs that load newly published workbooks and refresh their derived tables.

A derived table is rebuilt only if one of its sources changed since the last build. Changes are
detected from the store rather than the current load, so the next run resumes an interrupted one.
Each workbook is one series of the derived table: its `libro_id` is the branch, chain or area.
The `build_` jobs populate the same derived tables from the stored panels; use only one of the two
approaches per store.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cifrario.functions.display import month_label
from cifrario.operators.keyed import content_digest, latest_per_key
from cifrario.operators.reshape import to_wide
from cifrario.operators.series import VARIATIONS
from cifrario.plans.activity import estimator
from cifrario.plans.baskets import indicators as baskets
from cifrario.plans.baskets.sheets import load_baskets
from cifrario.plans.employment.indicators import (
    NATIONAL_EMPLOYMENT,
    REGIONAL_EMPLOYMENT,
    build_national_employment,
    build_regional_employment,
)
from cifrario.plans.employment.sheets import load_employment
from cifrario.plans.job import Job, Outcome, run_on_empty_store, rebuild_table
from cifrario.plans.prices.indices import get_subdivision_indices
from cifrario.plans.supermarkets.deflation import (
    DEFLATED_TURNOVER,
    HOME_TOTALS_EXPORT,
    build_deflated_turnover,
)
from cifrario.plans.supermarkets.sheets import load_supermarket_turnover
from cifrario.sinks.store import LoadResult, Store, Table
from cifrario.sources.inputs import Inputs
from cifrario.sources.schemas import build_columns_ddl

ACTIVITY_BULLETIN = Table(
    "actividad_boletin",
    "libro_id bigint, sector int, nombre string, fecha date, periodo string, valor double,"
    f" {build_columns_ddl('double', VARIATIONS)}, puesto_mensual int, puesto_interanual int,"
    " puesto_acumulada int, general_mensual double, general_interanual double",
)


def publish_employment(inputs: Inputs, store: Store) -> Outcome:
    """Load the employment workbooks and refresh the national and regional tables.

    The regional table is the job's result.
    """
    ingest_result = load_employment(inputs, store)
    branch_inputs = inputs.replacing(
        sipa_valores=ingest_result.result.withColumnRenamed("libro_id", "id_rama")
    )
    source_states = _get_table_states(store, ingest_result)
    national_result = _run_if_sources_changed(
        build_national_employment,
        branch_inputs,
        store,
        [NATIONAL_EMPLOYMENT],
        source_states,
    )
    regional_result = _run_if_sources_changed(
        build_regional_employment,
        branch_inputs,
        store,
        [REGIONAL_EMPLOYMENT],
        source_states,
    )
    return _combine_step_results(ingest_result, national_result, regional_result)


def publish_supermarkets(inputs: Inputs, store: Store) -> Outcome:
    """Load the supermarket workbooks; deflate and export them if they or the prices changed."""
    ingest_result = load_supermarket_turnover(inputs, store)
    turnover_df = ingest_result.result.withColumnRenamed("libro_id", "id_cadena")
    chain_inputs = inputs.replacing(supermercado_encuesta=turnover_df)
    source_states = [*_get_table_states(store, ingest_result), _get_price_state(inputs)]
    deflation_result = _run_if_sources_changed(
        build_deflated_turnover,
        chain_inputs,
        store,
        [DEFLATED_TURNOVER, HOME_TOTALS_EXPORT],
        source_states,
    )
    return _combine_step_results(ingest_result, deflation_result)


def publish_baskets(inputs: Inputs, store: Store, repair: bool = False) -> Outcome:
    """Load the basket workbooks; rebuild the poverty-line table if they or the prices changed.

    Workbooks whose latest poverty line has no inflation value are repaired automatically.
    """
    missing_inflation_df = baskets.without_inflation(
        store.read(baskets.INDICATORS)
    ).toDF("libro_id")
    ingest_result = load_baskets(inputs, store, repair or missing_inflation_df)

    def build_poverty_lines() -> DataFrame:
        monthly_df = baskets.workbook_months(ingest_result.result)
        return baskets.poverty_lines(monthly_df, inputs.table("ipc_valores"))

    load = store.refresh(
        baskets.INDICATORS,
        build_poverty_lines,
        *_get_table_states(store, ingest_result),
        _get_price_state(inputs),
    )
    return _combine_step_results(ingest_result, Outcome.of(store, load))


def publish_activity(inputs: Inputs, store: Store) -> Outcome:
    """Load the activity workbooks and rank the sectors once both source tables have new rows."""
    ingest_result = estimator.load_activity(inputs, store)
    source_states = _get_table_states(store, ingest_result)
    derived_tables = [ACTIVITY_BULLETIN]
    bulletin_result = _run_if_sources_changed(
        _build_activity_bulletin, inputs, store, derived_tables, source_states, when=all
    )
    return _combine_step_results(ingest_result, bulletin_result)


def employment_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return north-east private employment and its variations, built from each workbook."""
    return run_on_empty_store(publish_employment, spark, data_dir)


def supermarket_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return supermarket turnover at constant prices, built from each workbook."""
    return run_on_empty_store(publish_supermarkets, spark, data_dir)


def basket_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the poverty-line table, including estimated months, built from each workbook."""
    return run_on_empty_store(publish_baskets, spark, data_dir)


def activity_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity bulletin, built from each workbook."""
    return run_on_empty_store(publish_activity, spark, data_dir)


def _get_table_states(store: Store, job_result: Outcome) -> list[str]:
    return [store.state(load.table) for load in job_result.loads]


def _get_price_state(inputs: Inputs) -> str:
    return content_digest(get_subdivision_indices(inputs.table("ipc_valores")))


def _run_if_sources_changed(
    job: Job,
    inputs: Inputs,
    store: Store,
    derived_tables: Sequence[Table],
    source_states: Sequence[str],
    when: Callable[[Iterable[bool]], bool] = any,
) -> Outcome:
    """Run `job` if at least one of `derived_tables` is stale.

    `when` (`any` or `all`) sets how many of `source_states` must have changed since a table's last
    build for it to be stale. The first of `derived_tables` is the job's result.
    """
    if not any(
        when(not store.is_built_from(table, state) for state in source_states)
        for table in derived_tables
    ):
        return Outcome.of(store, LoadResult(derived_tables[0]))
    job_result = job(inputs, store)
    for table in derived_tables:
        store.record_sources(table, *source_states)
    return job_result


def _combine_step_results(*steps: Outcome) -> Outcome:
    """Combine the loads of all steps, taking the result and bulletin signals from the last one.

    This way the bulletin is also triggered when the last step completes an interrupted run.
    """
    loads = [load for step in steps for load in step.loads]
    return Outcome(steps[-1].result, loads, signals=steps[-1].loads)


def _build_activity_bulletin(inputs: Inputs, store: Store) -> Outcome:
    """Rebuild the sector ranking, joined to the latest published economy-wide variations."""
    indices_df = store.read(estimator.SECTOR_INDICES).withColumnRenamed(
        "libro_id", "id_area"
    )
    ranking_df = estimator.rank_sectors(indices_df, inputs.catalog)
    column_names = {
        "variacion_mensual": "general_mensual",
        "variacion_interanual": "general_interanual",
    }
    overall_df = store.read(estimator.OVERALL_VARIATIONS)
    monthly_df = to_wide(
        overall_df, ["libro_id", "fecha"], "medida", "valor", column_names
    )
    bulletin_df = (
        ranking_df.withColumnRenamed("id_area", "libro_id")
        .join(
            latest_per_key(monthly_df, ["libro_id"], ["fecha"]).drop("fecha"),
            "libro_id",
            "left",
        )
        .withColumn("periodo", month_label("fecha"))
    )
    return rebuild_table(store, ACTIVITY_BULLETIN, bulletin_df)
