"""Run the regular load jobs in order, keeping a run log so that an interrupted batch can resume."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cifrario.plans.activity import construction, estimator, industry
from cifrario.plans.baskets.sheets import load_baskets
from cifrario.plans.dashboard.indicators import load_dashboard_sheet
from cifrario.plans.employment.sheets import load_employment
from cifrario.plans.expectations.forecasts import load_nowcasts
from cifrario.plans.households.surveys import load_household_topics, load_labour_rates
from cifrario.plans.job import Job, run_job
from cifrario.plans.prices.inflation import load_city_inflation, load_online_inflation
from cifrario.plans.prices.sheets import load_price_indices
from cifrario.plans.transport.air import load_air_passengers
from cifrario.plans.transport.registrations import refresh_registration_years
from cifrario.plans.wages.files import load_minimum_wage, load_wage_index
from cifrario.plans.wages.pensionable import load_pensionable_pay
from cifrario.runtime import staging_scope
from cifrario.sinks.store import Store, Table
from cifrario.sources.inputs import Inputs

logger = logging.getLogger(__name__)

# Jobs in execution order, keyed by the name of the query that returns each job's result.
REGULAR_JOBS: Mapping[str, Job] = {
    "price_index_sheet_load": load_price_indices,
    "employment_sheet_load": load_employment,
    "basket_sheet_load": load_baskets,
    "dashboard_sheet_load": load_dashboard_sheet,
    "pensionable_pay_gated_load": load_pensionable_pay,
    "industry_index_sheet_load": industry.load_national_industry,
    "provincial_industry_sheet_load": industry.load_provincial_industry,
    "minimum_wage_csv_load": load_minimum_wage,
    "vehicle_registrations_year_refresh": refresh_registration_years,
    "activity_sheet_load": estimator.load_activity,
    "labour_survey_load": load_labour_rates,
    "construction_sheet_load": construction.load_construction,
    "expectations_nowcast": load_nowcasts,
    "wage_index_csv_load": load_wage_index,
    "city_inflation_sheet_load": load_city_inflation,
    "online_inflation_page_load": load_online_inflation,
    "household_survey_load": load_household_topics,
    "air_passengers_sheet_load": load_air_passengers,
}

LOADED = "cargado"
NO_DATA = "sin_datos"
FAILED = "error"


def get_run_log_table(run_id: str) -> Table:
    """Return the log table for a run. A retried job's entry supersedes its previous one."""
    schema = "orden int, trabajo string, estado string, filas bigint"
    return Table(f"corridas/{run_id}", schema, key=("trabajo",))


def run_batch(
    inputs: Inputs, store: Store, run_id: str, jobs: Mapping[str, Job] = REGULAR_JOBS
) -> DataFrame:
    """Run `jobs` in order and return the run log; `filas` is the row count of each job's result.

    A failed job is logged and the batch continues. Rerunning with the same `run_id` skips finished
    jobs and retries the rest, which is safe because every job is idempotent.
    """
    log_table = get_run_log_table(run_id)
    finished_jobs = _get_finished_jobs(store, log_table)
    for position, (name, job) in enumerate(jobs.items(), start=1):
        if name in finished_jobs:
            continue
        try:
            with staging_scope():
                row_count = run_job(job, inputs, store, name).result.count()
            status = LOADED if row_count else NO_DATA
        except Exception:
            logger.exception("Job %s failed; the run goes on.", name)
            row_count, status = None, FAILED
        log_entry = {
            "orden": position,
            "trabajo": name,
            "estado": status,
            "filas": row_count,
        }
        log_columns = [lit(value).alias(column) for column, value in log_entry.items()]
        store.add(log_table, store.spark.range(1, numPartitions=1).select(*log_columns))
    return store.read(log_table)


def indicator_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the regular batch against an empty store and return the run log."""
    return run_batch(Inputs(spark, data_dir), Store.scratch(spark), run_id="primera")


def _get_finished_jobs(store: Store, log_table: Table) -> set[str]:
    if not store.has(log_table):
        return set()
    return {
        row.trabajo
        for row in store.read(log_table).filter(col("estado") != FAILED).collect()
    }
