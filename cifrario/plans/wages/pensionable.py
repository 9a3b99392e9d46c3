"""Average pensionable pay (RIPTE). The source page shows only the latest value, with no month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from cifrario.functions.display import whole_with_commas
from cifrario.functions.numbers import amount
from cifrario.operators.deadband import apply_deadband
from cifrario.operators.keyed import join_summary, anti_join_null_safe
from cifrario.operators.ordering import last_before, with_prefix_aggregates
from cifrario.operators.reshape import parse_and_filter
from cifrario.operators.series import VARIATIONS, MonthlySeries
from cifrario.plans.job import Outcome, run_on_empty_store
from cifrario.runtime import run_concurrently, stage
from cifrario.sinks.policies import append_new_keys
from cifrario.sinks.store import Store, Table
from cifrario.sources.inputs import Inputs

INDICATOR = "ripte"
# A reading that differs from the last stored value by less than this is a duplicate of that month.
TOLERANCE_CENTS = 199
BULLETIN_MONTHS = 13
_READING_ORDER = ["leido", "lectura_id"]

PENSIONABLE_PAY = Table(
    "ripte",
    "id_area bigint, fecha date, valor double, lectura_id bigint, leido timestamp_ntz",
)


def get_pay_history(series_df: DataFrame) -> DataFrame:
    """Return the deduplicated published monthly values for each area."""
    pay_df = series_df.filter(col("indicador") == INDICATOR)
    return pay_df.select("id_area", "fecha", "valor").distinct()


def derive_new_months(
    stored_df: DataFrame, readings_df: DataFrame, tolerance_cents: int = TOLERANCE_CENTS
) -> DataFrame:
    """Derive a new month for each reading outside the tolerance of the last accepted value.

    Readings up to the last stored one have already been processed and are skipped. An
    area needs a stored value as its baseline.
    """
    reading_key = struct(*_READING_ORDER)
    latest_df = (
        stored_df.groupBy("id_area")
        .agg(
            F.max("fecha").alias("_last_month"),
            max_by("valor", when(isnotnull("valor"), col("fecha"))).alias(
                "_last_value"
            ),
            F.max(when(isnotnull("lectura_id"), reading_key)).alias("_last_reading"),
        )
        .filter("_last_value IS NOT NULL")
    )
    pending_df = (
        join_summary(_parse_amounts(readings_df), latest_df, ["id_area"])
        .filter(isnull("_last_reading") | (reading_key > col("_last_reading")))
        .withColumns({"_cents": _cents("valor"), "_last_cents": _cents("_last_value")})
        .drop("_last_value", "_last_reading")
    )
    changes_df = apply_deadband(
        pending_df,
        "id_area",
        _READING_ORDER,
        "_cents",
        "_last_cents",
        tolerance_cents,
        "_nth",
    )
    month = add_months("_last_month", col("_nth").cast("int")).alias("fecha")
    return changes_df.select("id_area", month, "valor", *_READING_ORDER)


def find_late_readings(stored_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Return readings that would have been accepted but arrived after a later one was stored."""
    published_df = stored_df.filter("lectura_id IS NULL AND valor IS NOT NULL")
    baseline_df = published_df.groupBy("id_area").agg(
        max_by("valor", "fecha").alias("_start")
    )
    accepted_df = stored_df.filter("lectura_id IS NOT NULL").selectExpr(
        "lectura_id", "valor AS _accepted"
    )
    timeline_df = stage(
        _parse_amounts(readings_df).join(accepted_df, "lectura_id", "left")
    )
    filled_df = with_prefix_aggregates(
        timeline_df,
        ["id_area"],
        _READING_ORDER,
        to_date("leido"),
        _level=last_before("_accepted"),
    )
    diff_cents = F.abs(_cents("valor") - coalesce(_cents("_level"), _cents("_start")))
    skipped_df = join_summary(
        filled_df.filter("_accepted IS NULL"), baseline_df, ["id_area"]
    )
    return skipped_df.filter(diff_cents >= TOLERANCE_CENTS).select(
        "id_area", "valor", *_READING_ORDER
    )


def get_latest_months(
    history_df: DataFrame, num_months: int = BULLETIN_MONTHS
) -> DataFrame:
    """Return each area's latest rows (`orden` 1 is newest), with variations over the full series."""
    area_series = MonthlySeries(["id_area"])
    baselines = area_series.by_calendar("valor")._replace(
        previous=area_series.rows_back("valor", 1)
    )
    return (
        history_df.withColumns(
            {"orden": area_series.recency(), **baselines.variations()}
        )
        .filter(col("orden") <= num_months)
        .withColumn("valor_texto", whole_with_commas("valor"))
        .select("id_area", "fecha", "orden", "valor", "valor_texto", *VARIATIONS)
    )


def load_pensionable_pay(inputs: Inputs, store: Store) -> Outcome:
    """Backfill each area once, then append months from readings; the notice lists updated areas.

    Only readings extend a stored area, so a reading skipped as a duplicate is never accepted later.
    Data that cannot be loaded as a result is reported: published months that are missing from a
    stored area or differ in value, and late readings. Only new readings trigger the bulletin.
    """
    history_df = get_pay_history(inputs.table("series_mensuales"))
    readings_df = inputs.table("lecturas")
    is_first_load = not store.has(PENSIONABLE_PAY)
    backfill_df = history_df.withColumns({name: lit(None) for name in _READING_ORDER})
    backfill_load = append_new_keys(store, PENSIONABLE_PAY, backfill_df, ["id_area"])
    incremental_load = store.add(
        PENSIONABLE_PAY, derive_new_months(store.read(PENSIONABLE_PAY), readings_df)
    )
    stored_df = store.read(PENSIONABLE_PAY)
    if not is_first_load:
        ignored_df = anti_join_null_safe(history_df, stored_df, history_df.columns)
        run_concurrently(
            lambda: store.report("ripte_meses_ignorados", ignored_df),
            lambda: store.report(
                "ripte_lecturas_tardias", find_late_readings(stored_df, readings_df)
            ),
        )
    updated_areas_df = store.read_load(incremental_load).select("id_area").distinct()
    return Outcome(
        stored_df.drop("leido"),
        [backfill_load, incremental_load],
        notice=updated_areas_df,
        signals=[incremental_load],
    )


def pensionable_pay_gated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pensionable pay series, extended by one month per accepted reading."""
    return run_on_empty_store(load_pensionable_pay, spark, data_dir)


def pensionable_pay_bulletin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 13 months of pensionable pay, with variations and display text."""
    return get_latest_months(
        get_pay_history(Inputs(spark, data_dir).table("series_mensuales"))
    )


def _parse_amounts(readings_df: DataFrame) -> DataFrame:
    raw_df = readings_df.filter(col("indicador") == INDICATOR).select(
        "id_area", "valor", *_READING_ORDER
    )
    return parse_and_filter(raw_df, "valor", amount("valor")).distinct()


def _cents(col_name: str) -> Column:
    return F.round(col(col_name) * 100)
