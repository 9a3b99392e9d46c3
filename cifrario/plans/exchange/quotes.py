"""Exchange-rate quotes scraped from web pages. A day may have several readings or none."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, to_date, when

from cifrario.functions.display import signed_percent
from cifrario.functions.numbers import amount, percent_change
from cifrario.operators.asof import join_nearest
from cifrario.operators.keyed import latest_per_key
from cifrario.operators.reshape import parse_and_filter
from cifrario.operators.series import Series
from cifrario.plans.job import Outcome, run_on_empty_store
from cifrario.sinks.policies import upsert_newer
from cifrario.sinks.store import Store, Table
from cifrario.sources.inputs import Inputs

OFFICIAL_MARKET = "oficial"
MARKETS = (OFFICIAL_MARKET, "blue", "mep", "ccl")
# These markets quote a buy and a sell price; the others quote a single value.
TWO_SIDED_MARKETS = (OFFICIAL_MARKET, "blue")
BULLETIN_DAYS = 30

MARKET_KEY = ["id_area", "indicador"]
MARKET_DAY_KEY = [*MARKET_KEY, "fecha"]
READING_ORDER = ["leido", "lectura_id"]

DAILY_QUOTES = Table(
    "cotizaciones",
    "id_area bigint, indicador string, fecha date, compra double, venta double, valor double,"
    " lectura_id bigint, leido timestamp_ntz",
    key=tuple(MARKET_DAY_KEY),
)


def price(side: str) -> Column:
    """Parse the price from `side` (`compra` or `venta`) for two-sided markets, else `valor`."""
    is_two_sided = col("indicador").isin(*TWO_SIDED_MARKETS)
    return when(is_two_sided, amount(side)).otherwise(amount("valor"))


def filter_priced_readings(readings: DataFrame, side: str) -> DataFrame:
    """Return the exchange-rate readings with a positive price, parsed into `precio`."""
    priced_readings = parse_and_filter(
        _filter_exchange_markets(readings), "precio", price(side)
    )
    return priced_readings.filter("precio > 0").select(
        "lectura_id", *MARKET_KEY, "leido", "precio"
    )


def get_closing_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading per area, market and day, even if its price is unparseable."""
    dated_readings = _filter_exchange_markets(readings).withColumn(
        "fecha", to_date("leido")
    )
    return latest_per_key(dated_readings, MARKET_DAY_KEY, READING_ORDER)


def compute_recent_variations(
    readings: DataFrame, days: int = BULLETIN_DAYS
) -> DataFrame:
    """Return closing buy prices and daily changes, starting `days` before the latest reading.

    An unparseable price is treated as unchanged.
    """
    start_date = date_sub(to_date(F.max("leido")), days)
    start_ts = (
        _filter_exchange_markets(readings)
        .agg(start_date.cast("timestamp_ntz"))
        .scalar()
    )
    return (
        get_closing_readings(readings.filter(col("leido") >= start_ts))
        .select(*MARKET_DAY_KEY, price("compra").alias("precio"))
        .withColumn("variacion", Series(MARKET_KEY).padded_change("precio") * 100)
        .withColumn("etiqueta", signed_percent("variacion"))
    )


def compute_gaps_to_official(readings: DataFrame) -> DataFrame:
    """Compute each parallel sell price's percent premium over the official one nearest in time."""
    priced_readings = filter_priced_readings(readings, "venta")
    is_official = col("indicador") == OFFICIAL_MARKET
    official = priced_readings.filter(is_official).select(
        "id_area", "leido", "lectura_id", "precio"
    )
    parallel = priced_readings.filter(~is_official).distinct()
    joined = join_nearest(
        parallel, official, ["id_area"], "leido", to_date("leido"), "oficial"
    )
    return joined.select(
        "lectura_id",
        *MARKET_KEY,
        "precio",
        col("oficial.lectura_id").alias("oficial_id"),
        col("oficial.precio").alias("precio_oficial"),
        percent_change("precio", "oficial.precio").alias("brecha"),
    )


def load_daily_quotes(inputs: Inputs, store: Store) -> Outcome:
    """Upsert each day's closing quote, unless a later reading of that day is stored."""
    amounts = {name: amount(name) for name in ("compra", "venta", "valor")}
    quotes = get_closing_readings(inputs.table("lecturas")).withColumns(amounts)
    load_result = upsert_newer(store, DAILY_QUOTES, quotes, READING_ORDER)
    return Outcome(store.read(DAILY_QUOTES).drop("leido"), [load_result])


def fx_daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one exchange-rate quote per area, market and day."""
    return run_on_empty_store(load_daily_quotes, spark, data_dir)


def fx_bulletin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 30 days of quotes for every market, with signed daily changes."""
    return compute_recent_variations(Inputs(spark, data_dir).table("lecturas"))


def fx_gap_nearest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap between each parallel-market reading and the nearest official quote."""
    return compute_gaps_to_official(Inputs(spark, data_dir).table("lecturas"))


def _filter_exchange_markets(readings: DataFrame) -> DataFrame:
    return readings.filter(col("indicador").isin(*MARKETS))
