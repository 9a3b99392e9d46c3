"""Build the monthly price release from the successive editions of each workbook.

Every stored row records the edition that introduced it. The tables alone therefore show which
editions added rows to both and what data was available as of each edition, so the next run resumes
an interrupted one. Any number of editions is processed in one batch, with one write per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cifrario.operators import sheets
from cifrario.operators.keyed import join_summary
from cifrario.operators.series import VARIATIONS
from cifrario.operators.sheets import EDITION_KEYS
from cifrario.plans.job import Outcome, run_on_empty_store
from cifrario.plans.prices import sheets as workbooks
from cifrario.plans.prices.bulletin import build_headlines, rank_categories
from cifrario.plans.prices.indices import GENERAL_LEVEL
from cifrario.runtime import run_concurrently, stage
from cifrario.sinks.policies import append_editions
from cifrario.sinks.store import Store, Table
from cifrario.sources.inputs import Inputs

_KEY = ["fecha", "id_region", "id_subdivision"]
_CODE_COLUMNS = ["fecha", "id_region", "id_categoria", "id_division", "id_subdivision"]

INDICES = Table("ipc_indices_por_edicion", f"{workbooks.INDICES.schema}, edicion int")
MONTHLY_RATES = Table(
    "ipc_variaciones_por_edicion", f"{workbooks.VARIATIONS.schema}, edicion int"
)
BULLETINS = Table(
    "ipc_boletines",
    "libro_id bigint, edicion int, id_region int, puesto int, fecha date, nombre_mensual string,"
    " var_mensual double, nombre_interanual string, var_interanual double,"
    " nombre_acumulada string, var_acumulada double, periodo string, general_mensual double,"
    " general_interanual double, general_acumulada double",
)


def read_stored_prices(store: Store, workbook: int) -> DataFrame:
    """Read a workbook's released indices in the `ipc_valores` schema, for baskets and deflation."""
    return _to_price_table(store.read(INDICES).filter(col("libro_id") == workbook))


def build_bulletins(
    editions_df: DataFrame, indices_df: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Build the regional rankings and headlines from the indices available as of each edition."""
    versioned_df = indices_df.withColumnRenamed("edicion", "_since")
    as_of_df = join_summary(versioned_df, editions_df, ["libro_id"]).filter(
        "_since <= edicion"
    )
    prices_df = stage(_to_price_table(as_of_df, *EDITION_KEYS))
    headlines_df = build_headlines(
        prices_df.filter(col("id_subdivision") == GENERAL_LEVEL), by=EDITION_KEYS
    ).select(
        *EDITION_KEYS,
        "id_region",
        "periodo",
        *[col(name).alias(name.replace("var_", "general_")) for name in VARIATIONS],
    )
    return rank_categories(prices_df, catalog, by=EDITION_KEYS).join(
        headlines_df, [*EDITION_KEYS, "id_region"], "left"
    )


def publish_prices(inputs: Inputs, store: Store) -> Outcome:
    """Load new price editions and issue a bulletin for each one that added rows to both tables.

    The result contains all bulletins issued so far; the notice contains only those from this run.
    """
    sheet_numbers = workbooks.VARIATION_SHEET, workbooks.INDEX_SHEET
    cells_df = sheets.stage_cells(
        inputs.table("ediciones"), workbooks.KIND, *sheet_numbers
    )
    grid_df = sheets.encode_edition_in_id(cells_df)
    values_df = stage(
        workbooks.parse_block_values(grid_df, inputs.catalog, *sheet_numbers)
    )
    indices_df = sheets.decode_edition_from_id(
        values_df.filter(col("hoja") == workbooks.INDEX_SHEET)
    )
    rates_df = sheets.decode_edition_from_id(
        workbooks.join_variations_to_indices(values_df)
    )
    unknown_labels_df = sheets.decode_edition_from_id(
        workbooks.find_unknown_labels(grid_df, inputs.catalog)
    )
    *loads, _ = run_concurrently(
        lambda: append_editions(
            store, INDICES, indices_df, "libro_id", "edicion", _KEY
        ),
        lambda: append_editions(
            store, MONTHLY_RATES, rates_df, "libro_id", "edicion", _KEY
        ),
        lambda: store.report(
            "ipc_etiquetas_desconocidas_por_edicion", unknown_labels_df
        ),
    )

    def read_editions(table: Table) -> DataFrame:
        return store.read(table).select(*EDITION_KEYS).distinct()

    common_editions_df = read_editions(INDICES).intersect(read_editions(MONTHLY_RATES))
    pending_editions_df = common_editions_df.subtract(read_editions(BULLETINS))
    bulletin_load = store.add(
        BULLETINS,
        build_bulletins(pending_editions_df, store.read(INDICES), inputs.catalog),
    )
    notice_df = store.read_load(bulletin_load)
    return Outcome(
        store.read(BULLETINS),
        [*loads, bulletin_load],
        notice=notice_df,
        signals=[bulletin_load],
    )


def price_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all price bulletins generated from the workbook editions."""
    return run_on_empty_store(publish_prices, spark, data_dir)


def _to_price_table(indices_df: DataFrame, *by: str) -> DataFrame:
    """Convert to the price table schema, keeping the maximum value for duplicate labels or dates."""
    product_id = lit(0).cast("bigint").alias("id_producto")
    return indices_df.groupBy(*by, *_CODE_COLUMNS).agg(
        product_id, F.max("valor").alias("valor")
    )
