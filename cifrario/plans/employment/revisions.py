"""Detect revisions to published values across editions of the employment workbooks.

The regular load only ingests workbooks that have grown, so in-place updates are detected here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cifrario.functions.numbers import percent_change
from cifrario.operators import sheets
from cifrario.operators.reshape import to_long
from cifrario.operators.series import Series
from cifrario.plans.employment.sheets import parse_registered_employment
from cifrario.sources.inputs import Inputs

_RECORD_KEY = ["libro_id", "fecha", "id_provincia", "id_tipo_registro"]
_MEASURES = ("cantidad_con_estacionalidad", "cantidad_sin_estacionalidad")


def find_revised_values(editions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return values that differ from the previous edition with that month, and the percent change.

    A value that becomes unparseable, or parseable, counts as revised with a null percent change.
    """
    parsed = parse_registered_employment(sheets.encode_edition_in_id(editions), catalog)
    history = Series(_RECORD_KEY, "edicion")
    columns_by_measure = {
        name: {
            "edicion_anterior": history.rows_back("edicion", 1),
            "valor_anterior": history.rows_back(name, 1),
            "valor": name,
        }
        for name in _MEASURES
    }
    return (
        to_long(
            sheets.decode_edition_from_id(parsed),
            [*_RECORD_KEY, "edicion"],
            "medida",
            columns_by_measure,
        )
        .filter("edicion_anterior IS NOT NULL AND NOT valor <=> valor_anterior")
        .withColumn("revision", percent_change("valor", "valor_anterior"))
    )


def employment_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every revised employment value alongside its previous value."""
    inputs = Inputs(spark, data_dir)
    return find_revised_values(inputs.table("ediciones"), inputs.catalog)
