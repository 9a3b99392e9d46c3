"""Generate a copy of the sample tables with extra data quality issues. All injected text is synthetic."""

from __future__ import annotations

import datetime
import random
import re
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cifrario.sources.schemas import SCHEMAS, SUPERMARKET_AMOUNTS

# Nullable columns per table, and the tables that may contain duplicate rows.
NULLABLE_COLUMNS = {
    "celdas": ["valor"],
    "descargas": ["anio", "contenido"],
    "dp_empleo": ["id_departamento", "id_provincia", "clae2", "puestos", "w_mean"],
    "expectativas": ["periodo", "mediana"],
    "ipc_valores": ["valor"],
    "lecturas": ["compra", "venta", "valor"],
    "localidades": ["nombre_departamento", "nombre_provincia", "anios", "poblacion"],
    "series_mensuales": ["valor"],
    "sipa_valores": ["cantidad_con_estacionalidad", "cantidad_sin_estacionalidad"],
    "supermercado_encuesta": SUPERMARKET_AMOUNTS,
    "ventas_combustible": [
        "anio",
        "mes",
        "empresa",
        "producto",
        "unidad",
        "provincia",
        "cantidad",
    ],
}
TABLES_WITH_DUPLICATES = {
    "celdas",
    "ipc_valores",
    "lecturas",
    "series_mensuales",
    "sipa_valores",
}
TABLES_WITH_DUPLICATES |= {"supermercado_encuesta"}
# ID columns remapped to sparse values beyond the 32-bit range, so that ordered groups span many chunks.
SPARSE_ID_COLUMNS = {
    "fila",
    "libro_id",
    "descarga_id",
    "lectura_id",
    "id_area",
    "id_origen",
    "id_panel",
}

EDGE_CASE_CELLS = [
    "",
    " ",
    "///",
    "...",
    "0",
    "1,5",
    "1.234,5",
    "$ 1,234",
    "-0,04%",
    "5 %",
    "\t7\n",
    "1e5",
]
EDGE_CASE_CELLS += [
    "45292",
    "2024-02-30",
    "2023-12-01",
    "1/2/2024",
    "sept-23",
    "SEP-2023",
    "Enero 2024",
]
EDGE_CASE_CELLS += [
    "FINALIZADO",
    "TABLA 11",
    "Total nacional",
    "Semestre",
    "Fecha",
    "9" * 19,
    "Ünï çödé",
]
EDGE_CASE_AMOUNTS = ["", "0,00", "-5,5", "$ 1.000", "1.000,001", "1,2,3", " 7 ", "\t7"]
EDGE_CASE_NUMBERS = [0.0, -1.5, -100.0, 1.001]
EDGE_CASE_VALUES = {
    "celdas": {"valor": EDGE_CASE_CELLS},
    "descargas": {"anio": [2020]},
    "dp_empleo": {
        "entrega": [datetime.date(2023, 1, 1), datetime.date(2024, 1, 1)],
        "clae2": ["47", "047", "", "x"],
        "id_provincia": [2, 999],
        "puestos": [0, -1, 2**31 - 1],
        "w_mean": [0, -5, 2**31 - 1],
    },
    "expectativas": {
        "periodo": ["2024", "2024-02-30", "2023-05-17", " 2024", "2024-1-1", ""]
    },
    "ipc_valores": {"valor": EDGE_CASE_NUMBERS},
    "lecturas": dict.fromkeys(["compra", "venta", "valor"], EDGE_CASE_AMOUNTS),
    "series_mensuales": {"valor": EDGE_CASE_NUMBERS},
    "sipa_valores": {"cantidad_con_estacionalidad": EDGE_CASE_NUMBERS},
    "supermercado_encuesta": {"total_facturacion": EDGE_CASE_NUMBERS},
    "ventas_combustible": {
        "anio": [-3, 0, 1, 9999, 10000],
        "empresa": ["", ' a\r\n"b",'],
        "cantidad": [*EDGE_CASE_NUMBERS, float("nan")],
    },
}
MUTATION_RATE = 0.02


def perturb_tables(source_dir: Path, target_dir: Path, seed: int = 1) -> None:
    """Copy tables from `source_dir` to `target_dir`, randomly dropping, mutating, duplicating and shuffling rows."""
    rng = random.Random(seed)
    for table_name in ("catalogo", "events"):
        shutil.copyfile(
            source_dir / f"{table_name}.parquet", target_dir / f"{table_name}.parquet"
        )
    for table_name in NULLABLE_COLUMNS:
        table = pq.read_table(source_dir / f"{table_name}.parquet")
        rows = [row for row in table.to_pylist() if rng.random() > MUTATION_RATE]
        if table_name in TABLES_WITH_DUPLICATES:
            rows = list({tuple(row.values()): row for row in rows}.values())
        for row in rows:
            _mutate_row(table_name, row, rng)
        if table_name in TABLES_WITH_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            target_dir / f"{table_name}.parquet",
        )


def _mutate_row(table_name: str, row: dict, rng: random.Random) -> None:
    for column in SPARSE_ID_COLUMNS & row.keys():
        if f"{column} bigint" in SCHEMAS[table_name]:
            row[column] = row[column] * 7001 + 2**40
    for column, values in EDGE_CASE_VALUES.get(table_name, {}).items():
        if rng.random() < MUTATION_RATE:
            row[column] = rng.choice(values)
    if rng.random() < MUTATION_RATE:
        row[rng.choice(NULLABLE_COLUMNS[table_name])] = None
    if table_name == "lecturas" and rng.random() < 0.3:
        row["leido"] = row["leido"].replace(hour=0, minute=0)
    if table_name == "descargas" and row["contenido"]:
        row["contenido"] = _corrupt_content(row["contenido"], rng)


def _corrupt_content(content: str, rng: random.Random) -> str:
    """Duplicate one line at a random position, then corrupt some of the numbers in a random line."""
    lines = content.split("\n")
    lines.insert(rng.randrange(len(lines)), rng.choice(lines))
    line_index = rng.randrange(len(lines))
    lines[line_index] = re.sub(
        r"\d+", lambda m: rng.choice([m[0], m[0], "0", "x"]), lines[line_index]
    )
    return "\n".join(lines)
