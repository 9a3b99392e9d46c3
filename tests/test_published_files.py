"""Tests for ingesting raw published files: line numbering and rejects. All data is synthetic."""

import gzip
import json
import random

import pytest

from cifrario import cli, filesystem, runtime
from cifrario.plans.departments.files import get_file_table, load_department_files
from cifrario.plans.fuel import file as fuel_file
from cifrario.plans.fuel.sales import SALES
from cifrario.plans.intake import semicolon_files
from cifrario.plans.intake.growing_csv import get_rejected_table
from cifrario.plans.warehouse.keys import CATALOG
from cifrario.sources import lines as line_source
from cifrario.sources.csv_files import read_csv, scan_csv
from cifrario.sources.lines import read_lines
from tests.builders import parse_date, collect_sorted, table

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
HEADER = "fecha,id_departamento,id_provincia,clae2,puestos\n"
FUEL_HEADER = "anio,mes,cantidad,empresa,tipodecomercializacion,subtipodecomercializacion,producto"
FUEL_HEADER += ",unidad,provincia,pais,indice_tiempo"


def generate_irregular_lines(count: int, seed: int) -> list[str]:
    """Generate duplicate, blank and non-ASCII lines, plus some longer than an input split."""
    rng = random.Random(seed)
    samples = ["igual", "", "  ", "ñandú €", "a\rb"]
    return [
        rng.choice([*samples, f"{n}", "x" * (9 if n % 13 else 700)])
        for n in range(count)
    ]


def make_job_lines(first: int, last: int) -> str:
    return "".join(f"2024-01-01,{n},18,47,{n % 7}\n" for n in range(first, last + 1))


@pytest.mark.parametrize("broadcast_bytes", [runtime.MAX_BROADCAST_BYTES, 0])
def test_line_numbers_match_sequential_read(
    splitting, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", broadcast_bytes)
    files = {
        name: [*generate_irregular_lines(300, n), "fin"]
        for n, name in enumerate(["a", "b c", "d.gz"])
    }
    (tmp_path / "a").write_bytes("\n".join(files["a"]).encode("utf-8-sig"))
    (tmp_path / "b c").write_bytes(
        "".join(f"{line}\r\n" for line in files["b c"]).encode()
    )
    (tmp_path / "d.gz").write_bytes(gzip.compress("\n".join(files["d.gz"]).encode()))
    (tmp_path / "empty").write_bytes(b"")
    assert splitting.read.text(str(tmp_path)).rdd.getNumPartitions() > 12

    for offset in 0, 123:
        lines_df = read_lines(splitting, str(tmp_path), offset)
        actual_df = lines_df.selectExpr(
            "url_decode(split_part(ruta, '/', -1))", "linea", "texto"
        )
        assert collect_sorted(actual_df) == [
            (name, line_number, line)
            for name, lines in files.items()
            for line_number, line in enumerate(lines, start=1)
            if line_number > offset
        ]


def test_incremental_read_keeps_line_numbers_when_splits_change_between_scans(
    splitting, tmp_path, monkeypatch
):
    (tmp_path / "a").write_text("".join(f"{n}\n" for n in range(1, 2001)))
    staged_dfs = []

    def stage_and_change_split_size(df):
        staged_dfs.append(runtime.stage(df))
        splitting.conf.set(MAX_PARTITION_BYTES_KEY, 509)
        return staged_dfs[-1]

    monkeypatch.setattr(line_source, "stage", stage_and_change_split_size)
    tail_df = read_lines(splitting, str(tmp_path), after=1900)
    assert collect_sorted(tail_df, "linea", "texto") == [
        (n, str(n)) for n in range(1901, 2001)
    ]
    assert max(df.count() for df in staged_dfs) < 400
    assert read_lines(splitting, str(tmp_path), after=2000).isEmpty()


def test_scan_csv_casts_valid_lines_and_rejects_invalid_with_reason(spark, tmp_path):
    lines = [
        "N , Nota,dia,otra",
        '1,"a,""b""",2024-01-01,x',
        "",
        '2,"",,',
        "3, c ,2024-02-30,",
    ]
    lines += ["1.5,,,", "6,too few", "7,too,,many,", ",,,"]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    scan = scan_csv(spark, str(tmp_path), "dia date, n int, nota string")
    assert collect_sorted(scan.rows.drop("ruta")) == [
        (1, parse_date("2024-01"), 1, 'a,"b"'),
        (2, None, 2, ""),
        (7, None, None, None),
    ]
    assert collect_sorted(scan.rejected.drop("ruta")) == [
        (3, "fecha", "dia", lines[4]),
        (4, "numero", "n", lines[5]),
        (5, "campos", None, lines[6]),
        (6, "campos", None, lines[7]),
    ]


def test_generated_row_ids_are_sequential_across_files(splitting, tmp_path):
    for name, start in ("a.csv", 0), ("b.csv", 500):
        (tmp_path / name).write_text(
            "n\n" + "".join(f"{start + n}\n" for n in range(500))
        )
    df = read_csv(splitting, str(tmp_path), "fila bigint, n int", row_id="fila")
    assert collect_sorted(df) == [(n + 1, n) for n in range(1000)]

    (tmp_path / "c.csv").write_text("m\n1\n")
    with pytest.raises(ValueError):
        scan_csv(splitting, str(tmp_path), "n int")


def test_multiline_records_get_row_ids(spark, tmp_path):
    (tmp_path / "a.csv").write_text('ruta,nota\nx,"uno\ndos"\ny,tres\n')
    df = read_csv(
        spark, str(tmp_path), "fila bigint, nota string", "fila", multiLine="true"
    )
    assert collect_sorted(df) == [(1, "uno\ndos"), (2, "tres")]


def test_department_load_appends_only_new_lines(splitting, store, tmp_path):
    store.spark, input_dir = splitting, tmp_path / "files"
    input_dir.mkdir()

    def write_and_load(text: str) -> int:
        (input_dir / "puestos_privado.csv").write_text(text)
        [appended_count] = load_department_files(
            str(input_dir), store
        ).rows_written.values()
        return appended_count

    revised = make_job_lines(1, 100).replace(",47,", ",4700,")
    tail = "2024-01-01,,,,-99\n" * 2 + "2024-13-01,1,1,1,1\n" + make_job_lines(104, 150)
    texts = [
        make_job_lines(1, 100),
        revised,
        make_job_lines(1, 40),
        revised + tail,
        revised + tail,
    ]
    assert [write_and_load(""), write_and_load(HEADER)] == [0, 0]
    assert [write_and_load(HEADER + text) for text in texts] == [100, 0, 0, 49, 0]

    target_table = get_file_table("puestos", "privado")
    assert collect_sorted(
        store.read(target_table), "linea", "publicacion", "clae2", "valor"
    ) == [
        *[(n, 1, "47", n % 7) for n in range(1, 101)],
        *[(n, 2, None, 0) for n in (101, 102)],
        *[(n, 2, "47", n % 7) for n in range(104, 151)],
    ]
    assert collect_sorted(
        store.read(get_rejected_table(target_table)), "linea", "motivo"
    ) == [(103, "fecha")]


def test_rerun_completes_load_interrupted_after_writing_rejects(
    store, tmp_path, monkeypatch
):
    (tmp_path / "puestos_a_20_b.csv").write_text(
        f"{HEADER}rota\n{make_job_lines(2, 9)}"
    )
    target_table = get_file_table("puestos", "a b")
    original_touch = filesystem.touch

    def fail_on_table_commit(spark, path):
        if "informes" not in path:
            raise InterruptedError
        original_touch(spark, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "touch", fail_on_table_commit)
        load_department_files(str(tmp_path), store)
    result_df = load_department_files(str(tmp_path), store).result
    assert collect_sorted(result_df, "ambito", "linea") == [
        ("a b", n) for n in range(2, 10)
    ]
    assert store.count(get_rejected_table(target_table)) == 1


def test_fuel_load_generates_row_ids_and_reports_invalid_lines(spark, store, tmp_path):
    table(spark, "catalogo", []).write.parquet(str(tmp_path / "catalogo.parquet"))
    lines = [FUEL_HEADER]
    for amounts in ["1.5", "1.5"], ["n/d", "4"]:
        lines += [f"2024,1,{amount},,,,,,,," for amount in amounts]
        (tmp_path / "ventas_combustible.csv").write_text("\n".join(lines))
        cli.main(
            ["run", "load_fuel_sales", "--data", str(tmp_path), "--store", store.root]
        )
    assert collect_sorted(store.read(SALES), "fila", "cantidad") == [
        (1, 1.5),
        (2, 1.5),
        (3, None),
        (4, 4),
    ]
    invalid_df = store.read_report("ventas_combustible_lineas_invalidas")
    assert collect_sorted(invalid_df, "linea", "motivo", "campo") == [
        (3, "numero", "cantidad")
    ]


def test_skipped_fuel_lines_do_not_shift_incremental_offset(spark, store, tmp_path):
    with pytest.raises(LookupError, match="load_dictionaries"):
        fuel_file.load_fuel_file(str(tmp_path), store)
    store.replace(CATALOG, table(spark, "catalogo", [("Río", "provincia", 18)]))
    lines, appended_counts = [FUEL_HEADER], []
    for batch in [(1, "S/D"), (1, "Río"), (13, "Río")], [], [(2, "Otra")]:
        lines += [f"2024,{month},NaN,,,,,,{province},," for month, province in batch]
        (tmp_path / fuel_file.FILE_NAME).write_text("\n".join(lines), encoding="utf-8")
        outcome = fuel_file.load_fuel_file(str(tmp_path), store)
        appended_counts += outcome.rows_written.values()
    stored_rows = collect_sorted(
        outcome.result, "linea", "id_provincia", "provincia_sin_codigo", "cantidad"
    )
    assert (appended_counts, stored_rows) == (
        [1, 0, 1],
        [(2, 18, None, None), (4, None, "Otra", None)],
    )
    assert collect_sorted(store.read(fuel_file.UNDATED_LINES), "linea") == [(3,)]


def test_semicolon_lines_are_loaded_or_rejected_with_first_error(
    store, tmp_path, capsys
):
    source_dir = tmp_path / "in" / "dolar_csv"
    source_dir.mkdir(parents=True)
    lines = [
        "Fecha;Compra;Venta;",
        "1/2/2024; 1,5 ;NA;x",
        " ",
        "2/2/2024;;-3.25;",
        "3/2/2024;1;2",
    ]
    lines += [" 30/2/2024;x;1; ", '4/2/2024;"1";1;', ";1;1;", "5/2/2024;1.000,5;1;"]
    (source_dir / "7.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    (source_dir / "8.csv").write_text(f"\n{lines[1]}\n")
    (source_dir / "9.csv").write_text(lines[0])
    (source_dir / "10.csv").write_text("")
    (source_dir.parent / "indice_salarios").mkdir()

    result_df = semicolon_files.load_semicolon_files(
        str(source_dir.parent), store
    ).result
    assert collect_sorted(result_df.drop("fuente")) == [
        (7, 2, parse_date("2024-02-01"), [1.5, None], None, None),
        (7, 4, parse_date("2024-02-02"), [None, -3.25], None, None),
        (7, 5, None, None, "campos", lines[4]),
        (7, 6, None, None, "fecha", lines[5].strip()),
        (7, 7, None, None, "numero", lines[6]),
        (7, 8, None, None, "fecha", lines[7]),
        (7, 9, None, None, "numero", lines[8]),
        (8, 2, parse_date("2024-02-01"), [1.5, None], None, None),
    ]
    cli.main(
        [
            "ingest",
            "load_semicolon_files",
            str(source_dir.parent),
            "--store",
            store.root,
        ]
    )
    assert json.loads(capsys.readouterr().out)["dolar_csv_rechazadas"] == 5
    rejected_df = store.read(semicolon_files.rejected_table("dolar_csv"))
    assert all(
        path.endswith("/dolar_csv/7.csv")
        for (path,) in collect_sorted(rejected_df, "ruta")
    )
