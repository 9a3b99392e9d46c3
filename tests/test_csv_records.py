"""Tests for multiline CSV records, non-UTF-8 encodings and revised lines. All data is synthetic."""

import csv
import io
import json
import random

import pytest

from cifrario import cli, filesystem, runtime
from cifrario.operators import ordering, reconcile
from cifrario.plans.departments.files import (
    audit_department_files,
    load_department_files,
)
from cifrario.plans.fuel import file as fuel_file
from cifrario.plans.intake.growing_csv import get_rejected_table
from cifrario.plans.warehouse.keys import CATALOG
from cifrario.sources.csv_files import scan_csv
from cifrario.sources.inputs import Inputs
from cifrario.sources.records import has_multiline_records, read_records
from tests.builders import make_df, parse_timestamp, collect_sorted, table
from tests.test_published_files import FUEL_HEADER, HEADER, make_job_lines


def reference_records(text: str) -> list[str]:
    """Return the raw text of each non-blank record, as split by Python's csv.reader."""
    lines = text.split("\n")
    reader = csv.reader(f"{line}\n" for line in lines)
    records = []
    start = 0
    for _ in reader:
        records.append("\n".join(lines[start : reader.line_num]).removesuffix("\r"))
        start = reader.line_num
    return [record for record in records if record.strip()]


@pytest.mark.parametrize("chunk_bits, broadcast_bytes", [(1, 0), (4, 1 << 22)])
def test_record_boundaries_match_sequential_reader_for_random_quoting(
    splitting, tmp_path, monkeypatch, chunk_bits, broadcast_bytes
):
    monkeypatch.setattr(ordering, "CHUNK_BITS", chunk_bits)
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng, expected = random.Random(chunk_bits), []
    for name, quote_weight in ("a", 0.1), ("b", 1), ("c", 5):
        tokens = rng.choices(
            ['"', ",", "ñ", " ", "\n", "\r\n"], [quote_weight, 3, 3, 1, 2, 1], k=3000
        )
        # The last line ends outside a quoted field, whether or not it starts inside one.
        text = "".join(tokens) + '\nfin"'
        (tmp_path / name).write_bytes(text.encode())
        expected += [
            (name, n, record, None)
            for n, record in enumerate(reference_records(text), 1)
        ]
    assert splitting.read.text(str(tmp_path)).rdd.getNumPartitions() > 12

    records_df = read_records(splitting, str(tmp_path))
    assert (
        collect_sorted(
            records_df.selectExpr("right(ruta, 1)", "linea", "texto", "motivo")
        )
        == expected
    )
    assert max(text.count("\n") for _, _, text, _ in expected) > 2 << chunk_bits


def test_unterminated_and_oversized_records_are_reported_per_line(spark, tmp_path):
    (tmp_path / "a").write_text('1;"a\nb"\n2;"muy\nlargo\ny más"\n3;5"\n4;"sin\nfin')
    records_df = read_records(spark, str(tmp_path), ";", max_bytes=15)
    assert collect_sorted(records_df.drop("ruta")) == [
        (1, '1;"a\nb"', None),
        *[(2, line, "comillas") for line in ('2;"muy', "largo", 'y más"')],
        (3, '3;5"', None),
        *[(4, line, "comillas") for line in ('4;"sin', "fin")],
    ]


def test_long_line_with_closed_quotes_is_not_multiline(spark, tmp_path):
    (tmp_path / "a").write_text('"a,b",5",' * 50_000 + '"' + 'x""' * 50_000 + '"\n')
    assert not has_multiline_records(spark, str(tmp_path))


def test_downloads_round_trip_through_single_csv_file(splitting, tmp_path):
    pages = [
        '<td a="1">\r\n\r\n"x",y\n',
        "\n",
        "#",
        " a ",
        '""\n""',
        "a\rb",
        "línea\n" * 400,
    ]
    received_at = parse_timestamp("2024-01-02 03:04:05")
    rows = [
        (n, "parque", 1, 2024, received_at, f"{n}.html", page)
        for n, page in enumerate(pages * 3)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([table(splitting, "descargas", []).columns, *rows])
    (tmp_path / "descargas.csv").write_bytes(
        f'{buffer.getvalue()}99,,,,,,"cortad'.encode()
    )
    inputs = Inputs(splitting, str(tmp_path))
    assert collect_sorted(inputs.table("descargas")) == rows
    assert collect_sorted(inputs.faulty_lines()["descargas"], "linea", "motivo") == [
        (22, "comillas")
    ]


def test_reports_decoding_errors_and_honours_explicit_encoding(spark, tmp_path):
    content = "año,nombre\r\n1,Río\r\n2,Luis\r\n3,“€”\r\n".encode("cp1252")
    (tmp_path / "a.csv").write_bytes(content + b"4,\x81\r\n")
    default_scan = scan_csv(spark, str(tmp_path), "nombre string")
    assert collect_sorted(default_scan.rows, "linea", "nombre") == [(2, "Luis")]
    assert collect_sorted(default_scan.rejected, "linea", "motivo") == [
        (n, "codificacion") for n in (1, 3, 4)
    ]
    assert default_scan.rejected.filter("linea = 1").first().texto == "1,R�o"

    cp1252_scan = scan_csv(
        spark, str(tmp_path), "`año` int, nombre string", encoding="windows-1252"
    )
    assert collect_sorted(cp1252_scan.rows, "año", "nombre") == [
        (1, "Río"),
        (2, "Luis"),
        (3, "“€”"),
    ]
    assert collect_sorted(cp1252_scan.rejected, "linea", "motivo") == [
        (4, "codificacion")
    ]
    with pytest.raises(ValueError, match="splits"):
        scan_csv(spark, str(tmp_path), "nombre string", encoding="UTF-16")


def test_truncated_fuel_record_is_loaded_once_complete(spark, store, tmp_path, capsys):
    store.replace(CATALOG, table(spark, "catalogo", [("Río", "provincia", 18)]))
    products = ["nafta", "gas\noil", "súper\n\n95", "gnc"]
    lines = [f'2024,1,{n},,,,"{product}",,Río,,' for n, product in enumerate(products)]
    full_text = "\n".join([FUEL_HEADER, *lines])
    rows_written = []
    command = ["ingest", "load_fuel_file", str(tmp_path), "--store", store.root]
    for text in full_text[: full_text.index("95")], full_text, full_text:
        (tmp_path / fuel_file.FILE_NAME).write_text(text, encoding="latin-1")
        cli.main([*command, "--encoding", "latin-1"])
        rows_written += json.loads(capsys.readouterr().out)["rows_written"].values()
    stored_rows = collect_sorted(
        store.read(fuel_file.PUBLISHED_SALES), "linea", "producto", "id_provincia"
    )
    assert (rows_written, stored_rows) == (
        [2, 2, 0],
        [(n, product, 18) for n, product in enumerate(products, 1)],
    )
    rejected_df = store.read(get_rejected_table(fuel_file.PUBLISHED_SALES))
    assert set(collect_sorted(rejected_df, "linea", "motivo")) == {(3, "comillas")}


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 22])
def test_finds_all_changes_comparing_only_mismatched_blocks(
    spark, monkeypatch, broadcast_bytes
):
    old = {n: (n % 3, None) for n in range(2000)}
    new = old | {5: (None, 2), 700: old[701], 701: old[700], 2**40: (None, None)}
    del new[1999]
    staged_dfs = []

    def stage_spy(df):
        staged_dfs.append(runtime.stage(df))
        return staged_dfs[-1]

    monkeypatch.setattr(reconcile, "stage", stage_spy)
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", broadcast_bytes)
    snapshots = [[(n, *row) for n, row in snapshot.items()] for snapshot in (old, new)]
    dfs = [make_df(spark, "n long, a int, b int", snapshot) for snapshot in snapshots]
    changed_df = reconcile.find_changed_rows(*dfs, "n", ["a", "b"], block=16)
    changed_keys = [n for n in sorted(old | new) if old.get(n) != new.get(n)]
    assert collect_sorted(changed_df) == [
        (n, old.get(n), new.get(n)) for n in changed_keys
    ]
    assert [staged_df.count() for staged_df in staged_dfs] == [4]


def test_prunes_most_rows_before_join_when_every_block_changes(spark, monkeypatch):
    old_df = spark.range(20 * reconcile.BLOCK_ROWS).selectExpr("id AS n", "0 AS a")
    new_df = old_df.selectExpr("n", "int(n % 1023 = 0) AS a")
    original_join = type(old_df).join
    join_input_counts = []

    def join_spy(left, right, on, how):
        if how == "full":
            join_input_counts.extend([left.count(), right.count()])
        return original_join(left, right, on, how)

    monkeypatch.setattr(type(old_df), "join", join_spy)
    changed_df = reconcile.find_changed_rows(old_df, new_df, "n", ["a"])
    assert collect_sorted(changed_df) == [(1023 * n, (0,), (1,)) for n in range(21)]
    assert join_input_counts == [21 * 16] * 2


def test_audit_stages_small_fraction_of_input_file(spark, store, tmp_path, monkeypatch):
    (tmp_path / "files").mkdir()
    file_size = (tmp_path / "files/puestos_privado.csv").write_text(
        HEADER + make_job_lines(1, 20_000)
    )
    load_department_files(str(tmp_path / "files"), store)
    original_release = runtime.release
    staged_sizes = []

    def release_spy(*dfs):
        files = [file for df in dfs for file in df.inputFiles()]
        staged_sizes.extend(filesystem.size_in_bytes(spark, file) for file in files)
        original_release(*dfs)

    monkeypatch.setattr(runtime, "release", release_spy)
    assert audit_department_files(str(tmp_path / "files"), store).result.isEmpty()
    assert 0 < sum(staged_sizes) < file_size / 10


def test_audit_classifies_changes_to_loaded_lines(store, tmp_path):
    input_dir = tmp_path / "files"
    input_dir.mkdir()

    def run_audit(lines: str) -> list[tuple]:
        (input_dir / "puestos_privado.csv").write_text(HEADER + lines)
        outcome = audit_department_files(str(input_dir), store)
        columns = "linea", "cambio", "id_departamento", "valor_anterior", "valor"
        changes = collect_sorted(outcome.result, *columns)
        assert not outcome.loaded and outcome.counts == {
            "lineas_cambiadas": len(changes)
        }
        return changes

    initial_lines = f"2024-01-01,,,,-99\n2024-01-01,,,,5\nrota\n{make_job_lines(4, 6)}"
    assert run_audit(initial_lines) == []
    load_department_files(str(input_dir), store)
    assert run_audit(initial_lines + make_job_lines(7, 9)) == []
    assert run_audit(
        f"2024-01-01,,,,0\n2024-01-01,,,,\n{make_job_lines(3, 4)}{make_job_lines(6, 6)}"
    ) == [
        (2, "revisada", None, 5, None),
        (3, "corregida", 3, None, 3),
        (5, "desplazada", 6, 5, 6),
        (6, "ausente", 6, 6, None),
    ]
