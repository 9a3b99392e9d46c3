"""Tests for the CSV, XLSX, PDF and text readers. All files, valid or corrupt, are synthetic."""

import zipfile
import zlib

import pytest

from cifrario import cli
from cifrario.plans.budget.reports import BUDGET, load_pdf_budget_reports
from cifrario.plans.census.population import load_department_dictionary
from cifrario.plans.departments.loads import load_department_jobs
from cifrario.plans.prices.inflation import CITY_INFLATION
from cifrario.sources.csv_files import read_csv
from cifrario.sources.inputs import Inputs
from cifrario.sources.workbooks import read_workbooks
from tests.builders import parse_date, collect_sorted, table

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def write_workbook(path, sheets: list[str], shared_strings: str = "") -> None:
    """Write a minimal XLSX workbook whose worksheet parts are numbered in reverse sheet order."""
    path.parent.mkdir(parents=True, exist_ok=True)
    sheet_ids = range(len(sheets), 0, -1)
    targets = {f"r{n}": ("worksheet", f"worksheets/sheet{n}.xml") for n in sheet_ids}
    targets["s"] = ("sharedStrings", "/xl/sharedStrings.xml")
    relationships_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in targets.items()
    )
    sheets_xml = "".join(
        f'<sheet name="H{n}" sheetId="{n}" r:id="r{n}"/>' for n in sheet_ids
    )
    with zipfile.ZipFile(path, "w") as archive:
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships_xml}</Relationships>",
        )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        )
        archive.writestr(
            "xl/sharedStrings.xml",
            f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>',
        )
        for sheet_id, rows_xml in zip(sheet_ids, sheets):
            worksheet_xml = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
            archive.writestr(f"xl/worksheets/sheet{sheet_id}.xml", worksheet_xml)


def pdf(*pages: bytes, font: bytes = b"/Type1") -> bytes:
    """Build a PDF with its pages stored in reverse order under an intermediate page tree node."""
    kids = b" ".join(b"%d 0 R" % (10 + 2 * n) for n in range(len(pages)))
    objects = {
        1: b"<< /Pages 2 0 R >>",
        2: b"<< /Kids [3 0 R] >>",
        3: b"<< /Kids [%s] >>" % kids,
    }
    objects[4] = b"<< /Type /Font /Subtype %s >>" % font
    for n, content in reversed(list(enumerate(pages))):
        compressed = zlib.compress(content)
        objects[10 + 2 * n] = b"<< /Type /Page /Contents %d 0 R >>" % (11 + 2 * n)
        objects[11 + 2 * n] = (
            b"<< /Filter /FlateDecode >>\nstream\n%s\nendstream" % compressed
        )
    body = b"".join(b"%d 0 obj\n%s\nendobj\n" % entry for entry in objects.items())
    return b"%PDF-1.4\n" + body + b"trailer << /Root 1 0 R >>\n%%EOF\n"


def test_reads_table_from_csv_directory(spark, store, tmp_path):
    header = "fila,ambito,entrega,fecha,id_departamento,id_provincia,clae2,w_mean,puestos,nota\n"
    csv_dir = tmp_path / "dp_empleo.csv"
    csv_dir.mkdir()
    (csv_dir / "a.csv").write_text(
        header + "1,privado,2024-02-15,2023-01-01,5,18,007,9,-99,x\n"
    )
    (csv_dir / "b.csv").write_text(
        header + "2,total,2024-02-15,2023-01-01,,18,,9,s/d,x\n"
    )
    assert collect_sorted(
        load_department_jobs(Inputs(spark, str(tmp_path)), store).result
    ) == [
        (1, "privado", parse_date("2023-01"), 5, 18, "007", 0),
        (2, "total", parse_date("2023-01"), None, 18, None, None),
    ]


def test_trims_department_dictionary_header_names(spark, store, tmp_path):
    header = "﻿id_departamento , Nombre_Departamento,id_provincia,nombre_provincia \r\n"
    (tmp_path / "localidades.csv").write_bytes(
        f'{header}7," Ñu, Sur ",18,Río\r\n'.encode()
    )
    inputs = Inputs(spark, str(tmp_path), catalogo=table(spark, "catalogo", []))
    stored_df = load_department_dictionary(inputs, store).result
    assert collect_sorted(stored_df) == [(7, " Ñu, Sur ", 18, "Río", None)]


def test_missing_csv_column_or_table_raises(spark, tmp_path):
    (tmp_path / "celdas.csv").write_text("libro_id,fuente\n1,ipc\n")
    with pytest.raises(ValueError, match="hoja"):
        Inputs(spark, str(tmp_path)).table("celdas")
    with pytest.raises(LookupError, match="lecturas"):
        Inputs(spark, str(tmp_path)).table("lecturas")


def test_mismatched_csv_headers_raise(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n2,1\n")
    df = read_csv(spark, str(tmp_path), "x int, y int")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        df.collect()


def test_preserves_workbook_cell_positions_and_text(spark, tmp_path):
    shared_strings = (
        "<si><t>a &amp;lt; b_x000D_&#10;_x005F_x0041_</t></si><si><t/></si>"
    )
    shared_strings += '<si><r><t xml:space="preserve"> Ñ</t></r><r><t>u</t></r><rPh><t>no</t></rPh></si>'
    rows_xml = '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="B2" t="s"><v>1</v></c><c r="C2" s="1"/>'
    rows_xml += '<c t="s" r="AB2"><v>2</v></c></row><row r="3"/><row><c><f>1+1</f><v>2.50</v></c>'
    rows_xml += '<c t="inlineStr"><is><t xml:space="preserve"> </t></is></c></row>'
    write_workbook(tmp_path / "ipc" / "8589934592.xlsx", ["", rows_xml], shared_strings)
    cells_df, corrupt_df = read_workbooks(spark, str(tmp_path))
    assert collect_sorted(corrupt_df) == []
    assert collect_sorted(cells_df) == [
        (2**33, "ipc", 1, 1, 0, "a &lt; b\r\n_x0041_"),
        (2**33, "ipc", 1, 1, 27, " Ñu"),
        (2**33, "ipc", 1, 3, 0, "2.50"),
        (2**33, "ipc", 1, 3, 1, " "),
    ]


def test_job_loads_valid_workbooks_and_reports_corrupt_ones(spark, store, tmp_path):
    workbook_dir = tmp_path / "libros" / "ipc_ciudad"
    row_xml = '<row r="6"><c r="A6"><v>45292</v></c><c r="F6"><v>2.5</v></c></row>'
    write_workbook(workbook_dir / "1.xlsx", [row_xml])
    write_workbook(workbook_dir / "2.xlsx", [row_xml, row_xml.replace("2.5", "7.5")])
    (workbook_dir / "2.xlsx").write_bytes(
        (workbook_dir / "2.xlsx").read_bytes().replace(b"7.5", b"8.5")
    )
    (workbook_dir / "3.xlsx").write_bytes(b"<html>Error</html>")
    cli.main(
        [
            "run",
            "load_city_inflation",
            "--workbooks",
            str(tmp_path),
            "--store",
            store.root,
        ]
    )
    assert collect_sorted(store.read(CITY_INFLATION)) == [
        (1, 5, parse_date("2024-01"), 2.5)
    ]
    corrupt_rows = collect_sorted(store.read_report("libros_danados"), "ruta")
    assert [path[-6:] for (path,) in corrupt_rows] == ["2.xlsx", "3.xlsx"]


def test_every_sample_pdf_is_loaded_or_reported(spark, tables, store):
    inputs = Inputs(spark, tables)
    loaded_rows = collect_sorted(
        load_pdf_budget_reports(inputs, store).result, "ruta", "mes", "jurisdiccion"
    )
    files = collect_sorted(inputs.table("informes_pdf"), "ruta", "contenido")
    complete_paths = [
        path for path, content in files if b"%%EOF" in (content or b"")[-9:]
    ]
    assert [path for path, *_ in loaded_rows] == complete_paths
    assert (
        store.read_report("presupuesto_pdf_danados").count()
        == len(files) - len(complete_paths)
        > 0
    )
    assert sum(None not in row for row in loaded_rows) > 0.7 * len(loaded_rows)


UPSIDE_DOWN_PDF = pdf(b"-1 0 0 -1 99 99 cm BT (a) Tj ET")


def test_loading_report_directory_is_idempotent(spark, store, tmp_path):
    report_dir = tmp_path / "informes" / "2023"
    report_dir.mkdir(parents=True)
    lines = ["a", "Ministerio de Obras - ABRIL", "c", "d", "Jurisdicción 17"]
    lines += ["100 Personal 1,50 9%"]
    (report_dir / "obras.txt").write_text("\n".join(lines), encoding="utf-8")
    text_operators = b"".join(b"(%s) '" % line.encode("cp1252") for line in lines)
    (report_dir / "obras.pdf").write_bytes(pdf(b"BT 12 TL " + text_operators + b" ET"))
    (report_dir / "roto.pdf").write_bytes(b"%PDF-1.4")
    for _ in range(2):
        cli.main(
            [
                "run",
                "load_budget_reports",
                "--reports",
                str(tmp_path),
                "--store",
                store.root,
            ]
        )
    stored_rows = collect_sorted(
        store.read(BUDGET), "anio", "mes", "jurisdiccion", "gastos_en_personal"
    )
    assert stored_rows == [(2023, 4, 17, 1.5)] * 2
    assert store.read_report("informes_danados").count() == 1
