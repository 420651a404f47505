"""Spreadsheets: exact round trips through generated files."""

from decimal import Decimal
from functools import partial
from itertools import groupby

import pytest

from profitloom.plans.catalogue.costs import cost_override_scan
from profitloom.plans.ingest import workbooks
from profitloom.plans.ingest.audit import ingest_audit
from profitloom.sinks.output import Output
from profitloom.sources.workbooks import (
    COMBOS_EXPORT,
    EXPENSES_EXPORT,
    PRODUCTS_EXPORT,
    ExportSpec,
)
from tests.builders import (
    ad_report,
    make_expense_row,
    html_table,
    page,
    sheet,
    xlsx,
    make_xlsx_from_xml,
)
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    session_conf,
    stored_rows,
)


def rows_to_workbooks(
    rows: list[dict], export_spec: ExportSpec, folder: str, write=xlsx
) -> list[dict]:
    """Rebuild the source workbook files from stored sheet rows."""
    rows = sorted(rows, key=lambda row: (row["file_name"], row["row_no"]))
    rows_per_file = [
        list(group) for _, group in groupby(rows, lambda row: row["file_name"])
    ]
    return [
        file_rows[0]
        | {
            "path": f"{folder}/{file_rows[0]['file_name']}",
            "content": write(sheet(export_spec, file_rows)),
        }
        for file_rows in rows_per_file
    ]


@pytest.mark.parametrize("write", [xlsx, partial(xlsx, inline=True), html_table])
def test_cells_round_trip(spark, folder, write):
    rows = [["Mã", None, "Giá"], [" a & <b> ", "x", 41500], [], [None] * 27 + ["far"]]
    folder.add("workbook_files", {"path": "any.name", "content": write(rows)})
    cells_df = workbooks.workbook_scan(spark, folder.path).orderBy(
        "row_no", "column_no"
    )
    assert [tuple(row)[1:5] for row in cells_df.collect()] == [
        (1, 1, "Mã", " a & <b> "),
        (1, 2, None, "x"),
        (1, 3, "Giá", "41500"),
        (3, 28, None, "far"),
    ]


def test_parses_cell_types_and_cells_without_references(spark, folder):
    cells_xml = """<c><v>1.2500E3</v></c><c t="b"><v>1</v></c><c t="s"><v>0</v></c><c/>
        <c t="str"><f>A1</f><v>2.0</v></c>"""
    rich_text = "<si><r><t>bo</t></r><r><t>ld</t></r><rPh><t>hint</t></rPh></si>"
    content = make_xlsx_from_xml(f"<row/><row>{cells_xml}</row>", rich_text)
    folder.add("workbook_files", {"path": "kinds.xlsx", "content": content})
    assert collect_sorted_rows(
        workbooks.workbook_scan(spark, folder.path), "column_no", "value"
    ) == [
        (1, "1250"),
        (2, "TRUE"),
        (3, "bold"),
        (5, "2.0"),
    ]


def test_unreadable_files_are_recorded_without_failing_the_load(spark, folder):
    rows = [["A"], [Decimal("1.50")]]
    # The corruption in these files is synthetic.
    corrupt_contents = [
        None,
        b"",
        b"junk",
        b"\xd0\xcf\x11\xe0",
        xlsx(rows)[:-30],
        html_table(rows)[:45],
        make_xlsx_from_xml('<row><c t="s"><v>9</v></c></row>'),
        make_xlsx_from_xml("<row>"),
    ]
    files = enumerate([xlsx(rows), xlsx(rows[:1]), *corrupt_contents])
    folder.add(
        "workbook_files",
        *({"path": str(n), "content": content} for n, content in files),
    )
    assert collect_sorted_rows(workbooks.workbook_scan(spark, folder.path)) == [
        ("0", 1, 1, "A", "1.5", True),
        *((str(n), 0, 0, None, None, False) for n in range(2, 10)),
    ]


def test_cost_workbook_import_matches_costs_from_stored_rows(
    spark, folder, test_data, out_dir
):
    load_rows = partial(stored_rows, test_data / "sf0.01")
    folder.add("cost_overrides", *load_rows("cost_overrides"))
    folder.add(
        "workbook_files",
        *rows_to_workbooks(load_rows("cost_rows"), PRODUCTS_EXPORT, "costs"),
        *rows_to_workbooks(load_rows("combo_rows"), COMBOS_EXPORT, "costs"),
        {
            "path": "costs/products_export_bare.xlsx",
            "content": xlsx([["Mã SKU"], ["NEW"]]),
        },
        {
            "path": "costs/old/products_export.xlsx",
            "content": xlsx(sheet(PRODUCTS_EXPORT, [{"sku": "NEW"}])),
        },
    )
    imported_df = workbooks.cost_workbook_import(spark, folder.path, out_dir)
    assert_matches_sql(imported_df, test_data / "sf0.01", "effective_cost")
    output = Output(spark, out_dir)
    assert_matches_sql(
        output.table("workbook_combo_names").read(),
        test_data / "sf0.01",
        "combo_name_dim",
    )
    skipped_df = (
        output.table("cost_workbook_audit").read().filter("skip_reason IS NOT NULL")
    )
    assert collect_sorted_rows(skipped_df, "skip_reason") == [
        ("missing headers: Giá vốn",)
    ]


@pytest.mark.parametrize("write", [xlsx, html_table])
def test_merging_half_the_exports_as_workbooks_matches_full_ledger(
    spark, folder, test_data, write
):
    rows = stored_rows(test_data / "sf0.01", "expense_rows")
    file_names = sorted({row["file_name"] for row in rows})
    workbook_names = set(file_names[len(file_names) // 2 :])
    folder.add(
        "expense_rows", *(row for row in rows if row["file_name"] not in workbook_names)
    )
    exported_rows = [row for row in rows if row["file_name"] in workbook_names]
    folder.add(
        "workbook_files",
        *rows_to_workbooks(exported_rows, EXPENSES_EXPORT, "expenses", write),
    )
    output = Output(spark)
    workbooks.expense_ledger_merge(spark, folder.path, output.root)
    assert_matches_sql(
        output.table("ledger_totals").read(), test_data / "sf0.01", "fees_by_key"
    )


def test_ledger_merge_is_idempotent(spark, folder, out_dir):
    folder.add("expense_rows", make_expense_row("M1", 20, fee_name=None))
    exported_rows = [
        make_expense_row("M1 ", "20.0", fee_name=None),
        make_expense_row("M1", 7),
        make_expense_row("M1", 7, "cash book"),
    ]
    folder.add(
        "workbook_files",
        {
            "path": "expenses/new.xls",
            "content": xlsx(sheet(EXPENSES_EXPORT, exported_rows)),
        },
    )
    assert collect_sorted_rows(
        workbooks.expense_ledger_merge(spark, folder.path, out_dir)
    ) == [("name", "M1", 20, 1, 7, 27)]
    assert collect_sorted_rows(
        workbooks.expense_ledger_merge(spark, folder.path, out_dir)
    ) == [("name", "M1", 27, 0, 0, 27)]


def test_ledger_scan_audits_each_file(spark, folder, out_dir):
    rows = [
        ["Giá trị ghi nhận", "Mã chứng từ", "Mã chứng từ"],
        ["N/A", " M1", "x"],
        [5, None, "x"],
        [6, " "],
    ]
    folder.add(
        "workbook_files",
        {"path": "expenses/a.xlsx", "content": xlsx(rows)},
        {"path": "expenses/b.xls", "content": html_table([["Mã chứng từ"], ["M2"]])},
        {"path": "expenses/c.xls", "content": None},
    )
    ledger_df = workbooks.expense_ledger_scan(spark, folder.path, out_dir)
    assert collect_sorted_rows(
        ledger_df, "row_no", "document_code", "amount", "source"
    ) == [
        (1, "M1", 0, None),
        (3, "", 6, None),
    ]
    assert collect_sorted_rows(
        Output(spark, out_dir).table("expense_workbook_audit").read()
    ) == [
        ("expenses/a.xlsx", None, 3, 2),
        ("expenses/b.xls", "missing headers: Giá trị ghi nhận", 1, 0),
        ("expenses/c.xls", "unreadable: ValueError: no content", 0, 0),
    ]


def test_ingest_audit_covers_every_raw_source(spark, folder):
    folder.add("api_pages", page("orders", {}, {}), {"endpoint": "products"})
    folder.add(
        "ad_report_files",
        {"path": "r.csv", "content": ad_report(rows=[[1, "Candles", 5]])},
    )
    folder.add(
        "workbook_files",
        {
            "path": "expenses/a.xls",
            "content": html_table(sheet(EXPENSES_EXPORT, [make_expense_row("M1", 5)])),
        },
        {"path": "costs/products_export.xlsx", "content": xlsx([["Giá vốn"], [5]])},
    )
    assert sorted(map(tuple, ingest_audit(spark, folder.path).collect())) == [
        ("ad_report", "r.csv", None, 1),
        ("api_page", "orders/1", None, 2),
        ("api_page", "products/2", "empty", 0),
        ("expense_workbook", "expenses/a.xls", None, 1),
        (
            "product_workbook",
            "costs/products_export.xlsx",
            "missing headers: Mã SKU",
            0,
        ),
    ]


def test_reads_workbooks_from_raw_files(spark, tmp_path):
    (tmp_path / "workbook_files" / "expenses").mkdir(parents=True)
    (tmp_path / "workbook_files" / "expenses" / "a.xlsx").write_bytes(
        xlsx(sheet(EXPENSES_EXPORT, [make_expense_row("M1", 5)]))
    )
    ledger_df = workbooks.expense_ledger_scan(spark, str(tmp_path))
    assert collect_sorted_rows(ledger_df, "path", "amount") == [("expenses/a.xlsx", 5)]


def test_cost_overrides_keep_last_row_per_sku_across_partitions(spark, tmp_path):
    lines = "".join(f"{n},note,S{n % 2}\n" for n in range(300))
    (tmp_path / "cost_overrides.csv").write_text(
        f"gia_von,note,sku\n{lines}", encoding="utf-8-sig"
    )
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        assert collect_sorted_rows(cost_override_scan(spark, str(tmp_path))) == [
            ("S0", 298),
            ("S1", 299),
        ]


def test_rowspan_preserves_column_alignment(spark, folder):
    table_html = """<table><tr><td>Ngày ghi nhận<td>Mã chứng từ<td>Giá trị ghi nhận
        <tr><td rowspan=2>05/06/2026<td>M1<td>10<tr><td>M2<td>20
        <tr><td>06/06/2026<td>M3<td>30</table>""".replace("\n        ", "")
    folder.add(
        "workbook_files", {"path": "expenses/a.xls", "content": table_html.encode()}
    )
    charges_df = workbooks.expense_ledger_scan(spark, folder.path)
    assert collect_sorted_rows(
        charges_df, "document_code", "amount", "recorded_on"
    ) == [
        ("M1", 10, "05/06/2026"),
        ("M2", 20, None),
        ("M3", 30, "06/06/2026"),
    ]


def test_reads_row_with_large_colspan(spark, folder):
    table_html = (
        b"<table><tr><td>h<tr><td colspan=20000 rowspan=2>a<td>b<tr><td>c</table>"
    )
    folder.add("workbook_files", {"path": "wide.xls", "content": table_html})
    cells_df = workbooks.workbook_scan(spark, folder.path)
    assert collect_sorted_rows(cells_df, "value", "row_no", "column_no", "header") == [
        ("a", 1, 1, "h"),
        ("b", 1, 20001, None),
        ("c", 2, 20001, None),
    ]
