"""Test the workbook jobs on generated files against a simple reference parser."""

import html
import io
import re
import zipfile
from collections import Counter

import pytest

from profitloom.plans.ingest import workbooks
from profitloom.sources.workbooks import (
    COMBOS_EXPORT,
    EXPENSES_EXPORT,
    PRODUCTS_EXPORT,
    ExportSpec,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    fetch_sql_rows,
    stored_rows,
)


def parse_reference_cells(content: bytes | None) -> dict[tuple[int, int], str] | None:
    """Map (0-based row, 1-based column) to cell text. Only supports the generated files."""
    if content and content.startswith(b"<html"):
        rows = re.findall("<tr>(.*?)</tr>", content.decode().split("</table>")[0], re.S)
        return {
            (row_no, column): html.unescape(text)
            for row_no, row in enumerate(rows)
            for column, text in enumerate(re.findall("<t[dh]>(.*?)</t", row, re.S), 1)
        }
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {
        name.removeprefix("xl/"): archive.read(name).decode()
        for name in archive.namelist()
    }
    rel_id = re.search('r:id="(.*?)"', parts["workbook.xml"])[1]
    sheet_xml = parts[
        re.search(f'Id="{rel_id}".*?Target="(.*?)"', parts["_rels/workbook.xml.rels"])[
            1
        ]
    ]
    shared_strings = re.findall(
        "<si><t[^>]*>(.*?)</t>", parts["sharedStrings.xml"], re.S
    )
    cell_matches = re.findall(
        r'<c r="([A-Z])(\d+)"([^>]*)>(?:<v>|<is><t[^>]*>)([^<]*)', sheet_xml
    )
    return {
        (int(row) - 1, ord(letter) - 64): html.unescape(
            shared_strings[int(v)] if '"s"' in attrs else v
        )
        for letter, row, attrs, v in cell_matches
    }


@pytest.fixture(scope="module")
def data_dir(test_data):
    return test_data / "sf0.1"


@pytest.fixture(scope="module")
def files(data_dir) -> list[dict]:
    workbook_files = stored_rows(data_dir, "workbook_files")
    return [
        file | {"cells": parse_reference_cells(file["content"])}
        for file in workbook_files
    ]


def parse_reference_rows(
    files: list[dict], spec: ExportSpec, path_substring: str
) -> list[dict]:
    rows = []
    for file in files:
        cells = (
            file["cells"] if path_substring in file["path"] and file["cells"] else {}
        )
        columns = {
            text: column
            for (row, column), text in sorted(cells.items())[::-1]
            if not row
        }
        if set(spec.required.values()) <= set(columns):
            headers = {**spec.required, **spec.optional}
            rows += [
                {
                    "file_name": f"~{file['path']}",
                    "modified_at": file["modified_at"],
                    "row_no": n,
                }
                | {
                    name: cells.get((n, columns.get(h))) or None
                    for name, h in headers.items()
                }
                for n in {row for row, _ in cells} - {0}
            ]
    return rows


def test_workbook_scan_matches_reference(spark, data_dir, files):
    expected = [
        (file["path"], 0, 0, None, None, False)
        for file in files
        if file["cells"] is None
    ]
    for file in files:
        expected += [
            (
                file["path"],
                row,
                column,
                file["cells"].get((0, column)) or None,
                text,
                True,
            )
            for (row, column), text in (file["cells"] or {}).items()
            if row and text
        ]
    assert_same_rows(
        collect_sorted_rows(workbooks.workbook_scan(spark, str(data_dir))), expected
    )


def test_cost_import_matches_reference(spark, data_dir, files, folder):
    folder.add(
        "cost_rows", *parse_reference_rows(files, PRODUCTS_EXPORT, "products_export")
    )
    folder.add(
        "combo_rows", *parse_reference_rows(files, COMBOS_EXPORT, "combos_export")
    )
    folder.add("cost_overrides", *stored_rows(data_dir, "cost_overrides"))
    costs_df = workbooks.cost_workbook_import(spark, str(data_dir))
    assert_matches_sql(costs_df, folder.path, "effective_cost")


def test_ledger_scan_and_merge_match_reference(spark, data_dir, files, folder):
    export_rows = parse_reference_rows(files, EXPENSES_EXPORT, "expenses/")
    rows_with_code = [row for row in export_rows if row["document_code"]]
    ledger_df = workbooks.expense_ledger_scan(spark, str(data_dir))
    assert Counter(
        collect_sorted_rows(ledger_df, "document_code", "fee_name", "reference")
    ) == Counter(
        (row["document_code"].strip(), row["fee_name"], row["reference"])
        for row in rows_with_code
    )

    def get_fee_totals(input_dir) -> dict[tuple, tuple]:
        rows = (tuple(row.values()) for row in fetch_sql_rows(input_dir, "fees_by_key"))
        return {(field, key): (charges, fee) for field, key, _, charges, fee in rows}

    folder.add("expense_rows", *stored_rows(data_dir, "expense_rows"), *export_rows)
    old_totals = get_fee_totals(data_dir)
    expected = []
    for key, (charges, fee) in get_fee_totals(folder.path).items():
        old_charges, old_fee = old_totals.get(key, (0, 0))
        expected.append((*key, old_fee, charges - old_charges, fee - old_fee, fee))
    assert_same_rows(
        collect_sorted_rows(workbooks.expense_ledger_merge(spark, str(data_dir))),
        expected,
    )
