"""Builders for test input rows and files. All shops, products and figures are fictional."""

from __future__ import annotations

import csv
import html
import io
import json
import zipfile

from profitloom.sources.workbooks import ExportSpec


def line(
    variant: int | None,
    quantity: object = 1,
    price: object = 100,
    title: str | None = None,
):
    return {
        "variant_id": variant,
        "quantity": _to_optional_str(quantity),
        "price": _to_optional_str(price),
        "title": title,
    }


def refund(subtotal: object, processed_at: str | None = None, **fields) -> dict:
    lines = [
        {
            "subtotal": _to_optional_str(subtotal),
            "quantity": "2",
            "line_item": {"price": "50"},
        }
    ]
    return {"processed_at": processed_at, "refund_line_items": lines, **fields}


def order(order_id: int | None, revenue: object = 100, **fields) -> dict:
    return {
        "id": order_id,
        "name": f"M{order_id}",
        "order_number": f"100{order_id}",
        "created_on": "2026-06-01T03:00:00Z",
        "source_name": "shopee",
        "tags": "Shopee_North",
        "total_line_items_price": _to_optional_str(revenue),
        **fields,
    }


def make_product(**variant_by_sku: int) -> dict:
    return {
        "variants": [
            {"id": variant, "sku": sku} for sku, variant in variant_by_sku.items()
        ]
    }


def costs(**cost_by_sku: object) -> list[dict]:
    return [
        {"sku": sku, "unit_cost": _to_optional_str(cost)}
        for sku, cost in cost_by_sku.items()
    ]


def make_combo_rows(
    combo: str, parts: dict[str | None, object], **fields
) -> list[dict]:
    """Build the sheet rows for one combo. As in real exports, only the first row has its SKU."""
    return [
        {
            "combo_alias": combo.lower(),
            "combo_sku": None if position else combo,
            "component_sku": component,
            "qty_per": _to_optional_str(quantity),
            **fields,
        }
        for position, (component, quantity) in enumerate(parts.items())
    ]


def make_expense_row(
    code: str | None, amount: object, source: str | None = "shopee", **fields
) -> dict:
    return {
        "recorded_on": "05/06/2026",
        "document_code": code,
        "fee_name": "Commission",
        "amount": _to_optional_str(amount),
        "source": source,
        **fields,
    }


def make_ad_insight(
    ad_id: str | None, date: str, spend: object, campaign: str = "Sale", **fields
) -> dict:
    return {
        "ad_id": ad_id,
        "ad_name": f"Ad {ad_id}",
        "adset_id": "set",
        "campaign_id": "campaign",
        "campaign_name": campaign,
        "date_start": date,
        "spend": _to_optional_str(spend),
        **fields,
    }


def page(endpoint: str, *records: object, **fields) -> dict:
    key = "data" if endpoint == "insights" else endpoint
    return {"endpoint": endpoint, "body": json.dumps({key: records}), **fields}


def ad_report(
    shop: str = "North",
    period: str = "01/06/2026 - 01/06/2026",
    rows: list[list] = (),
    header: tuple[str, ...] = ("Thứ tự", "Tên chiến dịch", "Chi phí"),
) -> bytes:
    text = io.StringIO()
    text.write(f"Report\nTên gian hàng,{shop}\nKhoảng thời gian,{period}\n\n")
    csv.writer(text, lineterminator="\n").writerows([header, *rows])
    return text.getvalue().encode("utf-8-sig")


def sheet(export: ExportSpec, rows: list[dict]) -> list[list]:
    columns = {**export.optional, **export.required}
    return [
        list(columns.values()),
        *([row.get(name) for name in columns] for row in rows),
    ]


def html_table(rows: list[list]) -> bytes:
    def render_cell(value: object) -> str:
        return f"<td>{html.escape(_to_optional_str(value) or '')}</td>"

    body = "\n".join(f"<tr>{''.join(map(render_cell, row))}</tr>" for row in rows)
    return f"<html><body><table>{body}</table><table><tr><td>End</td></tr></table>".encode()


def xlsx(rows: list[list], *, inline: bool = False) -> bytes:
    """Build a workbook whose first tab contains `rows` but is not the archive's first sheet."""
    shared_strings: list[str] = []

    def render_cell(cell_ref: str, value: object) -> str:
        if value is None:
            return ""
        if not isinstance(value, str):
            return f'<c r="{cell_ref}"><v>{value}</v></c>'
        text = f"<t>{html.escape(value)}</t>"
        if inline:
            return f'<c r="{cell_ref}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_number: int, values: list) -> str:
        cells = (
            render_cell(f"{_column_name(n)}{row_number}", value)
            for n, value in enumerate(values)
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>' if values else ""

    return make_xlsx_from_xml(
        "".join(render_row(n, row) for n, row in enumerate(rows, 1)),
        "".join(shared_strings),
    )


def make_xlsx_from_xml(sheet_data: str, shared_strings: str = "") -> bytes:
    base_uri = "http://schemas.openxmlformats.org"
    main_xmlns = f'xmlns="{base_uri}/spreadsheetml/2006/main"'
    package_xmlns = f'xmlns="{base_uri}/package/2006/relationships"'
    rels_uri = f"{base_uri}/officeDocument/2006/relationships"
    parts = {
        "xl/workbook.xml": f"""<workbook {main_xmlns} xmlns:r="{rels_uri}"><sheets>
            <sheet name="Data" sheetId="2" r:id="b"/><sheet name="Notes" sheetId="1" r:id="a"/>
            </sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": f"""<Relationships {package_xmlns}>
            <Relationship Id="a" Type="{rels_uri}/worksheet" Target="worksheets/sheet1.xml"/>
            <Relationship Id="b" Type="{rels_uri}/worksheet" Target="/xl/worksheets/sheet2.xml"/>
            <Relationship Id="c" Type="{rels_uri}/sharedStrings" Target="sharedStrings.xml"/>
            </Relationships>""",
        "xl/worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"""<worksheet {main_xmlns}>
            <sheetData>{sheet_data}</sheetData></worksheet>""",
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{shared_strings}</sst>",
    }
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return content.getvalue()


def _column_name(index: int) -> str:
    return (_column_name(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _to_optional_str(value: object) -> str | None:
    return None if value is None else str(value)
