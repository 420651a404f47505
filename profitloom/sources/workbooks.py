"""Convert spreadsheet exports to tables, resolving columns by header and auditing skipped files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from profitloom.functions.columns import alias_expressions
from profitloom.functions.text import literal


@dataclass(frozen=True)
class ExportSpec:
    """The file path pattern and column-to-header mappings for one export type."""

    path_pattern: str
    required: Mapping[str, str]
    optional: Mapping[str, str] = field(default_factory=dict)

    @property
    def matches(self) -> str:
        return f"path RLIKE {literal(self.path_pattern)}"

    @property
    def missing_headers(self) -> str:
        required_headers = ", ".join(map(literal, self.required.values()))
        return f"array_except(array({required_headers}), map_values(header))"

    def cell(self, column: str) -> str:
        """Build SQL for the cell under the leftmost header matching `column`, or null if absent."""
        header = {**self.required, **self.optional}[column]
        index_sql = f"int(array_position(map_values(header), {literal(header)})) - 1"
        return f"try_element_at(cells, get(map_keys(header), {index_sql}))"


# File names and column headers, as the store platform exports them.
EXPENSES_EXPORT = ExportSpec(
    r"^expenses/[^/]*\.xlsx?\z",
    required={"document_code": "Mã chứng từ", "amount": "Giá trị ghi nhận"},
    optional={
        "recorded_on": "Ngày ghi nhận",
        "fee_name": "Tên chi phí",
        "source": "Nguồn ghi nhận",
        "reference": "Tham chiếu",
    },
)
PRODUCTS_EXPORT = ExportSpec(
    r"^costs/[^/]*products_export[^/]*\.xlsx\z",
    required={"sku": "Mã SKU", "unit_cost": "Giá vốn"},
)
COMBOS_EXPORT = ExportSpec(
    r"^costs/[^/]*combos_export[^/]*\.xlsx\z",
    required={
        "combo_alias": "Đường dẫn/Alias",
        "combo_sku": "Mã SKU",
        "component_sku": "SKU tham chiếu",
        "qty_per": "Số lượng*",
    },
    optional={"combo_name": "Tên sản phẩm*"},
)


def explode_sheet_cells(sheets_df: DataFrame) -> DataFrame:
    """Return one row per non-empty data cell, plus one placeholder row per unreadable file."""
    cells_df = sheets_df.selectExpr(
        "path",
        "row_no",
        "header",
        "error",
        "explode_outer(cells) AS (column_no, value)",
    )
    return cells_df.filter("value IS NOT NULL OR error IS NOT NULL").selectExpr(
        "path",
        "row_no",
        "coalesce(column_no, 0) AS column_no",
        "try_element_at(header, column_no) AS header",
        "value",
        "error IS NULL AS readable",
    )


def extract_export_rows(
    sheets_df: DataFrame,
    spec: ExportSpec,
    file_name: str = "substring_index(path, '/', -1)",
) -> DataFrame:
    """Extract the data rows of all valid files matching `spec`, in that export's stored schema."""
    valid_df = sheets_df.filter(
        f"{spec.matches} AND row_no > 0 AND size({spec.missing_headers}) = 0"
    )
    columns = (
        f"{spec.cell(name)} AS {name}" for name in (*spec.required, *spec.optional)
    )
    return valid_df.selectExpr(
        f"{file_name} AS file_name", "modified_at", "row_no", *columns
    )


def audit_export_files(sheets_df: DataFrame, spec: ExportSpec) -> DataFrame:
    """Return the skip reason, if any, and counts of rows read and kept per file matching `spec`.

    A row counts as kept when its identifier, the export's first required column, is not null.
    """
    identifier_sql = spec.cell(next(iter(spec.required)))
    validated_df = sheets_df.filter(spec.matches).selectExpr(
        "*",
        f"""CASE WHEN error IS NOT NULL THEN concat('unreadable: ', error)
            WHEN size({spec.missing_headers}) > 0
            THEN concat('missing headers: ', array_join({spec.missing_headers}, ', '))
            END AS skip_reason""",
    )
    return validated_df.groupBy("path", "skip_reason").agg(
        *alias_expressions(
            rows_read="count_if(row_no > 0)",
            rows_kept=f"count_if(skip_reason IS NULL AND {identifier_sql} IS NOT NULL)",
        )
    )
