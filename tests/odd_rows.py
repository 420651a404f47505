"""Generate input tables made up mostly of edge-case values, with frequent key collisions.

All data is synthetic and randomly generated from a seed.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from tests.builders import ad_report, page
from tests.support import DataFolder, parse_iso_date, parse_utc_timestamp

NUMBERS = [
    None,
    "",
    "N/A",
    "0",
    "1",
    "1",
    "2",
    "3",
    "-1",
    "0.5",
    " 40 ",
    "1e2",
    "1200.25",
]
DAYS = [
    "2026-06-01",
    "2026-06-02",
    "2026-06-30",
    "2026-07-01",
    "2026-07-31",
    "2026-02-30",
]
TIME_SUFFIXES = ["", "T17:00:00Z", " 16:59:59", "T01:00:00+09:00", "T10:00", " soon"]
CHANNELS = [
    None,
    "",
    "shopee",
    "shopee",
    "Shopee",
    "lazada",
    "facebook",
    "instagram",
    "pos",
]
TAGS = [
    None,
    "",
    "Shopee_North",
    " lazada_ North ,x",
    "page_id_1,page_Kelvuna",
    "page_kelvuna",
    "Tiktok_",
]
SKUS = [None, "", " ", "nan", "A", "A", " A", "a", "B", "B", "C", "K1", "K2", "K3"]
CODES = [None, "", " ", "M1", "M2", " M2", "M3", "7", "007"]
FETCH_TIMESTAMPS = [
    parse_utc_timestamp(text)
    for text in ("2026-06-01", "2026-06-30 16:59", "2026-06-30 17:00", "2026-09-09")
]


def populate_edge_case_rows(folder: DataFolder, seed: int) -> DataFolder:
    rng = random.Random(seed)
    pick = rng.choice

    def make_list(factory, max_size: int) -> list | None:
        items = [
            None if rng.random() < 0.05 else factory()
            for _ in range(rng.randint(0, max_size))
        ]
        return None if rng.random() < 0.1 else items

    def make_numeric_fields(*names: str) -> dict:
        return {name: pick([pick(NUMBERS), pick(NUMBERS), None]) for name in names}

    def make_timestamp() -> str | None:
        return pick([None, "", *(pick(DAYS) + suffix for suffix in TIME_SUFFIXES * 2)])

    def make_line_item() -> dict:
        variant_id = pick([None, *range(9)])
        title = pick([None, "", "Tea", "Combo K1"])
        return {
            "variant_id": variant_id,
            "title": title,
            "quantity": pick(NUMBERS),
            **make_numeric_fields("price"),
        }

    def make_refund_line() -> dict:
        amounts = make_numeric_fields(
            "subtotal", "quantity", "total", "line_price", "total_price", "amount"
        )
        return amounts | {
            "line_item": pick(
                [None, make_numeric_fields("price"), make_numeric_fields("price")]
            )
        }

    def make_refund() -> dict:
        return make_numeric_fields(
            "total_price", "amount", "refund_amount", "subtotal", "total"
        ) | {
            "id": pick([None, 1, 2]),
            "processed_at": make_timestamp(),
            "created_on": make_timestamp(),
            "refund_line_items": make_list(make_refund_line, 2),
        }

    def make_order() -> dict:
        return make_numeric_fields("total_line_items_price", "total_discounts") | {
            "id": pick([None, *range(-3, 150)]),
            "name": pick(CODES),
            "order_number": pick(CODES),
            "created_on": make_timestamp(),
            "cancelled_on": pick([None, "", " ", make_timestamp()]),
            "source_name": pick(CHANNELS),
            "tags": pick(TAGS),
            "status": pick([None, "open", "cancelled", "Cancelled"]),
            "financial_status": pick([None, "paid", "voided"]),
            "line_items": make_list(make_line_item, 9),
            "shipping_lines": make_list(lambda: make_numeric_fields("price"), 2),
            "refunds": make_list(make_refund, 3),
        }

    def make_product() -> dict:
        return {
            "variants": make_list(
                lambda: {"id": pick([None, *range(8)]), "sku": pick(SKUS)}, 4
            )
        }

    def make_insight() -> dict:
        labels = {
            name: pick([None, "", "x"])
            for name in ("ad_name", "adset_id", "adset_name", "campaign_id")
        }
        return (
            labels
            | make_numeric_fields("spend", "impressions", "clicks")
            | {
                "ad_id": pick([None, "", *"abcdefghijkl"]),
                "campaign_name": pick([None, "BIG", "x_ig"]),
                "date_start": pick([None, make_timestamp(), *DAYS]),
                "actions": make_list(lambda: make_numeric_fields("value"), 1),
            }
        )

    def make_file_metadata() -> dict:
        name = pick("abc")
        return {"file_name": name, "modified_at": FETCH_TIMESTAMPS[name != "b"]}

    def make_combo_row() -> dict:
        return make_file_metadata() | {
            "combo_alias": pick([None, *"uvwxyz"]),
            "combo_sku": pick(
                [None, None, None, pick(SKUS), pick(["K1", "K2", "K3", "K4", "K5"])]
            ),
            "combo_name": pick([None, None, None, "", "Gift"]),
            "component_sku": pick(SKUS),
            "qty_per": pick([*NUMBERS, *"1111111122"]),
        }

    def make_expense() -> dict:
        return (
            make_file_metadata()
            | make_numeric_fields("amount")
            | {
                "recorded_on": pick([None, "01/06/2026"]),
                "document_code": pick(CODES),
                "fee_name": pick([None, "Khác", "Fee", "Fee ", " "]),
                "source": pick(CHANNELS),
                "reference": pick([None, "SON", "SON7", "SON007", "7 ", "00"]),
            }
        )

    def make_report_file(n: int) -> dict:
        header = (
            "Thứ tự",
            "Tên",
            *rng.sample(["Chi phí", "Chi phí", "Doanh thu", "Lượt nhấp"], 3),
        )
        rows = [
            [1, pick(["", "a,b", 'a "b"']), *rng.choices(NUMBERS, k=4)][
                : rng.randint(1, 9)
            ]
            for _ in range(rng.randint(0, 3))
        ]
        date = pick(["01/06/2026", "02/06/2026", "31/06/2026", "01/01/2026"])
        content = ad_report(
            pick(["North", " North", "north", ""]), f"{date} - {date}", rows, header
        )
        return {
            "path": f"{n}.csv",
            "content": pick([None, content[:-3], *[content] * 6]),
        }

    def make_control_total(branch_id: int, date: dt.date) -> dict:
        amount_columns = ("item_revenue", "discount", "refund_value", "net_revenue")
        amounts = {name: Decimal(rng.randrange(8000)) / 4 for name in amount_columns}
        return amounts | {
            "branch_id": branch_id,
            "report_date": date,
            "order_count": rng.randrange(9),
        }

    for table, factory, count in (
        ("order_feed", make_order, 300),
        ("product_feed", make_product, 12),
        ("ad_insights", make_insight, 90),
    ):
        rows = [
            factory() | {"seq": seq, "fetched_at": pick(FETCH_TIMESTAMPS)}
            for seq in rng.sample(range(999), count)
        ]
        folder.add(table, *rows, *rows[:5])
    factories = {
        "orders": make_order,
        "products": make_product,
        "insights": make_insight,
    }
    folder.add(
        "api_pages",
        *(
            page(name, *make_list(factories[name], 9) or [])
            for name in [*factories] * 3
        ),
    )
    folder.add(
        "cost_rows",
        *(
            make_file_metadata()
            | {"sku": pick(SKUS)}
            | make_numeric_fields("unit_cost")
            for _ in range(15)
        ),
    )
    folder.add("combo_rows", *(make_combo_row() for _ in range(40)))
    folder.add(
        "cost_overrides",
        *({"sku": pick(SKUS)} | make_numeric_fields("unit_cost") for _ in range(4)),
    )
    folder.add("expense_rows", *(make_expense() for _ in range(150)))
    folder.add("ad_report_files", *map(make_report_file, range(40)))
    folder.add(
        "control_totals",
        *(
            make_control_total(branch_id, parse_iso_date(d))
            for branch_id in (1, 2)
            for d in DAYS[:4]
        ),
    )
    thresholds = {
        "cpc_max": 1.0,
        "cpa_max": 2.0,
        "ctr_min": 90.0,
        "spend_no_result_threshold": 0.0,
    }
    return folder.add("ad_rules", {"rule_set": "off"}, {"rule_set": "on", **thresholds})
