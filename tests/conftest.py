from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from profitloom.session import start_session
from tests.builders import (
    make_ad_insight,
    ad_report,
    make_expense_row,
    costs,
    line,
    order,
    make_product,
    refund,
)
from tests.support import DataFolder


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.buffer.pageSize": "2m",
            "spark.ui.showConsoleProgress": "false",
            # Far from UTC and the business time zone, to expose any dependence on this setting.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the generated datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def folder(spark, tmp_path) -> DataFolder:
    """Create a data folder in which every input exists and is empty."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def mounted(spark, tmp_path) -> str:
    """Return a Hadoop ViewFs URI for `tmp_path`, which only Spark's own readers can open."""
    mount_table = f"m{uuid.uuid4().hex}"
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./mount"
    spark._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    return f"viewfs://{mount_table}/mount"


@pytest.fixture
def small_shop(folder) -> DataFolder:
    """Create three orders with a refund, fees and ads, a dataset small enough to verify by hand."""
    folder.add(
        "order_feed",
        order(
            1,
            300,
            created_on="2026-06-01T16:59:59Z",
            total_discounts="30",
            line_items=[line(1, 3)],
            refunds=[refund(90, "2026-06-03T01:00:00Z")],
        ),
        order(
            2,
            200,
            created_on="2026-06-01T17:00:00Z",
            status="cancelled",
            line_items=[line(2, 1, 200)],
        ),
        order(
            3,
            source_name="facebook",
            tags="page_id_9, page_Kelvuna",
            line_items=[line(1)],
        ),
    )
    folder.add("product_feed", make_product(A=1, B=2))
    folder.add("cost_rows", *costs(A=40, B=120))
    folder.add(
        "expense_rows",
        make_expense_row("M1", 20),
        make_expense_row("M1", 7, fee_name="Payment"),
        make_expense_row("M1", "20.00", file_name="later export"),
        make_expense_row("X", 0, "facebook", reference="SON1003"),
    )
    folder.add(
        "ad_insights",
        make_ad_insight("a", "2026-06-01", 25),
        make_ad_insight("a", "2026-06-02", 10),
    )
    return folder.add(
        "ad_report_files",
        {"path": "early.csv", "content": ad_report(rows=[[1, "Candles", 40]])},
        {"path": "final.csv", "content": ad_report(rows=[[1, "Candles", 50]])},
    )
