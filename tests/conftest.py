import datetime as dt
import os

import pytest

from aisle.schemas import CAPTURES, HOME_PAGES
from aisle.session import build_session, checkpoint_dir

BASE = dt.datetime(2026, 3, 1, 12, 0, 0)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="aisle-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(session)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def capture_rows(spark, rows, kind="category"):
    """Capture rows from (capture_id, key, status, body[, fetched offset hours, page])."""
    out = []
    for row in rows:
        cid, key, status, body = row[:4]
        hours = row[4] if len(row) > 4 else cid
        page = row[5] if len(row) > 5 else 1
        if kind == "category":
            url = f"https://shop.example/api/v2/categories?include=children&parent_id={key}"
        else:
            url = f"https://shop.example/listings?limit=40&category={key}&page={page}"
        fetched = BASE + dt.timedelta(hours=hours)
        out.append((cid, url, fetched, fetched + dt.timedelta(minutes=1), status, body))
    return spark.createDataFrame(out, CAPTURES)


def home_rows(spark, pages):
    return spark.createDataFrame(
        [(i + 1, "https://shop.example/", BASE, 200, html) for i, html in enumerate(pages)],
        HOME_PAGES)
