import math
import os
from collections import Counter
from datetime import date, datetime

import duckdb
import pandas as pd
import pytest

from jobscope.session import local_session
from jobscope.sources.catalog import TABLE_NAMES


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session()
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    # The odd tables (nulls, repeated rows and keys) sit beside the scale folders.
    path = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the test data")
    return path


def duck(location, tables=TABLE_NAMES):
    con = duckdb.connect()
    for name in tables:
        path = os.path.join(location, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value, digits=9):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, digits)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None).isoformat()
    if isinstance(value, datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, date):
        return value.isoformat()
    if hasattr(value, "item"):
        return norm(value.item(), digits)
    if value is pd.NaT:
        return None
    return value


def rows_of(pdf, digits=9):
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(None if (v is not None and not isinstance(v, (str, bytes)) and pd.isna(v)) else norm(v, digits) for v in rec))
    return out


def spark_rows(df, digits=9):
    return [tuple(norm(v, digits) for v in row) for row in df.collect()]


def assert_same_rows(spark_df, duck_sql, con, digits=9):
    cursor = con.execute(duck_sql)
    names = [d[0] for d in cursor.description]
    expected = cursor.fetchall()
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    got = Counter(spark_rows(spark_df, digits))
    want = Counter(tuple(norm(v, digits) for v in row) for row in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}"
    )
