"""Random trip files, loaded by the CSV loader and by pandas, must give the same rows."""

import datetime as dt
import os
import tempfile

import pandas as pd
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tests.test_csv_loads import YELLOW_HEADER, as_python, pandas_yellow, write_csv
from tripwright.datasets import YELLOW
from tripwright.plans import csv_loads

NULLS = st.sampled_from(["", "N/A", "NULL", "nan", "NA", "null"])


def whole(lo, hi):
    return st.one_of(
        st.integers(lo, hi).map(str), st.integers(lo, hi).map(lambda v: f"{v}.0"), NULLS
    )


def money():
    cents = st.integers(-50_000, 50_000)
    return st.one_of(cents.map(lambda c: f"{c / 100:.2f}"), cents.map(lambda c: str(c // 100)), NULLS)


def distance():
    return st.one_of(st.integers(0, 99).map(lambda c: f".{c:02d}"), st.integers(0, 3000).map(lambda c: f"{c / 100}"))


def stamp():
    base = dt.datetime(2021, 1, 1)
    return st.integers(0, 31 * 86_400).map(lambda s: (base + dt.timedelta(seconds=s)).strftime("%Y-%m-%d %H:%M:%S"))


def trip_line():
    # Field order follows YELLOW_HEADER; the whole-number columns stay non-null in most rows.
    return st.tuples(
        st.integers(1, 2).map(str), stamp(), stamp(), whole(0, 6), distance(), whole(1, 6),
        st.sampled_from(["N", "Y", "NA"]), st.integers(1, 265).map(str), st.integers(1, 265).map(str),
        whole(0, 4), money(), money(), money(), money(), money(), money(), money(), money(),
    ).map(",".join)


def plain(v):
    return None if v is pd.NA else as_python(v)


# Each example runs Spark, so examples are few and failures are reported unshrunk.
@settings(
    max_examples=6,
    deadline=None,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(st.lists(trip_line(), min_size=1, max_size=40))
def test_random_files_load_as_pandas_reads_them(spark, lines):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = write_csv(folder, "random.csv", YELLOW_HEADER, lines)
    frame = pandas_yellow(path)
    for column in ("passenger_count", "RatecodeID", "payment_type"):
        frame[column] = pd.array(frame[column], dtype="Int64")
    expected = {i: tuple(plain(v) for v in row) for i, row in enumerate(frame.itertuples(index=False))}
    got = {r["index"]: tuple(r)[1:] for r in csv_loads.load_csv(spark, YELLOW, path).collect()}
    assert got == expected
    assert os.path.exists(path)
