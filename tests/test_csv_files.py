"""Loads of many CSV files at once, on small made-up trips."""

import gzip

import pytest

from tripwright.datasets import YELLOW
from tripwright.plans import csv_files
from tripwright.sinks.tables import TableMismatchError

FIRST = ["VendorID,tpep_pickup_datetime,fare_amount,store_and_fwd_flag", "1,2021-01-05 10:00:00,8,N", "1,2021-01-05 10:00:00,8,N", "2.0,NaN,.5,N/A"]
SECOND = ["airport_fee,fare_amount,tpep_pickup_datetime,VendorID", "1.25,7.5,2021-02-28 23:59:59,2"]
BAD = [FIRST[0], "1,2021-02-30 10:00:00,8,N", "1.5,junk,x,N", "1,2021-01-05 10:00:00,8", "1,2021-01-05 10:00:00,8,N,9", "3,2021-01-05 10:00:00,1e1,Y", "", "4,,,"]


def write(path, lines):
    data = "".join(line + "\r\n" for line in lines).encode()
    with gzip.open(path, "wb") if path.endswith(".gz") else open(path, "wb") as f:
        f.write(data)
    return path


@pytest.fixture()
def files(scratch):
    return [write(f"{scratch}/yellow_tripdata_2021-01.csv", FIRST), write(f"{scratch}/yellow_tripdata_2021-02.csv.gz", SECOND)]


def rows(df):
    chosen = df.select("source_file", "source_month", "index", "VendorID", df.tpep_pickup_datetime.cast("string"), "fare_amount", "store_and_fwd_flag", "airport_fee")
    return sorted(tuple(r) for r in chosen.collect())


EXPECTED = [
    ("yellow_tripdata_2021-01.csv", "2021-01", 0, 1, "2021-01-05 10:00:00", 8.0, "N", None),
    ("yellow_tripdata_2021-01.csv", "2021-01", 1, 1, "2021-01-05 10:00:00", 8.0, "N", None),
    ("yellow_tripdata_2021-01.csv", "2021-01", 2, 2, None, 0.5, None, None),
    ("yellow_tripdata_2021-02.csv.gz", "2021-02", 0, 2, "2021-02-28 23:59:59", 7.5, None, 1.25),
]


def test_files_by_url_are_added_together_or_not_at_all(spark, scratch, database, files):
    table, urls = f"{database}.trips", ["file://" + path for path in files]
    assert rows(csv_files.load_csv_urls(spark, YELLOW, urls, table)) == EXPECTED
    assert rows(csv_files.load_csv_urls(spark, YELLOW, urls[:1], table)) == EXPECTED[:3]
    assert spark.table(table).count() == 7
    bad = "file://" + write(f"{scratch}/yellow_tripdata_2021-03.csv", BAD[:2])
    unknown = "file://" + write(f"{scratch}/yellow_tripdata_2021-04.csv", ["VendorID,tunnel_fee", "1,2"])
    for more, error in ((bad, "tpep_pickup_datetime"), (f"file://{scratch}/none.csv", "none.csv"), (unknown, "tunnel_fee")):
        with pytest.raises(Exception, match=error):
            csv_files.load_csv_urls(spark, YELLOW, [*urls, more], table)
    assert spark.table(table).count() == 7
    with pytest.raises(TableMismatchError):
        csv_files.load_csv_urls(spark, YELLOW, [unknown], table)


@pytest.mark.parametrize("prefix", ["", "file://"])
def test_bad_lines_are_set_aside_with_the_columns_at_fault(spark, scratch, database, files, prefix):
    path = write(f"{scratch}/yellow_tripdata_2021-04.csv", BAD)
    bad = csv_files.load_good_lines(spark, YELLOW, [prefix + x for x in (*files, path)], f"{database}.good", f"{database}.bad")
    expected = [(0, BAD[1], "tpep_pickup_datetime"), (1, BAD[2], "VendorID,tpep_pickup_datetime,fare_amount"), (2, BAD[3], None), (3, BAD[4], None), (5, "", None)]
    assert sorted(tuple(r) for r in bad.collect()) == [("yellow_tripdata_2021-04.csv", *row) for row in expected]
    good = rows(spark.table(f"{database}.good"))
    assert good[:4] == EXPECTED and [r[2:4] for r in good[4:]] == [(4, 3), (6, 4)]
