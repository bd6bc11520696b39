from collections import Counter

import duckdb


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def duck_rows(sql, tables: dict[str, str]):
    con = duckdb.connect()
    for name, path in tables.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return Counter(tuple(r) for r in con.execute(sql).fetchall())


def rounded(counter, digits=6):
    return Counter(
        {tuple(round(v, digits) if isinstance(v, float) else v for v in k): n for k, n in counter.items()}
    )


def zone_labels(zones) -> dict[int, str]:
    """``Borough/Zone`` by id, from rows that begin with the id, the borough and the zone."""
    return {row[0]: f"{row[1] or ''}/{row[2] or ''}" for row in zones}


def labelled_rows(folder: str, service: str = "yellow", labels: dict[int, str] | None = None, month: bool = False) -> Counter:
    """All trips of a service between known zones, with both labels looked up in a dictionary."""
    con, prefix = duckdb.connect(), "tpep" if service == "yellow" else "lpep"
    labels = labels or zone_labels(con.execute(f"FROM '{folder}/taxi_zones.parquet'").fetchall())
    columns = f"{prefix}_pickup_datetime, {prefix}_dropoff_datetime, total_amount, source_month, PULocationID, DOLocationID"
    trips = con.execute(f"SELECT {columns} FROM '{folder}/{service}_trips.parquet'").fetchall()
    return Counter((*t[:3], labels[t[4]], labels[t[5]], *t[3 : 3 + month]) for t in trips if t[4] in labels and t[5] in labels)
