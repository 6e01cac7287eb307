"""The database sink's NaN handling (no database is needed for this part)."""

import math

from ledgerlake.sources.jdbc import nan_to_null


def test_nan_becomes_null_and_nothing_else_changes(spark):
    df = spark.createDataFrame(
        [(1, float("nan"), "a", 2.5), (2, 1.0, None, float("nan")), (3, None, "c", 0.0)],
        "id long, price double, name string, qty double",
    )
    got = {r["id"]: r for r in nan_to_null(df).collect()}
    assert got[1]["price"] is None and got[1]["qty"] == 2.5 and got[1]["name"] == "a"
    assert got[2]["price"] == 1.0 and got[2]["qty"] is None and got[2]["name"] is None
    assert got[3]["price"] is None and got[3]["qty"] == 0.0
    assert nan_to_null(df).schema.simpleString() == df.schema.simpleString()
    assert not any(isinstance(v, float) and math.isnan(v) for r in got.values() for v in r)
