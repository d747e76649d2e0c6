"""Writers: exact round trips and sorted profile folders."""

from __future__ import annotations

import glob
import os

from citylens.sources.sinks import write_profile, write_sorted_table, write_table

ROWS = [("1", 'say "hi", then go', "  padded  ", 1.5), ("2", "", "x", None), ("3", "a,b", "é", -2.0)]
SCHEMA = "id string, text string, spaced string, v double"


def test_parquet_round_trip(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = str(tmp_path / "t")
    write_table(df, path)
    write_table(df, path)
    assert sorted(spark.read.parquet(path).collect()) == sorted(df.collect())


def test_csv_round_trip_keeps_quotes_commas_and_spaces(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = str(tmp_path / "c")
    write_table(df, path, fmt="csv")
    back = (spark.read.schema(SCHEMA).option("escape", '"').option("quote", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    got = {r.id: r for r in back.collect()}
    assert got["1"].text == 'say "hi", then go' and got["1"].spaced == "  padded  "
    assert got["3"].text == "a,b" and got["3"].spaced == "é"
    # An empty string reads back as NULL, as in any CSV without a null marker.
    assert got["2"].text in ("", None)


def test_profile_folders_sorted_as_text(spark, tmp_path):
    prof = spark.createDataFrame(
        [("levels", "9", 1), ("levels", "10", 2), ("levels", "", 3), ("count", "Count", 4)],
        "metric string, key string, value bigint")
    path = str(tmp_path / "p")
    write_profile(prof, path)
    lines = []
    for f in sorted(glob.glob(os.path.join(path, "metric=levels", "part-*"))):
        lines += open(f, encoding="utf-8").read().splitlines()
    assert lines == [" : 3", "10 : 2", "9 : 1"]
    assert open(glob.glob(os.path.join(path, "metric=count", "part-*"))[0]).read().strip() == "Count : 4"


def test_sorted_table(spark, tmp_path):
    df = spark.createDataFrame([(z, float(p)) for z, p in [("b", 3), ("a", 3), ("c", 1), ("d", 2)]],
                               "zipcode string, population double")
    path = str(tmp_path / "s")
    write_sorted_table(df, path, "population", "zipcode")
    rows = []
    for f in sorted(glob.glob(os.path.join(path, "part-*"))):
        rows += [tuple(r) for r in spark.read.parquet(f).collect()]
    assert rows == [("c", 1.0), ("d", 2.0), ("a", 3.0), ("b", 3.0)]
