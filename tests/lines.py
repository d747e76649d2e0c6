"""Builders of raw feed lines for tests; every value is made up for the tests."""

from __future__ import annotations


def _line(width: int, values: dict[int, str], filler: str = "x") -> str:
    return ",".join(values.get(i, filler) for i in range(width))


def complaint(lat, lon, level="FELONY", cid="1", date="01/15/2020", age="25-44", fields=None) -> str:
    values = {0: cid, 6: date, 8: "ROBBERY", 12: level, 13: "BROOKLYN", 21: "1000", 22: "2000",
              23: age, 24: "WHITE", 25: "M", 27: str(lat), 28: str(lon),
              29: f'"({lat}, {lon})"'}
    values.update(fields or {})
    return _line(35, values)


def lot(lat, lon, boro="1", block="1", zipcode="10001", abbr="MN", lot_no="1", fields=None) -> str:
    values = {0: abbr, 1: block, 2: lot_no, 8: zipcode, 14: "1 MAIN ST", 67: boro,
              68: f"{boro}000010001", 71: "1000", 72: "2000", 73: str(lat), 74: str(lon)}
    values.update(fields or {})
    return _line(80, values)


def valuation(boro, block, value, area, year="2020", zipcode="10001", parcel="1000010001",
              fields=None) -> str:
    values = {0: parcel, 1: boro, 2: block, 3: "1", 7: year, 57: str(value), 73: "R6", 77: zipcode,
              88: str(area), 90: "1931"}
    values.update(fields or {})
    return _line(139, values)


def station(lat, lon, lines="A-C-E", sid="1", name="MAIN St", notes="all times") -> str:
    return f"http://transit.example/{sid},{sid},{name},POINT ({lon} {lat}),{lines},{notes}"


def school(lat, lon, zipcode="10001", code="2021", bbl="1000010001", name="PS 1",
           opened="07/01/1999 12:00:00 AM") -> str:
    values = {0: code, 4: name, 9: '"09,10,11,12"', 10: opened, 20: bbl,
              38: f'"1 MAIN STREET, MANHATTAN, NY {zipcode} ({lat}, {lon})"'}
    return _line(39, values, filler="")


COMPLAINT_HEADER = "CMPLNT_NUM," + ",".join(f"C{i}" for i in range(1, 35))
LOT_HEADER = "borough,block,lot"
VALUATION_HEADER = "PARID,BORO,BLOCK"
STATION_HEADER = "URL,OBJECTID,NAME,the_geom,LINE,NOTES"
SCHOOL_HEADER = "FISCAL_YEAR,ATS_CODE"


def write_feeds(spark, folder: str, feeds: dict[str, list[str]]) -> str:
    """Write each feed's lines as ``<folder>/<name>.parquet`` and return the folder."""
    for name, lines in feeds.items():
        spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1) \
            .write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
