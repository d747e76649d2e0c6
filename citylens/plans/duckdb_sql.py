"""The results of several jobs stated as DuckDB SQL over the raw tables.

Each constant is one query over views named after the raw tables
(``complaint_lines``, ``lot_lines``, ...). They restate the cleaning rules,
the brute-force distance join and the positional quartiles in plain SQL, so
that the Spark jobs can be checked against an engine that shares none of
their code. They are meant for small data: the distance join is a nested loop.
"""

from __future__ import annotations

# Splits a line at commas outside double quotes (one match per field).
_SPLIT = """regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*(?:"|$))*)', 1)"""
# A decimal number, as the feeds write it.
_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _unquote(x: str) -> str:
    return (f"""(CASE WHEN length({x}) >= 2 AND starts_with({x}, '"') AND ends_with({x}, '"') """
            f"""THEN replace(substr({x}, 2, length({x}) - 2), '""', '"') ELSE {x} END)""")


def _fields(table: str, positions: list[int], header: str | None) -> str:
    cols = ", ".join(f"{_unquote(f'f[{i + 1}]')} AS f{i}" for i in positions)
    where = f"WHERE NOT starts_with(line, '{header}')" if header else ""
    return f"(SELECT line, len(f) AS n, {cols} FROM (SELECT line, {_SPLIT} AS f FROM {table} {where}))"


def _num(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{_NUM}') THEN TRY_CAST({x} AS DOUBLE) END)"


def _edges(x: str) -> str:
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _fill(x: str) -> str:
    return f"(CASE WHEN {x} = '' THEN 'UNKNOWN' ELSE {x} END)"


def _ok(lat: str, lon: str) -> str:
    return (f"({lat} IS NOT NULL AND {lon} IS NOT NULL AND isfinite({lat}) AND isfinite({lon}) "
            f"AND abs({lat}) <= 90 AND abs({lon}) <= 180)")


def _hav(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    h = (f"(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
         f"* pow(sin(radians({lon2} - {lon1}) / 2), 2))")
    return f"(2 * 6371.0 * asin(sqrt(least({h}, 1.0))))"


_YEAR_TEXT = f"substr({_edges('f6')}, 7)"

INCIDENTS_CTE = f"""
incident_typed AS (
  SELECT *, {_num('f27')} AS lat, {_num('f28')} AS lon,
         CASE WHEN regexp_full_match({_YEAR_TEXT}, '[+-]?[0-9]+') THEN TRY_CAST({_YEAR_TEXT} AS INTEGER) END AS yr
  FROM {_fields('complaint_lines', [0, 6, 8, 12, 13, 21, 22, 23, 24, 25, 27, 28], 'CMPLNT_NUM')}
),
incidents AS (
  SELECT f0 AS complaint_id, f6 AS report_date, {_fill('f8')} AS offense, {_fill('f12')} AS level,
         {_fill('f13')} AS borough, lat, lon, f21 AS x_coord, f22 AS y_coord,
         CASE WHEN f23 IN ('<18', '18-24', '25-44', '45-64', '65+') THEN f23 ELSE 'UNKNOWN' END AS suspect_age,
         {_fill('f24')} AS suspect_race, {_fill('f25')} AS suspect_sex
  FROM incident_typed
  WHERE n = 35 AND f0 <> '' AND f6 <> '' AND f21 <> '' AND f22 <> '' AND f27 <> '' AND f28 <> ''
    AND yr IS NOT NULL AND {_ok('lat', 'lon')} AND yr >= 2019
)"""

LOTS_CTE = f"""
lot_typed AS (
  SELECT *, {_num('f73')} AS lat, {_num('f74')} AS lon
  FROM {_fields('lot_lines', [0, 1, 2, 8, 14, 67, 68, 71, 72, 73, 74], 'borough')}
),
lots AS (
  SELECT f68 AS bbl, {_fill('f67')} AS boro_code,
         CASE f0 WHEN 'BX' THEN 'Bronx' WHEN 'BK' THEN 'Brooklyn' WHEN 'MN' THEN 'Manhattan'
                 WHEN 'QN' THEN 'Queens' WHEN 'SI' THEN 'Staten Island' END AS borough,
         {_fill('f1')} AS block, {_fill('f2')} AS lot, {_fill('f8')} AS zipcode, {_fill('f14')} AS address,
         lat, lon, f71 AS x_coord, f72 AS y_coord
  FROM lot_typed
  WHERE n >= 75 AND f73 <> '' AND f74 <> '' AND {_ok('lat', 'lon')} AND f0 IN ('BX', 'BK', 'MN', 'QN', 'SI')
),
blocks AS (
  SELECT block_id, degrees(atan2(z, sqrt(x * x + y * y))) AS lat, degrees(atan2(y, x)) AS lon, lots
  FROM (SELECT boro_code || '_' || block AS block_id,
               avg(cos(radians(lat)) * cos(radians(lon))) AS x,
               avg(cos(radians(lat)) * sin(radians(lon))) AS y,
               avg(sin(radians(lat))) AS z, count(*) AS lots
        FROM lots GROUP BY ALL)
)"""

_WKT = f"^POINT \\(({_NUM}) ({_NUM})\\)$"

STATIONS_CTE = f"""
station_fields AS (
  SELECT *, TRY_CAST(regexp_extract(f3, '{_WKT}', 1) AS DOUBLE) AS lon,
            TRY_CAST(regexp_extract(f3, '{_WKT}', 5) AS DOUBLE) AS lat
  FROM {_fields('station_lines', [1, 2, 3, 4, 5], 'URL')}
),
stations AS (
  SELECT f1 AS station_id, f2 AS name, lat, lon, {_fill('f4')} AS lines
  FROM station_fields
  WHERE n = 6 AND f5 <> '' AND f1 <> '' AND f2 <> '' AND f3 <> ''
    AND regexp_matches(f3, '{_WKT}') AND {_ok('lat', 'lon')}
)"""

_TAIL = "CASE WHEN strpos(f38, 'NY 1') > 0 THEN substr(f38, strpos(f38, 'NY 1') + 3) END"
_ADDRESS = r"^(1[^(]*)\(([^,)]*),([^)]*)\)"

SCHOOLS_CTE = f"""
school_fields AS (
  SELECT *, {_TAIL} AS tail FROM {_fields('school_lines', [0, 4, 9, 10, 20, 38], 'FISCAL_YEAR')}
),
school_typed AS (
  SELECT *, {_num(_edges(f"regexp_extract(tail, '{_ADDRESS}', 2)"))} AS lat,
            {_num(_edges(f"regexp_extract(tail, '{_ADDRESS}', 3)"))} AS lon,
            {_edges(f"regexp_extract(tail, '{_ADDRESS}', 1)")} AS zip
  FROM school_fields
),
schools AS (
  SELECT {_edges('f0')} AS school_code, {_edges('f20')} AS bbl, lat, lon, zip AS zipcode
  FROM school_typed
  WHERE n = 39 AND f0 <> '' AND f20 <> '' AND f38 <> '' AND tail IS NOT NULL
    AND regexp_matches(tail, '{_ADDRESS}') AND {_ok('lat', 'lon')}
)"""

VALUATIONS_CTE = f"""
valuation_typed AS (
  SELECT *, CASE WHEN regexp_full_match(f57, '-?[0-9]+') THEN TRY_CAST(f57 AS BIGINT) END AS value,
            {_num('f88')} AS area
  FROM {_fields('valuation_lines', [0, 1, 2, 3, 7, 57, 73, 77, 88, 90], 'PARID')}
),
valuations AS (
  SELECT f0 AS parcel_id, f77 AS zipcode, value AS market_value, f1 AS boro_code, f2 AS block,
         f3 AS lot, f73 AS zoning, f90 AS year_built, area
  FROM valuation_typed
  WHERE n = 139 AND f7 = '2020' AND f0 <> '' AND f1 <> '' AND f2 <> '' AND f3 <> '' AND f57 <> ''
    AND f77 <> '' AND f88 <> '' AND value IS NOT NULL AND area IS NOT NULL AND isfinite(area)
    AND value <> 0 AND area <> 0
),
ranked AS (
  SELECT block_id, u, row_number() OVER (PARTITION BY block_id ORDER BY u) - 1 AS i,
         count(*) OVER (PARTITION BY block_id) AS n
  FROM (SELECT boro_code || '_' || block AS block_id, market_value / area AS u FROM valuations)
),
quartiles AS (
  SELECT block_id, any_value(n) AS n,
         max(CASE WHEN i = n // 4 THEN u END) AS q1,
         max(CASE WHEN i = least((n + n // 2 + 1) // 2, n - 1) THEN u END) AS q3
  FROM ranked GROUP BY block_id
),
prices AS (
  SELECT r.block_id,
         CASE WHEN q.n <= 2 THEN avg(r.u)
              ELSE coalesce(avg(CASE WHEN r.u >= q.q1 - 1.5 * (q.q3 - q.q1)
                                      AND r.u < q.q3 + 1.5 * (q.q3 - q.q1) THEN r.u END), 0.0) END AS avg_price
  FROM ranked r JOIN quartiles q USING (block_id)
  GROUP BY r.block_id, q.n, q.q1, q.q3
)"""


def _layer_score(name: str, points: str, weight: str) -> str:
    return f"""
{name}_sums AS (
  SELECT b.block_id, sum({weight}) AS s
  FROM {points} p JOIN blocks b ON {_hav('p.lat', 'p.lon', 'b.lat', 'b.lon')} <= 1.5
  GROUP BY b.block_id
),
{name}_scores AS (
  SELECT b.block_id,
         coalesce(CASE WHEN m.hi = m.lo THEN 0.0 ELSE 10 * (s.s - m.lo) / (m.hi - m.lo) END, 0.0) AS score
  FROM blocks b LEFT JOIN {name}_sums s USING (block_id)
  CROSS JOIN (SELECT min(s) AS lo, max(s) AS hi FROM {name}_sums) m
)"""


_STATION_WEIGHT = ("(CASE WHEN regexp_replace(p.lines, '-+$', '') = '' THEN 0 "
                   "ELSE len(string_split(regexp_replace(p.lines, '-+$', ''), '-')) END + 1)")

_SCORES = (_layer_score("crime", "incidents", "CASE WHEN p.level = 'FELONY' THEN 1.0 ELSE 0.0 END")
           + "," + _layer_score("subway", "stations", _STATION_WEIGHT)
           + "," + _layer_score("education", "schools", "1.0"))

_POPULATION = f"""
population_fields AS (
  SELECT row_number() OVER () AS pos, n, f0, {_num("replace(replace(f1, '\"', ''), ',', '')")} AS pop
  FROM {_fields('population_lines', [0, 1], None)}
),
population AS (
  SELECT f0 AS zipcode, arg_max(pop, pos) AS population
  FROM population_fields WHERE n >= 2 AND f0 <> '' AND pop IS NOT NULL AND isfinite(pop)
  GROUP BY f0
)"""

_BLOCK_REPORT = f"""
block_report AS (
  SELECT b.block_id, c.score AS crime_score, s.score AS subway_score, e.score AS education_score,
         p.avg_price, b.lat, b.lon
  FROM blocks b JOIN crime_scores c USING (block_id) JOIN subway_scores s USING (block_id)
  JOIN education_scores e USING (block_id) JOIN prices p USING (block_id)
  WHERE p.avg_price > 0
)"""

BLOCK_CENTROIDS_SQL = f"WITH {LOTS_CTE} SELECT block_id, lat, lon, lots FROM blocks"

BLOCK_ZIPS_SQL = (f"WITH {LOTS_CTE} SELECT DISTINCT boro_code || '_' || block AS block_id, zipcode "
                  f"FROM lots WHERE zipcode <> 'UNKNOWN'")

LOAD_POPULATION_SQL = f"WITH {_POPULATION} SELECT zipcode, population FROM population"

INCIDENT_HOTSPOTS_SQL = f"""WITH {INCIDENTS_CTE}
SELECT CAST(row_number() OVER (ORDER BY incidents DESC, lat, lon) AS INTEGER) AS rank, lat, lon, incidents, felonies
FROM (SELECT lat, lon, count(*) AS incidents, count(*) FILTER (WHERE level = 'FELONY') AS felonies
      FROM incidents GROUP BY lat, lon)
ORDER BY rank LIMIT 20"""

CRIME_SCORE_SQL = f"""WITH {INCIDENTS_CTE}, {LOTS_CTE}, {_layer_score('crime', 'incidents',
                                                               "CASE WHEN p.level = 'FELONY' THEN 1.0 ELSE 0.0 END")}
SELECT b.block_id, c.score AS crime_score, b.lat, b.lon FROM blocks b JOIN crime_scores c USING (block_id)"""

BLOCK_PRICE_SQL = f"WITH {VALUATIONS_CTE} SELECT block_id, avg_price FROM prices WHERE avg_price > 0"

BLOCK_REPORT_SQL = f"""WITH {INCIDENTS_CTE}, {LOTS_CTE}, {STATIONS_CTE}, {SCHOOLS_CTE}, {VALUATIONS_CTE},
{_SCORES}, {_BLOCK_REPORT}
SELECT * FROM block_report"""

ZIP_REPORT_SQL = f"""WITH {INCIDENTS_CTE}, {LOTS_CTE}, {STATIONS_CTE}, {SCHOOLS_CTE}, {VALUATIONS_CTE},
{_SCORES}, {_BLOCK_REPORT}, {_POPULATION},
zips AS (SELECT DISTINCT boro_code || '_' || block AS block_id, zipcode FROM lots WHERE zipcode <> 'UNKNOWN')
SELECT z.zipcode, avg(r.crime_score) AS crime_score, avg(r.subway_score) AS subway_score,
       avg(r.education_score) AS education_score, avg(r.avg_price) AS avg_price,
       coalesce(any_value(p.population), 0.0) AS population
FROM block_report r JOIN zips z USING (block_id) LEFT JOIN population p ON p.zipcode = z.zipcode
GROUP BY z.zipcode
ORDER BY population, zipcode"""
