"""A brute-force, single-machine model of what the jobs compute.

Plain Python over lists of lines: a character loop splits fields, a nested
loop finds every point-block pair, sorted lists give quartiles. It shares no
code with the Spark implementation and is only meant for small test data.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

R_EARTH = 6371.0
AGES = {"<18", "18-24", "25-44", "45-64", "65+"}
BOROUGHS = {"BX": "Bronx", "BK": "Brooklyn", "MN": "Manhattan", "QN": "Queens", "SI": "Staten Island"}
NUM = re.compile(r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\Z")


def split(line: str) -> list[str]:
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            f = f[1:-1].replace('""', '"')
        out.append(f)
    return out


def num(text):
    if text is None or not NUM.match(text):
        return None
    v = float(text)
    return v if math.isfinite(v) else None


def coord_ok(lat, lon):
    return lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180


def jtrim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 32:
        i += 1
    while j > i and ord(s[j - 1]) <= 32:
        j -= 1
    return s[i:j]


def fill(s):
    return "UNKNOWN" if s == "" else s


def year_of(date: str):
    t = jtrim(date)[6:]
    if re.match(r"^[+-]?[0-9]+\Z", t):
        v = int(t)
        if -2**31 <= v < 2**31:
            return v
    return None


# Cleaners: each returns (kept rows as dicts, rejects [(line, reason)], counts)

def clean_incidents(lines):
    kept, rej, c = [], [], Counter()
    for line in lines:
        if line.startswith("CMPLNT_NUM"):
            c["header"] += 1
            continue
        f = split(line)
        reason = None
        if len(f) != 35:
            reason = "field_count"
        elif any(f[i] == "" for i in (0, 6, 21, 22, 27, 28)):
            reason = "missing_field"
        elif year_of(f[6]) is None:
            reason = "bad_date"
        elif not coord_ok(num(f[27]), num(f[28])):
            reason = "bad_coordinate"
        if reason:
            rej.append((line, reason))
            c["rejected"] += 1
            continue
        if year_of(f[6]) < 2019:
            c["filtered"] += 1
            continue
        c["kept"] += 1
        kept.append(dict(complaint_id=f[0], report_date=f[6], offense=fill(f[8]), level=fill(f[12]),
                         borough=fill(f[13]), lat=num(f[27]), lon=num(f[28]), x_coord=f[21],
                         y_coord=f[22], suspect_age=f[23] if f[23] in AGES else "UNKNOWN",
                         suspect_race=fill(f[24]), suspect_sex=fill(f[25])))
    return kept, rej, c


WKT = re.compile(r"^POINT \(([^ ()]+) ([^ ()]+)\)\Z")


def clean_stations(lines):
    kept, rej, c = [], [], Counter()
    for line in lines:
        if line.startswith("URL"):
            c["header"] += 1
            continue
        f = split(line)
        reason = None
        lat = lon = None
        if len(f) != 6:
            reason = "field_count"
        elif f[5] == "":
            reason = "empty_last_field"
        elif any(f[i] == "" for i in (1, 2, 3)):
            reason = "missing_field"
        else:
            m = WKT.match(f[3])
            if m:
                lon, lat = num(m.group(1)), num(m.group(2))
            if not m or not coord_ok(lat, lon):
                reason = "bad_geometry"
        if reason:
            rej.append((line, reason))
            c["rejected"] += 1
            continue
        c["kept"] += 1
        kept.append(dict(station_id=f[1], name=f[2], lat=lat, lon=lon, lines=fill(f[4])))
    return kept, rej, c


def school_point(loc):
    i = loc.find("NY 1")
    if i < 0:
        return None
    tail = loc[i + 3:]
    j = tail.find("(")
    if j < 0:
        return None
    zipc = tail[:j]
    k = tail.find(")", j)
    if k < 0:
        return None
    inner = tail[j + 1:k]
    if inner.count(",") != 1:
        return None
    a, b = inner.split(",")
    lat, lon = num(jtrim(a)), num(jtrim(b))
    if not coord_ok(lat, lon):
        return None
    return jtrim(zipc), lat, lon


def clean_schools(lines):
    kept, rej, c = [], [], Counter()
    for line in lines:
        if line.startswith("FISCAL_YEAR"):
            c["header"] += 1
            continue
        f = split(line)
        reason = None
        if len(f) != 39:
            reason = "field_count"
        elif any(f[i] == "" for i in (0, 20, 38)):
            reason = "missing_field"
        elif school_point(f[38]) is None:
            reason = "bad_location"
        if reason:
            rej.append((line, reason))
            c["rejected"] += 1
            continue
        z, lat, lon = school_point(f[38])
        c["kept"] += 1
        kept.append(dict(school_code=jtrim(f[0]), bbl=jtrim(f[20]), lat=lat, lon=lon, zipcode=z,
                         name=jtrim(f[4]), grades=jtrim(f[9]), open_date=jtrim(f[10])))
    return kept, rej, c


def clean_valuations(lines, year="2020"):
    kept, rej, c = [], [], Counter()
    for line in lines:
        if line.startswith("PARID"):
            c["header"] += 1
            continue
        f = split(line)
        if len(f) != 139:
            rej.append((line, "field_count"))
            c["rejected"] += 1
            continue
        if (year is not None and f[7] != year) or (year is None and f[7] == ""):
            c["filtered"] += 1
            continue
        reason = None
        if any(f[i] == "" for i in (0, 1, 2, 3, 57, 77, 88)):
            reason = "missing_field"
        elif not re.match(r"^-?[0-9]+\Z", f[57]):
            reason = "bad_value"
        elif num(f[88]) is None:
            reason = "bad_area"
        if reason:
            rej.append((line, reason))
            c["rejected"] += 1
            continue
        value, area = int(f[57]), num(f[88])
        if value == 0 or area == 0:
            c["filtered"] += 1
            continue
        c["kept"] += 1
        kept.append(dict(parcel_id=f[0], zipcode=f[77], market_value=value, boro_code=f[1], block=f[2],
                         lot=f[3], zoning=f[73], year_built=f[90], area=area, year=f[7]))
    return kept, rej, c


def clean_lots(lines):
    kept, rej, c = [], [], Counter()
    for line in lines:
        if line.startswith("borough"):
            c["header"] += 1
            continue
        f = split(line)
        reason = None
        if len(f) < 75:
            reason = "field_count"
        elif f[73] == "" or f[74] == "":
            reason = "missing_coordinate"
        elif not coord_ok(num(f[73]), num(f[74])):
            reason = "bad_coordinate"
        elif f[0] not in BOROUGHS:
            reason = "bad_borough"
        if reason:
            rej.append((line, reason))
            c["rejected"] += 1
            continue
        c["kept"] += 1
        kept.append(dict(bbl=f[68], boro_code=fill(f[67]), borough=BOROUGHS[f[0]], block=fill(f[1]),
                         lot=fill(f[2]), zipcode=fill(f[8]), address=fill(f[14]), lat=num(f[73]),
                         lon=num(f[74]), x_coord=f[71], y_coord=f[72]))
    return kept, rej, c


def population(lines):
    out = {}
    for line in lines:
        f = split(line)
        if len(f) < 2 or f[0] == "":
            continue
        p = num(f[1].replace('"', "").replace(",", ""))
        if p is None:
            continue
        out[f[0]] = p
    return out


# Geometry and scores

def hav(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = math.radians(lat2 - lat1), math.radians(lon2 - lon1)
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * R_EARTH * math.asin(math.sqrt(min(h, 1.0)))


def centroids(lots):
    acc = defaultdict(list)
    for r in lots:
        acc[r["boro_code"] + "_" + r["block"]].append((r["lat"], r["lon"]))
    out = {}
    for b, pts in acc.items():
        xs = ys = zs = 0.0
        for la, lo in pts:
            p, l = math.radians(la), math.radians(lo)
            xs += math.cos(p) * math.cos(l)
            ys += math.cos(p) * math.sin(l)
            zs += math.sin(p)
        n = len(pts)
        x, y, z = xs / n, ys / n, zs / n
        out[b] = (math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(math.atan2(y, x)), n)
    return out


def sums(points, blocks, radius=1.5):
    """points: [(lat, lon, weight)] -> {block: (pairs, weight_sum)}"""
    s = {}
    for la, lo, w in points:
        for b, (bla, blo, _) in blocks.items():
            if hav(la, lo, bla, blo) <= radius:
                n, t = s.get(b, (0, 0.0))
                s[b] = (n + 1, t + w)
    return s


def scale(s):
    if not s:
        return {}
    lo, hi = min(v[1] for v in s.values()), max(v[1] for v in s.values())
    return {b: (0.0 if hi == lo else 10 * (v[1] - lo) / (hi - lo)) for b, v in s.items()}


def tokens(lines):
    t = lines.rstrip("-")
    return [] if t == "" else t.split("-")


def layer_points(incidents, stations, schools):
    return {
        "crime": [(r["lat"], r["lon"], 1.0 if r["level"] == "FELONY" else 0.0) for r in incidents],
        "subway": [(r["lat"], r["lon"], float(len(tokens(r["lines"])) + 1)) for r in stations],
        "education": [(r["lat"], r["lon"], 1.0) for r in schools],
    }


def fenced(values):
    v = sorted(values)
    n = len(v)
    if n <= 2:
        return dict(n=n, mean=sum(v) / n, kept=n, q1=None, q3=None, lo=None, hi=None)
    q1 = v[n // 4]
    q3 = v[min((n + n // 2 + 1) // 2, n - 1)]
    iqr = q3 - q1
    lo, hi = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    keep = [x for x in v if lo <= x < hi]
    return dict(n=n, mean=(sum(keep) / len(keep)) if keep else 0.0, kept=len(keep), q1=q1, q3=q3, lo=lo, hi=hi)


def block_prices(valuations, key=lambda r: r["boro_code"] + "_" + r["block"]):
    groups = defaultdict(list)
    for r in valuations:
        groups[key(r)].append(r["market_value"] / r["area"])
    return {k: fenced(v) for k, v in groups.items()}


class Model:
    """Every derived table of one data set, computed by brute force."""

    def __init__(self, raw: dict[str, list[str]], radius=1.5):
        self.raw = raw
        self.incidents, self.inc_rej, self.inc_c = clean_incidents(raw["complaint_lines"])
        self.stations, self.st_rej, self.st_c = clean_stations(raw["station_lines"])
        self.schools, self.sc_rej, self.sc_c = clean_schools(raw["school_lines"])
        self.valuations, self.val_rej, self.val_c = clean_valuations(raw["valuation_lines"])
        self.lots, self.lot_rej, self.lot_c = clean_lots(raw["lot_lines"])
        self.population = population(raw["population_lines"])
        self.blocks = centroids(self.lots)
        self.zips = sorted({(r["boro_code"] + "_" + r["block"], r["zipcode"]) for r in self.lots
                            if r["zipcode"] != "UNKNOWN"})
        self.radius = radius
        pts = layer_points(self.incidents, self.stations, self.schools)
        self.sums = {layer: sums(p, self.blocks, radius) for layer, p in pts.items()}
        self.scaled = {layer: scale(s) for layer, s in self.sums.items()}
        self.price_stats = block_prices(self.valuations)

    def scores(self):
        return {b: {layer: self.scaled[layer].get(b, 0.0) for layer in self.scaled} for b in self.blocks}

    def block_report(self):
        out = {}
        sc = self.scores()
        for b, (la, lo, _) in self.blocks.items():
            st = self.price_stats.get(b)
            if st is None or not st["mean"] > 0:
                continue
            out[b] = (sc[b]["crime"], sc[b]["subway"], sc[b]["education"], st["mean"], la, lo)
        return out

    def zip_report(self):
        rep = self.block_report()
        acc = defaultdict(list)
        for b, z in self.zips:
            if b in rep:
                acc[z].append(rep[b])
        out = {}
        for z, rows in acc.items():
            n = len(rows)
            out[z] = tuple(sum(r[i] for r in rows) / n for i in range(4)) + (self.population.get(z, 0.0),)
        return out
