"""Plain-Python versions of the raw-file and feed rules, used as test oracles.

They read the Parquet tables with pyarrow and apply the rules line by line
with the standard ``csv`` and ``json`` modules, independently of Spark.
"""

from __future__ import annotations

import csv
import json
import re
from collections import defaultdict

import pyarrow.parquet as pq

NUMERAL = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
INTEGER = re.compile(r"^[+-]?[0-9]+$")
CORE = ["SP.POP.TOTL", "NY.GDP.PCAP.CD", "SI.POV.GAPS", "SP.DYN.LE00.IN",
        "SE.SEC.ENRR", "SI.POV.GINI", "SL.UEM.TOTL.ZS", "EN.ATM.CO2E.PC"]
MEASURES = ["co2", "ch4", "n2o", "co2e_100yr", "co2e_20yr", "total", "energy"]


def norm(name: str) -> str:
    return name.strip().lower().replace(" ", "_").replace(".", "_")


def num(cell):
    if cell is None or not NUMERAL.match(cell):
        return None
    return float(cell)


def integer(cell):
    if cell is None or not INTEGER.match(cell):
        return None
    return int(cell)


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def file_year(path: str):
    m = re.search(r"_([^_/]*)\.csv$", path)
    return integer(m.group(1)) if m else None


def raw_files(folder: str) -> dict[str, dict]:
    """path -> {'names': [...], 'lines': [(line_no, {name: cell})]}."""
    by_path = defaultdict(list)
    for r in rows(folder, "raw_lines"):
        by_path[r["path"]].append((r["line_no"], r["line"]))
    files = {}
    for path, lines in by_path.items():
        lines.sort()
        header = None
        data = []
        for no, line in lines:
            fields = next(csv.reader([line])) if line else [""]
            if no == 1:
                header = [norm(f) for f in fields]
            elif line.strip() != "":
                data.append((no, fields))
        if header is None:
            continue
        parsed = []
        for no, fields in data:
            cells = {}
            for i, name in enumerate(header):
                if name not in cells:
                    cells[name] = fields[i] if i < len(fields) else None
            parsed.append((no, cells))
        files[path] = {"names": header, "lines": parsed}
    return files


def emission_panel(folder: str) -> dict[tuple, dict]:
    acc = {}
    for path, f in raw_files(folder).items():
        if "/climate_trace/global_emissions_" not in path:
            continue
        year = file_year(path)
        for _, cells in f["lines"]:
            c = cells.get("country")
            country = c if c not in (None, "") else None
            a = acc.setdefault((country, year), {m: None for m in MEASURES})
            for m in MEASURES:
                v = num(cells.get(m))
                if v is not None:
                    a[m] = v if a[m] is None else a[m] + v
    for a in acc.values():
        e, t = a["energy"], a["total"]
        a["energy_percent"] = None if e is None or t is None or t == 0 else e / t * 100
    return acc


def indicator_rows(folder: str) -> list[dict]:
    out = []
    cols = [norm(c) for c in CORE] + ["extra_metric"]
    for path, f in raw_files(folder).items():
        if "/world_bank/world_bank_indicators_" not in path:
            continue
        year = file_year(path)
        for _, cells in f["lines"]:
            c = cells.get("country")
            r = {"country": c if c not in (None, "") else None, "year": year}
            for m in cols:
                r[m] = num(cells.get(m))
            p, q = r["sp_pop_totl"], r["en_atm_co2e_pc"]
            r["total_emissions"] = None if p is None or q is None else p * q
            out.append(r)
    return out


def is_json_array(text):
    if text is None:
        return False
    try:
        return isinstance(json.loads(text), list)
    except ValueError:
        return False


def valid_observations(folder: str) -> list[dict]:
    seen = set()
    out = []
    for r in rows(folder, "indicator_responses"):
        if r["endpoint"] != "indicator" or r["status"] != 200 or not is_json_array(r["body"]):
            continue
        if r["fetch_id"] in seen:
            continue
        seen.add(r["fetch_id"])
        body = json.loads(r["body"])
        items = body[1] if len(body) > 1 and isinstance(body[1], list) else []
        for pos, it in enumerate(items):
            v = it.get("value")
            c = it.get("countryiso3code")
            if v is None or c in (None, "") or isinstance(v, bool) or not isinstance(v, (int, float)):
                continue
            out.append({"fetch_id": r["fetch_id"], "pos": pos, "run_id": r["run_id"],
                        "indicator": r["indicator"], "year": r["year"], "country": c,
                        "value": float(v), "fetched_at": r["fetched_at"]})
    return out


def emission_entries(folder: str) -> list[dict]:
    seen = set()
    out = []
    for r in rows(folder, "emission_responses"):
        if r["endpoint"] != "country/emissions" or r["status"] != 200 or not is_json_array(r["body"]):
            continue
        if r["fetch_id"] in seen:
            continue
        seen.add(r["fetch_id"])
        for pos, rec in enumerate(json.loads(r["body"])):
            em = rec.get("emissions") or {}
            for gas, v in em.items():
                val = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
                out.append({"fetch_id": r["fetch_id"], "pos": pos, "gas": gas, "run_id": r["run_id"],
                            "year": r["year"], "country": rec.get("country"), "value": val,
                            "fetched_at": r["fetched_at"]})
    return out


def order_key(o: dict):
    return (o["fetched_at"], o["fetch_id"], o["pos"])


def pick_per_key(obs: list[dict], keys: tuple[str, ...], metric: str, pick: str) -> dict:
    """{key: {metric value: picked value}} by arrival order."""
    best = {}
    for o in obs:
        if o["value"] is None:
            continue
        k = tuple(o[c] for c in keys)
        slot = best.setdefault(k, {})
        cur = slot.get(o[metric])
        better = cur is None or (order_key(o) < cur[0] if pick == "first" else order_key(o) > cur[0])
        if better:
            slot[o[metric]] = (order_key(o), o["value"])
    return {k: {m: v[1] for m, v in slot.items()} for k, slot in best.items()}


def sector_emissions(folder: str) -> dict:
    acc = {}
    for path, f in raw_files(folder).items():
        if "/climate_trace/global_emissions_" not in path:
            continue
        year = file_year(path)
        for _, cells in f["lines"]:
            c = cells.get("country")
            s = cells.get("sector")
            key = (c if c not in (None, "") else None, year, s if s not in (None, "") else None)
            a = acc.setdefault(key, {"total": None, "sources": set()})
            v = num(cells.get("total"))
            if v is not None:
                a["total"] = v if a["total"] is None else a["total"] + v
            sid = integer(cells.get("source_id"))
            if sid is not None:
                a["sources"].add(sid)
    return {k: (a["total"], len(a["sources"])) for k, a in acc.items()}
