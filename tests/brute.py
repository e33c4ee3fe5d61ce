"""Plain-Python statements of the annotation rules, one file at a time.

The tests compare the Spark jobs with these loops over the same Parquet
tables.  They read whole tables into memory, so they are for small inputs.
"""

from __future__ import annotations

import csv
import json
import math
import re
import statistics
from collections import defaultdict

import pyarrow.parquet as pq

ROOT = "/data/proteomes/"
NUMBER = re.compile(r"[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))")
INTEGER = re.compile(r"[+-]?[0-9]+")


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def lines_of(text: str) -> list[str]:
    if not text:
        return []
    parts = re.split(r"\r\n|\r|\n", text)
    if parts and parts[-1] == "" and re.search(r"(\r\n|\r|\n)$", text):
        parts = parts[:-1]
    return parts


def to_float(text: str):
    t = text.strip()
    return float(t) if NUMBER.fullmatch(t) else None


def taken(folder: str) -> list[dict]:
    out = []
    for r in rows(folder, "structure_files"):
        prefix = f"{ROOT}{r['dataset']}/structures/"
        if not r["path"].startswith(prefix):
            continue
        name = r["path"][len(prefix):]
        if "/" in name or name.startswith(".") or not name.endswith(".pdb"):
            continue
        out.append({**r, "structure_id": name.split(".")[0]})
    return out


def current_files(folder: str) -> dict[str, dict]:
    best: dict[str, dict] = {}
    for r in rows(folder, "search_files"):
        if r["path"] not in best or r["modification_time"] > best[r["path"]]["modification_time"]:
            best[r["path"]] = r
    for path, r in best.items():
        name = path.rsplit("/", 1)[-1]
        r["dataset"] = path[len(ROOT):].split("/")[0] if path.startswith(ROOT) else None
        r["structure_id"] = name[: -len("_search.tsv")] if name.endswith("_search.tsv") else name
    return best


def parse_line(line: str):
    fields = next(csv.reader([line], delimiter="\t")) if line else []
    if len(fields) < 16:
        return None
    score = to_float(fields[3])
    if score is None:
        return None
    try:
        meta = json.loads(fields[15])
    except ValueError:
        return None
    if not isinstance(meta, dict) or "cath" not in meta:
        return None
    label = meta["cath"]
    if label is None:
        return score, "None"
    if not isinstance(label, str):
        return None
    return score, label


def parsed_files(folder: str) -> dict[str, dict]:
    out = {}
    for path, r in current_files(folder).items():
        lines = lines_of(r["content"])
        hits = [(i + 2, parse_line(line)) for i, line in enumerate(lines[1:])]
        out[path] = {**r, "n_lines": len(lines), "hits": hits, "bad": [n for n, p in hits if p is None]}
    return out


def accepted(folder: str) -> list[tuple]:
    out = []
    for path, f in parsed_files(folder).items():
        if f["bad"]:
            continue
        for line_no, (score, label) in f["hits"]:
            out.append((f["dataset"], f["structure_id"], path, line_no, score, label))
    return out


def structure_means(folder: str) -> dict[tuple, tuple]:
    groups = defaultdict(list)
    for dataset, sid, _, _, score, _ in accepted(folder):
        groups[(dataset, sid)].append(score)
    return {k: (len(v), math.fsum(v) / len(v) if all(map(math.isfinite, v)) else sum(v) / len(v)) for k, v in groups.items()}


def class_totals(folder: str) -> dict[tuple, int]:
    totals = defaultdict(int)
    for dataset, _, _, _, _, label in accepted(folder):
        totals[(dataset, label)] += 1
    datasets = {r["dataset"] for r in rows(folder, "structure_files")} | {k[0] for k in totals}
    for d in datasets:
        totals.setdefault((d, "UNASSIGNED"), 0)
    return dict(totals)


def mean_std(values: list[float]) -> tuple[float, float]:
    if not all(map(math.isfinite, values)):
        return sum(values) / len(values), (math.nan if len(values) > 1 else 0.0)
    mean = statistics.mean(values) if values else 0.0
    std = statistics.stdev(values) if len(values) > 1 else 0.0
    return mean, std


def reports(folder: str) -> list[dict]:
    out = []
    for r in rows(folder, "report_files"):
        prefix = f"{ROOT}{r['dataset']}/reports/"
        if not r["path"].startswith(prefix):
            continue
        name = r["path"][len(prefix):]
        if "/" in name or not name.endswith(".parsed"):
            continue
        out.append({**r, "lines": lines_of(r["content"])})
    return out


def report_mean(lines: list[str]):
    first = lines[0].strip()
    value = to_float(first.split(":")[-1].strip())
    if value is None:
        return None
    token = first.split()[0] if first.split() else ""
    return token.lstrip("#"), value


def report_counts(lines: list[str]) -> list[tuple]:
    out = []
    for i, line in enumerate(lines[2:], start=3):
        parts = line.strip().split(",")
        if len(parts) != 2 or not INTEGER.fullmatch(parts[1].strip()):
            break
        out.append((i, parts[0], int(parts[1].strip())))
    return out


def latest_attempts(folder: str) -> dict[str, dict]:
    runs = {r["run_id"]: r for r in rows(folder, "tool_runs")}
    by_path = defaultdict(list)
    for r in runs.values():
        by_path[r["path"]].append(r)
    out = {}
    for path, attempts in by_path.items():
        last = max(attempts, key=lambda r: (r["started_at"], r["run_id"]))
        code = last["exit_code"]
        out[path] = {
            "n_attempts": len(attempts),
            "n_stopped": sum(1 for r in attempts if r["exit_code"] is None),
            "run_id": last["run_id"],
            "outcome": "stopped" if code is None else ("ok" if code == 0 else "failed"),
        }
    return out


def annotation_status(folder: str) -> dict[str, tuple]:
    files = parsed_files(folder)
    latest = latest_attempts(folder)
    means = structure_means(folder)
    out = {}
    for t in taken(folder):
        output = f"{ROOT}{t['dataset']}/output/{t['structure_id']}_search.tsv"
        attempt = latest.get(t["path"])
        f = files.get(output)
        if attempt and attempt["outcome"] != "ok":
            status = "tool_failed"
        elif f is None:
            status = "missing_output"
        elif f["n_lines"] <= 1:
            status = "no_hits"
        elif f["bad"]:
            status = "parse_error"
        else:
            status = "ok"
        n, mean = means.get((t["dataset"], t["structure_id"]), (None, None)) if status == "ok" else (None, None)
        out[t["path"]] = (t["dataset"], t["structure_id"], status, n, mean)
    return out
