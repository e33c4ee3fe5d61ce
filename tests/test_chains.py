"""Domains found in rounds along whole chains."""

import time

import numpy as np
import pyarrow as pa
from foldstats.plans import jobs

DIM = 8
SEGMENTS = "segment_id long, dataset string, structure_id string, first_residue int, last_residue int, embedding array<float>"
LIBRARY = "target_id long, cath_id string, n_residues int, embedding array<float>"


def one_by_one(segments, library, alike):
    """The same rounds in plain Python: every stretch of what is open, scored anew each time."""
    longest = max(n for _, _, n, _ in library)
    unit = [(t, np.array(e, np.float32).astype(float) / np.linalg.norm(np.array(e, np.float32).astype(float))) for t, _, _, e in library]
    found = set()
    for name in {s[2] for s in segments}:
        left = sorted({s[3:5]: s for s in reversed(segments) if s[2] == name}.values(), key=lambda s: s[3])
        number = 0
        while True:
            number += 1
            tried = []
            for a in range(len(left)):
                for b in range(a, len(left)):
                    part = left[a : b + 1]
                    good = [s[5] for s in part if s[5] is not None and any(s[5])]
                    if sum(s[4] - s[3] + 1 for s in part) > longest or not all(s[5] is not None and any(s[5]) for s in (part[0], part[-1])):
                        continue
                    v = np.sum(np.array(good, np.float32).astype(float), axis=0)
                    score, target = max((float(u @ v) / np.linalg.norm(v), -t) for t, u in unit)
                    if score >= alike:
                        tried.append((-score, a - b, a, b, -target))
            best, gone, near = [], set(), set()
            for _, _, a, b, target in sorted(tried):
                span = set(range(a, b + 1))
                if span & gone:
                    continue
                if not span & near:
                    best.append((a, b, target))
                    gone |= span
                near |= {a - 1, b + 1} | span
            if not best:
                break
            for a, b, target in best:
                found.add((name, number, left[a][3], left[b][4], target))
            left = [s for k, s in enumerate(left) if k not in gone]
    return found


def ends(rows):
    return {(r.structure_id, r.round, int(r.chopping.split("-")[0]), int(r.chopping.split("-")[-1]), r.target_id) for r in rows}


def test_found_domains_do_not_overlap(spark, tables):
    seen = set()
    for row in jobs.iterative_domain_search(spark, tables).collect():
        residues = {(row.dataset, row.structure_id, r) for part in row.chopping.split(",") for r in range(int(part.split("-")[0]), int(part.split("-")[1]) + 1)}
        assert len(residues) == row.n_residues and not residues & seen
        seen |= residues
    assert seen
