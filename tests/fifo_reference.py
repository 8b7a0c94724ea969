"""Brute-force reference for the FIFO bounds: iterate the two equations until nothing changes.

Independent of the library's one-pass scan; used only by tests.
"""

from __future__ import annotations

from itertools import groupby


def step_key(row):
    day = row["transaction_date"]
    return (day is None, day, row["sort_order"], row["reference_number"])


def iterate_bounds(rows, max_rounds=None):
    """rows: dicts of one product. Returns {step_key: (P, O, E, M, W)} and the rounds used.

    Round k reads only round k-1; stops when a round changes nothing or after max_rounds.
    """
    rows = sorted(rows, key=step_key)
    steps = []
    P = O = E = 0
    for key, grp in groupby(rows, key=step_key):
        grp = list(grp)
        P += sum(r["produced_qty"] for r in grp)
        O += sum(r["ordered_qty"] for r in grp)
        E += sum(r["potential_waste_qty"] for r in grp)
        steps.append((key, P, O, E))
    M = [0] * len(steps)
    W = [0] * len(steps)
    rounds = 0
    while max_rounds is None or rounds < max_rounds:
        newM, newW = [], []
        bm = bw = 0
        for i, (_, p, o, e) in enumerate(steps):
            bm = max(bm, o + W[i] - p)
            bw = max(bw, e + M[i] - o)
            newM.append(bm)
            newW.append(bw)
        rounds += 1
        changed = newM != M or newW != W
        M, W = newM, newW
        if not changed:
            break
    return {k: (p, o, e, M[i], W[i]) for i, (k, p, o, e) in enumerate(steps)}, rounds
