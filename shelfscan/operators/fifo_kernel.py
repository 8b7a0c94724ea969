"""Vectorised scan behind the exact FIFO projection.

Within one product, in timeline order, let P, O and E be cumulative produced, ordered and
potential-waste units, and M and W cumulative missed sales and waste. The least solution of

    M[i] = max(0, max over j <= i of O[j] + W[j] - P[j])
    W[i] = max(0, max over j <= i of E[j] + M[j] - O[j])

is the stock S = P - O + M - W kept inside [0, P - E] by a two-sided reflection:

    S[i] = clamp(S[i-1] + p[i] - o[i], 0, P[i] - E[i])

where a fall below 0 is a missed sale and a rise above the units still alive (P - E) is waste.
Each step is the map s -> clamp(s + a, lo, hi); such maps are closed under composition, so the
scan runs as a log-depth prefix composition over numpy arrays instead of a Python loop.

Rows tied on (product, day, sort_order, reference) form one step and share every cumulative
value. Rows must arrive sorted by (product, day with undated last, sort_order, reference,
measure). State is carried across Arrow batches, so a product may span any number of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

# Far outside any reachable stock level; used to probe a chunk's transfer function.
BIG = 1 << 55
NO_DAY = np.iinfo(np.int32).max

STATE_COLUMNS = ("start_p", "start_o", "start_e", "start_s", "start_m", "start_w",
                 "start_cont")

OUTPUT_COLUMNS = ("rt_produced", "rt_ordered", "rt_potential_waste", "rt_missed_sales",
                  "rt_waste", "stock", "missed_sales_qty", "waste_qty")


@dataclass
class Carry:
    """State at the end of a product's last complete step."""

    product: object
    p: int
    o: int
    e: int
    s: int
    m: int
    w: int


def compose_scan(a: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """Inclusive prefix composition of maps s -> clamp(s + a, lo, hi); returns each prefix at 0.

    The first map must be constant (lo == hi); every segment start is made constant by the
    caller, so each prefix is constant and its value is the state after that step.
    """
    a = a.copy()
    lo = lo.copy()
    hi = hi.copy()
    n = len(a)
    d = 1
    while d < n:
        a_cur, lo_cur, hi_cur = a[d:], lo[d:], hi[d:]
        new_lo = np.minimum(np.maximum(lo[:-d] + a_cur, lo_cur), hi_cur)
        new_hi = np.minimum(np.maximum(hi[:-d] + a_cur, lo_cur), hi_cur)
        new_a = a[:-d] + a_cur
        lo[d:] = new_lo
        hi[d:] = new_hi
        a[d:] = new_a
        d *= 2
    return lo


def _segmented_cumsum(x: np.ndarray, seg_start: np.ndarray, init: np.ndarray) -> np.ndarray:
    """Cumulative sum restarting at each True of seg_start, plus the segment's initial value."""
    c = np.cumsum(x)
    seg_id = np.cumsum(seg_start) - 1
    starts = np.flatnonzero(seg_start)
    base = (c - x)[starts]
    return c - base[seg_id] + init[seg_id]


def scan_block(prod, day, sort_key, ref, p, o, e, carry: Carry | None,
               starts: dict | None = None):
    """Scan rows whose last step is complete.

    `carry` continues the first product when it matches. `starts` optionally gives, per row,
    the state a product segment starting at that row begins from (used for chunks of long
    timelines); `start_cont` true means the chunk continues an earlier one, so its first
    row's deltas are measured from the start state instead of being NULL.
    Returns (columns dict, new carry).
    """
    n = len(p)
    new_prod = np.empty(n, dtype=bool)
    new_prod[0] = carry is None or prod[0] != carry.product
    if n > 1:
        new_prod[1:] = prod[1:] != prod[:-1]
    new_step = new_prod.copy()
    new_step[0] = True  # the carried step, if any, was complete
    if n > 1:
        new_step[1:] |= ((day[1:] != day[:-1]) | (sort_key[1:] != sort_key[:-1])
                         | (ref[1:] != ref[:-1]))
    step_rows = np.flatnonzero(new_step)
    step_of_row = np.cumsum(new_step) - 1
    ps = np.add.reduceat(p, step_rows)
    os_ = np.add.reduceat(o, step_rows)
    es = np.add.reduceat(e, step_rows)

    seg_start = new_prod[step_rows].copy()
    seg_start[0] = True
    seg_rows = step_rows[seg_start]  # first row of each segment
    nseg = len(seg_rows)
    init = {k: np.zeros(nseg, dtype=np.int64) for k in "poesmw"}
    cont = np.zeros(nseg, dtype=bool)
    if starts is not None:
        has = ~pd.isna(starts["start_cont"][seg_rows])
        if has.any():
            for k in "poesmw":
                vals = starts[f"start_{k}"][seg_rows]
                init[k][has] = vals[has].astype(np.int64)
            cont[has] = starts["start_cont"][seg_rows][has].astype(bool)
    if not new_prod[0]:
        init["p"][0], init["o"][0], init["e"][0] = carry.p, carry.o, carry.e
        init["s"][0], init["m"][0], init["w"][0] = carry.s, carry.m, carry.w
        cont[0] = True

    P = _segmented_cumsum(ps, seg_start, init["p"])
    O = _segmented_cumsum(os_, seg_start, init["o"])
    E = _segmented_cumsum(es, seg_start, init["e"])
    alive = P - E
    delta = ps - os_
    seg_id = np.cumsum(seg_start) - 1
    s0 = init["s"][seg_id]

    a = delta.copy()
    lo = np.zeros_like(delta)
    hi = alive.copy()
    first = np.flatnonzero(seg_start)
    const = np.minimum(np.maximum(s0[first] + delta[first], 0), alive[first])
    a[first] = 0
    lo[first] = const
    hi[first] = const
    S = compose_scan(a, lo, hi)

    s_prev = np.empty_like(S)
    s_prev[0] = s0[0]
    if len(S) > 1:
        s_prev[1:] = S[:-1]
    s_prev[first] = s0[first]
    x = s_prev + delta
    miss = np.maximum(-x, 0)
    waste = np.maximum(x - alive, 0)
    M = _segmented_cumsum(miss, seg_start, init["m"])
    W = _segmented_cumsum(waste, seg_start, init["w"])

    Pr, Or, Er = P[step_of_row], O[step_of_row], E[step_of_row]
    Mr, Wr, Sr = M[step_of_row], W[step_of_row], S[step_of_row]
    dM = np.empty(n, dtype=np.float64)
    dW = np.empty(n, dtype=np.float64)
    if n > 1:
        dM[1:] = Mr[1:] - Mr[:-1]
        dW[1:] = Wr[1:] - Wr[:-1]
    row_seg = seg_id[step_of_row]
    prev_m = init["m"][row_seg]
    prev_w = init["w"][row_seg]
    seg_first_rows = seg_rows
    dM[seg_first_rows] = Mr[seg_first_rows] - prev_m[seg_first_rows]
    dW[seg_first_rows] = Wr[seg_first_rows] - prev_w[seg_first_rows]
    null_rows = seg_first_rows[~cont]
    dM[null_rows] = np.nan
    dW[null_rows] = np.nan

    out = {
        "rt_produced": Pr, "rt_ordered": Or, "rt_potential_waste": Er,
        "rt_missed_sales": Mr, "rt_waste": Wr, "stock": Sr,
        "missed_sales_qty": dM, "waste_qty": dW,
    }
    new_carry = Carry(prod[-1], int(P[-1]), int(O[-1]), int(E[-1]), int(S[-1]), int(M[-1]),
                      int(W[-1]))
    return out, new_carry


class FifoScanner:
    """Feeds sorted pandas batches through scan_block, holding back the trailing step."""

    def __init__(self, key_columns=("product_code", "day_key", "sort_order", "reference_number")):
        self.keys = key_columns
        self.carry: Carry | None = None
        self.pending: pd.DataFrame | None = None

    def _complete_prefix(self, pdf: pd.DataFrame) -> int:
        """Number of leading rows whose steps are complete (all but the trailing step)."""
        last = pdf.iloc[-1]
        same = np.ones(len(pdf), dtype=bool)
        for k in self.keys:
            same &= (pdf[k].to_numpy() == last[k])
        # the trailing step is the maximal suffix equal to the last row
        idx = np.flatnonzero(~same)
        return 0 if len(idx) == 0 else int(idx[-1]) + 1

    def feed(self, pdf: pd.DataFrame, final: bool = False) -> pd.DataFrame | None:
        if self.pending is not None and len(self.pending):
            pdf = pd.concat([self.pending, pdf], ignore_index=True)
        self.pending = None
        if len(pdf) == 0:
            return None
        cut = len(pdf) if final else self._complete_prefix(pdf)
        if cut < len(pdf):
            self.pending = pdf.iloc[cut:].reset_index(drop=True)
            pdf = pdf.iloc[:cut].reset_index(drop=True)
        if len(pdf) == 0:
            return None
        return self._scan(pdf)

    def finish(self) -> pd.DataFrame | None:
        if self.pending is None or len(self.pending) == 0:
            return None
        pdf, self.pending = self.pending, None
        return self._scan(pdf)

    def _scan(self, pdf: pd.DataFrame) -> pd.DataFrame:
        starts = None
        if "start_cont" in pdf.columns:
            starts = {c: pdf[c].to_numpy() for c in STATE_COLUMNS}
        cols, self.carry = scan_block(
            pdf["product_code"].to_numpy(), pdf["day_key"].to_numpy(np.int64),
            pdf["sort_order"].to_numpy(np.int64), pdf["reference_number"].to_numpy(),
            pdf["produced_qty"].to_numpy(np.int64), pdf["ordered_qty"].to_numpy(np.int64),
            pdf["potential_waste_qty"].to_numpy(np.int64), self.carry, starts)
        out = pdf.copy()
        for k, v in cols.items():
            if k in ("missed_sales_qty", "waste_qty"):
                mask = np.isnan(v)
                out[k] = pd.arrays.IntegerArray(np.where(mask, 0, v).astype(np.int64), mask)
            else:
                out[k] = v
        return out


def scan_partition(batches, output_columns):
    """mapInPandas body: exact FIFO values for every row of a sorted partition."""
    scanner = FifoScanner()
    for pdf in batches:
        out = scanner.feed(pdf)
        if out is not None:
            yield _finish_frame(out, output_columns)
    out = scanner.finish()
    if out is not None:
        yield _finish_frame(out, output_columns)


def _finish_frame(out: pd.DataFrame, output_columns) -> pd.DataFrame:
    out["rt_sold"] = out["rt_ordered"] - out["rt_missed_sales"]
    out["sold_qty"] = out["ordered_qty"].astype("Int64") - out["missed_sales_qty"]
    return out[list(output_columns)]

