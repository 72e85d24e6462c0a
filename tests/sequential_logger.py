"""A plain sequential re-statement of the two loggers, used as the
brute-force expectation for the distributed ingest.

It walks each session's readings in (ts, seq) order exactly as a single
logger process would, one reading at a time.
"""

from __future__ import annotations

import math
import struct
from datetime import datetime, timezone

import pandas as pd

TAIL_US = 11_000_000


def _us(ts) -> int:
    ts = pd.Timestamp(ts)
    if ts.tzinfo is None:
        ts = ts.tz_localize("UTC")
    return int(ts.value // 1000)


def _feed(payload):
    if payload is None or len(payload) != 4:
        return None, False
    v = struct.unpack(">f", bytes(payload))[0]
    return (None if math.isnan(v) else float(v)), True


def runs_of(signals):
    """signals: list of (ts_us, seq, 'START'|'STOP') sorted by (ts, seq)."""
    runs, e_prev, prev_stop = [], None, False
    current = None
    for ts_us, _seq, sig in signals:
        e = ts_us if e_prev is None else max(ts_us, e_prev + (TAIL_US if prev_stop else 0))
        if sig == "START":
            if current is None:
                current = {"open": e, "starts": [e], "stop": None}
                runs.append(current)
            else:
                current["starts"].append(e)
        else:
            if current is not None:
                current["stop"] = e
                current = None
        e_prev, prev_stop = e, sig == "STOP"
    return runs


def run_name(acq_id, open_us):
    stamp = datetime.fromtimestamp(open_us / 1e6, tz=timezone.utc).strftime("%Y%m%d_%H%M%S")
    return f"{acq_id}_output_{stamp}"


def ingest(readings: pd.DataFrame, acquisitions: pd.DataFrame) -> list[tuple]:
    acq = {r.acq_id: r for r in acquisitions.itertuples(index=False)}
    rows_out = []
    readings = readings.drop_duplicates(subset=["acq_id", "seq"])
    readings = readings[readings["ts"].notna()]
    for acq_id, grp in readings.groupby("acq_id"):
        info = acq.get(acq_id)
        layout = info.layout if info is not None else "A"
        cohort = info.cohort if info is not None and info.cohort is not None else acq_id
        recs = sorted(
            ((_us(r.ts), int(r.seq), r.kind, r.counts, r.temps, r.payload) for r in grp.itertuples(index=False)),
            key=lambda x: (x[0], x[1]),
        )
        forces = [r for r in recs if r[2] == "force"]
        if not forces:
            tare = None
        else:
            tare = forces[0]
            if tare[3] is None or len(tare[3]) < 3:
                continue
        signals = []
        for us, seq, kind, _c, _t, payload in recs:
            if kind == "control" and payload is not None:
                h = bytes(payload).hex().upper()
                if h in ("0100", "0000"):
                    signals.append((us, seq, "START" if h == "0100" else "STOP"))
        for run in runs_of(signals):
            close = run["stop"] + TAIL_US if run["stop"] is not None else None
            rid = run_name(acq_id, run["open"])
            inside = [r for r in recs if r[0] >= run["open"] and (close is None or r[0] < close)]
            starts = run["starts"]

            def start_at(us):
                return max(s for s in starts if s <= us)

            def origin_at(us):
                s = start_at(us)
                if layout == "A":
                    return s
                later = [s2 for s2 in starts if s2 > s]
                end = min(later) if later else close
                for r in inside:
                    if r[2] == "force" and r[3] is not None and len(r[3]) >= 3 and r[0] >= s and (end is None or r[0] < end):
                        return r[0]
                return None

            out = []
            latch = None
            for us, seq, kind, counts, temps, payload in inside:
                if kind == "feed" and layout == "B":
                    v, ok = _feed(payload)
                    if ok and v is not None:
                        latch = v
                elif kind == "force" and counts is not None and len(counts) >= 3 and tare is not None and seq != tare[1]:
                    o = origin_at(us)
                    f = (tare[3][2] - counts[2]) / 1e6
                    out.append((us, 0, seq, (us - o) / 1e6, f, latch if layout == "B" else None, None, None, False))
                    latch = None
                elif kind == "temp":
                    o = origin_at(us)
                    if o is None or us < o:
                        continue

                    def slot(i):
                        if temps is None or len(temps) <= i or temps[i] is None:
                            return None
                        v = float(temps[i])
                        return None if math.isnan(v) else v

                    out.append((us, 0, seq, (us - o) / 1e6, None, None, slot(1), slot(2), False))
            if run["stop"] is not None:
                st = run["stop"]
                o = origin_at(st)
                t = 0.0 if o is None or o > st else (st - o) / 1e6
                out.append((st, 1, 0, t, None, None, None, None, True))
            out.sort(key=lambda x: (x[0], x[1], x[2]))
            for i, r in enumerate(out):
                rows_out.append((cohort, rid, i, r[3], r[4], r[5], r[6], r[7], r[8]))
    return rows_out
