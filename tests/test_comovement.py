"""Symbols that move together, against pandas on made-up changes."""

import datetime

import numpy as np
import pandas as pd
import pytest

from barforge.operators import comovement


@pytest.mark.parametrize("block", [500, 4])
def test_closest_symbols_match_pandas(spark, monkeypatch, block):
    monkeypatch.setattr(comovement, "BLOCK_SYMBOLS", block)
    rng = np.random.default_rng(1)
    market = rng.normal(size=30)
    table = pd.DataFrame({f"S{k}": market * (k % 4 - 1) + rng.normal(size=30) for k in range(12)})
    table["s1"] = table["S1"]  # the same changes under another spelling
    table["FLAT"] = 0.1
    table["PART"] = [0.1] * 15 + list(rng.normal(size=15))  # flat on the days it shares with SHORT
    table["SHORT"] = [*rng.normal(size=15), *[np.nan] * 15]
    table["FEW"] = [1.0, 2.0, *[np.nan] * 28]
    table[table.columns[:8]] = table[table.columns[:8]].where(rng.random((30, 8)) > 0.3)
    day = datetime.date(2024, 1, 1)
    rows = [(s, day + datetime.timedelta(int(i)), None if np.isnan(v) else float(v)) for s in table for i, v in table[s].items()]
    changes = spark.createDataFrame(rows, "symbol string, trade_dt date, price_change_pct double")

    want = []
    for a in table:
        pairs = []
        for b in table:
            both = table[[a, b]].dropna().to_numpy() if a != b else np.empty((0, 2))
            if len(both) >= 10 and (np.ptp(both, axis=0) > 0).all():
                pairs.append((-round(np.corrcoef(both.T)[0, 1], 6), b, len(both)))
        want += [(a, k + 1, b, n, pytest.approx(-r, abs=2e-6)) for k, (r, b, n) in enumerate(sorted(pairs)[:5])]
    found = sorted(map(tuple, comovement.closest_symbols(changes).collect()))
    assert found == sorted(want, key=lambda r: r[:2])
    assert not any("FLAT" in r or "FEW" in r for r in found)
    assert comovement.closest_symbols(changes.limit(0)).count() == 0
