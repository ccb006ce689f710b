"""Feature drift (PSI) against a brute-force computation over the same binned values."""

from __future__ import annotations

import math

import numpy as np

from riskforge.plans import runs
from riskforge.plans import features
from riskforge.operators.binning import quantile_bin_edges
from riskforge.sources.tables import read_transactions, table_path


def test_feature_stability_matches_brute_force(spark, sf001):
    got = {r["feature"]: r for r in runs.feature_stability(spark, sf001).collect()}
    history = read_transactions(spark, table_path(sf001, "transactions"))
    new = read_transactions(spark, table_path(sf001, "new_transactions"))
    stage, wide = features.fit_feature_stage(history)
    hist_long = features.to_long(features.scale(wide, stage), stage, ["CustomerId"]).toPandas()
    new_long = features.to_long(features.scale(features.features_for(new, stage), stage), stage,
                                ["CustomerId"]).toPandas()
    edges = {r["feature"]: r["edges"] for r in quantile_bin_edges(
        features.to_long(features.scale(wide, stage), stage, ["CustomerId"])).collect()}
    binned = {f: e for f, e in edges.items() if len(e) >= 3}
    assert set(got) == set(binned)

    def shares(values, e):
        interior = np.array(e[1:-1])
        bins = (values[:, None] > interior[None, :]).sum(axis=1)
        return np.bincount(bins, minlength=len(e) - 1) / len(values)

    for f, e in binned.items():
        h = np.maximum(shares(hist_long.loc[hist_long.feature == f, "value"].to_numpy(), e), 1e-4)
        n = np.maximum(shares(new_long.loc[new_long.feature == f, "value"].to_numpy(), e), 1e-4)
        psi = float(np.sum((n - h) * np.log(n / h)))
        assert math.isclose(got[f]["psi"], psi, rel_tol=1e-9, abs_tol=1e-12), f
        assert got[f]["drift"] == ("significant" if psi > 0.25 else "moderate" if psi > 0.1 else "stable")
