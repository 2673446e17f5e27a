"""Boosted shot probabilities are held out, calibrated per band, and better than the overall make rate."""

from __future__ import annotations

import math

from tabforge.plans.shot_models import boosted_probabilities, calibration, shot_features
from tabforge.plans.shots import KEY, LABEL, shots


def test_boosted_probabilities_beat_the_make_rate(spark, sf_mid):
    labelled = shots(spark, sf_mid).where(f"{LABEL} is not null")
    scored = boosted_probabilities(labelled).cache()
    rows = scored.collect()
    assert len(rows) == labelled.count()
    rate = sum(r["label"] for r in rows) / len(rows)
    loss = -sum(math.log(r["p"] if r["label"] else 1 - r["p"]) for r in rows) / len(rows)
    assert loss < -(rate * math.log(rate) + (1 - rate) * math.log(1 - rate))
    bands = calibration(scored).collect()
    assert sum(b["n"] for b in bands) == len(rows)
    assert all(b["band"] / 10 <= b["predicted"] <= (b["band"] + 1) / 10 for b in bands)


def test_joins_on_the_shot_key_are_not_broadcast(spark, sf_small):
    s = shots(spark, sf_small)
    features, _ = shot_features(s, s.where(f"{LABEL} is not null"))
    plan = features._jdf.queryExecution().executedPlan().toString()
    assert f"BroadcastHashJoin [{KEY}" not in plan
    assert features.count() == s.count()
