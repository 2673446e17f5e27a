"""Survival models on stored features."""

import pytest

from tabforge.plans import passenger_models
from tabforge.plans.passengers import passengers


def test_survival_models_are_fitted_on_stored_features(spark, sf_small, monkeypatch):
    class Seen(Exception):
        pass

    def look(estimator, grid, rows):
        raise Seen(rows._jdf.queryExecution().analyzed().toString())

    monkeypatch.setattr(passenger_models, "_tuned", look)
    with pytest.raises(Seen) as plan:
        passenger_models.compare_models(passenger_models.survival_features(passengers(spark, sf_small)))
    assert "Join" not in str(plan.value)
