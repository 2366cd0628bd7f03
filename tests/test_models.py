"""Fare models: exact recovery, reload, evaluation and trimmed refits against numpy."""

from __future__ import annotations

import numpy as np

from hackney.operators.regression import fit_ols, training_rows
from hackney.plans import jobs
from hackney.plans.inputs import staged_trips
from tests.conftest import data_dir


def _frame(spark, rows):
    return spark.createDataFrame(rows, "month string, features array<double>, fare_amt double")


def test_fit_recovers_noise_free_plane(spark):
    rng = np.random.default_rng(3)
    rows = []
    for m, shift in (("2009-01", 0.0), ("2009-02", 1.0)):
        for _ in range(60):
            a, b, c = rng.uniform(0, 10, 3)
            rows.append((m, [float(a), float(b), float(c)], float(1 + shift + 2 * a + 3 * b + 4 * c)))
    rows.append(("2009-03", [1.0, 2.0, 3.0], 5.0))
    # A month whose third feature copies the first: the fit is not unique.
    rows += [("2009-04", [float(i), float(i * i), float(i)], float(i)) for i in range(10)]
    got = {r.month: r for r in fit_ols(_frame(spark, rows), ["month"]).collect()}
    assert set(got) == {"2009-01", "2009-02", "2009-04"}
    assert got["2009-04"].intercept is None and got["2009-04"].n_rows == 10
    unique = fit_ols(_frame(spark, rows), ["month"], unique_only=True)
    assert {r.month for r in unique.collect()} == {"2009-01", "2009-02"}
    for m, shift in (("2009-01", 0.0), ("2009-02", 1.0)):
        r = got[m]
        assert np.allclose([r.intercept, r.coef_trip_distance, r.coef_trip_duration,
                            r.coef_haversine_distance], [1 + shift, 2, 3, 4], atol=1e-6)
        assert r.n_rows == 60


def test_fit_matches_numpy_least_squares(spark):
    root = data_dir("sf0.01")
    train = training_rows(staged_trips(spark, root), ["month"])
    got = {r.month: r for r in fit_ols(train, ["month"]).collect()}
    pdf = train.toPandas()
    for m, g in pdf.groupby("month"):
        x = np.column_stack([np.ones(len(g)), np.vstack(g["features"].to_numpy())])
        beta = np.linalg.lstsq(x, g["fare_amt"].to_numpy(), rcond=None)[0]
        r = got[m]
        fit = np.array([r.intercept, r.coef_trip_distance, r.coef_trip_duration,
                        r.coef_haversine_distance])
        assert np.allclose(fit, beta, rtol=1e-6, atol=1e-6)
        assert r.n_rows == len(g)


def test_reloaded_models_predict_like_fitted(spark):
    root = data_dir("sf0.001")
    fitted = {r.month: r for r in jobs.fare_model_month(spark, root).collect()}
    for r in jobs.fare_model_reload(spark, root).collect():
        m = fitted[r.month]
        want = (m.intercept + m.coef_trip_distance * r.features[0]
                + m.coef_trip_duration * r.features[1] + m.coef_haversine_distance * r.features[2])
        assert abs(r.prediction - want) < 1e-9 * max(1.0, abs(want))


def _numpy_fit(x, y):
    a = np.column_stack([np.ones(len(x)), x])
    return np.linalg.lstsq(a, y, rcond=None)[0]
