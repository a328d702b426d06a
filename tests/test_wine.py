import numpy as np
import pytest

from quarry.plans import wine
from tests.oracle import assert_same

CASES = [
    (wine.train_test_split, wine.WINE_SPLIT_SQL),
    (wine.wine_split_audit, wine.WINE_SPLIT_AUDIT_SQL),
    (wine.label_overlap, wine.QUALITY_LABEL_PRESENCE_SQL),
    (wine.seeded_random_columns, wine.SEEDED_RANDOM_SQL),
    (wine.standardize, wine.STANDARDIZED_MEASURES_SQL),
    (wine.normalize_rows, wine.UNIT_LENGTH_MEASURES_SQL),
    (wine.correlation_pairs, wine.MEASURE_PAIR_STATISTICS_SQL),
    (wine.wine_statistics_report, wine.WINE_STATISTICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_wine_jobs_match_reference_sql(spark, medium, job, sql):
    assert_same(job(spark, medium), medium, sql, ["wine_samples"])


def test_unit_hash_known_value(spark):
    from quarry.functions.hashing import hash_bits

    assert spark.range(7, 8).select(hash_bits("42", "id")).first()[0] == 1409445407


def test_linear_regression_matches_numpy(spark, medium):
    got = {r.term: r.coefficient for r in wine.linear_regression(spark, medium).collect()}
    pdf = wine.red_wine(spark, medium).toPandas()
    x = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy() for c in wine.MEASURES])
    beta, *_ = np.linalg.lstsq(x, pdf["quality"].to_numpy(), rcond=None)
    pred_ours = x @ np.array([got["intercept"]] + [got[c] for c in wine.MEASURES])
    assert np.allclose(pred_ours, x @ beta, atol=1e-6)


def test_summary_quartiles_within_rank_error(spark, medium):
    rows = {r.column_name: r for r in wine.summary_stats(spark, medium).collect()}
    pdf = wine.wine(spark, medium).toPandas()
    assert rows["color"].min_text == pdf["color"].min() and rows["color"].mean is None
    for c in wine.MEASURES:
        v = np.sort(pdf[c].to_numpy())
        n = len(v)
        for p, q in ((0.25, rows[c].q25), (0.5, rows[c].q50), (0.75, rows[c].q75)):
            idx = np.nonzero(v == q)[0] + 1
            target = np.ceil(p * n)
            assert np.min(np.abs(idx - target)) <= 0.01 * n


def test_regressions_laws(spark, medium):
    rows = wine.wine_regression_comparison(spark, medium).collect()
    assert len({round(r.sst, 9) for r in rows}) == 1
    assert all(r.r2 <= 1 for r in rows)
    en = wine.wine_elastic_net_normalized(spark, medium).collect()
    assert len({r.test_rows for r in en}) == 1
    for r in en:
        assert abs(r.rmse - r.mse ** 0.5) < 1e-9 and r.mae <= r.rmse + 1e-12


def test_quality_band_figures_follow_from_the_predicted_counts(spark, medium):
    rows = {r.band: r for r in wine.wine_quality_bands(spark, medium).collect()}
    assert list(sorted(rows)) == ["high", "low", "medium"]
    total = sum(r.support for r in rows.values())
    for name, r in rows.items():
        assert r.predicted_low + r.predicted_medium + r.predicted_high == r.support
        assert abs(r.recall * r.support - r[f"predicted_{name}"]) < 1e-6
    assert rows["low"].accuracy > max(r.support for r in rows.values()) / total


def test_ridge_minimises_squared_error_plus_penalty(spark, medium):
    got = {r.model: r.sse for r in wine.wine_regression_comparison(spark, medium).collect()}
    sides = wine.sampling.split_parts(wine.red_wine(spark, medium), "sample_id", wine.COMPARISON_SEED, 0.8)
    (x, y), (x_test, y_test) = ((f[wine.MEASURES].to_numpy(), f[wine.TARGET].to_numpy()) for f in (side.toPandas() for side in sides))
    mean, deviation = x.mean(0), x.std(0, ddof=1)
    x, x_test = (x - mean) / deviation, (x_test - mean) / deviation
    weights = np.linalg.solve(x.T @ x / len(x) + wine.PENALTY * np.eye(x.shape[1]), x.T @ (y - y.mean()) / len(x))
    expected = ((x_test @ weights + y.mean() - y_test) ** 2).sum()
    assert abs(got["ridge"] / expected - 1) < 1e-9


def test_measures_are_chosen_as_by_trying_every_fit(spark, medium):
    rows = wine.wine_measure_selection(spark, medium).orderBy("step").collect()
    frame = wine.red_wine(spark, medium).toPandas()
    y, chosen = frame[wine.TARGET].to_numpy(), []
    for r in rows:
        errors = {}
        for measure in wine.MEASURES:
            if measure not in chosen:
                x = frame[[*chosen, measure]].to_numpy()
                x = np.column_stack([np.ones(len(x)), (x - x.mean(0)) / x.std(0)])
                errors[measure] = ((y - x @ np.linalg.lstsq(x, y, rcond=None)[0]) ** 2).sum()
        best = min(errors, key=errors.get)
        assert r.measure == best and abs(r.sse / errors[best] - 1) < 1e-9
        chosen.append(best)
    assert abs(sum(r.gain for r in rows) - rows[-1].r2) < 1e-12
