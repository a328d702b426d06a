"""Invariants of the clustering, decomposition and classifier jobs."""

import numpy as np
import pyarrow.parquet as pq
from pyspark.ml.linalg import Vectors

from quarry.operators import decomposition
from quarry.plans import churn, flights, flowers, inventory, lifespan, pen_digits


def test_cluster_selection_laws(spark, medium):
    rows = {r.k: r.cost for r in flowers.flower_cluster_selection(spark, medium).collect()}
    n = flowers.flowers(spark, medium).count()
    assert abs(rows[1] - 4 * (n - 1)) <= 1e-6 * rows[1]
    assert rows[3] < rows[1] / 2 and all(c > 0 for c in rows.values())
    centres = flowers.kmeans_cost_centers(spark, medium).collect()
    assert sum(r.rows for r in centres) == n
    assert abs(sum(r.cost for r in centres) - rows[3]) <= 1e-6 * rows[3]


def test_delay_figures_share_one_scoring(spark, small):
    report = flights.delay_classifier_report(spark, small)
    assert all("InMemoryTableScan" in report[t]._jdf.queryExecution().toString() for t in ("summary", "confusion", "one_side_labels"))
    assert sum(r["count"] for r in report["confusion"].collect()) == report["summary"].first().test_rows
    for cached in report["cached"]:
        cached.unpersist()


def test_flower_spectrum_matches_numpy(spark, small):
    pdf = flowers.flowers(spark, small).toPandas()
    x = pdf[flowers.MEASURES].to_numpy()
    s = np.linalg.svd(x - x.mean(axis=0), compute_uv=False)
    got = sorted(flowers.flower_pca_clustering(spark, small).collect(), key=lambda r: r.component)
    assert np.allclose([r.singular_value for r in got], s[:3], rtol=1e-6)
    assert abs(got[2].singular_share - 1.0) < 1e-12
    assert abs(got[0].variance_share - s[0] ** 2 / (s ** 2).sum()) < 1e-6


def test_pca_projection_laws(spark, small):
    proj = pen_digits.pca_project(spark, small).toPandas()
    p = proj[["pc1", "pc2", "pc3"]].to_numpy()
    assert np.allclose(p.mean(axis=0), 0, atol=1e-8)
    full = pen_digits.complete_coordinates(spark, small).toPandas()[pen_digits.COORDS].to_numpy()
    eig = np.sort(np.linalg.eigvalsh(np.cov(full, rowvar=False)))[::-1][:3]
    assert np.allclose(p.var(axis=0, ddof=1), eig, rtol=1e-6)


def test_sparse_components_match_dense_eigenvectors(spark):
    rng = np.random.default_rng(3)
    dense = rng.poisson(0.3, size=(400, 40)).astype(float) * rng.uniform(0.5, 2.0, size=40)
    rows = [(Vectors.sparse(40, {j: v for j, v in enumerate(r) if v}),) for r in dense]
    df = spark.createDataFrame(rows, ["v"])
    comps = decomposition.fit_components(df, "v", 5)
    cov = np.cov(dense, rowvar=False)
    vals = np.sort(np.linalg.eigvalsh(cov))[::-1][:5]
    assert np.allclose(comps.variances, vals, rtol=1e-4)
    projected = np.array([r.features.toArray() for r in decomposition.project(df, "v", comps).collect()])
    assert np.allclose(projected, (dense - dense.mean(axis=0)) @ comps.loadings, atol=1e-9)


def test_components_settle_on_a_slowly_falling_spectrum(spark):
    rng = np.random.default_rng(5)
    dense = rng.standard_normal((500, 200)) * 0.99 ** np.arange(200)
    df = spark.createDataFrame([(Vectors.dense(r),) for r in dense], ["v"]).repartition(3)
    comps = decomposition.fit_components(df, "v", 20)
    leading = np.linalg.eigh(np.cov(dense, rowvar=False))[1][:, ::-1][:, :20]
    assert np.allclose(np.abs((leading * comps.loadings).sum(axis=0)), 1, atol=1e-6)


def test_components_where_a_task_has_no_rows(spark):
    df = spark.createDataFrame([(Vectors.sparse(4, {0: 3.0, 2: 1.0}),), (Vectors.sparse(4, {2: 2.0}),), (Vectors.sparse(4, {}),)], ["v"])
    comps = decomposition.fit_components(df.where("v IS NULL").union(df.coalesce(1)), "v", 2)
    dense = np.array([[3, 0, 1, 0], [0, 0, 2, 0], [0, 0, 0, 0]])
    assert np.allclose(comps.variances, np.linalg.eigvalsh(np.cov(dense, rowvar=False))[::-1][:2])


def test_classifier_reports_laws(spark, small):
    rows = flowers.flower_classifier_comparison(spark, small).collect()
    assert len(rows) == 6 and len({r.test_rows for r in rows}) == 1
    digits = pen_digits.pen_digit_classifier(spark, small).collect()
    assert all(0 <= r.precision <= 1 and 0 <= r.recall <= 1 for r in digits)
    g = churn.churn_gradient_boosting(spark, small).first()
    assert g.tp + g.fp + g.tn + g.fn == g.test_rows


def test_lifespan_quarantine_and_one_hot(spark, small):
    parsed, bad = lifespan.parse(lifespan.lifespan_lines(spark, small))
    assert parsed.count() + bad.count() == lifespan.lifespan_lines(spark, small).count()
    oh = churn.one_hot(spark, small).collect()
    m = max(int(r.state_index) for r in oh) + 1
    assert all(len(r.state_vector) == m - 1 and sum(r.state_vector) in (0.0, 1.0) for r in oh)
    assert all((sum(r.state_vector) == 0.0) == (r.state_index == m - 1) for r in oh)


def test_inventory_laws(spark, small):
    inv = inventory.profile_all_tables(spark, small).collect()
    for r in inv:
        assert r.nulls <= r.rows and r.distinct <= r.rows - r.nulls
    ids = {(r.table_name, r.column_name): r for r in inv}
    assert ids[("wine_samples", "sample_id")].distinct == ids[("wine_samples", "sample_id")].rows
    shapes = {r.table_name: (r.rows, r.columns) for r in inventory.table_shape(spark, small).collect()}
    t = pq.read_table(f"{small}/flights.parquet")
    assert shapes["flights"] == (t.num_rows, t.num_columns)
