"""Jobs checked on real tables against brute force in NumPy or exact laws."""

import math
import os

import duckdb
import numpy as np
import pytest

from homescope.functions.geo import vincenty_inverse
from homescope.plans import cluster_jobs, hospital_jobs, listing_jobs, profile_jobs


@pytest.fixture(scope="module")
def con(sf001):
    c = duckdb.connect()
    for name in ("listings", "facilities", "page_views", "area_centroids", "directory_pages", "geocode_replies"):
        c.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(sf001, name + '.parquet')}')")
    c.execute("""CREATE VIEW cur AS SELECT * FROM listings
                 QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY scraped_at DESC) = 1""")
    return c


def test_silhouette_close_to_exact(spark, sf001):
    df = cluster_jobs.clustered_listings(spark, sf001, []).select("lat", "lng", "cluster").toPandas()
    x = df[["lat", "lng"]].to_numpy()
    lab = df["cluster"].to_numpy()
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    s = np.zeros(len(x))
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() <= 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s[i] = (b - a) / max(a, b)
    got = cluster_jobs.silhouette_score(spark, sf001).first()
    assert got.clusters == len(set(lab))
    assert abs(got.silhouette - s.mean()) < 0.01


def test_location_kmeans_laws(spark, sf001, con):
    rows = cluster_jobs.location_kmeans(spark, sf001).collect()
    pts = np.array(con.execute("SELECT lat, lng FROM cur WHERE lat BETWEEN 1.1 AND 1.6 AND lng BETWEEN 103.5 AND 104.2")
                   .fetchall())
    cents = np.array([[r.lat, r.lng] for r in rows])
    assert sum(r.size for r in rows) == len(pts) and len(rows) == 10
    d2 = ((pts[:, None, :] - cents[None, :, :]) ** 2).sum(-1)
    own = d2.argmin(1)
    for j, r in enumerate(rows):
        assert np.allclose(pts[own == j].mean(0), cents[j], atol=1e-6)
    fixed = np.array(con.execute("SELECT lat, lng FROM area_centroids").fetchall())
    assert d2.min(1).sum() <= ((pts[:, None, :] - fixed[None]) ** 2).sum(-1).min(1).sum() + 1e-9


def test_pca_matches_numpy(spark, sf001, con):
    cols = cluster_jobs.PCA_COLUMNS
    x = np.array(con.execute(f"SELECT {', '.join(cols)} FROM cur WHERE " +
                             " AND ".join(f"{c} IS NOT NULL" for c in cols)).fetchall(), dtype=float)
    vals = np.sort(np.linalg.eigvalsh(np.cov(x.T)))[::-1]
    got = sorted(cluster_jobs.pca_variance(spark, sf001).collect(), key=lambda r: r.component)
    assert [r.explained_variance for r in got] == pytest.approx(list(vals), rel=1e-6)
    assert got[-1].cumulative_ratio == pytest.approx(1.0)
    for r in got:
        v = np.array(r.loadings)
        assert np.linalg.norm(v) == pytest.approx(1.0) and v[np.argmax(np.abs(v))] > 0


def test_elbow_k1_is_total_variance(spark, sf001, con):
    x = np.array(con.execute("SELECT size_sqft, price FROM cur WHERE price > 0 AND size_sqft IS NOT NULL").fetchall())
    rows = {r.k: r.wcss for r in cluster_jobs.elbow_curve(spark, sf001).collect()}
    assert rows[1] == pytest.approx(len(x) * x.var(0).sum(), rel=1e-9)
    assert sorted(rows) == list(range(1, 10))


def test_hierarchical_beats_price_quartiles(spark, sf001, con):
    got = {r.listing_id: r.cluster for r in cluster_jobs.hierarchical_clusters(spark, sf001).collect()}
    rows = con.execute("SELECT listing_id, size_sqft, price FROM cur WHERE price > 0 AND size_sqft IS NOT NULL").fetchall()
    ids = np.array([r[0] for r in rows])
    x = np.array([[r[1], r[2]] for r in rows])

    def cost(labels):
        return sum(((x[labels == c] - x[labels == c].mean(0)) ** 2).sum() for c in set(labels))

    lab = np.array([got[i] for i in ids])
    assert len(set(lab)) == 4
    q = np.quantile(x[:, 1], [0.25, 0.5, 0.75])
    assert cost(lab) <= cost(np.searchsorted(q, x[:, 1], side="left")) + 1e-6


def test_approx_quantiles_rank_error(spark, sf001, con):
    got = {r.planning_area: r for r in listing_jobs.approx_price_quantiles(spark, sf001).collect()}
    for area, n in con.execute("SELECT planning_area, count(*) FROM cur WHERE price > 0 AND planning_area IS NOT NULL"
                               " GROUP BY 1").fetchall():
        prices = sorted(p for (p,) in con.execute(
            "SELECT price FROM cur WHERE price > 0 AND planning_area = ?", [area]).fetchall())
        tol = max(1, math.ceil(0.01 * n))
        for q, val in ((0.5, got[area].p50), (0.9, got[area].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(prices) if p == val]
            assert any(abs(r - target) <= tol for r in ranks)


def test_profile_counts(spark, sf001, con):
    prof = {r.column_name: r for r in profile_jobs.table_profile(spark, sf001).collect()}
    total = con.execute("SELECT count(*) FROM listings").fetchone()[0]
    assert prof["price"].rows == total
    assert prof["price"].non_null == con.execute("SELECT count(price) FROM listings").fetchone()[0]
    assert prof["scraped_at"].data_type == "timestamp_ntz"
    miss = {r.column_name: r for r in profile_jobs.missing_values_report(spark, sf001).collect()}
    n_price = con.execute("SELECT count(*) FROM listings WHERE price IS NULL OR isnan(price)").fetchone()[0]
    assert miss["price"].missing == n_price
    assert "listing_id" not in miss


def test_hospital_table_sources(spark, sf001):
    rows = hospital_jobs.hospital_directory_ingest(spark, sf001).collect()
    names = [r.name for r in rows]
    assert len(names) == len(set(names)) and "" not in names
    for r in rows:
        assert (r.source is None) == (r.lat is None and r.lng is None)


def test_dbscan_matches_brute_force_on_table(spark, sf001, con):
    rows = con.execute("SELECT listing_id, 6378.137 * radians(lng), 6378.137 * ln(tan(pi() / 4 + radians(lat) / 2))"
                       " FROM cur WHERE lat IS NOT NULL AND lng IS NOT NULL ORDER BY 1").fetchall()
    ids = np.array([r[0] for r in rows])
    xy = np.array([[r[1], r[2]] for r in rows])
    d = np.sqrt(((xy[:, None, :] - xy[None, :, :]) ** 2).sum(-1))
    nb = d <= 0.25
    core = nb.sum(1) >= 4
    label = np.where(core, ids, -1)
    while True:
        new = label.copy()
        for i in np.where(core)[0]:
            new[i] = label[nb[i] & core].min()
        if (new == label).all():
            break
        label = new
    for i in np.where(~core)[0]:
        adj = nb[i] & core
        label[i] = label[adj].min() if adj.any() else -1
    got = {r.listing_id: r.cluster for r in cluster_jobs.dbscan_clusters(spark, sf001).collect()}
    assert got == dict(zip(ids.tolist(), label.tolist()))
