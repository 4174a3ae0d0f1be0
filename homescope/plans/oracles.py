"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each constant is a query over views named like the tables. They are used by
the tests to check the Spark jobs on real table folders.
"""

CURRENT_LISTINGS = """
cur AS (
  SELECT * FROM listings
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY scraped_at DESC) = 1
)"""

PROPERTY_TYPE_CLEAN_SQL = f"""
WITH {CURRENT_LISTINGS}
SELECT listing_id,
       replace(replace(regexp_replace(regexp_replace(lower(property_type), '[0-9] room.', '', 'g'),
                                      '^\\s+|\\s+$', '', 'g'),
                       'land only', 'landed'), 'shophouse', 'walk-up') AS property_type
FROM cur
"""

TENURE_CLEAN_SQL = f"""
WITH {CURRENT_LISTINGS}
SELECT listing_id,
       CASE WHEN tenure LIKE '1%' THEN '99-year leasehold'
            WHEN length(tenure) = 18 THEN 'freehold'
            ELSE tenure END AS tenure
FROM cur
"""

LEASE_FEATURES_SQL = f"""
WITH {CURRENT_LISTINGS},
t AS (
  SELECT listing_id, built_year,
         CASE WHEN tenure LIKE '1%' THEN '99-year leasehold'
              WHEN length(tenure) = 18 THEN 'freehold' ELSE tenure END AS tenure
  FROM cur
)
SELECT listing_id, 2022 - built_year AS active_years,
       built_year + CASE tenure WHEN '99-year leasehold' THEN 99 WHEN 'freehold' THEN 999 END - 2022
         AS remaining_lease
FROM t
"""

ROOM_FEATURES_SQL = f"""
WITH {CURRENT_LISTINGS}
SELECT listing_id, num_beds + num_baths AS total_rooms,
       CASE WHEN num_beds + num_baths = 0 THEN NULL ELSE size_sqft / (num_beds + num_baths) END
         AS size_per_room
FROM cur
"""

AREA_DENSITY_SQL = f"""
WITH {CURRENT_LISTINGS},
d AS (SELECT planning_area, sum(population) / sum(area_size) AS density FROM subzones GROUP BY 1)
SELECT listing_id, d.density AS planning_area_density
FROM cur LEFT JOIN d USING (planning_area)
"""

MALL_COUNT_BY_AREA_SQL = f"""
WITH {CURRENT_LISTINGS},
m AS (SELECT planning_area, count(*)::DOUBLE AS n FROM facilities WHERE kind = 'mall' GROUP BY 1),
j AS (SELECT listing_id, m.n FROM cur LEFT JOIN m USING (planning_area))
SELECT listing_id, coalesce(n, (SELECT avg(n) FROM j)) AS num_shopping_malls FROM j
"""

TOP_AREA_FLAG_SQL = f"""
WITH {CURRENT_LISTINGS},
c AS (SELECT planning_area, count(*) AS listings FROM cur WHERE planning_area IS NOT NULL GROUP BY 1)
SELECT planning_area, listings, (listings = (SELECT max(listings) FROM c))::INTEGER AS is_top FROM c
"""

MERCATOR = """
  6378137.0 * radians(lng) AS x,
  6378137.0 * ln(tan(pi() / 4 + radians(lat) / 2)) AS y"""

HOSPITAL_COVERAGE_FLAG_SQL = f"""
WITH {CURRENT_LISTINGS},
p AS (SELECT listing_id, planning_area, {MERCATOR} FROM cur WHERE lat IS NOT NULL AND lng IS NOT NULL),
h AS (SELECT {MERCATOR} FROM facilities WHERE kind = 'hospital' AND lat IS NOT NULL AND lng IS NOT NULL)
SELECT listing_id,
       (EXISTS (SELECT 1 FROM h WHERE sqrt((h.x - p.x) ^ 2 + (h.y - p.y) ^ 2) < 3000))::INTEGER AS covered
FROM p
"""

HOSPITAL_COVERAGE_BY_AREA_SQL = f"""
WITH {CURRENT_LISTINGS},
p AS (SELECT listing_id, planning_area, {MERCATOR} FROM cur
      WHERE lat IS NOT NULL AND lng IS NOT NULL AND planning_area IS NOT NULL),
h AS (SELECT {MERCATOR} FROM facilities WHERE kind = 'hospital' AND lat IS NOT NULL AND lng IS NOT NULL),
f AS (SELECT planning_area,
             (EXISTS (SELECT 1 FROM h WHERE sqrt((h.x - p.x) ^ 2 + (h.y - p.y) ^ 2) < 3000))::INTEGER AS c
      FROM p)
SELECT planning_area, count(*) AS listings, sum(c)::BIGINT AS covered,
       round_even(100.0 * sum(c) / count(*), 2) AS covered_pct
FROM f GROUP BY 1
"""

LISTING_DENSITY_GRID_SQL = f"""
WITH {CURRENT_LISTINGS},
p AS (SELECT {MERCATOR} FROM cur WHERE lat IS NOT NULL AND lng IS NOT NULL)
SELECT floor(x / 500)::BIGINT AS cell_x, floor(y / 500)::BIGINT AS cell_y, count(*) AS listings
FROM p GROUP BY 1, 2
"""

BROWSING_HISTORY_SQL = f"""
WITH {CURRENT_LISTINGS}
SELECT DISTINCT v.user_id, v.listing_id
FROM page_views v
WHERE lower(trim(v.event_type)) IN ('view', 'click')
  AND v.listing_id IN (SELECT listing_id FROM cur)
"""

TOP_VIEWED_LISTINGS_SQL = f"""
WITH {CURRENT_LISTINGS},
c AS (
  SELECT listing_id, count(*) AS views
  FROM (SELECT arg_min(listing_id, (ingested_at, listing_id)) AS listing_id FROM page_views
        WHERE lower(trim(event_type)) = 'view' GROUP BY event_id)
  WHERE listing_id IN (SELECT listing_id FROM cur)
  GROUP BY 1
)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY views DESC, listing_id)::INTEGER AS rank, listing_id, views FROM c
) WHERE rank <= 100
"""

ENSEMBLE_BLEND_SQL = """
SELECT "Id", avg("Predicted") AS "Predicted" FROM submissions
WHERE "Predicted" IS NOT NULL GROUP BY 1
"""

RESOLVE_STATION_LOCATION_SQL = """
WITH s AS (
  SELECT lower(trim(name)) AS k, arg_min(facility_id, facility_id) AS facility_id,
         arg_min(lat, facility_id) AS lat, arg_min(lng, facility_id) AS lng
  FROM facilities WHERE kind IN ('mrt', 'lrt') GROUP BY 1
)
SELECT p.request_id, s.facility_id, s.lat, s.lng
FROM preferences p LEFT JOIN s ON lower(trim(p.location)) = s.k
"""

ASSIGN_CLUSTER_SQL = f"""
WITH {CURRENT_LISTINGS},
d AS (
  SELECT c.listing_id, a.cluster, (c.lat - a.lat) ^ 2 + (c.lng - a.lng) ^ 2 AS d2
  FROM cur c, area_centroids a WHERE c.lat IS NOT NULL AND c.lng IS NOT NULL
)
SELECT listing_id, arg_min(cluster, (d2, cluster))::INTEGER AS cluster, sqrt(min(d2)) AS distance
FROM d GROUP BY 1
"""

NEAREST_STATION_DISTANCE_SQL = f"""
WITH {CURRENT_LISTINGS},
q AS (
  SELECT lat_x AS lat, lng_x AS lng,
         TRY_CAST(regexp_replace(trim(distance), '\\s*km$', '') AS DOUBLE) AS d
  FROM coord_distances
),
m AS (SELECT lat, lng, min(d) AS d FROM q WHERE d IS NOT NULL GROUP BY 1, 2),
j AS (SELECT listing_id, m.d FROM cur LEFT JOIN m USING (lat, lng))
SELECT listing_id, coalesce(d, (SELECT avg(d) FROM j)) AS distance FROM j
"""

PROPERTY_TYPE_COUNTS_SQL = f"""
WITH {CURRENT_LISTINGS},
t AS (
  SELECT replace(replace(regexp_replace(regexp_replace(lower(property_type), '[0-9] room.', '', 'g'),
                                        '^\\s+|\\s+$', '', 'g'),
                         'land only', 'landed'), 'shophouse', 'walk-up') AS property_type
  FROM cur
)
SELECT property_type, count(*) AS listings FROM t WHERE property_type IS NOT NULL GROUP BY 1
"""

ORACLES = {
    "property_type_clean": PROPERTY_TYPE_CLEAN_SQL,
    "tenure_clean": TENURE_CLEAN_SQL,
    "lease_features": LEASE_FEATURES_SQL,
    "room_features": ROOM_FEATURES_SQL,
    "area_density": AREA_DENSITY_SQL,
    "mall_count_by_area": MALL_COUNT_BY_AREA_SQL,
    "top_area_flag": TOP_AREA_FLAG_SQL,
    "assign_cluster": ASSIGN_CLUSTER_SQL,
    "nearest_station_distance": NEAREST_STATION_DISTANCE_SQL,
    "property_type_counts": PROPERTY_TYPE_COUNTS_SQL,
}

CLEAN_TYPE = """replace(replace(regexp_replace(regexp_replace(lower(property_type), '[0-9] room.', '', 'g'),
                                       '^\\s+|\\s+$', '', 'g'), 'land only', 'landed'), 'shophouse', 'walk-up')"""
CLEAN_TENURE = """CASE WHEN tenure LIKE '1%' THEN '99-year leasehold'
                       WHEN length(tenure) = 18 THEN 'freehold' ELSE tenure END"""

LISTING_IMPUTE_SQL = f"""
WITH {CURRENT_LISTINGS},
c AS (
  SELECT listing_id, {CLEAN_TYPE} AS property_type, {CLEAN_TENURE} AS tenure0, num_beds, num_baths,
         built_year, total_num_units, subzone
  FROM cur
),
t1 AS (
  SELECT *, coalesce(tenure0, CASE WHEN property_type IN ('hdb', 'hdb executive') THEN '99-year leasehold' END)
           AS tenure1
  FROM c
),
freq AS (
  SELECT property_type, tenure1 AS t, count(*) AS n FROM t1
  WHERE property_type IS NOT NULL AND tenure1 IS NOT NULL GROUP BY 1, 2
),
modes AS (SELECT property_type, first(t ORDER BY n DESC, t) AS mt FROM freq GROUP BY 1),
st AS (SELECT property_type, median(num_beds) AS mb, median(num_baths) AS mba FROM t1
       WHERE property_type IS NOT NULL GROUP BY 1),
sy AS (SELECT subzone, median(built_year) AS my FROM t1 WHERE subzone IS NOT NULL GROUP BY 1)
SELECT t1.listing_id, t1.property_type, coalesce(t1.tenure1, modes.mt) AS tenure,
       coalesce(t1.num_beds, st.mb) AS num_beds, coalesce(t1.num_baths, st.mba) AS num_baths,
       coalesce(t1.built_year, sy.my, 2022) AS built_year,
       coalesce(t1.total_num_units, (SELECT avg(total_num_units) FROM t1)) AS total_num_units
FROM t1 LEFT JOIN modes ON t1.property_type = modes.property_type
        LEFT JOIN st ON t1.property_type = st.property_type
        LEFT JOIN sy ON t1.subzone = sy.subzone
"""

ADDRESS_CORRECTION_SQL = f"""
WITH {CURRENT_LISTINGS}
SELECT c.listing_id,
       CASE WHEN f.address IS NOT NULL THEN f.lat ELSE c.lat END AS lat,
       CASE WHEN f.address IS NOT NULL THEN f.lng ELSE c.lng END AS lng,
       coalesce(c.subzone, f.subzone) AS subzone, coalesce(c.planning_area, f.planning_area) AS planning_area
FROM cur c LEFT JOIN address_fixes f ON c.address = f.address
"""

PRICED_CLEAN = f"""
c AS (SELECT listing_id, {CLEAN_TYPE} AS property_type, subzone, planning_area, price, size_sqft FROM cur),
p AS (SELECT * FROM c WHERE price > 0)"""

GROUP_STAT_ENCODE_SQL = f"""
WITH {CURRENT_LISTINGS}, {PRICED_CLEAN},
sp AS (SELECT subzone, avg(price) AS v FROM p WHERE subzone IS NOT NULL GROUP BY 1),
ss AS (SELECT subzone, avg(size_sqft) AS v FROM p WHERE subzone IS NOT NULL GROUP BY 1),
ps AS (SELECT property_type, avg(size_sqft) AS v FROM p WHERE property_type IS NOT NULL GROUP BY 1),
pl AS (SELECT planning_area, avg(size_sqft) AS v FROM p WHERE planning_area IS NOT NULL GROUP BY 1),
j AS (
  SELECT c.listing_id, sp.v AS a, ss.v AS b, ps.v AS d, pl.v AS e
  FROM c LEFT JOIN sp ON c.subzone = sp.subzone LEFT JOIN ss ON c.subzone = ss.subzone
         LEFT JOIN ps ON c.property_type = ps.property_type LEFT JOIN pl ON c.planning_area = pl.planning_area
)
SELECT listing_id, coalesce(a, (SELECT avg(a) FROM j)) AS mean_subzone_price,
       coalesce(b, (SELECT avg(b) FROM j)) AS mean_subzone_sqft,
       coalesce(d, (SELECT avg(d) FROM j)) AS mean_property_sqft,
       coalesce(e, (SELECT avg(e) FROM j)) AS mean_planning_sqft
FROM j
"""

TARGET_ENCODE_SQL = f"""
WITH {CURRENT_LISTINGS}, {PRICED_CLEAN},
pa AS (SELECT planning_area, avg(price) AS v FROM p WHERE planning_area IS NOT NULL GROUP BY 1),
pt AS (SELECT property_type, avg(price) AS v FROM p WHERE property_type IS NOT NULL GROUP BY 1),
j AS (SELECT c.listing_id, pa.v AS a, pt.v AS b FROM c LEFT JOIN pa ON c.planning_area = pa.planning_area
      LEFT JOIN pt ON c.property_type = pt.property_type)
SELECT listing_id, coalesce(a, (SELECT avg(a) FROM j)) AS planning_area_mean, b AS mean_property_type FROM j
"""

BANDS = """
  CASE WHEN built_year > 2022 THEN 'New' ELSE 'Resale' END AS sales_type,
  CASE WHEN price IS NULL OR isnan(price) OR price <= 0 THEN NULL WHEN price <= 300000 THEN 'Below 300K'
       WHEN price <= 500000 THEN '300K-500K' WHEN price <= 700000 THEN '500K-700K'
       WHEN price <= 900000 THEN '700K-900K' ELSE 'Above 900K' END AS price_cat,
  CASE WHEN size_sqft IS NULL OR isnan(size_sqft) OR size_sqft <= 0 THEN NULL WHEN size_sqft <= 2000 THEN 'Below 2000'
       WHEN size_sqft <= 5000 THEN '2000-5000' WHEN size_sqft <= 8000 THEN '5000-8000'
       WHEN size_sqft <= 10000 THEN '8000-10000' ELSE 'Above 10000' END AS size_cat,
  CASE WHEN r IS NULL OR isnan(r) OR r <= 0 THEN NULL WHEN r <= 60 THEN 'Below 60' WHEN r <= 70 THEN '60-70'
       WHEN r <= 80 THEN '70-80' WHEN r <= 90 THEN '80-90' WHEN r <= 99 THEN '90-99'
       WHEN r <= 999 THEN 'Non-HDB' END AS lease_cat"""

BANDED = f"""
b0 AS (SELECT *, {CLEAN_TYPE} AS ptype FROM cur),
b1 AS (SELECT *, CASE WHEN ptype = 'hdb' THEN built_year + 99 - 2022 ELSE 999 END AS r FROM b0),
banded AS (SELECT listing_id, lat, lng, {BANDS} FROM b1)"""

LISTING_BANDS_SQL = f"""
WITH {CURRENT_LISTINGS}, {BANDED}
SELECT listing_id, sales_type, price_cat, size_cat, lease_cat FROM banded
"""

WHOLE = "CAST(trunc({0}) AS BIGINT)::VARCHAR"

BASKET_CTES = f"""{CURRENT_LISTINGS},
m AS (SELECT planning_area, count(*)::DOUBLE AS n FROM facilities WHERE kind = 'mall' GROUP BY 1),
j AS (SELECT cur.*, m.n FROM cur LEFT JOIN m USING (planning_area)),
k AS (SELECT *, coalesce(n, (SELECT avg(n) FROM j)) AS malls, size_sqft / (num_beds + num_baths) AS spr FROM j),
b AS (
  SELECT listing_id, list_sort(list_distinct(list_filter([
    CASE WHEN spr > 0 AND spr <= 2900 THEN 'size_per_room_binned_str_' || CAST(ceil(spr / 100) AS BIGINT)::VARCHAR END,
    'num_baths_' || {WHOLE.format('num_baths')},
    'num_beds_' || {WHOLE.format('num_beds')},
    'size_sqft_' || {WHOLE.format('size_sqft')},
    'num_shopping_malls_' || {WHOLE.format('malls')}], lambda x: x IS NOT NULL))) AS items
  FROM k
)"""

LISTING_TRANSACTIONS_SQL = f"""
WITH {BASKET_CTES}
SELECT listing_id, items FROM b
"""

DESCRIBE_NUMERIC_SQL = f"""
WITH {CURRENT_LISTINGS},
u AS (UNPIVOT (SELECT built_year, num_beds, num_baths, size_sqft, total_num_units, price FROM cur)
      ON built_year, num_beds, num_baths, size_sqft, total_num_units, price INTO NAME column_name VALUE v)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM u GROUP BY 1
"""

BOX_STATS_SQL = f"""
WITH {CURRENT_LISTINGS},
u AS (UNPIVOT (SELECT price, size_sqft FROM cur) ON price, size_sqft INTO NAME column_name VALUE v),
q AS (SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM u GROUP BY 1),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.column_name, q1, q3, iqr, min(v) FILTER (WHERE v >= lo) AS lower_whisker,
       max(v) FILTER (WHERE v <= hi) AS upper_whisker, count(*) FILTER (WHERE v < lo OR v > hi) AS outliers
FROM u JOIN f USING (column_name) GROUP BY f.column_name, q1, q3, iqr
"""

FACTORIZE_CODES_SQL = f"""
WITH {CURRENT_LISTINGS},
f AS (SELECT property_type, min(listing_id) AS m FROM cur WHERE property_type IS NOT NULL GROUP BY 1),
r AS (SELECT property_type, (row_number() OVER (ORDER BY m, property_type) - 1)::INTEGER AS code FROM f)
SELECT cur.listing_id, coalesce(r.code, -1) AS code FROM cur LEFT JOIN r ON cur.property_type = r.property_type
"""

TRIAL_REPORT_SQL = """
WITH t AS (SELECT DISTINCT ON (study, trial) * FROM trials)
SELECT study, count(*) FILTER (WHERE state = 'COMPLETE') AS completed,
       count(*) FILTER (WHERE state <> 'COMPLETE') AS failed,
       arg_min(trial, (value, trial)) FILTER (WHERE state = 'COMPLETE' AND value IS NOT NULL) AS best_trial,
       min(value) FILTER (WHERE state = 'COMPLETE' AND value IS NOT NULL) AS best_value,
       arg_min(params, (value, trial)) FILTER (WHERE state = 'COMPLETE' AND value IS NOT NULL) AS best_params
FROM t GROUP BY study
"""

UNCOVERED_SHARE_SQL = f"""
WITH {CURRENT_LISTINGS},
p AS (SELECT listing_id, {MERCATOR} FROM cur WHERE lat IS NOT NULL AND lng IS NOT NULL),
h AS (SELECT {MERCATOR} FROM facilities WHERE kind = 'hospital' AND lat IS NOT NULL AND lng IS NOT NULL),
f AS (SELECT (EXISTS (SELECT 1 FROM h WHERE sqrt((h.x - p.x) ^ 2 + (h.y - p.y) ^ 2) < 3000))::INTEGER AS c FROM p)
SELECT count(*) AS listings, count(*) FILTER (WHERE c = 0) AS uncovered,
       CASE WHEN count(*) > 0 THEN round_even(100.0 * count(*) FILTER (WHERE c = 0) / count(*), 2) END
         AS uncovered_pct
FROM f
"""

CLUSTERED = """
ac AS (
  SELECT c.listing_id, arg_min(a.cluster, ((c.lat - a.lat) ^ 2 + (c.lng - a.lng) ^ 2, a.cluster))::INTEGER AS cluster
  FROM cur c, area_centroids a WHERE c.lat IS NOT NULL AND c.lng IS NOT NULL GROUP BY 1
)"""

CLUSTER_PROFILE_SQL = f"""
WITH {CURRENT_LISTINGS}, {CLUSTERED}
SELECT ac.cluster, count(*) AS listings, avg(price) AS mean_price, avg(size_sqft) AS mean_size_sqft,
       avg(num_beds) AS mean_num_beds, avg(num_baths) AS mean_num_baths,
       avg(CASE WHEN num_beds + num_baths = 0 THEN NULL ELSE size_sqft / (num_beds + num_baths) END)
         AS mean_size_per_room
FROM cur JOIN ac USING (listing_id) GROUP BY 1
"""

PREFERENCE_TOPN_SQL = f"""
WITH {CURRENT_LISTINGS}, {BANDED}, {CLUSTERED},
l AS (SELECT b.*, ac.cluster FROM banded b JOIN ac USING (listing_id)),
s AS (
  SELECT lower(trim(name)) AS k, arg_min(lat, facility_id) AS lat, arg_min(lng, facility_id) AS lng
  FROM facilities WHERE kind IN ('mrt', 'lrt') GROUP BY 1
),
r0 AS (SELECT p.*, s.lat, s.lng FROM preferences p JOIN s ON lower(trim(p.location)) = s.k AND s.lat IS NOT NULL AND s.lng IS NOT NULL),
r AS (
  SELECT r0.request_id, r0.n, r0.sales_type, r0.price_cat, r0.size_cat, r0.lease_cat,
         arg_min(a.cluster, ((r0.lat - a.lat) ^ 2 + (r0.lng - a.lng) ^ 2, a.cluster))::INTEGER AS cluster
  FROM r0, area_centroids a GROUP BY ALL
),
pairs AS (
  SELECT r.request_id, r.n, l.listing_id,
         ((r.sales_type IS NOT NULL)::INT + (r.price_cat IS NOT NULL)::INT + (r.size_cat IS NOT NULL)::INT
          + (r.lease_cat IS NOT NULL)::INT + 1) AS nq,
         ((l.sales_type IS NOT NULL)::INT + (l.price_cat IS NOT NULL)::INT + (l.size_cat IS NOT NULL)::INT
          + (l.lease_cat IS NOT NULL)::INT + 1) AS nl,
         (coalesce(r.sales_type = l.sales_type, false)::INT + coalesce(r.price_cat = l.price_cat, false)::INT
          + coalesce(r.size_cat = l.size_cat, false)::INT + coalesce(r.lease_cat = l.lease_cat, false)::INT + 1) AS m
  FROM r JOIN l ON r.cluster = l.cluster
),
scored AS (SELECT request_id, n, listing_id, m / sqrt((nq * nl)::DOUBLE) AS score FROM pairs)
SELECT request_id, rank, listing_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, listing_id)::INTEGER AS rank FROM scored
) WHERE rank <= n
"""

KNN_ALL_LISTINGS_SQL = f"""
WITH {CURRENT_LISTINGS},
u AS (
  SELECT listing_id, size_sqft / (num_beds + num_baths) AS spr, num_baths, num_beds, size_sqft FROM cur
  WHERE size_sqft IS NOT NULL AND num_beds IS NOT NULL AND num_baths IS NOT NULL AND num_beds + num_baths <> 0
),
p AS (
  SELECT a.listing_id, b.listing_id AS neighbour_id,
         sqrt(0.0 + pow(a.spr - b.spr, 2) + pow(a.num_baths - b.num_baths, 2) + pow(a.num_beds - b.num_beds, 2)
              + pow(a.size_sqft - b.size_sqft, 2)) AS distance
  FROM u a, u b
)
SELECT listing_id, rank, neighbour_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY distance, neighbour_id)::INTEGER AS rank FROM p
) WHERE rank <= 10
"""

LISTING_VALIDATION_SQL = """
WITH d AS (SELECT DISTINCT ON (listing_id, scraped_at) * FROM listings)
SELECT listing_id, scraped_at,
  CASE WHEN lat IS NULL OR lng IS NULL OR isnan(lat) OR isnan(lng) OR lat < 1.1 OR lat > 1.6
            OR lng < 103.5 OR lng > 104.2 THEN 'bad_coordinates'
       WHEN size_sqft IS NULL OR isnan(size_sqft) OR size_sqft <= 0 THEN 'bad_size'
       WHEN price IS NOT NULL AND (isnan(price) OR price <= 0) THEN 'bad_price'
       WHEN property_type IS NULL OR regexp_replace(property_type, '\\s', '', 'g') = '' THEN 'bad_type' END AS reason
FROM d
"""

LISTING_SNAPSHOT_MERGE_SQL = f"""
WITH {CURRENT_LISTINGS}
SELECT * FROM cur
"""

HOSPITAL_GEOCODE_JOIN_SQL = """
WITH r AS (SELECT query, arg_max(reply, (fetched_at, reply)) AS reply FROM geocode_replies GROUP BY 1),
j AS (SELECT query, CASE WHEN json_valid(reply) THEN json_extract_string(reply, '$.results[0].LATITUDE') END AS la,
             CASE WHEN json_valid(reply) THEN json_extract_string(reply, '$.results[0].LONGITUDE') END AS lo FROM r)
SELECT query,
  CASE WHEN regexp_matches(la, '^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$') THEN TRY_CAST(la AS DOUBLE) END AS lat,
  CASE WHEN regexp_matches(lo, '^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$') THEN TRY_CAST(lo AS DOUBLE) END AS lng
FROM j
"""

ORACLES.update({
    "listing_impute": LISTING_IMPUTE_SQL,
    "address_correction": ADDRESS_CORRECTION_SQL,
    "group_stat_encode": GROUP_STAT_ENCODE_SQL,
    "target_encode": TARGET_ENCODE_SQL,
    "listing_bands": LISTING_BANDS_SQL,
    "listing_transactions": LISTING_TRANSACTIONS_SQL,
    "describe_numeric": DESCRIBE_NUMERIC_SQL,
    "box_stats": BOX_STATS_SQL,
    "factorize_codes": FACTORIZE_CODES_SQL,
    "cluster_profile": CLUSTER_PROFILE_SQL,
    "listing_validation": LISTING_VALIDATION_SQL,
    "listing_snapshot_merge": LISTING_SNAPSHOT_MERGE_SQL,
    "hospital_geocode_join": HOSPITAL_GEOCODE_JOIN_SQL,
})

MERCATOR_PROJECTION_SQL = f"""
WITH {CURRENT_LISTINGS}
SELECT listing_id, {MERCATOR} FROM cur
"""

UNCOVERED_LISTINGS_SQL = f"""
WITH {CURRENT_LISTINGS},
p AS (SELECT listing_id, planning_area, {MERCATOR} FROM cur WHERE lat IS NOT NULL AND lng IS NOT NULL),
h AS (SELECT {MERCATOR} FROM facilities WHERE kind = 'hospital' AND lat IS NOT NULL AND lng IS NOT NULL)
SELECT listing_id, planning_area FROM p
WHERE NOT EXISTS (SELECT 1 FROM h WHERE sqrt((h.x - p.x) ^ 2 + (h.y - p.y) ^ 2) < 3000)
"""

AREA_AMENITY_SUMMARY_SQL = f"""
WITH {CURRENT_LISTINGS},
p AS (SELECT listing_id, planning_area, price, lat, lng, {MERCATOR} FROM cur WHERE planning_area IS NOT NULL),
h AS (SELECT {MERCATOR} FROM facilities WHERE kind = 'hospital' AND lat IS NOT NULL AND lng IS NOT NULL),
f AS (SELECT *, CASE WHEN lat IS NOT NULL AND lng IS NOT NULL THEN
        (EXISTS (SELECT 1 FROM h WHERE sqrt((h.x - p.x) ^ 2 + (h.y - p.y) ^ 2) < 3000))::INTEGER END AS c FROM p),
a AS (SELECT planning_area, count(*) AS listings, median(price) FILTER (WHERE price > 0) AS median_price,
             round_even(100.0 * sum(c) / count(c), 2) AS covered_pct FROM f GROUP BY 1),
m AS (SELECT planning_area, count(*) AS malls FROM facilities WHERE kind = 'mall' GROUP BY 1),
d AS (SELECT planning_area, sum(population) / sum(area_size) AS density FROM subzones GROUP BY 1)
SELECT a.planning_area, a.listings, a.median_price, coalesce(m.malls, 0) AS malls, d.density, a.covered_pct
FROM a LEFT JOIN m ON a.planning_area = m.planning_area LEFT JOIN d ON a.planning_area = d.planning_area
"""

FITTED_LOOKUPS_SQL = f"""
WITH {CURRENT_LISTINGS},
p AS (SELECT {CLEAN_TYPE} AS property_type, subzone, planning_area, price, size_sqft, built_year, num_beds, num_baths
      FROM cur WHERE price > 0),
l AS (
  SELECT 'subzone_price' AS lookup, subzone AS key, avg(price) AS value FROM p WHERE subzone IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'subzone_sqft', subzone, avg(size_sqft) FROM p WHERE subzone IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'property_sqft', property_type, avg(size_sqft) FROM p WHERE property_type IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'planning_sqft', planning_area, avg(size_sqft) FROM p WHERE planning_area IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'planning_price', planning_area, avg(price) FROM p WHERE planning_area IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'property_price', property_type, avg(price) FROM p WHERE property_type IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'built_year_subzone', subzone, median(built_year) FROM p
            WHERE subzone IS NOT NULL AND built_year IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'beds_property', property_type, median(num_beds) FROM p
            WHERE property_type IS NOT NULL AND num_beds IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'baths_property', property_type, median(num_baths) FROM p
            WHERE property_type IS NOT NULL AND num_baths IS NOT NULL GROUP BY 2
)
SELECT * FROM l
"""

ITEMSETS = BASKET_CTES + """,
e AS (SELECT listing_id, unnest(items) AS it, generate_subscripts(items, 1) AS i FROM b),
subs AS (
  SELECT [it] AS items FROM e
  UNION ALL SELECT [x.it, y.it] FROM e x JOIN e y ON x.listing_id = y.listing_id AND x.i < y.i
  UNION ALL SELECT [x.it, y.it, z.it] FROM e x JOIN e y ON x.listing_id = y.listing_id AND x.i < y.i
            JOIN e z ON y.listing_id = z.listing_id AND y.i < z.i
),
total AS (SELECT count(*) AS n FROM b),
fs AS (SELECT items, count(*) AS cnt, count(*) / (SELECT n FROM total) AS support FROM subs GROUP BY 1
       HAVING count(*) / (SELECT n FROM total) >= 0.1)"""

FREQUENT_ITEMSETS_SQL = f"""
WITH {ITEMSETS}
SELECT items, support FROM fs
"""

RULES = ITEMSETS + """,
sp AS (
  SELECT items, cnt, support, [items[1]] AS ante, [items[2]] AS cons FROM fs WHERE len(items) = 2
  UNION ALL SELECT items, cnt, support, [items[2]], [items[1]] FROM fs WHERE len(items) = 2
  UNION ALL SELECT items, cnt, support, [items[1]], [items[2], items[3]] FROM fs WHERE len(items) = 3
  UNION ALL SELECT items, cnt, support, [items[2]], [items[1], items[3]] FROM fs WHERE len(items) = 3
  UNION ALL SELECT items, cnt, support, [items[3]], [items[1], items[2]] FROM fs WHERE len(items) = 3
  UNION ALL SELECT items, cnt, support, [items[1], items[2]], [items[3]] FROM fs WHERE len(items) = 3
  UNION ALL SELECT items, cnt, support, [items[1], items[3]], [items[2]] FROM fs WHERE len(items) = 3
  UNION ALL SELECT items, cnt, support, [items[2], items[3]], [items[1]] FROM fs WHERE len(items) = 3
),
rules AS (
  SELECT sp.ante AS antecedent, sp.cons AS consequent, sp.support, sp.cnt / a.cnt AS confidence,
         (sp.cnt / a.cnt) / c.support AS lift,
         CASE WHEN sp.cnt = a.cnt THEN NULL ELSE (1 - c.support) / (1 - sp.cnt / a.cnt) END AS conviction
  FROM sp JOIN fs a ON a.items = sp.ante JOIN fs c ON c.items = sp.cons
  WHERE sp.cnt / a.cnt >= 0.4
)"""

ASSOCIATION_RULES_SQL = f"""
WITH {RULES}
SELECT * FROM rules
"""

HISTORY = f"""
hist AS (
  SELECT DISTINCT v.user_id, v.listing_id FROM page_views v
  WHERE lower(trim(v.event_type)) IN ('view', 'click') AND v.listing_id IN (SELECT listing_id FROM b)
)"""

USER_RULES = RULES + "," + HISTORY + """,
ut AS (SELECT DISTINCT h.user_id, unnest(b.items) AS token FROM hist h JOIN b ON h.listing_id = b.listing_id),
mr AS (
  SELECT DISTINCT ut.user_id, r.antecedent, r.consequent, r.lift
  FROM rules r JOIN ut ON list_contains(r.antecedent, ut.token)
  WHERE len(r.antecedent) = 2 AND len(r.consequent) = 1 AND r.lift > 0.2
)"""

MATCH_RULES_SQL = f"""
WITH {USER_RULES}
SELECT user_id, antecedent, consequent, lift FROM mr
"""

RULE_RECOMMEND_SQL = f"""
WITH {USER_RULES},
rl AS (SELECT DISTINCT r.antecedent, r.consequent, b.listing_id FROM (SELECT DISTINCT antecedent, consequent FROM mr) r
       JOIN b ON list_has_all(b.items, list_concat(r.antecedent, r.consequent))),
ul AS (SELECT mr.user_id, rl.listing_id, max(mr.lift) AS best_lift FROM mr
       JOIN rl ON mr.antecedent = rl.antecedent AND mr.consequent = rl.consequent GROUP BY 1, 2)
SELECT user_id, listing_id, best_lift FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY listing_id) AS rn FROM ul) WHERE rn <= 10
"""

LISTING_PROFILES = f"""
{BANDED},
{CLUSTERED.strip()},
prof AS (SELECT b.listing_id, b.sales_type, b.price_cat, b.size_cat, b.lease_cat, ac.cluster
         FROM banded b LEFT JOIN ac USING (listing_id))"""


def _cos(a: str, b: str) -> str:
    cols = ["sales_type", "price_cat", "size_cat", "lease_cat", "cluster"]
    na = " + ".join(f"({a}.{c} IS NOT NULL)::INT" for c in cols)
    nb = " + ".join(f"({b}.{c} IS NOT NULL)::INT" for c in cols)
    m = " + ".join(f"coalesce({a}.{c} = {b}.{c}, false)::INT" for c in cols)
    return f"CASE WHEN ({na}) = 0 OR ({nb}) = 0 THEN 0.0 ELSE ({m}) / sqrt((({na}) * ({nb}))::DOUBLE) END"


HISTORY_RECOMMEND_SQL = f"""
WITH {CURRENT_LISTINGS}, {LISTING_PROFILES},
hist AS (
  SELECT DISTINCT v.user_id, v.listing_id FROM page_views v
  WHERE lower(trim(v.event_type)) IN ('view', 'click') AND v.listing_id IN (SELECT listing_id FROM cur)
),
q AS (SELECT DISTINCT listing_id FROM hist),
top AS (
  SELECT q_id, listing_id FROM (
    SELECT qp.listing_id AS q_id, lp.listing_id, row_number() OVER (
             PARTITION BY qp.listing_id ORDER BY {_cos("qp", "lp")} DESC, lp.listing_id) AS rn
    FROM prof qp JOIN q ON qp.listing_id = q.listing_id, prof lp) WHERE rn <= 10
),
cand AS (SELECT DISTINCT h.user_id, t.listing_id FROM hist h JOIN top t ON h.listing_id = t.q_id)
SELECT c.user_id, c.listing_id, avg({_cos("vp", "cp")}) AS score
FROM cand c JOIN prof cp ON c.listing_id = cp.listing_id
     JOIN hist h ON h.user_id = c.user_id JOIN prof vp ON vp.listing_id = h.listing_id
GROUP BY 1, 2
"""

LOCATION_CANDIDATES_SQL = f"""
WITH {CURRENT_LISTINGS}, {CLUSTERED},
s AS (SELECT lower(trim(name)) AS k, arg_min(lat, facility_id) AS lat, arg_min(lng, facility_id) AS lng
      FROM facilities WHERE kind IN ('mrt', 'lrt') GROUP BY 1),
r AS (SELECT p.request_id, arg_min(a.cluster, ((s.lat - a.lat) ^ 2 + (s.lng - a.lng) ^ 2, a.cluster))::INTEGER AS cluster
      FROM preferences p JOIN s ON lower(trim(p.location)) = s.k AND s.lat IS NOT NULL AND s.lng IS NOT NULL, area_centroids a GROUP BY 1)
SELECT r.request_id, ac.listing_id, r.cluster FROM r JOIN ac ON r.cluster = ac.cluster
"""

KNN_RECOMMEND_SQL = f"""
WITH {CURRENT_LISTINGS}, {CLUSTERED},
u AS (
  SELECT c.listing_id, ac.cluster, size_sqft / (num_beds + num_baths) AS spr, num_baths, num_beds, size_sqft
  FROM cur c JOIN ac USING (listing_id)
  WHERE size_sqft IS NOT NULL AND num_beds IS NOT NULL AND num_baths IS NOT NULL AND num_beds + num_baths <> 0
),
lv AS (
  SELECT user_id, arg_max(listing_id, (ts, event_id)) AS listing_id FROM page_views
  WHERE lower(trim(event_type)) = 'view' AND listing_id IN (SELECT listing_id FROM u) GROUP BY 1
),
p AS (
  SELECT lv.user_id, b.listing_id,
         sqrt(0.0 + pow(a.spr - b.spr, 2) + pow(a.num_baths - b.num_baths, 2) + pow(a.num_beds - b.num_beds, 2)
              + pow(a.size_sqft - b.size_sqft, 2)) AS distance
  FROM lv JOIN u a ON a.listing_id = lv.listing_id JOIN u b ON a.cluster = b.cluster
)
SELECT user_id, rank, listing_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY distance, listing_id)::INTEGER AS rank FROM p
) WHERE rank <= 10
"""

MUTUAL_INFORMATION_BINNED_SQL = f"""
WITH {CURRENT_LISTINGS},
p AS (
  SELECT {CLEAN_TYPE} AS property_type, {CLEAN_TENURE} AS tenure, planning_area, subzone, furnishing, floor_level,
         num_beds::VARCHAR AS num_beds, num_baths::VARCHAR AS num_baths, built_year::VARCHAR AS built_year,
         CASE WHEN price <= 300000 THEN 'Below 300K' WHEN price <= 500000 THEN '300K-500K'
              WHEN price <= 700000 THEN '500K-700K' WHEN price <= 900000 THEN '700K-900K' ELSE 'Above 900K' END AS y
  FROM cur WHERE price > 0
),
u AS (SELECT * FROM p UNPIVOT INCLUDE NULLS (x FOR feature IN (property_type, tenure, planning_area, subzone,
      furnishing, floor_level, num_beds, num_baths, built_year))),
j AS (SELECT feature, x, y, count(*) AS nxy FROM u GROUP BY ALL),
k AS (SELECT *, sum(nxy) OVER (PARTITION BY feature) AS n,
             sum(nxy) OVER (PARTITION BY feature, x) AS nx,
             sum(nxy) OVER (PARTITION BY feature, y) AS ny FROM j),
mi AS (SELECT feature, sum((nxy / n) * ln((nxy * n) / (nx * ny))) AS mi FROM k GROUP BY 1)
SELECT feature, mi, row_number() OVER (ORDER BY mi DESC, feature)::INTEGER AS rank FROM mi
"""

PAGE_VIEW_STREAM_INGEST_SQL = """
SELECT event_id, user_id, listing_id, lower(trim(event_type)) AS event_type, ts, ingested_at, session_id, device,
       referrer
FROM page_views
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, user_id, listing_id,
                           lower(trim(event_type)), ts, session_id, device, referrer) = 1
"""

HOURLY_LISTING_VIEWS_SQL = """
WITH e AS (
  SELECT * FROM page_views
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
)
SELECT listing_id, date_trunc('hour', ts) AS hour_start, count(*) AS views FROM e
WHERE lower(trim(event_type)) = 'view' AND ingested_at <= date_trunc('hour', ts) + INTERVAL 3 HOUR
GROUP BY 1, 2
"""

HOSPITAL_NAMES = """
sp AS (
  SELECT page_id, list_filter(regexp_extract_all(html, '(?is)<span\\b[^>]*>.*?</span>'),
         lambda s: regexp_matches(s, '(?is)^<span\\b[^>]*\\bclass\\s*=\\s*["'']([^"'']*\\s)?app_ment(\\s[^"'']*)?["'']'))
         AS spans
  FROM directory_pages WHERE html IS NOT NULL
),
ex AS (SELECT page_id, unnest(spans) AS span, generate_subscripts(spans, 1) - 1 AS pos FROM sp),
names AS (
  SELECT page_id, pos::INTEGER AS pos,
         trim(regexp_extract(regexp_replace(regexp_extract(span, '(?is)^<span\\b[^>]*>(.*)</span>$', 1),
                                            '<[^>]*>', '', 'g'), '^([^\\r\\n]*)', 1)) AS name
  FROM ex
)"""

HOSPITAL_NAME_EXTRACT_SQL = f"""
WITH {HOSPITAL_NAMES}
SELECT page_id, pos, name FROM names
"""

ORACLES.update({
    "fitted_lookups": FITTED_LOOKUPS_SQL,
    "mutual_information_binned": MUTUAL_INFORMATION_BINNED_SQL,
    "page_view_stream_ingest": PAGE_VIEW_STREAM_INGEST_SQL,
    "hourly_listing_views": HOURLY_LISTING_VIEWS_SQL,
    "hospital_name_extract": HOSPITAL_NAME_EXTRACT_SQL,
})

COMPARABLE_VALUATION_SQL = f"""
WITH {CURRENT_LISTINGS},
t AS (
  SELECT listing_id, size_sqft, price, {CLEAN_TYPE} AS kind,
         {MERCATOR}
  FROM cur
),
near AS (
  SELECT q.listing_id, i.price / i.size_sqft AS rate, sqrt(pow(q.x - i.x, 2) + pow(q.y - i.y, 2)) AS away
  FROM t q JOIN t i ON q.kind = i.kind AND q.price IS NULL AND q.size_sqft > 0 AND i.price > 0 AND i.size_sqft > 0
  WHERE q.x IS NOT NULL AND q.y IS NOT NULL AND i.x IS NOT NULL AND i.y IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY q.listing_id ORDER BY away, i.listing_id) <= 10
),
v AS (SELECT listing_id, count(*) AS comparables, median(rate) AS rate, max(away) AS farthest_m FROM near GROUP BY 1)
SELECT listing_id, coalesce(comparables, 0) AS comparables, rate AS price_per_sqft, rate * size_sqft AS estimate, farthest_m
FROM t LEFT JOIN v USING (listing_id) WHERE price IS NULL
"""

_COMPARED = """address available_unit_types built_year elevation floor_level furnishing lat listed_at lng num_baths num_beds planning_area price property_details_url property_name property_type size_sqft subzone tenure title total_num_units""".split()

LISTING_VERSION_HISTORY_SQL = f"""
WITH scrapes AS (
  SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY listing_id, scraped_at) = 1
),
steps AS (
  SELECT listing_id, scraped_at, price, price - lag(price) OVER w AS price_change, row_number() OVER w AS n,
         list_filter([{", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in _COMPARED)}],
                     lambda c: c IS NOT NULL) AS changed
  FROM scrapes WINDOW w AS (PARTITION BY listing_id ORDER BY scraped_at)
)
SELECT listing_id, row_number() OVER v AS version, scraped_at AS valid_from, lead(scraped_at) OVER v AS valid_to, price,
       price_change, CASE WHEN n = 1 THEN [] ELSE changed END AS changed
FROM steps WHERE n = 1 OR len(changed) > 0
WINDOW v AS (PARTITION BY listing_id ORDER BY scraped_at)
"""


def _drift_of(column: str, value: str, number: bool) -> str:
    gap = ("max(abs(cum_a / nullif(all_a, 0) - cum_b / nullif(all_b, 0)))" if number
           else "sum(abs(a / nullif(all_a, 0) - b / nullif(all_b, 0))) / 2")
    unseen = "v < low OR v > high OR low IS NULL" if number else "a = 0"
    return f"""
SELECT '{column}' AS attribute,
       (SELECT avg(CASE WHEN {value} IS NULL THEN 1.0 ELSE 0 END) FROM cur WHERE price > 0) AS missing_priced,
       (SELECT avg(CASE WHEN {value} IS NULL THEN 1.0 ELSE 0 END) FROM cur WHERE price IS NULL) AS missing_unpriced,
       {gap} AS distance, coalesce(sum(CASE WHEN {unseen} THEN b ELSE 0 END), 0)::BIGINT AS unseen
FROM (SELECT *, sum(a) OVER (ORDER BY v) AS cum_a, sum(b) OVER (ORDER BY v) AS cum_b, sum(a) OVER () AS all_a,
             sum(b) OVER () AS all_b, min(CASE WHEN a > 0 THEN v END) OVER () AS low, max(CASE WHEN a > 0 THEN v END) OVER () AS high
      FROM (SELECT {value} AS v, count(*) FILTER (price > 0) AS a, count(*) FILTER (price IS NULL) AS b
            FROM cur WHERE {value} IS NOT NULL AND (price > 0 OR price IS NULL) GROUP BY 1))"""


SCORING_DRIFT_REPORT_SQL = f"WITH {CURRENT_LISTINGS}" + " UNION ALL ".join(
    [_drift_of(c, f"CASE WHEN NOT isnan({c}) THEN {c} END", True)
     for c in ("built_year", "num_beds", "num_baths", "size_sqft", "total_num_units", "lat", "lng")]
    + [_drift_of("property_type", CLEAN_TYPE, False), _drift_of("tenure", CLEAN_TENURE, False),
       _drift_of("subzone", "subzone", False), _drift_of("planning_area", "planning_area", False)])

ORACLES.update({
    "comparable_valuation": COMPARABLE_VALUATION_SQL,
    "listing_version_history": LISTING_VERSION_HISTORY_SQL,
    "scoring_drift_report": SCORING_DRIFT_REPORT_SQL,
})
