"""Recommendation operators.

Band similarity depends only on a listing's attribute profile (sales type,
price, size and lease bands, location cluster), and there are few distinct
profiles. So scoring runs over profiles, and each profile carries only the
few lowest listing ids that a ranking could ever reach; ranks break ties by
listing id. No query is ever paired with every listing.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homescope.session import checkpoint_root

ATTRIBUTES = ["sales_type", "price_cat", "size_cat", "lease_cat", "cluster"]
_NULL = "\u0000"
_SEP = "\u0001"


def profile_key(cols: list[str], prefix: str = "") -> Column:
    """Exact text key of a profile; NULL fields are kept distinct from any value."""
    return F.concat_ws(_SEP, *[F.coalesce(F.col(prefix + c).cast("string"), F.lit(_NULL)) for c in cols])


def cosine(left: str, right: str, cols: list[str] = ATTRIBUTES) -> Column:
    """matches / sqrt(n_left * n_right) over one-hot attributes; 0 if either side is empty."""
    n_l = sum((F.col(left + c).isNotNull().cast("int") for c in cols), F.lit(0))
    n_r = sum((F.col(right + c).isNotNull().cast("int") for c in cols), F.lit(0))
    m = sum((F.coalesce((F.col(left + c).cast("string") == F.col(right + c).cast("string")).cast("int"), F.lit(0))
             for c in cols), F.lit(0))
    return F.when((n_l == 0) | (n_r == 0), F.lit(0.0)).otherwise(m / F.sqrt((n_l * n_r).cast("double")))


def lowest_ids_per_profile(listings: DataFrame, cols: list[str], limit: int) -> DataFrame:
    """``(pkey, listing_id, <cols>)`` keeping the ``limit`` lowest ids of each profile.

    A row-number filter with a literal bound, which Spark plans as a group
    limit applied before and after the shuffle, so a hot profile never ships
    all its rows.
    """
    w = Window.partitionBy("pkey").orderBy("listing_id")
    return (listings.select("listing_id", *cols).withColumn("pkey", profile_key(cols))
            .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= limit).drop("_rn"))


def reachable_profiles(scored: DataFrame, key: str, k: int) -> DataFrame:
    """The rows of ``key, pkey, n_ids, score`` whose listings can be among the ``k`` best of their ``key``.

    Walking from the best score down, only score levels reached before ``k``
    ids are collected can hold an answer.
    """
    upto = Window.partitionBy(key).orderBy(F.desc("score")).rangeBetween(Window.unboundedPreceding, 0)
    level = Window.partitionBy(key, "score")
    return (scored.withColumn("_before", F.sum("n_ids").over(upto) - F.sum("n_ids").over(level))
            .where(F.col("_before") < k).select(key, "pkey", "score"))


def preference_topn(requests: DataFrame, listings: DataFrame, max_n: int,
                    cols: list[str] = ATTRIBUTES) -> DataFrame:
    """Top ``n`` listings per request in the request's cluster, by cosine then id.

    ``requests``: ``request_id, n`` and the attribute columns (``cluster`` is
    the station's). ``listings``: ``listing_id`` and the attribute columns.
    Requests for the same attributes share one ranking of ``max_n`` listings,
    so each request costs only the rows it gets.
    """
    ids = lowest_ids_per_profile(listings.where(F.col("cluster").isNotNull()), cols, max_n)
    profiles = ids.groupBy("pkey", *cols).agg(F.count(F.lit(1)).alias("n_ids"))
    asked = requests.select(profile_key(cols).alias("qkey"), *[F.col(c).alias("q_" + c) for c in cols]).distinct()
    prof = profiles.select("pkey", "n_ids", *[F.col(c).alias("l_" + c) for c in cols])
    scored = (asked.join(prof, F.col("q_cluster") == F.col("l_cluster"))
              .select("qkey", "pkey", "n_ids", cosine("q_", "l_", cols).alias("score")))
    cand = reachable_profiles(scored, "qkey", max_n).join(ids.select("pkey", "listing_id"), "pkey")
    w = Window.partitionBy("qkey").orderBy(F.desc("score"), "listing_id")
    ranked = (cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= max_n)
              .groupBy("qkey").agg(F.collect_list(F.struct("rank", "listing_id", "score")).alias("best")))
    return (requests.select("request_id", "n", profile_key(cols).alias("qkey")).join(ranked, "qkey")
            .select("request_id", "n", F.explode("best").alias("b")).where(F.col("b.rank") <= F.col("n"))
            .select("request_id", F.col("b.rank").cast("int").alias("rank"), "b.listing_id", "b.score"))


def _attribute_tokens(df: DataFrame, cols: list[str]) -> DataFrame:
    toks = F.array(*[F.when(F.col(c).isNotNull(), F.concat(F.lit(c + "="), F.col(c).cast("string"))) for c in cols])
    return df.select("pkey", F.explode(F.array_compact(toks)).alias("tok"))


def top_similar_per_profile(listings: DataFrame, k: int, cols: list[str] = ATTRIBUTES) -> DataFrame:
    """``(qkey, listing_id, score)``: the k most similar listings to each profile (ties: id).

    Profiles sharing at least one attribute value are paired by an equi-join
    on attribute tokens and scored once per pair. Only the profiles that can
    hold an answer expand into their (at most k lowest) listing ids. The k lowest ids overall are added as
    candidates too, which covers places left to zero-score listings; they
    come from a top-k and travel as a bounded array.
    """
    ids = lowest_ids_per_profile(listings, cols, k)
    profiles = ids.groupBy("pkey", *cols).agg(F.count(F.lit(1)).alias("n_ids"))
    toks = _attribute_tokens(profiles, cols)
    sharing = toks.withColumnRenamed("pkey", "qkey").join(toks, "tok").select("qkey", "pkey").distinct()
    q = profiles.select(F.col("pkey").alias("qkey"), *[F.col(c).alias("q_" + c) for c in cols])
    lprof = profiles.select("pkey", "n_ids", *[F.col(c).alias("l_" + c) for c in cols])
    scored = (sharing.join(lprof, "pkey").join(q, "qkey")
              .select("qkey", "pkey", "n_ids", cosine("q_", "l_", cols).alias("score")))
    shared = reachable_profiles(scored, "qkey", k).join(ids.select("pkey", "listing_id"), "pkey").select("qkey", "listing_id", "score")
    lcols = ["listing_id"] + [F.col(c).alias("l_" + c) for c in cols]
    lowest = listings.select(*lcols).orderBy("listing_id").limit(k)
    lowest_arr = lowest.agg(F.collect_list(F.struct(*lowest.columns))).scalar()
    zero_fill = (q.select("*", F.explode(lowest_arr).alias("_l")).select("*", "_l.*").drop("_l")
                 .select("qkey", "listing_id", cosine("q_", "l_", cols).alias("score")))
    cand = shared.unionByName(zero_fill).dropDuplicates(["qkey", "listing_id"])
    w = Window.partitionBy("qkey").orderBy(F.desc("score"), "listing_id")
    return cand.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def _attribute_values(cols: list[str]) -> Column:
    """Array of (attr, value) for the non-NULL attributes of a row."""
    return F.array_compact(F.array(*[
        F.when(F.col(c).isNotNull(), F.struct(F.lit(c).alias("attr"), F.col(c).cast("string").alias("value")))
        for c in cols]))


def _present(cols: list[str]) -> Column:
    return sum((F.col(c).isNotNull().cast("int") for c in cols), F.lit(0))


def history_recommend(history: DataFrame, listings: DataFrame, k: int = 10,
                      cols: list[str] = ATTRIBUTES) -> DataFrame:
    """Per user: the union of each viewed listing's top k, scored by mean similarity to all viewed.

    ``history``: distinct ``(user_id, listing_id)``. ``listings``:
    ``listing_id`` and the attribute columns.

    The cosine is a sum over attributes, so the mean similarity of a
    candidate to everything a user viewed is
    ``sum over its attributes of W(user, attribute, value) / sqrt(n_c)``,
    where ``W`` adds ``1 / sqrt(n_v)`` over the user's viewed listings having
    that value.

    Views are first counted by user and profile. From there on all rows of a
    user stay in one place: the top lists of the few profiles are sent to them,
    and the weights of a user lie in one map an attribute, so neither candidates
    nor attributes are shuffled.
    """
    prof = listings.select("listing_id", profile_key(cols).alias("pkey"))
    seen = (history.join(prof, "listing_id").groupBy("user_id", "pkey").agg(F.count(F.lit(1)).alias("views"))
            .repartition("user_id"))
    top = top_similar_per_profile(listings, k, cols)
    profiles = listings.select(profile_key(cols).alias("pkey"), _present(cols).alias("n_v"),
                               _attribute_values(cols).alias("avs")).distinct()
    totals = seen.groupBy("user_id").agg(F.sum("views").alias("total"))
    weights = (seen.join(F.broadcast(profiles), "pkey")
               .select("user_id", (F.col("views") / F.sqrt(F.col("n_v").cast("double"))).alias("w"), F.explode("avs").alias("av"))
               .groupBy("user_id", "av").agg(F.sum("w").alias("w"))
               .groupBy("user_id").agg(*[F.map_from_entries(F.collect_list(
                   F.when(F.col("av.attr") == c, F.struct("av.value", "w")))).alias("w_" + c) for c in cols]))
    taken = top.select("listing_id").distinct().join(listings, "listing_id").select(
        "listing_id", _present(cols).alias("n_c"), *[F.col(c).cast("string").alias("c_" + c) for c in cols])
    cand = (seen.join(F.broadcast(top.select(F.col("qkey").alias("pkey"), "listing_id")), "pkey")
            .select("user_id", "listing_id").distinct())
    scored = cand.join(F.broadcast(taken), "listing_id").join(totals, "user_id").join(weights, "user_id", "left")
    found = sum((F.coalesce(F.col("w_" + c)[F.col("c_" + c)], F.lit(0.0)) for c in cols), F.lit(0.0))
    score = F.when(F.col("n_c") == 0, F.lit(0.0)).otherwise(
        found / F.sqrt(F.col("n_c").cast("double")) / F.col("total"))
    return scored.select("user_id", "listing_id", score.alias("score"))


KNN_CELL_SIDES = (50.0, 200.0, 800.0, 3200.0, 12800.0, 51200.0)
#: Narrower cells for many items, and how many items an item should find around it in the first cells.
NARROW_SIDES, FIRST_CANDIDATES = (12.5, 3.125, 0.78125, 0.1953125), 500
_OFFSETS2 = list(itertools.product((-1, 0, 1), repeat=2))


def _narrow_sides(items: DataFrame, grid: tuple[str, str], part: list[str]) -> list[float]:
    """The ``NARROW_SIDES`` to begin with, ascending, so that few items are compared however many there are."""
    side = F.explode(F.array(*[F.lit(s) for s in (KNN_CELL_SIDES[0], *NARROW_SIDES)])).alias("side")
    cells = items.select(*part, *grid, side).groupBy("side", *part, *[F.floor(F.col(g) / F.col("side")) for g in grid]).count()
    n = F.col("count").cast("double")
    # An item shares its own cell with this many on average; nine cells are searched.
    found = {r[0]: 9 * r[1] for r in cells.groupBy("side").agg(F.sum(n * n) / F.sum(n)).collect()}
    sides = []
    for wider, narrow in zip((KNN_CELL_SIDES[0], *NARROW_SIDES), NARROW_SIDES):
        if found.get(wider, 0) <= FIRST_CANDIDATES:
            break
        sides.insert(0, narrow)
    return sides


def knn(queries: DataFrame, items: DataFrame, features: list[str], grid: tuple[str, str], k: int,
        part: list[str] | None = None, cell_sides: tuple[float, ...] = KNN_CELL_SIDES,
        exact: bool = True) -> DataFrame:
    """k nearest items (Euclidean over ``features``) of each query, ties by item id.

    ``queries``: ``qid``, ``features``, ``part``; ``items``: ``iid``,
    ``features``, ``part``. Items are reduced to distinct feature vectors
    carrying their k lowest ids. Candidates come from a 3 x 3 block of grid
    cells over the two ``grid`` features: an item outside the block differs
    by at least a cell side in one of them, so a query whose k-th candidate
    lies closer than the side is answered exactly. Others retry with a larger
    cell. The more items there are, the narrower are the first cells. With ``exact`` a last pass compares the remaining queries with every
    item of their partition; without it they keep the best found so far.
    Returns ``(qid, rank, iid, distance)``.
    """
    checkpoint_root(queries.sparkSession)
    part = part or []
    gx, gy = grid
    w_vec = Window.partitionBy(*part, *features).orderBy("iid")
    vec_items = (items.select("iid", *part, *features).withColumn("_rn", F.row_number().over(w_vec))
                 .where(F.col("_rn") <= k).drop("_rn").checkpoint())
    pending = queries.select("qid", *part, *[F.col(f).alias("q_" + f) for f in features]).checkpoint()
    dist = F.sqrt(sum((F.pow(F.col("q_" + f) - F.col(f), 2) for f in features), F.lit(0.0)))
    done: list[DataFrame] = []
    # The last cell side is wider than any feature range, so its 3 x 3 block
    # holds every item of the partition: the remaining queries are answered exactly.
    sides = _narrow_sides(vec_items, grid, part) + list(cell_sides) + ([1e15] if exact else [])
    w_q = Window.partitionBy("qid").orderBy("distance", "iid")
    for level, side in enumerate(sides):
        last = level == len(sides) - 1
        offsets = F.explode(F.array(*[F.array(F.lit(a), F.lit(b)) for a, b in _OFFSETS2])).alias("o")
        cells = (vec_items.select("*", F.floor(F.col(gx) / side).alias("_cx"),
                                  F.floor(F.col(gy) / side).alias("_cy"), offsets)
                 .select("*", (F.col("_cx") + F.col("o")[0]).alias("_gx"),
                         (F.col("_cy") + F.col("o")[1]).alias("_gy")).drop("_cx", "_cy", "o"))
        probe = pending.select("*", F.floor(F.col("q_" + gx) / side).alias("_gx"),
                               F.floor(F.col("q_" + gy) / side).alias("_gy"))
        cand = probe.join(cells, part + ["_gx", "_gy"])
        top = (cand.select("qid", "iid", dist.alias("distance"))
               .withColumn("rank", F.row_number().over(w_q)).where(F.col("rank") <= k))
        if last:
            finished = top.checkpoint()
        else:
            of_query = Window.partitionBy("qid")
            finished = (top.withColumns({"_n": F.count(F.lit(1)).over(of_query), "_far": F.max("distance").over(of_query)})
                        .where((F.col("_n") == k) & (F.col("_far") < side)).drop("_n", "_far").checkpoint())
        done.append(finished)
        if last:
            break
        pending = pending.join(finished.select("qid").distinct(), "qid", "left_anti").checkpoint()
        if pending.isEmpty():
            break
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    return out.select("qid", F.col("rank").cast("int"), "iid", "distance")
