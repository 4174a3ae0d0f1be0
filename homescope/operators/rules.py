"""Frequent item sets and association rules over listing baskets.

Baskets hold at most a handful of distinct tokens, so every subset of up to
``max_len`` items is generated inside each row and counted with one
aggregation (partial counts are combined map-side, so a very common item is
never a hot key). Rules are then read off the small table of frequent sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homescope.session import checkpoint_root


def _subsets(items: Column, size: int) -> Column:
    """All sorted ``size``-subsets of a sorted, distinct array, as an array of arrays."""
    n = F.size(items)
    if size == 1:
        return F.transform(items, lambda x: F.array(x))

    def grow(prefixes: Column) -> Column:
        # prefixes: array<struct<last:int, arr:array<string>>>; extend each by a later element
        return F.flatten(F.transform(prefixes, lambda p: F.transform(
            F.filter(F.sequence(F.lit(0), n - 1), lambda j: j > p["last"]),
            lambda j: F.struct(j.alias("last"), F.concat(p["arr"], F.array(F.element_at(items, j + 1))).alias("arr")))))

    level = F.transform(F.sequence(F.lit(0), n - 1),
                        lambda i: F.struct(i.alias("last"), F.array(F.element_at(items, i + 1)).alias("arr")))
    for _ in range(size - 1):
        level = grow(level)
    return F.when(n >= size, F.transform(level, lambda p: p["arr"])).otherwise(F.array())


def frequent_itemsets(baskets: DataFrame, min_support: float, max_len: int = 3) -> DataFrame:
    """``(items, support, count)`` for sets of 1..max_len items with support >= min_support.

    Support is the share of all baskets (empty ones included) holding every item.
    """
    items = F.array_sort(F.array_distinct(F.col("items")))
    subsets = F.flatten(F.array(*[_subsets(F.col("_items"), k) for k in range(1, max_len + 1)]))
    total = baskets.agg(F.count(F.lit(1))).scalar()
    counts = (baskets.select(items.alias("_items")).select(F.explode(subsets).alias("items"))
              .groupBy("items").agg(F.count(F.lit(1)).alias("count")))
    return (counts.withColumn("support", F.col("count") / total)
                  .where(F.col("support") >= F.lit(min_support))
                  .select("items", "support", "count"))


def association_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Every antecedent/consequent split of frequent sets of 2+ items with enough confidence.

    Frequent sets are closed under subsets, so the supports of both sides are
    found among them by an equi-join on the item array. The sets are few, so
    they are stored once rather than counted for each side.
    """
    checkpoint_root(itemsets.sparkSession)
    itemsets = itemsets.checkpoint()
    sets = itemsets.where(F.size("items") >= 2)
    n = F.size(F.col("items"))
    # Each non-empty proper subset is encoded by a bit mask over positions.
    masks = F.sequence(F.lit(1), F.pow(F.lit(2), n).cast("int") - 2)

    def pick(mask: Column, bit: int) -> Column:
        return F.filter(F.col("items"), lambda x, i: F.pmod(F.floor(mask / F.pow(F.lit(2), i)), F.lit(2)) == bit)

    splits = (sets.select("items", "support", F.col("count").alias("n_set"), F.explode(masks).alias("m"))
              .select("items", "support", "n_set",
                      pick(F.col("m"), 1).alias("antecedent"), pick(F.col("m"), 0).alias("consequent")))
    ante = itemsets.select(F.col("items").alias("antecedent"), F.col("count").alias("n_ante"))
    cons = itemsets.select(F.col("items").alias("consequent"), F.col("support").alias("s_cons"))
    rules = splits.join(ante, "antecedent").join(cons, "consequent")
    conf = F.col("n_set") / F.col("n_ante")
    out = (rules.withColumn("confidence", conf)
                .where(F.col("confidence") >= F.lit(min_confidence))
                .withColumn("lift", F.col("confidence") / F.col("s_cons"))
                .withColumn("conviction", F.when(F.col("n_set") == F.col("n_ante"), F.lit(None).cast("double"))
                            .otherwise((F.lit(1.0) - F.col("s_cons")) / (F.lit(1.0) - F.col("confidence")))))
    return out.select("antecedent", "consequent", "support", "confidence", "lift", "conviction")


def match_rules(user_tokens: DataFrame, rules: DataFrame, min_lift: float = 0.2) -> DataFrame:
    """``(user_id, antecedent, consequent, lift)``: 2 -> 1 rules sharing a token with a user.

    ``user_tokens``: distinct ``(user_id, token)``. Rules are exploded by
    antecedent item and equi-joined on the token. They come from frequent sets,
    so there are few, and they are what is sent to the users' tokens.
    """
    r = (rules.where((F.size("antecedent") == 2) & (F.size("consequent") == 1) & (F.col("lift") > min_lift))
         .select("antecedent", "consequent", "lift"))
    by_item = r.select("antecedent", "consequent", "lift", F.explode("antecedent").alias("token"))
    return (user_tokens.join(F.broadcast(by_item), "token")
            .select("user_id", "antecedent", "consequent", "lift").distinct())


def rule_recommend(matched: DataFrame, baskets: DataFrame, k: int = 10) -> DataFrame:
    """First ``k`` listings (by id) holding all items of a user's matched rule, with the best lift.

    For each rule only its ``k`` lowest listing ids are kept: a listing among
    a user's first ``k`` over the union of their rules is also among the
    first ``k`` of every rule it satisfies, so results and best lifts are
    exact while no rule fans out to all its listings.
    """
    rules = matched.select("antecedent", "consequent").distinct().withColumn(
        "rule_items", F.array_distinct(F.array_union("antecedent", "consequent")))
    # Rules are few: they go to the baskets, by one of their items, and the baskets stay where they are.
    by_item = rules.withColumn("token", F.col("rule_items")[0])
    has_all = F.size(F.array_except("rule_items", "items")) == 0
    hits = (baskets.select("listing_id", "items", F.explode(F.array_distinct("items")).alias("token"))
            .join(F.broadcast(by_item), "token").where(has_all))
    w_rule = Window.partitionBy("antecedent", "consequent").orderBy("listing_id")
    firsts = (hits.withColumn("_rn", F.row_number().over(w_rule)).where(F.col("_rn") <= k)
              .select("antecedent", "consequent", "listing_id"))
    per_user = (matched.join(F.broadcast(firsts), ["antecedent", "consequent"])
                .groupBy("user_id", "listing_id").agg(F.max("lift").alias("best_lift")))
    w_user = Window.partitionBy("user_id").orderBy("listing_id")
    return (per_user.withColumn("_rn", F.row_number().over(w_user)).where(F.col("_rn") <= k)
            .select("user_id", "listing_id", "best_lift"))
