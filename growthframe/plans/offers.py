"""Items to offer each loyalty customer, from what customers with similar purchases buy."""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthframe.functions.text import norm_code
from growthframe.operators.ranking import top_k_per_group
from growthframe.plans.baskets import item_pairs
from growthframe.session import reliable_checkpoint
from growthframe.sources.tables import TableSource

OFFERS = 5
#: Customers who must have bought both items for the two to count as close.
LEAST_BOTH = 3
#: Largest price list whose closeness table, of items by items, is sent to every task (at most 0.8 GB).
MOST_ITEMS = 10_000


def item_closeness(held: DataFrame, least_both: int = LEAST_BOTH) -> DataFrame:
    """``item_a, item_b, closeness`` of items that enough customers bought both of, from distinct ``held(customer_id, item)``.

    Closeness is the cosine of the two items' customer sets.
    """
    buyers = held.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    pairs = item_pairs(held.select(F.col("customer_id").alias("receipt_id"), F.col("item").alias("item_code"))).where(F.col("receipts") >= least_both)
    of = lambda side: buyers.select(F.col("item").alias(f"item_{side}"), F.col("n").cast("double").alias(f"n_{side}"))
    return pairs.join(of("a"), "item_a").join(of("b"), "item_b").select(
        "item_a", "item_b", (F.col("receipts") / F.sqrt(F.col("n_a") * F.col("n_b"))).alias("closeness"))


def offers_by_table(held: DataFrame, closeness: DataFrame, items: int, k: int = OFFERS) -> DataFrame:
    """The ``k`` items with the highest scores that each customer hasn't bought: ``customer_id, rank, item, score``.

    Items are numbers below ``items``, in the order that breaks ties. The closeness table grows
    with the price list alone, never with customers or receipts, so each task gets it whole and
    adds up the rows of a customer's items; nothing but the offers leaves the task.
    """
    pairs = closeness.toPandas()
    a, b, c = pairs["item_a"].to_numpy("int32"), pairs["item_b"].to_numpy("int32"), pairs["closeness"].to_numpy("float64")
    shared = held.sparkSession.sparkContext.broadcast((a, b, c))

    def offers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        a, b, c = shared.value
        table = np.zeros((items, items))
        table[a, b] = table[b, a] = c
        for batch in batches:
            out = []
            for customer, bought in zip(batch["customer_id"], batch["bought"]):
                scores = np.round(table[np.sort(bought)].sum(axis=0), 9)
                scores[bought] = 0
                best = np.flatnonzero(scores >= max(np.partition(scores, -k)[-k], 1e-9) if items > k else scores > 0)
                best = best[np.argsort(-scores[best], kind="stable")][:k]
                out += [(customer, rank, item, scores[item]) for rank, item in enumerate(best.tolist(), 1)]
            yield pd.DataFrame(out, columns=["customer_id", "rank", "item", "score"])

    return held.groupBy("customer_id").agg(F.collect_set("item").alias("bought")).mapInPandas(
        offers, "customer_id bigint, rank int, item int, score double")


def offers_by_join(held: DataFrame, closeness: DataFrame, k: int = OFFERS) -> DataFrame:
    """The same offers for price lists of any size: bought items are joined with the items close to them."""
    close = closeness.select("item_a", "item_b", "closeness").union(closeness.select("item_b", "item_a", "closeness")).toDF("item", "other", "c")
    scores = held.join(close, "item").groupBy("customer_id", F.col("other").alias("item")).agg(F.round(F.sum("c"), 9).alias("score"))
    new = scores.where("score > 0").join(held, ["customer_id", "item"], "left_anti")
    return top_k_per_group(new, ["customer_id"], [F.desc("score"), F.col("item")], k)


def personal_offers(spark: SparkSession, tables_dir: str, most_items: int = MOST_ITEMS) -> DataFrame:
    """Up to five items per loyalty customer with the highest summed closeness to what they bought.

    All cards of a customer count together; returns, unknown items and receipts without a card
    don't count, and how often an item was bought makes no difference. Equal scores are ranked
    by item code. Customers without any item of positive score get no row. Price lists of more
    than ``most_items`` items are joined instead of being sent to every task.
    """
    src = TableSource(spark, tables_dir)
    prices = src.read("price_list", ["item_code", "item_name", "category"]).withColumn("item_code", norm_code("item_code")).dropDuplicates(["item_code"])
    known = prices.where("item_code is not null").select("item_code")
    codes = [row.item_code for row in known.orderBy("item_code").limit(most_items + 1).collect()]
    small = len(codes) <= most_items
    if small:
        prices = F.broadcast(prices)
        items = F.broadcast(spark.createDataFrame(list(enumerate(codes)), "item int, item_code string"))
    else:
        items = known.select(F.col("item_code").alias("item"), "item_code")
    lines = src.read("basket_lines", ["receipt_id", "line_no", "card_id", "item_code", "quantity"]).dropDuplicates(["receipt_id", "line_no"])
    per_card = lines.where("quantity > 0 and card_id is not null").select("card_id", norm_code("item_code").alias("item_code")).join(
        items, "item_code").select("card_id", "item").distinct()
    cards = src.read("loyalty_cards", ["card_id", "customer_id"]).where("customer_id is not null")
    held = reliable_checkpoint(per_card.join(cards, "card_id").select("customer_id", "item").distinct())
    closeness = item_closeness(held)
    best = offers_by_table(held, closeness, len(codes)) if small else offers_by_join(held, closeness)
    return best.join(items, "item").join(prices, "item_code").select("customer_id", "rank", "item_code", "item_name", "category", "score")
