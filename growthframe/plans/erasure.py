"""Erases customers who asked to be forgotten from every stored table."""
from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthframe.session import reliable_checkpoint
from growthframe.sources.sinks import overwrite_table, read_table_or_empty
from growthframe.sources.tables import RAW_SCHEMAS

#: Tables that lose their customers' rows, with the column that names the customer.
OWNED = {"app_sessions": "user_id", "payments": "user_id", "exposures": "user_id", "member_profiles": "user_id",
         "loyalty_cards": "customer_id"}
#: Receipts stay, for the stores' sales; they only lose the card that leads to the customer.
RECEIPTS = "basket_lines"
REPORT = "table_name string, rows_before bigint, deleted bigint, cleared bigint, rows_after bigint, customers bigint"


def spread_key(df: DataFrame, key: str) -> F.Column:
    """``key`` as text, and a text that matches nothing where it is NULL; rows without a key are so dealt to many tasks."""
    return F.coalesce(F.col(key).cast("string"), F.concat(F.lit("none "), F.pmod(F.xxhash64(*df.columns), F.lit(4096)).cast("string")))


def without_customers(df: DataFrame, key: str, gone: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` isn't in ``gone(customer_id)``; rows without a key stay."""
    left = df.withColumn("__key", spread_key(df, key))
    return left.join(gone.select(F.col("customer_id").cast("string").alias("__key")), "__key", "left_anti").select(df.columns)


def without_cards(lines: DataFrame, cards: DataFrame) -> DataFrame:
    """All ``lines``, with ``card_id`` NULL where it is one of ``cards(card_id)``."""
    found = cards.select(F.col("card_id").cast("string").alias("__key"), F.lit(True).alias("__gone")).distinct()
    return lines.withColumn("__key", spread_key(lines, "card_id")).join(found, "__key", "left").withColumn(
        "card_id", F.when(F.col("__gone").isNull(), F.col("card_id"))).select(lines.columns)


def _report(name: str, table: DataFrame, key: str, owners: DataFrame) -> DataFrame:
    """Counts for one table; rows are counted per ``key`` before they meet their ``owners(key, customer_id)``."""
    rows = table.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    who = owners.select(F.col(key).alias("k"), F.col("customer_id").alias("who")).groupBy("k").agg(F.collect_set("who").alias("who"))
    hit = rows.join(who, rows[key] == who["k"])
    touched = hit.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("touched"))
    people = hit.select(F.explode("who").alias("who")).agg(F.count_distinct("who").alias("customers"))
    deleted, cleared = (F.lit(0), F.col("touched")) if name == RECEIPTS else (F.col("touched"), F.lit(0))
    counts = table.agg(F.count(F.lit(1)).alias("rows_before")).select(
        F.lit(name).alias("table_name"), "rows_before", touched.scalar().alias("touched"), people.scalar().alias("customers"))
    return counts.select("table_name", "rows_before", deleted.cast("long").alias("deleted"), cleared.cast("long").alias("cleared"),
                         (F.col("rows_before") - deleted).alias("rows_after"), "customers")


def erase_customers(spark: SparkSession, store: str, requests: DataFrame, work: str) -> DataFrame:
    """Erase ``requests(customer_id)`` from the tables ``<store>/<name>.parquet``; returns what changed in each.

    All tables are first written anew below ``work``, while the stored ones stay as they are: a
    customer's receipts are found through their cards, so no table may lose its rows before all
    have been read. Only then are the stored tables replaced. A run stopped before that point
    starts over; one stopped later goes on replacing from the finished copies, whatever state
    the stored tables are in. Use one ``work`` folder for one store, and keep it until the run ends.
    A second run with the same requests changes nothing. Repeated requests and NULL ids are ignored.
    """
    names = [*OWNED, RECEIPTS]
    at = lambda name: f"{store}/{name}.parquet"
    copy = lambda name: spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{work}/{name}")
    mark = lambda state: overwrite_table(spark.range(1).select(F.lit(state).alias("state")), f"{work}/state")
    if [row.state for row in read_table_or_empty(spark, f"{work}/state", "state string").collect()] != ["replacing"]:
        gone = reliable_checkpoint(requests.select("customer_id").where("customer_id is not null").distinct())
        stored = {name: spark.read.schema(RAW_SCHEMAS[name]).parquet(at(name)) for name in names}
        cards = reliable_checkpoint(stored["loyalty_cards"].join(gone, "customer_id", "left_semi").where("card_id is not null").select(
            "card_id", "customer_id").distinct())
        for name, key in OWNED.items():
            overwrite_table(without_customers(stored[name], key, gone), f"{work}/{name}")
        overwrite_table(without_cards(stored[RECEIPTS], cards), f"{work}/{RECEIPTS}")
        parts = [_report(name, stored[name].select(F.col(key).alias("customer_id")), "customer_id", gone) for name, key in OWNED.items()]
        parts.append(_report(RECEIPTS, stored[RECEIPTS], "card_id", cards))
        overwrite_table(reduce(DataFrame.unionByName, parts), f"{work}/report")
        mark("replacing")
    for name in names:
        overwrite_table(copy(name), at(name))
    mark("done")
    return spark.read.schema(REPORT).parquet(f"{work}/report")
