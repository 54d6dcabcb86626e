"""Mixing sources to target weights.

A token budget is propagated through the tree domain - language - source. Each node divides
its budget among its children by their weights. No child can take more than its supply, the
tokens below it times the number of epochs it may be repeated; what it can't take goes to
its siblings first, and to the siblings of its parent only when these are full as well.

Each leaf then reads its documents in seeded epochs, each a different random order of all
of them, and stops where its budget is used up.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from growthframe.llm.corpus import NO_ID, SPACE, read_table, set_aside, spread, written

LEVELS = ["domain", "lang", "source"]

#: Weights by level and value; a value that is not named has weight 1. Web crawls are worth
#: less than curated sources, and English more than other languages.
WEIGHTS = {"domain": {"crawl": 1.0, "curated": 3.0}, "lang": {"en": 4.0}, "source": {}}
#: Sources that are web crawls; all others are curated.
CRAWLS = ["src0"]
#: Budget as a share of the tokens at hand, most readings of a document, and seed of the orders.
BUDGET_SHARE, MOST_EPOCHS, SEED = 0.8, 2, 17

#: Parts of a leaf's order that are counted apart. Only the part in which the budget ends is
#: looked at document by document.
PARTS = 4096


def default_domain() -> Column:
    return F.when(F.col("source").isin(CRAWLS), "crawl").otherwise("curated")


def n_tokens(text: Column) -> Column:
    """Words between white space, which stand for tokens; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def _divide(nodes: DataFrame, parents: list[str], weight: Column) -> DataFrame:
    """Divide each parent's ``given`` among its children by weight, up to their ``supply``.

    In order of supply per weight, a child is full if the budget still lasts when all children
    get as much per weight as it can take; those that aren't full share the rest by weight.
    """
    nodes = nodes.withColumn("w", weight).withColumn("ratio", F.col("supply") / F.col("w"))
    siblings = W.partitionBy(*parents) if parents else W.partitionBy(F.lit(0))
    so_far = siblings.orderBy("ratio", *LEVELS[:len(parents) + 1]).rowsBetween(W.unboundedPreceding, 0)
    nodes = nodes.withColumn("full", F.sum("supply").over(so_far) + F.col("ratio") * (
        F.sum("w").over(siblings) - F.sum("w").over(so_far)) <= F.col("given"))
    left = F.col("given") - F.coalesce(F.sum(F.when(F.col("full"), F.col("supply"))).over(siblings), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("w"))).over(siblings)
    nodes = nodes.withColumn("share", F.when(F.col("full"), F.col("supply")).otherwise(
        F.least("supply", F.col("w") * left / open_weight)))
    return nodes.drop("w", "ratio", "full", "given").withColumnRenamed("share", "given")


def leaf_budgets(leaves: DataFrame, budget: float, weights: dict[str, dict[str, float]] = WEIGHTS,
                 most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """``leaves(domain, lang, source, tokens)`` with ``given``, the tokens to take from each."""
    nodes = None
    leaves = leaves.withColumn("supply", F.col("tokens").cast("double") * most_epochs)
    for depth, level in enumerate(LEVELS):
        path, parents = LEVELS[:depth + 1], LEVELS[:depth]
        below = leaves.groupBy(*path).agg(F.sum("supply").alias("supply"))
        below = below.join(nodes.select(*parents, "given"), parents) if parents else below.withColumn(
            "given", F.lit(float(budget)))
        weight = F.lit(1.0)
        for value, w in weights.get(level, {}).items():
            weight = F.when(F.col(level) == value, float(w)).otherwise(weight)
        nodes = _divide(below, parents, weight)
    return leaves.drop("supply").join(nodes.select(*LEVELS, "given"), LEVELS)


def _order(epoch: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), epoch.cast("int"), F.col("_doc"))


def mix_sources(docs: DataFrame, weights: dict[str, dict[str, float]] = WEIGHTS, domain: Column | None = None,
                budget_share: float = BUDGET_SHARE, most_epochs: int = MOST_EPOCHS, seed: int = SEED) -> DataFrame:
    """The mixture: one row per reading of a document of ``docs(doc_id, text, lang, source, ...)``.

    All columns stay; ``mix_domain``, ``mix_tokens``, ``mix_epoch`` (from 0) and ``mix_order``
    (random place within the epoch) are added, in place of columns that have these names. A
    document in which a leaf's budget ends is taken whole. NULL languages and sources are leaves
    of their own. NULL and empty texts have no tokens and are taken with their neighbours in the
    order. Rows that repeat an id have the same place and are taken or left together; so are
    rows without id. Weights must be positive. An empty input gives an empty result.

    Texts are read to count tokens and to write the result; all steps between handle a small
    row per document or less. A source of any size is spread over all tasks.
    """
    own = ["mix_domain", "mix_tokens", "mix_epoch", "mix_order"]
    docs = docs.drop(*own)
    key = {"domain": domain if domain is not None else default_domain(), "lang": F.col("lang"), "source": F.col("source")}
    aside, restored, names = set_aside(docs)
    text = F.col(names["text"])
    keyed = docs.select(*aside, F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("_doc"),
                        *(F.coalesce(key[level].cast("string"), F.lit("")).alias(f"_{level}") for level in LEVELS))
    sizes = written(spread(keyed.select("_doc", text, *(F.col(f"_{level}").alias(level) for level in LEVELS)))
                    .select("_doc", *LEVELS, n_tokens(text).alias("tokens")), "mixing-sizes")

    leaves = sizes.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    leaves = leaf_budgets(leaves, total * budget_share, weights, most_epochs)
    full = F.when(F.col("tokens") > 0, F.floor(F.col("given") / F.col("tokens"))).otherwise(F.lit(1)).cast("int")
    leaves = leaves.withColumn("epochs", full).withColumn("rest", F.col("given") - F.col("epochs") * F.col("tokens"))
    leaves = written(leaves.drop("tokens", "given"), "mixing-leaves")

    # the last epoch is read in part: first the part of the order in which the budget ends, then the place in it
    last = sizes.join(leaves.where("rest > 0"), LEVELS).withColumn("order", _order(F.col("epochs"), seed)).withColumn(
        "part", F.shiftrightunsigned("order", 64 - (PARTS.bit_length() - 1)))
    before = W.partitionBy(*LEVELS).orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    parts = last.groupBy(*LEVELS, "part").agg(F.sum("tokens").alias("n")).withColumn(
        "before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    ends = parts.join(leaves, LEVELS).where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("n") >= F.col("rest")))
    ends = ends.select(*LEVELS, "part", "before")
    within = W.partitionBy(*LEVELS).orderBy("order").rangeBetween(W.unboundedPreceding, -1)
    stops = last.join(ends, [*LEVELS, "part"]).withColumn(
        "read", F.col("before") + F.coalesce(F.sum("tokens").over(within), F.lit(0))).where("read < rest").groupBy(
        *LEVELS).agg(F.max("part").alias("last_part"), F.max("order").alias("last_order"))
    plan = written(leaves.join(stops, LEVELS, "left").select(
        *(F.col(level).alias(f"_{level}") for level in LEVELS), "epochs", "last_part", "last_order"), "mixing-plan")

    order = _order(F.col("epochs"), seed)
    part = F.shiftrightunsigned(order, 64 - (PARTS.bit_length() - 1))
    partly = F.coalesce((part < F.col("last_part")) | ((part == F.col("last_part")) & (order <= F.col("last_order"))),
                        F.lit(False))
    readings = keyed.join(plan, [f"_{level}" for level in LEVELS]).withColumn(
        "_readings", F.col("epochs") + partly.cast("int")).where("_readings > 0").withColumn(
        "mix_epoch", F.explode(F.sequence(F.lit(0), F.col("_readings") - 1)))
    return readings.select(*restored, F.col("_domain").alias("mix_domain"), n_tokens(text).alias("mix_tokens"),
                           "mix_epoch", _order(F.col("mix_epoch"), seed).alias("mix_order"))


def corpus_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mixture of all documents of a corpus folder, without their texts."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "mix_domain", "lang", "source", "mix_epoch", "mix_order", "mix_tokens")
