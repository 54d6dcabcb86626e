"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements and one bit per
failed rule, so a policy is a bit mask: applying another version, or asking what each rule
of a policy alone would reject, reads the ledger and never the texts again.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthframe.llm.corpus import SPACE, let, read_table, spread

WINDOW = 5

#: Name and failing condition of each rule, over the measurements. A rule's place is its bit;
#: new rules go to the end, so that stored ledgers stay readable.
RULES = [
    ("few_words", "n_words < 10"),
    ("repeated_words", "100 * n_repeat_words > 20 * n_words"),
    ("symbols", "100 * n_symbols > 30 * n_words"),
    ("repeated_lines", "100 * n_dup_lines > 30 * n_full_lines"),
    ("capitals", "100 * n_capitals > 50 * word_chars"),
    ("word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
]

#: Rules of each version of the policy.
POLICIES = {
    "base": ["few_words", "repeated_words"],
    "2025-1": ["few_words", "repeated_words", "symbols", "capitals"],
    "2025-2": ["few_words", "repeated_words", "symbols", "repeated_lines", "capitals", "word_length"],
}


def policy_mask(version: str, rules: list[tuple[str, str]] = RULES) -> int:
    names = [name for name, _ in rules]
    return sum(1 << names.index(name) for name in POLICIES[version])


def repeated_words(words: F.Column) -> F.Column:
    """Words that lie in a window of five words that occurs again in the same text.

    Windows are compared by 64-bit hashes. Most texts repeat none, which a hash set shows; in
    the others equal windows are found side by side after sorting.
    """
    def windows_of(hashes: F.Column) -> F.Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW), lambda at: F.xxhash64(
            *(F.get(hashes, at + k) for k in range(WINDOW))))

    def covered(places: F.Column) -> F.Column:
        """Words under sorted windows, each counted up to where the next one begins."""
        return F.aggregate(F.transform(places, lambda place, k: F.least(F.lit(WINDOW), F.coalesce(
            F.get(places, k + 1) - place, F.lit(WINDOW)))), F.lit(0), lambda total, n: total + n)

    def again(ordered: F.Column) -> F.Column:
        same = lambda one, other: F.coalesce(one["hash"] == other["hash"], F.lit(False))
        return F.filter(ordered, lambda w, k: same(w, F.get(ordered, k + 1))
                        | same(w, F.get(ordered, k - 1)))

    def count(windows: F.Column) -> F.Column:
        ordered = F.sort_array(F.transform(windows, lambda h, at: F.struct(h.alias("hash"), at.alias("at"))))
        places = let(ordered, lambda o: F.sort_array(F.transform(again(o), lambda w: w["at"])))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(places, covered))

    return F.when(F.size(words) < WINDOW, 0).otherwise(let(
        F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: let(windows_of(hashes), count))).cast("long")


def rule_ledger(docs: DataFrame, rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """Measurements and failure bits of every row of ``docs(doc_id, text, ...)``.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_full_lines, n_capitals, failures``. Other columns are not read. A NULL text has no
    words. Rows are judged each for itself, whether or not they repeat an id or lack one. An
    empty input gives an empty ledger. All work happens within the row, without a shuffle.
    """
    text = F.coalesce("text", F.lit(""))
    without = lambda pattern: F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))
    measured = let(F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != ""), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), repeated_words(words).alias("n_repeat_words")))
    lines = let(F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]")), lambda full: F.struct(
        F.size(full).cast("long").alias("n"), F.size(F.array_distinct(full)).cast("long").alias("distinct")))
    ledger = spread(docs.select("doc_id", "text")).select(
        "doc_id", measured.alias("words"), lines.alias("lines"),
        without(f"[{SPACE}]+").alias("spaces"), F.char_length(text).alias("n_chars"),
        without(r"[#*$%&|<>]+").cast("long").alias("n_symbols"), without(r"\p{Lu}+").cast("long").alias("n_capitals"))
    ledger = ledger.select(
        "doc_id", "words.n_words", (F.col("n_chars") - F.col("spaces")).cast("long").alias("word_chars"), "n_symbols",
        (F.col("lines.n") - F.col("lines.distinct")).alias("n_dup_lines"), "words.n_repeat_words",
        F.col("lines.n").alias("n_full_lines"), "n_capitals")
    bits = sum((F.when(F.expr(failing), 1 << bit).otherwise(0).cast("long") for bit, (_, failing) in enumerate(rules)),
               F.lit(0).cast("long"))
    return ledger.withColumn("failures", bits)


def apply_policy(ledger: DataFrame, version: str) -> DataFrame:
    """The ledger with ``kept``: whether no rule of this policy version failed."""
    return ledger.withColumn("kept", F.col("failures").bitwiseAND(F.lit(policy_mask(version))) == 0)


def ablations(ledger: DataFrame, version: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only it rejects.

    Documents are first counted per pattern of failure bits, so two rows per rule and pattern
    are all that is looked at afterwards.
    """
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy_mask(version))).alias("bits")).agg(
        F.count(F.lit(1)).alias("n"))
    named = F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(1 << bit).cast("long").alias("bit"))
                      for bit, (name, _) in enumerate(RULES) if name in POLICIES[version]))
    one = patterns.withColumn("of", F.explode(named))
    return one.groupBy("of.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("of.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("of.bit"), F.col("n")).otherwise(0)).alias("n_only_this"))


def corpus_quality_rules(spark: SparkSession, tables_dir: str, version: str = "2025-2") -> DataFrame:
    """Rule measurements of all documents of a corpus folder, judged by one policy version."""
    ledger = apply_policy(rule_ledger(read_table(spark, tables_dir, "documents")), version)
    base_failed = F.col("failures").bitwiseAND(F.lit(policy_mask("base"))) != 0
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base_failed.alias("base_failed"), (~base_failed & F.col("kept")).alias("kept"),
                         "failures", "n_full_lines", "n_capitals")
