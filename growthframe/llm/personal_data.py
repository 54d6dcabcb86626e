"""Personal data in texts, by weak supervision.

E-mail addresses, IP addresses, card and telephone numbers follow fixed rules and are always
reported. Credentials, such as tokens and passwords, have no rule that tells them from other
long words. Patterns propose them, and several labelers, none of them reliable, vote on
each: a format, a list of known forms, and the words before it. Expectation-maximisation
finds from the agreement of the votes alone how reliable each labeler is and how likely each
span is a credential. A span classifier learns these likelihoods from the votes and from what
the span looks like, and decides.
"""
from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthframe.llm.corpus import let, read_table, spread

#: Words that announce a credential when they stand before it.
CONTEXT = "token|key|secret|passw|pwd|auth|credential|bearer"
_NAME = rf"(?i:{CONTEXT})[A-Za-z]{{0,10}}"
#: Such a word directly before a value, with no more than "is", a colon, an equals sign and quotes between them.
_ANNOUNCED = rf"(?<={_NAME}[\"']?(?:\s(?:is|was))?(?:\s{{0,2}}[:=])?[\s\"'(<]{{0,3}})"
#: A whole run of 8 to 15 characters with a digit and a letter.
_SHORT = (r"(?=[A-Za-z_/+=-]{0,14}[0-9])(?=[0-9_/+=-]{0,14}[A-Za-z])"
          r"[A-Za-z0-9_/+=-]{8,15}+(?![A-Za-z0-9_/+=-])")

# Possessive quantifiers and the looks behind keep matching linear in the text: a run of
# characters that leads nowhere is tried once, not from each of its positions.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    # 13 to 19 digits, from the first to the last of a run of digits
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # letters and digits mixed: as long as keys are, or as short as passwords where a word announces them
    "credential": r"(?:(?<![A-Za-z0-9_/+=-])(?=[A-Za-z_/+=-]{0,40}[0-9])(?=[0-9_/+=-]{0,40}[A-Za-z])"
                  rf"(?![A-Za-z_-]{{0,20}}{_NAME}={_SHORT})[A-Za-z0-9_/+=-]{{16,}}+"
                  rf"|(?<![A-Za-z0-9_/+-]){_ANNOUNCED}{_SHORT})",
}
BASE_KINDS = ["email", "ip", "card", "phone"]
#: What a text must contain for a pattern to be tried on it.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}

#: Prefixes of keys that well-known services issue, and the alphabet of digests.
KNOWN = "^(?:sk[-_]|pk[-_]|gh[pousr]_|xox[abp]-|AKIA|AIza|eyJ|[0-9a-fA-F]{32,}$)"
LABELERS = ["format", "known", "context"]
ROUNDS = 50

#: Matches of a text that are placed one after the other.
RUN = 256
_SPANS = "array<struct<start:int,end:int,value:string>>"


def _placed(pieces: Column, at: Column) -> Column:
    """Spans of a few ``pieces(gap, value)`` in a row, the first gap beginning at ``at``."""
    none = F.struct(at.alias("at"), F.array().cast(_SPANS).alias("found"))

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + F.char_length(piece["gap"])
        end = start + F.coalesce(F.char_length(piece["value"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(piece["value"].isNull(), done["found"]).otherwise(
            F.concat(done["found"], F.array(span))).alias("found"))

    return F.aggregate(pieces, none, add, lambda done: done["found"])


def located(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` as ``start, end, value``, in code points with the end exclusive.

    Positions are sums over the matches and the pieces of text between them. Adding a match
    copies those before it, so long lists are cut into runs of ``RUN``, each of which begins
    where the lengths of the earlier runs end.
    """
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    length = lambda run: F.aggregate(run, F.lit(0), lambda total, piece: total + F.char_length(piece["gap"]) + F.coalesce(
        F.char_length(piece["value"]), F.lit(0)))
    runs = lambda every: F.transform(F.sequence(F.lit(0), F.floor((F.size(every) - 1) / RUN).cast("int")), lambda k: F.slice(every, k * RUN + 1, RUN))
    begin = lambda lengths, k: F.aggregate(F.slice(lengths, F.lit(1), k), F.lit(0), lambda total, n: total + n)
    in_runs = lambda cut: let(F.transform(cut, length), lambda lengths: F.flatten(F.transform(
        cut, lambda run, k: _placed(run, begin(lengths, k)))))
    return let(pieces, lambda every: F.when(F.size(every) <= RUN, _placed(every, F.lit(0))).otherwise(let(runs(every), in_runs)))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def worth(digit: Column, at: Column) -> Column:
        doubled = digit.cast("int") * (at % 2 + 1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    each = F.filter(F.split(F.reverse(digits), ""), lambda d: d != "")
    return F.aggregate(F.transform(each, worth), F.lit(0), lambda total, n: total + n) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    """Whether a match keeps the rules of its kind that a pattern can't state."""
    count = F.char_length(_digits(value))
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(count.between(13, 19), _passes_luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return count.between(9, 15)
    if kind == "credential":
        return ~value.rlike("[-/_+=]{2}|^[A-Z]?[a-z]+[-_/][a-z]+") & (F.char_length(value) <= 512)
    return F.lit(True)


def _matches(kind: str, text: Column) -> Column:
    """Matches of a kind's pattern, which is only tried on texts that hold what it needs."""
    needed = text.contains(NEEDS[kind]) if kind in NEEDS else text.rlike("[0-9]")
    return F.when(needed, located(text, PATTERNS[kind])).otherwise(F.array().cast(_SPANS))


def _valid_matches(kind: str, text: Column) -> Column:
    return F.filter(_matches(kind, text), lambda span: valid(kind, span["value"]))


def _vote(holds: Column) -> Column:
    return F.when(holds, 1).otherwise(0)


def _seen(span: Column, text: Column) -> Column:
    """The labelers' votes on a span, and what the classifier sees of it."""
    before = F.substring(text, F.greatest(span["start"] - 23, F.lit(1)), F.least(span["start"], F.lit(24)))
    value = span["value"]
    return F.struct(
        _vote(valid("credential", value)).alias("format"), _vote(value.rlike(KNOWN)).alias("known"),
        _vote(F.lower(before).rlike(CONTEXT)).alias("context"),
        F.least(F.floor(F.char_length(value) / 8), F.lit(8)).cast("int").alias("length"),
        F.floor(4 * F.char_length(_digits(value)) / F.char_length(value)).cast("int").alias("digits"),
        F.when(before.rlike("[=:]\\s*[\"']?$"), "assigned").when(before.rlike("[\"'(<]$"), "quoted")
        .when(before.rlike("\\s$"), "spaced").otherwise("joined").alias("lead"))


FEATURES = ["length", "digits", "lead"]


def expectation_maximisation(patterns: list[dict], rounds: int = ROUNDS) -> list[float]:
    """How likely spans with each pattern of votes are personal, from agreement between labelers.

    ``patterns`` holds a vote per labeler and a count ``n``. Every labeler has a rate of votes
    for personal and for other spans; both start from the majority and are estimated in turn
    with the likelihoods. Labelers are taken to err independently of each other.
    """
    belief = [(sum(p[x] for x in LABELERS) + 0.5) / (len(LABELERS) + 1) for p in patterns]
    for _ in range(rounds):
        yes = sum(b * p["n"] for b, p in zip(belief, patterns))
        no = sum((1 - b) * p["n"] for b, p in zip(belief, patterns))
        rates = {x: ((1 + sum(b * p["n"] * p[x] for b, p in zip(belief, patterns))) / (2 + yes),
                     (1 + sum((1 - b) * p["n"] * p[x] for b, p in zip(belief, patterns))) / (2 + no)) for x in LABELERS}
        odds = [math.log((yes + 1) / (no + 1)) + sum(
            math.log(rates[x][0] / rates[x][1]) if p[x] else math.log((1 - rates[x][0]) / (1 - rates[x][1]))
            for x in LABELERS) for p in patterns]
        belief = [1 / (1 + math.exp(-max(-30.0, min(30.0, o)))) for o in odds]
    return belief


def fit_spans(docs: DataFrame) -> dict[tuple, float]:
    """Log-odds of the span classifier for credentials, by feature and value.

    All candidates of all rows are counted by votes and features; the table of counts has a
    fixed number of rows, however many texts there are.
    """
    text = F.coalesce("text", F.lit(""))
    seen = spread(docs.select("text")).select(F.explode(F.transform(
        _matches("credential", text), lambda span: _seen(span, text))).alias("span")).select("span.*")
    counts = [r.asDict() for r in seen.groupBy(*LABELERS, *FEATURES).agg(F.count(F.lit(1)).alias("n")).collect()]
    if not counts:
        return {}
    belief = expectation_maximisation(counts)
    yes, no = (sum(w * p["n"] for w, p in zip(ws, counts)) for ws in (belief, [1 - b for b in belief]))
    weights = {("prior", 0): math.log((yes + 1) / (no + 1))}
    for feature in [*LABELERS, *FEATURES]:
        for value in {p[feature] for p in counts}:
            of = [(b, p["n"]) for b, p in zip(belief, counts) if p[feature] == value]
            weights[feature, value] = math.log(((sum(b * n for b, n in of) + 0.5) / (yes + 1))
                                               / ((sum((1 - b) * n for b, n in of) + 0.5) / (no + 1)))
    return weights


def _is_personal(seen: Column, weights: dict[tuple, float]) -> Column:
    total = F.lit(weights.get(("prior", 0), -1.0))
    for feature in [*LABELERS, *FEATURES]:
        known = [(value, w) for (name, value), w in weights.items() if name == feature]
        part = F.lit(0.0)
        for value, w in known:
            part = F.when(seen[feature] == value, w).otherwise(part)
        total = total + part
    return total > 0


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every row of ``docs(doc_id, text, ...)``.

    Returns ``doc_id``, one array of spans (``start, end, value``; code points, end exclusive)
    for each kind, and no other column of the input. A NULL text is empty. Rows are searched
    each for itself, whether or not they repeat an id or lack one. An empty input gives an
    empty result. Both passes over the texts work within the row; only counts are shuffled.
    """
    weights = fit_spans(docs)
    text = F.coalesce("text", F.lit(""))
    credentials = F.filter(_matches("credential", text), lambda span: let(
        _seen(span, text), lambda seen: _is_personal(seen, weights)))
    return spread(docs.select("doc_id", "text")).select(
        "doc_id", *(_valid_matches(kind, text).alias(kind) for kind in BASE_KINDS), credentials.alias("credential"))


def _listed(kind: str) -> Column:
    return F.transform(kind, lambda span: F.concat_ws(":", F.lit(kind), span["start"], span["end"]))


def listed(*kinds: str) -> Column:
    """``kind:start:end`` of all spans of these kinds, by kind and start, joined with commas."""
    return F.array_join(F.concat(*(_listed(kind) for kind in kinds)), ",")


def corpus_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in all documents of a corpus folder."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
                        F.sha2(listed(*BASE_KINDS), 256).alias("base_sha256"), listed(*PATTERNS).alias("spans"),
                        sum(F.size(kind) for kind in PATTERNS).cast("long").alias("n_spans"))
