"""Find personal data in texts: e-mail and IP addresses, card and phone numbers, credentials.

Four rules settle the plain cases. They miss numbers that run together, such as a phone number
with a card number right after it, and know nothing of credentials. For those, looser patterns
propose spans, and labelers vote on each: the strict form of such a value (regex), a word that
announces one (gazetteer), the characters around it (context), and its mix of characters. No
labelled rows are needed: expectation-maximisation over the counts of each combination of votes
estimates how far each labeler can be trusted and how likely each span is personal data. These
likelihoods then train the final classifier, which weighs what a span looks like and where it
stands, so that it also decides spans on which the labelers are silent.

Everything runs as column expressions. The driver sees only counts per combination of votes or
features, whose number is fixed by the lists below.

Odd input: null and empty texts have no spans; rows that repeat a doc_id are each scanned;
other columns are not returned. Positions count characters.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable
from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from innkeep.llm.scratch import materialise

KINDS = ["email", "ip", "card", "phone", "number", "secret"]
# The four rules. Possessive repeats keep a failed match from being tried again at each of its characters.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9]){13,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"

# Looser forms: a phone or card number inside a longer run of digits, and a long word with digits.
NUMBER = (r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3}[ .-]?[0-9]{3,4}(?![0-9])"
          r"|(?<![0-9])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{2,7}(?![0-9])")
SECRET = r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]{0,40}[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9_/+-]{16,200}+(?![A-Za-z0-9_/+-])"
# Forms that such values have by design: phone numbers of ten digits, hex digests and keys with a fixed start.
STRICT = r"^(?:[+][0-9]{1,3} ?[(]?[0-9]{3}[)]? ?[0-9]{3}[ -]?[0-9]{4}|(?=[0-9]*+[a-f])[0-9a-f]{16,}|AKIA[A-Z0-9]{16}|gh[a-z]_[A-Za-z0-9]{36})$"
# Words that announce personal data when they stand just before it.
ANNOUNCED = (r"(?i)(?:password|passwd|pwd|token|secret|api[ _-]?key|access[ _-]?key|bearer|phone|mobile|tel|fax|call|card|visa|iban|"
             r"account)[\"']?\s*[:=.]?\s*[\"']?$")
AROUND = 24  # characters before a span that are looked at


def _digits(s: Column) -> Column:
    return F.regexp_replace(s["text"], "[^0-9]", "")


def votes(s: Column) -> dict[str, Column]:
    """What each labeler says of a span (text, kind, before, after): 1 for personal data, -1 against, 0 if it can't tell."""
    number = s["kind"] == "number"
    strict = s["text"].rlike(STRICT) | (number & F.call_function("luhn_check", _digits(s)))
    mixed = F.length(_digits(s)).between(4, F.length(s["text"]) - 1)
    return {
        "regex": F.when(strict, 1).otherwise(-1),
        "gazetteer": F.when(s["before"].rlike(ANNOUNCED), 1).otherwise(0),
        "context": F.when(s["before"].rlike("[=:] ?[\"']?$|[0-9] $") | s["after"].rlike("^ [0-9+]"), 1).otherwise(0),
        "mixture": F.when(number, 0).when(mixed, 1).otherwise(-1),
    }


def features(s: Column) -> dict[str, Column]:
    """What the classifier sees of a span; every feature has a few dozen values at most."""
    left = F.right(s["before"], F.lit(1))
    return {
        "form": F.when(s["text"].startswith("+"), "phone").when(s["kind"] != "number", "word")
                 .when(F.call_function("luhn_check", _digits(s)), "checked number").otherwise("number"),
        "size": F.least(F.floor(F.length(s["text"]) / 4), F.lit(12)),
        "digits": F.floor(10 * F.length(_digits(s)) / F.length(s["text"])),
        "left": F.when(left.rlike("[0-9]"), "digit").when(left.isin(" ", '"', "'", "=", ":", "("), left).otherwise("other"),
        "letters": F.concat_ws(" ", s["text"].rlike("[A-Z]").cast("string"), s["text"].rlike("[a-z]").cast("string")),
    }


def _places(text: Column, pattern: str) -> Column:
    """The matches of ``pattern`` in order, as an array of (start, end, text)."""
    steps = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1),
                       lambda found, gap: F.struct(F.length(gap).alias("gap"), found.alias("text")))
    steps = F.filter(steps, lambda s: s["text"].isNotNull())
    none = F.array().cast("array<struct<start:int,end:int,text:string>>")

    def step(done, s):
        start = done["at"] + s["gap"]
        end = start + F.length(s["text"])
        return F.struct(end.alias("at"), F.concat(done["out"], F.array(
            F.struct(start.alias("start"), end.alias("end"), s["text"].alias("text")))).alias("out"))

    return F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("out")), step, lambda done: done["out"])


def _kept(kind: str, found: Column) -> Column:
    digits = lambda s: F.length(F.regexp_replace(s["text"], "[^0-9]", ""))
    tests = {
        "ip": lambda s: s["text"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        "card": lambda s: digits(s).between(14, 19) & F.call_function("luhn_check", F.regexp_replace(s["text"], "[^0-9]", "")),
        "phone": lambda s: digits(s).between(10, 15),
    }
    found = F.filter(found, tests[kind]) if kind in tests else found
    return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind) + 1).alias("rank"), s["end"].alias("end")))


def _listed(spans: Column) -> Column:
    """kind:start:end of every span, by start and then kind."""
    name = lambda s: F.concat_ws(":", F.get(F.array(*map(F.lit, KINDS)), s["rank"] - 1), s["start"], s["end"])
    return F.array_join(F.transform(F.sort_array(spans), name), ",")


def _scanned(docs: DataFrame) -> DataFrame:
    """Per document the spans of the four rules, and the other candidates with their surroundings."""
    text = F.coalesce("text", F.lit(""))
    base = {k: _kept(k, _places(text, p)) for k, p in zip(KINDS, (EMAIL, IP, CARD, PHONE))}
    of = lambda kind, pattern: F.transform(_places(text, pattern), lambda s: s.withField("kind", F.lit(kind)))
    found = docs.select("doc_id", text.alias("text"), *(c.alias(k) for k, c in base.items()),
                        F.concat(of("number", NUMBER), of("secret", SECRET)).alias("loose"))
    spans = F.concat(*(F.col(k) for k in base))
    clear = lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))

    def seen(s):
        before = F.substring(F.col("text"), F.greatest(s["start"] - AROUND, F.lit(0)) + 1, F.least(s["start"], F.lit(AROUND)))
        return s.withField("before", before).withField("after", F.substring(F.col("text"), s["end"] + 1, F.lit(2)))

    return found.withColumn("base", spans).select(
        "doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in base), "base",
        F.transform(F.filter("loose", clear), seen).alias("loose"))


def estimate_votes(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """How likely a span with each combination of votes is personal data, by expectation-maximisation.

    counts: spans per combination. Labelers count as independent given the truth, each with one
    reliability for all that it says; silence says nothing. They start as right in 7 of 10 cases. Before any vote
    both answers are as likely, so that a span nobody speaks for is never taken for the many that somebody does.
    """
    right = [0.7] * len(next(iter(counts), ()))
    sure: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for ballot in counts:
            odds = sum(v * log(r / (1 - r)) for v, r in zip(ballot, right))
            sure[ballot] = 1 / (1 + exp(-odds))
        for k in range(len(right)):
            told = sum(n for b, n in counts.items() if b[k])
            true = sum(n * (sure[b] if b[k] > 0 else 1 - sure[b]) for b, n in counts.items() if b[k])
            right[k] = (true + 7) / (told + 10)
    return sure


def _classifier(spans: DataFrame) -> Callable[[Column], Column]:
    """The log-odds that a span is personal data, learnt from how the labelers vote on ``spans`` (span)."""
    columns = lambda found: F.struct(*(F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in found.items()))
    seen = spans.groupBy(columns(votes(F.col("span"))).alias("votes"), columns(features(F.col("span"))).alias("seen")).count().collect()
    ballots = Counter()
    for row in seen:
        ballots[tuple(map(int, row.votes))] += row["count"]
    sure = estimate_votes(ballots)
    total, held = [1.0, 1.0], defaultdict(lambda: [0.5, 0.5])
    for row in seen:
        p = sure[tuple(map(int, row.votes))]
        for side, weight in enumerate((row["count"] * (1 - p), row["count"] * p)):
            total[side] += weight
            for name, value in row.seen.asDict().items():
                held[name, value][side] += weight

    def score(s: Column) -> Column:
        odds = F.lit(log(total[1] / total[0]))
        for name, value in features(s).items():
            weights = [F.lit(x) for (n, v), (no, yes) in sorted(held.items()) if n == name
                       for x in (v, log(yes / total[1]) - log(no / total[0]))]
            if weights:
                odds += F.coalesce(F.try_element_at(F.create_map(*weights), F.coalesce(value.cast("string"), F.lit(""))), F.lit(0.0))
        return odds

    return score


def personal_data(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, n_email, n_ip, n_card, n_phone, base, spans).

    The counts and ``base`` are those of the four rules; ``spans`` has the classifier's too, of the kinds number and
    secret. Both list kind:start:end by start and then kind, comma-joined.
    """
    scanned = materialise(_scanned(docs), "spans")
    score = _classifier(scanned.select(F.explode("loose").alias("span")))
    added = F.transform(F.filter("loose", lambda s: score(s) > 0), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).cast("int").alias("rank"), s["end"].alias("end")))
    return scanned.select("doc_id", *(f"n_{k}" for k in KINDS[:4]), _listed(F.col("base")).alias("base"),
                          _listed(F.concat("base", added)).alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, with a checksum of what the four rules find."""
    found = personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumn("base", F.sha2("base", 256)).withColumnRenamed("base", "base_sha256")
