"""Personal data: labelers vote on spans, and a span classifier learns from their votes.

Mail addresses, IP addresses, card numbers and phone numbers in a strict format always
count. Looser candidates (other long numbers, spelled-out addresses, names after a title)
are judged:

* Three labelers vote yes, no or nothing on every span: its exact form, a gazetteer, and
  the words before it.
* Expectation-maximisation over the counts of vote patterns estimates how reliable each
  labeler is, and from that how likely spans with a pattern are personal.
* These likelihoods train the final classifier (naive Bayes over the span's own form),
  which decides on each candidate without the votes.

Spans are found and judged by DataFrame functions. Only counts of vote patterns and span
forms, whose number is fixed, reach the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.spans import apart_from, count_kind, digest, find_spans, in_order, walk, written

# Possessive repeats and starts bound to the left keep the search linear in long texts.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

NUMBER = r"(?<![A-Za-z0-9+.-])\(?[0-9]{2,}+(?:[().\x20-]{1,2}[0-9]{2,}+){1,4}(?![A-Za-z0-9])"
SPELLED = r"[A-Za-z0-9._-]{1,64}\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]{1,64}(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z]{2,20}){1,4}"
NAME = r"\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Monsieur|Madame)\.?\x20[A-Z][a-z]{1,30}(?:\x20[A-Z][a-z]{1,30})?"
STRICT = ("email", "ip", "card", "phone")

#: Words before a span that speak for and against personal data.
CUES_FOR = r"(?i)\b(?:mail|phone|tel|telephone|call|fax|mobile|contact|card|ssn|passport|name|address|born)\b"
CUES_AGAINST = r"(?i)\b(?:order|invoice|isbn|issn|version|page|total|serial|figure|table|chapter)\b"
#: Endings of common mail domains, card issuers' first digits, private networks, phone and id groupings.
KNOWN_DOMAIN = r"(?i)(?:\.|dot[)\]]\x20?)(?:com|org|net|edu|gov|de|fr|es|uk|io)$"
KNOWN_ISSUER = r"^(?:3[47]|4|5[1-5]|6011)"
PRIVATE_NETWORK = r"^(?:10|127|192\.168|0)\."
GROUPED = r"^\(?[0-9]{3}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}$|^[0-9]{3}-[0-9]{2}-[0-9]{4}$"

LABELERS = ("form", "gazetteer", "context")
FORM = ("kind", "digits", "groups", "first")


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """The check sum of card numbers, over the digits from the right."""
    digits = F.split(F.reverse(digits_of(value)), "")

    def worth(d: Column, i: Column) -> Column:
        n = F.coalesce(d.try_cast("int"), F.lit(0)) * (1 + i % 2)
        return F.when(n > 9, n - 9).otherwise(n)

    return F.aggregate(F.transform(digits, worth), F.lit(0), lambda a, x: a + x) % 10 == 0


def strict_spans(text: Column) -> Column:
    """Spans in a strict format: kinds email, ip, card and phone."""
    count = lambda v: F.length(digits_of(v))
    small = lambda v: F.forall(F.split(v, r"\."), lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3) & (F.coalesce(p.try_cast("int"), F.lit(0)) <= 255))
    return in_order(
        find_spans(text, EMAIL, "email", 0, near=text.contains("@")),
        find_spans(text, IP, "ip", 1, near=text.rlike(r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]"), keep=small),
        find_spans(text, CARD, "card", 2, near=text.rlike(r"(?:[0-9][\x20-]?){13}[0-9]"), keep=lambda v: count(v).between(14, 19) & passes_luhn(v)),
        find_spans(text, PHONE, "phone", 3, near=text.contains("+"), keep=lambda v: count(v).between(10, 15)))


def loose_spans(text: Column, strict: Column) -> Column:
    """Candidates that no strict span overlaps: kinds number, spelled and name."""
    found = F.concat(
        find_spans(text, NUMBER, "number", 4, keep=lambda v: F.length(digits_of(v)).between(7, 19)),
        find_spans(text, SPELLED, "spelled", 5, near=text.rlike(r"[(\[]at[)\]]")),
        find_spans(text, NAME, "name", 6))
    return apart_from(found, strict)


def votes(span: Column) -> Column:
    """One vote per labeler: 1 for personal, -1 against, 0 for none."""
    value, kind = span["value"], span["kind"]
    vote = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
    before = span["before"]
    form = vote(kind.isin(*STRICT, "spelled") | value.rlike(GROUPED), kind == "number")
    gazetteer = vote(
        (kind.isin("email", "spelled") & value.rlike(KNOWN_DOMAIN)) | ((kind == "card") & value.rlike(KNOWN_ISSUER)) | (kind == "name"),
        (kind == "ip") & value.rlike(PRIVATE_NETWORK))
    return F.struct(form.alias("form"), gazetteer.alias("gazetteer"), vote(before.rlike(CUES_FOR), before.rlike(CUES_AGAINST)).alias("context"))


def form_of(span: Column) -> Column:
    """What the final classifier sees of a span, each with a few values only."""
    value = span["value"]
    return F.struct(span["kind"].alias("kind"), F.least(F.length(digits_of(value)), F.lit(20)).cast("string").alias("digits"),
                    F.least(F.size(F.split(value, r"[^A-Za-z0-9]+")), F.lit(6)).cast("string").alias("groups"),
                    F.when(value.rlike("^[0-9]"), "digit").when(value.rlike("^[A-Za-z]"), "letter").otherwise("mark").alias("first"))


def estimate(patterns: dict[tuple[int, ...], int], rounds: int = 100) -> dict[tuple[int, ...], float]:
    """How likely spans with each vote pattern are personal, by expectation-maximisation.

    It starts from the majority of votes; labelers are taken as independent.
    """
    belief = {v: 1 / (1 + math.exp(-2 * sum(v))) for v in patterns}
    for _ in range(rounds):
        share = (1 + sum(n * belief[v] for v, n in patterns.items())) / (2 + sum(patterns.values()))
        told = [defaultdict(lambda: 1.0), defaultdict(lambda: 1.0)]
        for v, n in patterns.items():
            for j, x in enumerate(v):
                told[1][j, x] += n * belief[v]
                told[0][j, x] += n * (1 - belief[v])
        chance = lambda y, j, x: told[y][j, x] / sum(told[y][j, z] for z in (-1, 0, 1))
        for v in patterns:
            odds = math.log(share / (1 - share)) + sum(math.log(chance(1, j, x) / chance(0, j, x)) for j, x in enumerate(v))
            belief[v] = 1 / (1 + math.exp(-max(min(odds, 50), -50)))
    return belief


def fit_span_classifier(spans: DataFrame) -> dict[tuple[str, str], float]:
    """Log odds of each (feature, value) and of ("", "") for the start, from columns vote and form."""
    rows = spans.groupBy("vote", "form").agg(F.count(F.lit(1)).alias("n")).collect()  # bounded by the features' values
    patterns: dict[tuple[int, ...], int] = defaultdict(int)
    for r in rows:
        patterns[tuple(r.vote)] += r.n
    belief = estimate(patterns)
    total = [1.0, 1.0]
    seen: dict[tuple[str, str], list[float]] = defaultdict(lambda: [0.5, 0.5])
    for r in rows:
        p = belief[tuple(r.vote)]
        for y, weight in ((0, r.n * (1 - p)), (1, r.n * p)):
            total[y] += weight
            for name in FORM:
                seen[name, r.form[name]][y] += weight
    odds = {k: math.log(yes / total[1]) - math.log(no / total[0]) for k, (no, yes) in seen.items()}
    return odds | {("", ""): math.log(total[1] / total[0])}


def likely(span: Column, odds: dict[tuple[str, str], float]) -> Column:
    """The classifier's probability that a span is personal."""
    form, total = form_of(span), F.lit(odds["", ""])
    for name in FORM:
        weight = F.lit(0.0)
        for (feature, value), w in odds.items():
            weight = F.when(form[name] == value, w).otherwise(weight) if feature == name else weight
        total = total + weight
    return 1 / (1 + F.exp(-total))


def find_personal_data(docs: DataFrame, *, text_col: str = "text", keep: list[str] | None = None, least: float = 0.9) -> DataFrame:
    """``row`` (the kept columns), ``text``, ``strict`` (spans in a strict format) and ``spans`` (all).

    ``least`` is the probability from which a looser candidate counts. Null and empty texts
    have no spans; ``text`` is then empty.
    """
    keep = docs.columns if keep is None else keep
    text = F.col("text")
    given = docs.select(F.struct(*[docs[c] for c in keep]).alias("row"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))
    strict = given.select("*", strict_spans(text).alias("strict"))
    found = strict.select("*", loose_spans(text, F.col("strict")).alias("loose"))
    each = found.select(F.explode(F.concat("strict", "loose")).alias("span"))
    odds = fit_span_classifier(each.select(votes(F.col("span")).alias("vote"), form_of(F.col("span")).alias("form")))
    more = F.when(F.size("loose") > 0, F.filter("loose", lambda s: likely(s, odds) >= least)).otherwise(F.col("loose"))
    return found.select("row", "text", "strict", in_order(F.col("strict"), more).alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""

    def stretch(at: Column, part: Column) -> Column:
        """The text from a place to the last start of some spans. Reading it for each span from the text would start over each time."""
        return F.struct(at.alias("from"), F.substring(text, at + 1, F.array_max(F.transform(part, lambda x: x["start"])) - at).alias("text"))

    def step(at: Column, x: Column, near: Column) -> tuple[Column, Column, Column]:
        gap = F.substring(near["text"], at - near["from"] + 1, x["start"] - at)
        return F.greatest(at, x["end"]), x["start"] >= at, F.concat(gap, F.lit("<"), x["kind"], F.lit(">"))

    rest = lambda s: F.concat(F.array_join(s["found"], ""), F.substring(text, s["at"] + 1, F.char_length(text)))
    whole = F.get(F.transform(F.array(walk(spans, "string", step, stretch)), rest), 0)
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def mask_personal_data(docs: DataFrame, *, text_col: str = "text", **options) -> DataFrame:
    """All columns of ``docs``, with personal data in the text replaced; a null text stays null."""
    found = find_personal_data(docs, text_col=text_col, **options)
    clean = F.when(F.col(f"row.`{text_col}`").isNotNull(), masked(F.col("text"), F.col("spans")))
    return found.select(F.col("row").withField(f"`{text_col}`", clean).alias("row")).select("row.*")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, as spans."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"), keep=["doc_id"])
    return found.select("row.doc_id", *[count_kind(F.col("strict"), k).alias(f"n_{k}") for k in STRICT],
                        digest(written(F.col("strict"))).alias("base_sha256"), written(F.col("spans")).alias("spans"))
