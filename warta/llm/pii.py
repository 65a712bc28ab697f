"""Personal data in texts: exact patterns, plus a span classifier trained by weak supervision.

Four kinds are found by pattern and check alone: e-mail and IP addresses, payment
card numbers and international phone numbers. Names, local phone numbers and
credentials are less certain. Their candidates are spans of a fitting shape, spans
with a listed word and spans after a cue such as "contact". For these,
three labelers vote or abstain: one on the span's shape, one on word lists, one on
the words before it. Expectation-maximisation over the counts of vote patterns
estimates how far each labeler can be trusted and how likely each pattern is
real. Those likelihoods then train a naive Bayes classifier on features of the
span, which decides. Only counts by pattern and feature bucket reach the driver;
their number is fixed by the buckets, not by the table.

All text work is done by Spark expressions. A null text counts as empty. Spans are
given as start and end in code points, end exclusive. Rows are judged one by one,
so repeated rows and null ids keep a row each.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warta.workspace import new_run_dir

#: Patterns of the exact kinds. They match what the plain patterns in the comments match, in linear time.
EXACT = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+ with 14 digits or more
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Without this character a text has no such span; kinds not named here are always searched.
NEEDS = {"email": "@", "phone": "+"}

#: Words shortly before a span that speak for and against it.
CUES = "contact|call|phone|tel|mobile|fax|dear|regards|login|user|kontakt|telefon|anruf|contacter|appelez|teléfono|llame"
FOR = rf"(?i)\b(?:{CUES})\b"
AGAINST = r"(?i)\b(?:version|isbn|issn|page|figure|table|section|order|invoice|seite|tabelle|página|numéro)\b"
AFTER_CUE = rf"(?<=\b(?i:{CUES})[.,:]?\s{{1,3}})"
TITLES = r"(?:Mrs?|Ms|Dr|Prof|Herr|Frau|Mme|Monsieur|Señora?)\b"
FIRST_NAMES = r"(?:Anna|Maria|John|James|Mary|Peter|Paul|Thomas|Michael|Hans|Jean|Pierre|Marie|Juan|José|Carmen)\b"
#: Also with a capital inside, as in McDonald, O'Brien and Jean-Pierre.
CAPITALISED = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}++(?:[-'’]?\p{Lu}\p{Ll}++)*+"

#: Candidates of the uncertain kinds: what looks like one, what a word list knows, and what follows a cue.
LIKELY = {
    "name": rf"(?=\p{{Lu}})(?<!\p{{L}})(?:{TITLES}\.?\x20{CAPITALISED}(?:\x20{CAPITALISED})?"
    rf"|{FIRST_NAMES}\x20{CAPITALISED}|{AFTER_CUE}{CAPITALISED}(?:\x20{CAPITALISED})?)(?!\p{{L}})",
    "local_phone": r"(?=[(0-9])(?<![\p{L}0-9+(]|[0-9)][.,/-])"
    r"(?:\(?[0-9]{2,5}\)?[\x20./-]{1,2}[0-9]{2,8}(?:[\x20./-][0-9]{2,5}){0,3}"
    rf"|{AFTER_CUE}[0-9]{{7,12}})(?![0-9])",
    "credential": r"(?i)(?<![a-z0-9])(?:password|passwd|pwd|secret|token|api[_-]?key)[\"']?\s{0,3}[=:]\s{0,3}"
    r"(?:\"[^\"\r\n]++(?=\")|'[^'\r\n]++(?=')|[\"']?[^\s\"']++)",
}
#: Words in a span that speak for it, by kind.
LISTED = {
    "name": rf"\b(?:{TITLES}|{FIRST_NAMES})",
    "local_phone": r"^\(?0[1-9]|^\(?[2-9][0-9]{2}\)?[\x20.-]{1,2}[2-9][0-9]{2}[\x20.-][0-9]{4}$",
    "credential": r"(?i)^(?:password|passwd|pwd|api[_-]?key)",
}
#: Two years, or a day, month and year.
DATE = r"^(?:1[0-9]|20)[0-9]{2}[^0-9](?:(?:1[0-9]|20)[0-9]{2}|[0-9]{2}[^0-9][0-9]{2})$|^[0-9]{2}[^0-9][0-9]{2}[^0-9](?:1[0-9]|20)[0-9]{2}$"
#: Spans that are placed at once; lists of many spans are put together from such blocks.
BLOCK = 512
LABELERS, BEFORE = ["shape", "listed", "context"], 40
FEATURES = ["kind", "length", "digits", *LABELERS]
SPAN = "array<struct<start: int, end: int, kind: string, value: string, before: string>>"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed a single time, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def find_spans(text: Column, kind: str, pattern: str) -> Column:
    """All matches of a pattern from left to right, with their places and the text shortly before them."""
    between = F.split(text, pattern, -1)
    pairs = F.arrays_zip(between.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    def blocks(pairs: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(pairs), F.lit(BLOCK)), lambda first: F.slice(pairs, first, F.lit(BLOCK)))

    def add(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        span = F.struct(
            begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), pair["value"].alias("value"),
            F.right(pair["gap"], F.lit(BEFORE)).alias("before"),
        )
        grown = F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))
        return F.when(F.isnull(pair["value"]), done).otherwise(grown)

    def add_block(done: Column, block: Column) -> Column:
        placed = F.aggregate(block, F.struct(done["at"].alias("at"), F.array().cast(SPAN).alias("spans")), add)
        return once(placed, lambda p: F.struct(p["at"].alias("at"), F.array_append(done["blocks"], p["spans"]).alias("blocks")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("blocks"))
    spans = F.aggregate(once(pairs, blocks), start, add_block, lambda done: F.flatten(done["blocks"]))
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(F.array().cast(SPAN))


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether every second digit from the right, doubled, and the others add up to a multiple of ten."""
    places = F.sequence(F.lit(1), F.length(digits))

    def worth(k: Column) -> Column:
        digit = F.substring(F.reverse(digits), k, F.lit(1)).cast("int")
        return F.when(k % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.transform(places, worth), F.lit(0), lambda a, b: a + b) % 10 == 0


def is_valid(kind: str, span: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        small = lambda p: F.length(F.ltrim(p, F.lit("0"))).between(0, 3) & (F.right(p, F.lit(3)).cast("int") <= 255)
        return F.forall(F.split(span["value"], r"\."), small)
    digits = digits_of(span["value"])
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), passes_luhn(digits)).otherwise(False)
    return F.length(digits).between(10, 15)


def exact_spans(text: Column) -> Column:
    found = []
    for kind, pattern in EXACT.items():
        spans = F.filter(find_spans(text, kind, pattern), partial(is_valid, kind))
        if kind in NEEDS:
            spans = F.when(F.contains(text, F.lit(NEEDS[kind])), spans).otherwise(F.array().cast(SPAN))
        found.append(spans)
    return F.concat(*found)


def describe(span: Column) -> Column:
    """A candidate with its votes (1, -1, or 0 to abstain) and the features that the classifier sees."""
    value, kind = span["value"], span["kind"]
    n_digits = F.length(digits_of(value))
    secret = F.regexp_replace(value, "^[^=:]*[=:]", "")
    shaped = (
        F.when(kind == "name", F.regexp_like(value, F.lit(rf"{CAPITALISED}\.?\x20{CAPITALISED}$")))
        .when(kind == "local_phone", n_digits.between(7, 12) & ~F.regexp_like(value, F.lit(DATE)))
        .otherwise(F.regexp_like(secret, F.lit("[0-9]")) & F.regexp_like(secret, F.lit("[A-Za-z]")))
    )
    listed = reduce(lambda c, k: c.when(kind == k, F.regexp_like(value, F.lit(LISTED[k]))), LISTED, F.when(F.lit(False), False))
    context = F.when(F.regexp_like(span["before"], F.lit(AGAINST)), -1).when(F.regexp_like(span["before"], F.lit(FOR)), 1)
    return F.struct(
        span["start"].alias("start"),
        span["end"].alias("end"),
        kind.alias("kind"),
        F.when(shaped, 1).otherwise(-1).alias("shape"),
        F.when(listed, 1).otherwise(0).alias("listed"),
        context.otherwise(0).alias("context"),
        F.least(F.length(value) / 4, F.lit(15)).cast("int").alias("length"),
        F.least(n_digits, F.lit(15)).alias("digits"),
    )


def trust(patterns: dict[tuple, float], rounds: int = 100) -> dict[tuple, float]:
    """How likely each pattern of votes is real, by expectation-maximisation.

    Each labeler has its own rates of voting for, against and not at all, on real
    and on other spans. The first estimate is the share of votes in favour.
    """
    real = {p: (1 + sum(v > 0 for v in p)) / (2 + sum(v != 0 for v in p)) for p in patterns}
    for _ in range(rounds):
        weight = [{p: n * (real[p] if side else 1 - real[p]) for p, n in patterns.items()} for side in (0, 1)]
        total = [sum(w.values()) for w in weight]
        rate = [
            [{v: (sum(x for p, x in w.items() if p[k] == v) + 1) / (t + 3) for v in (-1, 0, 1)} for k in range(len(LABELERS))]
            for w, t in zip(weight, total)
        ]
        before = real
        real = {}
        for p in patterns:
            other, same = ((total[s] + 1) * math.prod(rate[s][k][v] for k, v in enumerate(p)) for s in (0, 1))
            real[p] = same / (same + other)
        if max((abs(real[p] - before[p]) for p in patterns), default=0) < 1e-6:
            break
    return real


def train_classifier(candidates: DataFrame) -> tuple[float, dict[str, dict[str, float]]]:
    """Log-odds before any feature, and what each value of each feature adds."""
    counts = candidates.groupBy(*dict.fromkeys([*LABELERS, *FEATURES])).count().collect()  # bounded by the buckets
    patterns: dict[tuple, float] = {}
    for r in counts:
        votes = tuple(r[k] for k in LABELERS)
        patterns[votes] = patterns.get(votes, 0) + r["count"]
    real = trust(patterns)
    share = [(r, real[tuple(r[k] for k in LABELERS)]) for r in counts]
    yes, no = (1 + sum(r["count"] * (p if side else 1 - p) for r, p in share) for side in (1, 0))
    weights: dict[str, dict[str, float]] = {}
    for feature in FEATURES:
        values = {str(r[feature]) for r in counts}
        for value in values:
            mine = [(r["count"], p) for r, p in share if str(r[feature]) == value]
            a, b = 1 + sum(n * p for n, p in mine), 1 + sum(n * (1 - p) for n, p in mine)
            weights.setdefault(feature, {})[value] = math.log(a / (yes + len(values))) - math.log(b / (no + len(values)))
    return math.log(yes / no), weights


def find_personal_data(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, ``exact`` and ``added`` spans (start, end, kind)."""
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", exact_spans(text).alias("exact"), F.concat(*(find_spans(text, k, p) for k, p in LIKELY.items())).alias("likely"))
    free = lambda s: ~F.exists("exact", lambda e: (e["start"] < s["end"]) & (s["start"] < e["end"]))
    short = lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
    rows = rows.select("doc_id", F.transform("exact", short).alias("exact"), F.transform(F.filter("likely", free), describe).alias("likely"))
    folder = new_run_dir(spark, "personal-data")
    rows.write.parquet(folder)
    rows = spark.read.parquet(folder)
    prior, weights = train_classifier(rows.select(F.inline("likely")))
    if not weights:
        return rows.select("doc_id", "exact", F.slice("exact", 1, 0).alias("added"))
    tables = {f: F.create_map(*(F.lit(x) for pair in w.items() for x in pair)) for f, w in weights.items()}
    odds = lambda s: reduce(lambda a, f: a + F.element_at(tables[f], s[f].cast("string")), tables, F.lit(prior))
    return rows.select("doc_id", "exact", F.transform(F.filter("likely", lambda s: odds(s) > 0), short).alias("added"))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined, by start and then in the order of the kinds."""
    order = F.array(*map(F.lit, [*EXACT, *LIKELY]))
    keyed = F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"), F.array_position(order, s["kind"]).alias("place"), s["end"].alias("end"), s["kind"].alias("kind")
        ),
    )
    return F.array_join(F.transform(F.sort_array(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
