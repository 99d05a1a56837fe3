"""Personal data in texts: patterns propose spans, checks confirm them, context words score them.

All of it is column expressions. Patterns are written so that matching takes
time in proportion to the text: a match starts only where a run of its letters
starts, and repetitions never give back what they took.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwise.llm.blocks import documents, free_name

SPANS = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"
#: Characters before and after a span in which context words count, and what one adds to the score.
CONTEXT_CHARS, CONTEXT_BONUS = 40, 0.3
#: Spans below this score are dropped.
LEAST_SCORE = 0.5
#: Countries by the length of their bank account numbers.
ACCOUNT_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """16 to 19 digits whose weighted sum ends in 0: from the right, every second digit counts double."""
    digits = _digits(match)
    place = F.sequence(F.lit(1), F.length(digits))
    digit = lambda i: F.substring(digits, F.length(digits) - i + 1, F.lit(1)).cast("int")
    value = lambda i: F.when(i % 2 == 1, digit(i)).otherwise(digit(i) * 2 - F.when(digit(i) > 4, 9).otherwise(0))
    return F.length(digits).between(16, 19) & (F.aggregate(place, F.lit(0), lambda sum, i: sum + value(i)) % 10 == 0)


def _mod97(match: Column) -> Column:
    """The check of bank account numbers: head moved behind, letters as 10 to 35, remainder 1."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))
    place = F.sequence(F.lit(1), F.length(moved))
    value = lambda i: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), F.substring(moved, i, F.lit(1))) - 1
    step = lambda rest, i: (rest * F.when(value(i) > 9, 100).otherwise(10) + value(i)) % 97
    return F.length(plain).between(15, 34) & (F.aggregate(place, F.lit(0), step) == 1)


def _account_pattern() -> str:
    """Bank account numbers end where their country's length says; those of other countries go as far as they can."""
    known = [rf"(?:{codes})[0-9]{{2}}(?:\x20?+[A-Z0-9]){{{length - 4}}}" for length, codes in ACCOUNT_LENGTHS.items()]
    other = rf"(?!{'|'.join(ACCOUNT_LENGTHS.values())})[A-Z]{{2}}[0-9]{{2}}(?:\x20?+[A-Z0-9]){{11,30}}+"
    return rf"\b(?:{'|'.join([*known, other])})\b"


def _octets(match: Column) -> Column:
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
    return match.rlike(rf"^{octet}(?:\.{octet}){{3}}$")


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: where it may stand, what confirms it, and words that make it likelier."""

    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    context: str
    score: float
    #: A sign that every match holds; texts without it are not searched.
    sign: str | None = None


KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        "mail|contact|write",
        0.7,
        "@",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _octets, "ip|host|server|address", 0.6, "."),
    Kind("card", r"[0-9](?:[\x20-]?+[0-9])++", _luhn, "card|visa|master|credit|pay", 0.7),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: F.length(_digits(match)).between(8, 15),
        "phone|tel|call|mobile|fax",
        0.6,
        "+",
    ),
    Kind("iban", _account_pattern(), _mod97, "iban|account|bank|konto|compte|cuenta", 0.7),
    Kind(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda match: ~match.rlike("^(?:000|666|9)|-00-|-0000$"),
        "ssn|social security|national id",
        0.3,
        "-",
    ),
)
#: These need no context; their spans are in every result.
BASE_KINDS = KINDS[:4]


def _surroundings(pairs: Column, place: Column) -> Column:
    """The characters around a match in which context words count; other matches between them take one each."""
    texts = lambda start, n, cut: F.array_join(F.transform(F.slice(pairs, start, n), lambda p: cut(p["before"])), " ")
    left, right = (lambda text, cut=cut: cut(text, F.lit(CONTEXT_CHARS)) for cut in (F.left, F.right))
    first = F.greatest(place - CONTEXT_CHARS + 1, F.lit(1))
    before, after = right(texts(first, place - first + 1, right)), left(texts(place + 1, F.lit(CONTEXT_CHARS), left))
    return F.lower(F.concat(before, F.lit(" "), after))


def _spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of a kind, leftmost first. A match starts where the texts between the matches so far end."""
    between = F.split(text, kind.pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    none = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit(1).alias("place"), F.array().cast(SPANS).alias("found"))

    def fold(pairs: Column) -> Column:
        def step(state: Column, pair: Column) -> Column:
            start = state["at"] + F.length(pair["before"])
            end = start + F.length(pair["match"])
            near = _surroundings(pairs, state["place"]).rlike(rf"\b(?:{kind.context})")
            score = F.lit(kind.score) + F.when(near, CONTEXT_BONUS).otherwise(0.0)
            span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), score.alias("score"))
            confirmed = pair["match"].isNotNull() & kind.confirmed(pair["match"])
            likely = F.filter(F.array(span), lambda s: s["score"] >= LEAST_SCORE)
            found = F.when(confirmed, F.concat(state["found"], likely)).otherwise(state["found"])
            return F.struct(F.coalesce(end, start).alias("at"), (state["place"] + 1).alias("place"), found.alias("found"))

        return F.aggregate(pairs, none, step, lambda state: state["found"])

    # An array of one, so that the pairs are made once and not for every match.
    found = F.transform(F.array(F.arrays_zip(between.alias("before"), matches.alias("match"))), fold)[0]
    sign = F.lit(True) if kind.sign is None else F.contains(text, F.lit(kind.sign))
    return F.when(sign, found).otherwise(F.array().cast(SPANS))


def find_personal_data(docs: DataFrame, column: str = "spans") -> DataFrame:
    """The documents with a column of spans: kind, start, end (characters, end exclusive) and score.

    Spans are sorted by kind, as in ``KINDS``, and then by start; spans of
    different kinds may overlap. A null or empty text has none. All columns of
    ``docs`` stay, but for one with the name of the new column.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn(column, F.concat(*(_spans(text, kind) for kind in KINDS)))


def redact(docs: DataFrame) -> DataFrame:
    """The documents with personal data in ``text`` replaced by its kind, as in ``[EMAIL]``.

    Spans that overlap become one, named for the first. Texts without personal
    data, nulls included, stay as they are.
    """
    spans = free_name(docs, "spans")
    ordered = find_personal_data(docs, spans).withColumn(spans, F.array_sort(spans, _by_start))
    none = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        kept = F.substring("text", state["at"].cast("int") + 1, (span["start"] - state["at"]).cast("int"))
        parts = F.array(kept, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] >= state["at"], F.concat(state["parts"], parts)).otherwise(state["parts"]).alias("parts"),
        )

    rest = lambda state: F.concat(
        F.array_join(state["parts"], ""), F.substring("text", state["at"].cast("int") + 1, F.length("text"))
    )
    cleaned = F.when(F.size(spans) > 0, F.aggregate(spans, none, step, rest)).otherwise(F.col("text"))
    return ordered.withColumn("text", cleaned).drop(spans)


def _by_start(a: Column, b: Column) -> Column:
    order = F.when(a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(F.signum(b["end"] - a["end"]))
    return order.cast("int")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document, with a digest of the base kinds' places."""
    found = find_personal_data(documents(spark, folder)).select("doc_id", "spans")
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    names = [kind.name for kind in BASE_KINDS]
    of_kinds = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of_kinds(name)).cast("bigint").alias(f"n_{name}") for name in names]
    base = of_kinds(*names)
    digest = F.sha2(places(base), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, places(F.col("spans")).alias("spans"))
