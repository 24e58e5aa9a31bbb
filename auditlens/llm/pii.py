"""Personal data in whole texts: patterns propose spans, checks confirm them, context scores them.

Everything is a DataFrame expression.  Spark's regular expressions return
matches without their places, so a text is also split at the same pattern:
gaps and matches alternate, and their lengths add up to the places.  The gap
before a match is its context as well.

The patterns use possessive repetition and start where a run of characters
starts, which finds the same leftmost matches but keeps the search linear in
long runs of one kind of character.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.llm.frames import whole_text

CONTEXT = 40  # characters before a match that are searched for context words


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: what may be one, what confirms it, and which words nearby support it."""

    name: str
    needs: str  # a pattern that texts without such data rarely contain
    pattern: str
    confirmed: str  # SQL over the match `hit`
    words: str
    score: float
    step: int = 0  # if set, the pattern takes only so many characters, its group 1 is the match, and matches that fail hide no others


def _digits(hit: str = "hit") -> str:
    return f"regexp_replace({hit}, '[^0-9]+', '')"


def _luhn(hit: str) -> str:
    # From the right, every second digit counts double, less 9 when above 9.
    digits = f"filter(split(reverse({_digits(hit)}), ''), d -> d != '')"
    value = "CAST(d AS INT)"
    return (
        f"aggregate(transform({digits}, (d, i) -> IF(i % 2 = 0, {value}, 2 * {value} - IF({value} > 4, 9, 0))),"
        " 0, (a, d) -> a + d) % 10 = 0"
    )


def _mod_97(hit: str) -> str:
    # Country and check digits move to the end, letters count from A = 10, and the number leaves 1.
    bare = f"replace({hit}, ' ', '')"
    turned = f"concat(substring({bare}, 5), substring({bare}, 1, 4))"
    return (
        f"aggregate(filter(split({turned}, ''), c -> c != ''), 0, (a, c) -> IF(c < 'A',"
        " (a * 10 + ascii(c) - 48) % 97, (a * 100 + ascii(c) - 55) % 97)) = 1"
    )


# 0 to 255 with any leading zeros, which may be all of it; the proposing pattern has made sure of a digit.
_PART = "(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})?)"

# Account numbers have a fixed length in each country, so a word or number that follows isn't part of them.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE",
    31: "MT|SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(f"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_COUNTRIES.items())

KINDS = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "true", "mail|contact|write|reach", 0.8),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         f"hit RLIKE '^{_PART}(?:[.]{_PART}){{3}}$'", r"\bip\b|address|host|server", 0.6),
    Kind("card", "[0-9][ -]?[0-9]", r"[0-9](?:[ -]?[0-9])++",
         f"length({_digits()}) BETWEEN 12 AND 19 AND {_luhn('hit')}", "card|credit|visa|payment", 0.7),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]",
         f"length({_digits()}) BETWEEN 9 AND 15", "phone|call|tel|mobile|fax", 0.6),
    Kind("iban", "[A-Z]{2}[0-9]{2}", f"(?<![A-Za-z0-9])(?=({_IBAN})(?![A-Za-z0-9]))[A-Z]{{2}}[0-9]{{2}}",
         _mod_97("hit"), "iban|account|bank|transfer", 0.7, step=4),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _quoted(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _spans(kind: Kind, order: int) -> Column:
    """Confirmed spans of one kind: ``start, place, kind, end, score``, sorted by start.

    Lists grow by copying, so matches are walked in runs of about the square
    root of their number: a text with very many matches takes hardly longer
    for each of them.
    """
    start = "a.at + length(p.gap)"
    supported = f"lower(right(p.gap, {CONTEXT})) RLIKE {_quoted(kind.words)}"
    span = (
        f"named_struct('start', {start}, 'place', {order}, 'kind', '{kind.name}', 'end', {start} + length(p.hit),"
        f" 'score', IF({supported}, {min(1.0, kind.score + 0.2):.1f}D, {kind.score:.1f}D))"
    )
    confirmed = kind.confirmed.replace("hit", "p.hit")
    after = "0"  # where the last confirmed match ends, if others may overlap it
    if kind.step:
        confirmed = f"{start} >= a.after AND {confirmed}"
        after = f"IF({confirmed}, {start} + length(p.hit), a.after)"
    empty = "CAST(array() AS array<struct<start:int,place:int,kind:string,end:int,score:double>>)"
    matches = (
        f"filter(zip_with(split(text, {_quoted(kind.pattern)}, -1),"
        f" regexp_extract_all(text, {_quoted(kind.pattern)}, {1 if kind.step else 0}), (gap, hit) -> named_struct('gap', gap, 'hit', hit)),"
        " p -> p.hit IS NOT NULL)"
    )
    size = "greatest(1, int(sqrt(size(m))))"
    run = (
        f"aggregate(slice(m, r * {size} + 1, {size}), named_struct('at', w.at, 'after', w.after, 'out', {empty}),"
        f" (a, p) -> named_struct('at', {start} + {kind.step or 'length(p.hit)'}, 'after', {after},"
        f" 'out', IF({confirmed}, concat(a.out, array({span})), a.out)),"
        " a -> named_struct('at', a.at, 'after', a.after, 'runs', concat(w.runs, array(a.out))))"
    )
    walked = (
        f"flatten(transform(array({matches}), m -> aggregate(sequence(0, size(m) div {size}),"
        f" named_struct('at', 0, 'after', 0, 'runs', array({empty})), (w, r) -> {run}, w -> flatten(w.runs))))"
    )
    return F.expr(f"IF(text RLIKE {_quoted(kind.needs)}, {walked}, {empty})")


def _joined(spans: str) -> str:
    return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: counts, a digest of the base spans, all spans, and the findings with scores.

    Returns ``doc_id, n_email, n_ip, n_card, n_phone, n_iban, base_sha256,
    spans, findings``.  Spans are ``kind:start:end`` in code points, end
    exclusive, ordered by start and then by the order of ``KINDS``;
    ``base_sha256`` covers the four ``BASE_KINDS``.  ``findings`` holds each
    span's score, raised when a supporting word stands just before it.  Null
    and empty texts have no spans; repeated rows and null ids are answered row
    by row, an empty table gives no rows, and other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), whole_text(text).alias("text"))
    found = rows.select("doc_id", F.array_sort(F.flatten(F.array(*[_spans(k, n) for n, k in enumerate(KINDS)]))).alias("findings"))
    base = "filter(findings, s -> s.place < %d)" % len(BASE_KINDS)
    counts = [F.expr(f"CAST(size(filter(findings, s -> s.kind = '{k.name}')) AS BIGINT) AS n_{k.name}") for k in KINDS]
    return found.select(
        "doc_id", *counts,
        F.expr(f"sha2({_joined(base)}, 256)").alias("base_sha256"), F.expr(_joined("findings")).alias("spans"),
        F.expr("transform(findings, s -> struct(s.kind, s.start, s.end, s.score))").alias("findings"),
    )
