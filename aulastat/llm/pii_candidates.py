"""Column expressions that generate candidate PII spans and extract their classifier features.

A candidate is a struct of `kind`, `start`, `end`, the matched `value`, and the context `before`
and `after` it.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from aulastat.llm.spans import bind_once, prefix_scan

_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CONTEXT_CHARS = 32


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters from a string."""
    return F.regexp_replace(value, "[^0-9]+", "")


def is_card_number(value: Column) -> Column:
    """Return whether a string has 12 to 19 digits with a valid Luhn checksum."""

    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    total = F.aggregate(
        F.transform(F.split(F.reverse(extract_digits(value)), ""), apply_luhn_weight),
        F.lit(0),
        _sum,
    )
    return F.when(
        F.length(extract_digits(value)).between(12, 19), total % 10 == 0
    ).otherwise(False)


def is_iban(value: Column) -> Column:
    """Return whether a string is a well-formed IBAN with a valid mod-97 checksum."""

    def update_remainder(acc: Column, char: Column) -> Column:
        return F.concat(acc.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    rotated = F.regexp_replace(F.translate(value, " ", ""), "^(....)(.*)$", "$2$1")
    remainder = F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)
    is_well_formed = value.rlike("^[A-Z]{2}[0-9]{2}[A-Z0-9 ]{10,40}$")
    return F.when(is_well_formed, remainder == 1).otherwise(False)


# Rules whose matches are always PII, as (pattern, validator) pairs. The lookbehinds and possessive
# quantifiers do not change the matches; on long runs they keep matching linear and avoid stack
# overflows.
RULES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": (
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^(?:(?>{_OCTET}\.)){{3}}{_OCTET}$"),
    ),
    "card": (r"[0-9](?:[ -]?[0-9])++", is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(extract_digits(value)).between(9, 15),
    ),
}

# Patterns that generate PII candidates. They overlap, and most matches are false positives.
GENERATORS = (
    ("local_phone", r"[+(0-9](?<![0-9].)[0-9 ()./-]{5,20}[0-9](?![0-9])"),
    (
        "local_phone",
        r"(?:\([0-9]{3}\)|[0-9]{3}(?<![0-9]{4}))[ .-]?[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    ),
    ("account", r"[0-9](?<![0-9]{2})(?:[ ._/-]{0,3}[0-9]){11,18}(?![0-9])"),
    ("account", r"[0-9](?<![0-9]{2})[0-9]{3}(?:[ ._-]?[0-9]{4}){3}(?![0-9])"),
    (
        "account",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    ),
    (
        "national_id",
        r"[0-9](?<![0-9]{2})[0-9]{0,2}[ .-]?[0-9]{2,3}[ .-]?[0-9]{3}-?[0-9kK]\b",
    ),
    ("ipv6", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"),
    (
        "masked_email",
        r"(?<![\w.%+-])[\w.%+-]{1,64}+(?i: ?[\[({]at[\])}] ?| at | @ )[\w-]{1,63}+"
        r"(?:(?i: ?[\[({]dot[\])}] ?| dot |\.)[\w-]{1,63}+){1,5}",
    ),
)
LEARNED_KINDS = tuple(dict(GENERATORS))

# A text is only searched for a kind if it matches that kind's prefilter (by default, any digit).
_PREFILTER_PATTERNS = {
    "email": "@",
    "masked_email": r"[ \[({](?i:at[\])}]|(?:at|@) [\w-]++(?:\.[\w-]| ?[\[({]| dot ))",
}

# Context keywords that precede each kind of PII, and keywords that precede non-PII numbers.
CUES = {
    "local_phone": (
        "call",
        "phone",
        "tel",
        "mobile",
        "cell",
        "fax",
        "whatsapp",
        "fono",
        "dial",
    ),
    "account": (
        "card",
        "visa",
        "mastercard",
        "iban",
        "account",
        "tarjeta",
        "konto",
        "carte",
    ),
    "national_id": (
        "ssn",
        "social security",
        "tax id",
        "national id",
        "passport",
        "rut",
    ),
    "ipv6": ("ip", "host", "server", "client", "address"),
    "masked_email": ("mail", "email", "contact", "write to", "correo"),
}
OTHER_CUES = (
    *(
        "order",
        "invoice",
        "isbn",
        "version",
        "serial",
        "ref",
        "tracking",
        "model",
        "sku",
    ),
    *("total", "price", "page", "date", "ticket", "build", "population", "doi"),
)
UNITS = ("km", "kg", "ms", "bytes", "units", "people", "eur", "usd", "pesos")
TOP_LEVEL_DOMAINS = (
    "com",
    "org",
    "net",
    "edu",
    "gov",
    "io",
    "info",
    "uk",
    "de",
    "fr",
    "es",
    "cl",
)

# Format patterns, each of which yields one binary feature.
_SHAPE_PATTERNS = (
    r"^\+",
    r"^0",
    r"\([0-9]{1,4}\)",
    r"\.",
    r"-",
    r"/",
    r" ",
    r"::",
    r"(?i)[\[({]at|@",
    r"(?i)\Wdot\W",
    rf"(?i)\W(?:{'|'.join(TOP_LEVEL_DOMAINS)})$",
    r"^(?:19|20)[0-9]{2}\b|\b(?:19|20)[0-9]{2}$",
    r"^[0-9]{1,3}(?:[ .][0-9]{3})+$",
)


def find_rule_matches(text: Column) -> Column:
    """Return each rule's leftmost non-overlapping matches that pass its validator."""

    def find_valid_matches(kind: str) -> Column:
        pattern, is_valid = RULES[kind]
        return F.filter(
            _matches(text, kind, pattern), lambda match: is_valid(match.value)
        )

    return _search_with_prefilter(
        text, [(kind, find_valid_matches(kind)) for kind in RULES]
    )


def generate_candidates(text: Column) -> Column:
    """Return the candidates matched by each pattern in `GENERATORS`."""
    return _search_with_prefilter(
        text, [(kind, _matches(text, kind, pattern)) for kind, pattern in GENERATORS]
    )


def features(candidate: Column) -> Column:
    """Build an integer feature vector from a candidate's format and context."""
    value = candidate.value
    before = F.lower(candidate.before)
    after = F.lower(candidate.after)
    group_lengths = F.transform(
        F.split(value, "[^0-9A-Za-z]+"), lambda group: F.length(group)
    )
    has_cue = F.lit(False)
    for kind, cues in CUES.items():
        has_cue |= (candidate.kind == kind) & before.rlike(_preceding_cue_pattern(cues))
    feature_columns = [
        F.array_position(F.lit(list(LEARNED_KINDS)), candidate.kind),
        *(
            F.length(value),
            F.length(extract_digits(value)),
            F.size(F.array_distinct(F.split(value, ""))),
        ),
        *(
            F.size(group_lengths),
            group_lengths[0],
            F.element_at(group_lengths, -1),
            F.array_max(group_lengths),
        ),
        is_card_number(value) | is_iban(value),
        *(value.rlike(pattern) for pattern in _SHAPE_PATTERNS),
        has_cue,
        before.rlike(_preceding_cue_pattern(OTHER_CUES)),
        before.rlike(r"(?:\w[/_-]?|[$€£#] ?)$") | after.rlike(r"^[/_-]?\w"),
        after.rlike(rf"^ ?(?:[%€]|(?:{'|'.join(UNITS)})\b)"),
    ]
    return F.array(*(column.cast("int") for column in feature_columns))


def _preceding_cue_pattern(cues: tuple[str, ...]) -> str:
    return rf"\b(?:{'|'.join(cues)})[^0-9]{{0,20}}$"


def _sum(left: Column, right: Column) -> Column:
    return left + right


def _search_with_prefilter(text: Column, searches: list[tuple[str, Column]]) -> Column:
    by_prefilter: dict[str, list[Column]] = {}
    for kind, search in searches:
        by_prefilter.setdefault(_PREFILTER_PATTERNS.get(kind, "[0-9]"), []).append(
            search
        )
    matches = (
        F.when(text.rlike(prefilter), F.concat(*group))
        for prefilter, group in by_prefilter.items()
    )
    return F.flatten(F.array_compact(F.array(*matches)))


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Return a candidate struct for each match of `pattern`.

    Spark does not return match offsets, so they are computed from a cumulative sum of the lengths
    of the matches and the gaps between them.
    """

    def build_candidates(values: Column, gaps: Column) -> Column:
        def to_candidate(end: Column, index: Column) -> Column:
            return F.struct(
                F.lit(kind).alias("kind"),
                (end - F.length(values[index])).alias("start"),
                end.alias("end"),
                values[index].alias("value"),
                F.right(gaps[index], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            )

        offset_deltas = F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(prefix_scan(offset_deltas, _sum), to_candidate)

    def build_if_matched(values: Column) -> Column:
        candidates = bind_once(
            F.split(text, pattern, -1), lambda gaps: build_candidates(values, gaps)
        )
        return F.when(F.size(values) > 0, candidates).otherwise(F.array())

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), build_if_matched)
