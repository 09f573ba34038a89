"""Synthetic labelled sentences for training the PII model when a corpus has no annotations.

Spark fills templates with random characters, so no value comes from a real person. In a template,
`#` is a digit, `%` a hex digit, `?` a letter, `^` a top-level domain and `~~` two check digits.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulastat.llm.pii_candidates import (
    CUES,
    TOP_LEVEL_DOMAINS,
    OTHER_CUES,
    UNITS,
    is_card_number,
    is_iban,
)
from aulastat.llm.spans import bind_once

_SYMBOLS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "?": "aeiostnrlm",
    "^": TOP_LEVEL_DOMAINS,
}
# Formats that are PII unless the context indicates otherwise.
_DISTINCTIVE_TEMPLATES = {
    "local_phone": (
        *(
            "(###) ###-####",
            "(###)###-####",
            "###-###-####",
            "###.###.####",
            "1-###-###-####",
        ),
        *("+## # #### ####", "+## (0)## #######", "0# ## ## ## ##", "(0##) #### ####"),
    ),
    "account": (
        *("4###.####.####.##~~", "5###_####_####_##~~", "4### #### #### ##~~"),
        *("4### - #### - #### - ##~~", "5###/####/####/##~~", "4#############~~"),
        *(
            "DE~~ #### #### #### #### ##",
            "ES~~####################",
            "GB~~ WEST #### #### #### ##",
        ),
    ),
    "national_id": ("###-##-####", "##.###.###-#", "#.###.###-K"),
    "ipv6": (
        "2%%%:%%%%:%%%:%%%%:%%:%%%%:%%%%:%%%%",
        "2%%%:%%%::%%%%:%",
        "fe80::%%%%:%%%:%%%%",
    ),
    "masked_email": (
        *(
            "?????[at]??????[dot]^",
            "????.????? (at) ??????? (dot) ^",
            "?????## [at] ?????.^",
        ),
        *("?????? at ??????? dot ^", "???? @ ??????.^", "??? AT ????? DOT ???? DOT ^"),
    ),
}
# Formats that are PII only when preceded by a cue.
_AMBIGUOUS_TEMPLATES = {
    "local_phone": (
        "#" * 10,
        "### ####",
        "###-####",
        "### ### ####",
        "0### ######",
        "0##/######",
    ),
    "account": ("#### #### ####", "##############"),
    "national_id": ("#########", "### ## ####", "########-#"),
}
# Formats that are never PII: dates, amounts, versions, codes and punctuation errors.
_NEGATIVE_TEMPLATES = (
    *(
        "20##-0#-1#",
        "1#.0#.20##",
        "0#/1#/19##",
        "19##-20##",
        "20##-0#-2# 1#:3#",
        "1#:3#:0#",
    ),
    *(
        "#.###.###",
        "### ### ###",
        "###.###.###.###",
        "#.#######",
        "##.######",
        "#.##.#.####",
    ),
    *(
        "978-#-###-#####-#",
        "# ## # ## ### #",
        "19## 19## 20## 20##",
        "%%:%%:%%:%%:%%:%%",
    ),
    *(
        "###-###",
        "AB## #### #### ####",
        "????? at ??????.?????",
        "??? at ????.???",
        "?? at #.##",
    ),
    *(
        "###-#### ###.###.##.###",
        "## ### ## #### ### ## #",
        "#.### ##.### ###.### #.##",
        "#" * 18,
    ),
)
_NEUTRAL_PREFIXES = (
    "",
    "it is ",
    "and then ",
    "here: ",
    "they said, ",
    "(",
    "for now.\n",
)
_SUFFIXES = ("", ".", " and so on", ", thanks", ") or", " today", "\n")


def labelled_examples(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate `num_rows` examples, each with a `text` and its PII `spans`, if any."""
    formats = [("", template, False) for template in _NEGATIVE_TEMPLATES]
    for templates in (_DISTINCTIVE_TEMPLATES, _AMBIGUOUS_TEMPLATES):
        formats += [
            (kind, fmt, templates is _DISTINCTIVE_TEMPLATES)
            for kind in templates
            for fmt in templates[kind]
        ]
    kind, template, is_distinctive = (
        _choose_by_hash(column, 0) for column in zip(*formats)
    )
    is_always_pii = kind.isin("masked_email", "ipv6") | template.rlike("^..~~")

    context = _choose_by_hash(
        ("cue", "cue", "plain", "plain", "other", "unit", "glued"), 1
    )
    cue = F.coalesce(
        *(F.when(kind == key, _choose_by_hash(CUES[key], 2)) for key in CUES),
        F.lit("call")
    )
    separator = _choose_by_hash((" ", ": ", " no. ", " is ", " me on "), 3)
    before = (
        F.when(context == "cue", F.concat(cue, separator))
        .when(context == "other", F.concat(_choose_by_hash(OTHER_CUES, 2), separator))
        .when(
            (context == "glued") & ~is_always_pii,
            _choose_by_hash(("$", "#", "x", "item-", "path/"), 2),
        )
        .otherwise(_choose_by_hash(_NEUTRAL_PREFIXES, 2))
    )
    unit = F.concat(F.lit(" "), _choose_by_hash(UNITS, 4))
    after = F.when(context == "unit", unit).otherwise(_choose_by_hash(_SUFFIXES, 4))
    is_pii = (
        (context == "cue") | (is_distinctive & (context == "plain")) | is_always_pii
    )
    parts_df = spark.range(num_rows).select(
        before.alias("before"),
        bind_once(_fill_template(template), _with_check_digits).alias("value"),
        after.alias("after"),
        F.when(is_pii & (kind != ""), kind).alias("kind"),
    )
    start = F.length("before").cast("long")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    spans = F.filter(F.array(span), lambda x: x.kind.isNotNull())
    return parts_df.select(
        F.concat("before", "value", "after").alias("text"), spans.alias("spans")
    )


def _choose_by_hash(options: tuple | str, salt: int | Column) -> Column:
    return F.lit(list(options))[F.pmod(F.hash("id", F.lit(salt)), F.lit(len(options)))]


def _fill_template(template: Column) -> Column:
    def fill_placeholder(char: Column, index: Column) -> Column:
        replacements = (
            F.when(char == key, _choose_by_hash(_SYMBOLS[key], index + 10))
            for key in _SYMBOLS
        )
        return F.coalesce(*replacements, char)

    return F.array_join(F.transform(F.split(template, ""), fill_placeholder), "")


def _with_check_digits(value: Column) -> Column:
    def fill_check_digits(digits: Column) -> Column:
        return F.replace(value, F.lit("~~"), F.lpad(digits, 2, "0"))

    def is_valid(candidate: Column) -> Column:
        return F.when(candidate.rlike("^[0-9]"), is_card_number(candidate)).otherwise(
            is_iban(candidate)
        )

    max_check_value = F.when(value.rlike("^[0-9]"), 19).otherwise(98)
    valid_values = F.filter(
        F.transform(F.sequence(F.lit(2), max_check_value), fill_check_digits), is_valid
    )
    return F.when(value.contains("~~"), valid_values[0]).otherwise(value)
