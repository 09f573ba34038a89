"""Column expressions on arrays of spans: structs of `kind`, `start` and `end`.

Positions are zero-based code point offsets, and `end` is exclusive. All of this runs in the JVM.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<kind string, start long, end long>>"

# Prepended to each UTF-32 slice, so that a leading U+FEFF in the text is not consumed as a BOM.
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if a lambda references it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative longs by recursive doubling, in O(n log n)."""

    def scan_step(acc: Column, level: Column) -> Column:
        def combine_with_preceding(x: Column, i: Column) -> Column:
            return combine(x, F.zeroifnull(F.get(acc, i - F.pow(2, level).cast("int"))))

        return F.transform(acc, combine_with_preceding)

    levels = F.sequence(
        F.lit(0), F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
    )
    return F.aggregate(levels, values.cast("array<long>"), scan_step)


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start, then by kind in the order of `kinds`."""

    def add_sort_key(span: Column) -> Column:
        rank = F.array_position(F.lit(list(kinds)), span.kind)
        return F.struct(span.start, rank, span.alias("span"))

    return F.transform(
        F.sort_array(F.transform(spans, add_sort_key)), lambda entry: entry.span
    )


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries."""
    parts = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(parts, ",")


def span_report(
    documents: DataFrame, spans_col: str, rule_kinds: Sequence[str]
) -> DataFrame:
    """Report per document a count for each of `rule_kinds`, a hash of those spans, and all `spans`."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span.kind.isin(*kinds))

    return documents.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*rule_kinds)), 256).alias("base_sha256"),
        format_spans(F.col(spans_col)).alias("spans"),
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with `[KIND]`. Spans must be sorted by start.

    Overlapping spans produce one placeholder. Null texts and texts without spans are unchanged.
    """

    def build_redacted_text(
        bound_spans: Column, utf32_bytes: Column, max_ends: Column
    ) -> Column:
        # UTF-32 uses four bytes per code point, so slicing does not require a scan from the start.
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), segment), "UTF-32")

        def redact_segment(span: Column, i: Column) -> Column:
            prev_end = F.zeroifnull(F.get(max_ends, i - 1))
            placeholder = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.when(
                span.start >= prev_end,
                F.concat(slice_text(prev_end, span.start), placeholder),
            )

        suffix = slice_text(
            F.array_max(max_ends), F.shiftright(F.length(utf32_bytes), 2)
        )
        return F.concat(
            F.array_join(F.transform(bound_spans, redact_segment), ""), suffix
        )

    def redact(bound_spans: Column) -> Column:
        inputs = F.struct(
            F.encode(F.make_valid_utf8(text), "UTF-32").alias("units"),
            prefix_scan(bound_spans.end, F.greatest).alias("reached"),
        )
        redacted = bind_once(
            inputs, lambda x: build_redacted_text(bound_spans, x.units, x.reached)
        )
        return F.when(F.size(bound_spans) > 0, redacted).otherwise(text)

    return bind_once(spans, redact)
