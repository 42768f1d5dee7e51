"""Detect and mask PII using built-in Spark functions, without a shuffle.

For each PII type, a regex finds candidate spans, a validator such as the Luhn or mod-97 checksum
confirms them, and context words adjust their score. Patterns are possessive or anchored at the
start of a run, so matching takes linear time and long texts cannot overflow the stack.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_prepend,
    coalesce,
    concat,
    concat_ws,
    conv,
    element_at,
    explode,
    flatten,
    format_string,
    greatest,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from eventlens.llm.columns import let, prefix_scan, sanitize_text

CONTEXT_BYTES = 48
CONTEXT_BOOST = 0.3
CONTEXT_PENALTY = 0.2
# Context words suggesting that a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "version|build|serial|isbn|sku|invoice|tracking|checksum|commit"
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one PII type.

    Attributes:
        kind: The type's label in the output.
        pattern: A Java regex whose leftmost non-overlapping matches are the candidates.
        is_valid: Validates a match. Invalid matches are dropped without retrying their substrings.
        score: The base score of a valid match, before context adjustments.
        supporting_words: A regex alternation of context words that boost a nearby match's score.
        marker: A substring that every match contains, or None if every match contains a digit.
            Used as a prefilter to skip texts that cannot match.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    supporting_words: str
    marker: str | None = None


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, i: Column) -> Column:
        value = digit.cast("int") * (i % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    values = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(values, lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod_97(code: Column) -> Column:
    """Check whether an uppercase alphanumeric code passes ISO 7064 MOD 97-10.

    The check digits must be the third and fourth characters.
    """

    def update_remainder(remainder: Column, char: Column) -> Column:
        shifted = remainder * when(char > "9", 100).otherwise(10)
        return (shifted + conv(char, 36, 10).cast("int")) % 97

    rotated = concat(substr(code, lit(5)), substring(code, 1, 4))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_card(match: Column) -> Column:
    return when(
        length(_extract_digits(match)) <= 19, passes_luhn(_extract_digits(match))
    ).otherwise(False)


def _is_iban(match: Column) -> Column:
    code = replace(match, lit(" "))
    return length(code).between(15, 34) & passes_mod_97(code)


def _is_ipv6(match: Column) -> Column:
    num_groups = regexp_count(match, lit("[0-9A-Fa-f]+"))
    is_malformed = match.rlike(":::|::.*::|^:[^:]|[^:]:$")
    return ~is_malformed & when(
        match.contains("::"), num_groups.between(2, 7)
    ).otherwise(num_groups == 8)


EMAIL = Recognizer(
    "email",
    r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    lambda match: lit(True),
    0.9,
    "e-?mail|contact|write|courriel|correo",
    marker="@",
)
IP = Recognizer(
    "ip",
    r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    lambda match: match.rlike(
        r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(?:\.|$)){4}+$"
    ),
    0.7,
    "ip|address|host|server|client|adresse",
)
CARD = Recognizer(
    "card",
    r"[0-9](?:[ -]?[0-9]){11,}+",
    _is_card,
    0.7,
    "card|credit|debit|visa|mastercard|amex|kreditkarte|carte|tarjeta",
)
PHONE_CONTEXT_WORDS = "phone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono"
PHONE = Recognizer(
    "phone",
    r"\+[0-9][ ().0-9-]+[0-9]",
    lambda match: length(_extract_digits(match)).between(9, 15),
    0.7,
    PHONE_CONTEXT_WORDS,
)
IBAN = Recognizer(
    "iban",
    r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}"
    r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)(?![A-Za-z0-9])",
    _is_iban,
    0.8,
    "iban|account|bank|konto|compte|cuenta",
)
IPV6 = Recognizer(
    "ipv6",
    r"(?<![\w:])[0-9A-Fa-f]{0,4}+(?::[0-9A-Fa-f]{0,4}+){2,7}+(?![\w:])",
    _is_ipv6,
    0.5,
    "ip|ipv6|address|host|server|client|adresse",
)
# These types are prone to false positives and need a context word to reach the default threshold.
SSN = Recognizer(
    "ssn",
    r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
    lambda match: ~match.rlike("^000|^666|^9|-00-|-0000"),
    0.3,
    "ssn|social security|taxpayer",
)
LOCAL_PHONE = Recognizer(
    "local_phone",
    r"(?=[(0-9])(?<![0-9+(][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    lambda match: match.rlike(r"^\(?[2-9]"),
    0.3,
    PHONE_CONTEXT_WORDS,
)
SECRET = Recognizer(
    "secret",
    r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
    lambda match: match.rlike("[A-Za-z][0-9]") & match.rlike("[0-9][A-Za-z]"),
    0.3,
    "token|secret|key|apikey|password|passwd|bearer",
)

# Valid matches of the basic types meet the default ``min_score`` regardless of context.
BASIC_RECOGNIZERS = (EMAIL, IP, CARD, PHONE)
RECOGNIZERS = (*BASIC_RECOGNIZERS, IBAN, IPV6, SSN, LOCAL_PHONE, SECRET)


def with_pii_spans(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``spans``, sorted by start and then by recognizer; spans of different types may overlap.

    Each span has ``kind``, ``score``, zero-based code point offsets ``start`` and ``end``
    (exclusive), and the equivalent UTF-8 offsets ``start_byte`` and ``end_byte``. A null or empty
    text has no spans.
    """
    spans = let(
        sanitize_text(), lambda text: _detect_spans(text, recognizers, min_score)
    )
    return docs.drop("spans").select("*", explode(array(spans)).alias("spans"))


def mask_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its type, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null texts, texts without
    spans and all other columns are unchanged.
    """

    def mask_text(text: Column) -> Column:
        return let(
            _detect_spans(text, recognizers, min_score),
            lambda spans: when(
                size(spans) > 0,
                let(text.cast("binary"), lambda data: _mask_spans(data, spans)),
            ),
        )

    return docs.withColumn("text", coalesce(let(sanitize_text(), mask_text), "text"))


def _detect_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    def run_recognizers(text_info: Column) -> Column:
        span_arrays = []
        for order, recognizer in enumerate(recognizers):
            marker = recognizer.marker
            may_match = (
                text_info["has_digit"] if marker is None else text.contains(marker)
            )
            span_arrays.append(
                when(
                    may_match,
                    _find_valid_spans(text, text_info["data"], recognizer, order),
                )
            )
        return flatten(array_compact(array(*span_arrays)))

    text_info = struct(
        text.rlike("[0-9]").alias("has_digit"), text.cast("binary").alias("data")
    )
    return sort_array(
        F.filter(
            let(text_info, run_recognizers), lambda span: span["score"] >= min_score
        )
    )


def _find_valid_spans(
    text: Column, data: Column, recognizer: Recognizer, order: int
) -> Column:
    """Return one recognizer's valid spans with scores, or null if its pattern has no matches."""

    def build_span(match: Column, end: Column, end_byte: Column) -> Column:
        start_byte = end_byte - octet_length(match)
        return struct(
            (end - length(match)).alias("start"),
            lit(order).alias("order"),
            end.alias("end"),
            lit(recognizer.kind).alias("kind"),
            _score_span(data, start_byte, end_byte, recognizer).alias("score"),
            start_byte.alias("start_byte"),
            end_byte.alias("end_byte"),
        )

    def locate_matches(matches: Column, gaps: Column) -> Column:
        # Spark does not return match offsets, so derive them from cumulative gap and match lengths.
        def compute_ends(length_fn: Callable[[Column], Column]) -> Column:
            strides = transform(
                matches, lambda match, i: length_fn(gaps[i]) + length_fn(match)
            )
            return prefix_scan(strides, operator.add)

        end_offsets = zip_with(
            compute_ends(length), compute_ends(octet_length), lambda a, b: array(a, b)
        )
        return zip_with(
            matches,
            end_offsets,
            lambda match, end: when(
                recognizer.is_valid(match), build_span(match, end[0], end[1])
            ),
        )

    def matches_to_spans(matches: Column) -> Column:
        spans = let(
            split(text, recognizer.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(size(matches) > 0, array_compact(spans))

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), matches_to_spans)


def _score_span(
    data: Column, start: Column, end: Column, recognizer: Recognizer
) -> Column:
    left_context = _slice_bytes(data, greatest(start - CONTEXT_BYTES, lit(0)), start)
    context = concat_ws(" ", left_context, _slice_bytes(data, end, end + CONTEXT_BYTES))

    def adjust_score(context_text: Column) -> Column:
        def contains_any(words: str) -> Column:
            return context_text.rlike(
                rf"(?iu)(?<!\p{{L}})(?:{words})s?(?!\p{{L}})"
            ).cast("int")

        adjustment = CONTEXT_BOOST * contains_any(
            recognizer.supporting_words
        ) - CONTEXT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS)
        return least(F.round(recognizer.score + adjustment, 2), lit(1.0))

    return let(context, adjust_score)


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    """Slice text by byte offsets, which allow constant-time access unlike code point offsets."""
    return substring(data, start + 1, end - start).cast("string")


def _mask_spans(data: Column, spans: Column) -> Column:
    def build_masked_text(running_max_end: Column) -> Column:
        def mask_span(span: Column, i: Column) -> Column:
            prefix = _slice_bytes(data, running_max_end[i], span["start_byte"])
            placeholder = format_string("[%s]", upper(span["kind"]))
            return when(
                span["start_byte"] >= running_max_end[i], concat(prefix, placeholder)
            )

        suffix = _slice_bytes(data, element_at(running_max_end, -1), length(data))
        return concat_ws("", transform(spans, mask_span), suffix)

    return let(
        prefix_scan(array_prepend(spans["end_byte"], 0), greatest), build_masked_text
    )
