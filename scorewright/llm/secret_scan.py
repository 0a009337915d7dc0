"""Detect and redact secrets using regex patterns and sliding-window entropy.

All logic is row-level Spark expressions, so a scan needs no shuffle and no Python worker.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_extract_all,
    repeat,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

from scorewright.llm.expressions import let, prefix_scan

# Span kinds, in tie-breaking order for spans with the same start.
SECRET_KINDS = ("assign", "access", "hex", "entropy")

# Patterns for the first three kinds. Group 2 of the assignment pattern captures the value.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_VALUE_LENGTH = 12
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
HEX_RUN_PATTERN = "[0-9a-f]{16,}"

ENTROPY_WINDOW = 20
CANDIDATE_CHARS = "A-Za-z0-9+/_-"


class CharacterClass(NamedTuple):
    """A subset of the candidate characters and its entropy threshold, in bits per character."""

    characters: str
    bits: float


# Hexadecimal, base32 and base64. Random windows average 3.4, 3.8 and 4.0 bits respectively.
CHARACTER_CLASSES = (
    CharacterClass("0-9A-Fa-f", 3.0),
    CharacterClass("A-Z0-9", 3.5),
    CharacterClass(CANDIDATE_CHARS, 3.8),
)

# Patterns for harmless high-entropy strings. Unless anchored, they match anywhere in a candidate.
ALLOW_LIST = (
    # Words and numbers, as in names, paths and slugs.
    r"^(?:(?<![A-Za-z0-9])(?:[a-z]++|[A-Z]++)?[0-9]*+(?![A-Za-z0-9])(?<=[A-Za-z0-9])"
    r"|[A-Z]?[a-z]{2,}+|[0-9]++$|[/_+-])++$",
    # UUIDs.
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    # Subresource integrity digests.
    r"^sha(?:1|256|384|512)-",
    # Placeholders and alphabets.
    r"(?i)example|placeholder|redacted|abcdefghij|0123456789",
)

RANKED_SPANS_TYPE = "array<struct<start: int, rank: int, end: int>>"
BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def find_secrets(
    docs: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a ``spans`` column with the (kind, start, end) of each secret in the full ``text``.

    Positions are zero-based code point offsets with exclusive ends. Spans are sorted by start, kind
    and end. Each pattern yields its leftmost non-overlapping matches, which are never suppressed.
    An ``entropy`` span is a run of one character class in which some 20-character window reaches
    the class's entropy threshold. Candidate strings on the allow-list yield no such spans.

    A null or empty text has no spans. No other column is read, duplicate rows get the same result,
    and an existing ``spans`` column is overwritten.
    """
    kinds = array(*map(lit, SECRET_KINDS))

    def label_span(span: Column) -> Column:
        kind = kinds[span["rank"]].alias("kind")
        return struct(kind, span["start"].alias("start"), span["end"].alias("end"))

    return docs.withColumn(
        "spans", transform(_find_secret_spans(char_classes, allow_list), label_span)
    )


def redact_secrets(
    docs: DataFrame,
    mask: str = "[SECRET]",
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace each contiguous range of ``text`` covered by ``find_secrets`` spans with one ``mask``.

    All rows and other columns are preserved. Null texts and texts without secrets are unchanged.
    """
    text = col("text")
    redacted = let(
        _find_secret_spans(char_classes, allow_list),
        lambda spans: when(size(spans) > 0, _mask_spans(text, spans, mask)).otherwise(
            text
        ),
    )
    return docs.withColumn("text", redacted)


def max_window_entropy(text: Column) -> Column:
    """Return the highest Shannon entropy, in bits, of any window of an ASCII string.

    For character counts c in a window of size w, the entropy is log w - sum(c log c) / w. Sliding
    the window decrements one count and increments another, so only those two terms are updated.
    """
    terms = [count * math.log2(count or 1) for count in range(ENTROPY_WINDOW + 1)]
    term_lookup = array(*map(lit, terms))
    byte_lookup = array(*(lit(bytes([count])) for count in range(ENTROPY_WINDOW + 1)))

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def update_state(
        state: Column, char_code: Column, delta: int, window_full: Column
    ) -> Column:
        def apply_delta(count: Column) -> Column:
            total = state["total"] + term_lookup[count + delta] - term_lookup[count]
            min_total = least(state["lowest"], when(window_full, total))
            return make_state(
                overlay(state["counts"], byte_lookup[count + delta], char_code),
                total,
                min_total,
            )

        return let(_byte_at(state["counts"], char_code), apply_delta)

    def scan_windows(data: Column) -> Column:
        def slide_window(acc: Column, pos: Column) -> Column:
            after_eviction = update_state(
                acc, _byte_at(data, pos - ENTROPY_WINDOW), -1, lit(False)
            )
            return let(
                when(pos > ENTROPY_WINDOW, after_eviction).otherwise(acc),
                lambda state: update_state(
                    state, _byte_at(data, pos), 1, pos >= ENTROPY_WINDOW
                ),
            )

        return aggregate(
            sequence(lit(1), length(data)),
            make_state(unhex(repeat(lit("00"), 127)), lit(0.0), lit(terms[-1])),
            slide_window,
            lambda acc: math.log2(ENTROPY_WINDOW) - acc["lowest"] / ENTROPY_WINDOW,
        )

    return let(text.cast("binary"), scan_windows)


def _byte_at(data: Column, pos: Column) -> Column:
    return F.ascii(substring(data, pos, 1).cast("string"))


def _find_secret_spans(
    char_classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    text = coalesce("text", lit(""))
    assignments = F.filter(
        _find_regex_matches(text, ASSIGNMENT_PATTERN),
        lambda match: length(regexp_extract(match["text"], ASSIGNMENT_PATTERN, 2))
        >= MIN_VALUE_LENGTH,
    )
    return sort_array(
        concat(
            _matches_to_spans(assignments, "assign"),
            _matches_to_spans(_find_regex_matches(text, ACCESS_KEY_PATTERN), "access"),
            _matches_to_spans(_find_regex_matches(text, HEX_RUN_PATTERN), "hex"),
            _entropy_spans(text, char_classes, allow_list),
        )
    )


def _entropy_spans(
    text: Column, char_classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"

    def find_class_spans(candidate: Column, char_class: CharacterClass) -> Column:
        runs = _find_regex_matches(
            candidate["text"], f"[{char_class.characters}]{{{ENTROPY_WINDOW},}}"
        )
        high_entropy_runs = F.filter(
            runs, lambda run: max_window_entropy(run["text"]) >= char_class.bits
        )
        return _matches_to_spans(high_entropy_runs, "entropy", candidate["start"])

    def find_candidate_spans(candidate: Column) -> Column:
        spans_per_class = [
            find_class_spans(candidate, char_class) for char_class in char_classes
        ]
        return array_distinct(concat(array().cast(RANKED_SPANS_TYPE), *spans_per_class))

    candidates = _find_regex_matches(
        text, f"(?<![{CANDIDATE_CHARS}])[{CANDIDATE_CHARS}]{{{ENTROPY_WINDOW},}}"
    )
    candidates = F.filter(
        candidates, lambda candidate: ~candidate["text"].rlike(allow_pattern)
    )
    return flatten(transform(candidates, find_candidate_spans))


def _find_regex_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``text``, ``start`` and ``end``, via a prefix sum of gap and match lengths."""

    def add_positions(matches: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        return zip_with(
            matches,
            prefix_scan(segment_lengths, operator.add),
            lambda match, end: struct(
                match.alias("text"),
                (end - length(match)).alias("start"),
                end.alias("end"),
            ),
        )

    def add_positions_if_nonempty(matches: Column) -> Column:
        with_positions = let(
            split(text, pattern), lambda gaps: add_positions(matches, gaps)
        )
        return when(size(matches) > 0, with_positions).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), add_positions_if_nonempty)


def _matches_to_spans(matches: Column, kind: str, offset: Column | int = 0) -> Column:
    rank = lit(SECRET_KINDS.index(kind))
    spans = transform(
        matches, lambda m: struct(m["start"] + offset, rank, m["end"] + offset)
    )
    return spans.cast(RANKED_SPANS_TYPE)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Join the gaps between sorted spans with ``mask``. UTF-32 allows indexing without a scan."""

    def join_gaps(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(BYTE_ORDER_MARK), segment), "UTF-32")

        def get_gap_before(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            return when(
                (i == 0) | (span["start"] > prev_end),
                slice_text(prev_end, span["start"]),
            )

        tail = slice_text(element_at(max_ends, -1), length(text))
        return concat_ws(mask, transform(spans, get_gap_before), tail)

    max_ends = prefix_scan(transform(spans, lambda span: span["end"]), greatest)
    return let(
        encode(text, "UTF-32"),
        lambda utf32: let(max_ends, lambda ends: join_gaps(utf32, ends)),
    )
