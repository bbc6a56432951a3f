"""PII candidate span extraction and labeling functions, implemented entirely as column expressions.

A vote is 1 (PII), -1 (not PII) or 0 (abstain). The patterns use possessive quantifiers and start only
at the boundary of a character run, to avoid catastrophic backtracking and stack overflows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    concat,
    conv,
    flatten,
    forall,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from ticketlake.llm import gazetteers
from ticketlake.llm.expressions import let, exclusive_prefix_sums, total

FEATURE_SLOTS = 1 << 14

_CONTEXT = 40

Validator = Callable[[Column], Column]


@dataclass(frozen=True)
class PiiPattern:
    """One format of a PII type. `listed` and `excluded` are regexes matched against lowercase text."""

    kind: str
    pattern: str
    # Prefilter regex: the full pattern runs only on texts that match it.
    hint: str = "[0-9]"
    # Format validator, and whether a valid format alone counts as evidence of PII.
    well_formed: Validator | None = None
    form_is_telling: bool = True
    # Fixed rule that marks a value as PII regardless of the votes.
    rule: Validator | None = None
    listed: str | None = None
    excluded: str | None = None
    cues: str = ""


def _alternation_pattern(words: Sequence[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, words))})"


def _whole_word_pattern(words: Sequence[str]) -> str:
    return rf"(?<!\p{{L}}){_alternation_pattern(words)}(?!\p{{L}})"


def _make_regex_validator(pattern: str) -> Validator:
    return lambda value: value.rlike(pattern)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _make_card_validator(min_digits: int) -> Validator:
    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])[digit.cast("int")]
        return when(index % 2 == 1, doubled).otherwise(digit.cast("int"))

    def is_valid_card(value: Column) -> Column:
        luhn_valid = (
            total(
                transform(
                    regexp_extract_all(reverse(value), lit("[0-9]"), 0), luhn_term
                )
            )
            % 10
            == 0
        )
        return when(
            length(_extract_digits(value)).between(min_digits, 19), luhn_valid
        ).otherwise(False)

    return is_valid_card


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike("^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


def _is_iban(value: Column) -> Column:
    """Validate the IBAN mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = concat(substr(value, lit(5)), left(value, lit(4)))
    return (
        aggregate(
            regexp_extract_all(rotated, lit("[A-Z0-9]"), 0), lit(0), update_remainder
        )
        == 1
    )


_PHONE_CUES = (
    "call cell fax mobile phone tel telefon telephone teléfono téléphone whatsapp"
)

PII_PATTERNS = (
    PiiPattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        well_formed=_make_regex_validator(r"\.[A-Za-z]{2,}+$"),
        rule=lambda value: lit(True),
        listed=rf"\.{_alternation_pattern(gazetteers.TOP_LEVEL_DOMAINS)}$",
        excluded=f"^{_alternation_pattern(gazetteers.ROLE_MAILBOXES)}@",
        cues="contact email mail mailto write",
    ),
    PiiPattern(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        well_formed=_is_ip,
        rule=_is_ip,
        excluded=f"^{_alternation_pattern(gazetteers.RESERVED_NETWORKS)}",
        cues="address client host ip login visitor",
    ),
    PiiPattern(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        well_formed=_make_card_validator(13),
        rule=_make_card_validator(16),
        listed=f"^{_alternation_pattern(gazetteers.CARD_PREFIXES)}",
        cues="amex card carte karte mastercard tarjeta visa",
    ),
    PiiPattern(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        well_formed=_is_phone,
        rule=_is_phone,
        listed=rf"^\+{_alternation_pattern(gazetteers.CALLING_CODES)}",
        cues=_PHONE_CUES,
    ),
    PiiPattern(
        "phone",
        r"(?=[(0-9])(?<![\w+(.-])(?<![0-9)] )"
        r"(?:\([0-9]{2,5}\) ?|[0-9]{3,5}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![ .-]?[0-9])",
        well_formed=_make_regex_validator(
            r"^\(?(?:0|[2-9][0-9]{2}[^0-9]+[2-9][0-9]{2}[^0-9])"
        ),
        excluded=rf"^\(?{_alternation_pattern(gazetteers.TOLL_FREE_PREFIXES)}",
        cues=_PHONE_CUES,
    ),
    PiiPattern(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        well_formed=_make_regex_validator("^(?!000|666|9)...-(?!00)..-(?!0000)"),
        cues="security ssn taxpayer",
    ),
    PiiPattern(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
        well_formed=_is_iban,
        listed=f"^{_alternation_pattern(gazetteers.ACCOUNT_COUNTRIES)}",
        cues="account compte cuenta iban konto",
    ),
    PiiPattern(
        "birthdate",
        r"[0-9](?<![\w./-].)(?:[0-9]?[./][0-9]{1,2}[./][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{2})(?![./-]?\w)",
        well_formed=_make_regex_validator("^(?:19|20)..-|[./](?:19|20)..$"),
        form_is_telling=False,
        cues="birth birthday born dob geboren nacida nacido",
    ),
    PiiPattern(
        "address",
        r"[1-9](?<![\w./-].)[0-9]{0,4}+(?: \p{Lu}\p{Ll}++){2,4}+",
        listed=_whole_word_pattern(gazetteers.STREET_WORDS) + "$",
        cues="address deliver live lives living resides",
    ),
    PiiPattern(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++ (?:\p{Lu}\. )?\p{Lu}\p{Ll}++(?! \p{Lu}\p{Ll}|\p{L})",
        hint="",
        listed=_whole_word_pattern(gazetteers.PERSON_NAMES),
        excluded=_whole_word_pattern(gazetteers.OTHER_NAMES),
        cues="dear dr frau herr madame monsieur mr mrs ms name named prof regards señor señora signed",
    ),
)
KINDS = tuple(dict.fromkeys(shape.kind for shape in PII_PATTERNS))
RULE_KINDS = tuple(shape.kind for shape in PII_PATTERNS if shape.rule)


class Span(NamedTuple):
    """A candidate's text and its lowercased left and right context."""

    value: Column
    before: Column
    after: Column


class Labeler(NamedTuple):
    """A labeling function and its prior accuracy."""

    name: str
    prior_accuracy: float
    vote: Callable[[PiiPattern, Span], Column]


def _vote(condition: Column | None, if_true: int, if_false: int = 0) -> Column:
    return lit(0) if condition is None else when(condition, if_true).otherwise(if_false)


def _matches_gazetteer(pattern: str | None, span: Span) -> Column | None:
    return lower(span.value).rlike(pattern) if pattern else None


def _follows_cue(cues: Sequence[str], span: Span) -> Column:
    """Check whether any of the three words before the span is a cue word."""
    return span.before.rlike(
        _whole_word_pattern(cues) + r"(?:\P{L}++\p{L}++){0,2}\P{L}*+$"
    )


def _vote_on_format(shape: PiiPattern, span: Span) -> Column:
    return _vote(
        shape.well_formed(span.value) if shape.well_formed else None,
        int(shape.form_is_telling),
        -1,
    )


def _vote_on_placeholder(shape: PiiPattern, span: Span) -> Column:
    return _vote(
        _extract_digits(span.value).rlike(r"([0-9])\1{6}|1234567")
        | span.value.rlike("^(?:John|Jane) Doe$"),
        -1,
    )


LABELERS = (
    Labeler("regex: form", 0.9, _vote_on_format),
    Labeler("regex: placeholder", 0.9, _vote_on_placeholder),
    Labeler(
        "gazetteer: listed",
        0.85,
        lambda shape, span: _vote(_matches_gazetteer(shape.listed, span), 1, -1),
    ),
    Labeler(
        "gazetteer: excluded",
        0.85,
        lambda shape, span: _vote(_matches_gazetteer(shape.excluded, span), -1),
    ),
    Labeler(
        "context: cue",
        0.97,
        lambda shape, span: _vote(_follows_cue(shape.cues.split(), span), 1),
    ),
    Labeler(
        "context: technical",
        0.95,
        lambda shape, span: _vote(_follows_cue(gazetteers.TECHNICAL_CUES, span), -1),
    ),
    Labeler(
        "context: personal",
        0.65,
        lambda shape, span: _vote(_follows_cue(gazetteers.PERSONAL_CUES, span), 1),
    ),
)


def candidates(text: Column) -> Column:
    """Return the leftmost, non-overlapping matches of each PII pattern in a non-null text.

    Each match has `shape` (an index into PII_PATTERNS), `start`, `end`, `by_rule`, `votes` and hashed `features`.
    """
    hints = list(dict.fromkeys(shape.hint for shape in PII_PATTERNS))

    def match_all_patterns(hint_matches: Column) -> Column:
        candidate_arrays = (
            when(
                hint_matches[hints.index(shape.hint)],
                _extract_candidates(pattern_index, shape, text),
            )
            for pattern_index, shape in enumerate(PII_PATTERNS)
        )
        return flatten(array_compact(array(*candidate_arrays)))

    return let(array(*(text.rlike(hint) for hint in hints)), match_all_patterns)


def _extract_candidates(pattern_index: int, shape: PiiPattern, text: Column) -> Column:
    """Extract one pattern's candidates. Spark returns no match offsets, so derive them from match and gap lengths."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_candidate(gap_start: Column, index: Column) -> Column:
            span = struct(
                matches[index].alias("value"),
                lower(right(gaps[index], lit(_CONTEXT))).alias("before"),
                lower(left(gaps[index + 1], lit(_CONTEXT))).alias("after"),
                (gap_start + length(gaps[index])).alias("start"),
            )
            return let(
                span,
                lambda s: _build_labeled_candidate(
                    pattern_index, shape, Span(s.value, s.before, s.after), s.start
                ),
            )

        lengths = transform(
            matches, lambda value, index: length(gaps[index]) + length(value)
        )
        return transform(exclusive_prefix_sums(lengths), build_candidate)

    def locate_if_matched(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            let(split(text, shape.pattern), lambda gaps: locate_matches(matches, gaps)),
        )

    return let(regexp_extract_all(text, lit(shape.pattern), 0), locate_if_matched)


def _build_labeled_candidate(
    pattern_index: int, shape: PiiPattern, span: Span, start: Column
) -> Column:
    features = (
        span.value,
        regexp_replace(
            regexp_replace(left(span.value, lit(_CONTEXT)), "[0-9]", "9"),
            r"\p{L}++",
            "a",
        ),
        regexp_extract(span.value, r"[\p{L}0-9]++", 0),
        regexp_extract(reverse(span.value), r"[\p{L}0-9]++", 0),
        regexp_extract(span.before, r"(\p{L}++)\P{L}*+$", 1),
        regexp_extract(span.before, r"(\p{L}++)\P{L}++\p{L}++\P{L}*+$", 1),
        regexp_extract(span.after, r"\p{L}++", 0),
    )
    slots = (
        pmod(F.hash(lit(f"{pattern_index}/{i}"), feature), lit(FEATURE_SLOTS))
        for i, feature in enumerate(features)
    )
    return struct(
        lit(pattern_index).alias("shape"),
        start.alias("start"),
        (start + length(span.value)).alias("end"),
        (shape.rule(span.value) if shape.rule else lit(False)).alias("by_rule"),
        array(*(labeler.vote(shape, span) for labeler in LABELERS)).alias("votes"),
        array(*slots).alias("features"),
    )
