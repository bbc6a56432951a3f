"""Reference implementation of the PII detection rules using plain regular expressions."""

from __future__ import annotations

import re


def passes_luhn(digits: str) -> bool:
    """Return whether a digit string has a valid Luhn checksum."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def find_rule_spans(text: str) -> list[tuple[str, int, int]]:
    """Return the PII type, start offset and end offset of every valid match."""

    def get_digits(value):
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: all(int(octet) <= 255 for octet in value.split(".")),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(get_digits(value)) <= 19
            and passes_luhn(get_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(get_digits(value)) <= 15,
        ),
    }
    # Skip the email and IP patterns if the text has no dot: they cannot match and backtrack heavily on long tokens.
    active_rules = {
        pii_type: rule
        for pii_type, rule in rules.items()
        if "." in text or pii_type in ("card", "phone")
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in active_rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
