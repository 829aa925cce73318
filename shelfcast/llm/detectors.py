"""Regex patterns and validators for PII detection, as column expressions.

Patterns use possessive quantifiers and anchored starts wherever that does not change the matches.
This avoids deep recursion and quadratic backtracking in Java's regex engine on long runs of digits
or letters.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    exists,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)


@dataclass(frozen=True)
class Detector:
    """Detects one sensitive entity type as the leftmost non-overlapping matches that are valid.

    `pattern` must not match an empty string. `identity` normalises variants of an entity to a
    canonical value. `clue` is a literal prefilter: texts that do not contain it are skipped.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] = isnotnull
    identity: Callable[[Column], Column] = lower
    clue: str = ""

    def occurs_in(self, text: Column) -> Column:
        """Return whether the text contains a valid match."""
        matches = regexp_extract_all(text, lit(self.pattern), 0)
        return text.contains(self.clue) & exists(matches, self.is_valid)


def _digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip_address(match: Column) -> Column:
    octets = split(match, "[.]")
    return forall(octets, lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True))


def _is_card(match: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    values = transform(split(reverse(_digits(match)), ""), luhn_value)
    passes_luhn = aggregate(values, lit(0), lambda acc, x: acc + x) % 10 == 0
    return when(length(_digits(match)).between(12, 19), passes_luhn).otherwise(False)


def _is_phone(match: Column) -> Column:
    return length(_digits(match)).between(9, 15)


_MAILBOX = r"[A-Za-z0-9._%+-]"
_DOMAIN = r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"

PII_DETECTORS = (
    Detector("email", rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@{_DOMAIN}", clue="@"),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    Detector("card", r"[0-9](?:[ -]?[0-9])++", _is_card, _digits),
    Detector("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, _digits, clue="+"),
)
