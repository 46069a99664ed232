"""Regex-based PII detection. Matches provide training labels for the tagger, which never overrides them."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import regex


class PiiSpan(NamedTuple):
    """PII at code point offsets `start` to `end` (exclusive). `source` is `pattern`, `cue` or `tagger`."""

    kind: str
    start: int
    end: int
    source: str


@dataclass(frozen=True)
class PiiRule:
    """Finds the leftmost non-overlapping matches of `pattern` and keeps those that pass `valid`."""

    kind: str
    pattern: str
    valid: Callable[[str], bool] = bool

    def find(self, text: str, source: str) -> list[PiiSpan]:
        matches = regex.finditer(self.pattern, text)
        return [
            PiiSpan(self.kind, *match.span(), source)
            for match in matches
            if self.valid(match[0])
        ]


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_valid_ipv4(match: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))


def _is_valid_card_number(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_valid_phone_number(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


# A match that fails at the start of a run also fails later in it, so `(*SKIP)` avoids quadratic time
# without changing the results.
PATTERN_RULES = (
    PiiRule("email", r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    PiiRule("ip", r"[0-9]++(*SKIP)(?:\.[0-9]+){3}", _is_valid_ipv4),
    PiiRule("card", r"[0-9](?:[ -]?[0-9])+", _is_valid_card_number),
    PiiRule("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_valid_phone_number),
)

# Values identified by a preceding cue, such as "password:" or "Dr.". `\K` excludes the cue from the match.
CUE_RULES = (
    PiiRule(
        "secret",
        r"""(?i:token|secret|passw(?:or)?d|api[_ -]?key)["']? ?[:=] ?["']?\K[^\s"']{8,}""",
    ),
    PiiRule(
        "name",
        r"\b(?:(?:Mrs?|Ms|Dr)\.|[Mm]y name is) \K\p{Lu}\p{Ll}+(?:[ -]\p{Lu}\p{Ll}+)?",
    ),
)

PII_KINDS = tuple(rule.kind for rule in (*PATTERN_RULES, *CUE_RULES))

# Every rule requires one of these substrings, so texts that contain none can skip the rules.
PREFILTER_PATTERN = r"[0-9@:=]|(Mrs?|Ms|Dr)\.|y name is"


def find_rule_spans(text: str) -> list[PiiSpan]:
    """Return all pattern spans, which may overlap across kinds, plus cue spans that do not duplicate one."""
    spans = [span for rule in PATTERN_RULES for span in rule.find(text, "pattern")]
    seen = {(span.start, span.end) for span in spans}
    return spans + [
        span
        for rule in CUE_RULES
        for span in rule.find(text, "cue")
        if (span.start, span.end) not in seen
    ]
