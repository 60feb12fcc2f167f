"""Candidate PII span extraction and the labeling functions that vote on each span."""

import ipaddress
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from tillroll.llm import gazetteers
from tillroll.llm.stop_words import STOP_WORDS

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "birth_date", "address", "name")

YES, ABSTAIN, NO = 1, 0, -1

CONTEXT_CHARS = 48
CONTEXT_WORDS = 4

_MAILBOX = "[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Matching only at the start of each run of mailbox characters keeps the search linear in long words.
_NEXT_EMAIL = re.compile(f"(?<!{_MAILBOX}){_EMAIL.pattern}")

_BASE_NUMBERS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_CAPITALIZED = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]++"
_STREET = "|".join(sorted(word.capitalize() for word in gazetteers.STREET_WORDS))
_LEADING_STREET = "|".join(sorted(gazetteers.STREET_PREFIXES))

# Looser than the base patterns. Each entry is (kind, prefilter regex, full regex).
_CANDIDATE_PATTERNS = tuple(
    (kind, re.compile(prefilter), re.compile(pattern))
    for kind, prefilter, pattern in (
        (
            "email",
            r"at[\])]",
            r"(?<![\w.+-])\w[\w.+-]*+ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        ),
        (
            "ip",
            ":[0-9a-fA-F]",
            r"(?<![\w:])(?:[0-9a-fA-F]{0,4}:){3,7}[0-9a-fA-F]{1,4}(?![\w:])",
        ),
        (
            "phone",
            "[0-9][0-9]",
            r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])"
            r"[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}\b",
        ),
        ("national_id", "-[0-9]{2}-", r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        (
            "iban",
            "[A-Z][0-9]",
            r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        ),
        (
            "birth_date",
            "[0-9][./-][0-9]",
            r"(?<![\w./-])(?:[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})\b",
        ),
        (
            "address",
            "[0-9],? ",
            rf"(?<!\S)[0-9]{{1,5}},? (?:(?:{_CAPITALIZED} ){{1,3}}(?:{_STREET})\b"
            rf"|(?i:{_LEADING_STREET})(?: [a-z]{{2,3}}){{0,2}}(?: {_CAPITALIZED}){{1,3}})",
        ),
    )
)
_CANDIDATE_HINT_CHARS = "0123456789[(:"

_NAME = re.compile(rf"{_CAPITALIZED}(?: [A-Z]\.)?(?: {_CAPITALIZED}){{1,3}}")
_PHONE_FORMAT = re.compile(
    r"\+.*|(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}|0[0-9](?:[ .][0-9]{2}){4}"
)
_CARD_FORMAT = re.compile(
    r"[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})"
)
_ISSUED_NATIONAL_ID = re.compile(
    r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"
)
_WORD = re.compile(r"[^\W_]+")
_NON_DIGITS = re.compile("[^0-9]+")


class Candidate(NamedTuple):
    """A candidate PII span, with its lowercased words and surrounding context words."""

    kind: str
    start: int
    end: int
    value: str
    is_base: bool
    words: list[str]
    before: list[str]
    after: list[str]


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield all candidate spans in a text, setting ``is_base`` on valid base pattern matches."""
    if "@" in text:
        pos = 0
        while match := _EMAIL.match(text, pos) or _NEXT_EMAIL.search(text, pos):
            yield _build_candidate(text, "email", *match.span(), is_base=True)
            pos = match.end()
    if any(char in text for char in _CANDIDATE_HINT_CHARS):
        for kind, base_pattern in _BASE_NUMBERS.items():
            for match in base_pattern.finditer(text):
                is_base = _VALIDATORS[kind](match[0])
                if is_base or _CARD_FORMAT.fullmatch(match[0]):
                    yield _build_candidate(text, kind, *match.span(), is_base=is_base)
        for kind, prefilter, pattern in _CANDIDATE_PATTERNS:
            if prefilter.search(text):
                yield from (
                    _build_candidate(text, kind, *match.span())
                    for match in pattern.finditer(text)
                )
    for match in _NAME.finditer(text):
        yield _build_candidate(
            text, "name", match.start() + _name_prefix_length(match[0]), match.end()
        )


def _name_prefix_length(phrase: str) -> int:
    """Return the length of any title or sentence-initial word that precedes the name."""
    first, second, *rest = phrase.lower().split()
    has_leading_word = (
        rest
        and first not in gazetteers.GIVEN_NAMES
        and second in gazetteers.GIVEN_NAMES
    )
    return (
        len(first) + 1
        if has_leading_word or first in gazetteers.CONTEXT_CUES["name"]
        else 0
    )


def _build_candidate(
    text: str, kind: str, start: int, end: int, is_base: bool = False
) -> Candidate:
    value = text[start:end]
    before = _WORD.findall(text[max(0, start - CONTEXT_CHARS) : start].lower())[
        -CONTEXT_WORDS:
    ]
    after = _WORD.findall(text[end : end + CONTEXT_CHARS].lower())[:CONTEXT_WORDS]
    # ASCII art such as "--@--.--" matches the email pattern but contains no words.
    words = _WORD.findall(value.lower()) or [""]
    return Candidate(kind, start, end, value, is_base, words, before, after)


def _is_ip_address(value: str) -> bool:
    if ":" not in value:
        octets = [octet.lstrip("0") for octet in value.split(".")]
        return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _is_card_number(value: str) -> bool:
    """Return whether the value has 12 to 19 digits and passes the Luhn check."""
    digits = _NON_DIGITS.sub("", value)
    if not 12 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_iban(value: str) -> bool:
    normalized = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in normalized[4:] + normalized[:4]))
        % 97
        == 1
    )


_VALIDATORS: dict[str, Callable[[str], bool]] = {
    "ip": _is_ip_address,
    "card": _is_card_number,
    "phone": lambda value: 9 <= len(_NON_DIGITS.sub("", value)) <= 15,
    "national_id": lambda value: bool(_ISSUED_NATIONAL_ID.fullmatch(value)),
    "iban": _is_iban,
}


def regex_format(span: Candidate) -> int:
    """Vote YES if the span's format is distinctive of its kind."""
    if span.kind == "card":
        return YES if _CARD_FORMAT.fullmatch(span.value) else ABSTAIN
    if span.kind == "phone":
        return YES if _PHONE_FORMAT.fullmatch(span.value) else ABSTAIN
    if span.kind == "ip":
        return YES if "." in span.value else ABSTAIN
    return YES if span.kind in ("email", "national_id", "address") else ABSTAIN


def regex_check(span: Candidate) -> int:
    """Vote on checksum and range validation. A valid phone length is too weak a signal for YES."""
    if span.kind not in _VALIDATORS:
        return ABSTAIN
    if not _VALIDATORS[span.kind](span.value):
        return NO
    return ABSTAIN if span.kind == "phone" else YES


def gazetteer_head(span: Candidate) -> int:
    """Vote by looking up the span's first word or prefix in the gazetteers."""
    first_word = span.words[0]
    match span.kind:
        case "name" if first_word in gazetteers.GIVEN_NAMES:
            return YES
        case "name" if (
            first_word in STOP_WORDS or first_word in gazetteers.NON_PERSON_WORDS
        ):
            return NO
        case "card":
            return YES if first_word.startswith(gazetteers.CARD_PREFIXES) else NO
        case "iban":
            return YES if first_word[:2] in gazetteers.IBAN_COUNTRIES else NO
        case "email" if first_word in gazetteers.ROLE_MAILBOXES:
            return NO
        case "ip" if span.value.lower().startswith(gazetteers.NON_ROUTABLE_IP_PREFIXES):
            return NO
    return ABSTAIN


def gazetteer_tail(span: Candidate) -> int:
    """Vote by looking up the span's last word in the gazetteers."""
    last_word = span.words[-1]
    match span.kind:
        case "name" if last_word in gazetteers.SURNAMES:
            return YES
        case "name" if (
            last_word in STOP_WORDS or last_word in gazetteers.NON_PERSON_WORDS
        ):
            return NO
        case "email" if last_word in gazetteers.MAIL_DOMAINS:
            return YES
        case "address" if last_word in gazetteers.STREET_WORDS:
            return YES
    return ABSTAIN


def context_cue(span: Candidate) -> int:
    """Vote YES if a preceding word is a cue for the span's kind. Names use only the last two."""
    context_words = span.before[-2:] if span.kind == "name" else span.before
    return (
        ABSTAIN if gazetteers.CONTEXT_CUES[span.kind].isdisjoint(context_words) else YES
    )


def context_counter_cue(span: Candidate) -> int:
    """Vote NO if the two preceding words indicate non-PII, such as a version or order number."""
    return (
        ABSTAIN if gazetteers.NEGATIVE_CONTEXT_CUES.isdisjoint(span.before[-2:]) else NO
    )


LABELERS = (
    regex_format,
    regex_check,
    gazetteer_head,
    gazetteer_tail,
    context_cue,
    context_counter_cue,
)
