"""PII candidate span extraction and labeling functions. Votes are 1 (positive), -1 (negative) or 0 (abstain)."""

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from destirank.llm.texts import to_numpy

# One format or checksum validator, two gazetteer lookups (span prefix and suffix), and two context checks.
LABELERS = ("format", "head", "tail", "cue", "boundary")
FEATURE_SLOTS = 2**16

_CONTEXT_CHARS = 32

# Gazetteers, matched in lowercase.
_TITLES = "Mr Mrs Ms Dr Prof Herr Frau Mme Mlle Sr Sra".split()
_GIVEN_NAMES = """
alice andreas anna barbara bob carlos carmen charles daniel david elizabeth emily emma françois hans isabel james
jane javier jean jennifer john josé joseph juan julia klaus laura linda luis maria maría marie mary michael michel
nathalie patricia paul peter pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang
""".split()
_SURNAMES = """
anderson becker bernard brown davis doe dubois durand fernández fischer garcía gonzález johnson jones lópez martin
martínez meyer miller moore moreau müller rodríguez sánchez schmidt schneider smith taylor wagner weber williams wilson
""".split()
_STREET_TYPES = "ave avenue blvd boulevard court drive lane place rd road square st street terrace way".split()
_DOMAINS = (".com", ".org", ".net", ".edu", ".gov", ".io", ".de", ".es", ".fr", ".uk")
_CARD_ISSUERS = (
    "22",
    "27",
    "30",
    "34",
    "35",
    "36",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)
_CALLING_CODES = (
    "+1",
    "+33",
    "+34",
    "+39",
    "+41",
    "+43",
    "+44",
    "+49",
    "+52",
    "+61",
    "+81",
    "+86",
    "+91",
)
_IBAN_COUNTRIES = (
    "at",
    "be",
    "ch",
    "de",
    "dk",
    "es",
    "fi",
    "fr",
    "gb",
    "ie",
    "it",
    "nl",
    "no",
    "pl",
    "pt",
    "se",
)
_KEY_PREFIXES = ("aiza", "akia", "eyj", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-")
_NON_PII_PREFIXES = ("noreply@", "no-reply@", "info@", "0.0.0.0", "127.", "255.255.")

# Context words before a span that indicate a specific PII kind, or count against all kinds.
_MAIL_CUES = ("contact", "email", "mail", "mailto", "write")
_CARD_CUES = (
    "account",
    "amex",
    "card",
    "carte",
    "credit",
    "karte",
    "mastercard",
    "tarjeta",
    "visa",
)
_PHONE_CUES = (
    "call",
    "cell",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "téléphone",
)
_SECRET_CUES = (
    "apikey",
    "bearer",
    "key",
    "passwd",
    "password",
    "pwd",
    "secret",
    "token",
)
_NEGATIVE_CUES = frozenset(
    "build checksum commit doi invoice isbn md order release section sha sku version".split()
)

_LETTERS = regex.compile(r"\p{L}+")
_CAPITALISED = r"\p{Lu}\p{Ll}{1,30}"
_TITLE = rf"(?:{'|'.join(_TITLES)})\.? "
_WORD_SHAPE_TABLE = str.maketrans(
    {
        code: "9" if chr(code).isdigit() else "A" if chr(code).isupper() else "a"
        for code in range(256)
        if chr(code).isalnum()
    }
)


def _digits(span: str) -> list[int]:
    return [int(char) for char in span if char.isdigit()]


def _passes_luhn(span: str) -> bool:
    digits = _digits(span)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_ip(span: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in span.split(".")
    )


def _is_phone(span: str) -> bool:
    return 9 <= len(_digits(span)) <= 15


def _is_iban(span: str) -> bool:
    compact = span.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _looks_random(span: str) -> bool | None:
    """Return True if letter/digit transitions suggest a key, otherwise None, since a password may have none."""
    return len(regex.findall(r"[0-9][A-Za-z]|[A-Za-z][0-9]", span)) >= 2 or None


class PiiKind(NamedTuple):
    """Detection rules for one kind of PII.

    `hint` is a cheap prefilter regex that matches whenever `pattern` does. `is_valid` returns None if the format
    is inconclusive. Labelers in `required` vote negative instead of abstaining when they find no evidence.
    """

    name: str
    hint: str
    pattern: str
    is_valid: Callable[[str], bool | None] = lambda span: None
    heads: tuple[str, ...] = ()
    tails: tuple[str, ...] = ()
    cues: tuple[str, ...] = ()
    required: tuple[str, ...] = ()


# A valid match of these kinds is PII regardless of the votes. The lookbehinds and possessive quantifiers
# do not change the matches; they keep the search linear on long runs of letters or digits.
BASE_KINDS = (
    PiiKind(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda span: True,
        tails=_DOMAINS,
        cues=_MAIL_CUES,
    ),
    PiiKind(
        "ip",
        "[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip,
        cues=("address", "client", "host", "ip"),
    ),
    PiiKind(
        "card",
        "[0-9]",
        r"[0-9](?:[ -]?[0-9])++",
        _passes_luhn,
        _CARD_ISSUERS,
        cues=_CARD_CUES,
    ),
    PiiKind(
        "phone",
        "[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone,
        _CALLING_CODES,
        cues=_PHONE_CUES,
    ),
)
KINDS = (
    *BASE_KINDS,
    PiiKind(
        "account",
        "[0-9]",
        r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])",
        _passes_luhn,
        _CARD_ISSUERS,
        cues=_CARD_CUES,
        required=("head",),
    ),
    PiiKind(
        "address",
        "[0-9]",
        rf"\b[0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}}\b",
        tails=tuple(f" {name}" for name in _STREET_TYPES),
        cues=("address", "lives", "resides", "ship"),
        required=("tail",),
    ),
    PiiKind(
        "birthdate",
        "[0-9]",
        r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        cues=("birth", "birthday", "born", "dob", "geboren", "nacimiento", "naissance"),
        required=("cue",),
    ),
    PiiKind(
        "iban",
        "[0-9]",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
        _is_iban,
        _IBAN_COUNTRIES,
        cues=("account", "bank", "iban"),
    ),
    PiiKind(
        "mailbox",
        r"[\[(]at[\])]",
        r"\b[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]{1,63}){1,4}",
        lambda span: True,
        tails=tuple(domain[1:] for domain in _DOMAINS),
        cues=_MAIL_CUES,
    ),
    PiiKind(
        "name",
        r"\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}|\b" + _TITLE,
        rf"\b(?=(?P<span>{_TITLE}{_CAPITALISED}(?: {_CAPITALISED})?|({_CAPITALISED}) (?!\2\b){_CAPITALISED})\b)",
        lambda span: bool(regex.match(_TITLE, span)) or None,
        tuple(
            f"{name.lower()}{separator}"
            for name in (*_GIVEN_NAMES, *_TITLES)
            for separator in " ."
        ),
        tuple(f" {name}" for name in _SURNAMES),
        ("dear", "name", "named", "patient", "regards", "signed"),
        required=("head",),
    ),
    PiiKind(
        "secret",
        "[0-9:=_]|AKIA",
        r"""(?i:password|passwd|pwd|secret|token|api[_-]?key)["']? ?[:=] ?["']?\K[^\s"']{6,}+"""
        r"|(?<![\w-])(?=[A-Za-z-]*+[0-9_]|AKIA)(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+(?!\w)",
        _looks_random,
        _KEY_PREFIXES,
        cues=_SECRET_CUES,
    ),
    PiiKind(
        "ssn",
        "[0-9]",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        lambda span: not regex.search("^(?:000|666|9)|-00-|-0000", span),
        cues=("security", "social", "ssn"),
    ),
    PiiKind(
        "tel",
        "[0-9]",
        r"(?<![0-9])(?:\+[0-9]{1,3} ?)?(?:\([0-9]{2,4}\) ?|[0-9]{3}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![0-9])",
        _is_phone,
        _CALLING_CODES,
        cues=_PHONE_CUES,
    ),
)


class Candidate(NamedTuple):
    """A candidate span in the text at index `row`, with offsets in code points. `kind` is an index into `KINDS`."""

    row: int
    kind: int
    start: int
    end: int
    votes: list[int]
    features: list[int]


def _apply_labelers(
    kind: PiiKind,
    span: str,
    is_valid: bool | None,
    words_before: list[str],
    adjacent_chars: str,
) -> list[int]:
    def vote(labeler: str, supports: bool, opposes: bool = False) -> int:
        return 1 if supports else -1 if opposes or labeler in kind.required else 0

    span_lower = span.lower()
    return [
        vote("format", is_valid is True, is_valid is False),
        vote(
            "head",
            span_lower.startswith(kind.heads),
            span_lower.startswith(_NON_PII_PREFIXES),
        ),
        vote("tail", span_lower.endswith(kind.tails)),
        vote(
            "cue",
            any(word in kind.cues for word in words_before),
            not _NEGATIVE_CUES.isdisjoint(words_before),
        ),
        vote(
            "boundary",
            False,
            any(char.isalnum() or char in "/\\" for char in adjacent_chars),
        ),
    ]


def _hash_features(
    kind: PiiKind, span: str, votes: list[int], words_before: list[str]
) -> list[int]:
    """Hash the votes along with features no labeler uses, so the classifier can generalize beyond the labelers."""
    vote_features = [
        f"{labeler} {vote}" for labeler, vote in zip(LABELERS, votes, strict=True)
    ]
    shape = "".join(sorted(set(span.translate(_WORD_SHAPE_TABLE))))
    kind_features = [
        "",
        f"shape {shape}",
        f"length {len(span).bit_length()}",
        f"after {words_before[-1:]}",
        *vote_features,
    ]
    feature_names = [*vote_features, *(f"{kind.name} {name}" for name in kind_features)]
    return [zlib.crc32(name.encode()) % FEATURE_SLOTS for name in feature_names]


def find_candidates(texts: pa.Array) -> Iterator[Candidate]:
    """Yield all candidate spans. Base kinds match leftmost without overlap; invalid matches are dropped, not retried."""
    hint_masks = {
        hint: to_numpy(pc.match_substring_regex(texts, hint))
        for hint in {kind.hint for kind in KINDS}
    }
    strings = texts.to_pylist()
    for kind_index, kind in enumerate(KINDS):
        pattern = regex.compile(kind.pattern)
        group = "span" if "span" in pattern.groupindex else 0
        for row in np.flatnonzero(hint_masks[kind.hint]).tolist():
            text = strings[row]
            for match in pattern.finditer(text):
                span, (start, end) = match[group], match.span(group)
                is_valid = kind.is_valid(span)
                if is_valid or kind_index >= len(BASE_KINDS):
                    words_before = _LETTERS.findall(
                        text[max(start - _CONTEXT_CHARS, 0) : start].lower()
                    )[-3:]
                    votes = _apply_labelers(
                        kind,
                        span,
                        is_valid,
                        words_before,
                        text[max(start - 1, 0) : start] + text[end : end + 1],
                    )
                    yield Candidate(
                        row,
                        kind_index,
                        start,
                        end,
                        votes,
                        _hash_features(kind, span, votes, words_before),
                    )
