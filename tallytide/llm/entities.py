"""Detection of personally identifiable information (PII) in text."""

from __future__ import annotations

import ipaddress
import re
from contextlib import suppress
from datetime import datetime
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

# Common given names by gender, in the Latin, Cyrillic and Greek scripts.
GIVEN_NAMES = {
    "female_name": (
        "alice anna barbara camille carmen claudia elizabeth emily emma isabel jane jennifer julia "
        "laura linda lucia maria marie mary monika olivia patricia sarah sofia sophie susan "
        "анна елена ирина мария наталья ольга светлана татьяна "
        "γεωργία ελένη κατερίνα μαρία σοφία"
    ).split(),
    "male_name": (
        "antonio carlos daniel david francisco george hans jacques james javier john josé juan "
        "klaus louis manuel michael paul peter pierre richard robert stefan thomas william "
        "александр алексей андрей владимир дмитрий иван михаил сергей "
        "γιάννης γιώργος δημήτρης κώστας νίκος"
    ).split(),
}
# Honorifics, mapped to the kind of given name that follows each.
TITLES = {
    **dict.fromkeys(
        ["Frau", "Madame", "Miss", "Mme", "Mrs", "Ms", "Señora", "Sra"], "female_name"
    ),
    **dict.fromkeys(["Herr", "Monsieur", "Mr", "Señor", "Sr"], "male_name"),
    **dict.fromkeys(["Dr", "Prof"], "name"),
}
# Particles that may precede a surname.
PARTICLES = ("da", "de la", "de", "del", "di", "du", "van der", "van", "von der", "von")
NAME_KINDS = ("female_name", "male_name", "name")
NUMBER_KINDS = ("card", "iban", "mac", "national_id", "phone")
# Street name markers: trailing words, leading words and compound-word endings.
STREET_SUFFIXES = ("Avenue", "Boulevard", "Drive", "Lane", "Road", "Street")
STREET_PREFIXES = ("Avenida", "Calle", "Paseo", "avenue", "boulevard", "rue")
STREET_ENDINGS = ("allee", "gasse", "strasse", "straße")
# Supported date formats. Ambiguous dates use the first format that matches.
DATE_FORMATS = ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%d/%m/%Y")

_HEX = "[0-9A-Fa-f]"
_PROPER_NOUN = "[A-ZÀ-Þ][a-zß-ÿ]+"
_HOUSE_NUMBER = "[1-9][0-9]{0,4}"
_PREFIXED_STREET = (
    rf"(?:{'|'.join(STREET_PREFIXES)}) (?:(?:{'|'.join(PARTICLES)}) )?{_PROPER_NOUN}"
)
_STREET = (
    rf"{_HOUSE_NUMBER},? (?:(?:{_PROPER_NOUN} ){{1,3}}(?:{'|'.join(STREET_SUFFIXES)})|{_PREFIXED_STREET})"
    rf"|(?:{_PROPER_NOUN}(?:{'|'.join(STREET_ENDINGS)})|{_PREFIXED_STREET},?) {_HOUSE_NUMBER}"
)
_YEAR = "(?:19|20)[0-9]{2}"
_DATE = rf"{_YEAR}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{1,2}}[./][0-9]{{1,2}}[./]{_YEAR}"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
# In order of precedence. The `value` group captures the span to replace.
_PATTERNS = {
    "email": r"(?<!\w)(?P<value>\w[\w.%+-]{0,63}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24})",
    "secret": (
        r"(?:(?i:token|secret|passw(?:or)?d|key)[\"']? ?[=:] ?[\"']?|Bearer |\b(?=AKIA|ghp_|sk-))"
        r"(?:AKIA|ghp_|sk-)?(?P<value>[0-9A-Za-z_/+-]{12,})"
    ),
    "birth_date": (
        r"\b(?i:born|birth|birthday|dob|geboren|née?|nacid[ao]):? (?:(?:on|am|le|el) )?"
        rf"(?P<value>{_DATE})(?![0-9])"
    ),
    "street": rf"(?<![\w.-])(?P<value>{_STREET})(?!\w|[ .-][0-9]{{3}}|\.[0-9])",
    "mac": rf"(?<![\w:-])(?P<value>{_HEX}{{2}}(?:[:-]{_HEX}{{2}}){{5}})(?![\w:-])",
    "iban": r"\b(?P<value>[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?)\b",
    "ipv4": rf"(?<!\w)(?<![0-9]\.)(?P<value>(?:{_OCTET}\.){{3}}{_OCTET})(?!\.?[0-9])",
    "ipv6": r"(?<![\w:])(?P<value>(?:[0-9a-fA-F]{1,4}::?){2,7}[0-9a-fA-F]{1,4})(?![\w:])",
    "card": (
        r"(?<![\w+])(?<![0-9]\.)(?P<value>[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}"
        r"|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?!\w)"
    ),
    "national_id": r"(?<![\w-])(?P<value>[0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])",
    "phone": (
        r"(?<!\w)(?P<country>\+(?:[0-9]{1,3}[ .-]|[17]|[0-9]{2}))?(?P<value>(?(country)"
        r"\(?[0-9](?:\)?[ .-]?[0-9]){6,11}"
        r"|(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}))(?!\w|\.[0-9])"
    ),
}
_COMPILED_PATTERNS = {kind: re.compile(pattern) for kind, pattern in _PATTERNS.items()}
_GENDER_BY_NAME = {name: kind for kind, names in GIVEN_NAMES.items() for name in names}
_WORD = re.compile(r"[^\W\d_]{2,40}")
_NAME_PREFIXES = "|".join([*TITLES, *map(str.capitalize, _GENDER_BY_NAME)])
# The next part of a name. Leading initials and particles are not captured, so they stay unchanged.
_NAME_CONTINUATION = rf"(?:[A-ZА-ЯΑ-Ω]\. ?){{0,3}}(?:(?:{'|'.join(PARTICLES)}) |[DOd]['’])?({_WORD.pattern})"
_PERSON = re.compile(
    rf"\b({_NAME_PREFIXES})(?=(\.?) {_NAME_CONTINUATION}(?:[ -]{_NAME_CONTINUATION})?)"
)
# Every match of a kind also matches its prefilter. Arrow evaluates these much faster than Python
# evaluates the full patterns.
_PREFILTER_PATTERNS = {
    "email": "@",
    "secret": r"(?i:token|secret|passw(?:or)?d|key)[\"']? ?[=:]|Bearer |AKIA|ghp_|sk-",
    "birth_date": _DATE,
    "street": _STREET,
    "mac": f"[:-]{_HEX}{{2}}[:-]",
    "iban": "[A-Z]{2}[0-9]{2}",
    "ipv4": r"[0-9]\.[0-9]+\.[0-9]",
    "ipv6": f"{_HEX}::?{_HEX}",
    "card": "[0-9]{4}[ -]?[0-9]{4}",
    "national_id": "-[0-9]{2}-",
    "phone": r"\+[0-9]|[0-9]{3}[.-][0-9]{4}",
    "name": rf"(?:{_NAME_PREFIXES})\.? ",
}


class Mention(NamedTuple):
    """A character span `[start, stop)` in a text. All mentions of an entity share one `value`."""

    start: int
    stop: int
    kind: str
    value: str


MENTION_ARROW_TYPE = pa.struct(
    zip(Mention._fields, [pa.int32(), pa.int32(), pa.string(), pa.string()])
)


def mentions_in(texts: pa.Array) -> list[list[Mention]]:
    """Return the non-overlapping mentions in each text, sorted by position."""
    rows = pc.indices_nonzero(
        pc.match_substring_regex(texts, "|".join(_PREFILTER_PATTERNS.values()))
    )
    candidates = texts.take(rows)
    mentions = [[] for _ in range(len(texts))]
    for kind, prefilter in _PREFILTER_PATTERNS.items():
        for row in rows.filter(
            pc.match_substring_regex(candidates, prefilter)
        ).to_pylist():
            mentions[row] += _find_pattern_mentions(kind, texts[row].as_py())
    return list(map(_remove_overlaps, mentions))


def _find_pattern_mentions(kind: str, text: str) -> list[Mention]:
    if kind == "name":
        return _find_name_mentions(text)
    return [
        Mention(*match.span("value"), kind, value)
        for match in _COMPILED_PATTERNS[kind].finditer(text)
        if (value := _canonicalize(kind, match["value"]))
    ]


def _remove_overlaps(found: list[Mention]) -> list[Mention]:
    mentions, end = [], 0
    for mention in sorted(found, key=lambda mention: mention.start):
        if mention.start >= end:
            mentions.append(mention)
            end = mention.stop
    return mentions


def _canonicalize(kind: str, raw_value: str) -> str | None:
    """Return the canonical form of a mention, or None if it fails validation for its kind."""
    if kind in NUMBER_KINDS:
        value = "".join(filter(str.isalnum, raw_value)).upper()
        return value if kind != "iban" or iban_remainder(value) == 1 else None
    if kind == "birth_date":
        date_format = detect_date_format(raw_value)
        return (
            date_format and datetime.strptime(raw_value, date_format).date().isoformat()
        )
    if kind == "ipv6":
        try:
            return str(ipaddress.IPv6Address(raw_value))
        except ValueError:
            return None
    if kind == "secret":
        return None if raw_value.isalpha() and raw_value[1:].islower() else raw_value
    return raw_value.lower()


def detect_date_format(date_string: str) -> str | None:
    """Return the first format in `DATE_FORMATS` that parses `date_string`, or None."""
    for date_format in DATE_FORMATS:
        with suppress(ValueError):
            datetime.strptime(date_string, date_format)
            return date_format
    return None


def iban_remainder(iban: str) -> int:
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _is_capitalised(word: str) -> bool:
    return word[:2].istitle()


def _find_name_mentions(text: str) -> list[Mention]:
    """Find names introduced by a title or known given name, and their other capitalised uses."""
    kind_by_name = {}
    for prefix, dot, first, second in _PERSON.findall(text):
        if not _is_capitalised(first) or first == prefix or first in TITLES:
            continue
        if prefix not in TITLES:
            if dot:
                continue
            kind_by_name[prefix.lower()] = "name"
        if _is_capitalised(second):
            kind_by_name[first.lower()] = TITLES.get(prefix, "name")
            kind_by_name.setdefault(second.lower(), "name")
        kind_by_name.setdefault(first.lower(), "name")
    return [
        Mention(*word.span(), _GENDER_BY_NAME.get(name, kind_by_name[name]), name)
        for word in (_WORD.finditer(text) if kind_by_name else ())
        if (name := word[0].lower()) in kind_by_name and word[0][0].isupper()
    ]
