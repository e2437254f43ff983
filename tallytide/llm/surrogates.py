"""Format-preserving pseudonymisation of personal data (PII).

Each surrogate is derived from a keyed hash of the entity, so it cannot be traced back without the
key. It preserves the kind, format, script and a name's gender, and has valid check digits for its
kind. Collisions are resolved across the corpus: all mentions of an entity map to one surrogate
regardless of formatting, no two entities share one, and none equals a real value in the corpus.
"""

from __future__ import annotations

import hmac
import re
import string
import unicodedata
from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from tallytide.llm import batches, entities
from tallytide.llm.staging import Stage, join_annotations, staging, unique_column_name
from tallytide.workspace import pin

_MENTIONS_SCHEMA = "array<struct<start: int, stop: int, kind: string, value: string>>"
# Classes of interchangeable characters: digits, then vowels and consonants by script.
_CHAR_CLASSES = (
    string.digits,
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "аеиоу",
    "бвгдзклмнпрстфх",
    "αεηιουω",
    "βγδθκλμνπρστφχ",
)
# Surname suffixes that indicate gender.
_NAME_SUFFIXES = (
    "dóttir",
    "ová",
    "ska",
    "ski",
    "son",
    "ев",
    "ева",
    "ин",
    "ина",
    "ов",
    "ова",
    "ская",
    "ский",
    "ης",
    "ος",
    "ου",
)
_STREET_WORDS = (
    *entities.STREET_SUFFIXES,
    *entities.STREET_PREFIXES,
    *entities.PARTICLES,
)
# Matches the address parts to preserve, and the house number.
_ADDRESS_PARTS = re.compile(
    rf"(\b(?:{'|'.join(_STREET_WORDS)})\b|(?:{'|'.join(entities.STREET_ENDINGS)})\b|[0-9]+)",
    re.I,
)
_MAX_SHIFT_YEARS = 800
_LISTED_NAME_ATTEMPTS = 2
_SAME_LENGTH_ATTEMPTS = 6


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in `text` with surrogates and add `n_entities`, the number of mentions replaced.

    Texts without PII, including null and empty ones, pass through unchanged and are not shuffled.
    Ids are ignored, and duplicate rows are rewritten identically. The result is deterministic for a
    given key and corpus.
    """
    mentions_col = unique_column_name(docs, "mentions")
    row_id_col = unique_column_name(docs, "row")

    def find_mentions(texts: pa.Array) -> pa.Array:
        return pa.array(
            entities.mentions_in(texts), pa.list_(entities.MENTION_ARROW_TYPE)
        )

    def has_mentions(texts: pa.Array) -> pa.Array:
        return pa.array(map(bool, entities.mentions_in(texts)), pa.bool_())

    text = batches.sanitized_text()
    has_pii = batches.make_text_udf(has_mentions, "boolean")(text)
    with staging(docs.sparkSession) as stage:
        pii_docs = pin(
            docs.filter(has_pii).withColumn(row_id_col, monotonically_increasing_id())
        )
        mentions = inline(batches.make_text_udf(find_mentions, _MENTIONS_SCHEMA)(text))
        mentions = stage(pii_docs.select(col(row_id_col).alias("key"), mentions))
        resolved = mentions.drop("kind").join(
            assign_surrogates(mentions, key, stage), "value"
        )
        mention = struct("start", "stop", "kind", "surrogate")
        sorted_mentions = sort_array(collect_list(mention)).alias(mentions_col)
        mentions_by_row = pin(resolved.groupBy("key").agg(sorted_mentions))

    rewritten = join_annotations(
        pii_docs, col(row_id_col), mentions_by_row
    ).withColumns(
        {
            "text": batches.make_text_udf(_rewrite, "string")(text, mentions_col),
            "n_entities": size(mentions_col),
        }
    )
    unchanged = docs.filter(~has_pii).withColumn("n_entities", lit(0))
    return unchanged.union(rewritten.drop(row_id_col, mentions_col))


def assign_surrogates(mentions: DataFrame, key: bytes, stage: Stage) -> DataFrame:
    """Return each distinct `value` with its `kind` and a unique `surrogate`, retrying collisions."""
    pending = stage(mentions.groupBy("value").agg(F.min("kind").alias("kind")))
    reserved = pending.select(col("value").alias("surrogate"))
    assignments = []
    for attempt in count():
        candidates = pending.withColumn("surrogate", _surrogate_candidate(key, attempt))
        grouped = candidates.join(reserved, "surrogate", "anti").groupBy("surrogate")
        accepted = grouped.agg(F.min(struct("value", "kind")).alias("first"))
        accepted = stage(accepted.select("first.*", "surrogate"))
        assignments.append(accepted)
        reserved = reserved.union(accepted.select("surrogate"))
        pending = stage(pending.join(accepted, "value", "anti"))
        if pending.isEmpty():
            return reduce(DataFrame.union, assignments)


def _surrogate_candidate(key: bytes, attempt: int) -> Column:
    def generate_candidates(values: pa.Array, kinds: pa.Array) -> pa.Array:
        pairs = zip(kinds.to_pylist(), values.to_pylist())
        return pa.array(
            [generate_surrogate(key, kind, value, attempt) for kind, value in pairs],
            pa.string(),
        )

    return batches.make_text_udf(generate_candidates, "string")("value", "kind")


class _KeyedRandom:
    """A deterministic, HMAC-based random generator seeded by a key and a message."""

    def __init__(self, key: bytes, message: str):
        self._seed = hmac.digest(key, message.encode(), "sha256")
        self._turns = count()

    def choice(self, options: Sequence):
        digest = hmac.digest(self._seed, next(self._turns).to_bytes(8), "sha256")
        return options[int.from_bytes(digest) % len(options)]

    def alike(self, text: str) -> str:
        """Randomise letters and digits, preserving script, case, character class and punctuation."""
        sampled = [
            self.choice(_similar_characters(character.lower()[0])) for character in text
        ]
        return "".join(
            new.upper() if old.isupper() else new for old, new in zip(text, sampled)
        )

    def among(self, text: str, *alphabets: str) -> str:
        """Resample each character from the first alphabet that contains it, if there is one."""
        return "".join(
            self.choice(
                next(
                    (alphabet for alphabet in alphabets if character in alphabet),
                    character,
                )
            )
            for character in text
        )


def _similar_characters(character: str) -> Sequence[str]:
    if not character.isalnum():
        return character
    base = unicodedata.normalize("NFD", character)[0]
    for char_class in _CHAR_CLASSES:
        if base in char_class:
            return char_class

    def classify(char: str) -> tuple[str, str]:
        return unicodedata.name(char, "").partition(" ")[0], unicodedata.category(char)

    start = ord(character) & ~0x7F
    return [
        char
        for char in map(chr, range(start, start + 0x80))
        if classify(char) == classify(character)
    ]


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """Generate a candidate surrogate. Later attempts are longer to avoid exhausting a format."""
    rng = _KeyedRandom(key, f"{attempt}:{value}")
    extra_length = max(attempt - _SAME_LENGTH_ATTEMPTS + 1, 0)
    if kind in entities.NAME_KINDS:
        return _generate_name(rng, kind, value, attempt, extra_length)
    if kind == "birth_date":
        max_days = 365 * min(2**attempt, _MAX_SHIFT_YEARS)
        return str(
            date.fromisoformat(value)
            + timedelta(rng.choice(range(-max_days, max_days)))
        )
    if kind == "street":
        return _generate_address(rng, value, extra_length)
    if kind == "email":
        local_part, _, domain = value.rpartition("@")
        host, _, tld = domain.rpartition(".")
        local_part = rng.alike(local_part + "0" * extra_length)
        return f"{local_part}@{_KeyedRandom(key, domain).alike(host)}.{tld}"
    if kind == "ipv4" and extra_length <= _SAME_LENGTH_ATTEMPTS:
        octet_ranges = {1: range(1, 10), 2: range(10, 100), 3: range(100, 256)}
        octets = [
            range(256) if extra_length else octet_ranges[len(octet)]
            for octet in value.split(".")
        ]
        return ".".join(str(rng.choice(options)) for options in octets)
    if kind in ("ipv4", "ipv6"):
        return rng.among(
            ":".join(["ffff"] * 8) if extra_length else value, "123456789abcdef"
        )

    value += "0" * extra_length
    if kind == "secret":
        letters = (
            "abcdef" if set(value) <= set(string.hexdigits) else string.ascii_lowercase
        )
        return rng.among(value, string.digits, letters, letters.upper())
    if kind == "iban":
        account = rng.alike(value[4:])
        return f"{value[:2]}{98 - entities.iban_remainder(value[:2] + '00' + account):02}{account}"
    if kind == "card":
        payload = value[0] + rng.alike(value[1:-1])
        return f"{payload}{-luhn_sum(payload + '0') % 10}"
    if kind == "mac":
        # Preserve the second digit, which holds the multicast and locally administered bits.
        digits = rng.among(value, "0123456789ABCDEF")
        return digits[0] + value[1] + digits[2:]
    if kind == "national_id":
        # Valid SSNs never start with 666 or 9, or contain an all-zero group.
        return rng.choice("1234578") + "".join(
            rng.choice("123456789") for _ in value[1:]
        )
    # Preserve a leading 0 or 1 in a phone number, since it is a dialling prefix.
    return rng.among(value[0], "23456789") + rng.alike(value[1:])


def _generate_address(rng: _KeyedRandom, address: str, extra_length: int) -> str:
    """Generate a synthetic house number and street name, preserving the street type."""
    parts = _ADDRESS_PARTS.split(
        f"{address}/{'1' * extra_length}" if extra_length else address
    )
    parts[::2] = map(rng.alike, parts[::2])
    parts[1::2] = [rng.among(part, "123456789") for part in parts[1::2]]
    return "".join(parts)


def luhn_sum(digits: str) -> int:
    return sum(
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(digits[::-1])
    )


def _generate_name(
    rng: _KeyedRandom, kind: str, name: str, attempt: int, extra_length: int
) -> str:
    """Pick a known name of the same gender and script, or generate one with a matching suffix."""

    def get_script(word: str) -> str:
        return unicodedata.name(word[0], "").partition(" ")[0]

    known_names = [
        other
        for other in entities.GIVEN_NAMES.get(kind, ())
        if get_script(other) == get_script(name)
    ]
    if known_names:
        name = rng.choice(known_names)
        if attempt < _LISTED_NAME_ATTEMPTS:
            return name
    suffixes = [name[-2:]] if known_names else filter(name[1:].endswith, _NAME_SUFFIXES)
    suffix = max(suffixes, key=len, default="")
    return rng.alike(name[:2] * extra_length + name.removesuffix(suffix)) + suffix


def _rewrite(texts: pa.Array, mentions: pa.Array) -> pa.Array:
    rewritten = []
    for text, text_mentions in zip(texts.to_pylist(), mentions.to_pylist()):
        parts, end = [], 0
        for mention in text_mentions:
            original = text[mention["start"] : mention["stop"]]
            parts += text[end : mention["start"]], _match_mention_format(
                original, mention
            )
            end = mention["stop"]
        rewritten.append("".join(parts) + text[end:])
    return pa.array(rewritten, pa.string())


def _match_mention_format(original: str, mention: dict) -> str:
    """Format a surrogate to match the separators and case of the original mention."""
    kind = mention["kind"]
    surrogate = mention["surrogate"]
    if kind in entities.NUMBER_KINDS:
        characters = iter(surrogate)
        formatted = "".join(
            next(characters) if old.isalnum() else old for old in original
        )
        formatted += "".join(characters)
        return formatted.lower() if original.islower() else formatted
    if kind == "birth_date":
        return date.fromisoformat(surrogate).strftime(
            entities.detect_date_format(original)
        )
    if kind == "secret":
        return surrogate
    if original.isupper():
        return surrogate.upper()
    upper_positions = {i for i, character in enumerate(original) if character.isupper()}
    return "".join(
        new.upper() if i in upper_positions else new for i, new in enumerate(surrogate)
    )
