"""All names, addresses, numbers and credentials in this file are made up for the tests."""

import ipaddress
import re
import unicodedata
from datetime import datetime

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tallytide.llm import entities, surrogates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    random_text,
)

KEY = b"only for tests"


def extract_mentions(text: str) -> list[tuple[str, str]]:
    (mentions,) = entities.mentions_in(pa.array([text]))
    return [(mention.kind, text[mention.start : mention.stop]) for mention in mentions]


def shape(text: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


def pseudonymize_texts(spark, texts, key=KEY) -> list[str]:
    result_df = surrogates.replace_personal_data(
        make_documents_df(spark, enumerate(texts)), key
    )
    return [row.text for row in result_df.orderBy("doc_id").collect()]


@pytest.mark.parametrize(
    ("kind", "before", "value"),
    [
        ("email", "", "zoë.k7@mail3.example.com"),
        ("phone", "+1 ", "(017) 555-0113"),
        ("phone", "+49", "30 5550 1234"),
        ("phone", "", "202-555-0147"),
        ("ipv4", "", "192.0.2.17"),
        ("ipv6", "", "2001:db8::8a2e:370"),
        ("card", "", "4000 1234 5678 9010"),
        ("card", "", "9000123456789011"),
        ("iban", "", "DE89 3704 0044 0532 0130 00"),
        ("national_id", "", "900-12-3456"),
        ("birth_date", "born on ", "1984-02-29"),
        ("birth_date", "geboren am ", "7.3.1961"),
        ("birth_date", "DOB: ", "23/11/2001"),
        ("street", "", "221 Old Quill Street"),
        ("street", "", "Federkielstraße 12"),
        ("street", "", "8, rue de la Plumette"),
        ("street", "", "Calle Plumilla 40"),
        ("mac", "", "00:00:5E:00:53:af"),
        ("mac", "", "aa-bb-cc-dd-ee-ff"),
        ("secret", 'TOKEN = "', "0123456789ABCDEF0123"),
        ("secret", "ghp_", "NotARealToken1234"),
    ],
)
def test_detects_each_entity_kind(kind, before, value):
    assert extract_mentions(f"See {before}{value}. Then go.") == [(kind, value)]
    assert extract_mentions(f"{before}{value}%%% more") == [(kind, value)]


@pytest.mark.parametrize(
    ("name", "parts"),
    [
        ("John McQuill", ["John", "McQuill"]),
        ("Ms O'Quill", ["Quill"]),
        ("John F. K. Quillfeather", ["John", "Quillfeather"]),
        ("Hans von Federkiel", ["Hans", "Federkiel"]),
        ("Juan Carlos de la Plumilla", ["Juan", "Carlos", "Plumilla"]),
        ("Dr. Anna Quill-McFeather", ["Anna", "Quill", "McFeather"]),
        ("Иван П. Выдумкин", ["Иван", "Выдумкин"]),
    ],
)
def test_detects_names_with_initials_particles_and_inner_capitals(name, parts):
    assert [
        mention_text for _, mention_text in extract_mentions(f"We met {name} there.")
    ] == parts


def test_preserves_compound_name_format(spark):
    text = "Mr McQuill and Ms O'Feather met Herr von Federkiel"
    (result,) = pseudonymize_texts(spark, [text])
    assert shape(result) == shape(text)
    assert not re.search("Quill|Feather|Federkiel", result)


@pytest.mark.parametrize(
    "text",
    [
        "Licensed under version 2.0. Build 1.2.3.4.5 of 2024-01-15 at 10:30:15.",
        "Pi is 3.14159265358979, and 300.1.1.1 is no address. The key: understanding.",
        "Mary had a lamb. Dr. who? Ask Anna. Then leave.",
        "Born 1990-02-30, he walked 12 Miles down Main Street. La rue Plumette est calme.",
        "Juan de vuelta. Frau von nebenan. Ask John ASAP.",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert extract_mentions(text) == []


def test_surrogates_are_valid_for_their_entity_kind():
    for attempt in range(10):
        card = surrogates.generate_surrogate(KEY, "card", "4000123456789010", attempt)
        assert card[0] == "4" and surrogates.luhn_sum(card) % 10 == 0
        iban = surrogates.generate_surrogate(
            KEY, "iban", "DE89370400440532013000", attempt
        )
        assert iban[:2] == "DE" and entities.iban_remainder(iban) == 1
        assert (
            surrogates.generate_surrogate(KEY, "phone", "2025550147", attempt)[0]
            not in "01"
        )
        assert (
            surrogates.generate_surrogate(KEY, "national_id", "900123456", attempt)[0]
            not in "069"
        )
        ipaddress.IPv4Address(
            surrogates.generate_surrogate(KEY, "ipv4", "192.0.2.17", attempt)
        )
        ipaddress.IPv6Address(
            surrogates.generate_surrogate(KEY, "ipv6", "2001:db8::1", attempt)
        )
    local_part = surrogates.generate_surrogate(
        KEY, "email", "用户@example.org"
    ).partition("@")[0]
    assert local_part != "用户" and all(
        unicodedata.name(char).startswith("CJK") for char in local_part
    )


def test_entity_maps_to_same_surrogate_across_formats(spark):
    texts = [
        "kim.lee@corp.example|+1 (202) 555-0147|4000 1234 5678 9010",
        "KIM.LEE@CORP.EXAMPLE|202.555.0147|4000123456789010",
    ]
    results = pseudonymize_texts(spark, texts)
    assert list(map(shape, results)) == list(map(shape, texts))
    assert not set("|".join(results).split("|")) & set("|".join(texts).split("|"))
    first, second = (re.sub(r"\+1|[ ().-]", "", text.lower()) for text in results)
    assert first == second
    assert (
        pseudonymize_texts(spark, texts)
        == results
        != pseudonymize_texts(spark, texts, b"another key")
    )


def test_dates_streets_and_mac_addresses_preserve_format_and_coreference(spark):
    texts = [
        "born 1984-02-29|Federkielstraße 12|aa:bb:cc:00:53:0f|221 Old Quill Street",
        "born 29.02.1984|Federkielstraße 12|AA-BB-CC-00-53-0F|221 Old Quill Street",
    ]
    first, second = (text.split("|") for text in pseudonymize_texts(spark, texts))
    assert not {*first, *second} & set("|".join(texts).split("|"))
    birth_date = datetime.strptime(first[0], "born %Y-%m-%d")
    assert (
        birth_date == datetime.strptime(second[0], "born %d.%m.%Y")
        and 1982 < birth_date.year < 1986
    )
    assert first[1] == second[1] and re.fullmatch(
        "[A-Z][a-z]{8}straße [1-9]{2}", first[1]
    )
    assert re.fullmatch("[0-9a-f:]{17}", first[2])
    assert first[2].upper().replace(":", "-") == second[2]
    assert first[3] == second[3] and shape(first[3]) == shape("221 Old Quill Street")
    assert first[3].endswith(" Street") and "Quill" not in first[3]


def test_prefilters_have_no_false_negatives(chance):
    fragments = [
        "555",
        "0147",
        "4000",
        "12",
        "7",
        "1984",
        "af",
        "DE89",
        "+",
        "(",
        ")",
        "key=",
        "@",
    ]
    texts = [
        "".join(chance.choices([*fragments, *" .-:" * 2], k=14)) for _ in range(3000)
    ]
    for kind, prefilter in entities._PREFILTER_PATTERNS.items():
        prefilter_mask = pc.match_substring_regex(
            pa.array(texts), prefilter
        ).to_pylist()
        assert not any(
            entities._find_pattern_mentions(kind, text)
            for text, matched in zip(texts, prefilter_mask)
            if not matched
        )


def test_names_preserve_gender_script_and_coreference(spark):
    texts = [
        "Anna Quillfeather met John Quillfeather ; Ms Quillfeather ; ANNA",
        "Ольга Выдумкина",
    ]
    latin, cyrillic = (text.split() for text in pseudonymize_texts(spark, texts))
    assert (
        latin[0].lower() in entities.GIVEN_NAMES["female_name"] and latin[0] != "Anna"
    )
    assert latin[3].lower() in entities.GIVEN_NAMES["male_name"] and latin[3] != "John"
    assert (
        latin[1] == latin[4] == latin[7] != "Quillfeather"
        and latin[9] == latin[0].upper()
    )
    assert "".join(latin).isascii() and latin[2] == "met" and latin[6] == "Ms"
    assert cyrillic[0].lower() in entities.GIVEN_NAMES["female_name"]
    assert re.fullmatch("[А-Я][а-я]+ [А-Я][а-я]+ина", " ".join(cyrillic))
    assert "Выдумкина" not in cyrillic


def test_surrogates_in_dense_value_spaces_are_unique_and_exclude_real_values(spark):
    addresses = [
        f"1.{a}.{b}.{c}"
        for a in range(1, 10)
        for b in range(1, 10)
        for c in range(1, 10)
    ]
    names = [name.capitalize() for name in entities.GIVEN_NAMES["female_name"]]
    results = pseudonymize_texts(
        spark, addresses + [f"{name} Quillfeather" for name in names]
    )
    values = [text.split()[0] for text in results]
    assert len(set(values)) == len(values) and not set(values) & {*addresses, *names}
    assert all(ipaddress.IPv4Address(value) for value in values[: len(addresses)])


def test_handles_edge_case_rows(spark, chance):
    long_text = random_text(chance, 40_000)
    rows = (
        [(None, text) for text in EDGE_CASE_TEXTS]
        + [(1, f"{long_text} 192.0.2.17")] * 2
        + [(1, long_text)]
    )
    result_df = surrogates.replace_personal_data(make_documents_df(spark, rows), KEY)
    actual = result_df.collect()
    assert [row.text for row in actual if not row.n_entities] == [
        *EDGE_CASE_TEXTS,
        long_text,
    ]
    first, second = (row for row in actual if row.n_entities)
    assert first == second and first.n_entities == 1
    assert first.text.startswith(long_text) and not first.text.endswith("192.0.2.17")
    assert_extra_columns_preserved(result_df)
