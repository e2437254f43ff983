"""Test JSON decoding against a strict parser, using synthetic and often deliberately malformed bodies."""

import json

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import inline

from tallytide.functions import payloads
from tallytide.operators.decoding import explode_payloads
from tests.rows import INT64_MAX, collect_multiset, make_df, collect_tuples

INVALID = object()

STANDALONE_JSON_VALUES = [
    '""',
    '"7"',
    "7",
    "-0",
    "7.0",
    "7e0",
    "1" * 20,
    "true",
    "[]",
    '{"a": 1, "a": 2}',
]

BODIES = [
    *(
        None,
        "",
        " ",
        "[",
        "[1,]",
        "[,1]",
        "[01]",
        "[1.]",
        "[+1]",
        "[NaN]",
        "[Infinity]",
        "[tru]",
    ),
    *(
        "[1] x",
        "[1]]",
        "[1][2]",
        "[1],[2]",
        "[1],[2]]",
        "1,2",
        "﻿[1]",
        "[/* c */]",
        '["a]',
    ),
    *("[{'ts': 1}]", "[{ts: 1}]", '["a\tb"]', '["\\x"]', '["\\"]', '[{"ts": 1,}]'),
    *(
        '[]],"parts":[[{}]',
        '[{}],[{"_seal": 1}]]}',
        "[{}]]} [",
        '[{"ts": nul}]',
        '[{"x": [tru]}]',
    ),
    *("null", "true", "7", '"[]"', "{}", '{"ts": 1, "group_name": "a", "cnt": 1}'),
    *("[]", " \n[ ]\t", '[null, 3, "x", [], [{"ts": 1}], {}]', '["{\\"ts\\": 1}"]'),
    '[{"ts": "1", "group_name": 7, "cnt": 1.0}, {"ts": 1e3, "group_name": null, "cnt": -0}]',
    f'[{{"ts": {INT64_MAX}, "cnt": {INT64_MAX + 1}}}, {{"ts": {-INT64_MAX - 1}, "cnt": 1e999}}]',
    '[{"TS": 1, "meta": {"cnt": 2}, "group_name": {"a": "b"}, "cnt": [3]}]',
    '[{"\\u0074s": 1, "group_name": " \\u0433\\n\\"\\\\ \\ud83d\\udce6", "cnt": true}]',
    '[{"group_name": ""}, {"group_name": "~"}, {"~ts": 1, "group_name": "null"}]',
    '[{"ts": 1, "ts": 2, "cnt": 3, "cnt": "x", "group_name": "a", "group_name": null}]',
    *[
        f'[{{"{name}": {value}}}]'
        for name in ("ts", "group_name")
        for value in STANDALONE_JSON_VALUES
    ],
    json.dumps([{"group_name": '\\"' * 50_000, "cnt": 1}]),
]


def parse_strict_json(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(body, parse_constant=reject_constant)
    except (ValueError, TypeError):
        return INVALID


def reference_facts(body):
    def int64_or_none(value):
        return (
            value
            if type(value) is int and -INT64_MAX - 1 <= value <= INT64_MAX
            else None
        )

    elements = parse_strict_json(body)
    for index, element in enumerate(elements if isinstance(elements, list) else []):
        fields = element if isinstance(element, dict) else {}
        group_name = fields.get("group_name")
        group_name = group_name if isinstance(group_name, str) else None
        yield index, int64_or_none(fields.get("ts")), group_name, int64_or_none(
            fields.get("cnt")
        )


def assert_decoded_strictly(spark, bodies):
    df = make_df(spark, enumerate(bodies), "id int, body string")
    assert collect_multiset(
        df.select("id", payloads.is_json(), payloads.is_json_array())
    ) == collect_multiset(
        (
            n,
            parse_strict_json(body) is not INVALID,
            isinstance(parse_strict_json(body), list),
        )
        for n, body in enumerate(bodies)
    )
    assert collect_multiset(explode_payloads(df)) == collect_multiset(
        (n, *fact) for n, body in enumerate(bodies) for fact in reference_facts(body)
    )


def test_edge_case_bodies_match_strict_parser(spark):
    assert_decoded_strictly(spark, BODIES)


TEXT_STRATEGY = st.text('ab~"\\\n {}[],:7é📦', max_size=6)
SCALAR_STRATEGY = (
    st.none()
    | st.booleans()
    | st.integers(-(2**64), 2**64)
    | st.floats()
    | TEXT_STRATEGY
)
FIELD_NAME_STRATEGY = st.sampled_from(["ts", "group_name", "cnt"]) | TEXT_STRATEGY
JSON_VALUE_STRATEGY = st.recursive(
    SCALAR_STRATEGY,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(FIELD_NAME_STRATEGY, children),
    max_leaves=4,
)


@st.composite
def damaged_bodies(draw):
    elements = draw(
        st.lists(
            st.dictionaries(FIELD_NAME_STRATEGY, JSON_VALUE_STRATEGY)
            | JSON_VALUE_STRATEGY,
            max_size=4,
        )
    )
    body = json.dumps(
        elements, ensure_ascii=False, indent=draw(st.sampled_from([None, 1]))
    )
    positions = range(len(body))
    return [
        body,
        *(body[:n] for n in positions),
        *(body[:n] + body[n + 1 :] for n in positions),
    ]


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(damaged_bodies(), min_size=10, max_size=20))
def test_truncations_and_character_deletions_match_strict_parser(
    spark, variants_per_body
):
    assert_decoded_strictly(
        spark, [body for variants in variants_per_body for body in variants]
    )


def test_detects_field_types_and_keeps_last_value_for_duplicate_keys(spark):
    body = """[{"a": 1, "a": "1", "b": 1.0, "c": 1e2, "d": 1e999, "e": 100000000000000000000000000,
                "f": null, "g": false, "h": [], "i": {"a": 1}, "j": "true", "": -3}]"""
    fields_df = (
        make_df(spark, [(body,)], "body string")
        .select(inline(payloads.object_entries(payloads.array_elements()[0])))
        .select(payloads.as_string("key"), payloads.json_type("value"))
    )
    assert sorted(collect_tuples(fields_df)) == [
        *[
            ("", "integer"),
            ("a", "string"),
            ("b", "number"),
            ("c", "number"),
            ("d", "number"),
        ],
        *[
            ("e", "integer"),
            ("f", "null"),
            ("g", "boolean"),
            ("h", "array"),
            ("i", "object"),
        ],
        ("j", "string"),
    ]
