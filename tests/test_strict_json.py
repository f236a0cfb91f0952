"""Test strict JSON parsing against Python's json module. All malformed inputs are synthetic."""

import json
import random
import re

from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from enrichflow.functions.strict_json import member_types, parse_object
from enrichflow.schemas import ID_TYPE, PERSON_SCHEMA, STRING_TYPE, build_schema
from tests.support import evaluate_expression

SCALARS = [
    *(
        "null",
        "true",
        "false",
        "0",
        "-0",
        "7",
        "-12",
        "1.50",
        "1e0",
        "2E+3",
        "1e999",
        "-0.0",
    ),
    *("9223372036854775807", "9223372036854775808", "[]", "{}", '[1,"a"]', '{"id":1}'),
    *map(
        json.dumps,
        ["", "7", "1.50", "{a]", "[]", ":", "a:", 'say "1": 2.0', "\\", "é🌱\n"],
    ),
    *map(json.dumps, ["true", "null", "~", '"~t', '"Infinity"', "?", "%s"]),
]


class RawJsonNumber(str):
    """A JSON number that preserves its original text."""


def parse_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            text,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def convert_to_type(value, data_type):
    if value is None:
        return None
    if isinstance(data_type, StructType) and isinstance(value, dict):
        return Row(
            **{
                f.name: convert_to_type(value.get(f.name), f.dataType)
                for f in data_type
            }
        )
    if isinstance(data_type, ArrayType) and isinstance(value, list):
        return [convert_to_type(item, data_type.elementType) for item in value]
    if isinstance(data_type, LongType) and isinstance(value, RawJsonNumber):
        if re.fullmatch(r"-?\d+", value) and -(2**63) <= int(value) < 2**63:
            return int(value)
    if data_type == STRING_TYPE and isinstance(value, (str, bool)):
        return json.dumps(value) if isinstance(value, bool) else str(value)
    raise TypeError(value)


def expected_document(text):
    try:
        return convert_to_type(parse_json_object(text), PERSON_SCHEMA)
    except TypeError:
        return None


def expected_field_types(text):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        RawJsonNumber: "number",
        bool: "boolean",
    }
    members = parse_json_object(text)
    if members is None:
        return None
    return sorted(
        (name, type_names.get(type(value), "null")) for name, value in members.items()
    )


def sorted_member_types(text):
    return F.array_sort(member_types(text))


def escape_first_char(text):
    return f"\\u{ord(text[0]):04x}{text[1:]}"


def random_json(rng, data_type):
    if rng.random() < 0.04:
        return rng.choice(SCALARS)
    if isinstance(data_type, ArrayType):
        items = (
            random_json(rng, data_type.elementType) for _ in range(rng.randint(0, 2))
        )
        return f"[{','.join(items)}]"
    if not isinstance(data_type, StructType):
        return str(rng.randint(-3, 30)) if data_type == ID_TYPE else rng.choice(SCALARS)
    members = []
    for field in rng.choices(data_type.fields, k=rng.randint(0, len(data_type) + 1)):
        edge_case_names = [
            escape_first_char(field.name),
            field.name.upper(),
            "~t",
            '1\\"2',
            "",
        ]
        name = rng.choice([field.name] * 9 + edge_case_names)
        colon = rng.choice([":", " : "])
        members.append(f'"{name}"{colon}{random_json(rng, field.dataType)}')
    return "{" + rng.choice([",", ",\n\t"]).join(members) + "}"


def random_texts(count=4000):
    rng = random.Random(1)
    for _ in range(count):
        text = random_json(rng, PERSON_SCHEMA)
        if rng.random() < 0.25:
            position = rng.randint(0, len(text))
            corruption = rng.choice(
                ["", '"', ",", "}", "]", "'", "0", "NaN", " x", ",{}", "\\"]
            )
            text = (
                text[:position]
                + corruption
                + text[position + rng.choice([0, 1, 999]) :]
            )
        yield text


def test_handles_edge_cases_misparsed_by_from_json(spark):
    cases = {
        '{"id":1,"name":1.50}': (1, "1.50"),
        '{"id":-0,"name":-0}': (0, "-0"),
        '{"id":"x","id":2}': (2, None),
        '{"id":1,"name":"{a}"}': (1, "{a}"),
        '{"id":1,"name":{"a":1}}': None,
        '{"id":1} trailing': None,
        '{"id":1},{"id":2}': None,
        '{"id":1}],"other":[1': None,
        "{'id':1}": None,
        None: None,
    }
    schema = build_schema(id=ID_TYPE, name=STRING_TYPE)
    parsed = evaluate_expression(
        spark, lambda text: parse_object(text, schema), list(cases)
    )
    assert dict(zip(cases, parsed)) == cases


def test_second_parsing_pass_does_not_truncate_long_strings(spark):
    name = '{"quoted" \\ 1.50 🌱\n' * 100_000
    text = json.dumps({"id": 1, "name": name})
    schema = build_schema(id=ID_TYPE, name=STRING_TYPE)
    parsed = evaluate_expression(
        spark, lambda value: parse_object(value, schema), [text, text[:-9]]
    )
    assert parsed == [(1, name), None]


def test_parse_object_matches_python_on_random_documents(spark):
    texts = list(random_texts())
    parsed = evaluate_expression(
        spark, lambda text: parse_object(text, PERSON_SCHEMA), texts
    )
    assert 0.3 < sum(document is None for document in parsed) / len(texts) < 0.7
    for text, document in zip(texts, parsed):
        assert document == expected_document(text), text


def test_member_types_match_python_on_random_documents(spark):
    texts = list(random_texts())
    for text, members in zip(
        texts, evaluate_expression(spark, sorted_member_types, texts)
    ):
        assert members == expected_field_types(text), text


def test_member_types_handle_escaped_strings_and_duplicate_keys(spark):
    texts = [f'{{"a":"{escape_first_char(text)}"}}' for text in ("true", "{", "1", "~")]
    texts += [
        f'{{"{name}":1,"{escape_first_char(name)}":"x"}}' for name in ("a", "t", "~")
    ]
    assert evaluate_expression(spark, sorted_member_types, texts) == [
        expected_field_types(text) for text in texts
    ]


def test_rejects_json_injection_into_envelope(spark):
    payloads = [
        '{"vanId":1},{"_strict_end":"x"}',
        '{"vanId":1}],"_strict_items":[{"vanId":2}',
        '{"vanId":1},{"vanId":2}',
        '{"vanId":1},{}]}',
    ]
    assert evaluate_expression(
        spark, lambda text: parse_object(text, PERSON_SCHEMA), payloads
    ) == [None] * len(payloads)
    assert evaluate_expression(spark, member_types, payloads) == [None] * len(payloads)
