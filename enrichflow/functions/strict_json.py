"""Strict JSON parsing built on ``from_json``.

On its own, ``from_json`` is too permissive to validate API responses. It ignores trailing content
after the first object, accepts an object or array in a string field and reformats unquoted numbers,
so that ``1.50`` becomes ``"1.5"``. It also rejects a type mismatch even when a later duplicate key
overrides it with a valid value.

Nearly all inputs take the fast path, a single ``from_json`` call. Only when the result suggests one
of these cases is the input reparsed, level by level, with each token's JSON type preserved.
"""

import operator
import secrets
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from enrichflow.functions.evaluation import let
from enrichflow.schemas import STRING_TYPE, build_schema

# Field names of the envelope that wraps the input. They are random so that no input can spoof them.
_ITEMS, _END, _CORRUPT = (f"_{secrets.token_hex(8)}" for _ in range(3))

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT,
}

_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"?'
_NUMBER_PATTERN = r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*:)"

# Matches from_json's output when it coerces an object, array, huge number, decimal or -0 to string.
_MAYBE_NON_STRING_PATTERN = r'\A(?:[{\["]|-?[0-9]+\.[0-9]|0\z)'


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse a string that is exactly one JSON object matching the schema, or return null.

    Keys are case-sensitive, duplicate keys resolve to the last value and unknown keys are ignored.
    An unquoted number or boolean in a string field is preserved verbatim as a string.
    """

    def null_if_ambiguous(value: Column) -> Column:
        return F.when(_has_ambiguous_type(value, schema), F.lit(None)).otherwise(value)

    tokens = _parse_single_object(_add_type_tags(text), _build_token_schema(schema))
    normalised = let(
        tokens,
        lambda parsed: F.when(parsed.isNotNull(), _serialize_object(parsed, schema)),
    )
    return F.coalesce(
        let(_parse_single_object(text, schema), null_if_ambiguous),
        _parse_single_object(normalised, schema),
    )


def member_types(text: Column) -> Column:
    """Return the ``member`` and ``json_type`` of each top-level key, or null if not a JSON object.

    Values are parsed as strings and their types are inferred from the first character. Any JSON
    string that could be mistaken for another type is first prefixed with ``~``. A closing quote is
    never followed by one of the matched characters, so the prefix cannot change the structure.
    """
    tagged_text = F.regexp_replace(text, r'"(?=[-0-9{\[tf~\\])(?<!\\")', '"~')

    def infer_member_types(members: Column) -> Column:
        names = F.transform(
            F.map_keys(members), lambda name: F.regexp_replace(name, "^~", "")
        )
        types = F.transform(F.map_values(members), _infer_json_type)
        return let(
            F.arrays_zip(names.alias("member"), types.alias("json_type")),
            deduplicate_keep_last,
        )

    def deduplicate_keep_last(entries: Column) -> Column:
        def is_last_occurrence(entry: Column, index: Column) -> Column:
            position_from_end = F.array_position(
                F.reverse(entries["member"]), entry["member"]
            )
            return index + position_from_end == F.array_size(entries)

        return F.filter(entries, is_last_occurrence)

    return let(
        _parse_single_object(tagged_text, MapType(STRING_TYPE, STRING_TYPE)),
        infer_member_types,
    )


def _infer_json_type(value: Column) -> Column:
    first_char = F.substring(value, 1, 1)
    return (
        F.when(value.isNull(), "null")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .when(value.rlike(r'\A(?:[-0-9]|"-?Infinity"\z)'), "number")
        .otherwise("string")
    )


def _parse_single_object(text: Column, schema: StructType | MapType) -> Column:
    """Parse with ``from_json``, returning null on partial results or trailing content.

    The input is wrapped as the first element of an array whose only other element is a sentinel.
    """
    is_struct = isinstance(schema, StructType)
    item_type = (
        StructType([*schema, StructField(_END, STRING_TYPE)]) if is_struct else schema
    )
    envelope = F.concat(F.lit(f'{{"{_ITEMS}":['), text, F.lit(f',{{"{_END}":""}}]}}'))

    def unwrap_envelope(parsed: Column) -> Column:
        item = F.get(parsed[_ITEMS], 0)
        sentinel = F.get(parsed[_ITEMS], 1)
        is_single_object = (F.array_size(parsed[_ITEMS]) == 2) & sentinel[
            _END
        ].isNotNull()
        is_valid = parsed[_CORRUPT].isNull() & is_single_object
        return F.when(is_valid, item.dropFields(_END) if is_struct else item)

    envelope_type = build_schema(
        **{_ITEMS: ArrayType(item_type), _CORRUPT: STRING_TYPE}
    )
    return let(F.from_json(envelope, envelope_type, _OPTIONS), unwrap_envelope)


def _has_ambiguous_type(value: Column, data_type: DataType) -> Column:
    """Check whether any string in a parsed value may have been coerced from another JSON type."""
    if isinstance(data_type, StructType):
        return reduce(
            operator.or_,
            (_has_ambiguous_type(value[f.name], f.dataType) for f in data_type),
        )
    if isinstance(data_type, ArrayType):
        return F.exists(
            value, lambda element: _has_ambiguous_type(element, data_type.elementType)
        )
    return (
        value.rlike(_MAYBE_NON_STRING_PATTERN)
        if isinstance(data_type, StringType)
        else F.lit(False)
    )


def _add_type_tags(text: Column) -> Column:
    """Tag literals by type: string ``"a"`` becomes ``":a"``, number ``1.50`` becomes ``"1.50:"``.

    Parsed as a string, each resulting value is a *token* that retains its type and original text.
    """
    return F.regexp_replace(text, f"(?s){_STRING_PATTERN}|{_NUMBER_PATTERN}", '"$2:$1"')


def _strip_type_tag(token: Column) -> Column:
    return F.when(token.startswith(":"), F.substr(token, F.lit(2))).otherwise(
        F.rtrim(token, F.lit(":"))
    )


def _normalise_token(token: Column, data_type: DataType) -> Column:
    """Serialize a token as JSON that ``from_json`` parses losslessly.

    Each schema field appears once and all string values are quoted. A token of the wrong type
    becomes ``?``, which makes the whole document malformed.
    """
    if isinstance(data_type, StructType):
        tokens = F.from_json(token, _build_token_schema(data_type))
        text = F.when(token.startswith("{"), _serialize_object(tokens, data_type))
    elif isinstance(data_type, ArrayType):
        items = F.transform(
            F.from_json(token, ArrayType(STRING_TYPE)),
            lambda item: _normalise_token(item, data_type.elementType),
        )
        text = F.when(
            token.startswith("["), F.format_string("[%s]", F.array_join(items, ","))
        )
    elif isinstance(data_type, StringType):
        quoted = F.btrim(F.to_json(F.array(_strip_type_tag(token))), F.lit("[]"))
        text = F.when(~token.rlike(r"\A[{\[]"), quoted)
    else:
        text = F.when(~token.rlike(r"\A[:{\[]"), _strip_type_tag(token))
    return F.when(token.isNull(), "null").otherwise(F.coalesce(text, F.lit("?")))


def _build_token_schema(schema: StructType) -> StructType:
    return build_schema(**{f":{name}": STRING_TYPE for name in schema.names})


def _serialize_object(tokens: Column, schema: StructType) -> Column:
    members = [
        F.concat(
            F.lit(f'"{f.name}":'), _normalise_token(tokens[f":{f.name}"], f.dataType)
        )
        for f in schema
    ]
    return F.format_string("{%s}", F.concat_ws(",", *members))
