"""Tests for configuring custom fields and label rules in a profile mapping."""

import pytest

from enrichflow.mapping import (
    STANDARD_FIELDS,
    STANDARD_MAPPING,
    CustomField,
    ProfileMapping,
)
from enrichflow.schemas import HISTORY_SCHEMA, HISTORY_COLUMNS

RULES_SCHEMA = "rule_no bigint, applies_to string, old_text string, new_text string"


def test_extra_fields_are_appended_after_standard_columns():
    assert STANDARD_MAPPING.schema == HISTORY_SCHEMA
    extended_mapping = ProfileMapping((CustomField("training", 23), *STANDARD_FIELDS))
    assert extended_mapping.columns == [*HISTORY_COLUMNS, "training"]


@pytest.mark.parametrize("column", ["hub", "Race", "outcome", "two words", "a.b"])
def test_rejects_invalid_column_name(column):
    with pytest.raises(ValueError, match="(?i)column"):
        ProfileMapping((*STANDARD_FIELDS, CustomField(column, 99)))


def test_from_json_overrides_only_specified_keys():
    config_json = """{"fields": [{"column": "notes", "field_id": 25, "decoded": false}],
        "gender_rules": [["a", "b"]]}"""
    expected = ProfileMapping(
        (CustomField("notes", 25, False),), gender_rules=(("a", "b"),)
    )
    assert ProfileMapping.from_json(config_json) == expected


def test_rule_table_is_sorted_and_invalid_rules_are_skipped(spark):
    rules = {2: ("b", ""), 1: ("a", "b"), 3: ("", "x"), 4: ("c", None)}
    rows = [(rule_no, "race", *rule) for rule_no, rule in rules.items()]
    mapping = STANDARD_MAPPING.with_rule_table(
        spark.createDataFrame(rows, RULES_SCHEMA)
    )
    assert (mapping.race_rules, mapping.gender_rules) == ((("a", "b"), ("b", "")), ())


def test_oversized_rule_table_is_rejected_not_truncated(spark):
    rules_df = spark.createDataFrame(
        [(n, "race", "a", "b") for n in range(3)], RULES_SCHEMA
    )
    with pytest.raises(ValueError, match="more than 2"):
        STANDARD_MAPPING.with_rule_table(rules_df, max_rules=2)
    assert len(STANDARD_MAPPING.with_rule_table(rules_df, max_rules=3).race_rules) == 3
