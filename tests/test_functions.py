"""Unit tests for column functions using hand-picked inputs."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from enrichflow.functions import custom_fields, dates, labels, requests, statuses
from enrichflow.mapping import DEFAULT_RACE_LABEL_RULES, CustomField
from enrichflow.schemas import DOCUMENTS_SCHEMA
from tests.support import parse_timestamp, evaluate_expression

CUSTOM_FIELDS_TYPE = DOCUMENTS_SCHEMA["customfields"].dataType.simpleString()
OPTIONS = [(1, "A"), (2, "B")]


def assert_expression_results(spark, expression, cases, data_type="string"):
    cases = list(cases.items() if isinstance(cases, dict) else cases)
    values = [value for value, _ in cases]
    assert (
        list(zip(values, evaluate_expression(spark, expression, values, data_type)))
        == cases
    )


def make_custom_field(value, options=OPTIONS, field_id=12):
    return (field_id, value, (options,))


DECODING_CASES = [
    ([make_custom_field("2")], "B", None),
    ([make_custom_field(" 02 ")], "B", None),
    ([make_custom_field("+2")], "B", None),
    ([make_custom_field("0" * 30 + "2")], "B", None),
    (
        [
            None,
            make_custom_field("x", field_id=7),
            make_custom_field("x", field_id=None),
            make_custom_field("1"),
        ],
        "A",
        None,
    ),
    ([make_custom_field("1", [(1, "A"), (1, "Z")])], "Z", None),
    ([make_custom_field("1"), make_custom_field("2")], "B", None),
    ([make_custom_field("1"), make_custom_field("9")], "A", None),
    ([make_custom_field("1", [(None, "N"), (1, "A"), (None, "N")])], "A", None),
    (None, None, "absent"),
    ([], None, "absent"),
    ([make_custom_field("1"), make_custom_field(None)], None, "unassigned"),
    *(
        ([make_custom_field("1"), make_custom_field(code)], None, "bad_code")
        for code in ("2.0", "1_0", "", "2\n", "\t2")
    ),
    ([make_custom_field("9" * 20)], None, "bad_code"),
    ([make_custom_field("٢")], None, "bad_code"),
    ([make_custom_field("1", None)], None, "bad_options"),
    ([(12, "1", None)], None, "bad_options"),
    ([make_custom_field("1", [(1, "A"), None])], None, "bad_options"),
    ([make_custom_field("9")], None, "unknown_code"),
    ([make_custom_field("1", [])], None, "unknown_code"),
    ([make_custom_field("1"), make_custom_field("1", [(1, None)])], None, "unnamed"),
]


def test_coded_field_returns_last_match_unless_an_entry_is_invalid(spark):
    def extract_hub(fields):
        return custom_fields.extract_field_value(fields, CustomField("hub", 12))

    assert_expression_results(
        spark,
        extract_hub,
        [(fields, label) for fields, label, _ in DECODING_CASES],
        CUSTOM_FIELDS_TYPE,
    )


def test_every_null_label_has_a_failure_reason(spark):
    def get_failure_reason(fields):
        return custom_fields.get_decode_failure_reason(
            custom_fields.get_field_entries(fields, 12)
        )

    assert_expression_results(
        spark,
        get_failure_reason,
        [(fields, reason) for fields, _, reason in DECODING_CASES],
        CUSTOM_FIELDS_TYPE,
    )


def test_raw_field_returns_first_value_even_if_null(spark):
    def extract_raw_value(fields):
        return custom_fields.extract_field_value(
            fields, CustomField("flag", 12, decoded=False)
        )

    cases = [
        ([make_custom_field("no"), make_custom_field("yes")], "no"),
        ([make_custom_field(None), make_custom_field("yes")], None),
        ([], None),
    ]
    assert_expression_results(spark, extract_raw_value, cases, CUSTOM_FIELDS_TYPE)


def test_default_label_rules_replace_substrings_case_sensitively(spark):
    cases = {
        "Hispanic": "Latino/Latina/Latinx",
        "South Asian": "South Asian/Asian American",
        "Asian/Asian American": "Asian/Asian American/Asian/Asian American American",
        "asian": "asian",
        None: None,
    }
    assert_expression_results(
        spark,
        lambda label: labels.replace_terms(label, DEFAULT_RACE_LABEL_RULES),
        cases,
    )


def test_label_rules_are_literal_and_applied_sequentially(spark):
    rules = (("a.c", "$0\\"), ("$0", "🌈x"), ("x", ""))
    assert_expression_results(
        spark,
        lambda label: labels.replace_terms(label, rules),
        {"abc": "abc", "a.c": "🌈\\"},
    )


def test_join_labels_preserves_order_duplicates_and_empty_strings(spark):
    cases = [(["b", None, "", "b"], "b,,b"), ([None], ""), ([], ""), (None, "")]
    assert_expression_results(spark, labels.join_labels, cases, "array<string>")


def test_replace_whole_terms_is_idempotent(spark):
    def replace_twice(race):
        first_pass = labels.replace_whole_terms(race, DEFAULT_RACE_LABEL_RULES)
        return labels.replace_whole_terms(first_pass, DEFAULT_RACE_LABEL_RULES)

    cases = {
        "Asian,,East Asian,": "Asian/Asian American,,East Asian,",
        "": "",
        None: None,
    }
    assert_expression_results(spark, replace_twice, cases)


def test_sync_date_parses_only_valid_dates_in_exact_format(spark):
    invalid_dates = [
        "02/30/2021",
        "2/03/2021",
        "02/03/2021 ",
        "02/03/2021\n",
        "2021-02-03",
        "",
    ]
    cases = {
        "02/29/2020": date(2020, 2, 29),
        **dict.fromkeys([*invalid_dates, "01/01/0000", None]),
    }
    assert_expression_results(spark, dates.sync_date, cases)
    assert_expression_results(
        spark, dates.sync_stamp, {date(2021, 3, 5): "03/05/2021"}, "date"
    )


def test_birth_dates_are_truncated_without_validation_and_parsed_strictly(spark):
    assert_expression_results(
        spark, dates.date_prefix, {"1990-13-15T00:00:00Z": "1990-13-15", "1990": "1990"}
    )
    invalid_cases = dict.fromkeys(
        ["1990", "1990-1-15", "1990-02-30", " 1990-01-15", "0000-01-01"]
    )
    assert_expression_results(
        spark, dates.iso_date, {"0001-01-01": date(1, 1, 1), **invalid_cases}
    )


def test_age_counts_completed_years(spark):
    cases = {date(2000, 2, 28): 21, date(2000, 2, 29): 20, date(2021, 2, 28): 0}
    assert_expression_results(
        spark,
        lambda dob: dates.age_in_years(dob, F.lit(date(2021, 2, 28))),
        cases,
        "date",
    )


def test_time_buckets_ignore_dst_transition(spark):
    timestamps = [
        parse_timestamp(f"2021-03-14 {hour:02}:59:59.999999") for hour in range(5)
    ]
    buckets = evaluate_expression(
        spark, lambda ts: dates.time_bucket(ts, 3600), timestamps, "timestamp_ntz"
    )
    assert [bucket - buckets[0] for bucket in buckets] == [0, 1, 2, 3, 4]


def test_person_path_includes_id_type_unless_native(spark):
    cases = {
        None: "people/42",
        "vanid": "people/42",
        "VANID": "people/VANID:42",
        "": "people/:42",
    }
    assert_expression_results(
        spark, lambda id_type: requests.build_person_path(F.lit(42), id_type), cases
    )


@pytest.mark.parametrize(
    ("db_code", "expected"),
    [(0, "Codes,,aBC"), (1, "codes,Codes,,aBC"), (None, "codes,Codes,,aBC")],
)
def test_voter_file_mode_drops_unsupported_sections(spark, db_code, expected):
    def build_expand(sections):
        return requests.build_expand_parameter(sections, F.lit(db_code))

    cases = [
        (["codes", "Codes", None, "", "a__b_c_"], expected),
        (list(requests.SYNC_SECTIONS), requests.SYNC_EXPAND),
        ([], ""),
    ]
    assert_expression_results(spark, build_expand, cases, "array<string>")


def test_error_messages_are_truncated_by_character_and_parsed_for_status(spark):
    assert_expression_results(
        spark, statuses.truncate_error, {"🌱" * 1200: "🌱" * 999, None: None}
    )
    no_status_cases = dict.fromkeys(["5030 x", "503", "\n503 ", None], 0)
    assert_expression_results(
        spark, statuses.message_status, {"503 x": 503, **no_status_cases}
    )
