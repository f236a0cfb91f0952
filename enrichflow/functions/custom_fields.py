"""Column expressions for extracting and decoding a document's custom fields.

A document has an array of *entries*. Each entry has a field id and an assigned value. An entry for
a coded field also has its own list of *options*, and its value references one of them by id.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from enrichflow.mapping import CustomField


def get_field_entries(custom_fields: Column, field_id: int | Column) -> Column:
    """Return the entries for one field, in document order."""
    return F.filter(custom_fields, lambda entry: entry["customfieldid"] == field_id)


def group_entries_by_field(custom_fields: Column) -> Column:
    """Group entries into one array per distinct non-null field id."""
    field_ids = F.array_distinct(F.array_compact(custom_fields["customfieldid"]))
    return F.transform(
        field_ids, lambda field_id: get_field_entries(custom_fields, field_id)
    )


def get_entry_options(entry: Column) -> Column:
    """Return an entry's array of options."""
    return entry["customfield"]["availablevalues"]


def parse_entry_code(entry: Column) -> Column:
    """Parse an entry's value as a 64-bit integer, allowing a sign and surrounding spaces."""
    value = entry["assignedvalue"]
    return F.when(value.rlike(r"\A *+[+-]?[0-9]++ *\z"), value.try_cast("bigint"))


def get_raw_value(entries: Column) -> Column:
    """Return the first entry's value without decoding it."""
    return F.get(entries, 0)["assignedvalue"]


def decode_value(entries: Column) -> Column:
    """Return the name of the last option selected by any of the entries.

    A single malformed entry makes the whole field null, since the other entries may be stale.
    """
    is_malformed = F.exists(
        entries,
        lambda entry: parse_entry_code(entry).isNull() | _has_invalid_options(entry),
    )
    return F.when(~is_malformed, _get_selected_option(entries)["name"])


def extract_field_value(custom_fields: Column, field: CustomField) -> Column:
    """Extract a mapped field's decoded or raw value, aliased to its column name."""
    entries = get_field_entries(custom_fields, field.field_id)
    return (decode_value(entries) if field.decoded else get_raw_value(entries)).alias(
        field.column
    )


def get_decode_failure_reason(entries: Column) -> Column:
    """Return the reason ``decode_value`` is null for these entries, or null if it succeeds."""
    selected_option = _get_selected_option(entries)
    return (
        F.when(F.get(entries, 0).isNull(), "absent")
        .when(
            F.exists(entries, lambda entry: entry["assignedvalue"].isNull()),
            "unassigned",
        )
        .when(
            F.exists(entries, lambda entry: parse_entry_code(entry).isNull()),
            "bad_code",
        )
        .when(F.exists(entries, _has_invalid_options), "bad_options")
        .when(selected_option.isNull(), "unknown_code")
        .when(selected_option["name"].isNull(), "unnamed")
    )


def _has_invalid_options(entry: Column) -> Column:
    return F.coalesce(
        F.exists(get_entry_options(entry), lambda option: option.isNull()), F.lit(True)
    )


def _get_selected_option(entries: Column) -> Column:
    """Return the last matching option. Assumes the entry values are valid integers."""

    def find_last_match(entry: Column) -> Column:
        options = get_entry_options(entry)
        code = entry["assignedvalue"].try_cast("bigint")
        position_from_end = F.array_position(F.reverse(options["id"]), code).cast("int")
        # With no match the position is 0, so the index is out of bounds and the result is null.
        return F.get(options, F.array_size(options) - position_from_end)

    return F.try_element_at(
        F.array_compact(F.transform(entries, find_last_match)), F.lit(-1)
    )
