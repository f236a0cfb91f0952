"""Schemas for the tables and the API's person document."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID_TYPE = LongType()
INT_TYPE = IntegerType()
STRING_TYPE = StringType()
TIMESTAMP_TYPE = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a ``StructType`` of nullable columns in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


HISTORY_COLUMNS = (
    "vanid",
    "dob",
    "race",
    "gender",
    "class",
    "hub",
    "hub_role",
    "secondary_hub_role",
    "active",
    "date_updated",
    "other_hub_role",
)

# Contact attributes: every history column except the id and the sync date.
ATTRIBUTES = tuple(
    name for name in HISTORY_COLUMNS if name not in ("vanid", "date_updated")
)

HISTORY_SCHEMA = build_schema(
    vanid=ID_TYPE, **dict.fromkeys(HISTORY_COLUMNS[1:], STRING_TYPE)
)

BASIC_HISTORY_SCHEMA = build_schema(
    vanid=ID_TYPE,
    dob=STRING_TYPE,
    race=STRING_TYPE,
    active=STRING_TYPE,
    date_updated=STRING_TYPE,
)

ERRORS_SCHEMA = build_schema(vanid=ID_TYPE, error=STRING_TYPE)

# The contact export columns used for change detection.
EDITS_SCHEMA = build_schema(vanid=ID_TYPE, datemodified=TIMESTAMP_TYPE)

# The API response for a requested id.
ANSWERS_SCHEMA = build_schema(
    vanid=ID_TYPE, status=INT_TYPE, payload=STRING_TYPE, error=STRING_TYPE
)

# An archived response. It may be delivered more than once, always as an exact duplicate.
RESPONSES_SCHEMA = build_schema(
    response_id=ID_TYPE,
    vanid=ID_TYPE,
    fetched_at=TIMESTAMP_TYPE,
    status=INT_TYPE,
    elapsed_ms=INT_TYPE,
    payload=STRING_TYPE,
    error=STRING_TYPE,
)

# Response metadata, without the body.
CALLS_SCHEMA = build_schema(
    response_id=ID_TYPE, vanid=ID_TYPE, fetched_at=TIMESTAMP_TYPE, status=INT_TYPE
)

# The person document fields that the sync reads, named as in the API's JSON.
PERSON_SCHEMA = build_schema(
    vanId=ID_TYPE,
    dateOfBirth=STRING_TYPE,
    selfReportedRaces=ArrayType(build_schema(reportedRaceName=STRING_TYPE)),
    selfReportedGenders=ArrayType(build_schema(reportedGenderName=STRING_TYPE)),
    customFields=ArrayType(
        build_schema(
            customFieldId=ID_TYPE,
            assignedValue=STRING_TYPE,
            customField=build_schema(
                availableValues=ArrayType(build_schema(id=ID_TYPE, name=STRING_TYPE))
            ),
        )
    ),
)


def _lowercase_field_names(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return build_schema(
            **{f.name.lower(): _lowercase_field_names(f.dataType) for f in data_type}
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_lowercase_field_names(data_type.elementType))
    return data_type


# The person document as a typed table row, with lowercase field names.
DOCUMENTS_SCHEMA = _lowercase_field_names(PERSON_SCHEMA)
