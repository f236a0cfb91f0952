"""Column expressions for building API request paths and ``expand`` parameters."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# API path prefix for a person, and the API's name for the CRM's native id type.
PEOPLE_PATH = "people/"
NATIVE_ID_TYPE = "vanid"

# Sections requested when a lookup does not specify any.
DEFAULT_SECTIONS = (
    "contribution_history",
    "addresses",
    "phones",
    "emails",
    "codes",
    "custom_fields",
    "external_ids",
    "preferences",
    "recorded_addresses",
    "reported_demographics",
    "suppressions",
    "cases",
    "custom_properties",
    "districts",
    "election_records",
    "membership_statuses",
    "notes",
    "organization_roles",
    "disclosure_field_values",
)

# Database code for voter-file mode, and the sections that are unavailable in that mode.
VOTER_FILE_MODE = 0
CRM_ONLY_SECTIONS = ("codes", "contribution_history", "organization_roles")

# Sections required by the sync, mapped to the document columns that each one populates.
SYNC_SECTIONS = {
    "reported_demographics": ("selfreportedraces", "selfreportedgenders"),
    "custom_fields": ("customfields",),
}

# The same sections, formatted for the API's expand parameter.
SYNC_EXPAND = "reportedDemographics,customFields"


def is_native_id_type(id_type: Column) -> Column:
    """Check whether a lookup uses the CRM's native id rather than an external id."""
    return id_type.isNull() | (id_type == NATIVE_ID_TYPE)


def parse_native_id(id_text: Column) -> Column:
    """Parse a string of 1 to 18 digits as a contact id, returning null for anything else."""
    return F.when(id_text.rlike(r"\A[0-9]{1,18}\z"), id_text.try_cast("bigint"))


def build_person_path(person_id: Column, id_type: Column) -> Column:
    """Build ``people/42`` for a native id or ``people/dwid:D42`` for an external id.

    Returns null if the id is null.
    """
    id_prefix = F.when(is_native_id_type(id_type), "").otherwise(
        F.concat(id_type, F.lit(":"))
    )
    return F.concat(F.lit(PEOPLE_PATH), id_prefix, person_id.cast("string"))


def build_expand_parameter(sections: Column, db_code: Column) -> Column:
    """Build a comma-separated, camelCase section list. Null ``sections`` selects the defaults."""
    requested_sections = F.coalesce(sections, F.lit(list(DEFAULT_SECTIONS)))
    available_sections = F.when(
        db_code == VOTER_FILE_MODE,
        F.filter(requested_sections, lambda name: ~name.isin(*CRM_ONLY_SECTIONS)),
    ).otherwise(requested_sections)
    return F.array_join(F.transform(available_sections, _to_camel_case), ",")


def _to_camel_case(name: Column) -> Column:
    def capitalise_unless_first(word: Column, index: Column) -> Column:
        capitalised = F.concat(
            F.upper(F.left(word, F.lit(1))), F.lower(F.substr(word, F.lit(2)))
        )
        return F.when(index == 0, word).otherwise(capitalised)

    return F.array_join(F.transform(F.split(name, "_"), capitalise_unless_first), "")
