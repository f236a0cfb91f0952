"""Per-installation configuration: custom field to column mappings and label replacement rules."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from enrichflow.schemas import HISTORY_COLUMNS, ID_TYPE, STRING_TYPE, build_schema

# Pairs of literal text and its replacement, applied in order.
LabelRules = tuple[tuple[str, str], ...]


class CustomField(NamedTuple):
    """A custom field mapped to a column: the option name if ``decoded``, else the raw value."""

    column: str
    field_id: int
    decoded: bool = True


class ColumnNames(NamedTuple):
    """An installation's column names for the contact ID, modification timestamp and sync date."""

    vanid: str = "vanid"
    datemodified: str = "datemodified"
    date_updated: str = "date_updated"

    def to_standard(self, df: DataFrame) -> DataFrame:
        """Rename the installation's columns to the standard names used by the jobs."""
        return df.withColumnsRenamed(dict(zip(self, self._fields)))

    def from_standard(self, df: DataFrame) -> DataFrame:
        """Rename the standard columns back to the installation's names."""
        return df.withColumnsRenamed(self._asdict())


# Maps the CRM's race names to the organisation's preferred labels.
DEFAULT_RACE_LABEL_RULES: LabelRules = (
    ("Asian", "Asian/Asian American"),
    ("Black or African American", "Black/African American"),
    ("Caucasian or White", "Caucasian/White"),
    ("Hispanic", "Latino/Latina/Latinx"),
    ("Native American", "Native American/First Nations/Alaska Native"),
)

# The history table's custom columns and their CRM field IDs.
STANDARD_FIELDS = (
    CustomField("class", 19),
    CustomField("hub", 12),
    CustomField("hub_role", 7),
    CustomField("secondary_hub_role", 8),
    CustomField("active", 6, decoded=False),
    CustomField("other_hub_role", 9),
)

_FIXED_COLUMNS = ("vanid", "dob", "race", "gender", "date_updated")

# Internal columns that jobs use alongside the mapped columns.
_RESERVED_COLUMNS = (
    *("requested_id", "answer", "status", "outcome", "error", "verdict"),
    *("response_id", "fetched_at", "day", "day_no", "deleted", "last_sync", "load_id"),
    *("request_id", "resolved_id", "problem", "result"),
)


@dataclass(frozen=True)
class ProfileMapping:
    """Mapping from a person document to a history row. Defaults to the standard history table."""

    fields: tuple[CustomField, ...] = STANDARD_FIELDS
    race_rules: LabelRules = DEFAULT_RACE_LABEL_RULES
    gender_rules: LabelRules = ()

    def __post_init__(self) -> None:
        used_names = {*_FIXED_COLUMNS, *_RESERVED_COLUMNS}
        for column, *_ in self.fields:
            if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", column):
                raise ValueError(
                    f"The column name {column!r} must be letters, digits and _"
                )
            if column.lower() in used_names:
                raise ValueError(f"The column name {column!r} is already taken")
            used_names.add(column.lower())

    @property
    def columns(self) -> list[str]:
        """The output column names: standard columns in table order, then any additional ones."""
        mapped = [*_FIXED_COLUMNS, *(field.column for field in self.fields)]
        standard = [name for name in HISTORY_COLUMNS if name in mapped]
        return standard + [name for name in mapped if name not in standard]

    @property
    def schema(self) -> StructType:
        """The history table schema for this mapping."""
        return build_schema(
            **{
                name: ID_TYPE if name == "vanid" else STRING_TYPE
                for name in self.columns
            }
        )

    @classmethod
    def from_json(cls, text: str) -> ProfileMapping:
        """Parse a JSON object keyed by this class's attributes. Missing keys use the defaults."""
        config = json.loads(text)
        if "fields" in config:
            config["fields"] = tuple(CustomField(**field) for field in config["fields"])
        for name in config.keys() & {"race_rules", "gender_rules"}:
            config[name] = tuple((old, new) for old, new in config[name])
        return cls(**config)

    def with_rule_table(
        self, rules_df: DataFrame, max_rules: int = 10_000
    ) -> ProfileMapping:
        """Return a copy of this mapping with the race and gender rules loaded from a table.

        The table has ``rule_no``, ``applies_to``, ``old_text`` and ``new_text``. Rules with a null
        or empty ``old_text``, or a null ``new_text``, are skipped. Rules are inlined into the query
        plan, so a table with more than ``max_rules`` raises ``ValueError`` rather than being
        truncated. Increase the limit if needed.
        """
        valid_rules_df = rules_df.filter(
            F.col("applies_to").isin("race", "gender")
            & (F.col("old_text") != "")
            & F.col("new_text").isNotNull()
        )
        rules = valid_rules_df.orderBy("rule_no").take(max_rules + 1)
        if len(rules) > max_rules:
            raise ValueError(f"The rule table has more than {max_rules} rules")

        def get_rules(attribute: str) -> LabelRules:
            return tuple(
                (r.old_text, r.new_text) for r in rules if r.applies_to == attribute
            )

        return ProfileMapping(self.fields, get_rules("race"), get_rules("gender"))


STANDARD_MAPPING = ProfileMapping()
