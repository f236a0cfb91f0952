"""Column expressions for relabelling, joining and splitting self-reported labels."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from enrichflow.mapping import LabelRules

SEPARATOR = ","


def replace_terms(label: Column, rules: LabelRules) -> Column:
    """Apply literal, case-sensitive substring replacements in sequence.

    A replacement may contain the text it replaces, so this is not idempotent and should be applied
    to raw labels only. Use ``replace_whole_terms`` on values that may already be relabelled.
    """
    if not rules:
        return label
    rule_pairs = F.from_json(F.lit(json.dumps(rules)), "array<array<string>>")
    return F.aggregate(
        rule_pairs, label, lambda acc, rule: F.replace(acc, rule[0], rule[1])
    )


def join_labels(names: Column, rules: LabelRules = ()) -> Column:
    """Apply the rules to an array of labels and join non-null ones in order, or return ``""``."""
    if rules:
        names = F.transform(names, lambda name: replace_terms(name, rules))
    return F.concat_ws(SEPARATOR, names)


def replace_whole_terms(joined_labels: Column, rules: LabelRules) -> Column:
    """Replace the labels in a comma-separated string that exactly match a rule."""
    replacements = F.from_json(F.lit(json.dumps(dict(rules))), "map<string, string>")
    terms = F.transform(
        F.split(joined_labels, SEPARATOR),
        lambda term: F.coalesce(F.try_element_at(replacements, term), term),
    )
    return F.array_join(terms, SEPARATOR)


def get_distinct_terms(joined_labels: Column) -> Column:
    """Return the distinct non-empty labels in a comma-separated string, or ``[""]`` if none."""
    terms = F.array_remove(F.array_distinct(F.split(joined_labels, SEPARATOR)), "")
    return F.when(F.array_size(terms) > 0, terms).otherwise(F.array(F.lit("")))
