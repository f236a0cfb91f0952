"""Evaluate SPDX license expressions such as ``(MIT OR GPL-2.0 WITH Classpath-exception-2.0)``."""

import re
from enum import IntEnum
from typing import NamedTuple


class RestrictionLevel(IntEnum):
    """How much a license restricts reuse, ordered from least to most restrictive."""

    PUBLIC_DOMAIN = 0
    PERMISSIVE = 1
    WEAK_COPYLEFT = 2
    COPYLEFT = 3
    RESTRICTED = 4
    UNKNOWN = 5


# Restriction level of each license family, keyed by SPDX identifier prefix.
LICENSE_FAMILIES = {
    "cc0": RestrictionLevel.PUBLIC_DOMAIN,
    "unlicense": RestrictionLevel.PUBLIC_DOMAIN,
    "apache": RestrictionLevel.PERMISSIVE,
    "bsd": RestrictionLevel.PERMISSIVE,
    "cc-by": RestrictionLevel.PERMISSIVE,
    "isc": RestrictionLevel.PERMISSIVE,
    "mit": RestrictionLevel.PERMISSIVE,
    "zlib": RestrictionLevel.PERMISSIVE,
    "epl": RestrictionLevel.WEAK_COPYLEFT,
    "lgpl": RestrictionLevel.WEAK_COPYLEFT,
    "mpl": RestrictionLevel.WEAK_COPYLEFT,
    "agpl": RestrictionLevel.COPYLEFT,
    "cc-by-sa": RestrictionLevel.COPYLEFT,
    "gfdl": RestrictionLevel.COPYLEFT,
    "gpl": RestrictionLevel.COPYLEFT,
    "cc-by-nc": RestrictionLevel.RESTRICTED,
    "cc-by-nd": RestrictionLevel.RESTRICTED,
    "proprietary": RestrictionLevel.RESTRICTED,
}

# SPDX identifier prefixes of the exceptions that allow other code to link to a copyleft work.
LINKING_EXCEPTIONS = ("classpath-exception", "gcc-exception", "linux-syscall-note")

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(
    rb"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?)"
)


class LicenseResult(NamedTuple):
    """The license ``families`` in an expression and the least restrictive ``terms`` that satisfy it."""

    families: frozenset[str]
    terms: RestrictionLevel


def evaluate_expression(text: bytes, start: int = 0) -> LicenseResult | None:
    """Evaluate the expression beginning at offset ``start``, or return None if it is malformed.

    Operators are case-insensitive; WITH has the highest precedence and OR the lowest. OR takes the
    less restrictive operand and AND the more restrictive one. Parsing stops at the end of the line
    or at the first token that cannot continue the expression.
    """
    postfix = _to_postfix(text, start)
    if postfix is None:
        return None
    stack: list[str | LicenseResult] = []
    for token in postfix:
        if token not in _PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        if token != "with":
            stack.append(
                _apply_operator(_resolve_operand(left), _resolve_operand(right), token)
            )
        elif isinstance(left, str) and isinstance(right, str):
            stack.append(_apply_exception(_resolve_operand(left), right))
        else:
            return None
    return _resolve_operand(stack.pop())


def _to_postfix(text: bytes, position: int) -> list[str] | None:
    """Return the expression's tokens in postfix order (shunting-yard), or None if it is malformed."""
    output = []
    operator_stack = []
    expects_operand = True
    while match := _TOKEN_PATTERN.match(text, position):
        token = match[1].decode().lower()
        position = match.end()
        if expects_operand != (token not in _PRECEDENCE and token != ")"):
            break
        if token == "(":
            operator_stack.append(token)
        elif expects_operand:
            output.append(token)
            expects_operand = False
        else:
            while operator_stack and _PRECEDENCE.get(
                operator_stack[-1], 0
            ) >= _PRECEDENCE.get(token, 1):
                output.append(operator_stack.pop())
            if token != ")":
                operator_stack.append(token)
                expects_operand = True
            elif operator_stack:
                operator_stack.pop()
            else:
                break
    return (
        None
        if expects_operand or "(" in operator_stack
        else output + operator_stack[::-1]
    )


def _resolve_operand(operand: str | LicenseResult) -> LicenseResult:
    if isinstance(operand, LicenseResult):
        return operand
    candidates = (
        family
        for family in LICENSE_FAMILIES
        if f"{operand.rstrip('+')}-".startswith(f"{family}-")
    )
    family = max(candidates, key=len, default="other")
    return LicenseResult(
        frozenset([family]), LICENSE_FAMILIES.get(family, RestrictionLevel.UNKNOWN)
    )


def _apply_operator(
    left: LicenseResult, right: LicenseResult, operator: str
) -> LicenseResult:
    select_level = min if operator == "or" else max
    return LicenseResult(
        left.families | right.families, select_level(left.terms, right.terms)
    )


def _apply_exception(base_license: LicenseResult, exception: str) -> LicenseResult:
    exception_applies = (
        base_license.terms == RestrictionLevel.COPYLEFT
        and exception.startswith(LINKING_EXCEPTIONS)
    )
    return (
        base_license._replace(terms=RestrictionLevel.WEAK_COPYLEFT)
        if exception_applies
        else base_license
    )
