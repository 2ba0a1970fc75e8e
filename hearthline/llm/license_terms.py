"""Licence categories and evaluation of SPDX expressions using AND, OR and WITH."""

import re
from enum import IntEnum
from typing import NamedTuple


class LicenseCategory(IntEnum):
    """Licence categories, ordered from most restrictive to most permissive."""

    RESERVED = 0
    UNKNOWN = 1
    RESTRICTED = 2
    COPYLEFT = 3
    WEAK_COPYLEFT = 4
    PERMISSIVE = 5
    PUBLIC_DOMAIN = 6


# Licence families, keyed by SPDX identifier prefix.
LICENSE_FAMILIES = {
    "0bsd": LicenseCategory.PUBLIC_DOMAIN,
    "agpl": LicenseCategory.COPYLEFT,
    "apache": LicenseCategory.PERMISSIVE,
    "bsd": LicenseCategory.PERMISSIVE,
    "cc-by": LicenseCategory.PERMISSIVE,
    "cc-by-nc": LicenseCategory.RESTRICTED,
    "cc-by-nd": LicenseCategory.RESTRICTED,
    "cc-by-sa": LicenseCategory.COPYLEFT,
    "cc0": LicenseCategory.PUBLIC_DOMAIN,
    "epl": LicenseCategory.WEAK_COPYLEFT,
    "gfdl": LicenseCategory.COPYLEFT,
    "gpl": LicenseCategory.COPYLEFT,
    "isc": LicenseCategory.PERMISSIVE,
    "lgpl": LicenseCategory.WEAK_COPYLEFT,
    "mit": LicenseCategory.PERMISSIVE,
    "mpl": LicenseCategory.WEAK_COPYLEFT,
    "proprietary": LicenseCategory.RESERVED,
    "unlicense": LicenseCategory.PUBLIC_DOMAIN,
    "zlib": LicenseCategory.PERMISSIVE,
}

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(r"(?P<name>[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)|\S")
_FAMILY_PATTERN = re.compile(
    f"({'|'.join(sorted(LICENSE_FAMILIES, key=len, reverse=True))})(?:[-+]|$)"
)


class LicenseGrant(NamedTuple):
    """The most permissive terms an expression allows, and all licence families it references."""

    terms: LicenseCategory
    families: frozenset[str]


def get_license_family(identifier: str) -> str:
    """Return the family of a lower-case identifier such as ``gpl-2.0-only``, or ``unknown``."""
    match = _FAMILY_PATTERN.match(identifier)
    return match[1] if match else "unknown"


def evaluate_spdx_expression(expression: str) -> LicenseGrant:
    """Evaluate the SPDX expression at the start of a string; raise ``ValueError`` if malformed.

    OR takes the more permissive terms and AND the more restrictive. WITH adds an exception to a
    single licence, which turns copyleft into weak copyleft.
    """
    stack: list[str | LicenseGrant] = []
    for token in to_postfix(expression):
        if token not in _PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        if token != "with":
            left, right = _to_grant(left), _to_grant(right)
            combine = max if token == "or" else min
            stack.append(
                LicenseGrant(
                    combine(left.terms, right.terms), left.families | right.families
                )
            )
        elif isinstance(left, str) and isinstance(right, str):
            terms, families = _to_grant(left)
            stack.append(
                LicenseGrant(
                    (
                        LicenseCategory.WEAK_COPYLEFT
                        if terms == LicenseCategory.COPYLEFT
                        else terms
                    ),
                    families,
                )
            )
        else:
            raise ValueError("WITH joins one licence and one exception")
    return _to_grant(stack.pop())


def to_postfix(expression: str) -> list[str]:
    """Convert an expression to lower-case postfix tokens with Dijkstra's shunting-yard algorithm.

    Parsing stops at the first token that cannot continue the expression, such as a comment
    terminator.
    """
    output = []
    operator_stack = []
    depth = 0
    expects_operand = True
    for match in _TOKEN_PATTERN.finditer(expression.lower()):
        token = match[0]
        if expects_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif expects_operand and match["name"] and token not in _PRECEDENCE:
            output.append(token)
            expects_operand = False
        elif not expects_operand and token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and depth:
            output += iter(operator_stack.pop, "(")
            depth -= 1
        else:
            break
    if expects_operand or depth:
        raise ValueError("Incomplete licence expression")
    return output + operator_stack[::-1]


def _to_grant(operand: str | LicenseGrant) -> LicenseGrant:
    if isinstance(operand, LicenseGrant):
        return operand
    family = get_license_family(operand)
    return LicenseGrant(
        LICENSE_FAMILIES.get(family, LicenseCategory.UNKNOWN), frozenset([family])
    )
