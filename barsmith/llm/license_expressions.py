"""Licence expressions such as ``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0 AND BSD-3-Clause)``."""

import re
from enum import IntEnum
from typing import NamedTuple


class LicenseCategory(IntEnum):
    """Licence categories, ordered from least to most restrictive."""

    PUBLIC_DOMAIN = 0
    PERMISSIVE = 1
    WEAK_COPYLEFT = 2
    COPYLEFT = 3
    RESTRICTED = 4
    UNKNOWN = 5


# Licence families by category. A family's label is also the prefix of its SPDX identifiers.
_FAMILIES_BY_CATEGORY = {
    LicenseCategory.PUBLIC_DOMAIN: "0bsd cc0 unlicense wtfpl",
    LicenseCategory.PERMISSIVE: "apache artistic bsd bsl cc-by isc mit psf zlib",
    LicenseCategory.WEAK_COPYLEFT: "cddl epl lgpl mpl",
    LicenseCategory.COPYLEFT: "agpl cc-by-sa eupl gfdl gpl odbl",
    LicenseCategory.RESTRICTED: "busl cc-by-nc cc-by-nd proprietary sspl",
    LicenseCategory.UNKNOWN: "unknown",
}
CATEGORY_BY_FAMILY = {
    label: category
    for category, labels in _FAMILIES_BY_CATEGORY.items()
    for label in labels.split()
}

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(
    r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)", re.IGNORECASE | re.ASCII
)
_FAMILY_PATTERN = re.compile(
    f"({'|'.join(sorted(CATEGORY_BY_FAMILY, key=len, reverse=True))})(?:$|[-+]|v?[0-9])"
)


class LicenseExpression(NamedTuple):
    """A parsed expression: its source text, its licence families and the least restrictive category it allows."""

    source: str
    labels: frozenset[str]
    terms: LicenseCategory


def parse_expression(text: str, start: int = 0) -> LicenseExpression | None:
    """Parse and evaluate the expression at offset ``start``, returning ``None`` if it is malformed.

    Parsing stops at the end of the line or at the first non-operator after a complete expression. ``OR`` takes the
    less restrictive category and ``AND`` the more restrictive. A ``WITH`` exception reduces copyleft to weak copyleft.
    """
    postfix, stop = _to_postfix(text, start)
    if not postfix:
        return None
    labels: set[str] = set()

    def resolve_category(operand: str | LicenseCategory) -> LicenseCategory:
        if isinstance(operand, LicenseCategory):
            return operand
        label = (
            family_match[1]
            if (family_match := _FAMILY_PATTERN.match(operand))
            else "unknown"
        )
        labels.add(label)
        return CATEGORY_BY_FAMILY[label]

    operands: list[str | LicenseCategory] = []
    for token in postfix:
        if token not in _PRECEDENCE:
            operands.append(token)
            continue
        right, left = operands.pop(), operands.pop()
        if token != "with":
            operands.append(
                (min if token == "or" else max)(
                    resolve_category(left), resolve_category(right)
                )
            )
        elif isinstance(left, str) and isinstance(right, str):
            operands.append(
                LicenseCategory.WEAK_COPYLEFT
                if resolve_category(left) == LicenseCategory.COPYLEFT
                else resolve_category(left)
            )
        else:
            return None
    category = resolve_category(operands.pop())
    return LicenseExpression(text[start:stop].strip(), frozenset(labels), category)


def _to_postfix(text: str, offset: int) -> tuple[list[str], int]:
    """Return the postfix tokens (empty if malformed) and the end offset, using the shunting-yard algorithm."""
    output = []
    operator_stack = []
    depth = 0
    expects_operand = True
    while token_match := _TOKEN_PATTERN.match(text, offset):
        token = token_match[1].lower()
        if expects_operand == (token in _PRECEDENCE or token == ")") or (
            token == ")" and not depth
        ):
            break
        if token == "(":
            operator_stack.append(token)
            depth += 1
        elif token == ")":
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth -= 1
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
        else:
            output.append(token)
        expects_operand = token == "(" or token in _PRECEDENCE
        offset = token_match.end()
    return [] if expects_operand or depth else output + operator_stack[::-1], offset
