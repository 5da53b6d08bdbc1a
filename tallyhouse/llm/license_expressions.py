"""Licence expressions such as ``(MIT OR Apache-2.0) AND GPL-2.0 WITH Classpath-exception-2.0``."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from typing import NamedTuple

# Licence categories, ordered from least to most permissive.
LICENSE_CATEGORIES = (
    "reserved",
    "unknown",
    "no-derivatives",
    "non-commercial",
    "copyleft",
    "weak-copyleft",
    "permissive",
)
COPYLEFT = LICENSE_CATEGORIES.index("copyleft")
WEAK_COPYLEFT = LICENSE_CATEGORIES.index("weak-copyleft")

PRECEDENCE = {"or": 1, "and": 2, "with": 3}

# Exceptions that allow other works to link against copyleft code.
LINKING_EXCEPTIONS = (
    "classpath-exception",
    "gcc-exception",
    "llvm-exception",
    "linux-syscall-note",
)

SUFFIX_PATTERN = re.compile(r"(\.0)?(\+|-only|-or-later)?$")
VERSION_PATTERN = re.compile(r"-[\d.]+$")


class LicenseExpression(NamedTuple):
    """An evaluated expression: canonical text, outermost operator precedence, and ``LICENSE_CATEGORIES`` index."""

    text: str
    precedence: int
    freedom: int


def normalise_license_id(identifier: str, category_by_label: Mapping[str, str]) -> str:
    """Normalise an SPDX identifier to a label, e.g. ``Apache-2.0`` to ``apache-2``.

    The version is dropped if only the licence family is in ``category_by_label``, e.g. ``CC-BY-4.0`` to ``cc-by``.
    """
    label = SUFFIX_PATTERN.sub("", identifier.lower(), 1)
    return (
        family
        if label not in category_by_label
        and (family := VERSION_PATTERN.sub("", label)) in category_by_label
        else label
    )


def to_postfix(tokens: Iterable[str]) -> list[str]:
    """Convert the longest valid prefix of lowercase tokens to postfix using the shunting-yard algorithm.

    WITH binds tighter than AND, and AND tighter than OR. Trailing text, such as prose or a comment terminator, is
    ignored. Return an empty list if no prefix is a complete expression.
    """
    output: list[str] = []
    operator_stack: list[str] = []
    valid_length, pending_operators = 0, []
    depth, expects_operand = 0, True
    for token in tokens:
        if (
            expects_operand == (token in PRECEDENCE or token == ")")
            or token == ")"
            and not depth
        ):
            break
        if token == "(":
            operator_stack.append(token)
            depth += 1
        elif token == ")":
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth -= 1
        elif token in PRECEDENCE:
            while (
                operator_stack
                and PRECEDENCE.get(operator_stack[-1], 0) >= PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
        else:
            output.append(token)
        expects_operand = token == "(" or token in PRECEDENCE
        if not depth and not expects_operand:
            valid_length = len(output)
            pending_operators = operator_stack[::-1]
    return output[:valid_length] + pending_operators


def evaluate_postfix(
    tokens: Iterable[str], category_by_label: Mapping[str, str]
) -> LicenseExpression:
    """Evaluate a postfix licence expression.

    OR takes the more permissive category and AND the more restrictive. A linking exception turns copyleft into weak
    copyleft.
    """
    stack: list[LicenseExpression] = []
    for token in tokens:
        if token not in PRECEDENCE:
            stack.append(
                LicenseExpression(
                    token,
                    len(PRECEDENCE) + 1,
                    LICENSE_CATEGORIES.index(category_by_label.get(token, "unknown")),
                )
            )
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            exception_applies = left.freedom == COPYLEFT and right.text.startswith(
                LINKING_EXCEPTIONS
            )
            category_rank = WEAK_COPYLEFT if exception_applies else left.freedom
        else:
            category_rank = (max if token == "or" else min)(left.freedom, right.freedom)
        operands = (
            expr.text if expr.precedence >= PRECEDENCE[token] else f"({expr.text})"
            for expr in (left, right)
        )
        stack.append(
            LicenseExpression(
                f" {token.upper()} ".join(operands), PRECEDENCE[token], category_rank
            )
        )
    return stack.pop()
