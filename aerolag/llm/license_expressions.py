"""Parser for SPDX licence expressions such as ``(MIT OR GPL-2.0+ WITH Classpath-exception-2.0) AND CC-BY-4.0``."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import NamedTuple

# Permissiveness of each licence family, from 0 (no reuse allowed) to 1 (no conditions that affect training).
# This is a default policy, not legal advice.
PERMISSIVENESS_SCORES = {
    "0bsd": 1.0,
    "agpl": 0.3,
    "all-rights-reserved": 0.0,
    "apache": 1.0,
    "bsd": 1.0,
    "cc-by": 0.9,
    "cc-by-nc": 0.1,
    "cc-by-nd": 0.2,
    "cc-by-sa": 0.6,
    "cc0": 1.0,
    "epl": 0.7,
    "gpl": 0.4,
    "isc": 1.0,
    "lgpl": 0.6,
    "mit": 1.0,
    "mpl": 0.7,
    "unlicense": 1.0,
    "zlib": 1.0,
}
UNKNOWN_PERMISSIVENESS = 0.5

# A WITH exception waives some licence conditions, so it raises the score by this fraction of the gap to 1.
_EXCEPTION_BONUS = 0.25
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(r"[ \t]*([()]|[a-z0-9]+(?:[.:-][a-z0-9]+)*\+?)")


class LicenseTerms(NamedTuple):
    """The licence labels in an expression and its permissiveness score (``freedom``)."""

    labels: frozenset[str]
    freedom: float


def spdx_id_to_label(identifier: str) -> str:
    """Normalize an SPDX identifier to a label: ``GPL-3.0-or-later`` to ``gpl-3``, ``CC-BY-NC-4.0`` to ``cc-by-nc``."""
    label = re.sub(r"(\.0)?(\+|-only|-or-later)?$", "", identifier.lower())
    return re.sub(r"-[\d.]+$", "", label) if label.startswith("cc") else label


def get_permissiveness(label: str, policy: Mapping[str, float]) -> float:
    """Return the policy's score for the label, falling back to its longest matching hyphen-delimited prefix."""
    families = [
        family for family in policy if label == family or label.startswith(f"{family}-")
    ]
    return policy[max(families, key=len)] if families else UNKNOWN_PERMISSIVENESS


def evaluate_expression(
    text: str, policy: Mapping[str, float], start: int = 0
) -> LicenseTerms | None:
    """Evaluate the expression at offset ``start`` of a lowercase text, or return None if it names no licence.

    ``AND`` takes the minimum score and ``OR`` the maximum; ``WITH`` has the highest precedence and raises the score of
    its licence. Parsing stops at the first invalid token. Unclosed parentheses are closed there, and a trailing
    operator is ignored.
    """
    operands: list[tuple[list[str], float]] = []
    for token in _to_postfix(_tokenize(text, start)):
        if token not in _PRECEDENCE:
            operands.append(
                (
                    [spdx_id_to_label(token)],
                    get_permissiveness(spdx_id_to_label(token), policy),
                )
            )
            continue
        (right_labels, right_score), (labels, left_score) = (
            operands.pop(),
            operands.pop(),
        )
        if token == "with":
            operands.append((labels, left_score + _EXCEPTION_BONUS * (1 - left_score)))
        else:
            labels.extend(right_labels)
            operands.append(
                (
                    labels,
                    (
                        min(left_score, right_score)
                        if token == "and"
                        else max(left_score, right_score)
                    ),
                )
            )
    return LicenseTerms(frozenset(operands[0][0]), operands[0][1]) if operands else None


def _tokenize(text: str, position: int) -> list[str]:
    """Return the longest token sequence that alternates operands and operators and ends with an operand."""
    tokens = []
    valid_length = 0
    depth = 0
    expects_operand = True
    while match := _TOKEN_PATTERN.match(text, position):
        token, position = match[1], match.end()
        must_follow_operand = token in _PRECEDENCE or token == ")"
        depth += (token == "(") - (token == ")")
        if must_follow_operand == expects_operand or depth < 0:
            break
        tokens.append(token)
        expects_operand = token in _PRECEDENCE or token == "("
        if not expects_operand:
            valid_length = len(tokens)
    return tokens[:valid_length]


def _to_postfix(tokens: list[str]) -> list[str]:
    """Convert infix tokens to postfix order with Dijkstra's shunting-yard algorithm."""
    output, operator_stack = [], []
    for token in tokens:
        if token == "(":
            operator_stack.append(token)
        elif token == ")":
            while (top := operator_stack.pop()) != "(":
                output.append(top)
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
        else:
            output.append(token)
    return output + [token for token in reversed(operator_stack) if token != "("]
