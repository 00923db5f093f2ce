"""Code tables of the trip records and the SQL that decodes them."""

from __future__ import annotations

from collections.abc import Mapping

# Label given to any code that a table does not list, and to a missing code.
UNKNOWN_LABEL = "Unknown"

# Meter vendor codes and their labels.
VENDORS: dict[int, str] = {
    1: "Creative Mobile Technologies",
    2: "VeriFone Inc.",
}

# Payment type codes and their labels.
PAYMENT_TYPES: dict[int, str] = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# Rate codes and their labels.
RATE_CODES: dict[int, str] = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}


def decode_sql(code: str, table: Mapping[int, str], default: str = UNKNOWN_LABEL) -> str:
    """The label of column ``code``, ``default`` for other codes and NULL, as a SQL CASE expression."""

    def quote(text: str) -> str:
        return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

    whens = " ".join(f"WHEN {key} THEN {quote(label)}" for key, label in table.items())
    return f"CASE {code} {whens} ELSE {quote(default)} END"
