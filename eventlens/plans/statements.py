"""Infer the output modes a single-view query supports from Spark's analyzed plan.

Both checks are conservative and return False for unrecognized plans.
"""

import re

from pyspark.sql import DataFrame

STATELESS_OPERATORS_PATTERN = r"(?:(?:Project|Filter|Generate|SubqueryAlias) )*"


def supports_append_mode(df: DataFrame) -> bool:
    """Return whether new rows in the view can only append rows to the result."""
    return bool(
        re.fullmatch(f"{STATELESS_OPERATORS_PATTERN}View", _get_operator_chain(df))
    )


def supports_update_mode(df: DataFrame) -> bool:
    """Return whether the query is a single streamable aggregation that never drops a group."""
    return bool(
        re.fullmatch(
            f"(?:Project )*Aggregate {STATELESS_OPERATORS_PATTERN}View",
            _get_operator_chain(df),
        )
    )


def _get_operator_chain(df: DataFrame) -> str:
    """Return operator names from the plan root to the view or the first non-simple node.

    A simple node has one child, no subqueries and no distinct aggregates.
    """
    node = df._jdf.queryExecution().analyzed()
    operators = []
    while True:
        operators.append(node.nodeName())
        is_unary = node.children().size() == 1 and node.subqueries().isEmpty()
        if (
            operators[-1] == "View"
            or not is_unary
            or "(distinct " in node.expressions().toString()
        ):
            return " ".join(operators)
        node = node.children().head()
