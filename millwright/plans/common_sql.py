"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from collections.abc import Iterable

from millwright.columns import LABELS

# Unicode whitespace characters, for use inside a regex character class.
WHITESPACE_CHARS = r"\t\n\x0b\f\r\x{85}\p{Z}"

RANGE_PREDICATES = {
    "udi": "udi >= 1",
    "product_id": "regexp_full_match(product_id, '[LMH][0-9]+')",
    "product_type": "product_type IN ('L', 'M', 'H')",
    "air_temperature_k": "air_temperature_k > 0",
    "process_temperature_k": "process_temperature_k > 0",
    "rotational_speed_rpm": "rotational_speed_rpm > 0",
    "torque_nm": "torque_nm >= 0",
    "tool_wear_min": "tool_wear_min >= 0",
    **{label: f"{label} IN (0, 1)" for label in LABELS},
}


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def union(queries: Iterable[str]) -> str:
    """Combine the queries with ``UNION ALL``."""
    return "\nUNION ALL ".join(queries)


def strip_whitespace(text_expr: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({text_expr}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def finite_or_null(expr: str) -> str:
    """Return SQL that casts ``expr`` to a double, replacing NaN and infinite values with null."""
    return f"CASE WHEN isfinite(({expr})::DOUBLE) THEN ({expr})::DOUBLE END"


def percent(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio of counts as a percentage, rounded half up to three decimals using integer arithmetic."""
    return f"(((200000 * ({numerator})::HUGEINT + ({denominator})) // nullif(2 * ({denominator}), 0))::DOUBLE / 1000)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for a division that yields 0 if the denominator is zero or either operand is null."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"
