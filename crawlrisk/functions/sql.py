"""Safe quoting and general helpers for building SQL expressions."""

from collections.abc import Iterable, Mapping


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float) -> str:
    """Format a Python value as a SQL literal. Floats become doubles with no loss of precision."""
    if isinstance(value, str):
        # Escape ${...} too, since Spark applies variable substitution before parsing.
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007B")
        )
        return f"'{escaped}'"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return str(value)


def literals(values: Iterable[str | int | float]) -> str:
    """Format values as comma-separated SQL literals, for `IN (...)` or `array(...)`."""
    return ", ".join(literal(value) for value in values)


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Build an aliased select list from a mapping of column names to expressions."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def struct(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def let(name: str, value: str, body: str) -> str:
    """Evaluate `value` once and bind it to `name` in `body`. Spark does no subexpression elimination in lambdas."""
    return f"transform(array({value}), {name} -> {body})[0]"


def matches(text: str, pattern: str) -> str:
    """Check whether the regex matches anywhere in the text."""
    return f"regexp_like({text}, {literal(pattern)})"


def first_match(text: str, pattern: str, group: int = 1) -> str:
    """Extract a capture group from the first regex match, or an empty string if there is no match."""
    return f"regexp_extract({text}, {literal(pattern)}, {group})"


def all_matches(text: str, pattern: str, group: int = 1) -> str:
    """Extract a capture group from every regex match, as an array."""
    return f"regexp_extract_all({text}, {literal(pattern)}, {group})"


def count_matches(text: str, pattern: str) -> str:
    """Count non-overlapping regex matches."""
    return f"regexp_count({text}, {literal(pattern)})"


def replace_matches(text: str, pattern: str, replacement: str) -> str:
    """Replace every regex match in the text."""
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"
