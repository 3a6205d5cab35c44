"""Building blocks for expressions written as SQL text.

A formula of hundreds of terms reads better as SQL and reaches the JVM in one call instead of one per
operator. Use the result in `selectExpr`, `where` or `F.expr`. An argument may be repeated in the
result, so pass a column, a lambda variable or a name bound by `let`, never a costly expression.
"""

from collections.abc import Iterable

Sql = str


def let(name: str, value: Sql, body: Sql) -> Sql:
    """Evaluate `value` once and make it available to `body` as `name`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def struct(**fields: Sql) -> Sql:
    """A struct with the given fields, in the given order."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def double(value: float) -> Sql:
    """A double literal; a bare 1.5 would be a decimal."""
    return f"({float(value)!r}D)"


def strings(values: Iterable[str]) -> Sql:
    """String literals in brackets, to follow IN or `array`."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    return "(" + ", ".join(f"'{value}'" for value in escaped) + ")"
