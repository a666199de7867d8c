"""Escape untrusted identifiers and string literals for use in SQL."""


def sql_name(name: str) -> str:
    """Quote a column, table or database identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: str) -> str:
    """Quote `value` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
