"""Quoting and escaping for SQL identifiers and string literals."""


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def qualified_name(name: str) -> str:
    """Quote each part of a dot-separated name, such as ``database.table``."""
    return ".".join(map(identifier, name.split(".")))


def text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
