"""Reading the schema text that Spark reports for semi-structured values.

``schema_of_variant`` / ``schema_of_variant_agg`` describe JSON values as
text such as ``OBJECT<a: BIGINT, b: ARRAY<OBJECT<c: STRING>>>``.  These
helpers turn that text into a Spark DDL struct, to parse documents with the
inferred union of their fields.  They work on one short schema string, never
on data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGRAL = {"TINYINT", "SMALLINT", "INT", "INTEGER", "BIGINT", "LONG"}
_FLOATING = {"FLOAT", "DOUBLE", "REAL"}


def parse_variant_type(text: str):
    """Parse schema text into nested tuples: ('object', [(name, t)]),
    ('array', t) or ('scalar', NAME)."""
    pos = 0

    def skip() -> None:
        nonlocal pos
        while pos < len(text) and text[pos] == " ":
            pos += 1

    def name() -> str:
        nonlocal pos
        skip()
        if text[pos] == "`":
            end = pos + 1
            out = []
            while True:
                if text[end] == "`":
                    if end + 1 < len(text) and text[end + 1] == "`":
                        out.append("`")
                        end += 2
                        continue
                    break
                out.append(text[end])
                end += 1
            pos = end + 1
            return "".join(out)
        start = pos
        while text[pos] != ":":
            pos += 1
        return text[start:pos].strip()

    def typ():
        nonlocal pos
        skip()
        start = pos
        while pos < len(text) and (text[pos].isalnum() or text[pos] == "_"):
            pos += 1
        word = text[start:pos].upper()
        if word == "OBJECT":
            pos += 1  # '<'
            fields = []
            skip()
            while text[pos] != ">":
                n = name()
                pos += 1  # ':'
                fields.append((n, typ()))
                skip()
                if text[pos] == ",":
                    pos += 1
                    skip()
            pos += 1
            return ("object", fields)
        if word == "ARRAY":
            pos += 1
            inner = typ()
            skip()
            pos += 1  # '>'
            return ("array", inner)
        if pos < len(text) and text[pos] == "(":
            end = text.index(")", pos)
            word += text[pos:end + 1]
            pos = end + 1
        return ("scalar", word)

    return typ()


def _ddl(t) -> str:
    kind, body = t
    if kind == "object":
        inner = ", ".join(f"`{n.replace('`', '``')}`: {_ddl(ft)}" for n, ft in body)
        return f"STRUCT<{inner}>"
    if kind == "array":
        return f"ARRAY<{_ddl(body)}>"
    base = body.split("(")[0]
    if base in _INTEGRAL:
        return "BIGINT"
    if base in _FLOATING or base == "DECIMAL":
        return "DOUBLE"
    if base == "BOOLEAN":
        return "BOOLEAN"
    return "STRING"  # STRING, VOID (only nulls seen) and mixed VARIANT values


def variant_schema_to_ddl(text: str) -> str:
    """Spark DDL struct for an OBJECT schema text (VOID and mixed types become STRING)."""
    t = parse_variant_type(text)
    if t[0] != "object":
        raise ValueError(f"expected an OBJECT schema, got {text[:60]!r}")
    if not t[1]:
        return "_empty STRING"
    return ", ".join(f"`{n.replace('`', '``')}` {_ddl(ft)}" for n, ft in t[1])


def json_type_name(v: Column) -> Column:
    """JSON type of a variant value: object, array, string, number, boolean or null."""
    s = F.schema_of_variant(v)
    return (F.when(s.startswith("OBJECT"), "object").when(s.startswith("ARRAY"), "array")
            .when(s == "STRING", "string").when(s == "BOOLEAN", "boolean").when(s == "VOID", "null")
            .otherwise("number"))
