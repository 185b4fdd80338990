"""Strict JSON parsing with lenient type coercion, built on Spark's variant type."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame

from millrace.functions.columns import evaluate_once, quote, struct

# Serialized falsy JSON values, excluding null and the empty string.
_FALSY_JSON_LITERALS = "array('false', '0', '0.0', '-0.0', '[]', '{}')"

_PLAIN_INTEGER = quote(r"\A-?\d{1,18}\z")

# Spark's cast to bigint also accepts control characters as padding, and rounds 2^63 into range.
_NOT_AN_INTEGER = quote(r"[\x00-\x08\x0E-\x1F\x7F]|^9\.223372036854776E18$")

# Matches tokens and complete strings, up to the next whitespace outside a string.
_TOKENS_THEN_SPACE = quote(r'\G((?:[^" \t\r\n]++|"(?:[^"\\]++|\\.)*+")*+)\s++')


class JsonDocument:
    """Parser for a JSON string column, with expressions to access its fields by dotted path.

    The expressions apply to the DataFrame returned by `parse`. They return null or false for
    missing or invalid values and never raise. Validation and type checks use a variant. Fields
    listed in `members` are extracted as strings with `from_json`, which is faster than a cast per
    field and, unlike a variant, preserves the fractional part of 1.0 and the order of object keys.
    """

    # Columns added by `parse`.
    COLUMNS = ("_document", "_texts", "_objects")

    is_json = "(_document IS NOT NULL)"

    def __init__(self, column: str, members: Iterable[str] = ()) -> None:
        self._column = column
        self._members = list(members)
        self._parents = sorted(
            {path.rpartition(".")[0] for path in self._members} - {""}
        )

    def parse(self, df: DataFrame) -> DataFrame:
        """Parse the column. `is_json` is true only if it holds exactly one strictly valid JSON value.

        Spark's parser stops after the first value and ignores trailing content. To detect this,
        the input is wrapped in an array, followed by its own hash as a sentinel. The sentinel is
        parsed as the second element only if the input was a single complete value.
        """
        sentinel = f"xxhash64({self._column})"
        wrapped_variant = (
            f"try_parse_json(concat('[', {self._column}, ',', {sentinel}, ']'))"
        )
        sentinel_matches = f"try_variant_get(_sealed, '$[1]', 'bigint') = {sentinel}"
        parsed = evaluate_once(df, _sealed=wrapped_variant).selectExpr(
            "* EXCEPT (_sealed)", f"if({sentinel_matches}, _sealed, NULL) AS _document"
        )
        if not self._members:
            return parsed
        string_fields = (
            f"from_json({self._column}, '{_build_string_schema(self._members)}')"
        )
        object_checks = (
            f"{self.cast(path, 'struct<>')} IS NOT NULL AS `{path}`"
            for path in self._parents
        )
        return evaluate_once(
            parsed,
            _texts=f"if({self.is_json}, {string_fields}, NULL)",
            _objects=struct(object_checks),
        )

    def cast(self, path: str, sql_type: str) -> str:
        """Cast a field to `sql_type` using Spark's rules. An empty path selects the document root."""
        json_path = f"$[0].{path}" if path else "$[0]"
        return f"try_variant_get(_document, '{json_path}', '{sql_type}')"

    def has_type(self, path: str, sql_type: str) -> str:
        """Check whether the field has the given type: string, boolean or bigint."""
        return f"(schema_of_variant({self.cast(path, 'variant')}) <=> '{sql_type.upper()}')"

    def is_object(self, path: str = "") -> str:
        """Check whether the field (the document root by default) is a JSON object."""
        if path in self._parents:
            return f"_objects.`{path}`"
        return f"({self.cast(path, 'struct<>')} IS NOT NULL)"

    def is_filled(self, path: str) -> str:
        """Check truthiness: missing, null, false, zero, '', [] and {} are falsy; strings 'false' and '0' are truthy."""
        text = self.text(path)
        is_falsy_literal = f"array_contains({_FALSY_JSON_LITERALS}, {text})"
        return f"if({is_falsy_literal}, {self.has_type(path, 'string')}, coalesce({text}, '') != '')"

    def text(self, path: str) -> str:
        """Extract a field as text. Strings and nulls are unchanged; other values become compact JSON."""
        if path not in self._members:
            return self.cast(path, "string")
        # With duplicate keys, `from_json` keeps an earlier object if the last value is not an object.
        parent = path.rpartition(".")[0]
        return (
            f"if({self.is_object(parent)}, _texts.{path}, NULL)"
            if parent
            else f"_texts.{path}"
        )

    def text_or(self, path: str, default: str) -> str:
        """Return the field's `text` if it is truthy, otherwise the `default` expression."""
        return f"if({self.is_filled(path)}, {self.text(path)}, {default})"

    def integer(self, path: str) -> str:
        """Coerce a number (truncated toward zero), boolean (0 or 1) or digit string to bigint; otherwise null."""
        text = self.text(path)
        return f"""CASE WHEN {text} RLIKE {_PLAIN_INTEGER} THEN try_cast({text} AS bigint)
            WHEN {text} NOT RLIKE {_NOT_AN_INTEGER} THEN {self.cast(path, "bigint")} END"""

    def compact(self) -> str:
        """Minify the JSON by removing only the whitespace between tokens."""
        return f"regexp_replace({self._column}, {_TOKENS_THEN_SPACE}, '$1')"


def type_name(variant: str) -> str:
    """Return the JSON type name of a variant value."""
    return f"""CASE left(schema_of_variant({variant}), 4)
        WHEN 'VOID' THEN 'null' WHEN 'BOOL' THEN 'boolean' WHEN 'STRI' THEN 'string'
        WHEN 'ARRA' THEN 'array' WHEN 'OBJE' THEN 'object' ELSE 'number' END"""


def _build_string_schema(paths: Iterable[str]) -> str:
    children = defaultdict(list)
    for path in paths:
        name, _, subpath = path.partition(".")
        children[name].append(subpath)
    types = {
        name: _build_string_schema(subpaths) if any(subpaths) else "string"
        for name, subpaths in children.items()
    }
    fields = (f"`{name}`: {sql_type}" for name, sql_type in types.items())
    return f"struct<{', '.join(fields)}>"
