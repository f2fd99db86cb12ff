"""Parse and serialize JSON payloads.

Each payload is parsed once into a variant, from which fields are extracted. A field with the wrong type therefore
reads as null without affecting other fields, and unused fields add no extraction cost.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    StructType,
)

from marketloom.functions.scalars import ColumnOrName, column, parse_plain_decimal

WHITESPACE = " \t\r\n"
# The first pattern captures JSON text up to the next number, then the number; the second flags numbers a variant may round.
NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
INEXACT_NUMBER_PATTERN = r"[0-9](?:[eE][-+]?[0-9]|[0-9.]{37})"


@dataclass(frozen=True)
class Json:
    """A JSON path into a variant column. ``node["name"]`` refers to a field of the object at that path.

    Accessing a nested field only extends the path. Extracting a nested variant would rebuild it, at about half the
    cost of parsing it.
    """

    column: str
    path: str = "$"

    def __getitem__(self, name: str) -> "Json":
        return Json(self.column, f"{self.path}.{name}")

    def is_object(self) -> Column:
        """Return whether the value is a JSON object. The result is never null."""
        return F.expr(f"{self._get('struct<>')} IS NOT NULL")

    def text(self) -> Column:
        """Return the value as a string. Non-string values are returned as JSON text."""
        return F.expr(self._get("string"))

    def number(self) -> Column:
        """Return the value as a finite double, or null for anything else, including quoted numbers."""
        return self.read(DoubleType())

    def budget(self) -> Column:
        """Parse a price limit, which clients send as either a number or a decimal string."""
        return F.coalesce(self.number(), parse_plain_decimal(self.text()))

    def variant(self) -> Column:
        """Return the value as a variant, preserving JSON null. A missing path yields SQL null."""
        return F.expr(self._get("variant"))

    def json_text(self) -> Column:
        """Serialize the value as compact JSON with non-ASCII characters unescaped."""
        return F.when(self.is_object(), self.text()).otherwise(
            F.to_json(self.variant())
        )

    def has_value(self) -> Column:
        """Return whether the value exists and is not JSON null."""
        return self.is_object() | self.text().isNotNull()

    def members(self) -> Column:
        """Return the object's fields as a map of variants, or null if the value is not an object."""
        return F.expr(self._get("map<string,variant>"))

    def names(self) -> Column:
        """Return the object's field names, or null if the value is not an object."""
        return F.expr(f"map_keys({self._get('map<string,struct<>>')})")

    def read(self, data_type: DataType) -> Column:
        """Read the value as ``data_type``, returning null if its JSON type does not match."""
        return F.expr(self._reading(data_type))

    def fields(self, schema: StructType) -> list[Column]:
        """Extract one column from the object for each field of ``schema``."""
        return [
            F.expr(f"{self[field.name]._reading(field.dataType)} AS `{field.name}`")
            for field in schema
        ]

    def type_name(self) -> Column:
        """Return the JSON type: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
        return F.expr(f"""CASE WHEN {self._get("struct<>")} IS NOT NULL THEN 'object'
                WHEN {self._get("array<struct<>>")} IS NOT NULL THEN 'array'
                ELSE CASE {self._type()} WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                    WHEN 'VOID' THEN 'null' ELSE 'number' END END""")

    def _get(self, type_name: str) -> str:
        return f"try_variant_get({self.column}, '{self.path}', '{type_name}')"

    def _type(self) -> str:
        return f"schema_of_variant({self._get('variant')})"

    def _reading(self, data_type: DataType) -> str:
        """Build SQL to read this path as ``data_type``. Plain casts would coerce ``"5"`` and ``true`` to numbers."""
        if isinstance(data_type, StructType):
            struct_args = ", ".join(
                f"'{field.name}', {self[field.name]._reading(field.dataType)}"
                for field in data_type
            )
            return f"IF({self._get('struct<>')} IS NOT NULL, named_struct({struct_args}), NULL)"
        if isinstance(data_type, ArrayType) and not isinstance(
            data_type.elementType, StringType
        ):
            return f"transform({self._get('array<variant>')}, item -> {Json('item')._reading(data_type.elementType)})"
        value = self._get(data_type.simpleString())
        if isinstance(data_type, DoubleType):
            return f"IF(abs({value}) < double('inf') AND {self._type()} NOT IN ('STRING', 'BOOLEAN'), {value}, NULL)"
        if isinstance(data_type, IntegralType):
            is_integer = f"{value} = {self._get('decimal(38, 18)')}"
            return f"IF({is_integer} AND {self._type()} NOT IN ('STRING', 'BOOLEAN'), {value}, NULL)"
        return value


# Path to the value parsed by with_parsed_payload.
PAYLOAD = Json("payload", "$[0]")


def with_parsed_payload(df: DataFrame, json_col: str) -> DataFrame:
    """Parse ``json_col`` into PAYLOAD. The ``payload`` column is null unless the input is exactly one JSON value.

    Spark's parser stops after the first value and would accept ``{} junk``. To reject trailing content, the input is
    wrapped in an array with its hash as a sentinel second element, which is reached only if the input ends cleanly.
    With the session's ``REQUIRED_SETTINGS``, duplicate object keys resolve to the last value.
    """
    parse_expr = (
        f"try_parse_json(concat('[', {json_col}, ',', xxhash64({json_col}), ']'))"
    )
    sentinel_matches = (
        f"try_variant_get(payload, '$[1]', 'long') = xxhash64({json_col})"
    )
    # Use a generator to parse only once. Catalyst would inline a plain projection into every filter that uses it.
    parsed_df = df.withColumn("payload", F.expr(f"explode(array({parse_expr}))"))
    return parsed_df.withColumn(
        "payload", F.expr(f"IF({sentinel_matches}, payload, NULL)")
    )


def to_json_object(*cols: ColumnOrName) -> Column:
    """Serialize columns as a JSON object, keeping null fields and leaving non-ASCII characters unescaped."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def merge_json_objects(left: Column, right: Column) -> Column:
    """Concatenate the fields of two JSON object strings. Each needs a field and no whitespace around its braces."""
    left_bytes = left.cast("binary")
    right_bytes = right.cast("binary")
    return F.concat(
        F.substring(left_bytes, 1, F.length(left_bytes) - 1),
        F.lit(b","),
        F.substr(right_bytes, F.lit(2)),
    ).cast("string")


def reencode_losslessly(
    json_col: str, node: Json, encode: Callable[[Json], Column] = Json.json_text
) -> Column:
    """Apply ``encode`` to a node of the PAYLOAD parsed from ``json_col`` without losing numeric precision.

    A variant holds at most 38 digits. If the input may contain a longer number, all of its numbers are round-tripped
    as strings prefixed with a marker.
    """
    marker_expr = f"""concat('"#', xxhash64({json_col}), '#')"""
    quote_numbers_expr = f"""regexp_replace({json_col}, r'{NEXT_NUMBER_PATTERN}', concat('$1', {marker_expr}, '$2"'))"""
    marked_json = encode(
        Json(f"try_parse_json(concat('[', {quote_numbers_expr}, ']'))", node.path)
    )
    lossless_json = F.regexp_replace(
        marked_json, F.concat(F.expr(marker_expr), F.lit('([^"]+)"')), "$1"
    )
    return F.when(
        F.col(json_col).rlike(INEXACT_NUMBER_PATTERN), lossless_json
    ).otherwise(encode(node))


def set_json_fields(json_col: str, parsed: Json, **updates: Column) -> Column:
    """Set the given fields on the JSON object in ``json_col``, preserving all other fields.

    New fields are spliced into the string. The object is re-encoded only if it already contains one of them or has
    ``\\u`` escapes to decode.
    """
    needs_reencoding = F.coalesce(
        *(parsed[name].variant() for name in updates)
    ).isNotNull() | F.col(json_col).contains("\\u")
    updates_json = to_json_object(
        *(value.alias(name) for name, value in updates.items())
    )

    def drop_updated_fields(node: Json) -> Column:
        return F.to_json(
            F.map_filter(node.members(), lambda name, _: ~name.isin(*updates))
        )

    def append_updates(base_json: Column) -> Column:
        return F.when(
            base_json.contains('"'), merge_json_objects(base_json, updates_json)
        ).otherwise(updates_json)

    reencoded_json = reencode_losslessly(json_col, parsed, drop_updated_fields)
    is_trimmed = column(json_col).startswith("{") & column(json_col).endswith("}")
    base_json = (
        F.when(needs_reencoding, reencoded_json)
        .when(is_trimmed, column(json_col))
        .otherwise(F.btrim(json_col, F.lit(WHITESPACE)))
    )
    return F.transform(F.array(base_json), append_updates)[0]


def to_single_line(json_col: ColumnOrName) -> Column:
    """Replace line breaks in valid JSON with spaces. This is safe because raw line breaks only occur between tokens."""
    return F.replace(
        F.replace(column(json_col), F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" ")
    )
