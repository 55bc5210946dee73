"""Strict decoding and lossless editing of JSON messages, without leaving the JVM."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattloom.functions.columns import ColumnOrName, as_column

_UNLIMITED = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
}
# Field names for the parser's own use, which no message is expected to have.
_CORRUPT_RECORD_FIELD = "wattloom_corrupt_record"
_CHECKSUM_FIELD = "wattloom_checksum"
_WHITESPACE = " \t\r\n"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_TOKEN_PATTERN = rf'[\[\]{{}},]|(?:{_STRING_PATTERN}|[^"\[\]{{}},]++)++'
# A control character, which well-formed JSON has only in escaped form.
_MEMBER_SEPARATOR = "\x1f"


def decode_utf8(payload: ColumnOrName) -> Column:
    """Bytes as text; null if they are not UTF-8."""
    return F.try_validate_utf8(as_column(payload).cast("string"))


def is_blank(text: ColumnOrName) -> Column:
    return F.coalesce(F.btrim(text, F.lit(_WHITESPACE)) == "", F.lit(True))


def is_json_object(text: ColumnOrName) -> Column:
    """Whether the text is exactly one well-formed JSON object.

    ``from_json`` stops after the first value and ignores whatever follows. So the text is parsed as
    the first item of a list whose next item is a checksum of the text: the checksum is only
    reached, in second place, if exactly one value came before it.
    """
    checksum = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit("["), text, F.lit(f',{{"{_CHECKSUM_FIELD}":'), checksum, F.lit("}]")
    )
    second = F.get(
        F.from_json(
            wrapped, f"array<struct<{_CHECKSUM_FIELD}: string>>", _STRICT_JSON_OPTIONS
        ),
        1,
    )
    opens_object = F.ltrim(text, F.lit(_WHITESPACE)).startswith("{")
    return F.coalesce(
        opens_object & (second[_CHECKSUM_FIELD] == checksum), F.lit(False)
    )


def parse_fields(text: ColumnOrName, fields: Mapping[str, str]) -> Column:
    """A struct of an object's fields, to be trusted only where :func:`fits` holds.

    A ``string`` field takes any JSON value and yields its text.
    """
    schema = _build_ddl_schema({**fields, _CORRUPT_RECORD_FIELD: "string"})
    return F.from_json(
        text,
        schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD},
    )


def matches_schema(text: ColumnOrName, parsed: Column) -> Column:
    """Whether the text is one object and each of the parsed fields has its declared type."""
    # Nothing can follow an object whose only closing brace ends the text, which spares nearly all
    # messages a second parse.
    is_flat = as_column(text).rlike(r"\A\{[^}]*+\}\z")
    return F.when(
        parsed[_CORRUPT_RECORD_FIELD].isNull(), is_flat | is_json_object(text)
    ).eqNullSafe(True)


def field_names(document: ColumnOrName) -> Column:
    """An object's distinct top-level names, sorted by code point."""
    return F.sort_array(F.array_distinct(F.json_object_keys(document)))


def serialize_message(*fields: ColumnOrName) -> Column:
    """Columns as one JSON object, nulls included."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def deserialize_message(text: ColumnOrName, fields: Mapping[str, str]) -> Column:
    """The fields, as columns, of a message that is known to be well formed."""
    return F.inline(F.array(F.from_json(text, _build_ddl_schema(fields))))


def set_numeric_field(document: Column, name: str, number: int) -> Column:
    """A well-formed object with a top-level field set to a number.

    Any field of that name is cut out of the text and the new one is added at the end, so all other
    fields stay exactly as they were written.
    """

    def is_other(member: Column) -> Column:
        key = F.concat(
            F.lit("["), F.regexp_extract(member, _STRING_PATTERN, 0), F.lit("]")
        )
        return F.get(F.from_json(key, "array<string>"), 0) != name

    members = _strip_outer_braces(document)
    # A name can be spelled with escapes, so any backslash calls for a closer look.
    may_have_field = document.contains(f'"{name}"') | document.contains("\\")
    others = F.array_join(F.filter(_split_members(members), is_other), ",")
    kept = F.when(may_have_field, others).otherwise(members)
    pieces = F.array_remove(F.array(kept, F.lit(f'"{name}":{number}')), "")
    return F.concat(F.lit("{"), F.array_join(pieces, ","), F.lit("}"))


def _split_members(members: Column) -> Column:
    """Cut the members of an object at the commas that are in no string, list or inner object."""

    def read(state: Column, token: Column) -> Column:
        step = (
            F.when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        )
        written = F.when(
            (token == ",") & (state.depth == 0), _MEMBER_SEPARATOR
        ).otherwise(token)
        text = F.concat(state.text, written)
        return F.struct((state.depth + step).alias("depth"), text.alias("text"))

    tokens = F.regexp_extract_all(members, F.lit(_TOKEN_PATTERN), 0)
    start = F.struct(F.lit(0).alias("depth"), F.lit("").alias("text"))
    return F.split(F.aggregate(tokens, start, read).text, _MEMBER_SEPARATOR)


def _build_ddl_schema(fields: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in fields.items())


def _strip_outer_braces(document: Column) -> Column:
    """What stands between the outer braces of a well-formed object."""
    inside = F.regexp_extract(document, r"(?s)\{(.*)\}", 1)
    return F.btrim(inside, F.lit(_WHITESPACE))
