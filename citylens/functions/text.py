"""Column expressions over raw comma-separated text.

A raw record is one physical line. Fields are separated by commas outside
double quotes, reading left to right: a double quote opens a quoted section
that runs to the next double quote (or the end of the line), and commas in a
quoted section do not separate fields. A field that is wholly quoted loses
its outer quotes and a doubled quote inside it becomes one.

The split runs inside the JVM, so it stays in generated code; no Python touches
a row. The fields before the first quote are simply split at their commas, and
those from there on by one linear regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One field: a run of characters that are neither comma nor quote, then quoted
# sections that end at the next quote or at the end of the line, each with such
# a run behind it. Possessive quantifiers keep the match linear in the line length.
_FIELD = r'[^,"]*+(?:"[^"]*+(?:"|$)[^,"]*+)*+'
# Every field is matched with the comma before it; the line gets a leading
# comma so that the first field has one too.
_FIELD_WITH_SEPARATOR = "," + "(" + _FIELD + ")"

# A decimal number as the feeds write it: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent.
NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# Patterns end with \z: $ would also match before a last line break.

# Characters that JVM-style trimming removes from both ends (U+0000-U+0020).
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def _plain_fields(line: Column) -> Column:
    """The text before the first quote, split at its commas. Its last part is
    where the field with that quote begins; without quotes, these are all fields."""
    return F.split(F.substring_index(line, '"', 1), ",")


def raw_fields(line: Column, plain: Column | None = None) -> Column:
    """Array of the line's fields, still quoted as written.

    ``plain`` is the column with ``_plain_fields`` if it is at hand; it is read
    several times.
    """
    plain = _plain_fields(line) if plain is None else plain
    rest = F.substr(line, F.instr(line, '"') - F.length(F.element_at(plain, -1)))
    quoted = F.regexp_extract_all(F.concat(F.lit(","), rest), F.lit(_FIELD_WITH_SEPARATOR), 1)
    return F.when(~line.contains('"'), plain).otherwise(
        F.concat(F.slice(plain, 1, F.size(plain) - 1), quoted))


def with_fields(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Return ``lines`` as ``(line, fields, *keep)``, splitting each line once.

    The split sits behind a generator so that the optimizer cannot copy the
    expression into every filter and projection that reads a field.
    """
    begun = lines.select(F.col(line_col).alias("line"), _plain_fields(F.col(line_col)).alias("_plain"), *keep)
    parsed = F.struct("line", raw_fields(F.col("line"), F.col("_plain")).alias("fields"), *keep)
    return begun.select(F.inline(F.array(parsed)))


def unquote(value: Column) -> Column:
    """Strip the outer quotes of a wholly quoted field and undouble inner quotes."""
    quoted = value.startswith('"') & value.endswith('"') & (F.length(value) >= 2)
    inner = value.substr(F.lit(2), F.length(value) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(value)


def field(fields: Column, position: int) -> Column:
    """Field ``position`` (0-based) unquoted, or NULL past the end of the line."""
    return unquote(F.get(fields, position))


def named_field(fields: str, position: int) -> Column:
    """``field`` over the array column named ``fields``, as one SQL expression.

    Equivalent to ``field(F.col(fields), position)``; built from text it
    costs a single call into the JVM, which matters for wide feeds.
    """
    x = f"get(`{fields}`, {position})"
    return F.expr(
        f"CASE WHEN startswith({x}, '\"') AND endswith({x}, '\"') AND length({x}) >= 2 "
        f"THEN replace(substring({x}, 2, length({x}) - 2), '\"\"', '\"') ELSE {x} END"
    )


def is_empty(value: Column) -> Column:
    """True for an empty or missing field; a space is not empty."""
    return value.isNull() | (F.length(value) == 0)


def fill_blank(value: Column, filler: str = "UNKNOWN") -> Column:
    """An empty field becomes ``filler``; nothing is trimmed."""
    return F.when(is_empty(value), F.lit(filler)).otherwise(value)


def strip_edges(value: Column) -> Column:
    """Remove characters up to U+0020 from both ends, as JVM ``trim`` does."""
    return F.regexp_replace(value, _EDGE_CONTROL, "")


def is_number(value: Column) -> Column:
    """True when the text is exactly one decimal number."""
    return F.coalesce(value.rlike("^" + NUMBER_PATTERN + r"\z"), F.lit(False))


def to_double(value: Column) -> Column:
    """The text as a double when it is a decimal number, else NULL."""
    return F.when(is_number(value), value.try_cast("double"))


def is_integer(value: Column) -> Column:
    """True when the text is an optional sign followed by digits."""
    return F.coalesce(value.rlike(r"^[+-]?[0-9]+\z"), F.lit(False))


def strip_chars(value: Column, chars: str) -> Column:
    """Remove every occurrence of each character of ``chars``."""
    return F.translate(value, chars, "")
