"""Column expressions that turn delivered text into typed values.

Every function here returns a ``pyspark.sql.Column`` built from Spark's
built-in functions, so it runs inside whole-stage code generation; the one
exception is :func:`station_name`, which needs Unicode normalization that
Spark SQL lacks and is meant to be applied to small, pre-aggregated inputs.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The Python functions below run on executors. Shipping them by value lets
# jobs run without installing this package on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The texts that pandas' CSV reader treats as missing by default; the
# observation feeds use the same convention, so a field equal to one of these
# is a missing reading.
NA_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A plain decimal number: optional sign, digits with an optional point (or a
# leading point), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# White space removed around a field before it is read.
WHITE_SPACE = " \t\n\r\f\u000b"

# Characters a plain decimal number may contain.
DECIMAL_ALPHABET = "0123456789.+-eE"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


# The same rules as SQL text: typing wide tables builds one expression per
# column in the JVM instead of a tree of Python-side calls.
_NA_LIST_SQL = ", ".join(_sql_text(t) for t in NA_TOKENS)
_WHITE_SPACE_SQL = "' \\t\\n\\r\\u000B\\u000C'"


def decimal_sql(name: str) -> str:
    """SQL text of :func:`parse_decimal` applied to column ``name``."""
    t = f"btrim(`{name}`, {_WHITE_SPACE_SQL})"
    return f"CASE WHEN translate({t}, '{DECIMAL_ALPHABET}', '') = '' THEN try_cast({t} AS DOUBLE) END"


def present_text_sql(name: str) -> str:
    """SQL text of :func:`present_text` applied to column ``name``."""
    return f"CASE WHEN `{name}` NOT IN ({_NA_LIST_SQL}) THEN `{name}` END"


def label_code_sql(name: str) -> str:
    """SQL text of :func:`label_code` applied to column ``name``."""
    return f"CASE WHEN `{name}` = 'Yes' THEN 1.0D WHEN `{name}` = 'No' THEN 0.0D ELSE {decimal_sql(name)} END"


def strip_space(c: Column | str) -> Column:
    """Remove white space (not only blanks) around a text."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def is_na_text(c: Column | str) -> Column:
    """True when a text field is null or exactly one of the NA tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*NA_TOKENS)


def present_text(c: Column | str) -> Column:
    """The text itself, or null when it is missing (null stays null)."""
    if isinstance(c, str):
        return F.expr(present_text_sql(c))
    c = _col(c)
    return F.when(~c.isin(*NA_TOKENS), c)


def parse_decimal(c: Column | str) -> Column:
    """Text to double: a decimal number (white space around it ignored), else null.

    ``12,5``, ``1O.4``, ``--``, ``NaN`` and every NA token give null.
    """
    if isinstance(c, str):
        return F.expr(decimal_sql(c))
    t = strip_space(c)
    # Within this alphabet Spark's double cast accepts exactly the decimal
    # syntax of DECIMAL_PATTERN (an empty text casts to null), and a character
    # check is far cheaper than a regular expression per field.
    return F.when(F.translate(t, DECIMAL_ALPHABET, "") == "", t.try_cast("double"))


def parse_decimal_or_nan(c: Column | str) -> Column:
    """Like :func:`parse_decimal`, but ``NaN`` in any letter case gives NaN."""
    t = strip_space(c)
    return F.when(F.lower(t) == "nan", F.lit(float("nan"))).otherwise(parse_decimal(t))


def parse_whole_number(c: Column | str) -> Column:
    """Text to bigint when it is a decimal with a whole value, else null."""
    v = F.when(parse_decimal(c).isNotNull(), strip_space(c).try_cast("decimal(38,18)"))
    return F.when(v == F.floor(v), v.try_cast("bigint"))


def reading(c: Column | str) -> Column:
    """A numeric observation field: NA tokens and unreadable text give null.

    No NA token is a decimal number (each holds a letter or ``#``, or is
    empty), so the decimal test alone rejects them.
    """
    return parse_decimal(c)


def label_code(c: Column | str) -> Column:
    """Rain label text to its code: exact ``Yes`` 1.0, exact ``No`` 0.0.

    Any other present text gives its value as a decimal number, else null, so
    ``yes`` and `` Yes`` give null while ``1`` gives 1.0.
    """
    if isinstance(c, str):
        return F.expr(label_code_sql(c))
    c = _col(c)
    return (
        F.when(c == "Yes", F.lit(1.0))
        .when(c == "No", F.lit(0.0))
        .otherwise(parse_decimal(c))
    )


def is_missing_value(c: Column | str, floating: bool = True) -> Column:
    """True when a typed value is null, or NaN for floating columns."""
    c = _col(c)
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()


def _normalize_station(value):
    if value is None:
        return None
    text = value.strip()
    if text == "" or value in NA_TOKENS:
        return None
    return unicodedata.normalize("NFC", text).lower()


@F.pandas_udf(StringType())
def station_name(location: pd.Series) -> pd.Series:
    """Station key of a Location text: trimmed, Unicode NFC, lower-cased.

    Null, blank and NA-token locations give null. Spark SQL has no Unicode
    normalization, so this runs as an Arrow-batched pandas function; callers
    apply it after reducing rows to distinct or aggregated locations.
    """
    return location.map(_normalize_station)


# What sets packed texts apart: the mark of a null and the end of a text. Characters up to
# \x03 are escaped inside texts, each by \x03 and one of the characters behind it.
_NULL, _END = "\x01", "\x02"
_ESCAPES = (("\x03", "\x03\x07"), ("\x00", "\x03\x04"), ("\x01", "\x03\x05"), ("\x02", "\x03\x06"))


def packed_texts(columns) -> Column:
    """Text columns in one text, which sorts as the columns do one after another, null lowest.

    A row of many short texts takes a fraction of its room this way when it is sorted,
    hashed or shuffled.
    """

    def escaped(text):
        for plain, escape in _ESCAPES:
            text = F.replace(text, F.lit(plain), F.lit(escape))
        return text

    texts = F.array(*columns)
    special = F.array_join(texts, "").rlike("[\x00-\x03]")
    return F.concat(F.array_join(F.when(special, F.transform(texts, escaped)).otherwise(texts), _END, _NULL), F.lit(_END))


def packed_items(packed: Column | str) -> Column:
    """array<string>: what :func:`packed_texts` holds, for :func:`unpacked_texts`."""

    def unescaped(item):
        text = item
        for plain, escape in reversed(_ESCAPES):
            text = F.replace(text, F.lit(escape), F.lit(plain))
        return F.when(item != _NULL, text)

    items = F.split(_col(packed), _END, -1)
    plain = F.transform(items, lambda item: F.nullif(item, F.lit(_NULL)))
    return F.when(_col(packed).contains("\x03"), F.transform(items, unescaped)).otherwise(plain)


def unpacked_texts(items: Column | str, names) -> list[Column]:
    """The columns of :func:`packed_texts`, given its :func:`packed_items`."""
    return [_col(items)[i].alias(name) for i, name in enumerate(names)]


def computed_once(value: Column) -> Column:
    """A value for ``select`` that is worked out once for each row.

    Spark copies the expression behind a column into every filter that names it, so a
    costly one would run once for each mention. It doesn't copy what a generator returns.
    """
    return F.explode(F.array(value))


def md5_bucket(seed: int | Column, key: Column | str, buckets: int = 10000) -> Column:
    """Unsigned value of the first 32 bits of md5('<seed>:<key>'), modulo ``buckets``."""
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    digest = F.md5(F.concat(seed_col.cast("string"), F.lit(":"), _col(key).cast("string")))
    return F.conv(F.substr(digest, F.lit(1), F.lit(8)), 16, 10).cast("bigint") % buckets
