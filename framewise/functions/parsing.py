"""Text-to-value coercions for raw detection feeds.

Every rule is a native SQL expression, so parsing stays inside whole-stage
code generation and never crosses into Python.  Rules are written as SQL text:
a wide projection over 33 columns is then built with one call into the JVM
instead of hundreds, which keeps planning time flat.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that spreadsheet and CSV tools write for a missing value; matched
# exactly, case-sensitive and untrimmed.
NULL_TOKENS: list[str] = [
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#N/A", "#NA", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# Lower-cased spellings read as true; anything else, null included, is false.
TRUE_SPELLINGS: list[str] = ["true", "1", "yes", "si", "sí"]

# Plain decimal or scientific notation; rejects 'NaN', 'inf', '1d', '0,87'.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

INT_MIN = -2147483648
INT_MAX = 2147483647


def sql_string(value: str) -> str:
    """A SQL string literal for value."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _list(values: list[str]) -> str:
    return ", ".join(sql_string(v) for v in values)


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def null_if_token_sql(expr: str, tokens: list[str] | None = None) -> str:
    """SQL: the value, or null when it is one of the missing-value tokens."""
    return f"CASE WHEN {expr} IN ({_list(tokens or NULL_TOKENS)}) THEN CAST(NULL AS STRING) ELSE {expr} END"


def parse_number_sql(expr: str) -> str:
    """SQL: double value of numeric text trimmed of spaces, else null."""
    return f"CASE WHEN trim({expr}) RLIKE {sql_string(NUMBER_PATTERN)} THEN try_cast(trim({expr}) AS DOUBLE) END"


def int_of_parsed_sql(expr: str) -> str:
    """SQL: integer from a parsed double, truncated toward zero; 0 when null or outside 32 bits."""
    return (f"CASE WHEN {expr} > {INT_MIN - 1}.0 AND {expr} < {INT_MAX + 1}.0 "
            f"THEN CAST({expr} AS INT) ELSE 0 END")


def double_of_parsed_sql(expr: str) -> str:
    """SQL: double from a parsed double; 0.0 when null or infinite."""
    return f"CASE WHEN {expr} IS NOT NULL AND abs({expr}) < double('infinity') THEN {expr} ELSE 0.0D END"


def flag_sql(expr: str) -> str:
    """SQL: true iff the lower-cased, untrimmed text is one of TRUE_SPELLINGS."""
    return f"coalesce(lower({expr}) IN ({_list(TRUE_SPELLINGS)}), false)"


def null_if_token(c: Column, tokens: list[str] | None = None) -> Column:
    """The value, or null when it is one of the missing-value tokens."""
    return F.when(c.isin(tokens or NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def parse_number(c: Column) -> Column:
    """Double value of numeric text trimmed of spaces, else null."""
    t = F.trim(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def to_int_parsed(d: Column) -> Column:
    """Integer from a parsed double: truncated toward zero; 0 when null or outside 32 bits."""
    in_range = (d > F.lit(INT_MIN - 1.0)) & (d < F.lit(INT_MAX + 1.0))
    return F.when(in_range, d.cast("int")).otherwise(F.lit(0))


def to_double_parsed(d: Column) -> Column:
    """Double from a parsed double: 0.0 when null or infinite."""
    finite = d.isNotNull() & (F.abs(d) < F.lit(float("inf")))
    return F.when(finite, d).otherwise(F.lit(0.0))


def to_int(c: Column) -> Column:
    """Integer truncated toward zero; 0 when unparsable, null or outside 32 bits."""
    return to_int_parsed(parse_number(c))


def to_double(c: Column) -> Column:
    """Double value; 0.0 when unparsable, null or infinite."""
    return to_double_parsed(parse_number(c))


def to_flag(c: Column) -> Column:
    """True iff the lower-cased, untrimmed text is one of TRUE_SPELLINGS."""
    return F.coalesce(F.lower(c).isin(TRUE_SPELLINGS), F.lit(False))

