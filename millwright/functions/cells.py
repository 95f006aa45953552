"""Parse raw string cells into typed values. Unparseable cells become null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millwright.columns import TEXT_COLUMNS
from millwright.functions.rules import in_range
from millwright.functions.text import strip

# Null placeholders written by exporters, matched after trimming and upper-casing.
NULL_TOKENS = ("", "NA", "N/A", "NAN", "NULL", "NONE")

# Spark's cast alone would also accept '41.5d', '0x1p3' and 'Infinity'.
_DECIMAL_PATTERN = (
    r"(?U)\A\s*+([+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+)\s*+\z"
)


def parse_cell(name: str, cell: Column) -> Column:
    """Clean and parse a cell according to the type of the reading column ``name``."""
    if name in TEXT_COLUMNS:
        return F.when(in_range(name, cell), cell).otherwise(category(cell))
    return whole_number(cell) if name == "udi" else parse_number(cell)


def category(cell: Column | str) -> Column:
    """Trim and upper-case the cell, converting null placeholders to null."""
    normalized = F.upper(strip(cell))
    return F.when(~normalized.isin(*NULL_TOKENS), normalized)


def is_missing(cell: Column | str) -> Column:
    """Return whether the cell is null, blank or a null placeholder."""
    return category(cell).isNull()


def parse_number(cell: Column) -> Column:
    """Parse the cell as a double if it is a finite decimal in ASCII digits, with optional sign and exponent."""
    # Fast path: if a cell starts with 1-9 and ends in a digit, the cast accepts only decimals, so most skip the regex.
    can_skip_regex = (
        (cell >= "1") & (cell < ":") & F.substring(cell, -1, 1).between("0", "9")
    )
    value = F.when(cell == "0", 0.0).otherwise(
        F.when(can_skip_regex, cell)
        .otherwise(_extract_decimal_text(cell))
        .try_cast("double")
    )
    # value - value is NaN for an overflow such as '1e999'; otherwise it is 0 and normalizes -0.0 to 0.0.
    return F.nanvl(value + (value - value), F.lit(None).cast("double"))


def whole_number(cell: Column) -> Column:
    """Parse the cell as a 64-bit integer if it is an integer-valued decimal ('12', '12.0', '120e-1') within range.

    The integer check inspects the digits, because a double lacks the precision to distinguish large consecutive ids.
    """
    decimal_text = _extract_decimal_text(cell)
    mantissa = F.regexp_extract(cell, r"[0-9.]+", 0)
    digits = F.replace(mantissa, F.lit("."))
    significant_digits = F.rtrim(digits, F.lit("0"))
    fraction_digits = F.regexp_extract(cell, r"\.([0-9]*)", 1)
    decimal_places = F.length(fraction_digits) - (
        F.length(digits) - F.length(significant_digits)
    )
    exponent = F.coalesce(
        F.regexp_substr(cell, F.lit(r"(?<=[eE])[+-]?[0-9]+")).cast("double"), F.lit(0.0)
    )
    return (
        F.when(cell.rlike(r"\A[0-9]{1,18}\z"), cell.cast("long"))
        .when(decimal_text == "", None)
        .when(significant_digits == "", 0)
        .when(
            exponent >= decimal_places,
            decimal_text.try_cast("decimal(19, 0)").try_cast("long"),
        )
    )


def _extract_decimal_text(cell: Column) -> Column:
    """Return the decimal without surrounding whitespace, or an empty string if the cell is not a decimal."""
    return F.regexp_extract(cell, _DECIMAL_PATTERN, 1)
