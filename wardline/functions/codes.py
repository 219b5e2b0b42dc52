"""Column expressions for parsing drug codes, drug names and free-text doses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, expr, lit, replace, when

_ASCII_WHITESPACE = " \t\n\r\f\v"
_PACKAGE_CODE_PATTERN = r"\A[0-9]{1,11}\z"
_PRODUCT_CODE_PATTERN = r"\A[0-9]{1,5}-[0-9]{1,4}\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"

# Marks an established pharmacologic class (EPC) in a product's class list.
_EPC_SUFFIX = "[EPC]"


def product_key_from_package_code(ndc: str) -> Column:
    """Extract the labeler and product digits of an unhyphenated NDC as a number, so leading zeros don't matter."""
    code = col(ndc)
    return when(
        code.rlike(_PACKAGE_CODE_PATTERN), expr(f"try_cast({ndc} AS bigint) div 100")
    )


def product_key_from_product_code(code: str) -> Column:
    """Convert a ``labeler-product`` code to the same numeric key as ``product_key_from_package_code``."""
    labeler, product = (
        f"try_cast(split_part({code}, '-', {part}) AS bigint)" for part in (1, 2)
    )
    return when(
        col(code).rlike(_PRODUCT_CODE_PATTERN), expr(f"{labeler} * 10000 + {product}")
    )


def drug_name(name: str) -> Column:
    """Lowercase and trim a drug name, and replace spaces with underscores. Null becomes an empty string."""
    trimmed = btrim(expr(f"lower(coalesce({name}, ''))"), lit(_ASCII_WHITESPACE))
    return replace(trimmed, lit(" "), lit("_"))


def drug_classes(pharm_classes: str) -> Column:
    """Extract the established pharmacologic classes from a comma-separated list, in order and untrimmed."""
    return expr(
        f"filter(split({pharm_classes}, ','), piece -> contains(piece, '{_EPC_SUFFIX}'))"
    )


def dose_number(dose: str) -> Column:
    """Parse a free-text dose as a double. Ranges, values with thousands separators and words yield null."""
    text = col(dose)
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
