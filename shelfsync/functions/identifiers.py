"""Column expressions for shared-catalog control numbers.

A usable number is written as the seven-character prefix ``(OCoLC)`` in any
ASCII case, then an optional sign and ASCII digits, with optional U+0020
padding around them, and must fit a signed 64-bit integer. Everything else
(other agencies, ``ocm``/``ocn`` spellings, decimals, exponents, tabs,
newlines, full-width digits, overflow) is rejected rather than guessed at.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Canonical prefix written in front of every exported number.
OCLC_PREFIX = "(OCoLC)"

# The prefix in any ASCII case, at the very start of the value.
_PREFIX_RE = r"^\([Oo][Cc][Oo][Ll][Cc]\)"
# The prefix exactly as written in the canonical form.
_EXACT_PREFIX_RE = r"^\(OCoLC\)"
# After the prefix: space padding, optional sign and digits, space padding, end of text.
_DIGITS_RE = r" *([+-]?[0-9]+) *\z"

# A repairable value in compatibility form: the prefix, perhaps one of the letter
# codes that mark a number's length, and digits, with white space where it is harmless.
_REPAIR_RE = (r"^\p{IsWhite_Space}*\([Oo][Cc][Oo][Ll][Cc]\)\p{IsWhite_Space}*"
              r"(?:[Oo][Cc][MmNn]|[Oo][Nn])?([0-9]+)\p{IsWhite_Space}*\z")


def has_prefix(value: Column) -> Column:
    """First seven characters equal the prefix, ignoring ASCII case."""
    return F.coalesce(value.rlike(_PREFIX_RE), F.lit(False))


def parse_number(value: Column, case_sensitive: bool = False) -> Column:
    """The number a control number spells, or null when it is malformed.

    With ``case_sensitive`` the prefix must be written exactly as the
    canonical one, for catalogs whose text comparison respects case.
    """
    prefix = _EXACT_PREFIX_RE if case_sensitive else _PREFIX_RE
    digits = F.regexp_extract(value, prefix + _DIGITS_RE, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def format_number(number: Column) -> Column:
    """Exported form: the canonical prefix and the number in plain decimal."""
    return F.concat(F.lit(OCLC_PREFIX), number.cast("string"))


@F.pandas_udf(StringType())
def compatibility_form(values: pd.Series) -> pd.Series:
    """Unicode NFKC: full-width digits and brackets become plain ones, for example."""
    return values.map(lambda text: unicodedata.normalize("NFKC", text), na_action="ignore")


def repaired_number(value: Column) -> Column:
    """The positive number that a malformed value in compatibility form means, or null."""
    digits = F.regexp_extract(value, _REPAIR_RE, 1)
    number = F.when(digits != "", digits.try_cast("bigint"))
    return F.when(number > 0, number)
