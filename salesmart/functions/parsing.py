"""Strict parsers for raw string fields. Unparseable values become null, with ANSI mode on or off.

Spark's casts alone are not enough. They accept invalid input (tabs around a number, non-ASCII digits, `2026-6-1`)
and reject valid input (`7.0` as an integer), and casting via double loses precision for ids above 2^53.

The expressions are deliberately short: all fields of a row are parsed in one generated method, and
the JVM does not JIT-compile methods larger than 8,000 bytes.
"""

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract, regexp_replace, substring_index, when

from salesmart.schemas import UNIT_AMOUNT_TYPE

# Nearly all input numbers are plain, like 17 or 17.0, and take the fast path.
_PLAIN_NUMBER = r"^[0-9]++\.?+[0-9]*+\z"
_ANY_NUMBER = r"^ *+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *+\z"
_TWENTIETH_SIGNIFICANT_DIGIT = r"^([ +-]*+[0.]*+(?:[0-9]\.?){19})[0-9]"
# Year 0000 is invalid. In a path it still matches the date pattern, so the search stops there.
_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_BATCH_IN_PATH = r"dt=(?:0000-[0-9]{2}-[0-9]{2}|([0-9]{4}-[0-9]{2}-[0-9]{2}))"


def _is_near_zero(text: Column) -> Column:
    """Detect values like `0e99` and `1e-99999999`, which a cast to decimal would reject or spend minutes on."""
    return F.abs(text.cast("double")) < 1e-9


def whole_number(text: Column) -> Column:
    """Parse a numeric string as a bigint, truncating toward zero: `17`, `+17.9`, `0017` and `1.7E+1` are all 17."""
    fast_path = substring_index(text, ".", 1).try_cast("bigint")
    # A bigint has at most 19 digits, so a 20th is part of the fraction. Zeroing it keeps
    # the cast to decimal from rounding 7.999... up to 8.
    without_carry = regexp_replace(text, _TWENTIETH_SIGNIFICANT_DIGIT, r"$1\0")
    truncated = without_carry.try_cast("decimal(38,19)").try_cast("bigint")
    fallback = when(_is_near_zero(text), 0).otherwise(truncated)
    return when(text.rlike(_PLAIN_NUMBER), fast_path).when(
        text.rlike(_ANY_NUMBER), fallback
    )


def unit_amount(text: Column) -> Column:
    """Parse a numeric string, rounding half away from zero to the four decimal places used for prices."""
    fallback = when(_is_near_zero(text), "0").otherwise(text)
    number = when(text.rlike(_PLAIN_NUMBER), text).when(
        text.rlike(_ANY_NUMBER), fallback
    )
    return number.try_cast(UNIT_AMOUNT_TYPE)


def iso_date(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format."""
    return when(text.rlike(_ISO_DATE), text).try_cast("date")


def batch_folder_name(path: Column) -> Column:
    """Extract the unvalidated date string from the first `dt=yyyy-MM-dd` in a path; empty if there is none."""
    return regexp_extract(path, _BATCH_IN_PATH, 1)


def batch_date(path: Column) -> Column:
    """Parse a file's batch date from the first `dt=yyyy-MM-dd` in its path. Later matches are ignored."""
    return batch_folder_name(path).try_cast("date")


def batch_name(path: str) -> str | None:
    """Driver-side `batch_folder_name` for a job's input path. Return None if there is no match."""
    return next(iter(re.findall(_BATCH_IN_PATH, path)), None)


def require_batch_date(path: str) -> date:
    """Driver-side `batch_date` for a job's input path. Raise ValueError if it has no valid batch date."""
    try:
        return date.fromisoformat(batch_name(path) or "")
    except ValueError:
        raise ValueError(
            f"{path} names no batch: it needs a real date written as dt=YYYY-MM-DD"
        ) from None
