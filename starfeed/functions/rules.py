"""The field rules of the booking contract, as Spark column expressions.

Rules work on columns prepared by the caller: the text of a field when it was
sent as a JSON string (``text``), its variant type name (``kind``) and, where a
rule reads numbers, its value as a decimal. Keeping those as plain columns
lets Spark evaluate each variant lookup once and keeps the generated code small.
Every rule returns the normalised value, null when the field fails; the pass
flag is that value being present.

Only built-in expressions are used, so the rules run inside whole-stage code
generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
INEXACT_KINDS = ("FLOAT", "DOUBLE")


def is_number(kind: Column) -> Column:
    """Whether a variant's type name is that of a number."""
    # Most values are strings, which one comparison tells.
    return (kind != F.lit("STRING")) & (kind.startswith("DECIMAL") | kind.isin(*INTEGER_KINDS, *INEXACT_KINDS))


# --- UUID -----------------------------------------------------------------

_HEX = "[0-9a-fA-F]"
_UUID_BODY = (f"(?:{_HEX}{{32}}|{_HEX}{{8}}-{_HEX}{{4}}-{_HEX}{{4}}-"
              f"{_HEX}{{4}}-{_HEX}{{12}})")
# Bare or hyphenated 32 hex digits, optionally in braces or after urn:uuid: (not both).
UUID_PATTERN = f"^(?:{_UUID_BODY}|\\{{{_UUID_BODY}\\}}|urn:uuid:{_UUID_BODY})\\z"
_UUID_PARTS = "^(?:urn:uuid:|\\{)?" + "-?".join(f"({_HEX}{{{n}}})" for n in (8, 4, 4, 4, 12)) + "\\}?\\z"
# The usual form, which needs no rewriting.
_HYPHENATED_UUID = f"^{_HEX}{{8}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{12}}\\z"


def canonical_uuid(text: Column) -> Column:
    """Lower-case hyphenated 8-4-4-4-12 form of a UUID text; null if it is not one."""
    return (F.when(text.rlike(_HYPHENATED_UUID), F.lower(text))
            .when(text.rlike(UUID_PATTERN), F.lower(F.regexp_replace(text, _UUID_PARTS, "$1-$2-$3-$4-$5"))))


# --- Email ----------------------------------------------------------------

# Characters allowed in an unquoted local part (RFC 5322 atext).
_ATOM = "[A-Za-z0-9!#$%&'*+/=?^_`{|}~-]+"
_LABEL = "[A-Za-z0-9](?:[A-Za-z0-9-]{0,61}[A-Za-z0-9])?"
EMAIL_PATTERN = f"^{_ATOM}(?:\\.{_ATOM})*@{_LABEL}(?:\\.{_LABEL})+\\z"


def normalised_email(text: Column) -> Column:
    """The address with its domain in lower case; null unless it is an ordinary
    ASCII address (local part up to 64, whole up to 254 characters, last label
    not all digits)."""
    local = F.substring_index(text, "@", 1)
    domain = F.substring_index(text, "@", -1)
    ok = (text.rlike(EMAIL_PATTERN) & (F.length(local) <= 64) & (F.length(text) <= 254)
          & ~domain.rlike("\\.[0-9]+$"))
    return F.when(ok, F.concat(local, F.lit("@"), F.lower(domain)))


# --- Timestamps -----------------------------------------------------------

# Date, or date and time with optional seconds, fraction and zone suffix.
TIMESTAMP_PATTERN = (
    "^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    "(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\\.[0-9]{1,6})?)?"
    "(?:Z|[+-][0-9]{2}:[0-9]{2})?)?\\z")
EPOCH_TEXT_PATTERN = "^[+-]?[0-9]+(?:\\.[0-9]+)?\\z"
# Epoch values above this magnitude are milliseconds rather than seconds.
EPOCH_MILLIS_ABOVE = 2e10
# Seconds between 1970-01-01 and 10000-01-01; later instants are not readable.
_EPOCH_LIMIT = 253402300800


def iso_text_to_timestamp(text: Column) -> Column:
    """Zoneless timestamp from ISO text; a zone suffix is dropped, keeping the wall clock.
    Null when the text has another shape or names a day or time that does not exist.

    The shape is checked first; Spark's own cast then reads every accepted form
    (date only, ``T`` or space, optional seconds and fraction) and rejects days
    and times that do not exist.
    """
    # In texts of that shape, only a zone has a colon third from the end after a sign.
    offset = F.substring(text, -6, 1).isin("+", "-") & (F.substring(text, -3, 1) == ":")
    wall_clock = (F.when(text.endswith("Z"), F.substring(text, F.lit(1), F.length(text) - 1))
                  .when(offset, F.substring(text, F.lit(1), F.length(text) - 6)).otherwise(text))
    return F.when(text.rlike(TIMESTAMP_PATTERN), wall_clock.try_cast("timestamp_ntz"))


def epoch_to_timestamp(value: Column) -> Column:
    """UTC wall clock of an epoch value in seconds, or milliseconds above 2e10."""
    secs = F.when(F.abs(value) > F.lit(EPOCH_MILLIS_ABOVE), value / F.lit(1000)).otherwise(value)
    micros = F.round(secs * F.lit(1000000), 0).cast("bigint")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(F.abs(secs) < F.lit(_EPOCH_LIMIT),
                  F.timestamp_add("MICROSECOND", micros, epoch))


def epoch_value(text: Column, kind: Column, number: Column) -> Column:
    """The epoch number a field holds: a JSON number, or a string of digits."""
    return (F.when(text.rlike(EPOCH_TEXT_PATTERN), text.try_cast("decimal(38,6)"))
            .when(is_number(kind), number))


def timestamp_value(text: Column, epoch: Column) -> Column:
    """A readable date-time: ISO text first, then an epoch value."""
    return F.coalesce(iso_text_to_timestamp(text), epoch_to_timestamp(epoch))


# --- Decimal amounts --------------------------------------------------------

# Exponents of more than 18 digits don't fit the arithmetic here; such text is not accepted.
DECIMAL_TEXT_PATTERN = "^[+-]?[0-9]+(?:\\.[0-9]+)?(?:[eE][+-]?0*[0-9]{1,18})?\\z"
#: Numerals that are in plain notation already.
_PLAIN_PATTERN = "^(?!-0\\z)-?(?:0|[1-9][0-9]{0,99})(?:\\.[0-9]{0,99}[1-9])?\\z"
_NUMBER_PARTS = "^([+-]?)([0-9]*)(?:\\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?\\z"
#: Numbers with more digits than this in plain notation keep a power of ten.
MOST_DIGITS = 1_000_000


def decimal_numeral(text: Column, kind: Column, rendered: Column, sent: Column) -> Column:
    """Numeral text of an amount: a string numeral as sent, or a JSON number as the variant renders
    it or, where that went through a double, as it was ``sent``; null for anything else
    (booleans, NaN, other text)."""
    number = F.when(kind.isin(*INEXACT_KINDS), F.coalesce(sent, rendered)).otherwise(rendered)
    numeral = F.when(is_number(kind), number).otherwise(text)
    exact = kind.startswith("DECIMAL") | kind.isin(*INTEGER_KINDS)
    return F.when(exact, rendered).when(numeral.rlike(DECIMAL_TEXT_PATTERN), numeral)


def with_plain_decimals(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add, for each ``source -> target``, the exact value of the numeral in
    ``source`` in plain notation: no exponent, no leading plus, no leading or
    trailing zeros beyond the units digit; zero is ``0``. A value of more than
    ``MOST_DIGITS`` digits is written as a whole number and a power of ten, ``125e9999998``.

    Most numerals are plain as they are. The others are taken apart in three projections, so that
    each intermediate part is computed once.
    """
    df = df.select("*", *[F.when(~F.col(src).rlike(_PLAIN_PATTERN), F.col(src)).alias(f"_{dst}_other")
                          for src, dst in columns.items()])
    step1 = []
    for dst in columns.values():
        p = f"_{dst}"
        t = F.col(p + "_other")
        exponent = F.coalesce(
            F.nullif(F.regexp_extract(t, _NUMBER_PARTS, 4), F.lit("")).try_cast("bigint"),
            F.lit(0))
        int_part = F.regexp_extract(t, _NUMBER_PARTS, 2)
        step1 += [
            F.regexp_extract(t, _NUMBER_PARTS, 1).alias(p + "_sign"),
            F.concat(int_part, F.regexp_extract(t, _NUMBER_PARTS, 3)).alias(p + "_digits"),
            (F.length(int_part) + exponent).alias(p + "_point0"),
        ]
    out = df.select("*", *step1)

    step2 = []
    for dst in columns.values():
        p = f"_{dst}"
        digits = F.col(p + "_digits")
        stripped = F.regexp_replace(digits, "^0+", "")
        step2 += [
            (F.col(p + "_point0") - (F.length(digits) - F.length(stripped))).alias(p + "_point"),
            F.regexp_replace(stripped, "0+$", "").alias(p + "_sig"),
        ]
    out = out.select("*", *step2)

    step3 = []
    for src, dst in columns.items():
        p = f"_{dst}"
        sig, point = F.col(p + "_sig"), F.col(p + "_point")
        n = F.length(sig)
        length = F.greatest(point, F.lit(1)) + F.greatest(n - point, F.lit(0))

        def zeros(count: Column) -> Column:
            return F.repeat(F.lit("0"), F.least(count, F.lit(MOST_DIGITS)).cast("int"))

        body = (
            F.when(n == 0, F.lit("0"))
            .when(length > MOST_DIGITS, F.concat(sig, F.lit("e"), (point - n).cast("string")))
            .when(point <= 0, F.concat(F.lit("0."), zeros(-point), sig))
            .when(point >= n, F.concat(sig, zeros(point - n)))
            .otherwise(F.concat(F.substring(sig, F.lit(1), point.cast("int")), F.lit("."),
                                F.substr(sig, point.cast("int") + 1))))
        negative = (F.col(p + "_sign") == F.lit("-")) & (n > 0)
        step3.append(F.when(F.col(p + "_other").isNotNull(),
                            F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), body))
                     .otherwise(F.col(src)).alias(dst))
    helpers = [f"_{dst}_{s}" for dst in columns.values()
               for s in ("other", "sign", "digits", "point0", "point", "sig")]
    return out.select("*", *step3).drop(*helpers)


# --- Whole numbers ----------------------------------------------------------

INTEGER_TEXT_PATTERN = "^[+-]?[0-9]+\\z"


def whole_number(text: Column, kind: Column, number: Column, flag: Column) -> Column:
    """The integer a field is read as: an integer as is, a number with zero fraction,
    true as 1 and false as 0, or a string of an optional sign and digits.

    ``number`` is the field as decimal(38,18) and ``flag`` as boolean.
    """
    return (
        F.when(kind.isin(*INTEGER_KINDS), F.floor(number))
        .when(is_number(kind), F.when(number == F.floor(number), F.floor(number)))
        .when(kind == F.lit("BOOLEAN"), F.when(flag, F.lit(1)).otherwise(F.lit(0)))
        .when(text.rlike(INTEGER_TEXT_PATTERN), text.try_cast("decimal(38,0)")))


def in_range(number: Column, low: int, high: int) -> Column:
    return F.when(number.between(low, high), number.cast("int"))
