"""Keyed, format-preserving pseudonymization of PII: personal numbers, dates and addresses.

Each value is matched by regex, validated, and permuted among the valid values of its format: card
numbers still pass the Luhn check, and dates remain valid. For a given key, a value maps to the same
pseudonym in every document, regardless of punctuation, and distinct values never collide. The
implementation uses only built-in Spark expressions, with no lookup table or shuffle.

The key's digest appears as a literal in the query plan, so keep plans and event logs as private as
the key, or redact it with ``spark.sql.redaction.string.regex``.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_insert,
    array_join,
    array_position,
    array_prepend,
    char,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    floor,
    format_string,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    reverse,
    size,
    split,
    transform,
    upper,
    when,
    year,
    zip_with,
)

from tickwright.llm.columns import derive_columns, let, record, total
from tickwright.llm.feistel import FeistelCipher, cell

# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE IL",
    24: "CZ ES RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC",
    28: "CY HU PL",
    29: "BR UA",
    31: "MT",
}

MONTHS = """
    January February March April May June July August September October November December
""".split()

# The 73,049 days from 1900 through 2099, arranged as a 17 x 4,297 grid.
_FIRST_DAY = date(1900, 1, 1)
_DAY_ROWS = 17
_DAYS_PER_ROW = 4297


@dataclass(frozen=True)
class PiiFormat:
    """One text format for a kind of PII.

    ``field`` is a regex matching the parts of a value that may change; separators are preserved.
    ``rewrite`` takes those fields and a cipher, and returns new fields, or null for an invalid value.
    """

    kind: str
    pattern: str
    field: str
    rewrite: Callable[[Column, FeistelCipher], Column]


def pseudonymize(documents: DataFrame, key: str) -> DataFrame:
    """Pseudonymize ``text``, adding ``n_pseudonyms`` and ``pseudonym_kinds`` (in match order).

    Supported kinds are defined in :data:`PII_FORMATS`. Invalid values, such as 30 February or a
    number with a wrong check digit, are unchanged. Length is preserved, except for dates with a
    month name, where the day is not zero-padded. Null text stays null. Rows are processed
    independently and in full, so duplicates produce identical output. Empty input returns no rows,
    and other columns are preserved unless their names collide with an added column.
    """
    return _rewrite_texts(documents, FeistelCipher(key))


def restore(documents: DataFrame, key: str) -> DataFrame:
    """Reverse :func:`pseudonymize` using the same key. Note that "07 May" is restored as "7 May"."""
    return _rewrite_texts(documents, FeistelCipher(key, inverse=True))


def _rewrite_texts(documents: DataFrame, cipher: FeistelCipher) -> DataFrame:
    if not cipher.key:
        raise ValueError("pseudonyms need a key")

    def extract_values(text: Column) -> Column:
        return coalesce(regexp_extract_all(text, lit(_PII_PATTERN), 0), array())

    def rewrite_values(values: Column) -> Column:
        return transform(values, lambda value: _rewrite_value(value, cipher))

    def apply_replacements(matches: Column) -> Column:
        kinds = F.filter(matches, lambda match: match["pseudonym"].isNotNull())["kind"]
        values = transform(
            matches, lambda match: coalesce(match["pseudonym"], match["value"])
        )
        rewritten_text = _interleave(split("text", _PII_PATTERN), values)
        return record(
            text=when(size(kinds) > 0, rewritten_text).otherwise(col("text")),
            n_pseudonyms=size(kinds).cast("long"),
            pseudonym_kinds=kinds,
        )

    return derive_columns(
        documents, col("text"), extract_values, rewrite_values, apply_replacements
    )


def _rewrite_value(value: Column, cipher: FeistelCipher) -> Column:
    def rewrite_as(fmt: PiiFormat) -> Column:
        fields = regexp_extract_all(value, lit(fmt.field), 0)
        new_fields = let(fields, lambda bound_fields: fmt.rewrite(bound_fields, cipher))
        pseudonym = _interleave(split(value, fmt.field), new_fields)
        return record(kind=lit(fmt.kind), value=value, pseudonym=pseudonym)

    cases = (
        when(value.rlike(f"^(?:{fmt.pattern})$"), rewrite_as(fmt))
        for fmt in PII_FORMATS
    )
    return coalesce(*cases)


def _interleave(separators: Column, values: Column) -> Column:
    return array_join(
        zip_with(separators, values, lambda sep, value: concat_ws("", sep, value)), ""
    )


def _to_strings(numbers: Column) -> Column:
    return numbers.cast("array<string>")


def _zero_pad_like(fields: Column, numbers: Column) -> Column:
    return zip_with(
        fields, _to_strings(numbers), lambda old, new: lpad(new, F.length(old), "0")
    )


def _permute_characters(
    characters: Column, cipher: FeistelCipher, tweak: Column | str
) -> Column:
    """Map digits to digits and letters to letters. Case is preserved but does not affect the mapping."""

    def to_cell(character: Column) -> Column:
        code = F.ascii(upper(character))
        digit_cell = cell(code, ord("0"), ord("9"))
        letter_cell = cell(code, ord("A"), ord("Z"))
        return when(character <= "9", digit_cell).otherwise(letter_cell)

    def to_character(original: Column, code: Column) -> Column:
        return when(original >= "a", lower(char(code))).otherwise(char(code))

    codes = cipher.permute(transform(characters, to_cell), tweak)
    return zip_with(characters, codes, to_character)


def _rewrite_email(characters: Column, cipher: FeistelCipher) -> Column:
    return _permute_characters(characters, cipher, "email")


def _append_luhn_digit(digits: Column) -> Column:
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    weighted = transform(
        reverse(digits.cast("array<int>")),
        lambda digit, index: when(index % 2 == 0, doubled[digit]).otherwise(digit),
    )
    return array_append(digits, pmod(-total(weighted), lit(10)).cast("string"))


def _rewrite_card(digits: Column, cipher: FeistelCipher) -> Column:
    """Permute a card number, preserving the first (network) digit and recomputing the check digit."""
    is_valid = _append_luhn_digit(F.slice(digits, 1, size(digits) - 1)) == digits
    account = _permute_characters(F.slice(digits, 2, size(digits) - 2), cipher, "card")
    return when(is_valid, let(array_prepend(account, digits[0]), _append_luhn_digit))


def _rewrite_iban(characters: Column, cipher: FeistelCipher) -> Column:
    """Permute an IBAN, preserving the country code and recomputing the two check digits."""
    country = F.slice(characters, 1, 2)
    account = F.slice(characters, 5, size(characters))

    def update_mod_97(acc: Column, character: Column) -> Column:
        return concat(acc.cast("string"), conv(character, 36, 10)).cast("int") % 97

    def with_check_digits(number: Column) -> Column:
        remainder = aggregate(concat(number, country), lit(0), update_mod_97)
        check_digits = format_string("%02d", 98 - remainder * 100 % 97)
        return concat(country, split(check_digits, ""), number)

    new_account = _permute_characters(account, cipher, "iban")
    return when(
        with_check_digits(account) == characters, let(new_account, with_check_digits)
    )


def _rewrite_north_american_phone(digits: Column, cipher: FeistelCipher) -> Column:
    """Permute the last ten digits so that valid area codes and exchanges still start with 2-9."""

    def to_cell(digit: Column, index: Column) -> Column:
        leading_cell = when(digit < "2", cell(digit, 0, 1)).otherwise(cell(digit, 2, 9))
        return when(index.isin(0, 3), leading_cell).otherwise(cell(digit, 0, 9))

    cells = transform(F.slice(digits, -10, 10), to_cell)
    return concat(
        F.slice(digits, 1, size(digits) - 10),
        _to_strings(cipher.permute(cells, "phone")),
    )


def _rewrite_international_phone(digits: Column, cipher: FeistelCipher) -> Column:
    """Permute all but the first two digits, which identify the country or its region."""
    number = _permute_characters(F.slice(digits, 3, size(digits)), cipher, "phone")
    return concat(F.slice(digits, 1, 2), number)


def _rewrite_ssn(groups: Column, cipher: FeistelCipher) -> Column:
    """Permute an SSN, excluding all-zero groups and areas 666 and 900+, which are never issued."""
    area = when(groups[0] < "666", cell(groups[0], 1, 665)).otherwise(
        cell(groups[0], 667, 899)
    )
    cells = array(area, cell(groups[1], 1, 99), cell(groups[2], 1, 9999))
    return _zero_pad_like(groups, cipher.permute(cells, "ssn"))


def _rewrite_ip_address(octets: Column, cipher: FeistelCipher) -> Column:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    lower_bounds = lit([0, 10, 100])
    upper_bounds = lit([9, 99, 255])
    cells = transform(
        octets,
        lambda octet: cell(
            octet, lower_bounds[F.length(octet) - 1], upper_bounds[F.length(octet) - 1]
        ),
    )
    return _to_strings(cipher.permute(cells, "ip"))


def _rewrite_numeric_date(order: str, fields: Column, cipher: FeistelCipher) -> Column:
    """Permute a numeric date whose field order is given by ``order``, e.g. ``"dmy"``."""
    return _zero_pad_like(fields, _permute_date(order, fields, cipher))


def _rewrite_textual_date(fields: Column, cipher: FeistelCipher) -> Column:
    """Permute a date with a month name before or after the day, which may be an ordinal ("2nd")."""
    months = lit(MONTHS)
    day_index = fields[0].isin(MONTHS).cast("int")
    day_text = fields[day_index]
    month = array_position(months, fields[1 - day_index])
    day_number = regexp_extract(day_text, r"\d+", 0)

    def to_fields(new_date: Column) -> Column:
        day = concat_ws(
            "", new_date[0], when(day_text != day_number, _ordinal_suffix(new_date[0]))
        )
        month_and_year = array(months[new_date[1] - 1], new_date[2].cast("string"))
        return when(
            new_date.isNotNull(), array_insert(month_and_year, day_index + 1, day)
        )

    numeric_fields = array(day_number, month.cast("string"), fields[2])
    return let(_permute_date("dmy", numeric_fields, cipher), to_fields)


def _ordinal_suffix(day: Column) -> Column:
    suffix = when(day.isin(1, 21, 31), "st").when(day.isin(2, 22), "nd")
    return suffix.when(day.isin(3, 23), "rd").otherwise("th")


def _permute_date(order: str, fields: Column, cipher: FeistelCipher) -> Column:
    """Return the numeric fields of the permuted date, in the same order as the input."""
    date_string = concat_ws("-", *(fields[order.index(unit)] for unit in "ymd"))
    day_offset = datediff(date_string.try_cast("date"), lit(_FIRST_DAY))
    row = cell(floor(day_offset / _DAYS_PER_ROW), 0, _DAY_ROWS - 1)
    new_position = cipher.permute(
        array(row, cell(day_offset % _DAYS_PER_ROW, 0, _DAYS_PER_ROW - 1)), "date"
    )

    def to_fields(position: Column) -> Column:
        new_date = date_add(
            lit(_FIRST_DAY), (position[0] * _DAYS_PER_ROW + position[1]).cast("int")
        )
        date_parts = {"y": year(new_date), "m": F.month(new_date), "d": F.day(new_date)}
        return when(position.isNotNull(), array(*(date_parts[unit] for unit in order)))

    return let(new_position, to_fields)


_IBAN_PATTERN = "|".join(
    rf"(?:{'|'.join(countries.split())})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)

_MONTH_PATTERN = f"(?:{'|'.join(MONTHS)})"
_DAY_PATTERN = r"\d\d?(?:st|nd|rd|th)?"

PII_FORMATS = (
    PiiFormat(
        "email",
        r"[\w.%+-]{1,64}+@(?:[A-Za-z\d-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        r"[A-Za-z\d](?=.*@)",
        _rewrite_email,
    ),
    PiiFormat(
        "iban", rf"(?=[A-Z]{{2}}\d)(?:{_IBAN_PATTERN})", r"[A-Z\d]", _rewrite_iban
    ),
    PiiFormat(
        "card",
        r"\d{4}(?:\d{12}|(?:[ -]\d{4}){3})|[2-6]\d{3}(?:\d{9,15}|[ -]\d{6}[ -]\d{4,5})",
        r"\d",
        _rewrite_card,
    ),
    PiiFormat(
        "phone",
        r"\+1 ?\d{10}|(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        r"\d",
        _rewrite_north_american_phone,
    ),
    PiiFormat(
        "phone", r"\+[2-9](?:[ .-]?\d){7,14}", r"\d", _rewrite_international_phone
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", r"\d+", _rewrite_ssn),
    PiiFormat("ip", r"\d{1,3}(?:\.\d{1,3}){3}", r"\d+", _rewrite_ip_address),
    PiiFormat(
        "date",
        r"\d{4}(?:-\d\d-|/\d\d/)\d\d",
        r"\d+",
        partial(_rewrite_numeric_date, "ymd"),
    ),
    PiiFormat(
        "date", r"\d\d\.\d\d\.\d{4}", r"\d+", partial(_rewrite_numeric_date, "dmy")
    ),
    PiiFormat(
        "date", r"\d\d/\d\d/\d{4}", r"\d+", partial(_rewrite_numeric_date, "mdy")
    ),
    PiiFormat(
        "date",
        rf"(?:{_DAY_PATTERN} (?:of )?{_MONTH_PATTERN}|(?=[A-S]){_MONTH_PATTERN} {_DAY_PATTERN}),? \d{{4}}",
        r"[A-Z\d]\w*",
        _rewrite_textual_date,
    ),
)

# Do not match inside a longer word or number, but allow a time of day to follow a date.
_PII_PATTERN = (
    rf"(?<![A-Za-z\d])(?<!\d\.)(?:{'|'.join(fmt.pattern for fmt in PII_FORMATS)})"
    r"(?:(?![A-Za-z\d]|\.\d)|(?=T\d\d:))"
)
