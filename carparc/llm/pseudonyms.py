"""Format-preserving pseudonymization of PII, using only DataFrame functions.

Each value is validated, encoded as an array of symbols, and permuted by a keyed Feistel network with
character-wise addition (Bellare, Rogaway and Spies, 2010). A card number maps to another valid card number
and a date to another date, preserving length and separators. No lookup table or join is needed: the mapping
is deterministic across documents and runs, collision-free, and reversible with the key.
"""

import datetime
import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    char,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    day,
    floor,
    forall,
    format_string,
    get,
    left,
    length,
    lit,
    month,
    pmod,
    regexp_extract,
    regexp_extract_all,
    repeat,
    reverse,
    right,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    year,
    zip_with,
)

from carparc.llm.columns import with_struct_fields

ROUNDS = 10

# Matches must start and end at word boundaries, except for the date part of a timestamp.
_VALUE_START = r"(?<![A-Za-z0-9])"
_VALUE_END = r"(?:(?![A-Za-z0-9])|(?=T\d\d:))"

# Dates from 1900 to 2099 are valid. That is 73,049 = 17 * 4,297 days, so a date is encoded as two symbols.
_FIRST_DAY = datetime.date(1900, 1, 1)
_LAST_DAY = datetime.date(2099, 12, 31)
_DAY_RADICES = (17, 4297)
# Over a fifth of all dates fit any given format, so the probability of exceeding this limit is below 1e-24.
_MAX_CYCLE_WALK_STEPS = 256


@dataclass(frozen=True)
class Feistel:
    """A keyed permutation of symbol arrays, or its inverse. Each ``tweak`` selects an independent permutation."""

    secret: str
    tweak: str
    inverse: bool = False

    def permute(self, symbols: Column, radices: Column) -> Column:
        """Permute an array of integers, each less than its radix. Rounds alternate which half masks the other."""

        def apply_rounds(radices: Column) -> Column:
            def apply_round(state: Column, round_index: Column) -> Column:
                def is_masked(index: Column) -> Column:
                    return (2 * index < size(radices)) == (round_index % 2 == 0)

                def apply_mask(round_key: Column) -> Column:
                    def mask_symbol(symbol: Column, index: Column) -> Column:
                        pad = conv(
                            left(sha2(concat_ws("|", round_key, index), 256), lit(15)),
                            16,
                            10,
                        )
                        shifted = (
                            symbol - pad.cast("long")
                            if self.inverse
                            else symbol + pad.cast("long")
                        )
                        return when(
                            is_masked(index), pmod(shifted, get(radices, index))
                        ).otherwise(symbol)

                    return transform(state, mask_symbol)

                other_half = F.filter(state, lambda _, index: ~is_masked(index)).cast(
                    "string"
                )
                inputs = (
                    lit(f"{self.secret}|{self.tweak}"),
                    round_index,
                    radices.cast("string"),
                    other_half,
                )
                return _let(sha2(concat_ws("|", *inputs), 256), apply_mask)

            order = list(range(ROUNDS))
            return aggregate(
                lit(order[::-1] if self.inverse else order),
                symbols.cast("array<long>"),
                apply_round,
            )

        return _let(radices, apply_rounds)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII throughout ``text`` with pseudonyms, and add ``pii_kinds`` and the count ``n_pii``.

    ``FORMATS`` defines the supported kinds. Values that fail validation are left unchanged. A null text stays
    null and has no findings. Rows are processed independently, so duplicates get identical results. Existing
    ``pii_kinds`` and ``n_pii`` columns are replaced; other columns pass through. The query plan contains a hash
    of the key that is enough to reverse the pseudonyms, so treat Spark's logs as being as sensitive as the key.
    """
    return _permute_values(docs, key, inverse=False)


def restore(docs: DataFrame, key: str) -> DataFrame:
    """Reverse ``pseudonymize`` using the same key."""
    return _permute_values(docs, key, inverse=True)


def _permute_values(docs: DataFrame, key: str, inverse: bool) -> DataFrame:
    if not key:
        raise ValueError("pseudonyms need a key")
    secret = hashlib.sha256(key.encode()).hexdigest()
    pii_pattern = f"{_VALUE_START}(?:{'|'.join(pattern for pattern, _ in FORMATS.values())}){_VALUE_END}"

    def build_finding(value: Column) -> Column:
        cases = [
            when(
                value.rlike(rf"\A(?:{pattern})\z"),
                struct(
                    lit(kind).alias("kind"),
                    convert(value, Feistel(secret, kind, inverse)).alias("pseudonym"),
                ),
            )
            for kind, (pattern, convert) in FORMATS.items()
        ]
        return struct(value.alias("value"), coalesce(*cases).alias("as"))

    def build_result(findings: Column) -> Column:
        replacements = transform(
            findings,
            lambda finding: coalesce(finding["as"]["pseudonym"], finding["value"]),
        )
        kinds = F.filter(
            findings["as"], lambda finding: finding["pseudonym"].isNotNull()
        )["kind"]
        rewritten = when(
            size(kinds) > 0, _replace_matches(text, pii_pattern, replacements)
        ).otherwise(text)
        return struct(
            rewritten.alias("text"),
            kinds.alias("pii_kinds"),
            size(kinds).cast("long").alias("n_pii"),
        )

    text = col("text").cast("string")
    # Every format contains a digit or an at sign, so prefilter on those before running the expensive regex.
    values = when(text.rlike("[0-9@]"), _extract_matches(text, pii_pattern)).otherwise(
        array()
    )
    return with_struct_fields(
        docs,
        _let(transform(values, build_finding), build_result),
        ["text", "pii_kinds", "n_pii"],
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, no matter how often ``body`` references it."""
    return get(transform(array(value), lambda bound: body(bound)), 0)


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    segments = split(text, pattern)
    replacements = replacements.cast("array<string>")
    return array_join(
        zip_with(
            segments, replacements, lambda segment, value: concat_ws("", segment, value)
        ),
        "",
    )


def _permute_characters(text: Column, feistel: Feistel) -> Column:
    """Map digits to digits and ASCII letters to letters of the same case, leaving other characters unchanged."""

    def permute_matches(characters: Column) -> Column:
        offsets = transform(
            characters,
            lambda c: F.ascii(when(c >= "a", "a").when(c >= "A", "A").otherwise("0")),
        )
        radices = transform(characters, lambda c: when(c >= "A", 26).otherwise(10))
        symbols = feistel.permute(
            zip_with(characters, offsets, lambda c, offset: F.ascii(c) - offset),
            radices,
        )
        return zip_with(symbols, offsets, lambda symbol, offset: char(symbol + offset))

    return _let(
        text,
        lambda text: _replace_matches(
            text,
            "[A-Za-z0-9]",
            _let(_extract_matches(text, "[A-Za-z0-9]"), permute_matches),
        ),
    )


def _permute_middle_group(value: Column, pattern: str, feistel: Feistel) -> Column:
    """Permute the second of the pattern's three capture groups, leaving the other two unchanged."""
    prefix, middle, suffix = (
        regexp_extract(value, pattern, group) for group in (1, 2, 3)
    )
    return concat(prefix, _permute_characters(middle, feistel), suffix)


def _permute_email(value: Column, feistel: Feistel) -> Column:
    """Permute an email address, preserving the top-level domain."""
    return _permute_middle_group(value, r"()(.*)(\.[A-Za-z]+)", feistel)


def _permute_phone(value: Column, feistel: Feistel) -> Column:
    """Permute a phone number, preserving the country code."""
    return _permute_middle_group(value, r"(\+\d{1,3}(?=\D)|\+\d|)(.*)()", feistel)


def _permute_card(value: Column, feistel: Feistel) -> Column:
    """Permute a Luhn-valid card number, preserving the first digit and recomputing the check digit."""

    def check_digit(payload: Column) -> Column:
        digits = reverse(_extract_matches(payload, r"\d").cast("array<long>"))
        weighted = transform(
            digits, lambda d, i: when((i % 2 == 0) & (d < 9), d * 2 % 9).otherwise(d)
        )
        return pmod(
            -aggregate(weighted, lit(0).cast("long"), lambda total, d: total + d), 10
        ).cast("string")

    payload = left(value, length(value) - 1)
    pseudonym = _let(
        _permute_middle_group(payload, "(.)(.*)()", feistel),
        lambda permuted: concat(permuted, check_digit(permuted)),
    )
    return when(check_digit(payload) == right(value, lit(1)), pseudonym)


def _permute_iban(value: Column, feistel: Feistel) -> Column:
    """Permute an IBAN that passes the mod-97 check, preserving the country code and recomputing the check digits."""
    country = left(value, lit(2))
    account = substr(value, lit(5))

    def check_digits(account: Column) -> Column:
        characters = _extract_matches(concat(account, country, lit("00")), r"\w")
        numbers = transform(
            characters, lambda character: conv(character, 36, 10).cast("int")
        )
        remainder = aggregate(
            numbers, lit(0), lambda r, n: (r * when(n < 10, 10).otherwise(100) + n) % 97
        )
        return format_string("%02d", 98 - remainder)

    pseudonym = _let(
        _permute_characters(account, feistel),
        lambda permuted: concat(country, check_digits(permuted), permuted),
    )
    return when(check_digits(account) == substring(value, 3, 2), pseudonym)


def _permute_numbers(
    value: Column, feistel: Feistel, get_bounds: Callable[[Column, Column], Column]
) -> Column:
    """Permute numeric fields within their inclusive bounds, preserving widths. Return null if any is out of range."""

    def permute_fields(fields: Column) -> Column:
        ranges = transform(fields, get_bounds)
        numbers = fields.cast("array<long>")
        is_valid = forall(
            zip_with(numbers, ranges, lambda n, r: n.between(r[0], r[1])),
            lambda in_range: in_range,
        )
        symbols = zip_with(numbers, ranges, lambda n, r: n - r[0])
        permuted = feistel.permute(
            symbols, transform(ranges, lambda r: r[1] - r[0] + 1)
        )
        return when(
            is_valid,
            _replace_numbers(value, zip_with(permuted, ranges, lambda n, r: n + r[0])),
        )

    return _let(_extract_matches(value, r"\d+"), permute_fields)


def _replace_numbers(value: Column, numbers: Column) -> Column:
    """Replace the numeric fields in ``value`` with ``numbers``, zero-padded to the original widths."""

    def zero_pad(number: Column, field: Column) -> Column:
        return concat(repeat(lit("0"), length(field) - length(number)), number)

    return _replace_matches(
        value,
        r"\d+",
        zip_with(
            numbers.cast("array<string>"), _extract_matches(value, r"\d+"), zero_pad
        ),
    )


def _permute_ipv4(value: Column, feistel: Feistel) -> Column:
    """Permute an IPv4 address, preserving each octet's digit count. Return null if any octet exceeds 255."""

    def get_bounds(octet: Column, _: Column) -> Column:
        number = octet.cast("int")
        return (
            when(number < 10, lit([0, 9]))
            .when(number < 100, lit([10, 99]))
            .otherwise(lit([100, 255]))
        )

    return _permute_numbers(value, feistel, get_bounds)


def _permute_ssn(value: Column, feistel: Feistel) -> Column:
    """Permute a valid SSN: no field may be zero, and the area number must be below 900 and not 666."""

    def get_bounds(field: Column, index: Column) -> Column:
        area_bounds = when(field < "666", lit([1, 665])).otherwise(lit([667, 899]))
        return (
            when(index == 0, area_bounds)
            .when(index == 1, lit([1, 99]))
            .otherwise(lit([1, 9999]))
        )

    return _permute_numbers(value, feistel, get_bounds)


def _permute_date(value: Column, feistel: Feistel) -> Column:
    """Permute a valid calendar date. Ambiguous dates are parsed day-first.

    Uses cycle walking: the permutation is reapplied until the result fits the original field widths and its
    day exceeds 12 only when the original's does, and vice versa, so the pseudonym parses in the same field order.
    """

    def cycle_walk(date: Column) -> Column:
        def check_candidate(candidate: Column) -> Column:
            fits_format = ((day(candidate) > 12) == (day(date) > 12)) & (
                length(_format_date(candidate, value)) == length(value)
            )
            return struct(candidate.alias("day"), fits_format.alias("fits"))

        def step(state: Column, _: Column) -> Column:
            return when(state["fits"], state).otherwise(
                _let(_permute_day(state["day"], feistel), check_candidate)
            )

        initial = struct(date.alias("day"), lit(None).cast("boolean").alias("fits"))
        pseudonym = aggregate(
            sequence(lit(1), lit(_MAX_CYCLE_WALK_STEPS)),
            initial,
            step,
            lambda state: _format_date(state["day"], value),
        )
        return when(date.between(_FIRST_DAY, _LAST_DAY), pseudonym)

    return _let(_parse_date(value), cycle_walk)


def _select_by_date_order(
    value: Column, year_first: Column, month_first: Column, day_first: Column
) -> Column:
    parts = _extract_matches(value, r"\d+")
    return (
        when(length(parts[0]) == 4, year_first)
        .when(parts[1].cast("int") > 12, month_first)
        .otherwise(day_first)
    )


def _parse_date(value: Column) -> Column:
    a, b, c = (_extract_matches(value, r"\d+")[index] for index in range(3))
    year_month_day = _select_by_date_order(
        value, array(a, b, c), array(c, a, b), array(c, b, a)
    )
    return array_join(year_month_day, "-").try_cast("date")


def _format_date(date: Column, template: Column) -> Column:
    y, m, d = year(date), month(date), day(date)
    return _replace_numbers(
        template,
        _select_by_date_order(template, array(y, m, d), array(m, d, y), array(d, m, y)),
    )


def _permute_day(date: Column, feistel: Feistel) -> Column:
    days, (high_radix, low_radix) = datediff(date, lit(_FIRST_DAY)), _DAY_RADICES
    symbols = feistel.permute(
        array(floor(days / low_radix), days % low_radix), lit([high_radix, low_radix])
    )
    return _let(
        symbols,
        lambda permuted: date_add(
            lit(_FIRST_DAY), (permuted[0] * low_radix + permuted[1]).cast("int")
        ),
    )


# Maps each PII kind to its regex and the function that validates and pseudonymizes it. The first match wins.
FORMATS: dict[str, tuple[str, Callable[[Column, Feistel], Column]]] = {
    "email": (
        r"(?<![\p{L}\d._%+-])[\p{L}\d._%+-]++@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
        _permute_email,
    ),
    "iban": (
        r"[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)",
        _permute_iban,
    ),
    "card": (
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _permute_card,
    ),
    "ssn": (r"\d{3}-\d{2}-\d{4}", _permute_ssn),
    "ipv4": (r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _permute_ipv4),
    "date": (
        r"(?<!\d\.)(?:\d{4}[-/.]\d\d?[-/.]\d\d?|\d\d?[-/.]\d\d?[-/.]\d{4})(?!\.\d)",
        _permute_date,
    ),
    "phone": (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+[1-9](?:[ ()-]{0,2}\d){7,14}(?!\.\d)",
        _permute_phone,
    ),
}
