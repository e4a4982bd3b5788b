"""DuckDB SQL equivalents of the column expressions, used in the tests' reference queries."""


def fold_accents(text: str) -> str:
    """Transliterate Latin letters to ASCII. Only suitable for case-insensitive use."""
    folded = f"strip_accents({text})"
    for letters, replacement in {
        "ßẞ": "ss",
        "æÆ": "ae",
        "œŒ": "oe",
        "øØ": "o",
        "ðÐđĐ": "d",
        "þÞ": "th",
        "łŁ": "l",
    }.items():
        folded = f"regexp_replace({folded}, '[{letters}]', '{replacement}', 'g')"
    return folded


def normalize(text: str) -> str:
    """Normalise text to words of A-Z and 0-9 separated by single spaces."""
    return (
        f"upper(trim(regexp_replace({fold_accents(text)}, '[^A-Za-z0-9]+', ' ', 'g')))"
    )


def leading_words(repaired: str) -> str:
    """Extract the one- or two-word model key from normalised, repaired text."""
    is_two_word_key = (
        f"regexp_matches({repaired}, '^(GRAND|NEW|GREAT|PT) [^0-9 ][^ ][^ ]')"
    )
    return f"array_to_string(string_split({repaired}, ' ')[1:if({is_two_word_key}, 2, 1)], ' ')"


def model_key_from_normalized(text: str) -> str:
    """Derive the model key from already normalised text."""
    repaired = f"regexp_replace({text}, '[CHWZ]R V', 'CRV', 'g')"
    return leading_words(f"regexp_replace({repaired}, 'T CROSS|HB 20', 'TCROSS', 'g')")


def corrected_model_key_from_normalized(text: str) -> str:
    """Derive the model key, repairing compound names only by removing the space and only at the start of a word."""
    repaired = f"(' ' || {text})"
    for compound in ("CR V", "HR V", "WR V", "ZR V", "T CROSS", "HB 20"):
        repaired = f"replace({repaired}, ' {compound}', ' {compound.replace(' ', '')}')"
    return leading_words(f"ltrim({repaired})")


def model_key(text: str) -> str:
    """Normalise text and derive its model key."""
    return model_key_from_normalized(normalize(text))


def year(text: str) -> str:
    """Parse the build year, yielding null if it is invalid or out of range."""
    parsed_year = f"TRY_CAST({text} AS INTEGER)"
    return f"CASE WHEN regexp_full_match({text}, '[0-9]+') AND {parsed_year} BETWEEN 1900 AND 2027 THEN {parsed_year} END"


def parse_quantity(text: str) -> str:
    """Parse a quantity and round it to an integer."""
    is_number = rf"regexp_full_match({text}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
    return f"CASE WHEN {is_number} THEN TRY_CAST(round(TRY_CAST(trim({text}) AS DECIMAL(38, 18))) AS BIGINT) END"


def strip(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({text}, '^{whitespace}|{whitespace}$', '', 'g')"


def month_start(label: str) -> str:
    """Convert a label to the first day of its month, or null if the label is invalid."""
    month_names = "janeiro|fevereiro|marco|abril|maio|junho|julho|agosto|setembro|outubro|novembro|dezembro"
    month = f"list_position(string_split('{month_names}', '|'), split_part({label}, '_', 1))"
    is_valid_label = f"regexp_full_match({label}, '({month_names})_[0-9]{{4}}') AND right({label}, 4) >= '1900'"
    return f"CASE WHEN {is_valid_label} THEN make_date(TRY_CAST(right({label}, 4) AS INTEGER), {month}, 1) END"


def total(value: str, condition: str = "true") -> str:
    """Sum ``value`` as BIGINT over the rows matching ``condition``, yielding 0 if none match."""
    return f"coalesce(sum({value}) FILTER (WHERE {condition}), 0)::BIGINT"
