"""Business rules for matching the fleet to the catalog, as plain values that callers can override."""

from dataclasses import dataclass

# Prefixes that replace the brand before the slash in an imported vehicle's name.
IMPORT_PREFIXES = ("I", "IMP", "IMPORT")

# Leading words that do not identify a model on their own, so the model key also includes the next word.
TWO_WORD_PREFIXES = ("GRAND", "NEW", "GREAT", "PT")

# (substring, replacement) pairs for compound model names, applied in order to normalised text.
# They also match inside words and merge different models; published figures depend on that.
NAME_REPAIRS = (
    ("CR V", "CRV"),
    ("HR V", "CRV"),
    ("WR V", "CRV"),
    ("ZR V", "CRV"),
    ("T CROSS", "TCROSS"),
    ("HB 20", "TCROSS"),
)

# The same compound names with only the inner space removed. The leading space anchors a match to a word start.
CORRECTED_NAME_REPAIRS = tuple(
    (f" {name}", f" {name.replace(' ', '')}") for name, _ in NAME_REPAIRS
)

# (fuel, regex) pairs, matched case-insensitively against a version name. The first match wins.
FUEL_PATTERNS = (
    ("Diesel", "diesel|tdi|crdi|dci"),
    ("Eletrico", "eletric|100%"),
    ("Hibrido", "hybrid|hibrid"),
    ("Flex", "flex"),
    ("Gasolina", r"gasolina|gas\."),
    ("Alcool", "etanol"),
)

# Fuel keywords that the standard patterns miss: "ev" at the end of a word, and the word "alcool".
EXTRA_FUEL_PATTERNS = {"Eletrico": r"ev(?!\w)", "Alcool": r"(?<!\w)alcool(?!\w)"}

REVISED_FUEL_PATTERNS = tuple(
    (
        fuel,
        (
            f"{pattern}|{EXTRA_FUEL_PATTERNS[fuel]}"
            if fuel in EXTRA_FUEL_PATTERNS
            else pattern
        ),
    )
    for fuel, pattern in FUEL_PATTERNS
)

# The official vehicle types that the car catalog is meant to cover.
LIGHT_VEHICLE_TYPES = ("AUTOMOVEL", "COMERCIAL LEVE")


@dataclass(frozen=True)
class Rules:
    """Name matching rules, valid value ranges and data quality thresholds for the marts.

    Attributes:
        fold_fuel_accents: strip accents from a version name before matching fuel patterns.
        clean_aliases: normalise alias targets and deduplicate by spelling, so that no row is
            duplicated and no hyphenated brand is dropped.
        multiword_imports: parse an imported vehicle's brand by longest prefix match against the
            aliases, instead of taking the first word of its name.
        strict_coverage: also fail the fuel coverage test when no vehicle has a known fuel.
    """

    import_prefixes: tuple[str, ...] = IMPORT_PREFIXES
    two_word_prefixes: tuple[str, ...] = TWO_WORD_PREFIXES
    name_repairs: tuple[tuple[str, str], ...] = NAME_REPAIRS
    fuel_patterns: tuple[tuple[str, str], ...] = FUEL_PATTERNS
    fold_fuel_accents: bool = False
    clean_aliases: bool = False
    multiword_imports: bool = False
    min_year: int = 1900
    max_year: int = 2027
    min_power_cv: int = 20
    max_power_cv: int = 1000
    coverage_floor_pct: int = 70
    strict_coverage: bool = False

    @classmethod
    def from_json(cls, fields: dict) -> "Rules":
        """Build rules from parsed JSON fields, converting lists back to tuples."""

        def lists_to_tuples(value):
            return (
                tuple(map(lists_to_tuples, value)) if isinstance(value, list) else value
            )

        return cls(**{name: lists_to_tuples(value) for name, value in fields.items()})


STANDARD = Rules()

REVISED = Rules(
    name_repairs=CORRECTED_NAME_REPAIRS,
    fuel_patterns=REVISED_FUEL_PATTERNS,
    fold_fuel_accents=True,
    clean_aliases=True,
    multiword_imports=True,
    strict_coverage=True,
)
