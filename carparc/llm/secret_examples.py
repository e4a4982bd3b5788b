"""Seed training data for the secret scanner: synthetic credentials in common formats, plus hard negatives.

All values are randomly generated. None is, or ever was, a real credential.
"""

import string
from random import Random

from carparc.llm.character_network import Candidate

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits

# Prefixes that issuers publish so that scanners can recognise their tokens.
_TOKEN_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "xoxb-",
    "sk-",
    "sk_live_",
    "AIza",
    "npm_",
    "hf_",
    "SG.",
)
_SECRET_NAMES = (
    "key",
    "private_key",
    "access_key",
    "auth",
    "credential",
    "pwd",
    "pass",
    "client_secret",
    "token",
)
_NON_SECRET_NAMES = (
    "name",
    "path",
    "version",
    "id",
    "class",
    "file",
    "url",
    "build",
    "request_id",
    "model",
    "date",
)
_ASSIGNMENT_TEMPLATES = (
    ('{} = "', '"'),
    ("{}=", ""),
    ('"{}": "', '",'),
    ("{}: ", ""),
    ("{} = '", "'"),
    ("--{} ", ""),
)
_WORDS = (
    "the of and to in is that for with from user account service request response handler manager index report "
    "table value number default config backup image release update client server module result international "
    "documentation responsibility environment development administration verwaltung gesellschaft développement "
    "información straße über été les der die que para"
).split()


def generate_synthetic_findings(count: int, seed: int) -> list[tuple[Candidate, bool]]:
    """Generate ``count`` (candidate, is_secret) pairs, alternating between secrets and non-secrets."""
    rng = Random(seed)
    findings = []
    for i in range(count):
        is_secret = i % 2 == 0
        prefix, suffix = _random_context(rng, is_secret)
        value = _random_secret(rng) if is_secret else _random_hard_negative(rng)
        before = _random_prose(rng) + rng.choice("  \n")
        after = rng.choice([" ", " ", "\n", ". ", ", "])
        findings.append(
            (
                Candidate(before + prefix, value, suffix + after + _random_prose(rng)),
                is_secret,
            )
        )
    return findings


def _random_string(
    rng: Random, alphabet: str, min_length: int, max_length: int | None = None
) -> str:
    return "".join(
        rng.choices(alphabet, k=rng.randint(min_length, max_length or min_length))
    )


def _random_prose(rng: Random) -> str:
    return " ".join(rng.choices(_WORDS, k=rng.randint(0, 8)))


def _random_context(rng: Random, is_secret: bool) -> tuple[str, str]:
    """Return a random (prefix, suffix) for a value, such as a header, URL or assignment. Both may be empty."""
    draw = rng.random()
    if draw < 0.4:
        return "", ""
    if draw < 0.55 and is_secret:
        return rng.choice(
            [
                ("Authorization: Bearer ", ""),
                ("Basic ", ""),
                ("postgres://admin:", "@db.example"),
            ]
        )
    if draw < 0.55:
        return rng.choice(
            [
                ("https:", ""),
                ("(", ")"),
                ("", "@example.org"),
                ("info@", ""),
                ("", "()"),
            ]
        )
    name = rng.choice(_SECRET_NAMES if is_secret or draw > 0.92 else _NON_SECRET_NAMES)
    prefix, suffix = rng.choice(_ASSIGNMENT_TEMPLATES)
    return prefix.format(rng.choice([name, name.upper()])), suffix


def _random_secret(rng: Random) -> str:
    url_safe = _ALPHANUMERIC + "-_"
    generators = (
        lambda: rng.choice(_TOKEN_PREFIXES)
        + _random_string(rng, _ALPHANUMERIC, 20, 48),
        lambda: ".".join(
            f"{prefix}{_random_string(rng, url_safe, 17, 60)}"
            for prefix in ("eyJ", "eyJ", "")
        ),
        lambda: _random_string(rng, _ALPHANUMERIC + "+/", 22, 64)
        + "=" * rng.randint(0, 2),
        lambda: _random_string(rng, _ALPHANUMERIC, 14, 40),
        lambda: _random_string(rng, string.ascii_uppercase + string.digits, 20, 32),
        lambda: _random_string(rng, string.ascii_lowercase + string.digits, 24, 40),
        lambda: _random_string(rng, rng.choice([_HEX, _HEX.upper()]), 32, 64),
    )
    return rng.choice(generators)()


def _random_hard_negative(rng: Random) -> str:
    words = [
        word for word in rng.choices(_WORDS, k=rng.randint(2, 5)) if word.isascii()
    ] + ["data"]
    rng.shuffle(words)
    number = str(rng.randint(0, 10 ** rng.randint(1, 4)))
    generators = (
        lambda: "".join(words),
        lambda: words[0]
        + "".join(word.title() for word in words[1:])
        + rng.choice(["", number]),
        lambda: rng.choice("_-.").join([*words, number]),
        lambda: "_".join(words).upper(),
        lambda: "/"
        + "/".join(words)
        + rng.choice([".txt", f"/v{number}", f"-{number}.html"]),
        lambda: f"{words[0]}{number}.example.{rng.choice(['com', 'org'])}",
        lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)),
        lambda: f"v{rng.randint(0, 20)}.{number}.{rng.randint(0, 9)}-{rng.choice(['rc1', 'beta', 'x86_64'])}",
        lambda: rng.choice(["", "-", "/"]).join(
            _random_string(rng, string.digits, 2, 5) for _ in range(4)
        ),
        lambda: f"20{rng.randint(10, 30)}-0{rng.randint(1, 9)}-{rng.randint(10, 28)}T{rng.randint(10, 23)}",
        lambda: "-".join(
            _random_string(rng, _HEX, length) for length in (8, 4, 4, 4, 12)
        ),
        lambda: rng.choice("xX0") * rng.randint(12, 40),
    )
    return rng.choice(generators)()
