"""Generate PII surrogates from a secret key, preserving entity kind, gender, script and format."""

import hmac
import string
import unicodedata
from functools import cache
from ipaddress import IPv6Address
from random import Random

from fundflow.llm.entities import GIVEN_NAMES, iban_remainder, luhn_remainder

# After this many collisions, treat the format's value space as saturated and add one character per retry.
STRICT_ATTEMPTS = 4

# Substitution alphabets: digits, then the vowels and consonants of Latin, Cyrillic and Greek.
_ALPHABETS = [
    string.digits,
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "аеиоу",
    "бвгдзклмнпрстфх",
    "αεηιου",
    "βγδθκλμνπρστφχ",
]

# Surname suffixes that indicate gender.
_GENDERED_SUFFIXES = tuple(
    "ова ева ина ская ов ев ин ский ος ης ου ova eva ová ov ev ska ski dóttir".split()
)

_GIVEN_NAME_POOLS = {
    name: names
    for scripts in GIVEN_NAMES.values()
    for names in scripts
    for name in names
}


def is_listed_name(value: str) -> bool:
    """Return whether the value is a listed given name. These are permuted among themselves, so they never collide."""
    return value in _GIVEN_NAME_POOLS


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """Generate a deterministic candidate surrogate for an entity. It cannot be reversed without the key."""
    if is_listed_name(value):
        shuffled_names = sorted(
            _GIVEN_NAME_POOLS[value],
            key=lambda name: hmac.digest(key, name.encode(), "sha256"),
        )
        return shuffled_names[shuffled_names.index(value) - 1]
    rng = _create_keyed_rng(key, kind, value, attempt)
    extra_chars = max(0, attempt + 1 - STRICT_ATTEMPTS)
    match kind:
        case "email":
            local, domain = value.split("@")
            host, _, suffix = domain.rpartition(".")
            return f"{_randomize_characters(local + '0' * extra_chars, rng)}@{_randomize_characters(host, _create_keyed_rng(key, 'domain', domain))}.{suffix}"
        case "card":
            body = value[0] + _randomize_characters(value[2:] + "0" * extra_chars, rng)
            return body + str(-luhn_remainder(body + "0") % 10)
        case "iban":
            account = _randomize_characters(value[4:] + "0" * extra_chars, rng)
            return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + account):02}{account}"
        case "ip":
            return _generate_ipv4_address(value, extra_chars, rng)
        case "ipv6":
            return _generate_ipv6_address(value, extra_chars, rng)
        case "secret" if set(value) <= set(string.hexdigits):
            digits = "0123456789ABCDEF" if value.isupper() else "0123456789abcdef"
            return "".join(rng.choices(digits, k=len(value) + extra_chars))
        case "secret" | "phone" | "ssn":
            return _randomize_characters(value + "0" * extra_chars, rng)
    return _generate_name(kind, value, extra_chars, rng)


def format_surrogate(raw_value: str, kind: str, surrogate: str) -> str:
    """Apply the original mention's spacing, punctuation or case to the surrogate."""
    if kind in ("card", "iban", "phone", "ssn"):
        replacements = iter(surrogate)
        return "".join(
            next(replacements) if char.isalnum() else char for char in raw_value
        ) + "".join(replacements)
    if kind in ("ip", "secret"):
        return surrogate
    if kind == "ipv6" and raw_value.lower() == IPv6Address(raw_value).exploded:
        surrogate = IPv6Address(surrogate).exploded
    if raw_value.isupper():
        return surrogate.upper()
    return "".join(
        char.upper() if raw_value[i : i + 1].isupper() else char
        for i, char in enumerate(surrogate)
    )


def _create_keyed_rng(key: bytes, *context: object) -> Random:
    return Random(hmac.digest(key, "\0".join(map(str, context)).encode(), "sha256"))


def _generate_name(kind: str, value: str, extra_chars: int, rng: Random) -> str:
    """Randomize a name, keeping likely gender markers: a surname's suffix or an unlisted given name's last letter."""
    suffixes = _GENDERED_SUFFIXES if kind == "surname" else (value[-1],)
    suffix = next((suffix for suffix in suffixes if value[2:].endswith(suffix)), "")
    stem = value.removesuffix(suffix)
    while is_listed_name(
        name := _randomize_characters(
            stem + (stem.lower() * extra_chars)[:extra_chars], rng
        )
        + suffix
    ):
        continue
    return name


def _generate_ipv4_address(value: str, extra_chars: int, rng: Random) -> str:
    """Generate an IPv4 address with the same number of digits per octet.

    Falls back to the IPv6 documentation range after repeated collisions.
    """
    if extra_chars:
        return "2001:db8::" + ":".join(f"{rng.getrandbits(16):x}" for _ in range(4))
    octet_ranges = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
    return ".".join(
        str(rng.choice(octet_ranges[len(octet)])) for octet in value.split(".")
    )


def _generate_ipv6_address(value: str, extra_chars: int, rng: Random) -> str:
    """Generate an IPv6 address, preserving the first group, zero groups and ``::`` compression.

    Uses all eight groups after repeated collisions.
    """

    def randomize_group(group: str) -> str:
        return (
            group
            if group in ("", "0")
            else f"{rng.randrange(16 ** (len(group) - 1), 16 ** len(group)):x}"
        )

    first, *groups = value.split(":")
    return ":".join(
        [first, *map(randomize_group, [first] * 7 if extra_chars else groups)]
    )


def _randomize_characters(value: str, rng: Random) -> str:
    return "".join(rng.choice(_get_alphabet(char)) for char in value)


@cache
def _get_alphabet(symbol: str) -> str:
    """Return a character's substitution alphabet. Unlisted scripts use nearby code points of the same category."""
    if not symbol.isalnum():
        return symbol
    base_char = unicodedata.normalize("NFD", symbol)[0].lower()
    for alphabet in _ALPHABETS:
        if base_char in alphabet:
            return alphabet.upper() if symbol.isupper() else alphabet
    nearby_chars = map(chr, range(ord(symbol) & ~127, (ord(symbol) | 127) + 1))
    return "".join(
        char
        for char in nearby_chars
        if unicodedata.category(char) == unicodedata.category(symbol)
    )
