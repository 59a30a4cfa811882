"""Generate surrogates that preserve an entity's kind, script and format, deterministically for a given secret key."""

from __future__ import annotations

import hmac
import ipaddress
import random
import string
import struct
import unicodedata

import regex

from tillstar.llm.entities import API_KEY_PREFIXES, iban_remainder
from tillstar.llm.names import NAME_ALPHABETS, generate_name, get_script

# After this many collisions, the format's value space is considered saturated and its constraints are relaxed.
_STRICT_ATTEMPTS = 12


def generate_surrogate(secret: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate the entity's candidate surrogate for the given ``attempt``, in the same normalised form as ``value``."""
    rng = _make_keyed_rng(secret, kind, value, attempt)
    padding = "0" * (attempt // _STRICT_ATTEMPTS * 2)
    match kind:
        case "email":
            local_part, _, host = value.rpartition("@")
            domain, _, tld = host.rpartition(".")
            # Seed the domain by host so that addresses with the same domain share a surrogate domain.
            return f"{_randomise_preserving_format(local_part + padding, rng)}@{_randomise_preserving_format(domain, _make_keyed_rng(secret, host))}.{tld}"
        case "secret":
            prefix = regex.match(f"{API_KEY_PREFIXES}?", value)[0]
            return prefix + _randomise_preserving_format(
                value[len(prefix) :] + padding, rng, set(value) <= set(string.hexdigits)
            )
        case "phone":
            return (
                "0" if value[0] == "0" else rng.choice("23456789")
            ) + _randomise_preserving_format(value[1:] + padding, rng)
        case "card":
            # The first digit identifies the network. The surrogate passes the Luhn check iff the original does.
            body = value[0] + _randomise_preserving_format(value[1:-1] + padding, rng)
            return body + str((luhn_remainder(value) - luhn_remainder(body + "0")) % 10)
        case "iban":
            country = value[:2]
            account = _randomise_preserving_format(value[4:] + padding, rng)
            return (
                f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"
            )
        case "ssn":
            area, group, serial = (
                rng.randint(1, max_value) for max_value in (665, 99, 9999)
            )
            return f"{area:03}{group:02}{serial:04}{_randomise_preserving_format(padding, rng)}"
        case "ipv4":
            octets_by_width = {1: range(1, 10), 2: range(10, 100), 3: range(100, 256)}
            choices = (
                range(256) if padding else octets_by_width[len(octet)]
                for octet in value.split(".")
            )
            return ".".join(str(rng.choice(octets)) for octets in choices)
        case "ipv6":
            # The first group identifies the address type, and the zero groups determine its compressed form.
            first_group, *groups = struct.unpack(
                ">8H", ipaddress.IPv6Address(value).packed
            )
            upper_bounds = (
                1 << 16 if padding else group and 16 ** len(f"{group:x}")
                for group in groups
            )
            groups = [
                bound and rng.randrange(bound // 16, bound) for bound in upper_bounds
            ]
            return ipaddress.IPv6Address(
                struct.pack(">8H", first_group, *groups)
            ).compressed
    gender = None if kind == "surname" else kind.removesuffix("_name")
    return generate_name(value, gender, rng, attempt) or _randomise_preserving_format(
        value + value[-1] * len(padding), rng
    )


def format_surrogate(kind: str, surrogate: str, mention: str) -> str:
    """Format a surrogate to match the case, spacing and punctuation of the original mention."""
    if kind.endswith("name"):
        return surrogate.upper() if mention.isupper() else surrogate.capitalize()
    if kind in ("secret", "ipv4"):
        return surrogate
    if kind == "ipv6":
        return surrogate.upper() if mention.isupper() else surrogate
    if kind == "email":
        pairs = zip(surrogate, mention.ljust(len(surrogate)))
        return "".join(new.upper() if old.isupper() else new for new, old in pairs)
    surrogate_chars = iter(surrogate.upper())
    return "".join(
        next(surrogate_chars) if old.isalnum() else old for old in mention
    ) + "".join(surrogate_chars)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a card number with a valid check digit."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )


def _make_keyed_rng(secret: bytes, *seed_parts: object) -> random.Random:
    return random.Random(
        hmac.digest(secret, "\0".join(map(str, seed_parts)).encode(), "sha256")
    )


def _randomise_preserving_format(
    text: str, rng: random.Random, is_hex: bool = False
) -> str:
    """Replace digits with random digits, and letters with random letters of the same script and case."""
    return "".join(rng.choice(_get_alphabet(char, is_hex)) for char in text)


def _get_alphabet(char: str, is_hex: bool) -> str:
    if not char.isalnum():
        return char
    if char in string.digits:
        return string.digits
    if (script := get_script(char)) in NAME_ALPHABETS:
        letters = (
            "abcdef"
            if is_hex
            else NAME_ALPHABETS[script].consonants + NAME_ALPHABETS[script].vowels
        )
        return letters.upper() if char.isupper() else letters
    block = map(chr, range(ord(char) & ~0x7F, (ord(char) | 0x7F) + 1))
    category = unicodedata.category(char)
    return "".join(
        other
        for other in block
        if unicodedata.category(other) == category and get_script(other) == script
    )
