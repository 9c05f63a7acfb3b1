"""Credential detection rules, based on the formats published by their issuers."""

import base64
import hashlib
import json
import string
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

# Encoding alphabets, ordered by digit value.
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
# Generator constants for the Bech32 checksum.
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


@dataclass(frozen=True)
class SecretRule:
    """A rule for one kind of secret. Every match of `pattern` must start with one of `keywords`.

    Keywords are case-insensitive, and any hex digit matches any other. The secret is the pattern's
    `secret` group, or the whole match if there is no such group. It must have at least `min_length`
    characters and pass `check`, which validates its embedded checksum or structure.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    min_length: int = 1
    check: Callable[[str], bool] | None = None


def has_crc32_suffix(token: str) -> bool:
    """Check that the last six characters are the Base62 CRC-32 of the payload after the prefix."""
    body = token.partition("_")[2]
    return _number(body[-6:], BASE62) == zlib.crc32(body[:-6].encode())


def has_base58_checksum(key: str) -> bool:
    """Check that the last four decoded bytes match the start of the payload's double SHA-256."""
    number = _number(key, BASE58)
    raw = number.to_bytes((number.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def has_bech32_checksum(key: str) -> bool:
    """Check the Bech32 checksum over the key's human-readable prefix and data."""
    prefix, _, data = key.lower().rpartition("1")
    codes = prefix.encode()
    checksum = 1
    for value in [
        *(c >> 5 for c in codes),
        0,
        *(c & 31 for c in codes),
        *map(BECH32.index, data),
    ]:
        overflow = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(BECH32_GENERATOR):
            checksum ^= term * (overflow >> bit & 1)
    return checksum == 1


def has_luhn_digit(number: str) -> bool:
    """Check that the number ends in a valid Luhn check digit and is not all zeros."""
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    total = sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return total > 0 and total % 10 == 0


def has_signing_header(token: str) -> bool:
    """Check that the JWT header is a JSON object with an `alg` field."""
    try:
        return "alg" in json.loads(
            base64.urlsafe_b64decode(token.partition(".")[0] + "==")
        )
    except (ValueError, RecursionError):
        return False


def _number(text: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), text, 0
    )


# Patterns that indicate a secret regardless of its issuer.
GENERIC_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<secret>[A-Za-z0-9+/_.=-]+)",
        min_length=8,
    ),
    SecretRule("access", ("AKIA",), r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", ("0" * 32,), r"[0-9a-f]{32,}"),
)

ISSUER_RULES = (
    SecretRule(
        "github_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"\bgh[pousr]_[A-Za-z0-9]{36,251}\b",
        check=has_crc32_suffix,
    ),
    SecretRule(
        "npm_token", ("npm_",), r"\bnpm_[A-Za-z0-9]{36}\b", check=has_crc32_suffix
    ),
    SecretRule(
        "wallet_key",
        ("xprv", "yprv", "zprv", "tprv"),
        rf"\b[xyzt]prv[{BASE58}]{{107}}\b",
        check=has_base58_checksum,
    ),
    SecretRule(
        "age_key",
        ("AGE-SECRET-KEY-1",),
        rf"\bAGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}\b",
        check=has_bech32_checksum,
    ),
    SecretRule(
        "payment_card",
        ("card",),
        r"""(?i:card(?:[ _-]?(?:number|no\.?))?)["':=# ]{1,6}(?P<secret>\d(?:[ -]?\d){12,18})\b""",
        check=has_luhn_digit,
    ),
    SecretRule(
        "web_token",
        ("eyJ",),
        r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{16,}",
        check=has_signing_header,
    ),
    SecretRule(
        "private_key",
        ("-----BEGIN ",),
        r"-----BEGIN (?P<name>[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?)-----"
        r"(?:[\w\s+/=:,.\\]|-(?!-)){32,}+-----END (?P=name)-----",
    ),
    SecretRule("slack_token", ("xox",), r"\bxox[abprs]-\d{6,15}-[A-Za-z0-9-]{16,}"),
    SecretRule(
        "stripe_key", ("sk_live_", "rk_live_"), r"\b[sr]k_live_[A-Za-z0-9]{24,}"
    ),
    SecretRule("google_key", ("AIza",), r"\bAIza[\w-]{35}(?![\w-])"),
    SecretRule("gitlab_token", ("glpat-",), r"\bglpat-[\w-]{20,}"),
    SecretRule(
        "url_password", ("://",), r"://[^\s:/@]{1,64}:(?P<secret>[^\s/@]{3,128})@"
    ),
)

RULES = GENERIC_RULES + ISSUER_RULES
