"""Compare the prefiltered secret scanner with plain regex searches. All credentials are fake."""

import hashlib
import re
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freshet.llm.secret_rules import BASE58, BASE62, GENERIC_RULES, has_bech32_checksum
from freshet.llm.secrets import Scanner, find_secrets, redact_secrets
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    with_clashing_columns,
)

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
FRAGMENTS = [
    *(
        "password",
        "PassWD",
        "secret",
        "secretoken",
        "ſecret",
        "api_key",
        "APIKEY",
        "AKIA",
        "akia",
    ),
    *(
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "é",
        "😀",
        "Z9",
        "ABCDEF012345",
        "0123456789abcdef",
        "f",
    ),
]


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_base_n(number: int, alphabet: str, length: int) -> str:
    return "".join(
        alphabet[number // len(alphabet) ** n % len(alphabet)] for n in range(length)
    )[::-1]


def make_crc_token(prefix: str) -> str:
    body = "MadeUp" * 5
    return prefix + body + encode_base_n(zlib.crc32(body.encode()), BASE62, 6)


def wallet_key() -> str:
    payload = bytes.fromhex("0488ade4") + bytes(9) + b"made up " * 8 + b"!"
    checksum = hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    return encode_base_n(int.from_bytes(payload + checksum), BASE58, 111)


@settings(max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_prefiltered_scan_matches_reference(text):
    assert [
        finding[:3] for finding in Scanner(GENERIC_RULES).scan(text)
    ] == reference_spans(text)


@pytest.mark.parametrize(
    "kind, secret",
    [
        ("github_token", make_crc_token("ghp_")),
        ("npm_token", make_crc_token("npm_")),
        ("wallet_key", wallet_key()),
        ("payment_card", "Card number: 4111 1111 1111 1111"),
    ],
)
def test_detection_requires_valid_checksum(kind, secret):
    findings = Scanner().scan(f"see {secret}, ok")
    assert [finding[:4] for finding in findings] == [(kind, 4, 4 + len(secret), True)]
    assert Scanner().scan(f"see {secret[:-9]}7{secret[-8:]}, ok") == []


def test_bech32_checksum_validation():
    assert has_bech32_checksum("A12UEL5L")
    assert has_bech32_checksum("abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw")
    assert not has_bech32_checksum("A12UEL5M")
    assert Scanner().scan("AGE-SECRET-KEY-1" + "Q" * 58) == []


@pytest.mark.parametrize(
    "kinds, text",
    [
        (["web_token"], "eyJhbGciOiJub25lIn0." + "x" * 12 + "." + "y" * 20),
        ([], "eyJ" + "x" * 12 + "." + "x" * 12 + "." + "y" * 20),
        (
            ["private_key"],
            "-----BEGIN {0}-----\n{1}\n-----END {0}-----".format(
                "PRIVATE KEY", "x" * 64
            ),
        ),
        (
            [],
            "-----BEGIN {0}-----\n{1}\n-----END {0}-----".format(
                "PUBLIC KEY", "x" * 64
            ),
        ),
        (["slack_token"], "xoxb-" + "1" * 9 + "-" + "x" * 20),
        (["stripe_key"], "sk_live_" + "x" * 24),
        (["google_key"], "AIza" + "x" * 35),
        (["gitlab_token"], "glpat-" + "x" * 20),
        (["url_password"], "postgres://reader:madeup@db.example/x"),
        ([], "https://db.example:8080/x@y"),
    ],
)
def test_formats_without_a_checksum(kinds, text):
    assert [finding.kind for finding in Scanner().scan(text)] == kinds


def test_finds_and_redacts_secrets_in_dataframe(spark):
    secret_text = '😀 token = "' + "ab" * 20 + '" end'
    filler = random_text(1, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        secret_text,
        f"{filler} {secret_text}",
        "passwd=1234567 passwd=12345678",
        "f" * 100_000,
    ]
    secret_doc_id = len(EDGE_CASE_TEXTS)
    docs_df = spark.createDataFrame(
        [*enumerate(texts), (secret_doc_id, secret_text)], DOCUMENT_SCHEMA
    )
    docs_df = with_clashing_columns(docs_df)

    findings_df = find_secrets(docs_df)
    redacted_df = redact_secrets(docs_df)
    spans = {
        doc_id: [secret[:3] for secret in secrets]
        for doc_id, secrets in collect_by_doc_id(findings_df, "secrets").items()
    }
    assert spans == {
        doc_id: reference_spans(text or "") for doc_id, text in enumerate(texts)
    }
    assert spans[secret_doc_id] == [("assign", 2, 51), ("hex", 11, 51)]
    assert (
        findings_df.columns == redacted_df.columns == docs_df.columns
        and redacted_df.count() == len(texts) + 1
    )
    redacted_text = '😀 token = "[REDACTED]" end'
    expected = [
        redacted_text,
        f"{filler} {redacted_text}",
        "passwd=1234567 passwd=[REDACTED]",
        "[REDACTED]",
    ]
    assert collect_by_doc_id(redacted_df, "text") == dict(
        enumerate([*EDGE_CASE_TEXTS, *expected])
    )
    assert not any(collect_by_doc_id(find_secrets(redacted_df), "secrets").values())
    assert find_secrets(documents(spark, [])).collect() == []
