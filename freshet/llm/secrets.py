"""Detects and redacts credentials using a keyword prefilter, regex matching and checksums.

A single Aho-Corasick pass finds the keywords of all rules, so regexes run only at keyword hits and
never search the full text. Rows are scanned within their partitions, without a shuffle.
"""

import re
import string
from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from freshet.llm.batches import broadcast_per_worker, sanitized_text, with_arrow_column
from freshet.llm.secret_rules import RULES, SecretRule
from freshet.session import unique_name

MASK = "[REDACTED]"

# The prefilter lowercases its input and maps all hex digits to one symbol, so a long hex string
# can be matched as an ordinary keyword.
_FOLD_TABLE = bytes(
    ord("0") if chr(byte) in string.hexdigits else bytes([byte]).lower()[0]
    for byte in range(256)
)
_SECRETS_TYPE = "array<struct<kind string, start int, end int, verified boolean>>"


class Finding(NamedTuple):
    """A rule match from `start` to `end` (exclusive), with the span of the secret inside it."""

    kind: str
    start: int
    end: int
    verified: bool
    secret: tuple[int, int]


class Scanner:
    """Scans individual texts for secrets that match `rules`."""

    def __init__(self, rules: Sequence[SecretRule] = RULES):
        self._rules = [(rule, re.compile(rule.pattern, re.ASCII)) for rule in rules]
        rule_ids_by_keyword = defaultdict(set)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                rule_ids_by_keyword[_fold(keyword)].add(rule_id)
        self._keywords = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self._keywords.add_word(keyword, (len(keyword), rule_ids))
        self._keywords.make_automaton()

    def scan(self, text: str) -> list[Finding]:
        """Return each rule's leftmost non-overlapping matches, except those failing validation."""
        hits = defaultdict(list)
        for last_index, (length, rule_ids) in self._keywords.iter(_fold(text)):
            for rule_id in rule_ids:
                hits[rule_id].append(last_index + 1 - length)
        findings = []
        for rule_id in sorted(hits):
            (rule, pattern), match_end = self._rules[rule_id], 0
            group = pattern.groupindex.get("secret", 0)
            for start in sorted(hits[rule_id]):
                if start >= match_end and (match := pattern.match(text, start)):
                    match_end, secret = match.end(), match[group]
                    if len(secret) >= rule.min_length and (
                        not rule.check or rule.check(secret)
                    ):
                        verified = rule.check is not None
                        span = match.span(group)
                        findings.append(
                            Finding(rule.kind, start, match_end, verified, span)
                        )
        return sorted(findings, key=lambda finding: finding.start)

    def redact(self, text: str, mask: str) -> str | None:
        """Replace each contiguous span of secrets with `mask`, or return None if there are none."""
        parts, position = [], 0
        for start, end in sorted(finding.secret for finding in self.scan(text)):
            if start > position or not parts:
                parts += [text[position:start], mask]
            position = max(position, end)
        return "".join([*parts, text[position:]]) if parts else None


def find_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Add a `secrets` column with each match's `kind`, `start`, `end` and checksum `verified` flag.

    Offsets are in code points, with `end` exclusive. Matches are sorted by start and then by rule
    order, and matches of different kinds may overlap. Each row is scanned independently; null or
    empty text has no matches.
    """
    scanner = broadcast_per_worker(documents.sparkSession, partial(Scanner, rules))
    fields = {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "verified": pa.bool_(),
    }

    def scan_batch(texts: pa.Array) -> pa.Array:
        findings_per_text = map(scanner.value.scan, texts.to_pylist())
        rows = [
            [finding._asdict() for finding in findings]
            for findings in findings_per_text
        ]
        return pa.array(rows, pa.list_(pa.struct(fields)))

    return with_arrow_column(
        documents, "secrets", _SECRETS_TYPE, scan_batch, sanitized_text()
    )


def redact_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = MASK
) -> DataFrame:
    """Replace every secret with `mask`, leaving null texts and texts without secrets unchanged.

    In an assignment, the variable name is preserved. Overlapping secrets share a single mask.
    """
    scanner = broadcast_per_worker(documents.sparkSession, partial(Scanner, rules))
    masked_col = unique_name("masked")

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted = [scanner.value.redact(text, mask) for text in texts.to_pylist()]
        return pa.array(redacted, pa.string())

    with_masked = with_arrow_column(
        documents, masked_col, "string", redact_batch, sanitized_text()
    )
    return with_masked.withColumn("text", coalesce(masked_col, "text")).drop(masked_col)


def _fold(text: str) -> str:
    """Normalize `text` for the prefilter, with one character per code point to preserve offsets."""
    return text.encode("ascii", "replace").translate(_FOLD_TABLE).decode("ascii")
