"""Detect license statements with prioritized regex rules, using only Spark SQL functions.

Each text is rewritten as numbered words, e.g. `<0>Released<1>under<2>MIT<`, so that matches include
their word positions and punctuation is ignored. A keyword prefilter determines which texts are
rewritten and which rules run on each. Only detections are shuffled, never the document text.
"""

import json
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    first,
    flatten,
    forall,
    from_json,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from freshet.llm.license_rules import HINT, RULES, LicenseRule

# Phrase-to-label mapping. Every occurrence is counted, independently of rule matches.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

_WORD = r"[0-9A-Za-z\x80-\x{10FFFF}]+"
_NUMBER = r"<(\d+)>"
_RULES_TYPE = """array<struct<
    priority int, label string, confidence double, keywords array<array<string>>, pattern string
>>"""
_DOCUMENT_KEYS = ["doc_id", "version"]


def scan_licenses(
    documents: DataFrame,
    rules: Sequence[LicenseRule] = RULES,
    phrases: Mapping[str, str] = BASE_PHRASES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, matched `phrases` and rule `detections` for each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0. Matching is
    case-insensitive for ASCII letters. Each phrase has a `start` and a `label`. Each detection has
    a `start`, an exclusive `end`, a `label` and a `confidence`. Detections nested in another are
    suppressed. For remaining overlaps and identical spans, the earlier rule takes precedence.

    Null or empty text yields a word count of zero and empty arrays. Rows are deduplicated by id and
    text, and a null id is treated like any other id.
    """
    text = coalesce("text", lit(""))
    phrase_rules = [
        LicenseRule(label, HINT, phrase, phrase) for phrase, label in phrases.items()
    ]
    keywords = {
        word
        for rule in (*rules, *phrase_rules)
        for group in rule.gates
        for word in group
    }
    prefiltered_df = (
        documents.select("doc_id", text.alias("text"))
        .withColumn("words", regexp_extract_all(lower("text"), lit(_WORD), 0))
        .withColumn(
            "seen",
            array_intersect("words", _literal(sorted(keywords), "array<string>")),
        )
        .select("doc_id", "text", "seen", size("words").cast("bigint").alias("n_words"))
        .withColumn("rules", _prefilter_rules(rules, r"(?i)<\d+>(?:{})(?=<)"))
        .withColumn("plain", _prefilter_rules(phrase_rules, r"(?i)<\d+>(?=(?:{})<)"))
    )
    words = regexp_extract_all("text", lit(_WORD), 0)
    numbered_words = transform(
        words, lambda word, i: concat(lit("<"), i, lit(">"), word)
    )
    has_rules = size("rules") + size("plain") > 0
    numbered_text = when(has_rules, concat(array_join(numbered_words, ""), lit("<")))
    phrase_hits = transform(
        _find_matches("plain"), lambda hit: _fields(hit, "start", "label")
    )
    scanned_df = prefiltered_df.withColumn("stream", numbered_text).select(
        "doc_id",
        xxhash64("text").alias("version"),
        struct("n_words", sort_array(phrase_hits).alias("phrases")).alias("counts"),
        _find_matches("rules").alias("matches"),
    )
    # Keep the counts only on each document's first row so they are shuffled once.
    matches_df = scanned_df.select(
        "*", posexplode_outer("matches").alias("n", "match")
    ).select(
        *_DOCUMENT_KEYS,
        when(zeroifnull("n") == 0, col("counts")).alias("counts"),
        "match",
    )
    detection = _fields(col("match"), "start", "end", "label", "confidence")
    return (
        _resolve_matches(matches_df)
        .groupBy(*_DOCUMENT_KEYS)
        .agg(
            first("counts", ignorenulls=True).alias("counts"),
            sort_array(collect_list(when(col("stays"), detection))).alias("detections"),
        )
        .select("doc_id", "counts.*", "detections")
    )


def _prefilter_rules(rules: Sequence[LicenseRule], regex_template: str) -> Column:
    """Return the rules whose keywords appear in `seen`, wrapping patterns in `regex_template`."""
    rule_records = [
        {
            "priority": priority,
            "label": rule.label,
            "confidence": rule.confidence,
            "keywords": rule.gates,
            "pattern": regex_template.format(_to_numbered_word_pattern(rule.pattern)),
        }
        for priority, rule in enumerate(rules)
    ]
    candidate_rules = F.filter(
        _literal(rule_records, _RULES_TYPE),
        lambda rule: forall(rule.keywords, lambda group: arrays_overlap(group, "seen")),
    )
    return when(size("seen") > 0, candidate_rules).otherwise(array())


def _to_numbered_word_pattern(pattern: str) -> str:
    return re.sub(
        r" |\\w", lambda match: r"(?:<\d+>)" if match[0] == " " else "[^<]", pattern
    )


def _find_matches(rules_col: str) -> Column:
    """Apply the rules in `rules_col` to the `stream` column and return all matches."""

    def to_span(rule: Column, match: Column) -> Column:
        positions = regexp_extract_all(match, lit(_NUMBER), 1).cast("array<bigint>")
        return struct(
            array_min(positions).alias("start"),
            (array_max(positions) + 1).alias("end"),
            *(rule[name].alias(name) for name in ("priority", "label", "confidence")),
        )

    def apply_rule(rule: Column) -> Column:
        matches = regexp_extract_all("stream", rule.pattern, 0)
        return transform(matches, lambda match: to_span(rule, match))

    return flatten(transform(rules_col, apply_rule))


def _resolve_matches(matches_df: DataFrame) -> DataFrame:
    """Deduplicate matches and resolve overlaps, flagging the retained matches in `stays`.

    All steps share a single shuffle on the document keys.
    """
    start, end, priority = (col("match")[name] for name in ("start", "end", "priority"))
    span_window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy(
        start, end.desc(), priority
    )
    prev_max_end = F.max(end).over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    candidate_priority = when(coalesce(prev_max_end < end, lit(True)), priority)
    best_priority = F.min("contending").over(
        Window.partitionBy(*_DOCUMENT_KEYS, "word")
    )
    return (
        matches_df.repartition(*_DOCUMENT_KEYS)
        .withColumn("contending", candidate_priority)
        .withColumn("word", explode_outer(sequence(start, end - 1)))
        .withColumn("wins", col("contending") == best_priority)
        .groupBy(*_DOCUMENT_KEYS, "match")
        .agg(
            first("counts", ignorenulls=True).alias("counts"),
            bool_and("wins").alias("stays"),
        )
    )


def _fields(record: Column, *names: str) -> Column:
    return struct(*(record[name].alias(name) for name in names))


def _literal(value: object, data_type: str) -> Column:
    """Build a complex-typed literal from JSON, parsed once through constant folding."""
    return from_json(lit(json.dumps(value)), data_type)
