"""Compare corpus queries with Python reference implementations on sample tables and edge cases."""

import re
import struct
import zlib
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from freshet.llm import queries
from freshet.llm.bpe import SPLIT_PATTERN, read_ranks
from tests.llm.corpus import EDGE_CASE_TEXTS

# These credentials are fake test data.
EXTRA_TEXTS = [
    *EDGE_CASE_TEXTS,
    f"😀 API_KEY: '{'ab12' * 9}' token=short AKIA{'Z7' * 8} AKIA123 secret=password=12345678",
    "CC-BY, cc by cc by; Ünder the GNU General\nPublic_License. ALL RIGHTS RESERVED cc byé",
]
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        8,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]+)", 32),
}
LICENSE_PHRASES = {
    b"cc by": "cc-by",
    b"general public license": "gpl",
    b"all rights reserved": "reserved",
}


@pytest.fixture(scope="module")
def texts(data_root) -> dict[int, str | None]:
    columns = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pydict()
    return dict(enumerate(EXTRA_TEXTS, -100)) | dict(
        sorted(zip(columns["doc_id"], columns["text"]))
    )


@pytest.fixture(scope="module")
def folder(data_root, texts, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    for name in ("benchmark", "conversations", "embeddings"):
        (folder / f"{name}.parquet").symlink_to(
            data_root / "sf0.001" / f"{name}.parquet"
        )
    table = pa.table({"doc_id": list(texts)[::-1], "text": list(texts.values())[::-1]})
    pq.write_table(table, folder / "documents.parquet")
    return folder


def collect_by_key(df) -> dict:
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def test_nearest_vectors(spark, folder):
    columns = pq.read_table(folder / "embeddings.parquet").to_pydict()
    vectors = dict(zip(columns["vec_id"], np.array(columns["embedding"], np.float64)))
    rows = queries.nearest_vectors(spark, str(folder)).collect()
    exact_pairs = set()
    for query_id in (vec_id for vec_id in vectors if vec_id % 20 == 0):
        ranked = sorted(
            vectors.keys() - {query_id},
            key=lambda vec_id: (-vectors[query_id] @ vectors[vec_id], vec_id),
        )
        exact_pairs |= {(query_id, vec_id) for vec_id in ranked[:20]}
    assert len(rows) == len(exact_pairs)
    assert len(
        exact_pairs & {(row.query_id, row.vec_id) for row in rows}
    ) >= 0.98 * len(exact_pairs)
    sorted_rows = sorted(rows, key=lambda row: (row.query_id, -row.score, row.vec_id))
    for i, row in enumerate(sorted_rows):
        assert row.rank == i % 20 + 1
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], abs=1e-12
        )


def test_toxicity_of_held_out_documents(spark, data_root):
    labels_df = spark.read.parquet(str(data_root / "sf0.1" / "labels.parquet"))
    scores_df = queries.toxicity_scores(spark, str(data_root / "sf0.1"))
    rows = scores_df.join(labels_df, "doc_id", "left").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    clean_preds, toxic_preds = (
        [r.predicted for r in rows if r.held_out and r.toxic == label]
        for label in (0, 1)
    )
    assert (
        len(toxic_preds) > 100
        and np.mean(clean_preds) < 0.01
        and np.mean(toxic_preds) > 0.88
    )


def test_simhash_groups(spark, folder, texts):
    def compute_fingerprint(text: str) -> int:
        words = text.encode().lower().split()
        starts = range(max(len(words) - 3, 1) if words else 0)
        hashes = [
            xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in starts
        ]
        return sum(
            (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
            for bit in range(64)
        )

    fingerprints, groups = {
        doc_id: compute_fingerprint(text or "") for doc_id, text in texts.items()
    }, []
    for doc_id, fingerprint in fingerprints.items():
        matches = [
            group
            for group in groups
            if any((fingerprint ^ fingerprints[m]).bit_count() <= 4 for m in group)
        ]
        groups = [group for group in groups if group not in matches] + [
            {doc_id}.union(*matches)
        ]
    expected = {
        doc_id: (f"{fingerprints[doc_id]:016x}", min(group))
        for group in groups
        for doc_id in group
    }
    assert collect_by_key(queries.simhash_groups(spark, str(folder))) == expected
    assert len(groups) < len(texts) - 2


def test_benchmark_contamination(spark, folder, texts):
    def normalize(text: str | None) -> str:
        return " ".join(re.findall(r"\w+", (text or "").lower()))

    items = list(
        map(normalize, pq.read_table(folder / "benchmark.parquet")["text"].to_pylist())
    )
    expected = {
        doc_id: (any(map(normalize(text).__contains__, items)),)
        for doc_id, text in texts.items()
    }
    flags_df = queries.benchmark_contamination(spark, str(folder)).select(
        "doc_id", "contaminated"
    )
    assert collect_by_key(flags_df) == expected and (True,) in expected.values()


def test_duplicate_fifty_word_passages_are_removed_from_later_documents(
    spark, folder, texts
):
    deduped_df = queries.deduplicated_passages(spark, str(folder))
    changed_ids = collect_by_key(deduped_df.filter("removed_chars > 0")).keys()
    seen = set()
    expected_ids = set()
    for doc_id, text in texts.items():
        words = (text or "").split()
        passage_hashes = {
            hash(tuple(words[i : i + 50])) for i in range(len(words) - 49)
        }
        expected_ids |= {doc_id} if passage_hashes & seen else set()
        seen |= passage_hashes
    assert (
        expected_ids
        and expected_ids <= changed_ids
        and len(changed_ids - expected_ids) < 0.1 * len(texts)
    )


def test_stored_tokens(spark, folder, texts):
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_file(queries.WORD_TOKENIZER_FILE)
    )
    expected, start = {}, 0
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected[doc_id], start = (
            start,
            len(ids),
            zlib.crc32(pack_token_ids(ids)),
        ), start + len(ids)
    assert collect_by_key(queries.stored_tokens(spark, str(folder))) == expected


def test_secret_spans(spark, folder, texts):
    actual = collect_by_key(queries.secret_spans(spark, str(folder)))
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans_by_kind = [
            [
                (kind, *m.span())
                for m in re.finditer(pattern, text or "", re.A)
                if len(m[1]) >= min_length
            ]
            for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        ]
        spans = [
            "%s:%d:%d" % span
            for span in sorted(sum(spans_by_kind, []), key=lambda span: span[1])
        ]
        assert actual[doc_id][:4] == (
            *map(len, spans_by_kind),
            sha256(",".join(spans).encode()).hexdigest(),
        )
        assert set(spans) <= set(actual[doc_id][4].split(","))


def test_byte_token_digests(spark, folder, texts):
    ranks = read_ranks(queries.resolve_tokenizer_file(queries.BYTE_RANKS_FILE))
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def compute_digests(text: str) -> tuple[int, str, str]:
        ids = encoding.encode_ordinary(text)
        return (
            len(ids),
            sha256(pack_token_ids(ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = {doc_id: compute_digests(text or "") for doc_id, text in texts.items()}
    assert collect_by_key(queries.byte_token_digests(spark, str(folder))) == expected


def test_license_labels(spark, folder, texts):
    actual = collect_by_key(queries.license_labels(spark, str(folder)))
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        ngrams = (
            (i, b" ".join(words[i : i + size]))
            for i in range(len(words))
            for size in (2, 3)
        )
        matches = {
            i: LICENSE_PHRASES[ngram] for i, ngram in ngrams if ngram in LICENSE_PHRASES
        }
        *stats, base_labels, labels, score = actual[doc_id]
        assert stats == [
            len(words),
            len(matches),
            *(agg(matches, default=None) for agg in (min, max)),
        ]
        assert base_labels == ",".join(sorted(set(matches.values())))
        assert set(matches.values()) <= set(labels.split(",")) and bool(labels) == (
            0 < score <= 1
        )


def test_conversations_without_quotes_preserve_message_order(spark, folder):
    input_rows = pq.read_table(folder / "conversations.parquet").to_pylist()
    rows = (
        queries.conversation_threads(spark, str(folder))
        .orderBy("conv_id", "part")
        .collect()
    )
    actual = [
        (row.conv_id, m.turn, m.role, m.text) for row in rows for m in row.messages
    ]
    assert actual == sorted(tuple(row.values()) for row in input_rows)
