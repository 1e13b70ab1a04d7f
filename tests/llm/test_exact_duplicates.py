"""Tests for exact duplicate detection, including fingerprint collisions."""

import pytest

from serieslake.llm.corpus import select_texts
from serieslake.llm.exact_duplicates import (
    HASH_BASES,
    HASH_MODULUS,
    find_exact_duplicates,
    compute_fingerprints,
)
from tests.llm.samples import documents, generate_text
from tests.rows import collect_sorted_tuples


@pytest.mark.parametrize("chunk_bytes", [7, 1 << 16])
def test_combined_chunk_hashes_match_full_text_polynomial_hash(spark, chunk_bytes):
    texts = dict(enumerate(["", "\0", "exactly", "ação 😀" * 9, generate_text(1, 200)]))

    def reference_fingerprint(data: bytes) -> list[int]:
        sums = (
            sum(byte * pow(base, n, HASH_MODULUS) for n, byte in enumerate(data))
            for base in HASH_BASES
        )
        return [len(data), *(total % HASH_MODULUS for total in sums)]

    result = compute_fingerprints(select_texts(documents(spark, texts)), chunk_bytes)
    assert collect_sorted_tuples(result) == [
        (doc_id, reference_fingerprint(text.encode())) for doc_id, text in texts.items()
    ]


def test_fingerprint_collisions_are_resolved_by_comparing_chunks(spark):
    # With base 1, the hash is the sum of the bytes, so all anagrams collide.
    texts = {
        1: "same abc",
        2: "same cab",
        3: "same abc",
        4: "same bca",
        5: "same cab",
        6: "same",
    }
    result = find_exact_duplicates(documents(spark, texts), chunk_bytes=3, bases=(1,))
    assert collect_sorted_tuples(result, "doc_id", "keep_id", "group_size") == [
        (1, 3, 2),
        (2, 5, 2),
        (3, 3, 2),
        (4, 4, 1),
        (5, 5, 2),
        (6, 6, 1),
    ]


def test_handles_skewed_group_large_texts_and_edge_cases(spark, no_broadcasts):
    long_text = generate_text("huge", 400_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, long_text),
        (5, long_text),
        (6, long_text[:-1] + "!"),
        (None, ""),
    ]
    rows += [(3, " "), *((doc_id, "copy") for doc_id in range(100, 3100))]
    assert collect_sorted_tuples(find_exact_duplicates(documents(spark, rows))) == [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 5, 2, False),
        (5, 5, 2, True),
        (6, 6, 1, True),
        *((doc_id, 3099, 3000, doc_id == 3099) for doc_id in range(100, 3100)),
    ]


def test_empty_input_returns_empty_result(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
