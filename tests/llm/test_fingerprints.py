import zlib
from itertools import combinations
from math import log

from specyard.llm.fingerprints import (
    MAX_DISTANCE,
    fingerprint_distance,
    compute_fingerprint,
    fingerprint_similarity,
)
from tests.llm.support import make_corpus, edge_case_rows, generate_text, sorted_tuples
from tests.support import to_sorted_tuples


def reference_digest(text):
    data = bytes(4) + (text or "").encode()
    counts = [0] * 256
    for offset in range(len(data) - 4):
        for salt, (byte_a, byte_b) in enumerate(
            combinations(data[offset : offset + 4], 2)
        ):
            hashed = (
                int.from_bytes(bytes([salt, byte_a, byte_b, data[offset + 4]]))
                * 0x9E3779B1
                % 2**32
            )
            counts[(hashed ^ hashed >> 15) * 0x85EBCA77 % 2**32 >> 24] += 1
    q1, q2, q3 = (sorted(counts)[rank] for rank in (63, 127, 191))
    codes = "".join(str((count > q1) + (count > q2) + (count > q3)) for count in counts)
    quartile_ratios = f"{15 * q1 // max(q3, 1):x}{15 * q2 // max(q3, 1):x}"
    return f"{zlib.crc32(data) % 256:02x}{int(log(len(data) - 3, 1.3)):02x}{quartile_ratios}{int(codes, 4):0128x}"


def reference_difference(left, right):
    header_diffs = [
        abs(int(left[field], 16) - int(right[field], 16))
        for field in (slice(2, 4), slice(4, 5), slice(5, 6))
    ]
    bucket_diffs = [
        abs((int(left[6:], 16) >> bit & 3) - (int(right[6:], 16) >> bit & 3))
        for bit in range(0, 512, 2)
    ]
    header_distance = (left[:2] != right[:2]) + sum(
        diff if diff < 2 else 12 * (diff - 1) for diff in header_diffs
    )
    return min(
        MAX_DISTANCE,
        header_distance + sum(6 if diff == 3 else diff for diff in bucket_diffs),
    )


def test_fingerprints_match_reference_implementation(spark):
    actual_df = make_corpus(spark, edge_case_rows()).select(
        "doc_id", compute_fingerprint("text")
    )
    assert sorted_tuples(to_sorted_tuples(actual_df)) == sorted_tuples(
        (doc_id, reference_digest(text)) for doc_id, text in edge_case_rows()
    )


def test_distances_match_reference_implementation(spark):
    digests = [
        "0" * 134,
        "f" * 134,
        *(reference_digest(generate_text(i % 3, 3**i)) for i in range(7)),
    ]
    pairs = [(left, right) for left in digests for right in digests]
    actual_df = make_corpus(
        spark, [*pairs, (None, digests[0])], "a string, b string"
    ).select("a", "b", fingerprint_distance("a", "b"))
    expected = [(*pair, reference_difference(*pair)) for pair in pairs] + [
        (None, digests[0], None)
    ]
    assert sorted_tuples(to_sorted_tuples(actual_df)) == sorted_tuples(expected)


def test_similarity_decreases_as_more_text_is_replaced(spark):
    letters = " ".join("abcdefghijklmnopqrstuvwxyz")
    text = generate_text(1, 1000, letters)[:3000]
    replacement = generate_text(2, 1000, letters)
    rows = [
        (count, text, text[: 3000 - count] + replacement[:count])
        for count in (0, 30, 500, 1500, 3000)
    ]
    pairs_df = make_corpus(spark, rows, "replaced int, a string, b string")
    scores = [
        row[1]
        for row in to_sorted_tuples(
            pairs_df.select(
                "replaced",
                fingerprint_similarity(
                    compute_fingerprint("a"), compute_fingerprint("b")
                ),
            )
        )
    ]
    assert (
        scores[0] == 1
        and scores == sorted(set(scores), reverse=True)
        and scores[1] > 0.9
        and 0 <= scores[-1] < 0.8
    )


def test_handles_empty_input(spark):
    assert (
        to_sorted_tuples(make_corpus(spark, []).select(compute_fingerprint("text")))
        == []
    )
