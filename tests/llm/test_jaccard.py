import random
from fractions import Fraction
from itertools import combinations

import pytest

from rosterlake.llm import jaccard
from rosterlake.llm.jaccard import drop_near_duplicates, find_similar_documents
from tests.helpers import bag
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    reference_connected_components,
    make_texts_df,
    tokenize_words,
)


def brute_force_clusters(rows, width, threshold):
    def extract_shingles(text):
        words = tokenize_words(text)
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = [(doc_id, extract_shingles(text)) for doc_id, text in rows]
    valid_sets = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if doc_id is not None and shingles
    ]
    min_similarity = Fraction(str(threshold))
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(valid_sets, 2)
        if len(x & y) >= min_similarity * len(x | y)
    ]
    components = reference_connected_components([doc_id for doc_id, _ in rows], edges)
    return bag(
        (doc_id, len(shingles), components[doc_id]) for doc_id, shingles in shingle_sets
    )


def test_matches_brute_force_on_duplicates_shared_passages_and_edge_cases():
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two words",
        "TWO\twords",
        "école",
        "École",
    ]
    passage = generate_text(rng, 60)
    for _ in range(25):
        original = generate_text(rng, rng.randint(20, 150))
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 4)) for _ in range(6)
        ]
        texts += [f"{passage} {generate_text(rng, rng.randint(1, 12))}", original[:-30]]
    long_text = generate_text(rng, 8000)
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 100),
        f"{long_text[:20_000]} {generate_text(rng, 4000)}",
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), (None, long_text), (5, texts[5]), (7, texts[8])]
    assert bag(
        find_similar_documents(make_texts_df(rows), 4, 0.85)
    ) == brute_force_clusters(rows, 4, 0.85)


@pytest.mark.parametrize("threshold", [0.85, 0.6])
def test_matches_brute_force_at_threshold_boundary(threshold):
    texts = [
        " ".join(f"{overlap}-{x}-{y}-{token_id}" for token_id in token_ids)
        for overlap in (1, 3, 6, 17, 34, 51)
        for x in range(0, overlap, overlap // 17 + 1)
        for y in range(4)
        for token_ids in (range(overlap + x), range(-y, overlap))
    ]
    rows = list(enumerate(texts))
    result_df = find_similar_documents(
        make_texts_df(rows), 1, threshold, common_shingles=0
    )
    assert bag(result_df) == brute_force_clusters(rows, 1, threshold)


def test_candidates_with_shared_prefix_are_verified():
    # Common words sort last, so texts that differ only in common words share a prefix.
    rng = random.Random(2)
    common_words = [f"common{index}" for index in range(44)]
    texts = [
        " ".join(
            [*(f"own{group_id}-{n}" for n in range(14)), *rng.sample(common_words, 34)]
        )
        for group_id in range(60)
        for _ in range(5)
    ]
    rows = list(enumerate(texts))
    expected = brute_force_clusters(rows, 1, 0.8)
    assert 100 < len({component for _, _, component in expected}) < 290
    assert bag(find_similar_documents(make_texts_df(rows), 1, 0.8)) == expected


def test_large_cluster_is_connected_without_comparing_all_pairs(monkeypatch):
    rng = random.Random(3)
    original = generate_text(rng, 200)
    # The outlier has no unique shingles because its edits are repeated, but it is still a poor hub.
    outlier = apply_random_edits(rng, original, 4)
    texts = [
        original,
        outlier,
        f"{outlier} more",
        *(apply_random_edits(rng, original, 1) for _ in range(3000)),
    ]
    rows = list(enumerate(texts))
    original_verify = jaccard._PrefixJoin._verified
    pair_counts = []

    def spy_verify(join, candidates_df):
        pair_counts.append(candidates_df.filter("a != b").count())
        return original_verify(join, candidates_df)

    monkeypatch.setattr(jaccard._PrefixJoin, "_verified", spy_verify)
    assert bag(find_similar_documents(make_texts_df(rows)).select("component_id")) == {
        (0,): len(rows)
    }
    assert sum(pair_counts) < 3 * len(rows)


def test_matches_brute_force_with_additional_hubs(monkeypatch):
    monkeypatch.setattr(jaccard, "_CHEAP_PAIRS_PER_ENTRY", 0)
    rng = random.Random(4)
    original = generate_text(rng, 100)
    rows = [
        (doc_id, apply_random_edits(rng, original, rng.choice([1, 2, 2, 3])))
        for doc_id in range(150)
    ]
    assert bag(find_similar_documents(make_texts_df(rows))) == brute_force_clusters(
        rows, 5, 0.8
    )


def test_deduplication_keeps_one_row_per_component():
    rng = random.Random(5)
    text_a = generate_text(rng, 200)
    text_b = generate_text(rng, 200)
    expected = [
        (1, text_a),
        (4, text_b),
        (6, None),
        (7, None),
        (None, text_a),
        (None, text_a),
    ]
    df = make_texts_df(
        [
            *expected,
            (2, text_a),
            (3, apply_random_edits(rng, text_a, 1)),
            (4, text_b),
            (2, text_a),
        ]
    )
    result_df = drop_near_duplicates(df)
    assert result_df.columns == df.columns
    assert bag(result_df.select("doc_id", "text")) == bag(expected)


def test_accepts_empty_input_and_rejects_invalid_threshold():
    assert drop_near_duplicates(make_texts_df([])).isEmpty()
    with pytest.raises(ValueError):
        find_similar_documents(make_texts_df([]), threshold=0)
