import random
from collections import Counter
from fractions import Fraction

import pytest

from rosterlake.llm import mixing
from rosterlake.session import materialize
from tests.helpers import bag, make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)

WEIGHTS_SCHEMA = "source string, weight double"


def make_source_df(rows):
    return with_conflicting_columns(
        make_df(rows, "doc_id long, text string, source string")
    )


def compute_expected_targets(sizes, weights, total):
    capped = set()
    while True:
        remaining = total - sum(3 * sizes[source] for source in capped)
        uncapped_weight = sum(weights[source] for source in sizes.keys() - capped)
        targets = {
            s: 3 * sizes[s] if s in capped else remaining * weights[s] / uncapped_weight
            for s in sizes
        }
        over_cap = {source for source in sizes if targets[source] > 3 * sizes[source]}
        if not over_cap:
            return targets
        capped |= over_cap


def test_sainte_lague_matches_sequential_seat_allocation():
    rng = random.Random(1)
    rows, expected = [], []
    for house in range(120):
        seats, max_votes = rng.choice([0, 1, 2, 7, 40, 300]), rng.choice(
            [3, 15, 10_000]
        )
        votes = [rng.randint(0, max_votes) for _ in range(rng.randint(1, 12))]
        allocated = [0] * len(votes)
        for _ in range(seats if any(votes) else 0):
            allocated[
                max(
                    range(len(votes)),
                    key=lambda i: Fraction(votes[i], 2 * allocated[i] + 1),
                )
            ] += 1
        rows += [(house, party, count, seats) for party, count in enumerate(votes)]
        expected += [(house, party, count) for party, count in enumerate(allocated)]
    parties_df = make_df(rows, "house int, party int, votes long, seats long")
    result_df = mixing.allocate_sainte_lague(
        parties_df, ["house"], "party", "votes", "seats", "won"
    )
    assert bag(result_df.select("house", "party", "won")) == bag(expected)


def test_plan_meets_capped_targets_and_output_matches_planned_word_counts(capsys):
    rng = random.Random(2)
    doc_counts = {"Z": 200, "a": 40, "b": 3, "empty": 0, "é": 60, None: 30}
    texts = [
        (generate_text(rng, rng.randint(1, 200)), s)
        for s in doc_counts
        for _ in range(doc_counts[s])
    ]
    texts += [(text, "a") for text in EDGE_CASE_TEXTS] + [
        (None, "empty"),
        (generate_text(rng, 20_000), "Z"),
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(texts)]
    rows += [rows[0], (None, "no id", "a")]
    documents_df = make_source_df(rows)
    weights_df = mixing.assign_cyclic_weights(documents_df, [1, 2, 3])
    assert bag(weights_df) == bag(zip(doc_counts, [1, 2, 3] * 2))

    lazy_plan_df = mixing.plan_mix(documents_df, weights_df, shard_documents=50)
    lazy_plan_df.explain()
    assert not [name for name in ("Python", "Arrow") if name in capsys.readouterr().out]
    plan_df = materialize(lazy_plan_df)
    sizes = Counter()
    words_by_source = Counter()
    words_by_doc = Counter()
    for _, text, source in rows:
        sizes[source] += len(tokenize_words(text))
    targets = compute_expected_targets(sizes, dict(weights_df.collect()), sizes.total())
    plan_rows = plan_df.collect()
    assert bag(row.document[:3] for row in plan_rows) == bag(rows)
    for row in plan_rows:
        doc_id, text, source = row.document[:3]
        assert (row.size, row.source_size) == (len(tokenize_words(text)), sizes[source])
        assert (
            row.target == pytest.approx(targets[source])
            and 0 <= row.taken <= 3 * row.size
        )
        words_by_source[source] += row.taken
        words_by_doc[doc_id] += row.taken
    assert dict(words_by_source) == pytest.approx(targets, rel=0.01)

    result_df = mixing.apply_mix_plan(plan_df)
    assert result_df.columns == documents_df.columns
    original_texts = {doc_id: text for doc_id, text, _ in rows}
    for row in result_df.collect():
        assert row.text in original_texts[row.doc_id]
        words_by_doc[row.doc_id] -= len(tokenize_words(row.text))
    assert not any(words_by_doc.values())


def test_mix_depends_on_seed_but_not_partitioning():
    documents_df = make_source_df(
        (doc_id, "one two three", "abc"[doc_id % 3]) for doc_id in range(90)
    )
    weights_df = make_df([("a", 1.0), ("b", 0.0)], WEIGHTS_SCHEMA)

    def get_sampled_word_counts(df, seed):
        plan_df = mixing.plan_mix(df, weights_df, share=0.2, seed=seed)
        return dict(
            plan_df.filter("taken > 0").select("document.doc_id", "taken").collect()
        )

    baseline = get_sampled_word_counts(documents_df, 1)
    assert sum(baseline.values()) == 54 and all(doc_id % 3 == 0 for doc_id in baseline)
    assert (
        get_sampled_word_counts(documents_df.repartition(5), 1)
        == baseline
        != get_sampled_word_counts(documents_df, 2)
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_plan_allocates_nothing_when_input_has_no_words(rows):
    plan_df = mixing.plan_mix(
        make_source_df(rows), make_df([(None, 1.0)], WEIGHTS_SCHEMA)
    )
    assert bag(plan_df.select("size", "target", "taken", "copies")) == bag(
        [(0, 0, 0, 0)] * len(rows)
    )
