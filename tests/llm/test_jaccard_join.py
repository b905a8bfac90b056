import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from driftload.llm import jaccard_join
from driftload.llm.jaccard_join import (
    drop_near_duplicates,
    similarity_components,
    similarity_links,
)
from driftload.llm.shingles import build_ranked_shingle_sets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_clashing_columns,
    documents,
    preserves_clashing_columns,
    words,
)


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
    return {tuple(tokens[start : start + width]) for start in starts}


def brute_force_groups(rows, percent=75, width=5):
    sets = [
        (doc_id, shingles(text, width)) for doc_id, text in rows if doc_id is not None
    ]
    component = {doc_id: doc_id for doc_id, _ in sets}
    for (left_id, left_set), (right_id, right_set) in combinations(sets, 2):
        overlap = len(left_set & right_set)
        if overlap and 100 * overlap >= percent * (
            len(left_set) + len(right_set) - overlap
        ):
            low, high = sorted([component[left_id], component[right_id]])
            component = {
                node: low if root == high else root for node, root in component.items()
            }
    return Counter(
        (doc_id, len(shingle_set), component[doc_id]) for doc_id, shingle_set in sets
    )


def assert_links_match_brute_force(links, rows, width=5):
    sets = [(doc_id, frozenset(shingles(text, width))) for doc_id, text in rows]
    sets = [(doc_id, shingle_set) for doc_id, shingle_set in sets if doc_id is not None]

    def is_similar(left, right):
        return bool(left) and 4 * len(left & right) >= 3 * len(left | right)

    def min_doc_id(shingle_set):
        return min(doc_id for doc_id, other in sets if other == shingle_set)

    members, min_ids = links.members.collect(), {}
    for row in sorted(members):
        min_ids.setdefault(row.class_id, row.doc_id)
    assert Counter(
        (*row[:2], min_ids[row.class_id], row.n_links) for row in members
    ) == Counter(
        (
            (
                doc_id,
                len(shingle_set),
                min_doc_id(shingle_set),
                sum(is_similar(shingle_set, other) for _, other in sets) - 1,
            )
            if shingle_set
            else (doc_id, 0, doc_id, 0)
        )
        for doc_id, shingle_set in sets
    )
    pairs = links.pairs.collect()
    assert all(
        (min_ids[row.class_id], min_ids[row.other_class_id]) == row[2:4]
        for row in pairs
    )
    assert Counter(
        (*sorted(row[2:4]), row.n_common, row.similarity) for row in pairs
    ) == Counter(
        (*sorted([min_doc_id(a), min_doc_id(b)]), len(a & b), len(a & b) / len(a | b))
        for a, b in combinations({shingle_set for _, shingle_set in sets}, 2)
        if is_similar(a, b)
    )


def apply_random_edits(rng, original, edit_count):
    edited = list(original)
    for _ in range(edit_count):
        position = rng.randrange(len(edited))
        edited[position : position + rng.randint(0, 2)] = words(rng, rng.randint(0, 2))
    return edited


def test_similarity_threshold_is_inclusive(spark):
    tokens = [f"w{number}" for number in range(104)]
    rows = [
        (3, " ".join(tokens)),
        (2, " ".join(tokens[:79]).upper()),
        (1, "\n".join(tokens[26:])),
    ]
    result = similarity_components(documents(spark, rows)).collect()
    assert sorted(result) == [(1, 74, 1), (2, 75, 2), (3, 100, 2)]


def test_components_match_brute_force_for_clusters_and_chains(spark, large_plans):
    rng = random.Random(1)
    footer = words(rng, 12)
    texts = [words(rng, rng.randint(5, 120)) + footer for _ in range(30)]
    for _ in range(570):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randint(0, 3)))
    rows = list(zip(rng.sample(range(-500, 500), 600), map(" ".join, texts)))
    assert Counter(
        similarity_components(documents(spark, rows)).collect()
    ) == brute_force_groups(rows)


@pytest.mark.parametrize("percent", [60, 75])
def test_groups_dense_sets_not_connected_by_pivots(spark, percent):
    rng = random.Random(2)
    letters = "abcdefghijklmnopqrst"
    rows = [(n, " ".join(rng.sample(letters, rng.randint(4, 9)))) for n in range(300)]
    result = similarity_components(
        documents(spark, rows), percent / 100, width=1
    ).collect()
    assert Counter(result) == brute_force_groups(rows, percent, width=1)


def test_large_cluster_verifies_few_candidate_pairs(spark, monkeypatch):
    rng, pair_counts = random.Random(3), []
    original_verify = jaccard_join._GroupJoin._verified

    def verify_spy(join, pairs):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(jaccard_join._GroupJoin, "_verified", verify_spy)
    original = words(rng, 150)
    rows = [
        (doc_id, " ".join(apply_random_edits(rng, original, doc_id % 3)))
        for doc_id in range(3000)
    ]
    result = similarity_components(documents(spark, rows)).collect()
    assert {row.component_id for row in result} == {0}
    assert sum(pair_counts) < 5 * len(rows)


def test_links_match_brute_force_for_dense_sets_with_small_tiles(
    spark, large_plans, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_MEMBERS_PER_TILE", 3)
    rng, letters = random.Random(5), "abcdefghijkl"
    texts = [rng.sample(letters, rng.randint(4, 9)) for _ in range(250)]
    texts += [[*"xyz", *rng.sample(letters, 7)] for _ in range(40)]
    rows = list(enumerate(map(" ".join, texts + rng.choices(texts, k=60))))
    assert_links_match_brute_force(
        similarity_links(documents(spark, rows), width=1), rows, width=1
    )


def test_links_match_brute_force_for_clusters_and_edge_cases(spark):
    rng = random.Random(6)
    texts = [words(rng, rng.randint(30, 120)) for _ in range(8)] + [words(rng, 30_000)]
    texts += [
        apply_random_edits(rng, original, edit_count)
        for original in texts
        for edit_count in (0, 1, 1, 2)
    ]
    rows = list(enumerate([*map(" ".join, texts), *EDGE_CASE_TEXTS * 2]))
    rows += [rows[0], (0, rows[1][1]), (None, rows[2][1])]
    assert_links_match_brute_force(
        similarity_links(with_clashing_columns(documents(spark, rows))), rows
    )


def test_shared_shingles_are_sorted_by_ascending_frequency(spark):
    rows = [
        (1, "own pair trio all"),
        (2, "all trio pair"),
        (3, "trio all"),
        (4, "all x y z"),
    ]
    ranked = build_ranked_shingle_sets(
        documents(spark, rows), 1, Fraction(1, 2), buckets=3
    )
    sets = ranked.sort("doc_id").collect()
    assert [row.size for row in sets] == [4, 3, 2, 4]
    assert sets[0].shared == sets[1].shared and sets[1].shared[1:] == sets[2].shared
    assert sets[3].shared is None


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = " ".join(words(random.Random(4), 700_000))
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (None, "one"),
        (30, long_text),
        (31, long_text + " and more"),
    ]
    rows += [
        (40, "said twice"),
        (40, "said twice"),
        (41, "b second text"),
        (41, "a first text"),
    ]
    rows += [(42, "b second text")]
    docs = with_clashing_columns(documents(spark, rows))
    assert Counter(similarity_components(docs).collect()) == brute_force_groups(rows)
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns and preserves_clashing_columns(
        result := result.collect()
    )
    expected = [
        *rows[:13],
        (None, "one"),
        (30, long_text),
        (40, "said twice"),
        (41, "a first text"),
    ]
    assert Counter(row[:2] for row in result) == Counter(expected)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
    assert_links_match_brute_force(similarity_links(documents(spark, [])), [])
