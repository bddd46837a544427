"""Test Jaccard pairs and connected components against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chartmill.llm import jaccard_join
from chartmill.llm.jaccard_join import (
    MAX_GROUP_SETS,
    drop_near_duplicates,
    find_components,
    find_pairs,
)
from tests.comparison import assert_rows
from tests.llm.brute_force import connected_components, find_similar_pairs, words_of
from tests.llm.corpora import (
    replace_random_words,
    make_df,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)


def test_components_for_transitive_matches_near_misses_and_edge_cases(spark):
    rng = random.Random(1)
    long_text = generate_text(rng, 20000)
    template = generate_text(rng, 100)
    words = generate_text(rng, 104).split()
    chain = [generate_text(rng, 120)]
    for _ in range(12):
        chain.append(replace_random_words(rng, chain[-1], 2))
    rng.shuffle(chain)
    texts = [
        *chain,
        long_text,
        replace_random_words(rng, long_text, 300),
        replace_random_words(rng, long_text, 900),
    ]
    # Sharing 80 of 100 shingles exactly meets the threshold; 63 of 80 falls below it.
    texts += [" ".join(words[:length]) for length in (104, 84, 67)]
    texts += [
        replace_random_words(rng, template, rng.randint(1, 3)) for _ in range(300)
    ]
    texts += [f"{template} {generate_text(rng, 40)}" for _ in range(20)]
    texts += ["Few Words", "few\twords ", "few words more", "É", "é", "", None]
    texts += ["ha " * 9, "ha " * 6]
    rows = [*with_edge_case_rows(texts), (None, template), (None, "few words")]
    assert_rows(
        find_components(with_conflicting_columns(make_df(spark, rows))),
        connected_components(rows),
    )


def test_components_for_dense_sets_over_small_vocabulary(spark):
    rng = random.Random(2)
    vocabulary = [f"w{n}" for n in range(40)]
    rows = [
        (n, " ".join(rng.sample(vocabulary, rng.randint(1, 9)))) for n in range(500)
    ]
    assert_rows(
        find_components(make_df(spark, rows), 55, 1), connected_components(rows, 55, 1)
    )


@pytest.mark.parametrize(("percent", "length"), [(80, 5), (55, 1)])
def test_returns_each_similar_pair_of_distinct_texts_once(spark, percent, length):
    rng = random.Random(4)
    template = generate_text(rng, 100)
    vocabulary = [f"w{n}" for n in range(30)]
    texts = [
        replace_random_words(rng, template, rng.randint(0, 3))
        for _ in range(3 * MAX_GROUP_SETS)
    ]
    texts += [" ".join(rng.sample(vocabulary, rng.randint(1, 9))) for _ in range(200)]
    rows = with_edge_case_rows([*texts, template.upper(), "", None])
    class_ids = [
        (
            next(n for n, other in rows if other == text)
            if doc_id and words_of(text)
            else doc_id
        )
        for doc_id, text in rows
    ]
    edges = find_similar_pairs(rows, percent, length)

    result = find_pairs(with_conflicting_columns(make_df(spark, rows)), percent, length)

    pairs = {(*sorted([class_ids[m], class_ids[n]]), *sizes) for m, n, *sizes in edges}
    assert_rows(result.pairs, [pair for pair in pairs if pair[0] != pair[1]])
    degrees = Counter(node for edge in edges for node in edge[:2])
    expected = [
        (doc_id, class_ids[n], degrees[n]) for n, (doc_id, _) in enumerate(rows)
    ]
    assert_rows(result.link_counts(), expected, "doc_id", "class_id", "n_links")


def test_empty_input_has_no_pairs(spark):
    result = find_pairs(make_df(spark, []))
    assert result.pairs.isEmpty() and result.link_counts().isEmpty()


def test_keeps_distinct_texts_with_null_ids_despite_hash_collision(spark):
    texts = spark.range(400000).selectExpr("md5(string(id)) AS text")
    by_hash = texts.groupBy(F.hash("text")).agg(
        F.min("text").alias("a"), F.max("text").alias("b")
    )
    rows = [(None, text) for text in by_hash.filter("a != b").select("a", "b").first()]
    assert_rows(drop_near_duplicates(make_df(spark, rows * 2)), rows)


def test_large_near_duplicate_cluster_generates_few_candidate_group_pairs(
    spark, monkeypatch
):
    pair_counts = []

    def make_spy(generate_pairs):
        def spy(groups):
            pairs = generate_pairs(groups)
            pair_counts.append(pairs.select("group", "target").distinct().count())
            return pairs

        return spy

    for name in ("_leading_pairs", "_unconnected_pairs"):
        monkeypatch.setattr(jaccard_join, name, make_spy(getattr(jaccard_join, name)))
    rng = random.Random(3)
    original = generate_text(rng, 120)
    rows = [
        (n, replace_random_words(rng, original, 1)) for n in range(60 * MAX_GROUP_SETS)
    ]
    assert_rows(find_components(make_df(spark, rows)), [(n, 116, 0) for n, _ in rows])
    assert pair_counts[0] < len(rows) and pair_counts[1] == 0
