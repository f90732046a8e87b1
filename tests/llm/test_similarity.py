"""Tests for the Jaccard similarity join against a brute-force reference."""

import itertools

import numpy as np
import pytest

from loadwright.llm.similarity.join import JaccardJoin
from loadwright.llm.similarity.minhash import (
    CandidatePruner,
    choose_band_width,
    posterior,
    compute_signatures,
)
from tests.llm.corpora import make_corpus_df, replace_words, make_text, words
from tests.support import sort_rows, collect_sorted_rows


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    }


def find_similar_pairs(texts):
    pairs = itertools.combinations(enumerate(map(shingles, texts)), 2)
    return [
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in pairs
        if 5 * len(x & y) >= 4 * len(x | y)
    ]


@pytest.fixture(scope="module")
def texts():
    base = make_text(150, 1)
    shared_prefix = make_text(60, 2)
    chain_words = words(400, 3)
    boundary_words = words(104, 4)
    long_text = make_text(30_000, 5)
    return [
        *(replace_words(base, 1 + n % 4, n) for n in range(70)),
        *[base, base.replace("a", "A").replace(" ", "\n  ")] * 15,
        *(f"{shared_prefix} {make_text(25, 100 + n)}" for n in range(40)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
        *(" ".join(boundary_words[:length]) for length in (104, 84, 83)),
        *[
            long_text,
            replace_words(long_text, 50, 0),
            None,
            "",
            " \n",
            "one",
            "one",
            "one two",
            "two one",
            "a " * 9,
            "a " * 30,
        ],
    ]


def test_classes_and_link_counts_match_brute_force_when_groups_span_many_tiles(
    spark, tiny_tasks, texts
):
    pairs, class_ids = find_similar_pairs(texts), list(range(len(texts)))
    for a, b, _ in pairs:
        low, high = sorted((class_ids[a], class_ids[b]))
        class_ids = [low if label == high else label for label in class_ids]
    expected = [
        (n, class_ids[n], sum(n in pair[:2] for pair in pairs))
        for n in range(len(texts))
    ]

    join = JaccardJoin(signatures_per_slice=16, texts_per_block=12)
    assert (
        collect_sorted_rows(
            join.classes(make_corpus_df(spark, list(enumerate(texts)))),
            "doc_id",
            "class_id",
            "n_links",
        )
        == expected
    )


def test_pairs_have_exact_similarity_and_threshold_is_inclusive(spark, texts):
    distinct_texts = list(
        {tuple((text or "").encode().lower().split()): text for text in texts}.values()
    )
    actual = collect_sorted_rows(
        JaccardJoin().pairs(make_corpus_df(spark, list(enumerate(distinct_texts))))
    )
    assert actual == find_similar_pairs(distinct_texts)
    assert 0.8 in [jaccard for _, _, jaccard in actual]


def test_deduplicate_keeps_one_row_per_class_with_duplicate_and_null_ids(spark):
    a, b, c, d = (make_text(200, seed) for seed in range(4))
    docs_df = make_corpus_df(
        spark,
        [
            (3, a),
            (3, a),
            (4, replace_words(a, 1, 0)),
            (None, a),
            (4, b),
            (None, c),
            (None, c),
            (9, d),
        ],
    )
    deduplicated_df = JaccardJoin().deduplicate(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        [(3, a), (4, b), (None, c), (9, d)]
    )


def test_posterior_matches_beta_tail_probability():
    similarity = np.linspace(0, 1, 200_001)
    density = similarity**21 * (1 - similarity) ** 11
    assert posterior(21, 32, 0.8) == pytest.approx(
        density[similarity >= 0.8].sum() / density.sum(), rel=1e-3
    )


@pytest.mark.parametrize(("shared", "survivors"), [(80, 2_000), (50, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, survivors):
    hash_pool = np.random.default_rng(0).integers(
        2**63, size=(2_000, 180 - shared), dtype=np.uint64
    )
    shingle_sets = np.concatenate([hash_pool[:, :90], hash_pool[:, -90:]])
    signatures = compute_signatures(
        shingle_sets.ravel(), np.arange(len(shingle_sets) + 1) * 90
    )
    left_indices = np.arange(2_000)
    assert (signatures[:2_000] == signatures[2_000:]).mean() == pytest.approx(
        shared / (180 - shared), abs=0.005
    )
    assert (
        len(
            CandidatePruner.of(0.8, 1e-6).survivors(
                signatures, left_indices, left_indices + 2_000
            )[0]
        )
        == survivors
    )


def test_choose_band_width_rejects_unsupported_threshold():
    assert choose_band_width(0.8, 1e-5) == 5
    with pytest.raises(ValueError, match="cannot find"):
        choose_band_width(0.01, 1e-5)
