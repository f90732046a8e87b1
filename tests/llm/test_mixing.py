"""Tests for corpus mixing: target sizes, sampling rate balancing and rounding to copy counts."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from loadwright.errors import SpecError
from loadwright.llm.jobs import source_mix, compute_source_targets
from loadwright.llm.mixing.balancing import balance_sampling_rates
from loadwright.llm.mixing.mixer import CorpusMixer
from tests.llm.corpora import make_corpus_df
from tests.support import make_df, collect_sorted_rows


def make_targets_df(spark, **targets):
    return make_df(spark, "group string, target double", targets.items())


def test_redistributes_excess_from_capped_sources(spark):
    sizes = [("b", 10), ("Z", 100), ("é", 630), ("😀", 200), ("\uffff", 0), (None, 60)]
    result_df = compute_source_targets(
        make_df(spark, "source string, size long", sizes), col("size")
    )
    assert collect_sorted_rows(result_df, "group", "weight", "target") == [
        (None, 1, 167.5),
        ("Z", 5, 300),
        ("b", 2, 30),
        ("é", 1, 167.5),
        ("\uffff", 5, 0),
        ("😀", 2, 335),
    ]


def test_source_mix_approximates_targets_and_is_deterministic(
    spark, sample_source, request
):
    mixed_df = source_mix(spark, sample_source)
    sources = collect_sorted_rows(
        mixed_df.groupBy("source", "source_size", "target").agg(
            F.sum("size"), F.sum("taken")
        )
    )
    assert sum(source[2] for source in sources) == pytest.approx(
        sum(source[1] for source in sources)
    )
    for _, source_size, target, size, sampled_size in sources:
        assert (
            source_size == size
            and target <= 3 * size
            and sampled_size == pytest.approx(target, rel=0.02)
        )

    first_run = collect_sorted_rows(mixed_df, "doc_id", "size", "taken")
    assert all(
        sampled_size in (0, size, 2 * size, 3 * size)
        for _, size, sampled_size in first_run
    )
    request.getfixturevalue("tiny_tasks")
    assert (
        collect_sorted_rows(source_mix(spark, sample_source), "doc_id", "size", "taken")
        == first_run
    )


def test_rates_match_iterative_proportional_fitting_with_two_marginals_and_prior(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            rng.choice("aab"),
            rng.choice("xy"),
            rng.randint(1, 50),
            rng.choice([0.5, 1.0]),
        )
        for n in range(4_000)
    ]
    targets = {
        "source": {"a": 30_000.0, "b": 50_000.0},
        "lang": {"x": 35_000.0, "y": 45_000.0},
    }
    _, sources, languages, sizes, rates = map(np.array, zip(*rows, strict=True))
    for _ in range(50):
        for groups, totals in zip((sources, languages), targets.values(), strict=True):
            for group, total in totals.items():
                rates[groups == group] *= total / (rates * sizes)[groups == group].sum()

    docs_df = make_df(
        spark, "doc_id long, source string, lang string, size long, prior double", rows
    )
    mixed_df = CorpusMixer(col("size"), col("prior")).copies(
        docs_df, {name: make_targets_df(spark, **targets[name]) for name in targets}
    )
    _, actual_rates, copies = map(
        np.array,
        zip(
            *collect_sorted_rows(mixed_df, "doc.doc_id", "rate", "copies"), strict=True
        ),
    )
    assert actual_rates == pytest.approx(rates, rel=1e-5)
    assert (copies * sizes)[sources == "a"].sum() == pytest.approx(30_000, abs=5)
    for rate in set(rates):
        assert copies[rates == rate].mean() == pytest.approx(rate, abs=0.08)


def test_uncapped_documents_fill_remaining_target(spark):
    docs_df = make_df(
        spark,
        "doc_id long, source string, prior double",
        [(1, "a", 100.0), (2, "a", 1.0), (3, "b", 1.0)],
    )
    mixed_df = CorpusMixer(lit(10), col("prior")).copies(
        docs_df, {"source": make_targets_df(spark, a=50.0, b=0.0, absent=5.0)}
    )
    assert collect_sorted_rows(mixed_df, "doc.doc_id", "copies") == [
        (1, 3),
        (2, 2),
        (3, 0),
    ]


def test_source_meets_target_despite_oversized_document(spark):
    sizes = [400] * 2_000 + [200_000]
    targets = {f"source{n}": 360_000.0 for n in range(20)}
    rows = [(source, size) for source in targets for size in sizes]
    docs_df = make_df(
        spark,
        "doc_id long, source string, size long",
        [(n, *row) for n, row in enumerate(rows)],
    )
    mixed_df = CorpusMixer(col("size")).copies(
        docs_df, {"source": make_targets_df(spark, **targets)}
    )
    sampled_sizes_df = mixed_df.groupBy("doc.source").agg(
        F.sum(col("size") * col("copies"))
    )
    assert dict(sampled_sizes_df.collect()) == targets


def test_raises_when_target_exceeds_cap(spark):
    with pytest.raises(SpecError, match="not met"):
        CorpusMixer(max_iterations=3).copies(
            make_corpus_df(spark, [(1, "two words")]),
            {"lang": make_targets_df(spark, xx=7.0)},
        )


def test_mix_upsamples_edge_case_rows_and_drops_empty_documents(spark):
    docs_df = make_corpus_df(
        spark, [(1, "a b"), (1, "a b"), (None, "c " * 50_000), (2, None), (3, " ")]
    )
    mixed_df = CorpusMixer().mix(
        docs_df, {"lang": make_targets_df(spark, xx=100_008.0)}
    )
    assert mixed_df.columns == [*docs_df.columns, "copy_no"]
    assert Counter(collect_sorted_rows(mixed_df, "doc_id", "copy_no")) == {
        (1, 1): 2,
        (1, 2): 2,
        (None, 1): 1,
        (None, 2): 1,
    }


def test_balancing_converges_in_one_step_for_targets_far_from_prior(spark):
    cells_df = make_df(
        spark,
        "group string, size long, prior double",
        [("up", 100, 0.01), ("down", 10**6, 1.0)],
    )
    rates_df = balance_sampling_rates(
        cells_df,
        {"group": make_targets_df(spark, up=250.0, down=10.0)},
        cap=3,
        max_iterations=2,
    )
    assert dict(collect_sorted_rows(rates_df, "group", "rate")) == pytest.approx(
        {"up": 2.5, "down": 1e-5}
    )
