"""Tests for perplexity bands, and for the language model and text counts against reference implementations."""

import math
import random
import re
import string
from collections import Counter, defaultdict
from dataclasses import replace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadwright.files import Location
from loadwright.llm.perplexity.counts import compute_text_counts
from loadwright.llm.perplexity.kneser_ney import KneserNeyModel
from loadwright.llm.perplexity.rules import QualityRules
from tests.llm.corpora import make_corpus_df, replace_words, make_text, words
from tests.support import make_df, sort_rows, collect_sorted_rows

COLUMNS = "doc_id long, text string, lang string"
FRAGMENTS = st.sampled_from(["a ", "a ", "é#", "\n", "\n", "\r", "|😀 "])
TEXTS = st.lists(st.none() | st.lists(FRAGMENTS).map("".join), min_size=1)


class ReferenceKneserNeyModel:
    """Reference implementation of interpolated modified Kneser-Ney using dictionaries and recursion."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            count_of_counts = Counter(counts.values())
            for count, fallback in ((1, 0.5), (2, 1.0), (3, 1.5)):
                y = count_of_counts[1] / (
                    count_of_counts[1] + 2 * count_of_counts[2] or math.nan
                )
                estimate = count - (count + 1) * y * count_of_counts[count + 1] / (
                    count_of_counts[count] or math.nan
                )
                self.discounts[length, count] = (
                    estimate if 0 < estimate < count else fallback
                )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        padded = b"\xfe" * (self.order - 1) + (text or "").encode() + b"\xff"
        return [
            padded[start : start + self.order]
            for start in range(len(padded) - self.order + 1)
        ]

    def probability(self, ngram):
        backoff_prob = self.probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        if not (counts := self.followers.get(ngram[:-1])):
            return backoff_prob
        discounts = {
            byte: self.discounts[len(ngram), min(count, 3)]
            for byte, count in counts.items()
        }
        return (
            counts.get(ngram[-1], 0)
            - discounts.get(ngram[-1], 0)
            + sum(discounts.values()) * backoff_prob
        ) / sum(counts.values())

    def log_perplexity(self, text):
        return -sum(math.log(self.probability(ngram)) for ngram in self.grams(text)) / (
            len((text or "").split()) + 1
        )


@settings(deadline=None)
@given(TEXTS)
def test_text_counts_match_brute_force(texts):
    expected = []
    for text in (text or "" for text in texts):
        words, lines = text.split(), [line for line in text.split("\n") if line.split()]
        ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        repeated_positions = {
            n + offset
            for n, ngram in enumerate(ngrams)
            if ngrams.count(ngram) > 1
            for offset in range(5)
        }
        counts = len(words), len("".join(words)), len(re.findall("[#|]", text))
        expected.append(
            (*counts, len(lines) - len(set(lines)), len(repeated_positions))
        )
    assert (
        list(
            zip(
                *compute_text_counts(pa.array(texts, pa.string())).values(), strict=True
            )
        )
        == expected
    )


def test_perplexity_matches_reference_for_broadcast_and_joined_models(spark, tmp_path):
    train_texts = {
        "xx": [replace_words(make_text(80, n), 2, n) for n in range(40)],
        None: ["aaa", "ab", "", None],
        "unseen": [],
    }
    rules = QualityRules()
    model_dir = Location(spark, tmp_path / "model")
    rules.fit(
        make_df(
            spark,
            COLUMNS,
            [(0, text, lang) for lang in train_texts for text in train_texts[lang]],
        )
    ).save(model_dir)

    reference_models = {
        lang: ReferenceKneserNeyModel(texts, rules.order)
        for lang, texts in train_texts.items()
    }
    assert sum(
        reference_models["xx"].probability(b" ba" + bytes([byte]))
        for byte in range(256)
    ) == pytest.approx(1)
    cases = [
        (text, lang)
        for lang in train_texts
        for text in (train_texts["xx"][0], make_text(50, 99), "Q😀 ba", "a", "", None)
    ]
    docs_df = make_df(spark, COLUMNS, [(n, *case) for n, case in enumerate(cases)])
    model = KneserNeyModel.load(model_dir)
    for model_variant in (model, replace(model, max_broadcast_entries=0)):
        scores = [
            value
            for _, value in collect_sorted_rows(
                rules.judge(docs_df, model_variant), "doc_id", "log_perplexity"
            )
        ]
        assert scores == pytest.approx(
            [reference_models[lang].log_perplexity(text) for text, lang in cases],
            rel=1e-5,
        )


def test_rejects_low_and_high_perplexity_outliers_per_language(spark):
    rng = random.Random(0)
    noise = [
        " ".join("".join(rng.choices(string.ascii_letters, k=6)) for _ in range(400))
        for _ in range(31)
    ]
    templated = " | | | ".join(dict.fromkeys(words(100, 0)))
    rows = [(0, make_text(400, n), "xx") for n in range(100)] + [
        (0, text, None) for text in noise[1:]
    ]
    rows += [
        (1, noise[0], "xx"),
        (2, templated, "xx"),
        (0, templated, "too rare for a band"),
    ]
    rejected_df = QualityRules().judge(make_df(spark, COLUMNS, rows)).where("NOT kept")
    reasons_df = rejected_df.selectExpr(
        "doc_id",
        "base_failed",
        "log_perplexity < band_low",
        "log_perplexity > band_high",
    )
    assert collect_sorted_rows(reasons_df) == [
        (1, False, False, True),
        (2, False, True, False),
    ]


def test_rare_language_falls_back_to_widened_global_band(spark):
    # Synthetic noisy text: prose with random symbols appended to each word.
    rng = random.Random(0)
    noisy_text = " ".join(
        word + "".join(rng.choices("$%&*@", k=3)) for word in words(400, 0)
    )
    rows = [(0, make_text(400, n), "xx" if n < 40 else "rare") for n in range(55)] + [
        (1, noisy_text, "rare")
    ]
    result_df = QualityRules().judge(make_df(spark, COLUMNS, rows))
    assert collect_sorted_rows(
        result_df.where("NOT kept"), "doc_id", "base_failed"
    ) == [(1, False)]
    assert result_df.where("band_low IS NULL OR band_high IS NULL").isEmpty()


def test_base_rules_at_threshold_boundaries(spark):
    repeated_ngram = "p q r s t p q r s t"
    valid_rows = [
        (1, make_text(10, 0)),
        (1, make_text(10, 0)),
        (None, f"{repeated_ngram} {make_text(40, 1)}"),
        (2, make_text(200_000, 2)),
    ]
    docs_df = make_corpus_df(
        spark,
        [
            *valid_rows,
            (1, make_text(9, 0)),
            (None, f"{repeated_ngram} {make_text(39, 1)}"),
            (3, None),
            (4, ""),
        ],
    )
    filtered_df = QualityRules().filter(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == sort_rows(valid_rows)
