"""Tests for the subword classifiers: held-out recall, misspellings and edge cases."""

import ctypes
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from loadwright.files import Location
from loadwright.llm.classifiers import quality
from loadwright.llm.classifiers.model import SampleLimits, SubwordClassifier
from loadwright.llm.classifiers.toxicity import drop_toxic, fit_toxicity
from loadwright.llm.jobs import quality_scores, toxicity_scores
from loadwright.sources.tables import read_table
from tests.llm.corpora import make_corpus_df, make_text
from tests.support import (
    get_data_dir,
    make_df,
    sort_rows,
    collect_sorted_rows,
    write_source,
)

# Synthetic stand-ins for toxic words.
INSULTS = ("snorklewhiff", "grumblesnatch")


def make_labeled_examples(count=300):
    """Return (doc_id, text, label) rows in which every fourth text contains an insult."""
    return [
        (n, f"{make_text(40, n)} {INSULTS[n % 8 // 4] * (n % 4 == 0)}", int(n % 4 == 0))
        for n in range(count)
    ]


def score_texts(spark, model, texts):
    docs_df = make_corpus_df(spark, list(enumerate(texts)))
    return [
        score
        for _, score in collect_sorted_rows(
            docs_df.select("doc_id", model.score(spark, "text"))
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_labeled_examples(),
        *make_labeled_examples(5),
        (None, "no id", 1),
        (900, None, 0),
        (901, "odd", 7),
        (902, "unknown", None),
    ]
    labeled_df = make_df(spark, "doc_id long, text string, toxic int", rows)
    return fit_toxicity(labeled_df, labeled_df)


@pytest.mark.parametrize(
    ("job", "label", "least"),
    [(toxicity_scores, "toxic", 0.9), (quality_scores, "quality", 0.98)],
)
def test_held_out_recall_meets_threshold_for_both_classes(spark, job, label, least):
    source_dir = get_data_dir("sf0.1")
    held_out_df = (
        job(spark, source_dir)
        .where("held_out")
        .join(read_table(spark, source_dir, "labels"), "doc_id")
    )
    recalls = collect_sorted_rows(
        held_out_df.groupBy(label).agg(
            avg((col("predicted") == col(label)).cast("int"))
        )
    )
    assert len(recalls) == 2 and all(recall >= least for _, recall in recalls), recalls


def test_training_releases_memory_to_os(spark):
    def get_rss_kb():
        return int(
            re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
        )

    labeled_df = make_df(
        spark,
        "doc_id long, text string, quality int",
        [(n, make_text(400, n), n % 2) for n in range(1_000)],
    )
    quality.fit_quality(labeled_df, labeled_df)
    rss_after_training = get_rss_kb()
    pa.default_memory_pool().release_unused()
    ctypes.CDLL(None).malloc_trim(0)
    assert rss_after_training - get_rss_kb() < 10_000


def test_generalizes_to_unseen_misspellings(spark, model):
    misspellings = ("SNORKLEWIFF", "snorkl3whiff", "grumblesnatchers", "grumbelsnatch")
    assert (
        min(
            score_texts(
                spark,
                model,
                [f"{make_text(20, 5_000)} {word}!" for word in misspellings],
            )
        )
        > 0.5
    )
    assert (
        max(score_texts(spark, model, [make_text(20, 5_000 + n) for n in range(20)]))
        < 0.5
    )


def test_weights_start_and_end_of_long_text_equally(spark, model):
    clean = make_text(90_000, 0)
    toxic = f" {INSULTS[0]} " * 5_000
    clean_score, prefix_score, suffix_score = score_texts(
        spark, model, [clean, toxic + clean, clean + toxic]
    )
    assert clean_score < 0.5 < suffix_score == pytest.approx(prefix_score)


def test_drop_toxic_preserves_schema_and_edge_case_rows(spark, model):
    clean_rows = [
        (1, None),
        (2, ""),
        (None, make_text(30, 1)),
        (3, make_text(30, 2)),
        (3, make_text(30, 2)),
    ]
    docs_df = make_corpus_df(spark, [*clean_rows, (3, INSULTS[1])])
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == sort_rows(clean_rows)


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model_dir = Location(spark, tmp_path / "model")
    texts = [text for _, text, _ in make_labeled_examples(8)]
    model.save(model_dir)
    assert score_texts(spark, SubwordClassifier.load(model_dir), texts) == score_texts(
        spark, model, texts
    )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    def compute_scores(name, should_flip):
        labels = [
            {"doc_id": n, "toxic": toxic ^ should_flip(n)}
            for n, _, toxic in make_labeled_examples()
        ]
        documents = [
            {"doc_id": n, "text": text} for n, text, _ in make_labeled_examples()
        ]
        return collect_sorted_rows(
            toxicity_scores(
                spark, write_source(tmp_path / name, documents=documents, labels=labels)
            )
        )

    assert compute_scores("true", lambda n: 0) == compute_scores(
        "flipped", lambda n: zlib.crc32(str(n).encode()) % 5 == 0
    )


def test_model_trained_without_labels_keeps_all_documents(spark):
    docs_df = make_corpus_df(spark, [(1, "$$$"), (2, None)])
    model = quality.fit_quality(docs_df, make_df(spark, "doc_id long, quality int", []))
    assert quality.drop_low_quality(docs_df, model).count() == 2


def test_sample_respects_document_and_byte_limits(spark):
    rows = [(n, "x" * (10, 100, 5_000)[n % 3], min(n % 3, 1)) for n in range(300)]
    labeled_df = make_df(spark, "doc_id long, text string, label int", rows)
    sample = SampleLimits(
        documents_per_label=30, bytes_per_label=500, bytes_per_document=100
    ).draw(labeled_df, labeled_df)
    assert sorted(map(len, sample["text"].to_pylist())) == [10] * 30 + [100] * 5


def test_ngrams_are_character_level_and_scatter_is_transpose_of_total():
    bags = quality.FEATURIZER.bags(pa.array(["né nè", None, "abc"]))
    assert bags.sizes.tolist() == [2 * (1 + 3 + 2 + 1) + 1, 1, 1 + 4 + 3 + 2]
    per_feature = np.random.default_rng(0).normal(size=quality.FEATURIZER.buckets)
    per_text = np.array([1.0, 2.0, 3.0])
    assert bags.total(per_feature) @ per_text == pytest.approx(
        bags.scatter(per_text, len(per_feature)) @ per_feature
    )
