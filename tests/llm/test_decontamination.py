"""Test suffix array search against brute force and contamination detection against hand-computed cases."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadwright.llm.decontamination.overlap import Decontaminator
from loadwright.llm.decontamination.suffix_array import SuffixArray
from loadwright.llm.text.words import Tokenizer
from tests.llm.corpora import make_corpus_df, make_text
from tests.support import make_df, sort_rows, collect_sorted_rows

LETTER_TEXTS = st.lists(st.text("aab", max_size=45), min_size=1, max_size=4)
BENCHMARK_WORDS = [f"w{n}" for n in range(30)]


def quote(start, stop):
    return " ".join(BENCHMARK_WORDS[start:stop])


def hash_words(texts):
    words = Tokenizer().split(pa.array([" ".join(text) for text in texts]))
    return words.hashes, words.bounds


def maximal_matches(items, texts, window):
    for item_idx, item in enumerate(items):
        for text_idx, text in enumerate(texts):
            for i, j in np.ndindex(len(item), len(text)):
                length = 0
                while (
                    item[i + length : i + length + 1]
                    == text[j + length : j + length + 1]
                    != ""
                ):
                    length += 1
                if length >= min(window, len(item)) and not (
                    i and j and item[i - 1] == text[j - 1]
                ):
                    yield item_idx, i, text_idx, j, length


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        (9, quote(0, 30)),
        (10, quote(10, 25)),
        (10, quote(10, 25)),
        (7, "Short, one!"),
        (None, "nameless"),
    ]
    return make_df(spark, "item_id long, text string", [*items, (1, None), (2, "?!")])


@settings(deadline=None)
@given(LETTER_TEXTS, LETTER_TEXTS, st.integers(1, 6))
def test_suffix_array_finds_all_maximal_matches(texts, items, window):
    index = SuffixArray.build(*hash_words(texts))
    assert index.order.tolist() == sorted(
        range(len(index.tokens)), key=lambda start: index.tokens[start:].tolist()
    )
    actual = [
        tuple(match)
        for batch in index.maximal_matches(*hash_words(items), window)
        for match in batch.T.tolist()
    ]
    assert sorted(actual) == sorted(maximal_matches(items, texts, window))


@pytest.mark.parametrize(
    "finder", [Decontaminator(), Decontaminator(shard_bytes=200, block_bytes=100)]
)
def test_hit_counts_are_independent_of_shard_and_block_size(spark, benchmark, finder):
    cases = [
        (1, quote(0, 12), 12, 0, [], False),
        (2, quote(0, 13).upper().replace(" ", ",\n"), 13, 13, ["9"], True),
        (3, f"{quote(0, 13)} {make_text(247, 0)}", 260, 13, ["9"], True),
        (4, f"{quote(0, 13)} {make_text(248, 0)}", 261, 13, ["9"], False),
        (5, f"{quote(2, 28)} gap short one", 29, 28, ["10", "7", "9"], True),
        (6, "ends in short", 3, 0, [], False),
        (7, "one starts the next", 4, 0, [], False),
        (8, f"{make_text(60_000, 1)} {quote(17, 30)}", 60_013, 13, ["9"], False),
        (9, None, 0, 0, [], False),
        (10, "", 0, 0, [], False),
        *[(None, "nameless", 1, 1, [""], True)] * 2,
    ]
    result_df = finder.contamination(
        make_corpus_df(spark, [case[:2] for case in cases]), benchmark
    )
    expected = sort_rows((case[0], *case[2:]) for case in cases)
    assert (
        collect_sorted_rows(
            result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        )
        == expected
    )


def test_leaked_items_report_longest_match_and_offsets(spark, benchmark):
    docs_df = make_corpus_df(spark, [(1, quote(0, 14)), (2, f"née: {quote(3, 20)}.")])
    assert collect_sorted_rows(Decontaminator().leaked_items(docs_df, benchmark)) == [
        ("9", 2, 17, 2, 1, 3, 6, 6 + len(quote(3, 20)))
    ]


def test_removes_only_contaminated_rows(spark, benchmark):
    clean_rows = [
        (1, "clean"),
        (1, "clean"),
        (None, None),
        (2, f"{quote(0, 13)} {make_text(500, 0)}"),
    ]
    docs_df = make_corpus_df(
        spark, [*clean_rows, (1, quote(0, 20)), (None, quote(5, 30))]
    )
    filtered_df = Decontaminator().decontaminate(docs_df, benchmark)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == sort_rows(clean_rows)
