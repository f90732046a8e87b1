"""Tests for cross-document line deduplication and its keep bitmaps."""

from loadwright.llm.line_dedup import LineDeduplicator
from tests.llm.corpora import make_corpus_df
from tests.support import (
    get_executed_plan,
    sort_rows,
    collect_sorted_rows,
    count_shuffled_rows,
)

FORTY_CHAR_LINE = "é" + "b" * 39


def test_long_lines_shared_by_five_documents_are_kept_only_in_max_doc_id(spark):
    short, rare = FORTY_CHAR_LINE[:-1], "c" * 40
    cases = [
        (
            9,
            f"{FORTY_CHAR_LINE}\n{short}\n{FORTY_CHAR_LINE}",
            f"{FORTY_CHAR_LINE}\n{short}\n{FORTY_CHAR_LINE}",
        ),
        (4, f"{short}\n \t{FORTY_CHAR_LINE}\r\n{rare}\n", f"{short}\n{rare}\n"),
        (3, f"é{'B' * 39}\n{short}\n{rare}\n{rare}", f"{short}\n{rare}\n{rare}"),
        *[
            (
                2,
                f"{rare}\n{FORTY_CHAR_LINE}\n{short}\n{FORTY_CHAR_LINE}",
                f"{rare}\n{short}",
            )
        ]
        * 2,
        (
            2,
            f"same id\nother text\n{FORTY_CHAR_LINE.upper()}",
            f"same id\nother text\n{FORTY_CHAR_LINE.upper()}",
        ),
        (None, FORTY_CHAR_LINE, ""),
        (1, f"{short}\n{rare}", f"{short}\n{rare}"),
        (10, None, None),
        (11, "", ""),
    ]
    docs_df = make_corpus_df(spark, [case[:2] for case in cases])
    result_df = LineDeduplicator().deduplicate(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(result_df, "doc_id", "text") == sort_rows(
        case[::2] for case in cases
    )


def test_bitmaps_store_only_64_bit_words_with_dropped_lines(spark):
    lines = [
        FORTY_CHAR_LINE if line_no in (0, 63, 20_000) else str(line_no)
        for line_no in range(30_000)
    ]
    docs_df = make_corpus_df(
        spark, [(1, "\n".join(lines)), (2, FORTY_CHAR_LINE), (3, "untouched")]
    )
    deduplicator = LineDeduplicator(min_documents=2)
    assert collect_sorted_rows(
        deduplicator.keep_bitmaps(docs_df), "doc_id", "keep"
    ) == [(1, {0: 2**63 - 2, 312: ~(1 << 32)})]
    result_df = deduplicator.kept_lines(docs_df).where("doc.doc_id = 1")
    assert collect_sorted_rows(result_df, "n_lines", "kept") == [
        (30_000, [line for line in lines if line != FORTY_CHAR_LINE])
    ]


def test_hot_key_lines_are_deduplicated_like_other_lines(spark, tiny_tasks):
    docs_df = make_corpus_df(
        spark, [(n, f"{FORTY_CHAR_LINE}\n{n // 5:040}") for n in range(200)]
    )
    result_df = LineDeduplicator().kept_lines(docs_df)
    expected = [
        (n, [FORTY_CHAR_LINE] * (n == 199) + [f"{n // 5:040}"] * (n % 5 == 4))
        for n in range(200)
    ]
    assert collect_sorted_rows(result_df, "doc.doc_id", "kept") == expected
    assert "Python" not in get_executed_plan(result_df)


def test_unchanged_documents_are_not_shuffled(spark, tiny_tasks):
    docs_df = make_corpus_df(
        spark,
        [(n, f"{n}\n{FORTY_CHAR_LINE}" if n < 100 else str(n)) for n in range(2_000)],
    )
    result_df = LineDeduplicator().deduplicate(
        docs_df.withColumn("doc_id", docs_df.doc_id.cast("int"))
    )
    assert count_shuffled_rows(result_df) < 400
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        (n, f"{n}\n{FORTY_CHAR_LINE}" if n == 99 else str(n)) for n in range(2_000)
    ]
