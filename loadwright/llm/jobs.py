"""Jobs that apply each operator to the tables in a source directory and return one result row per input.

Texts are reported as SHA-256 digests, so that runs can be audited and compared without storing a corpus twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    crc32,
    expr,
    isnull,
    length,
    lit,
    sha2,
    when,
)

from loadwright.files import Location
from loadwright.llm.chat import format_chats, extract_loss_text, parse_chat
from loadwright.llm.classifiers.model import SubwordClassifier
from loadwright.llm.classifiers.quality import QUALITY_THRESHOLD, fit_quality
from loadwright.llm.classifiers.toxicity import TOXICITY_THRESHOLD, fit_toxicity
from loadwright.llm.decontamination.overlap import Decontaminator
from loadwright.llm.documents import word_count
from loadwright.llm.line_dedup import LineDeduplicator
from loadwright.llm.mixing.mixer import CorpusMixer
from loadwright.llm.mixing.targets import compute_capped_targets, assign_cyclic_weights
from loadwright.llm.perplexity.rules import QualityRules
from loadwright.llm.similarity.join import JaccardJoin
from loadwright.llm.url_filters import classify_captures
from loadwright.llm.warc.reader import read_warc, resolve_revisits
from loadwright.llm.warc.writer import write_warc
from loadwright.operators.partitioning import repartition_small_scan
from loadwright.scratch import create_scratch_folder, settle, snapshot
from loadwright.sources.tables import read_table

# (number of folds, index of the fold held out from training)
TOXICITY_FOLD = (5, 0)
QUALITY_FOLD = (4, 2)
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def near_duplicate_classes(
    spark: SparkSession, source_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents by Jaccard similarity of five-word shingles, and count each document's direct matches."""
    return JaccardJoin(threshold).classes(read_table(spark, source_dir, "documents"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure each document's verbatim overlap with the benchmark, and summarize the matching items."""
    docs = read_table(spark, source_dir, "documents")
    benchmark = read_table(spark, source_dir, "benchmark")
    return (
        Decontaminator()
        .contamination(docs, benchmark)
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            F.size("item_ids").cast("long").alias("n_items"),
            sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
            "contaminated",
        )
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a toxicity classifier on four of five folds, and score every document."""
    return _score_held_out(
        spark, source_dir, fit_toxicity, is_in_fold(*TOXICITY_FOLD), TOXICITY_THRESHOLD
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a quality classifier on three of four folds, and score every document."""
    return _score_held_out(
        spark, source_dir, fit_quality, is_in_fold(*QUALITY_FOLD), QUALITY_THRESHOLD
    )


def url_verdicts(
    spark: SparkSession, captures_path: str, entries_path: str
) -> DataFrame:
    """Classify captures using the filter list entries in effect at fetch time. Both inputs are Parquet tables."""
    return capture_verdicts(
        spark.read.parquet(captures_path), spark.read.parquet(entries_path)
    )


def warc_round_trip(
    spark: SparkSession, source_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC and report the records read back. Pass a new directory as `archive_dir` to keep the files."""

    def write_and_read_back() -> DataFrame:
        output_dir = (
            Location(spark, archive_dir)
            if archive_dir
            else create_scratch_folder(spark, "warc") / "archives"
        )
        write_warc(read_table(spark, source_dir, "pages"), output_dir)
        return read_warc(spark, output_dir.path).select(
            col("page_id").cast("long"),
            length("payload").cast("long").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
            *(
                "record_type",
                "record_id",
                "refers_to_record",
                "declared_digest",
                "fault",
            ),
        )

    payload_cols = "payload_bytes", "payload_digest"
    resolved = resolve_revisits(
        settle(spark, write_and_read_back).rows.distinct(), "page_id", *payload_cols
    )
    is_revisit = col("record_type") == "revisit"
    payload_exprs = {
        name: when(is_revisit, col("original")[name]).otherwise(col(name))
        for name in payload_cols
    }
    is_intact = isnull("fault") & concat(lit("sha256:"), "payload_digest").eqNullSafe(
        col("declared_digest")
    )
    return resolved.withColumns(payload_exprs).select(
        "page_id",
        *payload_cols,
        "record_type",
        col("original.page_id").alias("refers_to"),
        is_intact.alias("intact"),
    )


def chat_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Format the conversations, and summarize the turns and loss-masked text recovered from each formatted text."""
    return chat_digests(format_chats(read_table(spark, source_dir, "conversations")))


def source_mix(
    spark: SparkSession, source_dir: str, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Report how many words each document contributes when the sources are mixed according to `weights`."""
    docs = repartition_small_scan(
        read_table(spark, source_dir, "documents").select("doc_id", "source", "text")
    )
    doc_sizes = snapshot(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    ).rows
    targets = compute_source_targets(doc_sizes, col("size"), weights)
    sources = targets.select("group", col("size").alias("source_size"), "target")
    mixed = CorpusMixer(col("size")).copies(doc_sizes, {"source": targets})
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed.join(sources, col("doc.source").eqNullSafe(col("group"))).select(
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "doc.source",
        "rate",
        "copies",
    )


def quality_rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate every document using count-based heuristics and its perplexity under a per-language model."""
    return (
        QualityRules()
        .judge(read_table(spark, source_dir, "documents"))
        .drop("text_hash")
    )


def shared_line_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, and summarize each document's remaining lines."""
    return (
        LineDeduplicator()
        .kept_lines(read_table(spark, source_dir, "documents"))
        .select(
            "doc.doc_id",
            "n_lines",
            (col("n_lines") - F.size("kept")).alias("n_dropped"),
            sha2(array_join("kept", "\n"), 256).alias("kept_sha256"),
        )
    )


def is_in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a row's `doc_id` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def compute_source_targets(
    docs: DataFrame, size: Column, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Allocate the total corpus size across sources, cycling through `weights` in order and capping at three epochs."""

    def build_targets() -> DataFrame:
        source_sizes = snapshot(
            docs.groupBy(col("source").alias("group")).agg(F.sum(size).alias("size"))
        )
        return compute_capped_targets(assign_cyclic_weights(source_sizes.rows, weights))

    return settle(docs.sparkSession, build_targets).rows


def capture_verdicts(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Run `classify_captures` and flatten the capture's `page_id`, `url` and `fetched_at` into top-level columns."""
    classified = classify_captures(captures, entries)
    return classified.select(
        "capture.page_id", "capture.url", "capture.fetched_at", *classified.columns[1:]
    )


def chat_digests(chats: DataFrame) -> DataFrame:
    """Compute per-conversation counts and digests using only the texts and masks produced by `format_chats`.

    Digests require the full text, so conversations that were split into multiple parts are reassembled first.
    """
    parts = chats.withColumn(
        "masked", extract_loss_text(col("text"), col("loss_spans"))
    ).drop("loss_spans")
    text_aggs = [
        expr(f"listagg({name}) WITHIN GROUP (ORDER BY part) AS {name}")
        for name in ("text", "masked")
    ]
    reassembled = (
        parts.where("n_parts > 1")
        .groupBy("conv_id")
        .agg(F.sum("n_messages").alias("n_messages"), *text_aggs)
    )
    conversations = (
        parts.where("n_parts = 1").select(reassembled.columns).unionByName(reassembled)
    )
    transcript = expr(
        r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    )
    return conversations.withColumn("turns", parse_chat(col("text"))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        sha2(transcript, 256).alias("turns_sha256"),
        length("masked").cast("long").alias("loss_chars"),
        sha2("masked", 256).alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
        "n_messages",
    )


def _score_held_out(
    spark: SparkSession,
    source_dir: str,
    fit_model: Callable[[DataFrame, DataFrame], SubwordClassifier],
    is_held_out: Column,
    threshold: float,
) -> DataFrame:
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    model = fit_model(docs, read_table(spark, source_dir, "labels").where(~is_held_out))
    scored = repartition_small_scan(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        model.score(spark, "text").alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


JOBS = {
    job.__name__: job
    for job in (
        near_duplicate_classes,
        benchmark_contamination,
        toxicity_scores,
        quality_scores,
        url_verdicts,
        warc_round_trip,
        chat_round_trip,
        source_mix,
        quality_rule_verdicts,
        shared_line_removal,
    )
}
