"""Naive Bayes text classification with no limit on vocabulary size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    log,
    log1p,
    lower,
    md5,
    regexp_extract_all,
    struct,
    unhex,
    when,
)

from loadwright.errors import MissingInputError
from loadwright.files import Location
from loadwright.operators.skew import lookup_join, salted_join
from loadwright.scratch import snapshot

SMOOTHING = 0.1
# Appended to every text so that joining to the weights includes each label's prior.
BIAS_TOKEN = ""
# Decimal sums are deterministic regardless of summation order.
LOG_ODDS_TYPE = "decimal(18, 9)"


@dataclass(frozen=True)
class TextClassifier:
    """A case-insensitive text classifier. All predictions are null if the training set is empty.

    `weights` has one row per observed (`word`, `label`) pair. `gain` is the increase in log probability over a word
    never seen with that label; that baseline is stored in `unseen` on the bias token's rows. `is_first` flags one
    row per word. The table is never collected to the driver: texts are joined to it by word, with hot keys salted.
    """

    weights: DataFrame

    @classmethod
    def train(
        cls, train_df: DataFrame, text_col: str, label_col: str
    ) -> TextClassifier:
        tokens = train_df.select(
            explode(_tokenize(col(text_col))).alias("word"),
            col(label_col).alias("label"),
        )
        counts = snapshot(tokens.groupBy("word", "label").count()).rows
        vocabulary = snapshot(
            counts.groupBy("word").agg(F.min("label").alias("first_label"))
        )
        totals = counts.groupBy(lit(BIAS_TOKEN).alias("word"), "label").agg(
            F.sum("count").alias("total")
        )

        count = col("count")
        is_bias_token = col("word") == BIAS_TOKEN
        gain = log1p(count / SMOOTHING) + when(
            is_bias_token, log(count + SMOOTHING)
        ).otherwise(0)
        unseen_log_prob = log(SMOOTHING / (col("total") + SMOOTHING * vocabulary.count))
        weights = counts.join(vocabulary.rows, "word").join(
            totals, ["word", "label"], "left"
        )
        is_first = (col("label") == col("first_label")).alias("is_first")
        columns = (
            "word",
            "label",
            gain.cast(LOG_ODDS_TYPE).alias("gain"),
            unseen_log_prob.alias("unseen"),
            is_first,
        )
        return cls(snapshot(weights.select(*columns)).rows)

    @classmethod
    def load(cls, model_dir: Location) -> TextClassifier:
        """Load the latest model version from `model_dir`."""
        latest = model_dir.latest_version()
        if latest is None:
            raise MissingInputError(f"no model has been saved in {model_dir}")
        return cls(model_dir.spark.read.parquet(latest.path))

    def save(self, model_dir: Location) -> None:
        """Save the model as a new version in `model_dir`, unless it has no weights."""
        if not self.weights.isEmpty():
            with model_dir.next_version().publishing() as staging_dir:
                self.weights.write.parquet(staging_dir.path)

    def predict(self, df: DataFrame, text_col: str, prediction_col: str) -> DataFrame:
        """Add the predicted label as `prediction_col`. Texts with no known words get the most likely label."""
        keyed = df.withColumn("_text", unhex(md5(coalesce(text_col, lit("")))))
        tokens = snapshot(
            keyed.dropDuplicates(["_text"]).select(
                "_text", explode(_tokenize(col(text_col))).alias("word")
            )
        )
        label_stats = (
            salted_join(tokens.rows, self.weights, "word")
            .groupBy("_text", "label")
            .agg(
                F.sum("gain").alias("gain"),
                F.max("unseen").alias("unseen"),
                count_if("is_first").alias("known"),
            )
        )
        score = col("gain") + col("unseen") * F.sum("known").over(
            Window.partitionBy("_text")
        )
        ranked = label_stats.select("_text", struct(-score, "label").alias("rank"))
        predictions = ranked.groupBy("_text").agg(
            F.min("rank")["label"].alias(prediction_col)
        )
        return lookup_join(keyed, predictions, ["_text"], "left").drop("_text")


def _tokenize(text: Column) -> Column:
    """Return all distinct lowercase words in `text`, plus the bias token."""
    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{N}]+"), 0)
    return array_append(array_distinct(words), BIAS_TOKEN)
