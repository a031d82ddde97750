"""Predict transaction categories from the tags that households assign manually.

A previously tagged payee gets its most frequent tag. All other transactions are classified with
naive Bayes, using tokens from the raw payee, clean payee and memo, plus the transaction's
direction and bucketed amount.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    regexp_extract_all,
    transform,
)

from ledgerflow.functions.text import fold
from ledgerflow.operators.relational import skew_join
from ledgerflow.schemas import Table
from ledgerflow.session import run_concurrently
from ledgerflow.sources.store import Store

TAG_COLUMN = "user_tag_category_id"

# Feature hashing fixes the number of weights per category, regardless of vocabulary size.
NUM_HASHED_FEATURES = 1 << 14
SMOOTHING = 0.02

_PAYEE_TAGS = Table(
    "payee_tags",
    ["clean_payee"],
    clean_payee="string",
    payee_tag="bigint",
    payee_share="double",
)
_CLASSES = Table("classes", ["label"], label="double", tag="bigint")


def _words(text: Column | str, prefix: str) -> Column:
    words = regexp_extract_all(coalesce(fold(text), lit("")), lit(r"(\p{L}{2,})"))
    return transform(words, lambda word: concat(lit(prefix), word))


def _with_features(transactions: DataFrame) -> DataFrame:
    amount_bucket = expr(
        "array(concat(is_expense, ':', floor(2 * log1p(abs(amount)))))"
    )
    payee = concat_ws(" ", "clean_payee", "payee")
    terms = concat(_words(payee, "payee:"), _words("memo", "memo:"), amount_bucket)
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(transactions.withColumn("terms", terms))


def _most_common_payee_tags(tagged: DataFrame) -> DataFrame:
    """Return each payee's most frequent tag and its share.

    The share is Laplace-smoothed so that a single example does not give full confidence.
    """
    return (
        tagged.filter("clean_payee IS NOT NULL")
        .groupBy("clean_payee", TAG_COLUMN)
        .count()
        .groupBy("clean_payee")
        .agg(
            expr(f"min_by({TAG_COLUMN}, struct(-count, {TAG_COLUMN})) AS payee_tag"),
            expr("(max(count) + 1) / (sum(count) + 2) AS payee_share"),
        )
    )


@dataclass(frozen=True)
class CategoryModel:
    """A persisted category model. ``classifier`` is ``None`` if there was no training data."""

    tables: Store
    classifier: NaiveBayesModel | None

    @classmethod
    def train(cls, transactions: DataFrame, path: str) -> CategoryModel:
        """Train on the tagged ``transactions`` and save the model to a new directory."""
        tagged = transactions.filter(f"{TAG_COLUMN} IS NOT NULL")
        tables = Store(transactions.sparkSession, path)

        def fit_classifier() -> NaiveBayesModel | None:
            tags = tagged.agg(expr(f"sort_array(collect_set({TAG_COLUMN})) AS tags"))
            classes = tables.replace(
                _CLASSES, tags.selectExpr("posexplode(tags) AS (label, tag)")
            )
            if classes.isEmpty():
                return None
            examples = _with_features(
                skew_join(tagged, classes.toDF("label", TAG_COLUMN), [TAG_COLUMN])
            )
            classifier = NaiveBayes(smoothing=SMOOTHING).fit(examples)
            classifier.save(f"{path}/classifier")
            return classifier

        classifier, _ = run_concurrently(
            tables.spark,
            fit_classifier,
            lambda: tables.replace(_PAYEE_TAGS, _most_common_payee_tags(tagged)),
        )
        return cls(tables, classifier)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryModel:
        """Load a model saved by :meth:`train` to score later imports."""
        tables = Store.open(spark, path)
        is_untrained = tables.read(_CLASSES).isEmpty()
        return cls(
            tables, None if is_untrained else NaiveBayesModel.load(f"{path}/classifier")
        )

    def predict(self, transactions: DataFrame) -> DataFrame:
        """Return each transaction's ``predicted_category_id`` and a ``confidence`` from 0 to 1."""

        def select_predictions(
            df: DataFrame, category_col: str, confidence: Column
        ) -> DataFrame:
            return df.select(
                expr("id AS transaction_id"),
                "owner_id",
                TAG_COLUMN,
                col(category_col).alias("predicted_category_id"),
                confidence.alias("confidence"),
            )

        with_payee_tags = skew_join(
            transactions, self.tables.read(_PAYEE_TAGS), ["clean_payee"], "left"
        )
        by_payee = select_predictions(with_payee_tags, "payee_tag", col("payee_share"))
        if self.classifier is None:
            return by_payee
        scored = self.classifier.transform(
            _with_features(with_payee_tags.filter("payee_tag IS NULL"))
        )
        classes = self.tables.read(_CLASSES).toDF("prediction", "tag")
        decoded = skew_join(scored, classes, ["prediction"], "left")
        by_classifier = select_predictions(
            decoded, "tag", array_max(vector_to_array(col("probability")))
        )
        return by_payee.filter("predicted_category_id IS NOT NULL").unionByName(
            by_classifier
        )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of tagged transactions and the prediction accuracy on them."""
    return predictions.filter(f"{TAG_COLUMN} IS NOT NULL").agg(
        expr("count(*) AS tagged"),
        expr(f"avg(INT(predicted_category_id <=> {TAG_COLUMN})) AS accuracy"),
    )
