"""Trains a model on classified items to predict an item's class from its name.

The features of a name are its lexeme unigrams and bigrams, stored in the ``clues`` column. Each
feature votes for its most frequent class, weighted by its smoothed precision. The model is a table
with one row per feature, so it scales with the vocabulary, and training and scoring need only
joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anaquel.functions.spanish import bind, lexeme_sequence
from anaquel.hierarchy import SENTINEL_ID
from anaquel.operators.joins import lookup
from anaquel.operators.rows import first_per_key

# Weights are fixed-point integers, so that their sums do not depend on the order of addition.
_WEIGHT_SCALE = 1_000_000


def with_known_class(
    items: DataFrame, families: DataFrame, holdout_modulus: int = 5
) -> DataFrame:
    """Add the known_class_id label and mark a fraction of labelled items held_out by id hash."""
    valid_families = families.filter(
        f"family_id <> {SENTINEL_ID} AND class_id <> {SENTINEL_ID}"
    )
    labels = valid_families.selectExpr("family_id", "class_id AS known_class_id")
    labelled = lookup(items, labels, "family_id")
    is_sampled = f"pmod(xxhash64(item_id), {holdout_modulus:d}) = 0"
    return labelled.withColumn(
        "held_out", F.expr(f"known_class_id IS NOT NULL AND {is_sampled}")
    )


def with_features(items: DataFrame) -> DataFrame:
    """Add ``clues``, the distinct unigrams and bigrams of item_name, treating null as ''."""

    def with_bigrams(tokens: Column) -> Column:
        def to_bigram(token: Column, i: Column) -> Column:
            return F.concat(
                F.coalesce(F.get(tokens, i - 1), F.lit("")), F.lit(" "), token
            )

        return F.array_union(tokens, F.transform(tokens, to_bigram))

    tokens = lexeme_sequence(F.coalesce("item_name", F.lit("")))
    return items.withColumn("clues", bind(tokens, with_bigrams))


def train(examples: DataFrame) -> DataFrame:
    """Train the model (clue, class_id, weight) on rows with ``clues`` and a known_class_id.

    The single row with a null ``clue`` holds the majority class.
    """
    feature_counts = (
        examples.selectExpr(
            "explode(array_append(clues, NULL)) AS clue", "known_class_id"
        )
        .groupBy("clue", F.col("known_class_id").alias("class_id"))
        .agg(F.expr("count(*) AS n"))
    )
    best = first_per_key(
        feature_counts, "clue", ["-n", "class_id"], F.expr("sum(n) AS n_all")
    )
    return best.selectExpr(
        "clue", "class_id", f"{_WEIGHT_SCALE} * n DIV (n_all + 1) AS weight"
    )


def predict(items: DataFrame, model: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return item_id, ``passthrough_cols`` and predicted_class_id for rows with ``clues``.

    A name with no known features falls back to the majority class.
    """
    # A plain explode would make Spark filter out empty arrays first, computing each array twice.
    features = items.selectExpr("item_id", "explode_outer(clues) AS clue").filter(
        "clue IS NOT NULL"
    )
    scores = lookup(features, model, "clue", "inner").groupBy("item_id", "class_id")
    scores = scores.agg(F.sum("weight").alias("score"))
    top_classes = first_per_key(scores, "item_id", ["-score", "class_id"])
    prediction = F.coalesce("class_id", _get_majority_class(model)).alias(
        "predicted_class_id"
    )
    projected = items.select("item_id", *passthrough_cols)
    return projected.join(top_classes, "item_id", "left").select(
        *projected.columns, prediction
    )


def evaluate(predictions: DataFrame, model: DataFrame) -> DataFrame:
    """Return one row with the holdout accuracy of the model and of a majority-class baseline."""
    holdout = predictions.filter("held_out").withColumn(
        "guess", _get_majority_class(model)
    )
    return holdout.selectExpr(
        "count(*) AS n_held_out",
        "avg(int(predicted_class_id <=> known_class_id)) AS accuracy",
        "avg(int(guess <=> known_class_id)) AS commonest_class_accuracy",
    )


def _get_majority_class(model: DataFrame) -> Column:
    row = model.filter("clue IS NULL").first()
    return F.lit(row.class_id if row else None).cast("long")
