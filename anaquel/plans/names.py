"""Name analysis: duplicate detection, fuzzy matching, class prediction and family proposals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from anaquel.functions import text
from anaquel.hierarchy import as_members
from anaquel.operators import class_model, items, proposals, similarity
from anaquel.operators.rows import ensure_min_parallelism
from anaquel.scratch import pin, pin_table
from anaquel.sources.tables import Tables
from anaquel.store import Store


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize item names: strip accents, remove punctuation and collapse whitespace."""
    clean_name = text.normalize_text("item_name").alias("clean_name")
    return Tables(spark, data_dir)["item_master"].select("item_id", clean_name)


def suggest_parents(
    spark: SparkSession, data_dir: str, threshold: float = 0.6
) -> DataFrame:
    """Suggest a stored group, class or family for each unmatched catalog name by fuzzy matching.

    Similarity is the fraction of trigrams shared by the two normalized names.
    """
    tables = Tables(spark, data_dir)
    return similarity.suggest_members(
        tables["catalog_rows"], as_members(tables), threshold
    )


def duplicate_item_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items in a family whose names differ only in spelling, and the most used of each set."""
    tables = Tables(spark, data_dir)
    return items.find_duplicate_names(tables["item_master"], tables["assets"])


def predict_item_class(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a classifier on the names of classified items and predict a class for every item.

    Publishes class_model and class_model_accuracy, measured on a 20% holdout set.
    """
    tables = Tables(spark, data_dir)
    store = tables.output(out_dir)
    label_columns = ["known_class_id", "held_out"]
    features = class_model.with_features(
        ensure_min_parallelism(tables["item_master"], "item_id")
    )
    labelled = class_model.with_known_class(features, tables["item_family"])
    examples = pin_table(labelled.select("item_id", "clues", *label_columns))
    training = examples.filter("known_class_id IS NOT NULL AND NOT held_out")
    store.publish({"class_model": class_model.train(training)})

    model = store.read("class_model")
    predictions = pin(class_model.predict(examples, model, *label_columns))
    store.publish({"class_model_accuracy": class_model.evaluate(predictions, model)})
    return predictions


def score_item_class(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Predict a class for every item using a previously published model."""
    features = class_model.with_features(Tables(spark, data_dir)["item_master"])
    return class_model.predict(features, Store(spark, model_dir).read("class_model"))


def propose_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose new families by clustering the names of items that match no family prefix."""
    tables = Tables(spark, data_dir)
    return proposals.build_family_proposals(
        ensure_min_parallelism(tables["item_master"], "item_id"), tables["item_family"]
    )
