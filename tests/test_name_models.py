"""Evaluate the name-based classification and clustering jobs against held-out labels."""

from collections import Counter

import pytest

from anaquel.plans import names
from anaquel.store import Store
from tests.support import collect_dicts, read_table, collect_sorted_tuples, write_tables


def test_class_prediction_outperforms_majority_class_baseline(spark, data_dir, out_dir):
    rows = collect_dicts(names.predict_item_class(spark, data_dir, out_dir))
    labelled = [row for row in rows if row["known_class_id"] is not None]
    held_out = [row for row in rows if row["held_out"]]
    train_counts = Counter(
        row["known_class_id"] for row in labelled if not row["held_out"]
    )
    majority_class = min(
        train_counts, key=lambda class_id: (-train_counts[class_id], class_id)
    )
    accuracy = sum(
        r["predicted_class_id"] == r["known_class_id"] for r in held_out
    ) / len(held_out)
    baseline_accuracy = sum(
        r["known_class_id"] == majority_class for r in held_out
    ) / len(held_out)
    assert 0.17 < len(held_out) / len(labelled) < 0.23
    assert accuracy > max(0.75, baseline_accuracy + 0.25)
    assert all(row["predicted_class_id"] in train_counts for row in rows)
    (report,) = collect_sorted_tuples(
        Store(spark, out_dir).read("class_model_accuracy")
    )
    assert report == pytest.approx((len(held_out), accuracy, baseline_accuracy))

    predictions = {row["item_id"]: row["predicted_class_id"] for row in rows}
    assert (
        dict(collect_sorted_tuples(names.score_item_class(spark, data_dir, out_dir)))
        == predictions
    )
    items = read_table(data_dir, "item_master")
    name_class_pairs = {
        (item["item_name"] or "", predictions[item["item_id"]]) for item in items
    }
    assert len(name_class_pairs) == len(dict(name_class_pairs))


def test_predictions_are_null_without_training_data(spark, tmp_path):
    items = [{"item_id": 1, "item_name": "MESA"}, {"item_id": 2}]
    predictions_df = names.predict_item_class(
        spark, write_tables(tmp_path, item_master=items)
    )
    assert collect_sorted_tuples(predictions_df) == [
        (1, None, False, None),
        (2, None, False, None),
    ]


def test_proposals_recover_families_of_unknown_prefixes(spark, data_dir):
    codes = {
        i["item_id"]: i["item_code"] or "" for i in read_table(data_dir, "item_master")
    }
    proposals = dict(
        collect_sorted_tuples(
            names.propose_families(spark, data_dir), "item_id", "proposal_id"
        )
    )
    labelled = [
        (codes[i][:8], p or -i) for i, p in proposals.items() if len(codes[i]) == 12
    ]

    def count_pairs(labels) -> int:
        return sum(n * (n - 1) // 2 for n in Counter(labels).values())

    prefixes, clusters = zip(*labelled)
    assert count_pairs(labelled) / count_pairs(clusters) > 0.9
    assert count_pairs(labelled) / count_pairs(prefixes) > 0.6


def test_proposals_ignore_variants_and_match_existing_families(spark, tmp_path):
    item_names = {
        1: "MESA DE PINO 40 cm AZUL",
        2: "MESA DE PINO ROJA",
        3: "SILLA PLEGABLE DE ROBLE 45 cm AZUL",
        4: "sillas plegables de roble, rojas",
        5: "SILLA PLEGABLE DE ROBLE IMPORTADA",
        6: "Mesa de pino 90 cm",
        7: "12 cm",
        8: None,
    }
    items = [
        {
            "item_id": n,
            "item_name": name,
            "item_code": "010100010001" if n < 3 else None,
        }
        for n, name in item_names.items()
    ]
    families = [
        {"family_id": 2, "family_name": "MESAS DE PINO", "family_prefix": "01010001"}
    ]
    input_dir = write_tables(tmp_path, item_master=items, item_family=families)
    proposals_df = names.propose_families(spark, input_dir)
    assert collect_sorted_tuples(proposals_df.drop("item_name")) == [
        *((n, 3, "SILLA PLEGABLE DE ROBLE", 3, None) for n in (3, 4, 5)),
        (6, 6, "MESA DE PINO", 1, 2),
        *((n, None, None, None, None) for n in (7, 8)),
    ]
