"""Tests on inputs where a naive plan would be quadratic, do a full scan or need one pass per row."""

from random import Random
from unittest.mock import Mock

import pytest

from anaquel.operators import class_model, key_changes, resolution, search
from anaquel.schemas import TABLES
from anaquel.session import with_settings
from anaquel.sources.landing import read_parquet_stream
from anaquel.store import Append, Store, Upsert
from anaquel.streaming.assets import start_asset_register
from tests.support import make_change, make_df, table, collect_sorted_tuples


def apply_moves_sequentially(existing_ids: set[int], moves: list[tuple]) -> list[tuple]:
    rejected = []
    for seq, (old_id, new_id) in enumerate(moves):
        if old_id is not None and old_id not in existing_ids:
            rejected.append((seq, "no_such_member"))
        elif new_id != old_id and new_id in existing_ids:
            rejected.append((seq, "id_taken"))
        else:
            existing_ids = existing_ids - {old_id} | {new_id} - {None}
    return rejected


CHAINED_MOVES = [(n + 1, n) for n in range(1, 501)]
RANDOM_MOVES = [
    pair
    for n in range(120)
    if any(pair := Random(n).choices([None, *range(495, 508)], k=2))
]


@pytest.mark.parametrize(
    "moves, most_passes",
    [
        (CHAINED_MOVES, 4),
        ([*CHAINED_MOVES, (1, None), *CHAINED_MOVES, *CHAINED_MOVES], 10),
        (RANDOM_MOVES, 15),
    ],
)
def test_conflicting_rekeys_resolve_in_bounded_passes(
    spark, monkeypatch, moves, most_passes
):
    check_claims_spy = Mock(wraps=key_changes._check_claims)
    monkeypatch.setattr(key_changes, "_check_claims", check_claims_spy)
    feed = []
    for seq, (old_id, new_id) in enumerate(moves):
        op = "UPDATE" if old_id and new_id else "INSERT" if new_id else "DELETE"
        feed.append(make_change(seq, "item_class", op, {"id": old_id}, {"id": new_id}))
    members_df = spark.range(1, 502).selectExpr("'item_class' AS table_name", "id")
    rejected_df = key_changes.refused_changes(
        members_df, table(spark, "hierarchy_changes", feed)
    )
    assert collect_sorted_tuples(rejected_df) == apply_moves_sequentially(
        set(range(1, 502)), moves
    )
    assert check_claims_spy.call_count <= most_passes


def test_small_vocabulary_search_counts_matches_without_pairwise_join(
    spark, monkeypatch
):
    rng = Random(3)
    words = [f"w{n}" for n in range(14)]
    names = [rng.sample(words, 6) for _ in range(600)]
    queries = {" ".join(rng.sample(words, rng.randint(1, 6))) for _ in range(900)}
    row_counts = []

    def pin_measured_spy(df, *metrics):
        result = original_pin_measured(df, *metrics)
        row_counts.append(result[0].count())
        return result

    original_pin_measured = search.pin_measured
    monkeypatch.setattr(search, "pin_measured", pin_measured_spy)
    families = [
        {"family_id": n, "family_name": " ".join(name)} for n, name in enumerate(names)
    ]
    queries_df = make_df(spark, "text string", [(text,) for text in queries])
    result_df = search.search_all_terms(
        queries_df, "text", table(spark, "item_family", families)
    )
    ids_by_query = {
        t: [n for n, name in enumerate(names) if {*t.split()} <= {*name}]
        for t in queries
    }
    expected = [
        (t, len(ids), min(ids, default=None)) for t, ids in sorted(ids_by_query.items())
    ]
    assert collect_sorted_tuples(result_df.drop("n_terms")) == expected
    assert len(row_counts) <= 6 and sum(row_counts) < 2**6 * len(names)


def test_finds_all_similar_codes_for_very_long_code(spark):
    code = "".join(Random(4).choices("01😀", k=30_016))
    splits = [(code[:i], code[i:]) for i in (0, 63, 64, 65, 20_000, 30_015)]
    one_edit_codes = {
        head + end
        for head, tail in splits
        for end in (tail[1:], f"x{tail}", f"x{tail[1:]}")
    }
    item_codes = [
        *one_edit_codes,
        f"{code}x",
        f"xx{code[2:]}",
        f"x{code[1:-1]}x",
        code[2:],
    ]
    items_df = make_df(
        spark, "item_code string", [(item_code,) for item_code in item_codes]
    )
    result_df = resolution.find_similar_codes(
        make_df(spark, "stripped_code string", [(code,)]), items_df
    )
    assert collect_sorted_tuples(result_df, "candidates") == [
        (sorted([*one_edit_codes, f"{code}x"]),)
    ]


def test_very_long_name_is_scored_and_no_feature_is_shared_by_all_items(spark):
    names = [
        "mesa",
        "silla",
        "banco",
        " ".join(f"p{n}" for n in range(20_000)) + " mesa",
        None,
    ]
    rows = [(n, name, {0: 7, 1: 8, 2: 8}.get(n)) for n, name in enumerate(names)]
    items_df = make_df(
        spark, "item_id long, item_name string, known_class_id long", rows
    )
    features_df = class_model.with_features(items_df)
    model = class_model.train(features_df.dropna())
    assert collect_sorted_tuples(class_model.predict(features_df, model)) == [
        (0, 7),
        (1, 8),
        (2, 8),
        (3, 7),
        (4, 8),
    ]
    assert not set.intersection(
        *(
            set(features)
            for (features,) in collect_sorted_tuples(features_df.dropna(), "clues")
        )
    )


def count_scanned_rows(df) -> int:
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    scan_metrics = (scans.apply(i).metrics() for i in range(scans.size()))
    return sum(
        metrics.apply("numOutputRows").value()
        for metrics in scan_metrics
        if metrics.contains("numFiles")
    )


@pytest.mark.parametrize("n_keys, most_scanned", [(2, 100_000), (300, 1_000_002)])
def test_key_lookup_scans_only_matching_buckets(spark, out_dir, n_keys, most_scanned):
    store = Store(spark, out_dir)
    base_df = spark.range(1_000_000).selectExpr("id", "0 AS value")
    store.publish({"t": Append(base_df, found_by=["id"])})
    store.publish({"t": Upsert(make_df(spark, "id long, value int", [(1, 9)]), ["id"])})
    keys_df = make_df(spark, "id int", [(n,) for n in range(n_keys)])
    with with_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = store.read("t", matching=keys_df)
        assert count_scanned_rows(result_df) <= most_scanned
    assert collect_sorted_tuples(result_df) == [
        (n, 9 if n == 1 else 0) for n in range(n_keys)
    ]


def test_new_serials_skip_asset_register_lookup(spark, tmp_path, out_dir, monkeypatch):
    lookup_keys = []
    original_read = Store.read
    landing_dir = str(tmp_path / "landing")
    items_df = table(
        spark, "item_master", [{"item_id": n, "family_id": n} for n in range(10)]
    )

    def read_spy(store, name, matching=None):
        if name == "asset_register":
            lookup_keys.append(matching.toArrow())
        return original_read(store, name, matching)

    def ingest_batch(ids: range, serial_expr: str) -> None:
        exprs = "id", "id % 10", "bigint(NULL)", serial_expr, "1L", "'R'"
        batch_df = (
            spark.range(ids.start, ids.stop)
            .selectExpr(*exprs)
            .toDF(*TABLES["assets"].names)
        )
        batch_df.write.parquet(landing_dir, mode="append")
        stream_df = read_parquet_stream(spark, landing_dir, TABLES["assets"])
        store = Store(spark, out_dir)
        start_asset_register(
            stream_df, items_df, store, availableNow=True
        ).awaitTermination()

    monkeypatch.setattr(Store, "read", read_spy)
    ingest_batch(range(500_000), "id")
    ingest_batch(range(500_000, 505_002), "IF(id < 500002, id - 10, id)")
    store = Store(spark, out_dir)
    rejected = collect_sorted_tuples(
        store.read("rejected_assets"), "asset_id", "holder_asset_id"
    )
    assert rejected == [(500_000, 499_990), (500_001, 499_991)]
    assert list(map(len, lookup_keys)) == [2]
    with with_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        conflicts_df = original_read(
            store, "asset_register", spark.createDataFrame(*lookup_keys)
        )
        assert count_scanned_rows(conflicts_df) < 50_000
