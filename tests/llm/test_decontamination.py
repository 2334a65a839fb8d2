from random import Random

import numpy as np
import pyarrow as pa
import pytest

from anaquel.llm import decontamination, simhash
from anaquel.llm.decontamination import (
    BenchmarkIndex,
    OverlapCriteria,
    find_contamination,
)
from anaquel.llm.simhash import HammingIndex, BitVotes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    write_corpus,
)
from tests.support import make_df, collect_sorted_tuples


def find_leaked_items(items: list[str], texts: list[str]) -> list[list[int]]:
    ids = pa.array(range(len(items)))
    index = BenchmarkIndex(
        ids, pa.array(items), OverlapCriteria(), lambda shingles: np.ones(len(shingles))
    )
    return [
        [leak["item_id"] for leak in doc_leaks]
        for doc_leaks in index.leaks(pa.array(texts)).to_pylist()
    ]


@pytest.mark.parametrize("size", [1, 6, 27, 255])
def test_sliding_fingerprints_match_per_window_majority_vote(size):
    hashes = np.random.default_rng(18).integers(2**64, size=700, dtype=np.uint64)
    hashes[300:600] = 2**64 - 1
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    votes = (2 * bits[i : i + size].sum(axis=0) > size for i in range(701 - size))
    expected = [np.packbits(vote).view(np.uint64)[0] for vote in votes]
    assert BitVotes(hashes).fingerprints(size).tolist() == expected
    assert BitVotes(hashes[: size - 1]).fingerprints(size).tolist() == []


@pytest.mark.parametrize("listings", [1 << 18, 0])
@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_matches_brute_force_radius_search(monkeypatch, radius, listings):
    monkeypatch.setattr(simhash, "_MAX_LISTINGS", listings)
    rng = Random(19)
    indexed = [rng.getrandbits(64) for _ in range(50)] * 2
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 15)) for n in range(3000)
    ]
    queries = [rng.choice(indexed) ^ mask for mask in flip_masks]
    result_chunks = HammingIndex(np.array(indexed, np.uint64), radius).search(
        np.array(queries, np.uint64)
    )
    assert {pair for chunk in result_chunks for pair in zip(*chunk)} == {
        (i, j)
        for i, a in enumerate(queries)
        for j, b in enumerate(indexed)
        if (a ^ b).bit_count() <= radius
    }


def test_detects_single_word_edits_but_not_fragments():
    rng = Random(20)
    items = [generate_text(rng, rng.randint(35, 80)) for _ in range(100)]
    edited = [
        f"{generate_text(rng, 9)} {apply_random_edits(rng, item, 1)} {generate_text(rng, 9)}"
        for item in items
    ]
    assert (
        sum(
            leaked_ids == [i]
            for i, leaked_ids in enumerate(find_leaked_items(items, edited))
        )
        >= 98
    )
    halves = [
        part
        for item in items
        for part in (item[: len(item) // 2], item[len(item) // 2 :])
    ]
    reordered = [" ".join(sorted(item.split())) for item in items]
    assert not any(find_leaked_items(items, halves + reordered))


def test_detects_short_items_and_items_without_spaces():
    items = [
        "Who wrote Don Quixote?",
        "Ulaanbaatar",
        "谁写了《堂吉诃德》这本书？",
        "水",
        "ใครเขียน",
    ]
    texts = [f"请问{item}谢谢" for item in items] + [
        "Who wrote Don",
        "Quixote",
        "谁写了这本书",
    ]
    assert (
        find_leaked_items(items, items + texts)
        == [[0], [1], [2], [3], [4]] * 2 + [[]] * 3
    )


@pytest.mark.parametrize("lengths", [(14, 30), (30, 120), (300, 900)])
@pytest.mark.parametrize("change", ["cut", "lengthened", "reworded"])
def test_recall_of_edited_items_against_exact_shingle_containment(change, lengths):
    def get_shingles(text: str) -> set[tuple]:
        return set(zip(*(text.split()[n:] for n in range(5))))

    rng = Random(23)
    items = [generate_text(rng, rng.randint(*lengths)) for _ in range(100)]
    texts = []
    for words in map(str.split, items):
        position = rng.randrange(len(words))
        n_removed = (len(words) - 4) // 5
        variants = {
            "cut": words[position % (n_removed + 1) :][: len(words) - n_removed],
            "lengthened": [*words[:position], generate_text(rng, 8), *words[position:]],
            "reworded": [
                apply_random_edits(rng, " ".join(words), max(n_removed // 5, 1))
            ],
        }
        texts.append(" ".join(variants[change]))
    shingle_pairs = enumerate(zip(map(get_shingles, items), map(get_shingles, texts)))
    expected = {
        (i, i)
        for i, (item_set, doc_set) in shingle_pairs
        if len(item_set & doc_set) / len(item_set) >= 0.8
    }
    actual = {
        (i, item_id)
        for i, leaked_ids in enumerate(find_leaked_items(items, texts))
        for item_id in leaked_ids
    }
    assert (
        len(expected) > 20
        and actual <= expected
        and len(actual) >= 0.95 * len(expected)
    )


@pytest.mark.parametrize(
    "n_needed, reach", [(1, 0), (1, 7), (3, 5), (6, 20), (41, 500)]
)
def test_prefilter_selects_windows_with_enough_nearby_shingle_matches(n_needed, reach):
    match_positions = np.array(sorted(Random(24).sample(range(300), 40)))
    expected = [
        i for i in range(290) if (abs(match_positions - i) <= reach).sum() >= n_needed
    ]
    assert (
        decontamination._surrounded(match_positions, n_needed, reach, 290).tolist()
        == expected
    )


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_prefiltered_search_matches_exhaustive_search(monkeypatch, threshold):
    rng = Random(25)
    items = [generate_text(rng, rng.choice([6, 9, 20, 70, 400])) for _ in range(60)]
    texts = []
    for item in items * 3:
        edited = apply_random_edits(rng, item, rng.randrange(3))[
            rng.choice([0, 0, 15]) :
        ]
        texts.append(f"{generate_text(rng, rng.choice([0, 900]))} {edited}")
    ids = pa.array(range(len(items)))
    criteria = OverlapCriteria(threshold)
    index = BenchmarkIndex(
        ids, pa.array(items), criteria, lambda shingles: 1.0 + shingles % 3
    )
    leaks = index.leaks(pa.array(texts)).to_pylist()
    monkeypatch.setattr(
        decontamination, "_surrounded", lambda *args: np.arange(args[-1])
    )
    assert any(leaks) and leaks == index.leaks(pa.array(texts)).to_pylist()


def test_shared_preamble_is_downweighted_in_every_index_shard(spark):
    rng = Random(21)
    preamble = generate_text(rng, 60)
    items = [f"{preamble} {generate_text(rng, 10)}" for _ in range(30)]
    texts = [
        "x " * 4 + items[4].split(" ", 4)[-1],
        f"{preamble} {generate_text(rng, 10)}",
    ]
    docs = make_documents_df(spark, enumerate(texts))
    benchmark = make_df(spark, "item_id long, text string", list(enumerate(items)))
    actual = collect_sorted_tuples(
        find_contamination(docs, benchmark, index_bytes=10_000), "doc_id", "leaks"
    )
    similarity = pytest.approx(1 - 4 * np.log(2) / (56 * np.log(2) + 10 * np.log(31)))
    expected_leak = {"item_id": 4, "start": 4, "end": 70, "similarity": similarity}
    assert actual == [(0, [expected_leak]), (1, [])]


@pytest.mark.parametrize("index_bytes", [1 << 20, 60_000])
def test_detects_all_verbatim_items_at_correct_offsets(spark, index_bytes):
    rng = Random(22)
    items = [generate_text(rng, n_words) for n_words in (5, 13, 40, 41, 20_000)]
    rows = list(enumerate(EDGE_CASE_TEXTS, start=100))
    expected = []
    for i, (item, offset) in enumerate(zip(items, (0, 7, 60_000, 3, 1))):
        reformatted = " | ".join(item.upper().split())
        rows.append(
            (
                i,
                f"{generate_text(rng, offset)}\n{reformatted}. {generate_text(rng, 20 * i)} {item}",
            )
        )
        end = offset + len(item.split())
        expected.append(
            (i, [{"item_id": i, "start": offset, "end": end, "similarity": 1.0}])
        )
    expected += [(doc_id, []) for doc_id, _ in rows[: len(EDGE_CASE_TEXTS)]]
    benchmark_rows = [*enumerate(items), (1, items[1]), (7, None), (None, ""), (8, "?")]
    benchmark = make_df(spark, "item_id long, text string", benchmark_rows)
    docs = make_documents_df(spark, rows + [(None, "clean")] * 2).withColumnRenamed(
        "n", "leaks"
    )
    actual = find_contamination(docs, benchmark, OverlapCriteria(), index_bytes)
    assert collect_sorted_tuples(actual, "doc_id", "leaks") == [
        (None, []),
        (None, []),
        *expected,
    ]
