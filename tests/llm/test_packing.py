import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest
from anaquel.llm.packing import SequenceLimits, pack_examples, pack_chunks
from anaquel.llm.tokens import TokenEncoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    plain_ids,
    generate_text,
    write_corpus,
)
from tests.support import to_multiset, collect_dicts, make_df, read_table


def test_packs_complementary_examples_together():
    # Packing by length alone would pair the two examples with few loss tokens and need three sequences.
    lengths = np.array([50, 50, 49, 49])
    loss_tokens = np.array([5, 5, 45, 45])
    plan = list(
        pack_chunks(
            lengths, loss_tokens, SequenceLimits(tokens=100, segments=4, loss_tokens=50)
        )
    )
    assert sorted(
        sorted(chunk_id for chunk_id, *_ in sequence) for sequence in plan
    ) == [[0, 2], [1, 3]]


@pytest.mark.parametrize(
    "limits",
    [
        SequenceLimits(512),
        SequenceLimits(512, segments=3),
        SequenceLimits(512, 64, 200),
    ],
)
def test_sequence_count_is_close_to_lower_bound(limits):
    rng = np.random.default_rng(4)
    lengths = rng.integers(10, 200, 1000)
    loss_tokens = rng.integers(1, lengths + 1)
    lower_bounds = (
        lengths.sum() / limits.tokens,
        1000 / limits.segments,
        loss_tokens.sum() / limits.loss_tokens,
    )
    assert len(list(pack_chunks(lengths, loss_tokens, limits))) < 1.08 * max(
        lower_bounds
    )


def test_packing_matches_reference_heuristic_when_all_limits_bind(data_dir):
    tokens, loss_tokens = Counter(), Counter()
    for turn in read_table(data_dir, "conversations"):
        exchange, n_tokens = (turn["conv_id"], turn["turn"] // 2), len(
            plain_ids(turn["text"])
        ) + 1
        tokens[exchange] += n_tokens
        loss_tokens[exchange] += n_tokens * (turn["role"] == "assistant")
    demands = [(tokens[exchange], 1, loss_tokens[exchange]) for exchange in tokens]
    capacity = np.ceil(4 * np.mean(demands, axis=0)).astype(int)
    demands = np.array([demand for demand in demands if (demand <= capacity).all()])
    weights = demands.sum(axis=0) / capacity**3
    pending = dict(enumerate(demands))
    expected = []
    while pending:
        free_capacity, sequence = capacity, []
        while candidates := [n for n in pending if (pending[n] <= free_capacity).all()]:
            sequence.append(
                max(candidates, key=lambda n: (weights * free_capacity) @ pending[n])
            )
            free_capacity = free_capacity - pending.pop(sequence[-1])
        expected.append(sequence)
    assert all(
        np.any(
            [demands[sequence].sum(axis=0) == capacity for sequence in expected], axis=0
        )
    )
    plan = pack_chunks(demands[:, 0], demands[:, 2], SequenceLimits(*capacity))
    assert [[chunk_id for chunk_id, *_ in sequence] for sequence in plan] == expected


def test_rejects_limits_below_one():
    with pytest.raises(ValueError, match="at least 1"):
        SequenceLimits(loss_tokens=0)


@pytest.mark.parametrize("fill_gaps_from", [None, 4])
def test_every_token_is_packed_once_within_all_limits(spark, fill_gaps_from):
    rng = Random(5)
    limits = SequenceLimits(tokens=128, segments=5, loss_tokens=80)
    # Synthetic prompts and answers.
    rows = [
        (n, generate_text(rng, n % 17), generate_text(rng, n % 11)) for n in range(150)
    ]
    rows += [
        (200 + n, text, EDGE_CASE_TEXTS[-n]) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (300, generate_text(rng, 200), generate_text(rng, 20_000)),
        (None, "a", "b"),
        rows[9],
    ]
    examples_df = make_df(spark, "doc_id long, question string, text string", rows)
    packed_df = pack_examples(
        examples_df, TokenEncoder(), 1, limits, "question", fill_gaps_from, 100
    )

    expected, actual = Counter(), Counter()
    for doc_id, question, answer in rows:
        tokens = [(i, False) for i in plain_ids(question)] + [
            (i, True) for i in plain_ids(answer)
        ]
        expected.update(
            (doc_id, position, *token)
            for position, token in enumerate([*tokens, (1, True)])
        )
    sequences = collect_dicts(packed_df)
    for sequence in sequences:
        ids, segments = (
            np.frombuffer(sequence["ids"], "<u4").tolist(),
            sequence["segments"],
        )
        assert len(ids) == sequence["n_tokens"] <= 128 and len(segments) <= 5
        assert sum(s["loss_tokens"] for s in segments) == sequence["loss_tokens"] <= 80
        assert [s["offset"] for s in segments[1:]] + [len(ids)] == [
            s["offset"] + s["length"] for s in segments
        ]
        for s in segments:
            for i in range(s["length"]):
                is_loss_token = i >= s["length"] - s["loss_tokens"]
                actual[
                    s["doc_id"], s["start"] + i, ids[s["offset"] + i], is_loss_token
                ] += 1
            if fill_gaps_from is None and s["doc_id"] in range(150):
                assert s["length"] == s["doc_tokens"]
    assert actual == expected
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)


def test_tie_breaking_is_independent_of_row_order(spark):
    rows = [(n, "equally long") for n in range(40)]
    forward_df, reversed_df = (
        pack_examples(
            make_documents_df(spark, ordered_rows),
            TokenEncoder(),
            1,
            SequenceLimits(16, 4, 16),
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert to_multiset(forward_df) == to_multiset(reversed_df)
