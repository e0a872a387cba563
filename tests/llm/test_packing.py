import math
import random
from collections import Counter, defaultdict

import numpy as np
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from destirank.llm.packing import (
    PackingConfig,
    Placement,
    assemble_sequences,
    pack_documents,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    documents,
    generate_prose,
    tokenizer_file,
)


def _brute_force_pack(config: PackingConfig, lengths: list[int]) -> list[Placement]:
    sequences = [[] for _ in range(math.ceil(sum(lengths) / config.capacity))]
    placements = []
    items = [(-length, item, 0) for item, length in enumerate(lengths)]
    while items:
        items.sort()
        neg_length, item, start = items.pop(0)
        length, free_space = -neg_length, [
            config.capacity - sum(sequence) for sequence in sequences
        ]
        if candidates := [
            index for index, available in enumerate(free_space) if available >= length
        ]:
            target = min(
                candidates, key=lambda index: sum(map(config.cost, sequences[index]))
            )
        elif max(free_space) >= config.min_gap:
            target = free_space.index(max(free_space))
            items.append(
                (free_space[target] - length, item, start + free_space[target])
            )
            length = free_space[target]
        else:
            target = len(sequences)
            sequences.append([])
        placements.append(
            Placement(item, start, length, target, sum(sequences[target]))
        )
        sequences[target].append(length)
    return placements


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 32), max_size=40))
def test_assigns_items_to_lowest_cost_sequence_with_capacity(lengths):
    config = PackingConfig(capacity=32, quadratic_cost=0.25, min_gap=3)
    assert config.place(lengths) == _brute_force_pack(config, lengths)


def test_quadratic_cost_affects_sequence_assignment():
    lengths = [9, 5, 5, 3]
    assert PackingConfig(capacity=16, quadratic_cost=0).place(lengths)[-1].sequence == 0
    assert PackingConfig(capacity=16, quadratic_cost=1).place(lengths)[-1].sequence == 1


def test_packed_pool_has_low_padding_overhead():
    rng = random.Random(0)
    lengths = [min(2048, 1 + int(rng.lognormvariate(6.3, 1))) for _ in range(3_000)]
    sequences = {placement.sequence for placement in PackingConfig().place(lengths)}
    assert sum(lengths) / (2048 * len(sequences)) > 0.995


def test_packs_every_token_exactly_once_without_gaps(spark):
    hf_tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file())
    config = PackingConfig(capacity=256, pool_size=200)
    chunks = pack_documents(
        documents(spark, EDGE_CASE_ROWS, clashing=True), packing=config
    ).collect()
    expected = Counter()
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for doc_id, text in EDGE_CASE_ROWS:
        ids = [*hf_tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update((doc_id, len(ids), *entry) for entry in enumerate(ids))
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        ids = np.frombuffer(chunk.ids, "<u4").tolist()
        actual.update(
            (chunk.doc_id, chunk.doc_tokens, *entry)
            for entry in enumerate(ids, chunk.start)
        )
        assert (chunk.offset, chunk.length) == (
            sequence_lengths[chunk.sequence_id],
            len(ids),
        )
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert actual == expected
    assert max(sequence_lengths.values()) <= 256


def test_packing_is_independent_of_partitioning(spark):
    docs = documents(
        spark, [(n, generate_prose(n % 20, 30 + n % 20)) for n in range(90)]
    )
    config = PackingConfig(128, pool_size=100)
    partitioned, coalesced = (
        pack_documents(df, packing=config).collect() for df in (docs, docs.coalesce(1))
    )
    assert to_sorted_tuples(partitioned) == to_sorted_tuples(coalesced)


def test_packing_is_deterministic_when_retry_reorders_duplicate_ids(spark):
    docs = documents(
        spark,
        [
            (None if n % 2 else 7, generate_prose(n % 25, 30 + n % 25))
            for n in range(90)
        ],
    ).coalesce(1)
    sorted_dfs = docs.sortWithinPartitions("text"), docs.sortWithinPartitions(
        "text", ascending=False
    )
    ascending, descending = (
        pack_documents(df, packing=PackingConfig(128, pool_size=40)).collect()
        for df in sorted_dfs
    )
    assert to_sorted_tuples(ascending) == to_sorted_tuples(descending)


def test_pads_sequences_unless_length_is_power_of_two(spark):
    def make_chunk(sequence_id: int, offset: int, *ids: int) -> tuple:
        return sequence_id, offset, len(ids), np.array(ids, "<u4").tobytes()

    chunks = [make_chunk(0, 2, 7), make_chunk(0, 0, 5, 6), make_chunk(1, 0, 1, 2, 3, 4)]
    sequences_df = assemble_sequences(
        spark.createDataFrame(
            chunks, "sequence_id long, offset long, length long, ids binary"
        ),
        8,
        9,
    )
    actual = {
        row.sequence_id: (row.lengths, np.frombuffer(row.ids, "<u4").tolist())
        for row in sequences_df.collect()
    }
    assert actual == {0: ([2, 1], [5, 6, 7, 9, 9, 9, 9, 9]), 1: ([4], [1, 2, 3, 4])}


def test_empty_input_returns_no_chunks(spark):
    assert pack_documents(documents(spark, [])).collect() == []
