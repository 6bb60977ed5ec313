import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardloom.llm import jobs
from cardloom.llm.packing import (
    ContextTiers,
    assemble_sequences,
    balance_steps,
    pack_documents,
    plan_windows,
)
from cardloom.llm.tokenizing import tokenize, vocabulary_path
from cardloom.sources.tables import read_table
from tests.llm.support import (
    documents,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

SMALL_TIERS = ContextTiers((4, 16, 64), step_tokens=256, slack=0)


def pack(docs_df, **options):
    return pack_documents(
        docs_df, vocabulary_path(jobs.PACKING_VOCABULARY), 1, **options
    )


@pytest.mark.parametrize("match_special", [False, True])
@pytest.mark.parametrize("file_name", [jobs.PACKING_VOCABULARY, jobs.WORD_VOCABULARY])
def test_token_ids_match_reference_tokenizer(spark, file_name, match_special):
    rng = random.Random(0)
    fragments = [
        *"ab sT'd 19.,\n\t\r\x0b\x00\x1cé\x85\xa0à   　語😀",
        "'ll",
        "<|endoftext|>",
    ]
    fragments += [
        *"İÉǅΣß\u0301\u0338\u212a<=",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "'S",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(4000)
    ] + [None]
    texts += [f"a{chr(code_point)}b {chr(code_point)}" for code_point in range(0x250)]
    docs_df = documents(spark, enumerate(texts))
    tokens_df, id_dtype = tokenize(docs_df, vocabulary_path(file_name), match_special)
    actual = [
        np.frombuffer(ids, id_dtype).tolist() for _, ids in sorted(tokens_df.collect())
    ]
    assert actual == reference_token_ids(texts, file_name, match_special)


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 200) | st.integers(1, 12), max_size=80), st.integers(0, 3)
)
def test_every_token_is_packed_once_and_windows_are_full(lengths, slack):
    plan = plan_windows(
        lengths, ContextTiers(SMALL_TIERS.sizes, SMALL_TIERS.step_tokens, slack)
    )
    packed_tokens, n_underfilled = [], 0
    for size, windows in plan.items():
        for window in windows:
            assert (
                0
                <= window.gap
                == size - sum(span.length for span in window.spans)
                < size
            )
            n_underfilled += window.gap > (slack if size == 64 else 0)
            packed_tokens += [
                (s.doc, s.start + n) for s in window.spans for n in range(s.length)
            ]
    assert sorted(packed_tokens) == [
        (doc, n) for doc, length in enumerate(lengths) for n in range(length)
    ]
    assert n_underfilled <= 1


def test_routes_documents_to_tiers_and_fills_long_windows_with_short_documents():
    plan = plan_windows([50, 14, 16, 4, 64 + 60, 3, 1], SMALL_TIERS)
    lengths = {
        size: sorted([s.length for s in w.spans] for w in windows)
        for size, windows in plan.items()
    }
    assert lengths == {64: [[50, 14], [60, 4], [64]], 16: [[16]], 4: [[3, 1]]}


def test_attention_cost_is_balanced_across_steps():
    rng = random.Random(1)
    windows = plan_windows(
        [int(rng.lognormvariate(6.5, 1)) for _ in range(2000)], ContextTiers()
    )[2048]
    steps = [step for step in balance_steps(windows, 8) if len(step) == 8]
    costs = [sum(window.attention_cost() for window in step) for step in steps]
    assert len(steps) == len(windows) // 8 and max(costs) < 1.1 * min(costs)


def test_packs_sample_documents_losslessly_with_low_padding(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").collect()
    ids_by_doc = {
        d.doc_id: ids + [1]
        for d, ids in zip(docs, reference_token_ids(doc.text for doc in docs))
    }
    segments = jobs.document_packing(spark, small_dir).collect()
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.start):
        assert (segment.start, segment.doc_tokens) == (
            doc_offsets[segment.doc_id],
            len(ids_by_doc[segment.doc_id]),
        )
        doc_offsets[segment.doc_id] += segment.length
        segment_ids = ids_by_doc[segment.doc_id][
            segment.start : doc_offsets[segment.doc_id]
        ]
        assert segment.ids_crc32 == zlib.crc32(np.array(segment_ids, "<u4"))
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sequence_lengths[segment.sequence_id]
        sequence_lengths[segment.sequence_id] += segment.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    padding = [0 if n.bit_count() == 1 else 2048 - n for n in sequence_lengths.values()]
    assert max(sequence_lengths.values()) == 2048 and sum(padding) < 0.015 * sum(
        sequence_lengths.values()
    )


def test_assembles_padded_sequences_from_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "same"),
        (3, "same"),
        (None, "x y"),
        (4, generate_text(0, 30_000)),
    ]
    segments_df = pack(
        with_conflicting_columns(documents(spark, rows), "ids", "shard"),
        tiers=SMALL_TIERS,
    )
    sequences = assemble_sequences(segments_df, pad_id=7).collect()
    packed_ids = []
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.n_tokens :] == [7] * (
            sequence.context_size - sum(sequence.lengths)
        )
        packed_ids += ids[: sequence.n_tokens]
    assert sorted(packed_ids) == sorted(
        sum(reference_token_ids(text for _, text in rows), [1] * len(rows))
    )
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == {1, 2, 3, 4, None}


def test_result_is_independent_of_partitioning(spark):
    docs_df = documents(spark, [(n, generate_text(n, 5 + n % 7)) for n in range(200)])
    rows_a, rows_b = (
        collect_sorted_rows(
            pack(docs_df.repartition(n), tiers=SMALL_TIERS, shard_bytes=8000)
        )
        for n in (1, 9)
    )
    assert rows_a == rows_b and len({row[4] >> 32 for row in rows_a}) > 3


def test_special_tokens_are_matched_only_when_enabled(spark):
    docs_df = documents(spark, [(1, text := "one <|endoftext|> two")])
    for segments_df, match_special in [
        (jobs.packed_pieces(docs_df), True),
        (pack(docs_df), False),
    ]:
        ids = np.frombuffer(segments_df.first().ids, "<u4").tolist()
        assert ids == [*reference_token_ids([text], match_special=match_special)[0], 1]
        assert (50_256 in ids) == match_special


def test_duplicate_rows_are_distributed_across_shards_regardless_of_partitioning(spark):
    docs_df = documents(
        spark, [(None, "same")] * 2500 + [(1, None)] * 2 + [(1, "other")]
    )
    rows_a, rows_b = (
        collect_sorted_rows(pack(docs_df.repartition(n), shard_bytes=30_000))
        for n in (1, 5)
    )
    assert rows_a == rows_b and sum(row[2] for row in rows_a) == 2 * 2500 + 2 + 2
    assert max(Counter(row[4] >> 32 for row in rows_a).values()) < 300


def test_handles_empty_input(spark):
    assert pack(documents(spark, [])).count() == 0
