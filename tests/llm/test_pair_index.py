import base64
import random
import re
from collections import Counter
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cardloom.llm import jobs, pair_index
from cardloom.llm.bitmaps import Bitmaps
from cardloom.llm.pair_index import PairIndex
from cardloom.llm.tokenizing import vocabulary_path
from cardloom.session import session_settings
from cardloom.sources.tables import create_literal_df, read_table, write_table
from tests.llm.support import (
    documents,
    reference_token_ids,
    local_vocabulary_path,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

MEMBERS_STRATEGY = st.sets(
    st.tuples(st.integers(0, 5), st.integers(0, 40) | st.integers(0, 65_535))
)


def build(docs_df):
    vocabulary_files = jobs.PACKING_VOCABULARY, jobs.PIECE_VOCABULARY
    return PairIndex.build(docs_df, *map(vocabulary_path, vocabulary_files))


def reference_groups(texts):
    """Yield each text's alignment groups as pairs of ID lists, running both tokenizers on the full text."""
    rank_lines = (
        Path(local_vocabulary_path("byte_bpe_50k.tiktoken")).read_bytes().splitlines()
    )
    a_token_bytes = {
        int(rank): base64.b64decode(entry)
        for entry, rank in map(bytes.split, rank_lines)
    }
    sp_tokenizer = SentencePieceProcessor(
        model_file=local_vocabulary_path(jobs.PIECE_VOCABULARY)
    )

    def decode_b_token(token_id):
        piece = sp_tokenizer.id_to_piece(token_id)
        is_byte = re.fullmatch("<0x..>", piece)
        return (
            bytes.fromhex(piece[3:5]) if is_byte else piece.replace("▁", " ").encode()
        )

    for text, a_ids in zip(
        texts, reference_token_ids([" " + (text or "") for text in texts])
    ):
        b_ids = sp_tokenizer.encode(text or "")
        decoded = [a_token_bytes[token_id] for token_id in a_ids], [
            decode_b_token(token_id) for token_id in b_ids
        ]
        if not text or any(
            b"".join(tokens) != (" " + text).encode() for tokens in decoded
        ):
            yield []
            continue
        end_offsets = [list(accumulate(map(len, tokens))) for tokens in decoded]
        shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
        grouped_ids = []
        for ids, token_ends in zip((a_ids, b_ids), end_offsets):
            grouped_ids.append([[]])
            for token_id, end in zip(ids, token_ends):
                grouped_ids[-1][-1].append(token_id)
                grouped_ids[-1] += [[]] * (end in shared_boundaries)
        yield list(zip(*grouped_ids))[:-1]


def reference_report(rows):
    all_groups = list(reference_groups([text for _, text in rows]))
    pair_counts = Counter((a[-1], b[-1]) for groups in all_groups for a, b in groups)
    max_count_by_b_id = {b: n for (_, b), n in reversed(pair_counts.most_common())}
    for (doc_id, _), groups in zip(rows, all_groups):
        links = [(a[-1], b[-1]) for a, b in groups]
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        yield (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(pair_counts[link] == max_count_by_b_id[link[1]] for link in links),
            sum(pair_counts[link] for link in links),
            serialized and sha256(serialized.encode()).hexdigest(),
        )


@given(MEMBERS_STRATEGY, MEMBERS_STRATEGY)
def test_bitmaps_match_set_semantics(left, right):
    bitmaps = (
        Bitmaps.of(*np.array(list(s), np.int64).reshape(-1, 2).T) for s in (left, right)
    )
    merged = Bitmaps.unpacked(Bitmaps.union(bitmaps).packed(6))
    assert list(zip(*merged.members())) == sorted(left | right)
    assert merged.popcounts(6).tolist() == [
        sum(bitmap_id == n for bitmap_id, _ in left | right) for n in range(6)
    ]
    assert merged.renumbered(0 * merged.owners()).popcounts(1)[0] == len(
        {member for _, member in left | right}
    )


def test_dense_bitmap_uses_two_bits_per_member():
    assert (
        len(Bitmaps.of(np.zeros(4096, int), np.arange(4096)).packed(1)[0].as_py())
        == 1024
    )


def test_sample_documents_match_brute_force(spark, small_dir):
    rows = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    actual_df = jobs.tokenizer_alignment(spark, small_dir)
    assert (
        actual_df.columns
        == "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256".split()
    )
    assert_rows_equal(actual_df, reference_report(rows))


def test_edge_case_documents_match_brute_force(spark, out_dir):
    rng = random.Random(0)
    fragments = [
        *"ab sT'd 19.,;\n\t\r\x00é\x85\xa0 　語😀",
        "<0x41>",
        "<s>",
        "<|endoftext|>",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(30)))) for n in range(1500)
    ]
    rows += [
        (-1, None),
        (None, "no id"),
        (-2, "twice"),
        (-2, "twice"),
        (-3, "a literal ▁ mark"),
    ]
    rows += [
        (-4, generate_text(1, 60_000)),
        (-5, "the " * 70_000),
        (-6, " " * 999),
        (2**62, "x" * 9999),
    ]
    conflicting_columns = "block", "slot", "groups", "planes", "a_id", "n_links"
    write_table(
        with_conflicting_columns(documents(spark, rows), *conflicting_columns),
        out_dir,
        "documents",
    )
    expected = list(reference_report(rows))
    assert (-3, 0, 0, 0, 0, 0, 0, "") in expected
    assert_rows_equal(jobs.tokenizer_alignment(spark, out_dir), expected)


@pytest.mark.usefixtures("as_if_large")
def test_counts_match_reference_after_merging_many_bitmaps(spark, monkeypatch):
    monkeypatch.setattr(pair_index, "BLOCK_SLOTS", 20)
    texts = [generate_text(n % 150, n % 40) for n in range(400)]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        index = build(documents(spark, enumerate(texts)))
        pair_counts = index.pair_counts().collect()
    links_by_doc = [
        [(a[-1], b[-1]) for a, b in groups] for groups in reference_groups(texts)
    ]
    assert {row[:2]: row.n_links for row in pair_counts} == Counter(
        sum(links_by_doc, [])
    )
    assert {row[:2]: row.n_docs for row in pair_counts} == Counter(
        p for links in links_by_doc for p in set(links)
    )
    assert (
        index.postings.groupBy("block", "a_id", "b_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    )

    top_pair = max(pair_counts, key=lambda row: row.n_links)[:2]
    weights_df = create_literal_df(
        spark, [(*top_pair, 1, None)], "a_id INT, b_id INT, hits INT, unset INT"
    )
    actual_df = index.sum_over_links(weights_df).select("doc_id", "hits", "unset")
    assert_rows_equal(
        actual_df,
        [(n, links.count(top_pair), 0) for n, links in enumerate(links_by_doc)],
    )


def test_serializes_groups_and_marks_all_tied_pairs_as_best(spark):
    index = build(documents(spark, [(1, "12"), (2, "32")]))
    (groups,) = reference_groups(["12"])
    assert [len(ids) for ids in groups[0]] == [1, 3]
    expected = "{}|{},{},{}".format(*groups[0][0], *groups[0][1])
    assert index.documents.filter("doc_id = 1").first().groups == expected
    pairs = index.pair_counts().collect()
    assert (
        len({row.b_id for row in pairs}) == 1
        and [row.is_best for row in pairs] == [True] * 2
    )


def test_handles_empty_input_and_empty_text(spark):
    assert build(documents(spark, [])).agreement().collect() == []
    assert_rows_equal(
        build(documents(spark, [(1, "")])).agreement(), [(1, 0, 0, 0, "", 0, 0, 0)]
    )
