"""Tests for token counts, token IDs and sequence packing, using the tokenizer libraries as the reference."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from barwright.llm import packing, queries, words
from barwright.llm.stages import resolve_tokenizer_path
from barwright.llm.token_counts import count_merges, count_tokens
from barwright.llm.token_ids import TOKEN_ID_DTYPE, TokenEncoder, token_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_random_texts,
    read_sample_column,
)
from tests.support import assert_rows_equal, make_df, get_sample_dir

TEXT_FRAGMENTS = [
    *"the in ing é ß 漢字 😀 ﬁ ▁ 7 42 . , ' 's 'll ! <s> </s> <unk> <0x41> <|endoftext|>".split(),
    *(" " * count for count in (1, 1, 1, 2, 15, 17)),
    *map(chr, (0, 9, 10, 13, 0x1C, 0x85, 0xA0, 0x180E, 0x2003, 0x2028, 0x3000, 0xFFFD)),
]


def test_bpe_merges_lowest_rank_then_leftmost_pair():
    assert count_merges("abcd", {"bc": 0, "ab": 1, "cd": 2}) == 1
    assert count_merges("abcd", {"ab": 0, "bc": 0, "cd": 1, "abcd": 9}) == 3
    assert count_merges("", {}) == count_merges("a", {"a": 0}) == 0


def test_token_counts_match_sentencepiece(spark):
    path = resolve_tokenizer_path("piece_bpe_32k.model", None)
    texts = EDGE_CASE_TEXTS + generate_random_texts(TEXT_FRAGMENTS, 3_000)
    encode = SentencePieceProcessor(model_file=path).encode
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in enumerate(texts)
    ]
    counts_df = count_tokens(documents(spark, texts, repeated=[3]), path)
    assert sorted(counts_df.collect()) == sorted(expected + expected[3:4])
    assert count_tokens(documents(spark, []), path).collect() == []


def test_token_counts_query_matches_sentencepiece_on_sample_data(spark):
    encode = SentencePieceProcessor(
        model_file=resolve_tokenizer_path("piece_bpe_32k.model", None)
    ).encode
    assert collect_by_id(queries.token_counts(spark, get_sample_dir("sf0.001"))) == {
        doc_id: {
            "n_bytes": len(text.encode()),
            "n_tokens": (count := len(encode(text))),
            "over_limit": count > 4096,
        }
        for doc_id, text in read_sample_column("documents", "text", "sf0.001").items()
    }


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library_regardless_of_cache_state(
    name, monkeypatch
):
    monkeypatch.setattr(words, "_REMEMBERED_BYTES", 12_000)
    tokenizer_json = Path(resolve_tokenizer_path(name, None)).read_text()
    texts = ["", *generate_random_texts(TEXT_FRAGMENTS, 6_000)]
    encoder = TokenEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for start in range(0, len(texts), 200):
        for text, ids in zip(
            texts[start : start + 200],
            encoder.encode(texts[start : start + 200]),
            strict=True,
        ):
            assert (
                np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
                == tokenizer.encode(text, add_special_tokens=False).ids
            )


def test_cache_retains_frequent_words_and_evicts_rare_ones(monkeypatch):
    monkeypatch.setattr(words, "_REMEMBERED_BYTES", 1_000)
    mapper = words.WordMapper(
        lambda byte_pairs: byte_pairs % 256 == ord(" "), pa.int64()
    )
    cache_misses = Counter()

    def compute_lengths(uncached_words: pa.Array) -> pa.Array:
        cache_misses.update(uncached_words.to_pylist())
        return pc.binary_length(uncached_words)

    for number in [*range(100, 400)] * 2:
        assert mapper([f" frequent {number}", ""], compute_lengths).to_pylist() == [
            [9, 4],
            [],
        ]
    assert mapper([" " + "x" * 5_000 + " frequent"], compute_lengths).to_pylist() == [
        [5_001, 9]
    ]
    assert mapper([""], compute_lengths).to_pylist() == [[]] and mapper(
        [" frequent"], compute_lengths
    ).to_pylist() == [[9]]
    assert cache_misses[" frequent"] == 1 and cache_misses.total() > 550


def test_packing_plan_uses_worst_fit_decreasing():
    patterns = packing.plan_patterns({7: 2, 6: 1, 3: 2, 2: 11}, capacity=10)
    assert {pattern.lengths: pattern.sequences for pattern in patterns} == {
        (7, 3): 1,
        (7, 2): 1,
        (6, 3): 1,
        (2, 2, 2, 2, 2): 2,
    }


def test_packing_plan_for_large_corpus_is_compact_and_complete():
    rng = random.Random(2)
    histogram = {
        length: rng.randrange(1, 10**12 // length) for length in range(1, 1_025)
    }
    patterns = packing.plan_patterns(histogram, 1_024)
    packed_counts = Counter()
    for pattern in patterns:
        packed_counts.update(
            {
                length: count * pattern.sequences
                for length, count in Counter(pattern.lengths).items()
            }
        )
    assert (
        packed_counts == histogram
        and len(patterns) <= 2 * 1_024
        and patterns[0].filled == 1_024
    )


def get_sequence_lengths(rows: list) -> list[int]:
    """Return each sequence's token count, asserting that sequence IDs and offsets are contiguous from 0."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return list(sequence_lengths.values())


def test_packs_each_sample_token_exactly_once_with_minimal_padding(spark):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json", None))
    texts = read_sample_column("documents", "text")
    ids = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }
    rows = sorted(queries.packing(spark, get_sample_dir("sf0.01")).collect())
    packed_counts = Counter()
    for row in rows:
        assert (row.start, row.doc_tokens) == (
            packed_counts[row.doc_id],
            len(ids[row.doc_id]),
        )
        assert row.ids_crc32 == zlib.crc32(
            np.array(ids[row.doc_id][row.start :][: row.length], TOKEN_ID_DTYPE)
        )
        packed_counts[row.doc_id] += row.length
    sequence_lengths = get_sequence_lengths(rows)
    assert packed_counts == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    assert max(sequence_lengths) == 1_024 and sum(
        sequence_lengths
    ) > 0.99 * 1_024 * len(sequence_lengths)


def test_packing_handles_skewed_lengths_and_ignores_row_order(spark, monkeypatch):
    monkeypatch.setattr(packing, "RANK_SHARDS", 20)
    rows = [
        (doc_id, 0, 7 if doc_id % 3 else 1 + doc_id % 64, "clash", "carried")
        for doc_id in range(3_000)
    ]
    pieces_df = make_df(
        spark,
        rows + rows[:5],
        "doc_id long, start long, length long, offset string, rank string",
    )
    packed_df = packing.pack_sequences(pieces_df, 64)
    sequence_lengths = get_sequence_lengths(packed_df.collect())
    assert max(sequence_lengths) <= 64 and sum(sequence_lengths) == sum(
        row[2] for row in rows + rows[:5]
    ) > 0.97 * 64 * len(sequence_lengths)
    assert_rows_equal(packing.pack_sequences(pieces_df.repartition(7), 64), packed_df)
    with pytest.raises(ValueError, match="no length"):
        packing.pack_sequences(pieces_df, 63)


@pytest.mark.parametrize(
    "lengths", [range(520, 701), [600], [1_023, 350]], ids=["middle", "one", "mixed"]
)
def test_splits_poorly_fitting_pieces_to_fill_sequences(spark, lengths):
    piece_lengths = random.Random(3).choices(lengths, k=1_000)
    ids = [
        np.arange(doc_id, doc_id + length, dtype=TOKEN_ID_DTYPE).tobytes()
        for doc_id, length in enumerate(piece_lengths)
    ]
    rows = [
        (doc_id, 0, length, ids[doc_id]) for doc_id, length in enumerate(piece_lengths)
    ]
    pieces_df = make_df(spark, rows, "doc_id long, start long, length long, ids binary")
    packed_rows = sorted(packing.pack_sequences(pieces_df, 1_024).collect())
    restored_ids = [b""] * len(ids)
    for row in packed_rows:
        assert (len(restored_ids[row.doc_id]), len(row.ids)) == (
            4 * row.start,
            4 * row.length,
        )
        restored_ids[row.doc_id] += row.ids
    sequence_lengths = get_sequence_lengths(packed_rows)
    assert restored_ids == ids and len(packed_rows) <= len(rows) + len(sequence_lengths)
    assert max(sequence_lengths) <= 1_024 and sum(
        sequence_lengths
    ) > 0.99 * 1_024 * len(sequence_lengths)


def test_edge_case_documents_round_trip_through_packing(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json", None)
    packed_df = packing.pack_sequences(
        token_pieces(
            documents(spark, EDGE_CASE_TEXTS, repeated=[3]), path, 1_000, end_id=0
        ),
        1_000,
    )
    sequences = collect_by_id(
        packing.assemble_sequences(packed_df, 1_000, pad_id=9), "sequence_id"
    )
    restored_ids = defaultdict(list)
    for row in sorted(packed_df.drop("ids").collect()):
        ids = np.frombuffer(sequences[row.sequence_id]["ids"], TOKEN_ID_DTYPE)
        assert len(ids) == 1_000 or len(ids).bit_count() == 1
        assert set(ids[sequences[row.sequence_id]["n_tokens"] :]) <= {9}
        restored_ids[row.doc_id] += ids[row.offset :][: row.length].tolist()
    decode = Tokenizer.from_file(path).decode
    assert [decode(ids) for ids in restored_ids.values()] == [
        f"{text or ''}!" * (1 + (text == "x")) for text in EDGE_CASE_TEXTS
    ]
    assert (
        packing.pack_sequences(
            token_pieces(documents(spark, []), path, 1_000, end_id=0), 1_000
        ).collect()
        == []
    )
