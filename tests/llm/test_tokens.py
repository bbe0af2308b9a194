"""Encoding, token files, packing and token counts against the libraries and brute force."""

import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from flintwork.llm import byte_pairs, packing, token_counts, token_files
from flintwork.llm.storage import new_folder, vocabulary_file
from flintwork.llm.words import BYTE_LEVEL_PATTERN, library_encoder, packed
from tests.llm.odd_rows import TEXTS, documents

RANKS = vocabulary_file("byte_bpe_50k.tiktoken")


def library(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def random_texts(count):
    """Made-up strings of letters, marks, digits and white space of many scripts."""
    draw = random.Random(3)
    common = "ab sS'Lltv re!?_-09²½é́ÅKß \n\t  中😀"
    for i in range(count):
        pick = (lambda: draw.choice(common)) if i % 2 else (lambda: chr(draw.choice([32, draw.randint(1, 0x4ff)])))
        yield "".join(pick() for _ in range(draw.randint(0, 20)))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_by_word_ids_equal_the_library(name):
    encode, expected = library_encoder(vocabulary_file(name)), library(name)
    for text in [*random_texts(3000), *(text for _, text in TEXTS)]:
        assert encode(text) == packed(expected(text)), text


def test_byte_pairs_equal_the_library():
    ranks = byte_pairs.read_ranks(RANKS)
    expected = tiktoken.Encoding("test", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encode = byte_pairs.rank_encoder(RANKS)
    for text in [*random_texts(2000), "ab" * 5000, "a" * 3001]:
        assert encode(text) == packed(expected.encode_ordinary(text)), text


def test_texts_survive_encoding_and_decoding(spark):
    rows = byte_pairs.decode_ids(byte_pairs.encode_texts(documents(spark), RANKS), RANKS).collect()
    assert {(row.doc_id, bytes(row.decoded).decode()) for row in rows} == {(i, text or "") for i, text in TEXTS}
    assert byte_pairs.encode_texts(documents(spark, []), RANKS).count() == 0


def test_any_token_is_found_without_decoding():
    ids = np.array([0, 255, 256, 70000, 1, 2**32 - 1] * 1500, np.uint32)
    levels = token_files.DirectCodes.encode(ids)
    assert (levels.decode() == ids).all()
    assert [levels[i] for i in range(0, len(ids), 7)] == ids[::7].tolist()
    assert len(token_files.DirectCodes.encode(ids[:0]).decode()) == 0


@pytest.mark.parametrize("rows", [TEXTS, []])
def test_token_files_give_back_all_ids_in_order(spark, rows):
    path, expected = new_folder(spark, "test"), library("word_bpe_49k.json")
    token_files.write_token_files(documents(spark, rows), path, vocabulary_file("word_bpe_49k.json"), 2)
    found = sorted(token_files.document_tokens(token_files.read_token_files(spark, path)).collect(),
                   key=lambda row: row.start)
    start = 0
    assert len(found) == len(rows)
    for row, (doc_id, text) in zip(found, sorted(rows, key=lambda row: row[0] or 0), strict=True):
        ids = packed([*expected(text), 2])
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        start += row.n_tokens


def check_places(rows, capacity):
    """No sequence is overfull and none has a gap between its pieces."""
    ends = {}
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert all(end <= capacity for end in ends.values())
    return len(ends)


def test_packing_keeps_every_token_and_wastes_few(spark):
    expected = library("byte_bpe_50k.json")
    rows = packing.pack_texts(documents(spark), vocabulary_file("byte_bpe_50k.json"), 0, 64).collect()
    assert check_places(rows, 64) == -(-sum(len(expected(text)) + 1 for _, text in TEXTS) // 64)
    for doc_id, text in TEXTS:
        ids = [*expected(text), 0]
        pieces = sorted((row for row in rows if row.doc_id == doc_id), key=lambda row: row.piece)
        assert [row.piece for row in pieces] == list(range(len(pieces)))
        assert all(row.length == 64 for row in pieces[1:])
        assert [row.ids_crc32 for row in pieces] == [
            zlib.crc32(packed(ids[row.start:row.start + row.length])) for row in pieces]
        assert sum(row.length for row in pieces) == len(ids)
    assert packing.pack_texts(documents(spark, []), vocabulary_file("byte_bpe_50k.json")).count() == 0


def test_runs_are_placed_as_single_pieces_would_be():
    def one_by_one(counts, capacity):
        gaps = []
        for length in sorted(counts, reverse=True):
            for _ in range(counts[length]):
                fitting = [gap for gap in gaps if gap >= length]
                gap = min(fitting) if fitting else capacity
                if fitting:
                    gaps.remove(gap)
                gaps.append(gap - length)
        return len(gaps)

    draw = random.Random(5)
    for _ in range(60):
        counts = {draw.randint(1, 50): draw.randint(1, 40) for _ in range(draw.randint(1, 12))}
        matches = packing.match_runs(counts, 50)
        ranks = np.append(matches[:, 0], sum(counts.values()))
        used = {int(first + k) for (_, _, each, first, _), size in zip(matches, np.diff(ranks), strict=True)
                for k in range(-(-size // each))}
        assert len(used) == one_by_one(counts, 50)


def test_columns_with_the_names_of_new_ones(spark):
    pieces = spark.createDataFrame([(i, 3, 7, 8, 9) for i in range(4)], "doc_id long, length long, rank int, sequence_id int, offset int")
    rows = packing.pack(pieces, ["doc_id"], 6).collect()
    assert {row.rank for row in rows} == {7} and check_places(rows, 6) == 2


def test_lengths_beyond_a_sequence_are_refused(spark):
    with pytest.raises(ValueError):
        packing.pack(spark.createDataFrame([(1, 9)], "doc_id long, length long"), ["doc_id"], 8)


def test_token_counts_equal_greedy_matching(spark):
    vocabulary = {b"a", b"ab", b"abc", b"abcde", b"bcd", b"cd", b"de", b"d"}

    def greedy(word):
        count = 0
        while word:
            word = word[max([1, *(n for n in range(1, len(word) + 1) if word[:n] in vocabulary)]):]
            count += 1
        return count

    counter, draw = token_counts.LongestMatchCounter(vocabulary), random.Random(2)
    for _ in range(5000):
        word = bytes(draw.choice(b"abcdex") for _ in range(draw.randint(0, 15)))
        assert counter.count(word) == greedy(word), word
    rows = token_counts.count_tokens(documents(spark), RANKS).collect()
    assert {row.doc_id for row in rows if row.n_tokens == 0} == {3, 4}
    assert {row.doc_id: row.n_bytes for row in rows} == {i: len((text or "").encode()) for i, text in TEXTS}
