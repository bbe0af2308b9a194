"""SimHash components, tokenizer alignment and whitening against brute force."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from flintwork.llm import alignment, simhash, whitening
from flintwork.llm.storage import vocabulary_file
from flintwork.session import read_table
from tests.llm.odd_rows import TEXTS, documents
from tests.llm.test_tokens import random_texts


def one_fingerprint(text):
    """Bit by bit, from the definition."""
    words = [word for word in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
             .translate(dict.fromkeys(range(9, 14), " ")).split(" ") if word]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def lowest_reachable(rows, radius):
    """The lowest id in reach of each row, pair by pair."""
    prints = [one_fingerprint(text) for _, text in rows]
    near = [[j for j, other in enumerate(prints) if (print_ ^ other).bit_count() <= radius] for print_ in prints]
    group = list(range(len(rows)))
    last = None
    while group != last:
        last, group = group, [min(group[j] for j in near[i]) for i in range(len(rows))]
    return [min((rows[j][0] for j in range(len(rows)) if group[j] == g and rows[j][0] is not None), default=None)
            for g in group]


def as_rows(frame):
    return sorted(((row.doc_id, row.fingerprint % (1 << 64), row.component_id) for row in frame.collect()), key=str)


@pytest.mark.parametrize("tile", [3, 8192])
def test_near_fingerprints_are_connected(spark, tile):
    draw = random.Random(8)
    base = [f"w{draw.randrange(300)}" for _ in range(400)]
    rows = list(TEXTS) + [(20, " \x1f "), (21, "Ä a"), (22, "ä A"), (23, "A\x0bb\x85c D")]
    for i in range(60):
        words = list(base)
        for _ in range(i % 12):
            words[draw.randrange(len(words))] = f"new{draw.randrange(99)}"
        rows.append((100 + i, " ".join(words)))
    expected = [(doc_id, one_fingerprint(text), component) for (doc_id, text), component in
                zip(rows, lowest_reachable(rows, 3), strict=True)]
    assert 1 < len({component for doc_id, _, component in expected if (doc_id or 0) >= 100}) < 60
    assert as_rows(simhash.simhash_components(documents(spark, rows), tile=tile)) == sorted(expected, key=str)


def test_simhash_of_an_empty_table(spark):
    assert simhash.simhash_components(documents(spark, [])).count() == 0


def test_every_document_has_its_component(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = [(row.doc_id, row.text) for row in read_table(spark, folder, "documents").collect()]
    found = simhash.documents_simhash_components(spark, folder).collect()
    expected = [(doc_id, f"{one_fingerprint(text):016x}", component) for (doc_id, text), component in
                zip(rows, lowest_reachable(rows, 3), strict=True)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_ends_are_found_by_galloping():
    draw = random.Random(1)
    for _ in range(2000):
        a, b = (sorted(draw.sample(range(60), draw.randrange(40))) for _ in range(2))
        found = alignment.common_ends(np.array(a, int), np.array(b, int))
        assert list(zip(*(ranks.tolist() for ranks in found))) == [(a.index(x), b.index(x)) for x in a if x in b]


def whole_text_alignment():
    """A function from a text to its tokens' groups as lists of ids, by the libraries on the whole text."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))

    letters = {letter: byte for byte, letter in alignment.byte_letters().items()}

    def ends(parts):
        """How many tokens there are up to each end."""
        return {end: rank for rank, end in enumerate(accumulate(map(len, parts)), 1)}

    def align(text):
        if not text:
            return []
        a, b = first.encode(" " + text, add_special_tokens=False), second.encode(text)
        parts_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a.ids]
        parts_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                   else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not b"".join(parts_a) == b"".join(parts_b) == (" " + text).encode():
            return []
        ends_a, ends_b, groups, i, j = ends(parts_a), ends(parts_b), [], 0, 0
        for end in sorted(ends_a.keys() & ends_b.keys()):
            x, y = ends_a[end], ends_b[end]
            groups.append((a.ids[i:x], b[j:y]))
            i, j = x, y
        return groups

    return align


def written(groups):
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)


def test_texts_align_as_the_libraries_say():
    expected = whole_text_alignment()
    aligner = alignment.Aligner(vocabulary_file("byte_bpe_50k.json"), vocabulary_file("piece_bpe_32k.model"))
    texts = [*random_texts(3000), *(text for _, text in TEXTS), "a▁b", " a  b ", "x \n  y", "end ", "a;\r\n  b", "  "]
    for text in texts:
        assert aligner(text).groups == written(expected(text)), text


def test_links_are_counted_over_all_texts(spark):
    expected, rows = whole_text_alignment(), [*TEXTS, (30, "a▁b"), (31, "the quick the")]
    found = alignment.align_texts(documents(spark, rows), vocabulary_file("byte_bpe_50k.json"),
                                  vocabulary_file("piece_bpe_32k.model")).withColumn("row", F.monotonically_increasing_id()).cache()
    groups = {(doc_id, text): expected(text) for doc_id, text in rows}
    links = {key: [(a[-1], b[-1]) for a, b in found] for key, found in groups.items()}
    counts = Counter(link for found in links.values() for link in found)
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    pairs = found.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
    ids = {row.row: row.doc_id for row in found.collect()}
    for frequent in (0, 5, 10_000):
        scores = {ids[row.row]: (row.count_sum, row.n_best) for row in alignment.score_links(pairs, frequent).collect()}
        assert scores == {doc_id: (sum(counts[link] for link in own), sum(counts[link] == most[link[1]] for link in own))
                          for (doc_id, _), own in links.items() if own}
    assert alignment.score_links(pairs.limit(0)).count() == 0


def test_aligned_documents(spark, data_root):
    folder, expected = os.path.join(data_root, "odd"), whole_text_alignment()
    rows = {row.doc_id: row for row in alignment.documents_aligned(spark, folder).collect()}
    docs = read_table(spark, folder, "documents").collect()
    assert len(rows) == len(docs)
    for doc in docs:
        groups, row = expected(doc.text), rows[doc.doc_id]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(groups))
        assert row.groups_sha256 == (hashlib.sha256(written(groups).encode()).hexdigest() if groups else "")


def vectors_frame(spark, rows):
    return spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, vector array<long>, x int, sums string").repartition(3)


def check_whitened(frame, ids, x, components=8):
    """Compare with a full eigendecomposition of the covariance matrix."""
    n = len(x)
    centred = x - x.sum(0) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    components = min(components, int((values > 1e-9 * values[0]).sum()))
    found = {(row.vec_id, row.component): row for row in frame.collect()}
    assert set(found) == {(i, c + 1) for i in ids for c in range(components)}
    scores = centred @ vectors[:, :components] / np.sqrt(values[:components])
    got = np.array([[found[i, c + 1].whitened for c in range(components)] for i in ids])
    assert np.abs(got * np.sign((got * scores).sum(0)) - scores).max() < 1e-7
    deviations = ((n * x - x.sum(0))**2).sum(1).tolist()
    for i, deviation in zip(ids, deviations, strict=True):
        one = found[i, 1]
        assert one.deviation == deviation and one.n == n
        assert abs(one.explained - values[0] / values.sum()) < 1e-9 and one.identity_error < 1e-9


def test_whitened_vectors_equal_an_eigendecomposition(spark):
    draw = np.random.default_rng(3)
    x = (draw.standard_normal((900, 50)) * np.linspace(3, 1, 50) * 100).astype(np.int64) + 100_000
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5001, []), (5002, [1, 2, 3])]
    check_whitened(whitening.whiten(vectors_frame(spark, rows + odd)), range(900), x)


def test_whitening_of_few_and_equal_vectors(spark):
    flat = np.array([[1, 5, 5], [2, 5, 5], [4, 5, 5]])
    check_whitened(whitening.whiten(vectors_frame(spark, list(enumerate(flat.tolist())))), range(3), flat)
    assert whitening.whiten(vectors_frame(spark, [(1, [7, 7]), (2, [7, 7])])).count() == 0
    assert whitening.whiten(vectors_frame(spark, [])).count() == 0


def test_embeddings_are_whitened(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = [row for row in read_table(spark, folder, "embeddings").collect()
            if row.embedding is not None and all(c is not None and np.isfinite(c) for c in row.embedding)]
    x = np.floor(1024 * np.array([row.embedding for row in rows], float)).astype(np.int64) + 100_000
    check_whitened(whitening.embeddings_whitened(spark, folder), [row.vec_id for row in rows], x)
