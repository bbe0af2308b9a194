"""Rows made up for the tests: nulls, empty and long texts, copies, and columns with clashing names."""

LONG_WORD = "abcab" * 3000
SENTENCE = "the quick brown fox jumps over the lazy dog near the old stone bridge at dawn"

TEXTS = [
    (1, SENTENCE), (2, SENTENCE), (3, ""), (4, None), (5, "   "), (6, "one"), (7, "It's 42 words, isn't it?\n\n  Yes!"),
    (8, LONG_WORD), (9, " ".join(f"word{i % 97} x{i}" for i in range(6000))), (10, "Ünïcödé 中文 हिन्दी 😀 İstanbul ΣΑΣ"),
    (11, "<|endoftext|> is plain text"), (12, SENTENCE), (None, "a row without an id"), (13, "one"),
]


def documents(spark, rows=None):
    """The rows above, or ``rows``, with columns that operators might use themselves."""
    rows = TEXTS if rows is None else rows
    return spark.createDataFrame(
        [(doc_id, text, "x", 1, "y") for doc_id, text in rows],
        "doc_id long, text string, node string, length int, fingerprint string").repartition(3)
