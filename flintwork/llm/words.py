"""Word-by-word encoding of texts inside a task, remembering the words already seen.

Byte-pair vocabularies never merge across the borders of their split pattern, so the
ids of a text are the ids of its words in order. Natural text repeats its words, so a
task that keeps the ids of each distinct word does most of its work by look-up.
"""

from __future__ import annotations

import re
import struct
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from sys import getsizeof

import regex

# The split pattern of byte-level vocabularies (also given to the rank files' users).
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The split pattern of vocabularies whose words carry an end mark: white space is dropped.
WORD_END_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"""

# Printable ASCII, common white space and Latin letters: over these characters the
# standard library's classes below agree with the Unicode properties above.
_OTHER_CHARACTERS = re.compile("[^\t-\r\x20-\x7eÀ-ÖØ-öø-ɏ]")
# The same matches over those characters, the most frequent kind first.
PLAIN_PATTERNS = {
    BYTE_LEVEL_PATTERN: r" ?[^\W\d_]+|'(?:[stmd]|re|ve|ll)| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+",
    WORD_END_PATTERN: r"[^\W\d_]+|'(?:[stmd]|re|ve|ll)|\d|(?:[^\s\w]|_)+",
}


def splitter(pattern: str) -> Callable[[str], list[str]]:
    """A function that lists the matches of one of the patterns above in a text.

    Texts of ASCII and Latin letters go through the standard library's faster engine.
    """
    exact = regex.compile(pattern).findall
    plain = re.compile(PLAIN_PATTERNS[pattern]).findall
    other = _OTHER_CHARACTERS.search
    return lambda text: exact(text) if other(text) else plain(text)


# Dotted capital I changes its class in lower case, and letters of rarer scripts differ
# between Unicode versions; texts with them are left to the tokenizer as a whole.
_RARE_CHARACTERS = re.compile("[İ\U00010000-\U0001f2ff\U0001fb00-\U0010ffff]")


def lower_composed(text: str) -> str:
    """Composed Unicode in lower case, letter by letter (no special final sigma)."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


# Bytes that the remembered words of one worker may take, with their values.
REMEMBERED_BYTES = 64_000_000
# What an entry takes besides its word and value, about.
ENTRY_BYTES = 110


def size_of(value: object) -> int:
    """Bytes of a value and, for a tuple, of what it holds."""
    return getsizeof(value) + (sum(map(size_of, value)) if isinstance(value, tuple) else 0)


class WordMemory(dict):
    """Values of words, computed the first time that a worker meets each word.

    Words and values of at most ``remembered`` bytes are kept; beyond that the memory starts afresh. Words
    of more than ``longest`` characters, if given, are computed each time. Both bound a worker's memory and
    never change a result.
    """

    def __init__(self, compute: Callable[[str], object], remembered: int = REMEMBERED_BYTES, longest: int | None = None):
        super().__init__()
        self.compute, self.remembered, self.longest, self.bytes = compute, remembered, longest, 0

    def __missing__(self, word: str) -> object:
        value = self.compute(word)
        if self.longest is not None and len(word) > self.longest:
            return value
        size = ENTRY_BYTES + getsizeof(word) + size_of(value)
        if self.bytes + size > self.remembered:
            self.clear()
            self.bytes = 0
        if size <= self.remembered:
            self[word] = value
            self.bytes += size
        return value

    def of(self, words: Iterable[str]) -> Iterator:
        """The value of each word, in order."""
        return map(self.__getitem__, words)


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: printable ones for themselves."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + i) for i, byte in enumerate(others)}


def library_encoder(vocabulary: bytes) -> Callable[[str | None], bytes]:
    """A function from a text to its packed ids, for a ``tokenizers`` vocabulary file, given its content.

    Special tokens are neither added nor recognised in the text; null counts as empty. Both kinds of
    vocabulary are known: byte-level words with their leading space, and lower-case words with an end mark.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary.decode())
    tokenizer.encode_special_tokens = True
    model, letters = tokenizer.model, byte_letters()

    def encode_word(word: str) -> bytes:
        if not (word.isascii() and word.isalnum()):
            word = word.encode().decode("latin-1").translate(letters)
        return packed([token.id for token in model.tokenize(word)])

    ids = WordMemory(encode_word)
    if tokenizer.normalizer is None:
        split = splitter(BYTE_LEVEL_PATTERN)
        return lambda text: b"".join(ids.of(split(text or "")))
    split = splitter(WORD_END_PATTERN)

    def encode(text: str | None) -> bytes:
        if _RARE_CHARACTERS.search(text or ""):
            return packed(tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join(ids.of(split(lower_composed(text or ""))))

    return encode


_LOADED: dict[str, object] = {}


def per_worker(key: str, build: Callable[[], object]) -> object:
    """``build()``, kept for later tasks of the same Python worker."""
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = build()
    return _LOADED[key]
