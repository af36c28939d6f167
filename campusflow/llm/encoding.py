"""Token ids and token counts of whole texts, by the public tokenizer libraries.

A byte-level BPE tokenizer splits a text before each space that a visible character
follows, whatever stands around it.  Words between such borders are therefore encoded
once each and remembered, which gives the ids of the whole text several times faster.
Tokenizers of other kinds get each text as a whole.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache

_WORD_BORDER = re.compile(r" (?=\S)")
_OTHER_SPACE = re.compile(r" (?!\S)")

# Byte-level vocabularies write a byte as its Latin-1 character where that is visible, the others as U+0100 onwards.
_HIDDEN = [*range(33), *range(127, 161), 173]
BYTE_SIGNS = {byte: 256 + i for i, byte in enumerate(_HIDDEN)}
_SIGN_OF_BYTE = [chr(BYTE_SIGNS.get(byte, byte)) for byte in range(256)]


# Signs that make a piece of their own behind letters.
_SIGNS = ".,;:!?#$%&*"


def split_words(text: str) -> list[str]:
    """``text`` split before each space that a visible character follows, without these spaces."""
    return _WORD_BORDER.split(text) if _OTHER_SPACE.search(text) else text.split(" ")


class _Memo(dict):
    """Remembers ``make(before + word)``; starts anew at ``most`` words, so its memory is bounded.

    Lines, and signs after letters, are pieces of their own for the tokenizer.  They are
    looked up apart, in ``bare``, the memo of words without a space before them.
    """

    def __init__(self, make: Callable, before: str = "", bare: _Memo | None = None, most: int = 600_000):
        super().__init__()
        self.make, self.before, self.bare, self.most = make, before, self if bare is None else bare, most

    def __missing__(self, word: str):
        if len(self) >= self.most:
            self.clear()
        value = self.make(self.before + word) if word.isalpha() else self._of_parts(word)
        if len(word) <= 64:
            self[word] = value
        return value

    def _of_parts(self, word: str):
        letters, lines = word.rstrip(_SIGNS), word.split("\n")
        if letters != word and letters.isalpha():
            return self[letters] + self.bare[word[len(letters):]]
        if len(lines) > 1 and all(line and not line[0].isspace() and not line[-1].isspace() for line in lines):
            value, end = self[lines[0]], self.bare["\n"]
            for line in lines[1:]:
                value = value + end + self.bare[line]
            return value
        return self.make(self.before + word)


def _splits_at_spaces(spec: dict) -> bool:
    pre = spec.get("pre_tokenizer") or {}
    added = spec.get("added_tokens") or []
    return (pre.get("type") == "ByteLevel" and pre.get("use_regex", True) and not pre.get("add_prefix_space")
            and not spec.get("normalizer")
            and not any(t["lstrip"] or t["rstrip"] or t.get("single_word") or set(" \n" + _SIGNS) & set(t["content"])
                        or t["content"].isalpha() for t in added))


class TextEncoder:
    """Encodes texts with the tokenizer file at ``path`` (``.json`` or sentencepiece ``.model``)."""

    def __init__(self, path: str):
        self.by_word = False
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self._ids, self.vocabulary = model.encode, model.vocab_size()
        else:
            from tokenizers import Tokenizer

            model = Tokenizer.from_file(path)
            model.no_truncation()
            model.no_padding()
            self._ids, self.vocabulary = lambda t: model.encode(t, add_special_tokens=False).ids, model.get_vocab_size()
            with open(path, encoding="utf-8") as file:
                self.by_word = _splits_at_spaces(json.load(file))
            self._model = model.model
        self._first_bytes = _Memo(lambda piece: array("I", self._piece(piece)).tobytes())
        self._bytes = _Memo(self._first_bytes.make, " ", self._first_bytes)
        self._first_counts = _Memo(lambda piece: len(self._piece(piece)))
        self._counts = _Memo(self._first_counts.make, " ", self._first_counts)

    def _piece(self, piece: str) -> list[int]:
        """Ids of a part of a text; letters alone, or behind a space, go straight to the library's model."""
        if not piece[piece.startswith(" "):].isalpha():
            return self._ids(piece)
        signs = piece.replace(" ", _SIGN_OF_BYTE[32]) if piece.isascii() else "".join([_SIGN_OF_BYTE[byte] for byte in piece.encode()])
        return [token.id for token in self._model.tokenize(signs)]

    def _whole(self, text: str) -> bytes:
        return array("I", self._ids(text)).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        if not self.by_word:
            return self._whole(text)
        first, *words = split_words(text)
        return self._first_bytes[first] + b"".join(map(self._bytes.__getitem__, words))

    def count(self, text: str) -> int:
        if not self.by_word:
            return len(self._ids(text))
        first, *words = split_words(text)
        return self._first_counts[first] + sum(map(self._counts.__getitem__, words))


@lru_cache(maxsize=4)
def encoder(path: str) -> TextEncoder:
    """The encoder of this process for ``path``, loaded once."""
    return TextEncoder(path)


def tokenizer_version(path: str) -> str:
    """Digest that changes with the tokenizer file or the release of its library."""
    from importlib.metadata import version

    library = "sentencepiece" if path.endswith(".model") else "tokenizers"
    with open(path, "rb") as file:
        return hashlib.sha256(file.read() + f"{library} {version(library)}".encode()).hexdigest()


def texts_of(column) -> Iterable[str]:
    """Texts of an Arrow column one at a time, null as empty."""
    return (value.as_py() or "" for value in column)
