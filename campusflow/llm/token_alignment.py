"""Alignment of the tokens of two tokenizers over the same texts.

Texts are grouped by their whole content first, so that each distinct text is tokenised and
aligned once; counts over the corpus weigh it by its copies.  Tokens of both tokenizers are
cut into groups wherever a token of each ends at the same byte, and the two tokens that end
there are linked.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.encoding import BYTE_SIGNS, texts_of
from campusflow.llm.tables import staged

# Both kinds of tokenizer start a new token at a space or line end between visible characters, and at a sign behind a letter.
_BORDER = re.compile(r"(?<=\S)(?=[ \n]\S)|(?<=[^\W\d_²])(?=[.,;:!?])")
_SPACE_SIGN = "▁"
_MEMO_WORDS, _MEMO_LENGTH = 300_000, 64


def piece_bytes(piece: str) -> bytes:
    """The text bytes of a sentencepiece entry."""
    if re.fullmatch(r"<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace(_SPACE_SIGN, " ").encode()


class Aligner:
    """Aligns a byte-level BPE tokenizer (``.json``) with a sentencepiece model that puts a space before a text."""

    def __init__(self, first: str, second: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first, self.second = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
        self.first.no_truncation()
        self.first.no_padding()
        self.first.encode_special_tokens = True
        signs = {chr(sign): byte for byte, sign in BYTE_SIGNS.items()}
        entries = sorted(self.first.get_vocab(with_added_tokens=True).items(), key=lambda entry: entry[1])
        self.first_bytes = {i: bytes(signs.get(c, ord(c) & 255) for c in entry) for entry, i in entries}
        pieces = [self.second.id_to_piece(i) for i in range(self.second.vocab_size())]
        self.second_bytes = [piece_bytes(piece) for piece in pieces]
        self.by_word = not any(_SPACE_SIGN in piece.lstrip(_SPACE_SIGN) or "\n" in piece or re.search(r"[^\W\d_²][.,;:!?]", piece) for piece in pieces)
        self.memo: dict[str, tuple | None] = {}

    def _word(self, word: str) -> tuple[int, int, bytes, str] | None:
        """Numbers of tokens, links and groups of a part of a text; None if the tokens' bytes differ from it."""
        one = self.first.encode(word, add_special_tokens=False).ids
        # The model puts a space before what it encodes.  Parts without one go behind a line end, and both are left out.
        two = self.second.encode(word[1:]) if word.startswith(" ") else self.second.encode("\n" + word)[2:]
        own, other = [self.first_bytes[i] for i in one], [self.second_bytes[i] for i in two]
        if not b"".join(own) == b"".join(other) == word.encode():
            return None
        links, groups, i, j = [], [], 0, 0
        while i < len(one):
            a, b, ahead = i, j, len(own[i]) - len(other[j])
            while ahead:
                if ahead < 0:
                    i += 1
                    ahead += len(own[i])
                else:
                    j += 1
                    ahead -= len(other[j])
            i, j = i + 1, j + 1
            links.append(one[i - 1] * len(self.second_bytes) + two[j - 1])
            groups.append(f"{','.join(map(str, one[a:i]))}|{','.join(map(str, two[b:j]))}")
        return len(one), len(two), np.array(links, "<i8").tobytes(), ";".join(groups)

    def _known(self, word: str) -> tuple | None:
        if word not in self.memo:
            if len(word) > _MEMO_LENGTH:
                return self._word(word)
            if len(self.memo) >= _MEMO_WORDS:
                self.memo.clear()
            self.memo[word] = self._word(word)
        return self.memo[word]

    def align(self, text: str) -> tuple[int, int, bytes, str]:
        """Numbers of tokens of both, links as ``first id * size of the second vocabulary + second id``, and groups as text.

        Nothing where the text is empty or one of the tokenizers doesn't keep its bytes.
        """
        if not text or _SPACE_SIGN in text:
            return 0, 0, b"", ""
        words = [self._known(word) for word in (_BORDER.split(" " + text) if self.by_word else [" " + text])]
        if None in words:
            return 0, 0, b"", ""
        one, two, links, groups = zip(*words)
        return sum(one), sum(two), b"".join(links), ";".join(groups)


@lru_cache(maxsize=2)
def aligner(first: str, second: str) -> Aligner:
    """The aligner of this process, loaded once."""
    return Aligner(first, second)


def pair_counts(aligned: DataFrame, most: int = 2_000_000) -> DataFrame:
    """How often each pair of ids is linked in the corpus: ``pair``, ``n``."""
    def count(batches: Iterator[pa.RecordBatch]):
        links, copies, held = [], [], 0

        def counted():
            pairs, place = np.unique(np.concatenate(links), return_inverse=True)
            n = np.bincount(place, np.repeat(copies, [len(x) for x in links])).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

        for batch in batches:
            for own, n in zip(batch["links"], batch["copies"].to_pylist()):
                links.append(np.frombuffer(own.as_buffer(), "<i8"))
                copies.append(n)
                held += len(links[-1])
                if held >= most:
                    yield counted()
                    links, copies, held = [], [], 0
        if links:
            yield counted()

    return aligned.select("links", "copies").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def align_tokens(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Token alignment of each text, one row for each row of ``docs``, with its ``doc_id``.

    ``n_a`` and ``n_b`` count the tokens of the two tokenizers, ``n_groups`` the groups and ``n_links`` the
    links.  ``n_best`` counts links whose pair is the most frequent one of its second id in the corpus, ties
    included, and ``count_sum`` adds up the corpus counts of all links.  ``groups`` is the digest of the groups,
    written as ``a1,a2|b1;a3|b2,b3``.  Numbers are 0 and the digest is empty for texts that are null or
    empty, and where a tokenizer doesn't keep the bytes of a text.  Repeated rows give a row each.

    Two tokens that end together share their last bytes, so the number of different pairs is bounded by
    the total length of both vocabularies.  The table of pairs is sent to all tasks for this reason.
    """
    def align(batches: Iterator[pa.RecordBatch]):
        own = aligner(first, second)
        for batch in batches:
            one, two, links, groups = zip(*map(own.align, texts_of(batch["text"]))) if len(batch) else ((),) * 4
            digests = [hashlib.sha256(x.encode()).hexdigest() if x else "" for x in groups]
            yield pa.RecordBatch.from_arrays(
                [batch["content"], batch["copies"], pa.array(one, pa.int64()), pa.array(two, pa.int64()), pa.array(links, pa.binary()), pa.array(digests, pa.string())],
                ["content", "copies", "n_a", "n_b", "links", "groups"])

    content = F.unhex(F.sha2("text", 256))
    distinct = docs.where("text is not null").groupBy("text").agg(F.count("*").alias("copies")).select(content.alias("content"), "text", "copies")
    aligned = staged(distinct.mapInArrow(align, "content binary, copies long, n_a long, n_b long, links binary, groups string"), "aligned-texts")

    counts = pair_counts(aligned).orderBy("pair").toArrow()
    pairs, n = counts["pair"].to_numpy(), counts["n"].to_numpy()
    target = pairs % aligner(first, second).second.vocab_size()
    most = np.zeros(target.max(initial=0) + 1, np.int64)
    np.maximum.at(most, target, n)
    table = docs.sparkSession.sparkContext.broadcast((pairs, n, n == most[target]))

    def measure(batches: Iterator[pa.RecordBatch]):
        known, often, best = table.value
        for batch in batches:
            links = [np.frombuffer(x.as_buffer(), "<i8") for x in batch["links"]]
            size = np.array([len(x) for x in links], np.int64)
            at = np.searchsorted(known, np.concatenate([*links, np.empty(0, np.int64)]))
            ends = np.cumsum(size)
            sums = [np.diff(np.concatenate([[0], np.cumsum(x[at])])[np.concatenate([[0], ends])]) for x in (best.astype(np.int64), often)]
            yield pa.RecordBatch.from_arrays([batch["content"], batch["n_a"], batch["n_b"], pa.array(size), pa.array(size), *map(pa.array, sums), batch["groups"]], names)

    names = ["content", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    measures = aligned.mapInArrow(measure, ", ".join(f"{name} {dict(content='binary', groups='string').get(name, 'long')}" for name in names))
    return docs.select("doc_id", content.alias("content")).join(measures, "content", "left").select(
        "doc_id", *[F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in names[1:-1]], F.coalesce("groups", F.lit("")).alias("groups"))
