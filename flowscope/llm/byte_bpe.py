"""Byte-level BPE encoding and decoding with a public rank file.

Bytes map to the Latin-1 character of the same number, so that one
Aho-Corasick trie over the vocabulary finds the longest token at a position.
A piece is encoded from left to right by longest tokens.  Where a token could
not stand next to the one before it in any merge result, the search backs up
to a shorter token.  Whether two tokens may be neighbours is decided by undoing
their merges, and remembered.  The result equals merging by rank, in time
linear in the text.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark.sql import DataFrame

from flowscope.llm.storage import tune_batches
from flowscope.llm.word_hashes import slices
from flowscope.llm.worker_memory import held

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Words whose ids a Python worker remembers, and the longest such word; others are encoded each time.
REMEMBERED, REMEMBERED_CHARS = 500_000, 64
# A text may be cut before each single space that stands between other characters.
_OTHER_SPACING = re.compile(r"\s | \s| \Z|\0")
NEVER = 1 << 62


class BytePairEncoder:
    """Encodes text as a rank vocabulary (token bytes to rank) prescribes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.trie = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in ranks.items():
            self.trie.add_word(token.decode("latin-1"), rank)
        self.trie.make_automaton()
        self.pieces = regex.compile(SPLIT)
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.shorter: dict[int, int | None] = {}
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}  # a word's ids as 32-bit numbers

    def _longest_token(self, text: str) -> int | None:
        """The longest token that ``text`` starts with."""
        size = self.trie.longest_prefix(text)
        while size and not self.trie.exists(text[:size]):
            size -= 1
        return self.trie.get(text[:size]) if size else None

    def _shorter(self, token: int) -> int | None:
        """The longest token that is a proper prefix of ``token``."""
        if token not in self.shorter:
            self.shorter[token] = self._longest_token(self.tokens[token][:-1].decode("latin-1"))
        return self.shorter[token]

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens that merge into ``token``; None for one that no merge makes."""
        if token not in self.halves:
            whole, found, left = self.tokens[token], None, self._shorter(token)
            while left is not None and found is None:
                right = self.ranks.get(whole[len(self.tokens[left]):])
                if right is not None and max(left, right) < token and self._fit(left, right, token):
                    found = (left, right)
                left = self._shorter(left)
            self.halves[token] = found
        return self.halves[token]

    def _fit(self, left: int, right: int, before: int = NEVER) -> bool:
        """Whether merges of ranks under ``before`` can leave the two tokens side by side.

        The pair is taken apart merge by merge, latest first.  At each step
        the two tokens at the border must not have had an earlier merge
        with each other than the merge that used one of them.
        """
        while True:
            across = self.ranks.get(self.tokens[left] + self.tokens[right])
            if across is not None and across < before:
                return False
            made_left, made_right = self._halves(left), self._halves(right)
            if made_left and (left > right or not made_right):
                # Of equal merges the left one comes first, so a tie goes to the border pair.
                before, left = left, made_left[1]
            elif made_right:
                before, right = right + 1, made_right[0]
            else:
                return True

    def _neighbours(self, left: int, right: int) -> bool:
        known = self.neighbours.get((left, right))
        if known is None:
            if len(self.neighbours) >= REMEMBERED:
                self.neighbours.clear()
            known = self.neighbours[left, right] = self._fit(left, right)
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece of the split pattern."""
        if (whole := self.ranks.get(piece)) is not None:
            return [whole]
        text, known = piece.decode("latin-1"), self.neighbours
        out = [token for _, token in self.trie.iter_long(text)]
        for pair in zip(out, out[1:]):
            if not known.get(pair):
                break
        else:
            return out
        return self._search(text)

    def _search(self, text: str) -> list[int]:
        """Longest tokens first, backing up where neighbours do not fit."""
        out, at, dead = [], 0, set()
        token = self._longest_token(text[:self.longest])
        while at < len(text):
            while token is not None:
                end = at + len(self.tokens[token])
                if end not in dead and (not out or self._neighbours(out[-1], token)):
                    break
                token = self._shorter(token)
            if token is None:
                # Nothing fits after the last token: no encoding has a border here.
                if not out:
                    raise ValueError("the vocabulary lacks single bytes")
                dead.add(at)
                token = out.pop()
                at -= len(self.tokens[token])
            else:
                out.append(token)
                at = end
                token = self._longest_token(text[at:at + self.longest])
        return out

    def _encode_word(self, word: str) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            pieces = self.pieces.findall(word)
            if len(pieces) > 1:
                ids = b"".join(map(self._encode_word, pieces))
            else:
                ids = array("i", self.encode_piece(word.encode())).tobytes()
            if len(word) <= REMEMBERED_CHARS:
                if len(self.words) >= REMEMBERED:
                    self.words.clear()
                self.words[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text."""
        if _OTHER_SPACING.search(text):
            parts = self.pieces.findall(text)
        else:
            parts = text.replace(" ", "\0 ").split("\0") if text else []
        found = list(map(self.words.get, parts))
        if None in found:
            found = [self._encode_word(part) if ids is None else ids for part, ids in zip(parts, found)]
        return np.frombuffer(b"".join(found), dtype=np.int32)


def read_vocabulary(path: str) -> bytes:
    """The content of a rank file, a small file of fixed size, from any storage."""
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_stream(name) as file:
        return file.read()


def parse_ranks(vocabulary: bytes) -> dict[bytes, int]:
    lines = (line.split() for line in vocabulary.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _encoder(vocabulary: bytes) -> BytePairEncoder:
    """One encoder per Python worker, kept from task to task."""
    return held(("encoder", vocabulary), lambda: BytePairEncoder(parse_ranks(vocabulary)))


def _token_table(vocabulary: bytes) -> pa.Array:
    """The bytes of each token id; null where the vocabulary has no such id."""
    tokens = {rank: token for token, rank in parse_ranks(vocabulary).items()}
    return pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.large_binary())


def encode(documents: DataFrame, vocabulary: bytes) -> DataFrame:
    """Token ids of every text: ``doc_id`` and ``ids``, one row per input row.

    A null or empty text has no ids.  Special tokens do not exist: their
    names in a text are ordinary text.  Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        for batch in batches:
            for part in slices(batch):
                ids = [encoder.encode(text or "") for text in part.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.record_batch([part.column("doc_id"), pa.ListArray.from_arrays(ends, np.concatenate(ids))],
                                      names=["doc_id", "ids"])

    tune_batches(documents.sparkSession)
    return (documents.selectExpr("cast(doc_id as long) as doc_id", "text")
            .mapInArrow(run, "doc_id long, ids array<int>"))


def decode(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes that the column ``ids`` stands for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Without the encoder, which takes far more memory.
        table = held(("tokens", vocabulary), lambda: _token_table(vocabulary))
        for batch in batches:
            for part in slices(batch):
                ids = part.column("ids").fill_null([])
                taken = table.take(ids.flatten())
                first = ids.offsets.to_numpy() - ids.offsets[0].as_py()
                bounds = np.frombuffer(taken.buffers()[1], dtype=np.int64)[:len(taken) + 1] if len(taken) else np.zeros(1, np.int64)
                joined = pa.Array.from_buffers(pa.large_binary(), len(ids), [
                    None, pa.py_buffer(bounds[first].copy()), taken.buffers()[2]])
                yield part.append_column("decoded", joined.cast(pa.binary()))

    tune_batches(encoded.sparkSession)
    fields = encoded.schema.simpleString()[7:-1]
    return encoded.mapInArrow(run, f"{encoded.schema.toDDL()}, decoded binary" if fields else "decoded binary")
