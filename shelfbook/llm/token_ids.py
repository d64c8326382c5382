"""Token ids of whole texts by a public tokenizer file, encoding each distinct word once.

Both kinds of tokenizer used here never join text across the start of a run of
white space, so a text may be cut there and its pieces encoded alone.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfbook.llm.shingles import chunk_hashes, text_slices

#: Distinct pieces that a worker holds twice at most: the latest ones, and those before them.
REMEMBERED = 500_000
#: Letters that lower-casing and composing leave as one letter each.
LETTERS = "".join(filter(str.isalpha, map(chr, [*range(65, 123), *range(192, 256)])))
#: Marks that never belong to the word before them; an apostrophe may.
MARKS = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum() and c != "'")
_PLAIN_WORD = re.compile(f"( ?[{LETTERS}]+)([{re.escape(MARKS)}]?)")

_encoders: dict[str, WordEncoder] = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts as the tokenizer would, keeping the ids of pieces seen before."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[int, bytes] = {}
        self.older: dict[int, bytes] = {}
        self.model = self.tokenizer.model
        #: Strings with an id of their own wherever they stand in a text.
        self.added = {token.content: i for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        if any(x.normalized or x.single_word or x.lstrip or x.rstrip
               for x in self.tokenizer.get_added_tokens_decoder().values()):
            raise ValueError(f"{path} has added tokens that are not matched as they are written")
        self.added_pattern = "|".join(re.escape(x) for x in sorted(self.added, key=len, reverse=True))
        # How the model spells each letter, and the space before a word.
        self.spelling = {ord(c): "".join(self._words(c)) for c in LETTERS}
        self.spelling[ord(" ")] = self._words(" a")[0].removesuffix(self.spelling[ord("a")])
        self.marks = {c: self._ids(self._words(c)) for c in MARKS} | {"": b""}

    def _words(self, piece: str) -> list[str]:
        """The words that the model gets to see of a piece."""
        if self.tokenizer.normalizer:
            piece = self.tokenizer.normalizer.normalize_str(piece)
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(piece)]

    def _ids(self, words: list[str]) -> bytes:
        return array("I", [token.id for word in words for token in self.model.tokenize(word)]).tobytes()

    def _encode_piece(self, piece: str) -> bytes:
        """What `Tokenizer.encode` does to a piece in which no string is a special token.

        Most pieces are one word of plain letters, which needs no search for words.
        """
        plain = _PLAIN_WORD.fullmatch(piece)
        if plain:
            return self._ids([plain[1].translate(self.spelling)]) + self.marks[plain[2]]
        return self._ids(self._words(piece))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text as uint32; none for a null or empty text."""
        marked = np.zeros(len(texts), bool)
        for token in self.added:
            marked |= pc.match_substring(texts, token).fill_null(False).to_numpy(zero_copy_only=False)
        begin = 0
        for at in np.flatnonzero(marked).tolist():
            yield from self._encode_plain(texts.slice(begin, at - begin))
            yield self._encode_marked(texts[at].as_py())
            begin = at + 1
        yield from self._encode_plain(texts.slice(begin))

    def _encode_marked(self, text: str) -> np.ndarray:
        """The ids of a text with added tokens; what stands between them is encoded as texts of their own."""
        pieces = re.split(f"({self.added_pattern})", text)
        ids = list(self._encode_plain(pa.array(pieces[::2], pa.large_string())))
        own = [np.array([self.added[token]], np.uint32) for token in pieces[1::2]]
        return np.concatenate([x for pair in zip(ids, [*own, np.empty(0, np.uint32)], strict=True) for x in pair])

    def _encode_plain(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of texts without added tokens."""
        for _, data, offsets in text_slices(texts):
            hashes, begins, ends, at = chunk_hashes(data, offsets)
            distinct = np.sort(hashes)
            distinct = distinct[np.concatenate(([True], distinct[1:] != distinct[:-1]))] if len(distinct) else distinct
            which = np.searchsorted(distinct, hashes)
            where = np.empty(len(distinct), np.int64)
            where[which] = np.arange(len(hashes))
            if len(self.known) > REMEMBERED:
                self.known, self.older = {}, self.known
            keys = distinct.tolist()
            parts = list(map(self.known.get, keys))
            for i in [i for i, ids in enumerate(parts) if ids is None]:
                ids = self.older.get(keys[i])
                if ids is None:
                    ids = self._encode_piece(data[begins[where[i]]:ends[where[i]]].tobytes().decode("utf-8", "replace"))
                self.known[keys[i]] = parts[i] = ids
            pool = np.frombuffer(b"".join(parts), np.uint32)
            size = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
            start, n = np.cumsum(size) - size, size[which]
            out = np.concatenate(([0], np.cumsum(n)))
            ids = pool[np.repeat(start[which] - out[:-1], n) + np.arange(out[-1])]
            for begin, end in zip(out[at[:-1]], out[at[1:]], strict=True):
                yield ids[begin:end]


def encoder(path: str) -> WordEncoder:
    """This worker's encoder for a tokenizer file; it outlives a task."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
