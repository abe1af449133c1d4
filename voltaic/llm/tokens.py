"""Token ids of whole texts with a public tokenizer, word by word where that is exact.

Some tokenizers drop white space, ignore case and never join ids across a space. Their ids for
a text are the ids of its words in order, so each distinct word is encoded once per worker.
Others encode every text as a whole.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Letters (ASCII and Latin-1), then ASCII punctuation other than an apostrophe.
_PLAIN = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-&(-/:-@\[-`{-~]*)$"
_LETTERS = [chr(c) for c in (*range(0x61, 0x7B), *range(0xDF, 0xF7), *range(0xF8, 0x100))]
#: Word stems a worker remembers, about 150 bytes each; beyond that it starts afresh.
MAX_STEMS = 1_000_000
SLICE_BYTES = 8 << 20


def default_tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes arrays of texts to token ids, without special tokens; null texts count as empty."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._forget()
        self._bytes = self._letter_pieces()
        probe = "Été-on, the DOG's <b> Naïve!! a1b2"
        self._by_word = self._bytes is not None and self._whole([probe])[0] == self._encode_words(pa.array([probe]))[0].tolist()

    def _forget(self):
        self._known: dict[str, int] = {}
        self._starts, self._lengths, self._pool = array("q"), array("q"), array("I")

    def _letter_pieces(self) -> dict | None:
        """What the tokenizer's model sees for each letter, or None if that depends on its place."""
        split = self._tokenizer.pre_tokenizer
        if split is None:
            return None
        pieces = {ord(c): split.pre_tokenize_str(c)[0][0] for c in _LETTERS}
        word = "".join(_LETTERS)
        return pieces if [p for p, _ in split.pre_tokenize_str(word)] == [word.translate(pieces)] else None

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _places(self, pieces: pa.Array, plain: bool) -> np.ndarray:
        """Where the ids of each piece stand among all remembered ids; `plain` pieces are letters only."""
        coded = pieces.dictionary_encode()
        places = np.empty(len(coded.dictionary), np.int64)
        for i, piece in enumerate(coded.dictionary.to_pylist()):
            at = self._known.get(piece)
            if at is None:
                ids = [t.id for t in self._tokenizer.model.tokenize(piece.translate(self._bytes))] if plain else self._whole([piece])[0]
                at = self._known[piece] = len(self._starts)
                self._starts.append(len(self._pool))
                self._lengths.append(len(ids))
                self._pool.extend(ids)
            places[i] = at
        return places[coded.indices.to_numpy(zero_copy_only=False)]

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._known) > MAX_STEMS:
            self._forget()
        split = pc.ascii_split_whitespace(texts)
        per_text = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary
        parts = pc.extract_regex(words, _PLAIN)
        odd = parts.is_null().to_numpy(zero_copy_only=False)
        letters, marks = pc.struct_field(parts, 0), pc.struct_field(parts, 1)
        # Each word is two pieces: letters and marks, or the whole word and nothing.
        places = np.empty((len(words), 2), np.int64)
        places[~odd, 0] = self._places(pc.utf8_lower(letters.filter(pa.array(~odd))), plain=True)
        places[~odd, 1] = self._places(marks.filter(pa.array(~odd)), plain=False)
        places[odd, 0] = self._places(words.filter(pa.array(odd)), plain=False)
        places[odd, 1] = self._places(pa.array([""]), plain=False)[0]
        place = places[coded.indices.to_numpy(zero_copy_only=False)].ravel()
        lengths = np.array(self._lengths)[place]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        source = np.repeat(np.array(self._starts)[place] - (ends - lengths), lengths) + np.arange(total)
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], 2 * np.cumsum(per_text)])]
        return np.array(self._pool, np.uint32)[source], np.diff(bounds)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row (uint32), and how many each text has."""
        texts = texts.fill_null("")
        if self._by_word:
            return self._encode_words(texts)
        ids = self._whole(texts.to_pylist())
        return np.array([i for t in ids for i in t], np.uint32), np.array([len(t) for t in ids], np.int64)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per worker process and tokenizer file."""
    return Encoder(path)


def slices(batch: pa.RecordBatch, text: str = "text"):
    """Cut a batch into runs of rows of a few megabytes of text, at least one row each."""
    sizes = np.cumsum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    start = 0
    while start < len(batch):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, "right")))
        yield batch.slice(start, end - start)
        start = end


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Put `end_id` after each document."""
    return np.insert(ids, np.cumsum(counts), end_id).astype(np.uint32, copy=False), counts + 1
