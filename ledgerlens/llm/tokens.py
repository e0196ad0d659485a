"""Token ids of texts, from a tokenizer that treats words separately."""

from __future__ import annotations

import os
import re
import threading
import time
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

UNUSED_SECONDS = 5.0  # after which a tokenizer is freed
_MARK = b"\x01"
# Latin letters, then ASCII marks. In small letters such a word needs no normalising.
_PLAIN = "^(?P<letters>[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)(?P<marks>[!-/:-@\\[-`{-~]*)$"
_SMALL = re.compile("[a-z\u00df-\u00f6\u00f8-\u00ff]+")


def word_tokenizer_path() -> str:
    """The word tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokenizer:
    """Encodes texts word by word and remembers the ids of words.

    Fits tokenizers that drop white space and never join what it separates. One that also turns letters
    small and tells them from punctuation learns most new words faster: their letters go straight
    to its vocabulary, once for all the marks that follow them. Other new
    words go to the tokenizer in one call, with a mark of known id between them.

    Each different word of `slice_bytes` of texts is looked up once. The memory has two halves of
    `cache_words` words. When one is full, the other is emptied and filled with the
    words that come up from then on, so frequent words stay.
    """

    def __init__(self, path: str, cache_words: int = 400_000, slice_bytes: int = 1 << 25):
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._limit, self._slice_bytes = cache_words, slice_bytes
        self._known: dict[bytes, bytes] = {}
        self._before: dict[bytes, bytes] = {}
        self.last_use = time.monotonic()
        (self._mark,) = self._tokenizer.encode(_MARK.decode(), add_special_tokens=False).ids
        # How the tokenizer writes the bytes of Latin-1 letters in its vocabulary.
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._spelling = {i: spell(chr(i))[0][0] for i in range(0x61, 0x100)}
        samples = {"abc": "", "d\u00e9j\u00e0": "...", "it": "',"}
        self._plain = all(self._encode((k.upper() + v).encode()).tobytes() == self._spelt([k])[0] + self._encode(v.encode()).tobytes()
                          for k, v in samples.items())

    def _encode(self, text: bytes) -> np.ndarray:
        (found,) = self._tokenizer.encode_batch_fast([text.decode("utf-8", "replace")], add_special_tokens=False)
        return np.array(found.ids, "<u4")

    def _spelt(self, words: list[str]) -> list[bytes]:
        """The ids of words of small letters."""
        ids, ends = [], [0]
        for w in " ".join(words).translate(self._spelling).split(" "):
            ids += [t.id for t in self._model.tokenize(w)]
            ends.append(4 * len(ids))
        data = np.array(ids, "<u4").tobytes()
        return [data[a:b] for a, b in zip(ends, ends[1:])]

    def _learn(self, words: list[bytes]) -> None:
        plain, rest = {}, []
        for w in words:
            letters = w.decode("utf-8", "replace")
            if self._plain and _SMALL.fullmatch(letters):
                plain[w] = letters
            elif _MARK in w:
                self._known[w] = self._encode(w).tobytes()
            else:
                rest.append(w)
        if plain:
            self._known.update(zip(plain, self._spelt(list(plain.values()))))
        if rest:
            ids = self._encode((b" " + _MARK + b" ").join(rest))
            ends = [*np.flatnonzero(ids == self._mark).tolist(), len(ids)]
            data, start = ids.tobytes(), 0
            for w, end in zip(rest, ends):
                self._known[w] = data[4 * start:4 * end]
                start = end + 1

    def _remembered(self, different: pa.StringArray) -> pa.ListArray:
        """The ids of different words, which are learnt if they are new."""
        words = different.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        if len(self._known) > self._limit:
            self._known, self._before = {}, self._known
        found = list(map(self._known.get, words))
        missing = [at for at, ids in enumerate(found) if ids is None]
        if missing:
            self._known.update([(words[at], self._before[words[at]]) for at in missing if words[at] in self._before])
            new = [words[at] for at in missing if words[at] not in self._before]
            if new:
                self._learn(new)
            for at in missing:
                found[at] = self._known[words[at]]
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<u4")))

    def _word_ids(self, words: pa.StringArray) -> pa.ListArray:
        """The ids of different words: those of the letters, then those of the marks."""
        if not self._plain:
            return self._remembered(words)
        parts = pc.extract_regex(words, _PLAIN)
        letters = pc.coalesce(pc.utf8_lower(pc.struct_field(parts, "letters")), words)
        marks = pc.fill_null(pc.struct_field(parts, "marks"), "")
        both = pa.concat_arrays([letters, marks]).dictionary_encode()
        order = both.indices.to_numpy().reshape(2, -1).T.ravel()
        ids = self._remembered(both.dictionary).take(pa.array(order))
        return pa.ListArray.from_arrays(ids.offsets[::2], ids.values)

    def encode(self, texts: pa.BinaryArray) -> Iterator[bytes]:
        """The ids of each UTF-8 text as little-endian unsigned 32-bit integers."""
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(texts):
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + self._slice_bytes, "right")))
            split = pc.ascii_split_whitespace(texts[start:end].cast(pa.string(), safe=False))
            words = split.flatten().dictionary_encode()
            ids = self._word_ids(words.dictionary).take(words.indices)
            edges = ids.offsets.to_numpy()[split.offsets.to_numpy() - split.offsets[0].as_py()].tolist()
            data = ids.values.to_numpy()
            for a, b in zip(edges, edges[1:]):
                self.last_use = time.monotonic()
                yield data[a:b].tobytes()
            start = end
            del split, words, ids, data
        pa.default_memory_pool().release_unused()

    def ids(self, text: bytes) -> bytes:
        """The ids of a single text, as `encode` gives them."""
        return next(self.encode(pa.array([text], pa.binary())))


_loaded: dict[tuple, WordTokenizer] = {}


def _free_when_unused(options: tuple) -> None:
    left = _loaded[options].last_use + UNUSED_SECONDS - time.monotonic()
    if left <= 0:
        del _loaded[options]
    else:
        timer = threading.Timer(left, _free_when_unused, [options])
        timer.daemon = True
        timer.start()


def load_tokenizer(*options: str | int) -> WordTokenizer:
    """One tokenizer with these options for each Python worker, with what it remembers.

    Workers outlive their tasks. One that gets no more texts frees the memory for whatever runs next.
    """
    tokenizer = _loaded.get(options)
    if tokenizer is None:
        tokenizer = _loaded[options] = WordTokenizer(*options)
        _free_when_unused(options)
    return tokenizer
