"""Token ids of texts, with each distinct word of a batch encoded once."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words whose ids a task keeps between batches; the words seen first stay.
CACHED_WORDS = 500_000
#: Signs that the tokenizer always parts from the letters before them.
SIGNS = ",.;:!?|#$%&*()"


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and so never joins words.

    For such a tokenizer the ids of a text are those of its words in a row.  Arrow splits
    the texts of a batch and finds their distinct words; only words not met before go to
    the tokenizers library.  ``literal`` treats the strings of special tokens inside texts
    as ordinary text.
    """

    def __init__(self, path: str, literal: bool = False) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = literal
        suffix = json.loads(self.tokenizer.to_str())["model"]["end_of_word_suffix"]
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _encode_parts(self, parts: list[str]) -> dict[str, bytes]:
        """Ids of strings without white space as little-endian unsigned 32-bit integers."""
        found = {}
        letters = [p for p in parts if p.isalpha()]
        for at in range(0, len(letters), 1024):
            some = letters[at : at + 1024]
            ids = self._ids(" ".join(some))
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            if len(ends) == len(some):  # each was one word to the tokenizer, so the ids can be told apart
                raw = ids.tobytes()
                found.update((p, raw[a:b]) for p, a, b in zip(some, [0, *ends], ends, strict=False))
        found.update((p, self._ids(p).tobytes()) for p in parts if p not in found)
        return found

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words; letters and the signs after them are looked up or encoded apart."""
        known, split = self.known, {}
        for word in words:
            core = word.rstrip(SIGNS)
            split[word] = (core.lower() if core.isascii() else core, word[len(core) :]) if core.isalpha() else (word, "")
        new = self._encode_parts(list({p for pair in split.values() for p in pair if p and p not in known}))
        new[""] = b""
        look = lambda part: new[part] if part in new else known[part]
        return new | {word: look(core) + look(signs) for word, (core, signs) in split.items()}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a string column in a row, and where each row's ids end; NULL has none."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        coded = split.flatten().dictionary_encode()
        words, order = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        known = self.known
        ids = list(map(known.get, words))
        if missing := [w for w, value in zip(words, ids, strict=True) if value is None]:
            new = self._encode_words(missing)
            ids = [new[w] if value is None else value for w, value in zip(words, ids, strict=True)]
            room = CACHED_WORDS - len(known)
            known.update(new if len(new) <= room else list(new.items())[: max(0, room)])
        flat = np.frombuffer(b"".join(ids), "<u4")
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = np.cumsum(lengths) - lengths
        taken = lengths[order]
        ends = np.concatenate([[0], np.cumsum(taken)])
        at = np.repeat(starts[order] - ends[:-1], taken) + np.arange(ends[-1])
        return flat[at], ends[split.offsets.to_numpy()[1:] - split.offsets[0].as_py()]


@lru_cache(maxsize=2)
def word_encoder(path: str, literal: bool = False) -> WordEncoder:
    """The encoder that this process keeps, so that its words last from one task to the next."""
    return WordEncoder(path, literal)
