"""Fast encoding with word-level tokenizers, one copy per Python worker.

Encoding a word anew at each of its uses is what makes a tokenizer slow. For a tokenizer that drops
white space, the ids of a text are those of its words one after another. ``WordEncoder`` therefore
lets Arrow find the distinct words of a batch, asks the library only for those that it has not met
before, and lays the ids out by index.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A letter or digit, then other signs up to the word's end: the tokenizers always split there. The
# apostrophe is left out, as it may join with letters.
_TAIL = "([0-9A-Za-zÀ-ÖØ-öø-ÿ])([!-&(-/:-@\\[-`{-~]+)([ \\t\\n\\r]|$)"
BATCH_CHARS = 2_000_000


class WordEncoder:
    """The ids of texts under a tokenizers file that drops white space and splits words from signs."""

    def __init__(self, path: str, remember: int = 400_000):
        """``remember``: words kept in memory; beyond that, the memory starts anew."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.remember, self.known = remember, {}
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def _library(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if w.isalpha()] if self.ends.any() else []
        if plain:  # one call for all; only a word's last token has the end-of-word mark
            ids = self._library([" ".join(plain)])[0]
            cuts = np.flatnonzero(self.ends[ids]) + 1
            if len(cuts) == len(plain):
                raw, cuts = ids.tobytes(), (cuts * 4).tolist()
                self.known.update(zip(plain, (raw[a:b] for a, b in zip([0, *cuts], cuts))))
        rest = [w for w in words if w not in self.known]
        self.known.update(zip(rest, (x.tobytes() for x in self._library(rest))))

    def _block(self, texts: list[str]) -> list[np.ndarray]:
        column = pa.array(texts, pa.large_string())
        if not pc.any(pc.match_substring(column, "<|")).as_py():  # may begin a special token
            column = pc.replace_substring_regex(column, _TAIL, "\\1 \\2\\3")
        words = pc.ascii_split_whitespace(column)
        distinct = words.flatten().dictionary_encode()
        names, index = distinct.dictionary.to_pylist(), distinct.indices.to_numpy()
        if len(self.known) > self.remember:
            self.known.clear()
        new = [w for w in names if w not in self.known]
        if new:
            self._learn(new)
        found = [self.known[w] for w in names]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        first = np.cumsum(sizes) - sizes
        counts = sizes[index]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = np.frombuffer(b"".join(found), "<u4")[
            np.repeat(first[index] - ends[:-1], counts) + np.arange(ends[-1])]
        cuts = ends[words.offsets.to_numpy() - words.offsets[0].as_py()]
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as the library gives them without special tokens."""
        out: list[np.ndarray] = []
        at = size = 0
        for to, text in enumerate(texts, 1):
            size += len(text)
            if size >= BATCH_CHARS or to == len(texts):
                out += self._block(texts[at:to])
                at, size = to, 0
        return out


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """This process's encoder of a tokenizer file."""
    return WordEncoder(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
