"""Exact SentencePiece encoding of merge-type (BPE) models by backtracking, and decoding.

Merging the best pair of neighbours again and again gives one of many ways to cut a text into known
pieces: the one in which every two neighbours, merged anew from their characters, come out as the
same two pieces. That way is found from left to right. An Aho-Corasick automaton lists the known
pieces at each position; the longest that is compatible with the piece before it is taken. Where none
is, the position is marked as failed and the piece before it gives way to a shorter one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.tokens import tokenizer_path
from panelspark.session import ship_package
from panelspark.sources.tables import read_table

SPACE = "▁"


class MergeEncoder:
    """Encodes texts with a model file whose text preparation only marks spaces."""

    def __init__(self, path: str, remember: int = 500_000):
        """``remember``: words kept with their ids; beyond that, the memory starts anew."""
        import sentencepiece

        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        if any(model.normalize(x) != SPACE + x.replace(" ", SPACE) for x in (" A  ﬁé\n", "éＡ x ")):
            raise ValueError("the model changes texts beyond marking their spaces")
        normal = [i for i in range(model.get_piece_size())
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.ids = {model.id_to_piece(i): i for i in normal}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.letters = set().union(*self.ids)
        self.remember, self.known, self.fits = remember, {}, {}
        self.automaton = ahocorasick.Automaton()
        usable = {p for p in self.letters.union(self.ids) if self.merge(p) == [p]}  # others never come out of merges
        for piece in usable:
            self.automaton.add_word(piece, (len(piece) - 1, piece))
        self.automaton.make_automaton()
        # The next shorter piece with which each one begins.
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in usable), None) for p in usable}
        self.words = re.compile(self._word_pattern())

    def _word_pattern(self) -> str:
        """A pattern of stretches that can be encoded apart, as no piece reaches over their ends."""
        if "\n" in self.letters or any(SPACE in p.lstrip(SPACE) for p in self.ids):
            return "(?s).+"
        # Signs that no piece has right after a letter or digit.
        joined = {b for p in self.ids for a, b in zip(p, p[1:]) if a.isalnum()}
        signs = "".join(c for c in "!#$%&*+,.:;=?|" if c not in joined)
        return (f"{SPACE}*[0-9A-Za-zÀ-ÖØ-öø-ÿ]+(?=[{re.escape(signs)}])|" if signs else "") + \
            f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n"

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text by merging the best neighbours, leftmost first."""
        parts, scores = list(text), self.scores
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging leaves the two pieces side by side as they are."""
        pair = (left, right)
        found = self.fits.get(pair)
        if found is None:
            if len(self.fits) > self.remember:
                self.fits.clear()
            found = self.fits[pair] = self.merge(left + right) == [left, right]
        return found

    def _cut(self, text: str) -> list[str]:
        """The pieces of a text that holds only characters of the model."""
        longest = {end - more: piece for end, (more, piece) in self.automaton.iter(text)}
        pieces: list[str] = []
        failed, at, piece = 0, 0, longest[0]
        while True:
            end = at + len(piece)
            if not failed >> end & 1 and (not pieces or self.compatible(pieces[-1], piece)):
                pieces.append(piece)
                if end == len(text):
                    return pieces
                at, piece = end, longest[end]
                continue
            piece = self.shorter[piece]
            while piece is None:
                failed |= 1 << at
                piece = pieces.pop()
                at -= len(piece)
                piece = self.shorter[piece]

    def _word(self, word: str) -> list[int]:
        """The ids of a word; characters that the model lacks become their UTF-8 bytes."""
        out: list[int] = []
        for known, part in _stretches(word, self.letters):
            for piece in self._cut(part) if known else part:
                number = self.ids.get(piece)
                out += [number] if number is not None else self._bytes(piece)
        return out

    def _bytes(self, text: str) -> list[int]:
        ids = [self.model.piece_to_id(f"<0x{b:02X}>") for b in text.encode("utf-8", "replace")]
        unknown = self.model.unk_id()
        return [unknown] if unknown in ids else ids

    def encode(self, text: str) -> list[int]:
        """The ids that the library's encode gives, without begin and end ids."""
        if not text:
            return []
        words, known = self.words.findall(SPACE + text.replace(" ", SPACE)), self.known
        try:
            return list(chain.from_iterable(map(known.__getitem__, words)))
        except KeyError:
            if len(known) > self.remember:
                known.clear()
            for word in words:
                if word not in known:
                    known[word] = self._word(word)
            return list(chain.from_iterable(map(known.__getitem__, words)))


def _stretches(word: str, letters: set[str]) -> Iterator[tuple[bool, str]]:
    """The word in stretches of characters that are all in ``letters`` or all not."""
    if letters.issuperset(word):
        yield True, word
        return
    start = 0
    for i in range(1, len(word) + 1):
        if i == len(word) or (word[i] in letters) != (word[start] in letters):
            yield word[start] in letters, word[start:i]
            start = i


@lru_cache(maxsize=2)
def merge_encoder(path: str) -> MergeEncoder:
    """This process's encoder of a model file."""
    return MergeEncoder(path)


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids, decoded) for every row of ``docs``: its text's ids, and the text they give back.

    A null text is an empty one. Repeated rows and null doc_ids stay as they are.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = merge_encoder(model)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                ids = [encoder.encode(t or "") for t in part["text"]]
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "ids": ids,
                                    "decoded": [encoder.model.decode(x) for x in ids]})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        run, "doc_id long, ids array<int>, decoded string")


def encoding_digest(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) for every row of ``docs``."""
    ship_package(docs.sparkSession)
    digest = lambda text: hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = merge_encoder(model)
        names = [str(i) for i in range(encoder.model.get_piece_size())]
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = encoder.encode(text or "")
                rows.append((len(ids), digest(",".join(map(names.__getitem__, ids))), digest(encoder.model.decode(ids))))
            yield pd.concat([batch[["doc_id"]], pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"],
                                                             index=batch.index)], axis=1)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded into pieces and decoded again, as digests."""
    return encoding_digest(read_table(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))
