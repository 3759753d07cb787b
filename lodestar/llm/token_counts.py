"""Count the tokens of texts under a unigram tokenizer without making the tokens.

An Aho-Corasick automaton finds every piece of the vocabulary in a word; a
Viterbi pass keeps only the best score and its number of pieces for each place.
No piece goes on behind the end of a word, so words are counted apart and the
counts of words seen before are reused.
"""

from __future__ import annotations

import functools
import math
import os
import re

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECES_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: How far a character without a piece scores below the worst piece.
UNKNOWN_PENALTY = 10.0
#: Words whose counts a task remembers at a time.
REMEMBERED = 400_000


def ranked_pieces(path: str) -> list[tuple[str, float]]:
    """The text pieces of a sentencepiece model with unigram scores.

    The scores in a merge model only rank its pieces, so each gets the log
    probability that Zipf's law gives its rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    ids = sorted((i for i in range(model.get_piece_size()) if not special(i)), key=lambda i: (-model.get_score(i), i))
    total = math.log(sum(1 / rank for rank in range(1, len(ids) + 1)))
    return [(model.id_to_piece(i), -math.log(rank) - total) for rank, i in enumerate(ids, 1)]


class UnigramCounter:
    """Number of pieces in the best segmentation of a text.

    The rules are those of common unigram tokenizers: spaces become ``SPACE``,
    one more goes in front, of equally good segmentations the one that reaches
    a place with the longer piece wins, and a character without a piece counts
    one token for each of its UTF-8 bytes.
    """

    def __init__(self, pieces: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {piece for piece, _ in pieces if len(piece) == 1}
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        inner = {c for piece, _ in pieces if len(piece) > 1 for c in piece}
        apart = "" if "\n" in inner else "\n"
        across = any(SPACE in piece.lstrip(SPACE) for piece, _ in pieces)
        self.words = re.compile(".+" if across else f"{SPACE}*[^{SPACE}{apart}]+|{SPACE}+|\n", re.S)
        self.known: dict[str, int] = {}

    def word(self, text: str) -> int:
        """Pieces in the best segmentation of ``text``, taken as it is."""
        best, pieces = [0.0] + [-math.inf] * len(text), [0] * (len(text) + 1)
        matches = self.automaton.iter(text)
        if not self.single.issuperset(text):
            matches = self._with_unknown(text)
        for end, (length, score) in matches:
            start = end + 1 - abs(length)
            total = best[start] + score
            if total > best[end + 1]:
                best[end + 1] = total
                pieces[end + 1] = pieces[start] + (1 if length > 0 else len(text[end].encode()))
        return pieces[-1]

    def _with_unknown(self, text: str):
        """Matches by their end, and behind them a single unknown character (length -1) where it has no piece."""
        found: list[list] = [[] for _ in text]
        for end, match in self.automaton.iter(text):
            found[end].append(match)
        for end, character in enumerate(text):
            for match in found[end]:
                yield end, match
            if character not in self.single:
                yield end, (-1, self.unknown)

    def __call__(self, text: str | None) -> int:
        if not text:
            return 0
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known, total = self.known, 0
        for word in self.words.findall(SPACE + text.replace(" ", SPACE)):
            count = known.get(word)
            if count is None:
                count = self.word(word)
                if len(word) < 50:
                    known[word] = count
            total += count
        return total


@functools.cache
def counter(path: str) -> UnigramCounter:
    """The counter over the pieces of the model at ``path``, built once in a Python worker."""
    return UnigramCounter(ranked_pieces(path))


def token_count(text: str | Column, tokenizer_dir: str | None = None) -> Column:
    """Number of unigram tokens of a text column; a null or empty text has none.

    ``tokenizer_dir`` holds the model file and defaults to the environment
    variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECES_FILE)

    def run(texts: pd.Series) -> pd.Series:
        return texts.map(counter(path)).astype("int64")

    return F.pandas_udf(run, "bigint")(text)


def counted_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row of ``docs``."""
    return docs.select("doc_id", token_count("text", tokenizer_dir).alias("n_tokens"))
