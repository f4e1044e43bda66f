"""Token counts of a unigram tokenizer, without building the tokens.

An Aho-Corasick automaton finds all vocabulary pieces in a text. Dynamic
programming keeps, for every position, the best score of a segmentation that
ends there and its number of pieces, which is all a count needs.

Pieces never hold a word mark after another character, so a text falls into
words that are segmented on their own, and counts of words seen before are
reused.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from dataclasses import dataclass

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, functions as F

from millrace.llm.texts import per_text

_MARK = "▁"
_MEMO_WORDS = 300_000
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramVocabulary:
    """Pieces with their scores, and how text is prepared.

    ``byte_fallback`` counts a character without a piece as its UTF-8 bytes;
    otherwise a run of such characters counts as one unknown piece.
    ``model`` is a serialized sentencepiece model, whose own rules then prepare
    texts: its character table, what becomes of extra white space, and where word
    marks stand. Without one, spaces become word marks, and ``mark_start`` puts one
    before the text.
    """

    scores: dict[str, float]
    byte_fallback: bool = True
    mark_start: bool = True
    model: bytes = b""

    def preparer(self) -> Callable[[str], str]:
        """A function from a text to the marked text that pieces are cut from."""
        if self.model:
            return sentencepiece.SentencePieceProcessor(model_proto=self.model).normalize
        start = _MARK if self.mark_start else ""
        return lambda text: start + text.replace(" ", _MARK)


def read_vocabulary(model_file: str) -> UnigramVocabulary:
    """Pieces, scores and text rules of a sentencepiece model file; special and byte pieces are left out."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    special = {n for n in ids if model.is_control(n) or model.is_unknown(n) or model.is_unused(n) or model.is_byte(n)}
    return UnigramVocabulary(
        {model.id_to_piece(n): model.get_score(n) for n in ids if n not in special},
        any(model.is_byte(n) for n in ids),
        model=model.serialized_model_proto(),
    )


def piece_counter(vocabulary: UnigramVocabulary) -> Callable[[str], int]:
    """A function from a whole text to its number of pieces.

    The segmentation with the highest sum of scores counts. Among equal sums,
    the one whose last piece is longest wins at every position, as a tokenizer
    decides that goes through the text from left to right and replaces a
    segmentation only by a strictly better one.
    """
    automaton = ahocorasick.Automaton()
    for piece, score in vocabulary.scores.items():
        automaton.add_word(piece, (len(piece), score))
    if vocabulary.scores:
        automaton.make_automaton()
    unknown_score = min(vocabulary.scores.values(), default=0.0) - _UNKNOWN_PENALTY
    marks_inside = any(_MARK in piece.lstrip(_MARK) for piece in vocabulary.scores)
    words = re.compile(r".+" if marks_inside else rf"{_MARK}*[^{_MARK}]+|{_MARK}+", re.S)
    known: dict[str, int] = {}
    prepare = vocabulary.preparer()

    def segment(word: str) -> int:
        size = len(word)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(size + 1)]
        if vocabulary.scores:
            for last, match in automaton.iter(word):
                ending[last + 1].append(match)
        best, count, unknown = [0.0] * (size + 1), [0] * (size + 1), [False] * (size + 1)
        for end in range(1, size + 1):
            score, start, is_unknown = None, 0, False
            for length, value in sorted(ending[end], reverse=True):
                total = best[end - length] + value
                if score is None or total > score:
                    score, start = total, end - length
            if not any(length == 1 for length, _ in ending[end]):
                total = best[end - 1] + unknown_score
                if score is None or total > score:
                    score, start, is_unknown = total, end - 1, True
            best[end], unknown[end] = score, is_unknown
            pieces = 1
            if is_unknown:
                pieces = len(word[start].encode("utf-8", "replace")) if vocabulary.byte_fallback else int(not unknown[start])
            count[end] = count[start] + pieces
        return count[size]

    def pieces_of(text: str) -> int:
        if not text:
            return 0
        total = 0
        for word in words.findall(prepare(text)):
            pieces = known.get(word)
            if pieces is None:
                if len(known) >= _MEMO_WORDS:
                    known.clear()
                pieces = known[word] = segment(word)
            total += pieces
        return total

    return pieces_of


def with_token_count(documents: DataFrame, vocabulary: UnigramVocabulary, text: str = "text", column: str = "n_tokens") -> DataFrame:
    """Add ``column``, the number of tokens of every whole text; 0 for null and empty texts."""

    def make() -> Callable[[str], tuple]:
        count = piece_counter(vocabulary)
        return lambda whole: (count(whole),)

    return documents.withColumn(column, per_text(make, "n long")(F.col(text)).getField("n"))


def document_token_counts(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Tokens of every document; the model file defaults to one in the folder TOKENIZER_DIR."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return with_token_count(documents, read_vocabulary(path)).select("doc_id", "n_tokens")
