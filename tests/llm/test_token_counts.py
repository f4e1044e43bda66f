"""Token counts against a search over all segmentations, and against a tokenizer's own rules."""

from __future__ import annotations

import os
import random

from hypothesis import given, settings, strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from millrace.llm.token_counts import UnigramVocabulary, piece_counter, read_vocabulary, with_token_count

SCORES = {"▁": -3.0, "▁a": -2.0, "a": -2.5, "b": -2.5, "ab": -3.0, "aba": -5.0, "▁ab": -4.5, "bb": -5.0, "c": -9.0}


def _best_score_counts(text: str, scores: dict[str, float]) -> set[int]:
    """Piece counts of all segmentations with the best sum of scores; unknown characters are single bytes."""
    unknown = min(scores.values()) - 10
    best: list[tuple[float, set[int]]] = [(0.0, {0})]
    for end in range(1, len(text) + 1):
        options = [
            (best[start][0] + scores[text[start:end]], {count + 1 for count in best[start][1]})
            for start in range(end)
            if text[start:end] in scores
        ]
        if text[end - 1] not in scores:
            options.append((best[end - 1][0] + unknown, {count + len(text[end - 1].encode()) for count in best[end - 1][1]}))
        top = max(score for score, _ in options)
        best.append((top, set().union(*(counts for score, counts in options if score == top))))
    return best[-1][1]


@settings(max_examples=200, deadline=None)
@given(st.text("abc é", max_size=14))
def test_counts_belong_to_a_best_segmentation(text):
    expected = _best_score_counts("▁" + text.replace(" ", "▁"), SCORES) if text else {0}
    assert piece_counter(UnigramVocabulary(SCORES))(text) in expected


def test_ties_go_to_the_longest_last_piece():
    scores = {"a": -1.0, "b": -1.0, "ab": -2.0}
    assert piece_counter(UnigramVocabulary(scores, mark_start=False))("ab") == 1
    assert piece_counter(UnigramVocabulary(scores, byte_fallback=False, mark_start=False))("abxyzab") == 3


def test_counts_of_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "ab ab"), (3, "ab ab"), (4, "ab " * 50_000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 AS n")
    counted = with_token_count(documents, UnigramVocabulary(SCORES))
    one, start = piece_counter(UnigramVocabulary(SCORES)), {row.doc_id: row.n_tokens for row in counted.collect()}
    assert start == {1: 0, 2: 0, 3: one("ab ab"), 4: one("ab " * 50_000)}


def test_counts_equal_those_of_a_unigram_tokenizer():
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    count = piece_counter(vocabulary)
    pieces = [("<unk>", 0.0), *((f"<0x{byte:02X}>", 0.0) for byte in range(256)), *vocabulary.scores.items()]
    tokenizer = Tokenizer(Unigram(pieces, 0, True))
    chance = random.Random(2)
    letters = list(vocabulary.scores)[:3000] + list(" ,.1é漢\U0001f9ff\n") * 200
    for _ in range(300):
        text = "".join(chance.choice(letters) for _ in range(chance.randrange(1, 30))).replace("▁", " ")
        assert count(text) == len(tokenizer.encode("▁" + text.replace(" ", "▁"), add_special_tokens=False).ids), text


def test_whole_documents_count_as_the_tokenizer_counts_them(tmp_path, spark, small_dir):
    """The model is made up: a public vocabulary as unigrams with random scores, which also joins white space."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    model.normalizer_spec.remove_extra_whitespaces = True
    chance = random.Random(1)
    for piece in model.pieces:
        if piece.type == piece.NORMAL:
            piece.score = -chance.uniform(5, 9) - len(piece.piece) / 10
    path = tmp_path / "unigram.model"
    path.write_bytes(model.SerializeToString())
    texts = [row.text for row in spark.read.parquet(f"{small_dir}/documents.parquet").where("text IS NOT NULL").collect()]
    count, tokenizer = piece_counter(read_vocabulary(str(path))), SentencePieceProcessor(model_file=str(path))
    assert [count(text) for text in texts] == [len(ids) for ids in tokenizer.encode(texts)]
