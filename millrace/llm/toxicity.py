"""Toxicity scores from how much better a toxic dictionary compresses a text.

Two zstandard dictionaries are put together, one from ordinary and one from
toxic texts. A window of text is one word; it and its stems are compressed with
the ordinary dictionary alone and with both. The bytes saved on a form that the
toxic dictionary holds in one piece are the window's gain. Ordinary words gain
nothing, words and stems that mark toxic texts gain several bytes. How many
windows of a document gain, and how much, is compared with thresholds calibrated
on the labelled texts: one plain insult is enough, while a stem that clean texts
hold now and then has to come back in several words.

Words are compressed as UTF-16, so that a match of a short word already saves
more than it costs. zstandard's own trainer keeps what is frequent, which in
both classes is the same everyday syllables; the dictionaries are therefore
raw-content ones, filled with what tells the classes apart.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from millrace.llm.texts import id_remainder, labelled_sample, logistic_fit, logistic_score, per_text

_WORD = re.compile(r"\w+")
_LEVEL = 13
_STEMS = range(4, 9)
#: A form is counted by the texts that hold it in at least so many different words.
_TIMES = (1, 2, 3)
_MEMO_WORDS = 400_000
#: Gains of fewer bytes than this are noise of the compressor.
_LEAST_GAIN = 3
#: A form that compresses to this many bytes or fewer is a single match.
_ONE_MATCH = 18


def _windows(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _forms(word: str) -> set[str]:
    """The word and its stems; inflected forms share a stem."""
    return {word, *(word[:size] for size in _STEMS if size < len(word))}


def _placed(word: str) -> bytes:
    """A word between word ends, every character followed by its place in the word.

    Only equal beginnings and equal characters at equal places match, not a stem
    that another word holds further in.
    """
    return "".join(f"{sign}{chr(0xE000 + at % 4096)}" for at, sign in enumerate(f" {word} ")).encode("utf-16-le", "ignore")


def _compressor(content: str) -> Callable[[bytes], bytes]:
    raw = b"".join(map(_placed, content.split()))
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _LEVEL, source_size=64, dict_size=len(raw), write_content_size=0, write_checksum=0, write_dict_id=0
    )
    dictionary = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters).compress


def window_gain(ordinary: str, toxic: str) -> Callable[[str], int]:
    """Bytes that the toxic dictionary saves on a word or on its best stem, memoized.

    Only what it holds in one piece counts: savings on fragments are chance. So
    words that begin like no toxic string gain nothing and are not compressed.
    """
    alone, both = _compressor(ordinary), _compressor(f"{ordinary} {toxic}")
    known: dict[str, int] = {}

    def saved(form: str) -> int:
        bytes_saved = known.get(form)
        if bytes_saved is None:
            if len(known) >= _MEMO_WORDS:
                known.clear()
            raw = _placed(form)
            needed = len(both(raw))
            bytes_saved = known[form] = len(alone(raw)) - needed if needed <= _ONE_MATCH else 0
        return bytes_saved

    beginnings = {string[: _STEMS.start] for string in toxic.split()}
    return lambda window: max(map(saved, _forms(window))) if window[: _STEMS.start] in beginnings else 0


def _form_counts(text: str) -> Counter[str]:
    """In how many different words of a text every form occurs."""
    return Counter(form for word in set(_windows(text)) for form in _forms(word))


def _toxic_strings(texts: list[str], labels: np.ndarray, least_share: float, least_lift: float, most: int) -> list[str]:
    """Words and stems much more usual in toxic than in ordinary texts, weakest first.

    A stem that ordinary texts hold now and then can still mark toxic ones by
    coming back in several words. Texts are therefore also counted by whether
    they hold a form in two or in three words, and its highest lift decides.
    """
    n_toxic = int(labels.sum())
    n_ordinary = len(labels) - n_toxic
    least = max(3, least_share * n_toxic)
    toxic: dict[int, Counter[str]] = {times: Counter() for times in _TIMES}
    ordinary: dict[int, Counter[str]] = {times: Counter() for times in _TIMES}
    for counts, label in ((toxic, 1), (ordinary, 0)):
        for text in (text for text, own in zip(texts, labels) if own == label):
            for form, words in _form_counts(text).items():
                if label or toxic[1][form] >= least:
                    for times in _TIMES:
                        if words >= times:
                            counts[times][form] += 1

    def lift(form: str, times: int) -> float:
        return (toxic[times][form] + 0.5) / (n_toxic + 1) / ((ordinary[times][form] + 0.5) / (n_ordinary + 1))

    # For every form that qualifies: its toxic texts and their weight against the ordinary ones.
    weights: dict[str, float] = {}
    for times in _TIMES:
        for form, n in toxic[times].items():
            if n >= least and (ratio := lift(form, times)) >= least_lift:
                weights[form] = max(weights.get(form, 0.0), n * math.log(ratio))
    ranked = sorted(weights, key=lambda form: (-weights[form], -len(form), form))
    kept: list[str] = []
    for form in ranked:
        # A stem adds nothing where a longer kept form covers nearly all its texts.
        if not any(longer.startswith(form) and toxic[1][form] < 1.3 * toxic[1][longer] for longer in kept):
            kept.append(form)
    return kept[:most][::-1]


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries and the calibrated weights of a document's gains."""

    ordinary: str
    toxic: str
    weights: np.ndarray

    def scorer(self) -> Callable[[str], float]:
        """A function from a whole text to its toxicity between 0 and 1."""
        features = _document_features(self.ordinary, self.toxic)

        def score(text: str) -> float:
            return float(logistic_score(self.weights, features(text)[None, :])[0])

        return score


def _document_features(ordinary: str, toxic: str) -> Callable[[str], np.ndarray]:
    gain = window_gain(ordinary, toxic)

    def features(text: str) -> np.ndarray:
        windows = set(_windows(text))
        gains = sorted((saved for saved in map(gain, windows) if saved >= _LEAST_GAIN), reverse=True)
        size = math.sqrt(len(windows) + 30)
        return np.array(
            [
                min(12, sum(gains[:1])) / 4,
                min(12, sum(gains[1:2])) / 4,
                math.log1p(sum(gains)),
                min(6.0, sum(gains) / size),
                math.log1p(len(gains)),
                min(3.0, 5 * len(gains) / size),
                min(2, len(gains)),
            ]
        )

    return features


def fit_toxicity(
    texts: list[str],
    labels: np.ndarray,
    common_words: int = 700,
    hard_words: int = 400,
    toxic_strings: int = 600,
    least_share: float = 0.02,
    least_lift: float = 10.0,
) -> ToxicityModel:
    """Train both dictionaries and calibrate the thresholds on labelled texts.

    The ordinary dictionary starts from the most common ordinary words. Those
    that the toxic dictionary would still compress better are added to it until
    none is left, so that chance likeness to a toxic word gains nothing; words
    with a marking stem are not, or that stem would gain nothing either. With
    one class only, every text gets that class's share as its score.
    """
    marking = set(strings := _toxic_strings(texts, labels, least_share, least_lift, toxic_strings) if labels.any() else [])
    toxic = " ".join(["", *strings, ""]) if strings else ""
    seen: Counter[str] = Counter()
    for text, label in zip(texts, labels):
        if not label:
            seen.update(_windows(text))
    usual = [word for word, _ in seen.most_common(20_000)]
    ordinary = " ".join(reversed(usual[:common_words]))
    for _ in range(4):
        gain = window_gain(ordinary, toxic)
        hard = [word for word in usual if gain(word) >= _LEAST_GAIN and marking.isdisjoint(_forms(word))][:hard_words]
        if not hard:
            break
        ordinary = " ".join([*reversed(hard), ordinary])
    if not len(labels) or labels.min() == labels.max():
        share = (labels.sum() + 0.5) / (len(labels) + 1) if len(labels) else 0.0
        weights = np.zeros(8)
        weights[0] = math.log(share / (1 - share)) if share else -30.0
        return ToxicityModel(ordinary, toxic, weights)
    features = _document_features(ordinary, toxic)
    weights = logistic_fit(np.array([features(text) for text in texts]), labels, ridge=0.1)
    return ToxicityModel(ordinary, toxic, weights)


def with_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", column: str = "toxicity") -> DataFrame:
    """Add ``column``, a double from 0 to 1, for every row's whole text.

    Null and empty texts are scored as texts without words. Rows, repeated ones
    too, and all other columns stay as they are.
    """

    def make() -> Callable[[str], tuple]:
        score = model.scorer()
        return lambda whole: (score(whole),)

    return documents.withColumn(column, per_text(make, "score double")(F.col(text)).getField("score"))


def learn_from_tables(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """The model learnt from the labelled documents outside the held-out fifth."""
    sample = labelled_sample(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        spark.read.parquet(f"{data_dir}/labels.parquet"),
        "toxic",
        id_remainder(F.col("doc_id"), 5) != 0,
    )
    return fit_toxicity(*sample)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, and whether it was held out from learning."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = with_toxicity(documents, learn_from_tables(spark, data_dir), column="score")
    return scored.select(
        "doc_id",
        (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
