"""Language identification with unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word can be cut into pieces in many ways; its probability in a language is
the sum over all of them, found with the forward algorithm.  A text's score is
the product over its words.  The piece probabilities are fitted by expectation
maximisation to the words of labelled texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtally.sources.tables import read_table

UNDETERMINED = "und"
# Labelled documents of each language that a model is fitted to, picked by a hash of their ids.
TRAINING_DOCUMENTS = 4000
EM_ROUNDS = 4
# Marks the start of a word in the vocabulary's pieces.
WORD_START = "▁"
LETTERS = re.compile(r"[^\W\d_]+")
# A model is fitted to longer words in parts of this length; texts are scored by whole words.
PART_LETTERS = 30
# Probability of a character that no piece covers, in every language.
UNKNOWN_PROBABILITY = 1e-7
# Letters of the words whose scores a task keeps at a time.
CACHED_LETTERS = 1_200_000
# Letters whose pieces are looked up together.
LETTERS_AT_ONCE = 200_000
# Letters after which the probabilities of a word's beginnings are scaled, as they would vanish in long words.
SCALED_EVERY = 16
# Texts whose words are in memory together.
TEXTS_AT_ONCE = 200


def vocabulary(path: str | None = None) -> list[str]:
    """The pieces of a SentencePiece model, by default that of ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return sorted({p.lower() for p in pieces if LETTERS.fullmatch(p.lstrip(WORD_START) or "a")})


def words_of(text: str | None) -> list[str]:
    """Runs of letters in lower case."""
    found = LETTERS.findall((text or "").lower())
    if found and not "".join(found).isalpha():  # signs such as ² and ½ are no letters
        found = "".join(c if c.isalpha() else " " for c in " ".join(found)).split()
    return found


def word_parts(text: str | None) -> list[str]:
    """The words of a text, long ones in parts."""
    return [w[i:i + PART_LETTERS] for w in words_of(text) for i in range(0, len(w), PART_LETTERS)]


def _extend(hashes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """64-bit hashes of strings that go on by one letter each."""
    return (hashes + letters.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)


class Segmentations:
    """All cuts of words into the pieces of a vocabulary."""

    def __init__(self, pieces: list[str]):
        # Hashes of every beginning of a piece, so that a search ends where no
        # piece goes on, with the piece's number or -1.
        known = {p[:k]: -1 for p in pieces for k in range(1, len(p))} | {p: i for i, p in enumerate(pieces)}
        self.unknown = len(pieces)
        self.longest = max(map(len, known))
        letters = np.array(list(known), f"U{self.longest}").view(np.uint32).reshape(len(known), -1)
        lengths = np.fromiter(map(len, known), np.int64, len(known))
        hashes = np.zeros(len(known), np.uint64)
        for k in range(letters.shape[1]):
            hashes = np.where(k < lengths, _extend(hashes, letters[:, k]), hashes)
        order = hashes.argsort()
        self.hashes = hashes[order]
        self.ids = np.fromiter(known.values(), np.int32, len(known))[order]

    def batches(self, words: list[str]) -> Iterable[tuple[np.ndarray, np.ndarray]]:
        """(places of the words, letters by word): the words of a batch have the same length."""
        by_length: dict[int, list[int]] = {}
        for place, word in enumerate(words):
            by_length.setdefault(len(word) + 1, []).append(place)
        for n, places in by_length.items():
            size = max(1, LETTERS_AT_ONCE // n)
            for start in range(0, len(places), size):
                part = places[start:start + size]
                yield np.array(part), np.array([WORD_START + words[place] for place in part], f"U{n}").view(np.uint32).reshape(-1, n)

    def pieces(self, letters: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Piece ids by word, first letter from ``start`` to ``stop``, and length less one;
        -1 where no piece fits."""
        n, width = letters.shape[1], stop - start
        ids = np.full((len(letters) * width, self.longest), -1, np.int32)
        rows = np.arange(len(ids))
        places = rows // width * n + rows % width + start
        letters, hashes = letters.ravel(), np.zeros(len(ids), np.uint64)
        for k in range(min(self.longest, n - start)):
            inside = places % n + k < n
            rows, places, hashes = rows[inside], places[inside], hashes[inside]
            hashes = _extend(hashes, letters[places + k])
            found = np.minimum(self.hashes.searchsorted(hashes), len(self.hashes) - 1)
            goes_on = self.hashes[found] == hashes
            rows, places, hashes = rows[goes_on], places[goes_on], hashes[goes_on]
            ids[rows, k] = self.ids[found[goes_on]]
        ids[:, 0] = np.where(ids[:, 0] < 0, self.unknown, ids[:, 0])
        return ids.reshape(-1, width, self.longest)

    def log_probabilities(self, words: list[str], probabilities: np.ndarray) -> np.ndarray:
        """Logarithm of each word's probability in each language, summed over all its
        segmentations.  Only the latest beginnings of a word are in memory."""
        scores = np.zeros((len(words), probabilities.shape[1]))
        for places, letters in self.batches(words):
            n, kept = letters.shape[1], self.longest + 1
            totals = np.zeros((kept, *scores[places].shape))
            totals[0] = 1
            for start in range(0, n, LETTERS_AT_ONCE):
                ids = self.pieces(letters, start, min(n, start + LETTERS_AT_ONCE))
                for i, fits in enumerate(ids.transpose(1, 2, 0), start):
                    if i % SCALED_EVERY == SCALED_EVERY - 1:
                        most = totals.max(axis=0)
                        totals /= most
                        scores[places] += np.log(most)
                    here = totals[i % kept]
                    k, rows = np.nonzero(fits >= 0)
                    totals[(i + k + 1) % kept, rows] += here[rows] * probabilities[fits[k, rows]]
                    here[:] = 0
            scores[places] += np.log(totals[n % kept])
        return scores


def _forward(ids: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
    """Probability of each prefix of each word, summed over its segmentations."""
    n = ids.shape[1]
    total = np.zeros((n + 1, len(ids), probabilities.shape[1]))
    total[0] = 1
    for i in range(n):
        for k in range(min(ids.shape[2], n - i)):
            total[i + k + 1] += total[i] * probabilities[ids[:, i, k]]
    return total


def _backward(ids: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
    """Probability of each suffix of each word, summed over its segmentations."""
    n = ids.shape[1]
    total = np.zeros((n + 1, len(ids), probabilities.shape[1]))
    total[n] = 1
    for i in reversed(range(n)):
        for k in range(min(ids.shape[2], n - i)):
            total[i] += total[i + k + 1] * probabilities[ids[:, i, k]]
    return total


def fit_pieces(words: list[str], counts: np.ndarray, pieces: list[str], rounds: int = EM_ROUNDS) -> np.ndarray:
    """Piece probabilities of one language from its words and their counts.

    The last two entries are those of an unknown character and of no piece (0),
    so that the ids of :class:`Segmentations` index the result.
    """
    size = len(pieces)
    fitted = np.append(np.full(size, 1 / size), [UNKNOWN_PROBABILITY, 0])
    known = Segmentations(pieces)
    cuts = [(counts[places], known.pieces(letters, 0, letters.shape[1])) for places, letters in known.batches(words)]
    for _ in range(rounds):
        expected = np.zeros(size + 2)
        for weight, ids in cuts:
            p = fitted[:, None]
            ahead, behind = _forward(ids, p)[:, :, 0], _backward(ids, p)[:, :, 0]
            share = weight / ahead[-1]
            for i in range(ids.shape[1]):
                for k in range(min(ids.shape[2], ids.shape[1] - i)):
                    use = ids[:, i, k]
                    expected += np.bincount(use % (size + 2), share * ahead[i] * fitted[use] * behind[i + k + 1],
                                            size + 2)
        smoothed = expected[:size] + 0.01
        fitted[:size] = smoothed / smoothed.sum()
    return fitted


@dataclass
class LanguageModel:
    """Piece probabilities by language (columns); scores are kept per process."""

    languages: list[str]
    pieces: list[str]
    probabilities: np.ndarray
    _cache: dict = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return {**self.__dict__, "_cache": {}}

    def _places(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Row of each word in the table of kept word scores, and that table."""
        if self._cache.get("letters", CACHED_LETTERS) >= CACHED_LETTERS:
            self._cache.update(rows={}, letters=0, scores=np.zeros((0, len(self.languages))))
        rows = self._cache["rows"]
        new = [w for w in dict.fromkeys(words) if w not in rows]
        if new:
            if "cuts" not in self._cache:
                self._cache["cuts"] = Segmentations(self.pieces)
            scores = self._cache["cuts"].log_probabilities(new, self.probabilities)
            self._cache["letters"] += sum(map(len, new))
            rows.update(zip(new, range(len(rows), len(rows) + len(new))))
            self._cache["scores"] = np.concatenate([self._cache["scores"], scores])
        return np.fromiter(map(rows.__getitem__, words), np.int64, len(words)), self._cache["scores"]

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """(language, its share of the probability) of each text."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        return [found for start in range(0, len(texts), TEXTS_AT_ONCE)
                for found in self._predict_some(texts[start:start + TEXTS_AT_ONCE])]

    def _predict_some(self, texts: list[str | None]) -> list[tuple[str, float]]:
        found = [words_of(t) for t in texts]
        places, scores = self._places([w for words in found for w in words])
        out, start = [], 0
        for words in found:
            if not words:
                out.append((UNDETERMINED, 0.0))
                continue
            total = scores[places[start:start + len(words)]].sum(axis=0)
            start += len(words)
            share = np.exp(total - total.max())
            share /= share.sum()
            best = int(share.argmax())
            out.append((self.languages[best], float(share[best])))
        return out


def train_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         lang_col: str = "lang", vocabulary_path: str | None = None,
                         max_documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit a model to labelled texts.

    Rows without a text, id or language are not used.  About ``max_documents``
    of each language are, chosen by a hash of the id, or all if it has no more,
    so that rare languages are learned from tables of any size.
    Words are counted by Spark and each language is fitted in a task of its own.
    No usable rows give a model that determines nothing.
    """
    pieces = vocabulary(vocabulary_path)
    usable = labelled.select(labelled[id_col].alias("id"), labelled[text_col].alias("text"),
                             labelled[lang_col].alias("lang")).dropna()
    available = usable.groupBy("lang").agg(F.count("*").alias("available"))
    chosen = F.pmod(F.xxhash64("id"), F.lit(1 << 31)) * F.col("available") < max_documents * (1 << 31)
    usable = usable.join(F.broadcast(available), "lang").filter(chosen)

    @F.pandas_udf("array<string>")
    def words(texts: pd.Series) -> pd.Series:
        return texts.map(word_parts)

    counts = (usable.select("lang", F.explode(words("text")).alias("word"))
              .groupBy("lang", "word").agg(F.count("*").alias("n")))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("word")
        fitted = fit_pieces(group["word"].tolist(), group["n"].to_numpy(float), pieces)
        return pd.DataFrame({"lang": [group["lang"].iloc[0]], "fitted": [fitted]})

    rows = sorted(counts.groupBy("lang").applyInPandas(fit, "lang string, fitted array<double>").collect())
    return LanguageModel([r.lang for r in rows], pieces, np.array([r.fitted for r in rows]).T)


def detected_language(model: LanguageModel, text: Column | str) -> Column:
    """Struct (lang_pred, score) of a text column, from the whole text alone.

    ``score`` is the probability of the language among those learned.  A null
    text, or one without letters, is ``und`` with score 0.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(shared.value.predict(texts.tolist()), columns=["lang_pred", "score"])

    return predict(text)


def language_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, by a model that has not seen every fourth one:
    (doc_id, held_out, lang_pred, score), where held-out documents test the model."""
    docs = read_table(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_language_model(docs.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), detected_language(model, "text").alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))


def keep_identified(docs: DataFrame, text_col: str = "text", min_score: float = 0.5,
                    id_col: str = "doc_id", lang_col: str = "lang") -> DataFrame:
    """``docs`` whose language can be told: those with letters whose best language
    has at least ``min_score`` of the probability.  The model is fitted to the
    rows of ``docs`` that have a language; without any, nothing can be told and
    all rows with letters stay."""
    model = train_language_model(docs, id_col, text_col, lang_col)
    if not model.languages:
        return docs.filter(docs[text_col].rlike(r"\p{L}"))
    found = detected_language(model, docs[text_col])
    return docs.filter(found["score"] >= min_score)
