"""Texts as ids of a SentencePiece vocabulary and back, in tasks of Spark.

A BPE vocabulary joins the two neighbours whose joint piece has the best score,
over and over.  Here that is done for many words at once: their letters lie in one
flat array, each round finds the best pair of every word and joins it wherever it
occurs in that word, from the left, and closes the gaps.  Words without pairs leave
the array, until it is empty.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Container, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from searchtally.sources.tables import read_table

BLANK = "▁"
# No piece joins a line feed, or goes on from anything to a blank.
WORDS = re.compile(" *[^ \n]+|\n| +")
NO_PAIR = np.iinfo(np.int64).max
# Letters of the texts that are split at a time, and of words whose ids a process keeps.
SPLIT_LETTERS, KEPT_LETTERS = 1_000_000, 3_000_000
# The library writes one replacement character for each byte that is part of no character.
codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


def joined_run(size: int, lengths: Container[int]) -> list[int]:
    """The lengths that a run of equal letters is joined to, if the leftmost pair that
    makes one of ``lengths`` is always joined first."""
    parts = [1] * size
    while (at := next((i for i, pair in enumerate(zip(parts, parts[1:])) if sum(pair) in lengths), None)) is not None:
        parts[at:at + 2] = [sum(parts[at:at + 2])]
    return parts


class PieceVocabulary:
    """The pieces of a model file; by default ``$TOKENIZER_DIR``'s
    ``piece_bpe_32k.model``.

    The model must be a BPE one that leaves texts as they are but for a blank before
    the first word, and falls back to bytes.
    """

    def __init__(self, path: str | None = None):
        self.path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def __reduce__(self):
        return shared_vocabulary, (self.path,)

    def load(self) -> None:
        model = SentencePieceProcessor(model_file=self.path)
        every = range(model.get_piece_size())
        pieces = [model.id_to_piece(i) for i in every]
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.bytes = np.array([i for i in every if model.is_byte(i)], np.int64)
        special = {*self.bytes.tolist(), *(i for i in every if model.is_control(i) or model.is_unknown(i))}
        ids = {p: i for i, p in enumerate(pieces) if i not in special}
        score = np.array([model.get_score(i) for i in every])
        # Runs of blanks have one score, below all others, so they are joined last.
        runs = {len(p): i for p, i in ids.items() if set(p) == {BLANK}}
        joined = {i: p for p, i in ids.items() if len(p) > 1 and i not in runs.values()}
        if len(self.bytes) != 256 or any(re.search(f".{BLANK}|\n", p) for p in joined.values()) or (
                len({*score[list(joined)]}) < len(joined) or max(score[i] for n, i in runs.items() if n > 1) >= score[list(joined)].min()):
            raise ValueError(f"{self.path} is not a vocabulary of the kind that is handled here")
        self.blank, longest = runs[1], max(runs)
        # The piece at each place of a run of blanks, or -1 where one goes on.
        self.runs = np.full((longest + 1, longest), -1)
        for size in range(1, longest + 1):
            at = 0
            for n in joined_run(size, runs):
                self.runs[size, at] = runs[n]
                at += n
        self.letters = np.full(0x110000, -1, np.int32)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = i
        # A piece comes before another if it has the better score.
        self.rank = np.empty(len(pieces), np.int64)
        self.rank[np.argsort(-score, kind="stable")] = every
        self.by_rank = np.argsort(self.rank)
        pairs = {(ids[p[:n]], ids[p[n:]]): i for i, p in joined.items() for n in range(1, len(p)) if p[:n] in ids and p[n:] in ids}
        left, right = np.array(list(pairs), np.int64).T
        whole = np.array(list(pairs.values()))
        keys = left << 32 | right
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], self.rank[whole][order]
        # Where a longer piece has a better score than its part, joining that part in one
        # place may change what is best elsewhere; so it is joined in one place a round.
        self.alone = np.zeros(len(pieces), bool)
        for part in (left, right):
            self.alone[self.rank[part[self.rank[whole] < self.rank[part]]]] = True
        self.texts = [b"" if model.is_control(i) else " ⁇ ".encode() if model.is_unknown(i) else
                      p.replace(BLANK, " ").encode() for i, p in enumerate(pieces)]
        for value, i in enumerate(self.bytes):
            self.texts[i] = bytes([value])
        self.silent = [i for i in every if model.is_control(i)]
        self.blank_first = {i for p, i in ids.items() if p[0] == BLANK}
        self.kept, self.kept_letters = {}, 0

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks of what pairs of symbols join to, or NO_PAIR."""
        keys = left << 32 | right
        at = np.minimum(self.pair_keys.searchsorted(keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (left >= 0) & (right >= 0), self.pair_ranks[at], NO_PAIR)

    def join_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as little-endian unsigned 32-bit numbers."""
        points = np.frombuffer("".join(words).replace(" ", BLANK).encode("utf-32-le"), "<u4").astype(np.int64)
        symbols = self.letters[points].astype(np.int64)
        symbols = np.where(symbols < 0, -1 - points, symbols)  # letters without a piece, later bytes
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        ranks = self._ranks(symbols[:-1], symbols[1:])
        ranks = np.append(np.where(word[:-1] == word[1:], ranks, NO_PAIR), NO_PAIR)
        done = []
        while len(word):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(starts, append=len(word))
            open_words = np.repeat(best < NO_PAIR, sizes)
            if not open_words.all():
                done.append((word[~open_words], symbols[~open_words]))
                word, symbols, ranks = word[open_words], symbols[open_words], ranks[open_words]
                best, sizes = best[best < NO_PAIR], sizes[best < NO_PAIR]
                if not len(word):
                    break
            at = np.flatnonzero(ranks == np.repeat(best, sizes))
            # Of overlapping pairs, every other one; of some pieces, the first in the word.
            first = np.diff(at, prepend=-2) > 1
            place = np.arange(len(at))
            at = at[(place - np.maximum.accumulate(np.where(first, place, 0))) % 2 == 0]
            at = at[~self.alone[self.by_rank[ranks[at]]] | (np.diff(word[at], prepend=-1) > 0)]
            symbols[at] = self.by_rank[ranks[at]]
            stay = np.ones(len(word), bool)
            stay[at + 1] = False
            at -= np.arange(len(at))
            word, symbols, ranks = word[stay], symbols[stay], ranks[stay]
            changed = np.concatenate([at, at[at > 0] - 1])
            changed = changed[changed < len(word) - 1]
            new = self._ranks(symbols[changed], symbols[changed + 1])
            ranks[changed] = np.where(word[changed] == word[changed + 1], new, NO_PAIR)
            ranks[-1] = NO_PAIR
        word, symbols = (np.concatenate(parts) for parts in zip(*done))
        order = np.argsort(word, kind="stable")
        return self._split(*self._with_bytes(*self._with_runs(word[order], symbols[order])), len(words))

    def _with_runs(self, word: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Runs of blanks joined to the longest piece of them, from the left."""
        blank = symbols == self.blank
        begins = blank & ~np.append(False, blank[:-1] & (word[:-1] == word[1:]))
        if not begins.any():
            return word, symbols
        run, longest = np.cumsum(begins)[blank] - 1, self.runs.shape[1]
        inside = np.flatnonzero(blank) - np.flatnonzero(begins)[run]
        left = np.bincount(run)[run] - inside // longest * longest
        symbols = symbols.copy()
        symbols[blank] = self.runs[np.minimum(left, longest), inside % longest]
        stay = np.ones(len(word), bool)
        stay[blank] = symbols[blank] >= 0
        return word[stay], symbols[stay]

    def _with_bytes(self, word: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Letters without a piece as the pieces of their bytes."""
        points = -1 - symbols
        sizes = np.where(points < 0, 1, 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000))
        out = np.repeat(symbols, sizes)
        out[out < 0] = self.bytes[np.frombuffer("".join(map(chr, points[points >= 0])).encode(), np.uint8)]
        return np.repeat(word, sizes), out

    @staticmethod
    def _split(word: np.ndarray, ids: np.ndarray, words: int) -> list[bytes]:
        ends = np.cumsum(np.bincount(word, minlength=words)) * 4
        data = ids.astype("<u4").tobytes()
        return [data[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each whole text between begin and end ids, as little-endian
        unsigned 32-bit numbers.  Null is an empty text, which has these two alone."""
        split, size = [], 0
        for text in texts:
            split.append(WORDS.findall(" " + text.replace(BLANK, " ")) if text else [])
            size += len(text or "")
            if size >= SPLIT_LETTERS:
                yield from self._encode_split(split)
                split, size = [], 0
        yield from self._encode_split(split)

    def _encode_split(self, split: list[list[str]]) -> list[bytes]:
        if self.kept_letters > KEPT_LETTERS:
            self.kept, self.kept_letters = {}, 0
        new = list(set().union(*split) - self.kept.keys())
        if new:
            self.kept.update(zip(new, self.join_words(new)))
            self.kept_letters += sum(map(len, new))
        begin, end = (n.to_bytes(4, "little") for n in (self.begin, self.end))
        return [b"".join([begin, *map(self.kept.__getitem__, words), end]) for words in split]

    def decode(self, ids: bytes | None) -> str | None:
        """The text of ids, in any order; null stays null.  Begin and end ids have no
        text, and a blank before the first word is taken away."""
        if ids is None:
            return None
        numbers = np.frombuffer(ids, "<u4")
        # Bytes on either side of a silent id make no character together.
        cuts = [-1, *np.flatnonzero(np.isin(numbers, self.silent)).tolist(), len(numbers)]
        parts = [numbers[a + 1:b].tolist() for a, b in zip(cuts, cuts[1:]) if b > a + 1]
        text = "".join([b"".join(map(self.texts.__getitem__, part)).decode("utf-8", "each_byte") for part in parts])
        return text[1:] if parts and parts[0][0] in self.blank_first else text


@lru_cache(maxsize=1)
def shared_vocabulary(path: str) -> PieceVocabulary:
    """The vocabulary that the tasks of a Python process share."""
    vocabulary = PieceVocabulary(path)
    vocabulary.load()
    return vocabulary


def encoded(text: Column | str, path: str | None = None) -> Column:
    """A text column as (n_tokens, ids); see :meth:`PieceVocabulary.encode`."""
    vocabulary = PieceVocabulary(path)

    @F.pandas_udf("n_tokens long, ids binary")
    def encode(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(len(ids) // 4, ids) for ids in vocabulary.encode(texts)], columns=["n_tokens", "ids"])

    return encode(text)


def decoded(ids: Column | str, path: str | None = None) -> Column:
    """The text of a column of ids; see :meth:`PieceVocabulary.decode`."""
    vocabulary = PieceVocabulary(path)

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(vocabulary.decode)

    return decode(ids)


def round_trips(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path: str | None = None) -> DataFrame:
    """Each text as ids and as the text they stand for: (doc_id, n_tokens, ids, decoded).

    A null text is taken for an empty one; nulls in ids, repeated rows and other
    columns of ``docs`` make no difference, and an empty table gives no rows.
    """
    vocabulary = PieceVocabulary(path)

    # One process does both, so that only one holds the vocabulary and a batch of texts.
    @F.pandas_udf("n_tokens long, ids binary, decoded string")
    def there_and_back(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(len(ids) // 4, ids, vocabulary.decode(ids)) for ids in vocabulary.encode(texts)],
                            columns=["n_tokens", "ids", "decoded"])

    return docs.select(docs[id_col].alias("doc_id"), there_and_back(docs[text_col]).alias("pieces")).select("doc_id", "pieces.*")


def document_round_trips(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    return round_trips(read_table(spark, base, "documents")).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
