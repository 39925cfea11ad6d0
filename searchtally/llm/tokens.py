"""Token ids of texts, with a public tokenizer that runs inside Spark tasks."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

# Special tokens, and control characters that only Python takes for white space.
WHOLE = ("<|startoftext|>", "<|endoftext|>", "\x1c", "\x1d", "\x1e", "\x1f")
# Words of ASCII characters and these letters (Latin and Cyrillic) are in normal
# form already; the tokenizer would spend most of its time on finding that out.
LETTERS = "a-zß-öø-ɏа-ҁ"
PLAIN = re.compile(f"[!-~{LETTERS}]+")
# How the tokenizer splits them, and the letters that stand for bytes in its pieces.
PARTS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[0-9]|[^{LETTERS}0-9]+")
UNSEEN = [*range(33), *range(127, 161), 173]
BYTE_LETTERS = {byte: 256 + n for n, byte in enumerate(UNSEEN)}
CACHED_WORDS = 400_000


class WordIds(dict):
    """Ids of words as bytes, found when a word is first looked up."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        lower = word.lower()
        if PLAIN.fullmatch(lower):
            parts = PARTS.findall(lower)
            if len(parts) > 1:
                ids = b"".join([self[part] for part in parts])
            else:
                letters = lower if lower.isascii() else lower.encode().decode("latin-1").translate(BYTE_LETTERS)
                ids = array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids


class WordTokenizer:
    """Ids of the word-end BPE vocabulary in a tokenizer file, as bytes of
    little-endian unsigned 32-bit numbers; by default ``$TOKENIZER_DIR``'s
    ``word_bpe_49k.json``.  No special tokens are added.  Null is an empty text.

    This vocabulary never joins across white space, so the ids of words are
    kept and put together again.
    """

    def __init__(self, path: str | None = None):
        self.path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        self._ids = None

    def __reduce__(self):
        return shared_tokenizer, (self.path,)

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text."""
        if not text:
            return b""
        if self._ids is None:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
            self._ids = WordIds(Tokenizer.from_file(self.path))
        lower = text.lower()
        if any(mark in lower for mark in WHOLE):
            return array("I", self._ids.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        # Python lower-cases one Greek letter by its place in a word; the vocabulary doesn't.
        words = (text if "Σ" in text else lower).split()
        return b"".join(map(self._ids.__getitem__, words))


@lru_cache(maxsize=1)
def shared_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer that the tasks of a Python process share, with its words."""
    return WordTokenizer(path)
