"""Token ids of whole texts, with each distinct word encoded once per worker.

Both supported kinds of tokenizer cut a text before every single space that
stands between two other characters, so a text's ids are those of its words in
a row.  Words repeat far more often than texts, and looking one up is many
times cheaper than encoding it.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

#: What a worker remembers of encoded words, in bytes, and what each takes besides its text and ids.
MEMORY, ENTRY = 200_000_000, 180
SAFE_CUT = re.compile(r"(?<=\S)(?= \S)")

LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Letters, digits, single line breaks, and marks other than those of contractions and control strings.
PLAIN = re.compile(rf"(?!.*\n\n)[{LETTERS}\n!-&(-;=-@\[-`{{-~]+", re.DOTALL)
#: A plain word is also cut where letters begin or end, and around line breaks.
PARTS = re.compile(rf"[{LETTERS}]+|\n|[^{LETTERS}\n]+")


ONLY_LETTERS = re.compile(rf"[{LETTERS}]+")
#: Packs as many ids as its place says: nearly all words have few.
PACK = [struct.Struct(f"<{n}I").pack for n in range(32)]


def _packed(ids: list[int]) -> bytes:
    return PACK[len(ids)](*ids) if len(ids) < len(PACK) else struct.pack(f"<{len(ids)}I", *ids)


class KnownWords(dict):
    """Ids of words that follow a single space; a new word is encoded when it is first asked for.

    Runs of letters go straight to the tokenizer's merges, which takes a third
    of the time of a full call.  A word at whose edge the cut is not safe
    raises ``KeyError``.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.merge = tokenizer, tokenizer.model.tokenize
        self.inner: dict[str, bytes] = {}
        self.size = 0
        # How the tokenizer spells each letter, and a space before one, for its merges.
        self.spelling = {c: self._spelled(chr(c)) for c in range(256) if re.match(f"[{LETTERS}]", chr(c))}
        self.space = self._spelled(" a").removesuffix(self._spelled("a"))

    def _spelled(self, text: str) -> str:
        t = self.tokenizer
        return t.pre_tokenizer.pre_tokenize_str(t.normalizer.normalize_str(text) if t.normalizer else text)[0][0]

    def _letters(self, part: str, before: str) -> bytes:
        return _packed([t.id for t in self.merge(before + part.translate(self.spelling))])

    def _full(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _inner(self, part: str) -> bytes:
        """Ids of a part that follows another one without a space."""
        ids = self.inner.get(part)
        if ids is None:
            ids = self.inner[part] = self._letters(part, "") if part[0].isalpha() else self._full(part)
            self.size += ENTRY + len(part) + len(ids)
        return ids

    def __missing__(self, word: str) -> bytes:
        if ONLY_LETTERS.fullmatch(word):
            ids = self._letters(word, self.space)
        elif not word or word[0].isspace() or word[-1].isspace():
            raise KeyError(word)
        elif not PLAIN.fullmatch(word):
            ids = self._full(" " + word)
        else:
            first, *rest = PARTS.findall(word)
            if rest:
                ids = self[first] + b"".join(map(self._inner, rest))
            else:
                ids = self._full(" " + word)
        self[word] = ids
        self.size += ENTRY + len(word) + len(ids)
        return ids

    def forget(self) -> None:
        self.clear()
        self.inner.clear()
        self.size = 0


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file; ids come as little-endian unsigned 32-bit integers."""

    def __init__(self, file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(file)
        self.known = KnownWords(self.tokenizer)

    def _encode(self, pieces: list[str]) -> list[bytes]:
        return [_packed(e.ids) for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _one(self, text: str) -> bytes:
        first, *words = text.split(" ")
        if words and (not first or first[-1].isspace()):
            return b"".join(self._encode(SAFE_CUT.split(text)))
        try:
            rest = b"".join(map(self.known.__getitem__, words))
        except KeyError:
            return b"".join(self._encode(SAFE_CUT.split(text)))
        return self._encode([first])[0] + rest

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; a null text has none."""
        if self.known.size > MEMORY:
            self.known.forget()
        return [self._one(t or "") for t in texts]


@lru_cache(maxsize=2)
def word_encoder(file: str) -> WordEncoder:
    """One encoder per worker process and file."""
    return WordEncoder(file)


def text_slices(texts: list[str | None], chars: int = 4_000_000):
    """Runs of texts of about ``chars`` characters, to bound what is held at once."""
    begin = size = 0
    for i, t in enumerate(texts):
        size += len(t or "")
        if size > chars:
            yield slice(begin, i + 1)
            begin, size = i + 1, 0
    if begin < len(texts):
        yield slice(begin, len(texts))
