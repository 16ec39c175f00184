"""Fast exact encoding with the vocabularies of the ``tokenizers`` library.

Tokens never cross a single space between two words, so a text is encoded word
by word and each distinct word only once per worker. Words of plain letters
need neither normalising nor splitting and go straight to the merge rules;
everything else takes the library's whole path.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from itertools import pairwise

import numpy as np

CACHED_WORDS = 400_000
"""After this many new words, a worker forgets those that it hasn't met since the last time."""

_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
_SPACE_MARK = "Ġ"
_NEXT_WORD = re.compile(r" (?=[A-Za-zÀ-ÖØ-öø-ÿ])")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others take the letters from U+0100 on.
    """
    own = [chr(b) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174 else "" for b in range(256)]
    spare = map(chr, range(256, 512))
    return [c or next(spare) for c in own]


_LETTERS = {b: c for b, c in enumerate(byte_letters()) if b != ord(" ")}


class WordEncoder:
    """Ids of single words under a tokenizer file, each word as if it stood in a text.

    With ``spaced``, every word counts with the space before it. With
    ``plain_specials``, the strings of special tokens are ordinary text.
    """

    def __init__(self, file: str, spaced: bool = False, plain_specials: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.spaced = spaced
        self.whole = Tokenizer.from_file(file)
        self.whole.encode_special_tokens = plain_specials
        self.rules = Tokenizer(self.whole.model)
        self.rules.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        normal = self.whole.normalizer
        self.lowers = normal is not None and normal.normalize_str("AZ") == "az"
        vocabulary = self.whole.get_vocab(with_added_tokens=False)
        self.letters = np.zeros(self.whole.get_vocab_size(), np.int64)
        for token, number in vocabulary.items():
            self.letters[number] = len(token.removesuffix("</w>"))

    def encode(self, words: Iterable[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The words in some order, the ids of all in a row, and where the ids of each word begin."""
        plain, rest = [], []
        for word in words:
            match = _PLAIN.fullmatch(word)
            plain.append(match) if match else rest.append(word)
        ids, ends, done = [], [], 0
        front = _SPACE_MARK if self.spaced else ""
        for low in range(0, len(plain), 500):
            some = plain[low : low + 500]
            text = " ".join([f"{m[1]} {m[2]}" if m[2] else m[1] for m in some])
            if self.lowers:
                text = text.lower()
            if not text.isascii():
                text = text.encode().decode("latin-1").translate(_LETTERS)
            if front:
                text = front + _NEXT_WORD.sub(" " + front, text)
            own = np.array(self.rules.encode(text, add_special_tokens=False).ids, np.uint32)
            sizes = [len(w) if w.isascii() else len(w.encode()) for w in (m[0] for m in some)]
            ends.append(np.searchsorted(np.cumsum(self.letters[own]), np.cumsum(sizes) + np.arange(1, len(some) + 1) * len(front))
                        + done + 1)
            ids.append(own)
            done += len(own)
        given = [" " + w for w in rest] if self.spaced else rest
        for whole in self.whole.encode_batch_fast(given, add_special_tokens=False):
            ids.append(np.array(whole.ids, np.uint32))
            done += len(whole.ids)
            ends.append([done])
        return [m[0] for m in plain] + rest, np.concatenate([np.zeros(0, np.uint32), *ids]), np.concatenate([[0], *ends]).astype(np.int64)


class TextEncoder:
    """Texts to little-endian unsigned 32-bit ids, for vocabularies that drop white space."""

    def __init__(self, file: str):
        self.words = WordEncoder(file)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        parts = [(t or "").replace("\n", " ").split(" ") for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.older, self.known = self.known, {}
        new = set().union(*parts).difference(self.known)
        met = new & self.older.keys()
        self.known.update((w, self.older[w]) for w in met)
        words, ids, bounds = self.words.encode(new - met)
        data = ids.astype("<u4").tobytes()
        self.known.update(zip(words, (data[a:b] for a, b in pairwise((4 * bounds).tolist())), strict=True))
        return [b"".join(map(self.known.__getitem__, p)) for p in parts]
