"""Token ids of whole texts by the tokenizers library."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from struct import pack

import numpy as np

END_ID = 1
#: Words kept with their ids by each Python worker, in each of two tables.
KEPT_WORDS = 800_000
#: Characters that normalisation leaves alone but for case, so that words can be cut here as the tokenizer cuts them.
OTHER = re.compile("[^\t\n\r\x20-\x7e\xa1-\xb1\xb4-\xb8\xba\xbb\xbf-įı-ɏ]|<\\|").search
PARTS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[^\W\d_]+|\d|(?:[^\w\s]|_)+").findall
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def read_spec(path: str | None = None) -> str:
    """A tokenizer file's text; the default is the word-level vocabulary in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    A vocabulary that drops white space encodes each word on its own, so ids of words
    seen before are taken from a table.  Other vocabularies, and texts with rare characters, go to the tokenizer whole.
    """

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_str(spec)
        rules = json.loads(spec)
        steps = [*((rules.get("pre_tokenizer") or {}).get("pretokenizers") or ()), {}]
        lowers = "Lowercase" in {x["type"] for x in (rules.get("normalizer") or {}).get("normalizers") or ()}
        self.by_word = lowers and (steps[0].get("pattern"), steps[0].get("behavior"), steps[0].get("invert")) == (
            {"Regex": PATTERN}, "Removed", True)
        if self.by_word:
            # The vocabulary writes each byte of a character as a sign of its own.
            written = self.whole.pre_tokenizer.pre_tokenize_str
            self.signs = {c: written(chr(c))[0][0] for c in range(0x21, 0x250) if not OTHER(chr(c))}
            self.model = self.whole.model
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        if not self.by_word or OTHER(text):
            return _packed(self.whole.encode(text, add_special_tokens=False).ids)
        words = text.lower().split()
        ids = list(map(self.words.get, words))
        if None in ids:
            self._learn({w for w, known in zip(words, ids, strict=True) if known is None})
            if len(self.words) > KEPT_WORDS:
                self.words, ids = {}, list(map(self.words.get, words))
            else:
                ids = map(self.words.get, words)
        return b"".join(ids)

    def _learn(self, words: set[str]) -> None:
        cut = {w: PARTS(w) for w in words}
        if len(self.parts) > KEPT_WORDS:
            self.parts = {}
        for part in {p for parts in cut.values() for p in parts}:
            if part not in self.parts:
                found = self.model.tokenize(part.translate(self.signs))
                self.parts[part] = pack(f"<{len(found)}I", *(t.id for t in found))
        self.words |= {w: b"".join(map(self.parts.get, parts)) for w, parts in cut.items()}


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def encoder(spec: str) -> Encoder:
    """The worker's encoder for a tokenizer file's text, kept from task to task."""
    return Encoder(spec)
