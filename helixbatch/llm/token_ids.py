"""Token ids of many texts with a vocabulary file of the tokenizers library.

A vocabulary's first step cuts a text into words, punctuation and white space,
and what follows sees one such part at a time.  So a text is cut at places
where that step cuts it in any case, each distinct piece is encoded once, and
its ids are looked up from then on.  Invented and rare words make most of the
work; a Python worker therefore keeps its pieces from task to task.
"""

from __future__ import annotations

import re
import sys
import types
from itertools import chain

import numpy as np

from helixbatch.functions.shipping import ship_by_value

#: Characters with the Unicode property White_Space.
SPACE = r"\t-\r \x85\xa0  -     　"
#: Latin words that no mark follows; other text up to white space; white space at the end.
PIECES = rf"[{SPACE}]*[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]++(?![^\x00-\x7f])|[{SPACE}]*[^{SPACE}]+|[{SPACE}]+"
LATIN_WORD = re.compile(r" ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+").fullmatch
END_ID = 2


def byte_letters() -> dict[int, str]:
    """How these vocabularies write each byte: visible ones as themselves, the others from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class PieceEncoder:
    """Encodes texts and remembers the ids of their pieces, of `most` or a few more at a time."""

    def __init__(self, vocabulary: str, most: int = 1_500_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.byte_level = "Ġa" in self.tokenizer.get_vocab()
        self.letters = byte_letters()
        self.pieces = re.compile(PIECES).findall
        self.most = most
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.bounds, self.used = np.zeros(1 << 16, np.uint32), np.zeros(1 << 16, np.int64), 0

    def piece_ids(self, pieces: list[str]) -> list[list[int]]:
        """The ids of each piece; plain words go straight to the vocabulary's merges."""
        merge = self.tokenizer.model.tokenize
        out: list = [None] * len(pieces)
        rest = []
        for k, piece in enumerate(pieces):
            if LATIN_WORD(piece):
                out[k] = [t.id for t in merge((piece if self.byte_level else piece.lstrip().lower()).encode().decode("latin-1").translate(self.letters))]
            else:
                rest.append(k)
        for k, found in zip(rest, self.tokenizer.encode_batch([pieces[k] for k in rest], add_special_tokens=False), strict=True):
            out[k] = found.ids
        return out

    def learn(self, pieces: list[str]) -> None:
        found = self.piece_ids(pieces)
        first, count = len(self.known), len(self.known) + len(found)
        flat = np.array([i for ids in found for i in ids], np.uint32)
        if count + 2 > len(self.bounds):
            self.bounds = np.append(self.bounds, np.zeros(count + 2, np.int64))
        if self.used + len(flat) > len(self.ids):
            self.ids = np.append(self.ids, np.zeros(self.used + len(flat), np.uint32))
        self.ids[self.used : self.used + len(flat)] = flat
        self.bounds[first + 1 : count + 1] = self.used + np.cumsum([len(ids) for ids in found])
        self.known.update(zip(pieces, range(first, count), strict=True))
        self.used += len(flat)

    def encode(self, texts: list[str], end: int | None = END_ID) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, each text followed by `end`, and the n + 1 offsets."""
        if len(self.known) > self.most:
            self.forget()
        split = [self.pieces(t) for t in texts]
        fresh = set(chain.from_iterable(split)).difference(self.known)
        if fresh:
            self.learn(list(fresh))
        counts = np.array([len(p) for p in split], np.int64)
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64, int(counts.sum()))
        lengths = self.bounds[at + 1] - self.bounds[at]
        to = np.cumsum(lengths)
        taken = self.ids[np.arange(int(lengths.sum())) + np.repeat(self.bounds[at] - to + lengths, lengths)]
        offsets = np.append(0, to)[np.append(0, np.cumsum(counts))]
        if end is None:
            return taken, offsets
        return np.insert(taken, offsets[1:], end), offsets + np.arange(len(offsets))


def worker_encoder(vocabulary: str) -> PieceEncoder:
    """This Python worker's encoder, kept beyond the task."""
    kept = sys.modules.setdefault("helixbatch_kept_encoders", types.ModuleType("helixbatch_kept_encoders")).__dict__
    if vocabulary not in kept:
        kept[vocabulary] = PieceEncoder(vocabulary)
    return kept[vocabulary]


ship_by_value(__name__)
