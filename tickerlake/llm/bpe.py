"""Byte-level byte-pair encoding: the vocabulary, the split into pre-tokens, the merges.

A vocabulary file holds the tokens, the ranked merges and the added tokens. A
text is cut at the added tokens first, then by SPLIT into pre-tokens, whose
bytes are merged lowest rank first.

Merging is rank-synchronous: the symbols of many pre-tokens lie end to end in
one numpy array, and every turn applies the lowest-ranked pair of each pre-token
at all its places at once. A merge only creates pairs of higher rank, so this
gives the same tokens as merging one place at a time.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from dataclasses import dataclass

import numpy as np
import regex
from tokenizers import Tokenizer

# English contractions, then runs of letters, digits or other signs with the
# space before them, then white space without the space that a word takes.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
UNASSIGNED = "\u0378"  # a code point that no Unicode version has given a meaning
INNER_SPACE = re.compile(r" (?=\s)(?<=\s )").search
BLOCK_PIECES = 4_000
NO_PAIR = np.iinfo(np.int32).max


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def newer_letters(path: str) -> str:
    """Letters and digits of ``regex`` that the vocabulary's own library doesn't know yet.

    The two follow different Unicode versions. The library takes such characters
    for other signs, which decides where a text is cut.
    """
    cut = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
    points = "".join(map(chr, (*range(0xD800), *range(0xE000, sys.maxunicode + 1))))
    return "".join(c for c in regex.findall(r"[\p{L}\p{N}]", points)
                   if unicodedata.category(c) == "Cn" and len(cut(f".{c}")) == 1)


@dataclass(frozen=True)
class Vocabulary:
    tokens: list[bytes]  # the bytes of each id
    byte_ids: np.ndarray  # the id of each single byte
    pairs: np.ndarray  # sorted keys (left id << 32 | right id) of the merges
    ranks: np.ndarray  # of the pairs
    merged: np.ndarray  # the id that a merge makes, by rank
    added: dict[str, int]  # tokens matched in the text before it is split
    newer: str  # characters that are split as signs, see newer_letters

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids = content["model"]["vocab"]
        added = {t["content"]: t["id"] for t in content["added_tokens"]}
        of = byte_characters()
        tokens = [b""] * (1 + max([*ids.values(), *added.values()]))
        for text, number in ids.items():
            tokens[number] = bytes(of[c] for c in text)
        for text, number in added.items():
            tokens[number] = text.encode()
        merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        return cls(tokens, np.array([ids[c] for c, _ in sorted(of.items(), key=lambda x: x[1])]),
                   keys[order], order, np.array([ids[a + b] for a, b in merges]), added,
                   newer_letters(path))

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces end to end, and how many each piece has."""
        parts = [self._merge(pieces[i:i + BLOCK_PIECES])  # arrays that fit a processor's cache
                 for i in range(0, max(1, len(pieces)), BLOCK_PIECES)]
        ids, sizes = zip(*parts)
        return np.concatenate(ids), np.concatenate(sizes)

    def _merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        symbols = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces), dtype=np.int32), sizes)
        rank = np.full(len(symbols), NO_PAIR, np.int32)
        self._rank(rank, symbols, owner, np.arange(len(symbols) - 1))
        done_symbols, done_owners = [], []
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            least = np.repeat(np.minimum.reduceat(rank, starts),
                              np.diff(starts, append=len(symbols)))
            open_ = least != NO_PAIR
            if not open_.all():
                done_symbols.append(symbols[~open_])
                done_owners.append(owner[~open_])
                symbols, owner, rank, least = (x[open_] for x in (symbols, owner, rank, least))
            at = np.flatnonzero(rank == least)
            # In a run such as "aaaa" the pairs overlap: every other one merges.
            first = np.diff(at, prepend=-2) != 1
            at = at[(at - np.maximum.accumulate(np.where(first, at, 0))) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
            # Only pairs with a new symbol have another rank now.
            at -= np.arange(len(at))
            self._rank(rank, symbols, owner, at)
            self._rank(rank, symbols, owner, at[at > 0] - 1)
        if not done_symbols:
            return symbols.astype(np.int32), np.zeros(len(pieces), np.int64)
        owners = np.concatenate(done_owners)
        order = np.argsort(owners, kind="stable")
        return (np.concatenate(done_symbols)[order].astype(np.int32),
                np.bincount(owners, minlength=len(pieces)))

    def _rank(self, rank: np.ndarray, symbols: np.ndarray, owner: np.ndarray,
              at: np.ndarray) -> None:
        """Set the rank of the pairs that start at ``at``; NO_PAIR where there is none."""
        rank[at] = NO_PAIR
        at = at[at < len(symbols) - 1]
        at = at[owner[at] == owner[at + 1]]
        keys = symbols[at] << 32 | symbols[at + 1]
        place = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        known = self.pairs[place] == keys
        rank[at[known]] = self.ranks[place[known]]


class Splitter:
    """Cuts texts into pre-tokens; added tokens come out whole.

    Most texts need no pattern match per word. A cut before a space never falls
    inside a pre-token, unless white space surrounds that space, and what follows
    a cut is split alike whatever stands before it. So ``chunks`` cuts at spaces,
    and only chunks that are new to the caller need ``split``.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.findall = regex.compile(SPLIT).findall
        self.newer = str.maketrans(dict.fromkeys(vocabulary.newer, UNASSIGNED))
        self.added = vocabulary.added
        words = sorted(self.added, key=len, reverse=True)
        self.cut = regex.compile(f"({'|'.join(map(regex.escape, words))})").split if words else None

    def chunks(self, text: str) -> list[str]:
        """Parts of a text that can be split one by one, with the same result."""
        if "\0" in text or INNER_SPACE(text) or any(word in text for word in self.added):
            return self.split(text)
        return text.replace(" ", "\0 ").split("\0")

    def split_all(self, chunks: list[str]) -> tuple[list[str], np.ndarray]:
        """The pre-tokens of all ``chunks`` end to end, and how many each chunk has.

        Chunks that start with a word's space can be split as one long text.
        """
        plain = [c for c in chunks if c[:1] == " " and c[1:2].strip() and c not in self.added]
        pieces = self.split("".join(plain))
        piece_ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        ends = np.cumsum(np.fromiter(map(len, plain), np.int64, len(plain)))
        counts = np.diff(np.searchsorted(piece_ends, ends, "right"), prepend=0)
        if len(plain) == len(chunks):
            return pieces, counts
        whole, sizes, of, at = [], [], dict(zip(plain, counts.tolist())), 0
        for chunk in chunks:
            n = of.get(chunk)
            if n is None:
                own = self.split(chunk)
            else:
                own, at = pieces[at:at + n], at + n
            whole += own
            sizes.append(len(own))
        return whole, np.array(sizes, np.int64)

    def split(self, text: str) -> list[str]:
        """The pre-tokens of a text."""
        if not self.cut or not any(word in text for word in self.added):
            return self._plain(text)
        pieces: list[str] = []
        for n, part in enumerate(self.cut(text)):
            pieces += [part] if n % 2 else self._plain(part)
        return pieces

    def _plain(self, text: str) -> list[str]:
        if not self._has_newer(text):
            return self.findall(text)
        pieces, start = [], 0
        for piece in self.findall(text.translate(self.newer)):
            pieces.append(text[start:start + len(piece)])
            start += len(piece)
        return pieces

    def _has_newer(self, text: str) -> bool:
        try:
            text.encode("latin-1")  # far faster than a look at every character
        except UnicodeEncodeError:
            return not self.newer.keys().isdisjoint(map(ord, text))
        return False
