"""Exact, fast use of a public tokenizer inside executor tasks.

A tokenizer splits a text into words before it looks up tokens, so a text cut
at a single space between two non-space characters encodes to the same ids as
the whole text. ``BatchEncoder`` uses that: it cuts texts at such spaces,
finds a batch's distinct pieces, encodes each piece once with the tokenizers
library, and assembles whole texts from the remembered pieces. Long texts
never reach the library whole, and frequent words cost one look-up a batch.
"""

from __future__ import annotations

import os
import re
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MARK = "\x01"  # stands between pieces that are encoded together
_TOGETHER = 4096  # pieces in one call of the library
_REMEMBERED = 600_000  # pieces kept by one worker before it starts afresh
_BATCH_BYTES = 8 << 20  # text bytes assembled at once
_SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def worker_cache(key: tuple, make):
    """``make()`` once per Python worker process; it outlives single tasks."""
    store = sys.__dict__.setdefault("_text_worker_cache", {})
    if key not in store:
        store[key] = make()
    return store[key]


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """values[start:start + size] for every start, one after the other."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - sizes), sizes) + np.arange(total)]


def _stays_letters(word: str) -> bool:
    """Only letters, also after a tokenizer composed and lower-cased them?"""
    return word.isalpha() and (
        word.isascii() or unicodedata.normalize("NFC", word.lower()).isalpha())


class BatchEncoder:
    """Token ids of whole texts, as the library gives them for the whole text."""

    def __init__(self, tokenizer_bytes: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_buffer(tokenizer_bytes)
        # Does the tokenizer keep a space as part of the next word?
        self.spaced = self._ids("a b") != self._ids("a") + self._ids("b")
        self.lowers = self._ids("Ab") == self._ids("ab")
        self.mark = self._ids(" " + _MARK)
        self._forget()

    def _ids(self, text: str) -> np.ndarray | list[int]:
        return self.library.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ends = np.zeros(1, np.int64)  # of piece i: ids[ends[i]:ends[i + 1]]
        self.ids = np.zeros(0, np.uint32)

    def _pieces(self, chunk: str) -> list[str]:
        """A chunk cut where the tokenizer always cuts: at line ends between
        words, and before a full stop or comma that ends a word."""
        lines = chunk.split("\n")
        if len(lines) > 1 and self.spaced:
            if not all(x and not x[0].isspace() and not x[-1].isspace()
                       for x in (lines[0].removeprefix(" "), *lines[1:])):
                return [chunk]
            lines = [y for x in lines for y in ("\n", x)][1:]
        pieces = []
        for line in lines:
            body = line[:-1]
            ends = line[-1:] in (".", ",") and _stays_letters(body.removeprefix(" "))
            pieces += [body, line[-1]] if ends else [line]
        if self.lowers:
            pieces = [p.lower() if p.isascii() and p.isalpha() else p for p in pieces]
        return pieces

    def _joins(self, piece: str) -> bool:
        """May the piece stand between marks in one text with others?"""
        if _MARK in piece or not piece:
            return False
        return not self.spaced or (
            (piece[0] == " " or piece[0].isalnum()) and not piece[-1].isspace())

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces that have no number yet."""
        plain = [p for p in pieces if self._joins(p)]
        others = [p for p in pieces if not self._joins(p)]
        between = " " + _MARK + ("" if self.spaced else " ")
        width = len(self.mark)
        found, sizes = [self.ids], []
        for at in range(0, len(plain), _TOGETHER):
            text = between.join(plain[at:at + _TOGETHER]) + " " + _MARK
            ids = np.array(self.library.encode_batch_fast(
                [text], add_special_tokens=False)[0].ids, np.uint32)
            stops = np.flatnonzero(ids == self.mark[-1])
            keep = np.ones(len(ids), bool)
            for back in range(width):
                keep[stops - back] = False
            found.append(ids[keep])
            sizes.append(np.diff(stops, prepend=-1) - width)
        encoded = self.library.encode_batch_fast(others, add_special_tokens=False)
        found += [np.array(e.ids, np.uint32) for e in encoded]
        sizes.append(np.array([len(e) for e in encoded], np.int64))
        first = len(self.number)
        self.number.update(zip(plain + others, range(first, first + len(pieces))))
        self.ids = np.concatenate(found)
        self.ends = np.concatenate(
            [self.ends, self.ends[-1] + np.cumsum(np.concatenate(sizes))])

    def _chunks(self, texts: pa.Array) -> pa.ListArray:
        """Each text cut at its safe spaces. Where the tokenizer keeps spaces,
        every chunk but a text's first starts with its space."""
        if not self.spaced:
            if self.lowers and not pc.any(pc.match_substring(texts, "<")).as_py():
                texts = pc.ascii_lower(texts)  # "<" may start a special token, case and all
            return pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        # A space before each text marks its first chunk apart from the others.
        runs = pc.match_substring_regex(
            texts, r"^[\s\pZ\x0b\x1c-\x1f\x{85}]|[\s\pZ\x0b\x1c-\x1f\x{85}]{2}"
                   r"|[\s\pZ\x0b\x1c-\x1f\x{85}]$")
        if not pc.any(runs).as_py():
            return pc.split_pattern(texts, " ")
        odd = np.flatnonzero(runs.to_numpy(zero_copy_only=False))
        even = np.flatnonzero(~runs.to_numpy(zero_copy_only=False))
        cut = pa.array([_SAFE_SPACE.split(t) for t in texts.take(pa.array(odd)).to_pylist()],
                       pa.list_(pa.string()))
        both = pa.concat_arrays([pc.split_pattern(texts.take(pa.array(even)), " "), cut])
        return both.take(pa.array(np.argsort(np.concatenate([even, odd]), kind="stable")))

    def _assembled(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray,
                                                   np.ndarray, np.ndarray]:
        """Ids and ends of the batch's distinct chunks; the chunk numbers of all
        texts, one after the other; and the offsets between texts."""
        if len(self.number) > _REMEMBERED:
            self._forget()
        lists = self._chunks(texts.cast(pa.string()).fill_null(""))
        offsets = lists.offsets.to_numpy().astype(np.int64)
        coded = lists.values.slice(offsets[0], offsets[-1] - offsets[0]).dictionary_encode()
        offsets -= offsets[0]
        numbers = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        chunks = coded.dictionary.to_pylist()
        if self.spaced:  # a text's first chunk has no space before it
            heads = offsets[:-1][np.diff(offsets) > 0]
            first, place = np.unique(numbers[heads], return_inverse=True)
            numbers[heads] = len(chunks) + place
            chunks = [" " + c for c in chunks] + [chunks[i] for i in first]
        get = self.number.get
        whole = np.array([get(c, -1) for c in chunks], np.int64)
        new = whole < 0  # only chunks that are no known piece themselves are cut
        start = 1 if self.spaced else 0
        cut = [(c,) if c[start:].isalpha() else self._pieces(c)
               for c in (chunks[i] for i in np.flatnonzero(new))]
        flat = [p for pieces in cut for p in pieces]
        parts = np.array([get(p, -1) for p in flat], np.int64)
        if (missing := np.flatnonzero(parts < 0)).size:
            self._learn(list(dict.fromkeys(flat[i] for i in missing)))
            parts[missing] = [self.number[flat[i]] for i in missing]
        many = np.ones(len(chunks), np.int64)
        many[new] = np.fromiter(map(len, cut), np.int64, len(cut))
        cut_up = np.repeat(new, many)
        found = np.empty(len(cut_up), np.int64)
        found[~cut_up], found[cut_up] = whole[~new], parts
        sizes = self.ends[found + 1] - self.ends[found]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(many)])]
        return found, sizes, ends, numbers, offsets

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text; null is an empty text."""
        _, _, ends, numbers, offsets = self._assembled(texts)
        return np.diff(np.concatenate([[0], np.cumsum(np.diff(ends)[numbers])])[offsets])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, one after the other, and the offsets between texts."""
        found, sizes, ends, numbers, offsets = self._assembled(texts)
        ids = _gather(self.ids, self.ends[found], sizes)
        lengths = np.diff(ends)[numbers]
        return (_gather(ids, ends[:-1][numbers], lengths),
                np.concatenate([[0], np.cumsum(lengths)])[offsets])


def read_tokenizer(folder: str | None, name: str) -> bytes:
    """The tokenizer file's content; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def even_batches(batches: Iterator[pa.RecordBatch], column: str,
                 most: int = _BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` text bytes (one row at least)."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop
