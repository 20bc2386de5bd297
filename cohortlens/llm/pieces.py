"""Encoding of texts by their distinct pieces.

Subword tokenizers that split at white space never merge across a space that stands before
a word. Texts are therefore cut there, and each distinct piece of a batch is encoded once;
the ids of a text are those of its pieces in a row. Texts in which a space stands before more
white space or at the end are encoded whole, as the rule does not hold for them. Byte-level
models also keep a single line feed between two words apart, so pieces end there too.

A worker process keeps the ids of the pieces it met first (:class:`Known`), up to a fixed
number, so that frequent words are encoded once for all batches and tasks it works on.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortlens.llm import words as W

UNSAFE = r" ([\x09-\x0D\x{85}\p{Z}]|$)"
PLAIN = r"^ ?[^\x00-\x20\x{85}\p{Z}\p{C}]+$"  # pieces that can share a call, a line feed between them
LINE_START = r"^\n[^\x00-\x20\x{85}\p{Z}\p{C}]"
SINGLE_FEED = r"([^\x00-\x20\x{85}\p{Z}\p{C}])\n([^\x00-\x20\x{85}\p{Z}\p{C}])"  # a line feed between two words

AT_ONCE = 4096  # pieces encoded by one call
TOGETHER = 64  # pieces joined into one string
KNOWN_PIECES = 1_500_000  # pieces that a worker remembers; about 50 MB
LONG_PIECE = 64  # ids; longer pieces are not remembered

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class Known:
    """Ids of pieces by their key, filled up to a fixed number of pieces and then left as it is."""

    def __init__(self, limit: int = KNOWN_PIECES) -> None:
        self.limit = limit
        self.key, self.at, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.int32)

    def find(self, key: np.ndarray) -> np.ndarray:
        """Index of each key, or -1."""
        if not len(self.key):
            return np.full(len(key), -1)
        at = np.searchsorted(self.key, key)
        at[at == len(self.key)] = 0
        return np.where(self.key[at] == key, at, -1)

    def add(self, key: np.ndarray, ids: np.ndarray, size: np.ndarray) -> None:
        """Remember pieces that are not known yet, as long as there is room."""
        short = np.flatnonzero(size <= LONG_PIECE)[:self.limit - len(self.key)]
        if not len(short):
            return
        at = np.cumsum(size) - size
        take = np.repeat(at[short], size[short]) + _ramps(size[short])
        start = len(self.ids) + np.cumsum(size[short]) - size[short]
        self.ids = np.concatenate([self.ids, ids[take]])
        key = np.concatenate([self.key, key[short]])
        order = np.argsort(key)
        self.key = key[order]
        self.at = np.concatenate([self.at, start.astype(np.int32)])[order]
        self.size = np.concatenate([self.size, size[short].astype(np.int32)])[order]


_known: dict[object, Known] = {}


def known_pieces(model: object) -> Known:
    """What this worker process knows of a tokenizer; only the latest tokenizer is kept."""
    if model not in _known:
        _known.clear()
        _known[model] = Known()
    return _known[model]


def _ramps(size: np.ndarray) -> np.ndarray:
    """0, 1, ... below each of ``size``, in a row."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - size, size)


def flat_ids(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of several strings in a row, and how many each has."""
    size = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter((i for own in lists for i in own), np.int32, int(size.sum())), size


def byte_level_encoder(tokenizer) -> Encoder:
    """Encodes with a byte-level model of the ``tokenizers`` library.

    Plain pieces are joined by line feeds, which such models keep apart from words, and the
    ids are cut at them. Other pieces, and all where the cuts do not fit, are encoded one by one.
    """
    def ids_of(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    feed = ids_of(["\n"])[0]

    def joined(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        groups = [pieces[i:i + TOGETHER] for i in range(0, len(pieces), TOGETHER)]
        found = [ids + feed for ids in ids_of(["\n".join(own) for own in groups])]
        flat = np.concatenate([np.array(ids, np.int32) for ids in found])
        cuts = np.flatnonzero(flat == feed[0])
        last = np.cumsum([len(ids) for ids in found]) - 1
        if not np.array_equal(np.searchsorted(cuts, last) + 1, np.cumsum([len(own) for own in groups])):
            return flat_ids(ids_of(pieces))
        return np.delete(flat, cuts), np.diff(cuts, prepend=-1) - 1

    def encode(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        after_feed = pc.match_substring_regex(pieces, LINE_START)
        bodies = pc.if_else(after_feed, pc.utf8_slice_codeunits(pieces, 1), pieces)
        plain = pc.match_substring_regex(bodies, PLAIN)
        if len(feed) != 1:
            bodies, after_feed, plain = pieces, pa.array([False] * len(pieces)), pa.array([False] * len(pieces))
        size, order, parts = np.zeros(len(pieces), np.int64), [], []
        for chosen, encoder in (plain, joined), (pc.invert(plain), lambda x: flat_ids(ids_of(x))):
            own = np.flatnonzero(chosen.to_numpy(zero_copy_only=False))
            if len(own):
                ids, size[own] = encoder(bodies.take(pa.array(own)).to_pylist())
                parts.append(ids)
                order.append(own)
        order, flat, at = np.concatenate(order), np.concatenate(parts), np.zeros(len(pieces), np.int64)
        at[order] = np.cumsum(size[order]) - size[order]
        flat = flat[np.repeat(at, size) + _ramps(size)]
        turned = after_feed.to_numpy(zero_copy_only=False)
        flat = np.insert(flat, (np.cumsum(size) - size)[turned], feed[0])
        return flat, size + turned

    return encode


def encode(texts: pa.Array, encoder: Encoder, spaced: bool, unsafe: str = UNSAFE,
           known: Known | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and where each text starts (one more for the end).

    ``encoder`` gives the ids of several strings in a row, and how many each has. With
    ``spaced``, a piece inside a text is passed to it with its space; without, the encoder puts
    one before every string by itself. ``known`` holds pieces that were encoded before.
    """
    texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.int64), np.zeros(1, np.int64)
    known = Known(0) if known is None else known
    whole = pc.match_substring_regex(texts, unsafe)
    if spaced:  # pieces also start at a line feed, which tells them from those after a space
        texts = pc.if_else(whole, texts, pc.replace_substring_regex(texts, SINGLE_FEED, "\\1 \n\\2"))
    lists = pc.split_pattern(pc.if_else(whole, "", texts), " ")
    first = lists.offsets.to_numpy()
    first = first - first[0]
    coded = lists.flatten().dictionary_encode()
    code = coded.indices.to_numpy().astype(np.int64)
    n = len(coded.dictionary)
    # The first piece of a text has no space before it; whole texts take its place.
    starts = pc.if_else(whole, texts, lists.flatten().take(pa.array(first[:-1]))).dictionary_encode()
    code[first[:-1]] = n + starts.indices.to_numpy()
    inner = coded.dictionary
    if spaced:
        inner = pc.binary_join_element_wise(pc.if_else(pc.match_substring_regex(inner, LINE_START), "", " "), inner, "")
    names = pa.concat_arrays([inner, starts.dictionary])
    used = np.zeros(len(names), bool)
    used[code] = True
    key = W.keys_of(names)
    found = known.find(key)
    new = np.flatnonzero(used & (found < 0))
    size = np.where(found >= 0, known.size[found], 0).astype(np.int64) if len(known.key) else np.zeros(len(names), np.int64)
    at = np.where(found >= 0, known.at[found], 0).astype(np.int64) if len(known.key) else np.zeros(len(names), np.int64)
    # Encoders return large objects, so only a few pieces are held at a time.
    parts = [known.ids]
    for some in np.array_split(new, -(-len(new) // AT_ONCE)) if len(new) else []:
        ids, size[some] = encoder(names.take(pa.array(some)))
        parts.append(ids)
    flat = np.concatenate(parts)
    at[new] = len(known.ids) + np.cumsum(size[new]) - size[new]
    known.add(key[new], flat[len(known.ids):], size[new])
    long = size[code]
    ends = np.concatenate([[0], np.cumsum(long)])
    return flat[np.repeat(at[code] - ends[:-1], long) + np.arange(ends[-1])], ends[first]
