"""Encoding texts with a byte-level BPE tokenizer, piece by piece.

A byte-level BPE tokenizer first cuts a text into pieces (pre-tokens), such as a
word with the blank before it, and then merges the bytes of each piece on its
own, which is the slow part.  Here many texts are cut at once, by comparing the
kinds of neighbouring characters, and each different piece is merged only once.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space as Unicode defines it, on which the tokenizers' pattern cuts.
_BLANKS = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
# What may follow an apostrophe that begins a piece, and ends the piece then.
_CONTRACTIONS = ["s", "t", "m", "d", "re", "ve", "ll"]
OTHER, LETTER, NUMBER, BLANK, UNSURE = range(5)
# Different pieces a process remembers before it forgets those not met lately, and the longest of them.
REMEMBERED = 1_000_000
LONGEST_REMEMBERED = 100
BLOCK_BYTES = 1 << 22  # of text cut at once


def character_kinds() -> np.ndarray:
    """The kind of every character by its code point.

    Unicode grows, and a tokenizer may know an older version than Python.
    Characters that were of another kind in an early version are UNSURE.
    """
    kinds = {"L": LETTER, "N": NUMBER}
    now, early = (np.array([kinds.get(of.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
                  for of in (unicodedata, unicodedata.ucd_3_2_0))
    found = np.where(now == early, now, UNSURE).astype(np.uint8)
    found[[ord(c) for c in _BLANKS]] = BLANK
    return found


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer file, to be sent to the tasks (its size is the vocabulary's)."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    spec = json.loads(text)
    cut = spec.get("pre_tokenizer") or {}
    if spec.get("normalizer") or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or not cut.get("use_regex", True):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return text


def load(text: str):
    """The tokenizer of a file's text, and the special strings that it looks for in texts."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
    return Tokenizer.from_str(text), [t["content"] for t in json.loads(text)["added_tokens"]]


def cut(texts: pa.Array, kinds: np.ndarray, whole: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The pieces of all texts in order, and the index of each text's first piece.

    Texts marked in ``whole``, and those with characters of an unsure kind, are
    one piece each.  Null texts have none.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    at = np.flatnonzero(data & 0xC0 != 0x80)  # the first byte of every character
    ahead = np.frombuffer((data.tobytes() + bytes(4)).decode().encode("utf-32-le"), "<u4")  # room for looking ahead
    points = ahead[:-4]
    first = np.searchsorted(at, offsets - offsets[0])  # the first character of every text
    kind = kinds[points]
    begins = np.zeros(len(ahead), bool)
    begins[first] = True
    of_text = begins.copy()
    blank = np.zeros(len(ahead), bool)
    blank[: len(kind)] = kind == BLANK
    # A new kind begins a piece, and so does the last of several blanks before
    # something else; but what follows a space belongs to it.
    begins[1 : len(kind)] |= (kind[1:] != kind[:-1]) & ((points[:-1] != 0x20) | of_text[1 : len(kind)])
    begins[: len(kind)] |= blank[: len(kind)] & ~blank[1 : len(kind) + 1] & ~of_text[1 : len(kind) + 1]
    apostrophes = np.flatnonzero(begins[: len(kind)] & (points == 0x27))
    for ending in _CONTRACTIONS:
        fits = [(ahead[apostrophes + k] == ord(c)) & ~of_text[apostrophes + k] for k, c in enumerate(ending, 1)]
        found = apostrophes[reduce(np.logical_and, fits)]
        begins[found + 1] = False
        begins[found + 1 + len(ending)] = True
    whole = whole | (np.diff(np.searchsorted(np.flatnonzero(kind == UNSURE), first)) > 0)
    if whole.any():
        begins[: len(kind)] &= ~np.repeat(whole, np.diff(first)) | of_text[: len(kind)]
    starts = np.flatnonzero(begins[: len(kind)])
    bounds = np.append(at[starts], len(data))
    pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data))
    return pieces.dictionary_encode(), np.searchsorted(starts, first)


class Pieces:
    """What each piece of text encodes to, ``value(ids)``; pieces not yet known are merged by the tokenizer.

    When half of what may be remembered is new, the half before it is forgotten,
    except for the pieces that were met again.
    """

    def __init__(self, tokenizer_text: str, kinds: np.ndarray, value, known=()):
        self.tokenizer, self.special = load(tokenizer_text)
        self.kinds, self.value, self.known, self.values, self.older = kinds, value, known, dict(known), {}

    def of(self, texts: pa.Array) -> tuple[list, np.ndarray, np.ndarray]:
        """The values of the different pieces of ``texts``, which of them make up the texts, and where each text begins.

        A text that holds one of the tokenizer's special strings is encoded as
        a whole, because such a string may begin or end within a piece.
        """
        special = pc.match_substring_regex(pc.fill_null(texts, ""), "|".join(map(re.escape, self.special)) or "$^")
        pieces, first = cut(texts, self.kinds, special.to_numpy(zero_copy_only=False))
        strings = pieces.dictionary.to_pylist()
        if len(self.values) > len(self.known) + REMEMBERED // 2:
            self.values, self.older = dict(self.known), self.values
        values = list(map(self.values.get, strings))
        missing = [i for i, v in enumerate(values) if v is None]
        asked = [strings[i] for i in missing]
        found = list(map(self.older.get, asked))
        new = [s for s, v in zip(asked, found) if v is None]
        merged = iter([self.value(e.ids) for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)])
        found = [next(merged) if v is None else v for v in found]
        for i, v in zip(missing, found):
            values[i] = v
        self.values.update({s: v for s, v in zip(asked, found) if len(s) <= LONGEST_REMEMBERED})
        return values, pieces.indices.to_numpy(), first


def shared_tokenizer(path: str) -> dict:
    """What tasks need to encode texts, to be broadcast; its size is the vocabulary's."""
    return {"tokenizer": read_tokenizer(path), "kinds": character_kinds()}


def remembered_pieces(shared: dict, value) -> Pieces:
    """The pieces that this worker process knows, those of its earlier tasks included.

    ``shared`` is the value of a broadcast of :func:`shared_tokenizer`, perhaps
    with ``known`` pieces.  A process keeps its copy from task to task, so
    what is put there is found again; a new process starts afresh.
    """
    if "pieces" not in shared:
        shared["pieces"] = Pieces(shared["tokenizer"], shared["kinds"], value, shared.get("known", ()))
    return shared["pieces"]
