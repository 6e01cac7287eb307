"""Token counts and token ids of whole texts, equal to those of the tokenizer library."""

from __future__ import annotations

import os
import re
from functools import lru_cache, partial

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ledgerlake.llm.shingles import map_texts

CHUNK = 65_536  # characters of a text that are encoded at once
OVERLAP = 1_024
_MARGIN = 32  # longer than any special token, which a chunk's end could cut
_REMEMBERED = 1_000_000
_GAP = re.compile(r"(?<=\S)(?= )")


@lru_cache(4)
def tokenizer(path: str) -> Tokenizer:
    """The tokenizer in a file, loaded once per process; Spark already uses every core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path)


class PieceIds:
    """Token ids of short pieces of text, as little-endian 32-bit integers; each piece is
    encoded once and remembered, since a corpus repeats most of its words."""

    def __init__(self, path: str):
        self.path, self.known = path, {}

    def of(self, pieces: list[str]) -> list[bytes]:
        missing = [p for p in set(pieces) if p not in self.known]
        if len(self.known) + len(missing) > _REMEMBERED:
            self.known.clear()
            missing = list(set(pieces))
        found = tokenizer(self.path).encode_batch_fast(missing, add_special_tokens=False)
        self.known.update((p, np.array(e.ids, "<u4").tobytes()) for p, e in zip(missing, found, strict=True))
        return list(map(self.known.__getitem__, pieces))


@lru_cache(4)
def piece_ids(path: str) -> PieceIds:
    return PieceIds(path)


def pieces_of(text: str) -> list[str]:
    """Cut before each space that follows a character other than white space. Byte-level
    pre-tokenizers always start a new word there, so the pieces' tokens are the text's."""
    if re.search(r"\s ", text):
        return _GAP.split(text)
    first, *rest = text.split(" ")
    return [first, *[" " + word for word in rest]]


def _word_starts(encoding, base: int) -> dict[int, int]:
    """Where words start in the text, and the number of tokens before each."""
    starts, before = {}, None
    for i, (word, (start, end)) in enumerate(zip(encoding.word_ids, encoding.offsets, strict=True)):
        if word is not None and word != before and end > start:
            starts[base + start] = i
        before = word
    return starts


def count_in_chunks(encode, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of a text of any length, encoded in overlapping chunks.

    From a place where both chunks start a word, they go on alike: splitting into words looks
    ahead by one character and never back. The first chunk's tokens count up to that place and
    the second one's from it on. Where an overlap has no such place, it is doubled.
    """
    total, skipped, base, width = 0, 0, 0, overlap
    current = encode(text[:chunk])
    while base + chunk < len(text):
        if width >= chunk:  # one word fills the chunk
            chunk, width = chunk * 2, overlap
            current = encode(text[base : base + chunk])
            continue
        start = base + chunk - width
        following = encode(text[start : start + chunk])
        left, right = _word_starts(current, base), _word_starts(following, start)
        common = [p for p in right if p in left and start + 1 < p <= base + chunk - _MARGIN and left[p] >= skipped]
        if common:
            place = max(common)
            total += left[place] - skipped
            current, skipped, base, width = following, right[place], start, overlap
        else:
            width *= 2
    return total + len(current) - skipped


def token_counts(documents: DataFrame, tokenizer_path: str, *, limit: int = 1024, chunk: int = CHUNK) -> DataFrame:
    """Count the tokens of every text: doc_id, n_bytes (UTF-8), n_tokens and over_limit
    (n_tokens > ``limit``).

    ``tokenizer_path`` names a tokenizers file (.json) of the byte-level kind that every worker
    can read. No begin or end tokens are added; special strings inside a text count as the
    library treats them. Texts over ``chunk`` characters are encoded in overlapping chunks.
    """

    def count(doc_id: int, raw: bytes) -> dict:
        text = raw.decode("utf-8", "replace")
        if len(text) > chunk:
            n = count_in_chunks(partial(tokenizer(tokenizer_path).encode, add_special_tokens=False), text, chunk)
        else:
            n = sum(map(len, piece_ids(tokenizer_path).of(pieces_of(text)))) // 4
        return {"doc_id": doc_id, "n_bytes": len(raw), "n_tokens": n, "over_limit": n > limit}

    return map_texts(documents, count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
