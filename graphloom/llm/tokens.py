"""Token ids of whole texts by a byte-level BPE vocabulary.

The vocabulary is a rank file: one base64 token and its id per line.  It is
read once by the caller and travels with the job, so executors need no copy.

Splitting at single spaces never changes the ids, because the vocabulary's
split pattern attaches one space to the word behind it.  Each space-separated
chunk is therefore encoded once per worker and looked up afterwards; texts with
longer runs of white space around a space are encoded as a whole.  So are texts
with the vocabulary's one control token, ``<|endoftext|>``, which is cut out before
the split and has the id after the last rank.
"""

from __future__ import annotations

import base64
import re

import numpy as np
import tiktoken

# The vocabulary's own pattern for cutting a text before merging bytes.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"""
                 r"""| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
CONTROL_TOKEN = "<|endoftext|>"
CACHED_CHUNKS = 400_000

_wide_space = re.compile(r"\s \s|\s \Z")
_encoders: dict[int, Encoder] = {}


class Encoder:
    """Encodes texts to little-endian 32-bit ids, remembering chunks."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in
                 map(bytes.split, rank_file.splitlines())}
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
            special_tokens={CONTROL_TOKEN: max(ranks.values()) + 1})
        self._chunks: dict[str, bytes] = {}

    def _plain(self, text: str) -> bytes:
        return self._encoding.encode_to_numpy(
            text, allowed_special="all").astype("<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if CONTROL_TOKEN in text or _wide_space.search(text):
            return self._plain(text)
        first, *rest = text.split(" ")
        known = self._chunks
        if len(known) > CACHED_CHUNKS:
            known.clear()
        try:
            return self._plain(first) + b"".join([known[c] for c in rest])
        except KeyError:
            for chunk in rest:
                if chunk not in known:
                    known[chunk] = self._plain(" " + chunk)
            return self._plain(first) + b"".join([known[c] for c in rest])


def encoder(rank_file: bytes) -> Encoder:
    """The worker's encoder for this vocabulary, built on first use."""
    key = hash(rank_file)
    if key not in _encoders:
        _encoders[key] = Encoder(rank_file)
    return _encoders[key]


def as_ids(encoded: bytes) -> np.ndarray:
    return np.frombuffer(encoded, "<u4")
