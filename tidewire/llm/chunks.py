"""Tokenizing each distinct chunk of text once.

A text is cut before every space that follows a printable character.  No
token of the supported tokenizers spans such a place, so a chunk has the same
ids wherever it stands.  The distinct chunks of a batch of texts form a table
that is tokenized once; its ids are joined back by position.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa

from tidewire.llm.words import byte_values, span_hashes, text_bytes

# Bytes of text whose distinct chunks share a table.
TABLE_BYTES = 16 << 20
# How the byte-level vocabularies split a text before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def cut_chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the chunks, and for each row its first chunk.

    A space begins a chunk after a printable ASCII character or a letter of
    U+00C0 to U+00FF.  After other characters, some of which are white space
    themselves, the chunk just goes on.
    """
    solid = (data > 32) & (data < 127)
    solid[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80)
    begins = np.zeros(len(data), dtype=bool)
    begins[1:] = (data[1:] == 32) & solid[:-1]
    begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, offsets)


def ragged_take(flat: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``flat[begin:begin + size]`` of every pair, one after the other."""
    skip = np.cumsum(sizes) - sizes
    return flat[np.arange(int(sizes.sum())) + np.repeat(begins - skip, sizes)]


def chunk_ids(column: pa.Array, encode: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
              own_space: bool) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, one after the other, and the row offsets into them.

    ``encode`` gets the texts' bytes and the spans of the distinct chunks and
    returns all their ids and how many each has.  ``own_space`` says whether a
    chunk keeps the space that parts it from the chunk before it.
    """
    data, offsets = text_bytes(column)
    starts, first = cut_chunks(data, offsets)
    if not len(starts):
        return np.empty(0, dtype=np.int32), np.zeros(len(offsets), dtype=np.int64)
    ends = np.append(starts[1:], len(data))
    if not own_space:
        later = np.ones(len(starts), dtype=bool)
        later[first[:-1][first[:-1] < first[1:]]] = False
        starts = starts + later
    which, distinct = pd.factorize(span_hashes(data, starts, ends, byte_values(False)))
    where = np.empty(len(distinct), dtype=np.int64)
    where[which[::-1]] = np.arange(len(which) - 1, -1, -1)
    flat, many = encode(data, starts[where], ends[where])
    begins, sizes = (np.cumsum(many) - many)[which], many[which]
    return ragged_take(flat, begins, sizes), np.append(0, np.cumsum(sizes))[first]


def byte_pair_encoder(ranks_file: str, pattern: str = SPLIT_PATTERN, special: dict[str, int] | None = None) -> Callable:
    """An ``encode`` for ``chunk_ids`` from a file of base64 tokens and ranks.

    Chunks that begin with a space and end in a printable character are
    tokenized in one text; the tokens' lengths show where each chunk ends.
    """
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    special = special or {}
    encoding = tiktoken.Encoding("chunks", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)
    lengths = np.zeros(encoding.max_token_value + 1, dtype=np.int64)
    for token, rank in [*ranks.items(), *special.items()]:
        lengths[rank] = len(token)

    def encode(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        last = data[ends - 1]
        joins = (data[starts] == 32) & (last > 32) & (last < 127)
        text = ragged_take(data, starts[joins], (ends - starts)[joins]).tobytes().decode()
        ids = encoding.encode_to_numpy(text, allowed_special="all")
        cuts = np.searchsorted(np.cumsum(lengths[ids]), np.cumsum((ends - starts)[joins]), side="left") + 1
        alone = [encoding.encode_to_numpy(data[a:b].tobytes().decode(), allowed_special="all")
                 for a, b in zip(starts[~joins].tolist(), ends[~joins].tolist())]
        many = np.empty(len(starts), dtype=np.int64)
        many[joins], many[~joins] = np.diff(cuts, prepend=0), [len(x) for x in alone]
        flat = np.concatenate([ids, *alone])
        begins = np.empty(len(starts), dtype=np.int64)
        begins[joins] = cuts - many[joins]
        begins[~joins] = len(ids) + np.cumsum(many[~joins]) - many[~joins]
        return ragged_take(flat, begins, many), many

    return encode


def piece_encoder(model_file: str) -> Callable:
    """An ``encode`` for ``chunk_ids`` from a sentencepiece model that marks
    spaces, adds one in front of a text, and has no piece across a mark."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    mark = [model.piece_to_id("\u2581")]

    def encode(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        whole = data.tobytes()
        made = model.encode([whole[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist())], num_threads=1)
        made = [ids or mark for ids in made]
        many = np.fromiter(map(len, made), dtype=np.int64, count=len(made))
        return np.fromiter(chain.from_iterable(made), dtype=np.int32, count=int(many.sum())), many

    return encode
