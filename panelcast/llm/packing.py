"""Pack tokenised documents into fixed-length sequences.

A document longer than a sequence is cut into full pieces and one shorter first
piece, so at most one piece of each document leaves a choice. Pieces are packed
in groups of bounded size: best fit, longest first, then a local search over the
bins that are not full. It exchanges one piece for one, one for two, or moves a
piece, always so that the sum of squared fills grows; that drains the emptiest
bins until they vanish.
"""

from __future__ import annotations

import json
from collections import defaultdict
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import map_texts
from panelcast.sources import materialize

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED_SCHEMA = PIECE_SCHEMA + ", sequence_id long, offset long"

# How the byte-level vocabulary splits text before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Beyond this many bytes without a space the heap-based merge is the faster one.
LONG_RUN = 2_000


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the rest are numbered from 256 on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def byte_encoder(tokenizer_json: str):
    """Function from text to token ids for a byte-level BPE file given as JSON text.

    Ids of these vocabularies follow merge order, so they serve as merge ranks of
    the faster encoder. Texts with very long runs without a space, on which that
    encoder takes quadratic time, go to the file's own library.
    """
    import tiktoken
    from tokenizers import Tokenizer

    spec = json.loads(tokenizer_json)
    byte_of = printable_bytes()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {
        bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special
    }
    fast = tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    exact = lru_cache(maxsize=1)(lambda: Tokenizer.from_str(tokenizer_json))  # rarely needed, and large

    def encode(text: str) -> list[int]:
        if len(text) > LONG_RUN and max(map(len, text.split(" "))) > LONG_RUN:
            return exact().encode(text, add_special_tokens=False).ids
        return fast.encode(text, allowed_special="all")

    return encode


def cut_pieces(docs: DataFrame, tokenizer_json: str, length: int = 1024, end_id: int = 2) -> DataFrame:
    """Token pieces of every document: its ids and ``end_id``, cut only where longer than ``length``.

    The first piece takes the remainder and all later ones are full. A null text
    is an empty one, whose only piece holds ``end_id``.
    """

    def cut(batch: pd.DataFrame) -> pd.DataFrame:
        encode, out = byte_encoder(tokenizer_json), []
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            ids = np.array([*encode(text or ""), end_id], dtype="<u4")
            start, piece, stop = 0, 0, (len(ids) - 1) % length + 1
            while start < len(ids):
                out.append((doc_id, piece, start, stop - start, crc32(ids[start:stop].tobytes())))
                start, piece, stop = stop, piece + 1, stop + length
        return pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return map_texts(docs.select("doc_id", "text"), cut, PIECE_SCHEMA)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers by best fit, longest item first.

    Bins are stacked by free room, and the bits of one integer tell which rooms occur.
    """
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        size = lengths[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
            bins[number].append(item)
        else:
            room, number = capacity, len(bins)
            bins.append([item])
        left = room - size
        if left:
            by_room[left].append(number)
            rooms |= 1 << left
    return bins


def improve(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Exchange pieces between underfull bins until no exchange raises the sum of squared fills.

    An exchange moves one or two pieces from an emptier bin to a fuller one and
    at most one back, so the fuller bin gains what the emptier one loses; a bin
    that loses its last piece is gone. The sum of squares is bounded, so the
    search ends. Bins with equal lengths are interchangeable, and only one of
    each kind is tried.
    """
    kinds: dict[tuple[int, tuple[int, ...]], list[list[int]]] = defaultdict(list)

    def put(members: list[int]) -> None:
        sizes = tuple(sorted(lengths[i] for i in members))
        kinds[sum(sizes), sizes].append(members)

    full = []
    for members in bins:
        if sum(lengths[i] for i in members) == capacity:
            full.append(members)
        else:
            put(members)
    hopeless: set[tuple] = set()
    progress = True
    while progress:
        progress = False
        ordered = sorted(kinds)
        for target in reversed(ordered):
            for donor in ordered:
                if donor > target or target not in kinds:
                    break
                if donor not in kinds or (target, donor) in hopeless or (donor == target and len(kinds[donor]) < 2):
                    continue
                exchange = best_exchange(target[1], donor[1], capacity - target[0])
                if exchange is None:
                    hopeless.add((target, donor))
                    continue
                taken, given = exchange
                winner, loser = kinds[target].pop(), kinds[donor].pop()
                for kind in {target, donor}:
                    if not kinds[kind]:
                        del kinds[kind]
                for source, sink, sizes in ((loser, winner, taken), (winner, loser, given)):
                    for size in sizes:
                        piece = next(i for i in source if lengths[i] == size)
                        source.remove(piece)
                        sink.append(piece)
                if sum(lengths[i] for i in winner) == capacity:
                    full.append(winner)
                else:
                    put(winner)
                if loser:
                    put(loser)
                progress = True
                break
    return full + [members for same in kinds.values() for members in same]


def best_exchange(
    target: tuple[int, ...], donor: tuple[int, ...], room: int
) -> tuple[tuple[int, ...], tuple[int, ...]] | None:
    """Lengths to take from ``donor`` and to give back, gaining the most for ``target`` within ``room``."""
    sizes = sorted(set(donor))
    takes = [(a,) for a in sizes]
    takes += [(a, b) for n, a in enumerate(sizes) for b in sizes[: n + 1] if a != b or donor.count(a) > 1]
    best, most = None, 0
    for given in [(), *((size,) for size in sorted(set(target)))]:
        for taken in takes:
            gain = sum(taken) - sum(given)
            if most < gain <= room and not set(taken) & set(given):
                best, most = (taken, given), gain
    return best


def pack_pieces(pieces: DataFrame, length: int = 1024, group_rows: int = 20_000) -> DataFrame:
    """Assign every piece a sequence and an offset there, in as few sequences as possible.

    ``pieces`` has the columns of ``PIECE_SCHEMA``. Pieces are dealt by a hash of
    id and piece number into groups of about ``group_rows``, so equal documents
    spread evenly. Each group leaves its last few sequences underfull, which is
    under one in a thousand.
    """
    pieces = materialize(pieces)
    groups = max(1, -(-pieces.count() // group_rows))

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        sizes = rows["length"].tolist()
        bins = improve(best_fit(sizes, length), sizes, length)
        sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
        for number, members in enumerate(bins):
            at = 0
            for i in members:
                sequence[i], offset[i] = (key[0] << 32) + number, at
                at += sizes[i]
        rows["sequence_id"], rows["offset"] = sequence, offset
        return rows.drop(columns="group")

    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    return pieces.withColumn("group", group).groupBy("group").applyInPandas(pack, PACKED_SCHEMA)


def pack_documents(docs: DataFrame, tokenizer_json: str, length: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenise, cut and pack all documents; one row per piece with its sequence and offset."""
    return pack_pieces(cut_pieces(docs, tokenizer_json, length, end_id), length)
