"""Packing token pieces into training sequences of a fixed length.

Best-two-fit: a sequence is filled greedily with the longest piece that fits.
Then its shortest piece gives way to two waiting pieces, if together they fill
the room better. Pieces are dealt at random into groups of about two million
tokens that are packed side by side, so a group wastes at most its last
sequence and no task grows with the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens.llm.store import staged
from fundlens.llm.tokens import word_ids

SEQUENCE_TOKENS = 4096
GROUP_TOKENS = 2_000_000
END_OF_TEXT = np.array([1], dtype="<u4").tobytes()


def token_pieces(docs: DataFrame, tokenizer: str, limit: int = SEQUENCE_TOKENS,
                 with_ids: bool = False) -> DataFrame:
    """Encode each text, end it with id 1, and cut it where it passes ``limit``.

    Returns doc_id, piece (from 0), start (the document's ids before it), length,
    ids_crc32 and, on request, ids (little-endian unsigned 32-bit). A null or
    empty text is the single id 1. Other columns of ``docs`` are not used.
    """
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_ids(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = words.text(text) + END_OF_TEXT
                for piece, at in enumerate(range(0, len(ids), 4 * limit)):
                    part = ids[at:at + 4 * limit]
                    row = (doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part))
                    rows.append((*row, part) if with_ids else row)
            out = pd.DataFrame(rows, columns=names)
            yield out.astype({"doc_id": "Int64"})

    schema += ", ids binary" if with_ids else ""
    names = [part.split()[0] for part in schema.split(", ")]
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInPandas(encode, schema)


def best_two_fit(lengths: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; every length is from 1 to ``limit``."""
    order = np.argsort(lengths, kind="stable")
    count = np.bincount(lengths, minlength=limit + 1)
    first = np.concatenate([[0], np.cumsum(count)])  # of each length's pieces in order
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    left, number = len(lengths), 0

    def take(length: int) -> int:
        count[length] -= 1
        return order[first[length] + count[length]]

    while left:
        chosen: list[tuple[int, int]] = []
        gap = limit
        while gap and (fits := np.flatnonzero(count[:gap + 1])).size:
            length = int(fits[-1])
            chosen.append((take(length), length))
            gap -= length
        if gap and len(chosen) > 1:
            last, shortest = chosen[-1]
            room = gap + shortest
            waiting = np.flatnonzero(count[:room])
            if waiting.size:
                # for each first length, the longest second one that still fits
                at = np.searchsorted(waiting, room - waiting, side="right") - 1
                second = np.where(at >= 0, waiting[at], 0)
                alone = (second == waiting) & (count[waiting] < 2)
                at = np.where(alone, at - 1, at)
                second = np.where(at >= 0, waiting[at], 0)
                total = np.where(at >= 0, waiting + second, 0)
                best = int(total.argmax())
                if total[best] > shortest:
                    order[first[shortest] + count[shortest]] = last
                    count[shortest] += 1
                    chosen[-1:] = [(take(int(x)), int(x)) for x in (waiting[best], second[best])]
        at = 0
        for i, length in chosen:
            sequence[i], offset[i] = number, at
            at += length
        left -= len(chosen)
        number += 1
    return sequence, offset


def pack(pieces: DataFrame, limit: int = SEQUENCE_TOKENS, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Place every piece: adds sequence_id and offset, keeps all columns.

    ``pieces`` has doc_id, piece, ids_crc32 and length (1 to ``limit``), and should
    be a stored table, as it is read twice. An empty table gives an empty result.
    """
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    groups = max(1, -(-tokens // group_tokens))
    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def fill(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece", "ids_crc32"], ignore_index=True)
        sequence, offset = best_two_fit(rows["length"].to_numpy(), limit)
        return rows.drop(columns="pack_group").assign(sequence_id=(key[0] << 32) + sequence, offset=offset)

    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInPandas(fill, schema)


def pack_documents(docs: DataFrame, tokenizer: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """All texts as placed pieces: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    return pack(staged(token_pieces(docs, tokenizer, limit), "pieces"), limit)
