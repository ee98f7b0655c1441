"""Packing documents into training sequences of equal length and similar cost.

Documents are turned into token ids and cut where they exceed a sequence. The
pieces are dealt at random into groups of bounded size. In each group they are
placed from the longest down, each into the cheapest sequence that has room,
where the cost of a piece has a linear part and a quadratic one for attention.
"""

from __future__ import annotations

import heapq
import itertools
import math
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read_table, settle

SEQUENCE_TOKENS = 4096
#: Ends every document.
END_ID = 2
#: A piece costs its length times (1 + length / this).
ATTENTION_SPAN = 2048
#: Texts of about so many bytes are encoded together, and so many new words: the tokenizer's answer takes hundreds of bytes for each.
STEP_BYTES, STEP_WORDS = 2 << 20, 16_384
#: A group holds about so many tokens and pieces, at most.
GROUP_TOKENS, GROUP_PIECES = 4_000_000, 20_000


class WordEncoder:
    """Token ids of texts by a tokenizer that never joins text across spaces.

    Most words of a corpus recur, so the ids of a word are kept once known. When
    more than ``most_words`` words or ``most_ids`` ids are kept, the quarter that
    was met first stays, which has nearly all of the frequent words.
    """

    def __init__(self, path: str, most_words: int = 800_000, most_ids: int = 6_000_000):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.most_words, self.most_ids = Tokenizer.from_file(path), most_words, most_ids
        self.place: dict[str, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def forget(self) -> None:
        keep = len(self.place) // 4 if len(self.ids) <= self.most_ids else 0
        self.place = dict(itertools.islice(self.place.items(), keep))
        del self.ends[keep + 1:], self.ids[self.ends[keep]:]

    def learn(self, words: list[str]) -> None:
        """Encode new words as one text and give each the ids that start inside it."""
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        begins = np.fromiter(map(itemgetter(0), found.offsets), np.int64, len(found.ids))
        self.ends.frombytes((len(self.ids) + np.searchsorted(begins, np.cumsum(sizes + 1) - 1)).astype(np.int64).tobytes())
        self.ids.extend(found.ids)
        self.place.update(zip(words, range(len(self.place), len(self.place) + len(words))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and how many each has."""
        if len(self.place) > self.most_words or len(self.ids) > self.most_ids:
            self.forget()
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        at = np.fromiter(map(self.place.get, words, itertools.repeat(-1)), np.int64, len(words))
        if len(new := np.flatnonzero(at < 0)):
            for low in range(0, len(new), STEP_WORDS):
                self.learn([words[i] for i in new[low:low + STEP_WORDS].tolist()])
            at[new] = np.arange(len(self.place) - len(new), len(self.place))
        at = at[coded.indices.to_numpy()]
        ends, ids = np.frombuffer(self.ends, np.int64), np.frombuffer(self.ids, np.uint32) if self.ids else np.empty(0, np.uint32)
        starts, sizes = ends[at], ends[at + 1] - ends[at]
        total = np.concatenate([[0], np.cumsum(sizes)])
        words_before = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])
        return ids[np.repeat(starts - total[:-1], sizes) + np.arange(total[-1])], np.diff(total[words_before])


@lru_cache(maxsize=1)
def encoder_for(path: str) -> WordEncoder:
    """One encoder per worker process, which later tasks find warm."""
    return WordEncoder(path)


def cut_pieces(keys: pa.Array, ids: np.ndarray, counts: np.ndarray, capacity: int) -> pa.RecordBatch:
    """End every document and cut it into pieces."""
    sizes = counts + 1
    ends = np.cumsum(sizes)
    whole = np.insert(ids, np.cumsum(counts), END_ID).astype("<u4")
    pieces = -(-sizes // capacity)
    doc = np.repeat(np.arange(len(sizes)), pieces)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
    length = np.minimum(capacity, sizes[doc] - start)
    bounds = np.append(ends[doc] - sizes[doc] + start, len(whole)).astype(np.int32) * 4
    data = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(bounds), pa.py_buffer(whole)])
    return pa.record_batch([keys.take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(sizes[doc]), data],
                           ["doc_id", "start", "length", "doc_tokens", "ids"])


def token_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens.

    ``ids`` holds little-endian unsigned 32-bit ids, ``start`` the document's ids
    before them and ``doc_tokens`` all its ids, with ``END_ID`` at the end. A null
    text has only that one.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer)
        for batch in batches:
            texts = batch[1].fill_null("")
            part = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)) // STEP_BYTES
            edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
            for low, high in itertools.pairwise(edges):
                yield cut_pieces(batch[0].slice(low, high - low), *encoder.encode(texts.slice(low, high - low)), capacity)

    return docs.select(F.col(key).cast("long"), F.col(text).cast("string")).mapInArrow(cut, "doc_id long, start long, length long, doc_tokens long, ids binary")


def place(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """For pieces sorted from the longest down: the sequence of each, and its offset there.

    A cheap sequence without room for a piece waits until the pieces are short enough for it.
    """
    ready = [(0.0, capacity, i) for i in range(max(1, math.ceil(lengths.sum() / capacity)))]
    waiting: list[tuple[int, float, int]] = []
    opened, sequence, offset = len(ready), np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for k, length in enumerate(lengths.tolist()):
        while waiting and -waiting[0][0] >= length:
            left, cost, i = heapq.heappop(waiting)
            heapq.heappush(ready, (cost, -left, i))
        while ready and ready[0][1] < length:
            cost, left, i = heapq.heappop(ready)
            heapq.heappush(waiting, (-left, cost, i))
        if ready:
            cost, left, i = heapq.heappop(ready)
        else:
            cost, left, i = 0.0, capacity, opened
            opened += 1
        sequence[k], offset[k] = i, capacity - left
        if left > length:
            heapq.heappush(ready, (cost + length * (1 + length / ATTENTION_SPAN), left - length, i))
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; a sequence has no gaps.

    Pass a settled table: it is read twice, and its rows are dealt by position.
    """
    total = pieces.agg(F.sum("length").alias("tokens"), F.count("*").alias("pieces")).first()
    groups = max(1, math.ceil((total["tokens"] or 0) / GROUP_TOKENS), math.ceil(total["pieces"] / GROUP_PIECES))

    def fill(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], ignore_index=True)
        sequence, offset = place(frame["length"].to_numpy(), capacity)
        return frame.assign(sequence_id=frame["packing_group"] * 2**32 + sequence, offset=offset).drop(columns="packing_group")

    dealt = pieces.withColumn("packing_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)).cast("long"))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("packing_group").applyInPandas(fill, f"{columns}, sequence_id long, offset long")


def packed(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids in place of the ids."""
    pieces = token_pieces(docs, tokenizer).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(settle(pieces, "token-pieces")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences."""
    return packed(read_table(spark, folder, "documents", "doc_id", "text"), default_tokenizer())
