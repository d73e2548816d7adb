"""Compact token files: frequency-ranked ids in a byte-aligned variable-length code.

A file is a Parquet table of blocks in ascending document order. A block holds
the ids of whole documents, about a million of them. Each id is replaced by its
rank among the block's ids by frequency, so that most take one byte: the data
bytes stand in one column, the lengths, two bits for each id, in another. With
its own table of ranks a block is read without any other, and a lost task
rewrites only its own blocks.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from post_analytics.llm.bytelevel import to_chars
from post_analytics.llm.remembered import at_work

BLOCK_TOKENS = 1_000_000

# Words remembered by a Python worker, so that frequent words are encoded once.
REMEMBERED_WORDS = 1_000_000

_BLOCK_SCHEMA = (
    "shard int, block int, shard_offset bigint, tokens bigint, doc_ids binary, counts binary, "
    "ranked_ids binary, lengths binary, data binary"
)
_BYTE = np.arange(4)
# The four lengths that a byte of lengths stands for.
_LENGTHS = ((np.arange(256)[:, None] >> (2 * _BYTE)) & 3).astype(np.uint8) + 1


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Unsigned 32-bit values as (lengths, data): 1 to 4 little-endian bytes each, four lengths to a byte."""
    values = values.astype("<u4")
    codes = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    padded = np.zeros(-(-len(values) // 4) * 4, dtype=np.uint8)
    padded[: len(codes)] = codes
    lengths = (padded.reshape(-1, 4) << (2 * _BYTE).astype(np.uint8)).sum(axis=1, dtype=np.uint8)
    return lengths.tobytes(), values.view(np.uint8).reshape(-1, 4)[_BYTE <= codes[:, None]].tobytes()


def unpack(lengths: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` values that :func:`pack` wrote, by table lookup."""
    sizes = _LENGTHS[np.frombuffer(lengths, dtype=np.uint8)].reshape(-1)[:n]
    values = np.zeros((n, 4), dtype=np.uint8)
    values[_BYTE < sizes[:, None]] = np.frombuffer(data, dtype=np.uint8)
    return values.view("<u4").reshape(-1)


# Words on which lower case, composed accents and the split into letters, digits and signs need no further rule.
_PLAIN_WORD = re.compile(r"[!-&(-;=-~À-ÖØ-öø-įı-ſ]+")
_PIECES = re.compile(r"[a-zß-öø-ſ]+|[0-9]|[^a-z0-9ß-öø-ſ]+")


class WordEncoder(dict):
    """Ids of words (UTF-8, without ASCII white space) as little-endian 32-bit integers, made when first asked for.

    For vocabularies that drop white space and lower-case words, such as those
    with word-end marks: the ids of a text are those of its words.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.packed = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.piece = functools.lru_cache(maxsize=REMEMBERED_WORDS // 4)(self._piece)

    def forget(self) -> None:
        self.clear()
        self.piece.cache_clear()

    def _piece(self, piece: bytes) -> bytes:
        """Ids of a lower-case word, a digit or a run of signs."""
        return b"".join([self.packed[token.id] for token in self.tokenizer.model.tokenize(to_chars(piece))])

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        letters = word.rstrip(b".,;:!?")
        if letters.isalpha():
            ids = self.piece(letters.lower())
            if len(letters) < len(word):
                ids += self.piece(word[len(letters) :])
        elif _PLAIN_WORD.fullmatch(text := word.decode()):
            ids = b"".join([self.piece(p.encode()) for p in _PIECES.findall(text.lower())])
        else:
            ids = b"".join([self.packed[i] for i in self.tokenizer.encode(text, add_special_tokens=False).ids])
        self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """Ids of a whole UTF-8 text."""
        return b"".join(map(self.__getitem__, text.split()))


@functools.lru_cache(maxsize=2)
def load_encoder(path: str) -> WordEncoder:
    """The encoder of the vocabulary file at ``path``, loaded once in each Python worker."""
    return WordEncoder(path)


def _block(doc_ids: list[int], ids: list[bytes]) -> tuple:
    tokens = np.frombuffer(b"".join(ids), dtype="<u4")
    frequency = np.bincount(tokens)
    ranked = np.argsort(-frequency, kind="stable")[: np.count_nonzero(frequency)]
    rank = np.zeros(len(frequency), dtype="<u4")
    rank[ranked] = np.arange(len(ranked))
    lengths, data = pack(rank[tokens])
    counts = np.array([len(x) // 4 for x in ids], dtype="<i8")
    known = np.array([-1 if i is None else i for i in doc_ids], dtype="<i8")
    return len(tokens), known.tobytes(), counts.tobytes(), ranked.astype("<u4").tobytes(), lengths, data


def write_token_files(
    docs: DataFrame, path: str, vocabulary: str, end_id: int, id_column: str = "doc_id", text: str = "text"
) -> None:
    """Encode every text with the vocabulary file, end it with ``end_id`` and write the ids to folder ``path``.

    Documents are written in ascending order of their id. Null texts count as
    empty and hold ``end_id`` alone; rows without an id come first and read back
    as id -1; repeated rows are written as often as they occur. Fails if ``path``
    exists.
    """

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = load_encoder(vocabulary), np.array([end_id], dtype="<u4").tobytes()
        at_work(encoder)
        shard, number, offset = TaskContext.get().partitionId(), 0, 0
        columns = [part.strip().split(" ")[0] for part in _BLOCK_SCHEMA.split(",")]
        doc_ids, ids, size = [], [], 0

        def full() -> pd.DataFrame:
            nonlocal number, offset, doc_ids, ids, size
            block = _block(doc_ids, ids)
            row = pd.DataFrame([(shard, number, offset, *block)], columns=columns)
            number, offset, doc_ids, ids, size = number + 1, offset + block[0], [], [], 0
            return row

        for batch in batches:
            for doc_id, content in zip(batch["doc_id"].tolist(), batch["text"]):
                doc_ids.append(None if doc_id != doc_id else doc_id)
                ids.append(encoder.encode(content) + end)
                size += len(ids[-1]) // 4
                if size >= BLOCK_TOKENS:
                    yield full()
        if ids:
            yield full()

    texts = docs.select(
        F.coalesce(F.col(id_column), F.lit(-1)).cast("bigint").alias("doc_id"),
        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"),
    )
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(blocks, _BLOCK_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the token files at ``path``: ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` counts the ids of all documents before this one; ``token_ids`` is
    binary, little-endian unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ranked = np.frombuffer(row.ranked_ids, dtype="<u4")
                ids = ranked[unpack(row.lengths, row.data, row.tokens)].tobytes()
                counts = np.frombuffer(row.counts, dtype="<i8")
                ends = np.cumsum(counts)
                starts = ends - counts
                yield pd.DataFrame(
                    {
                        "doc_id": np.frombuffer(row.doc_ids, dtype="<i8"),
                        "start": row.before + row.shard_offset + starts,
                        "n_tokens": counts,
                        "token_ids": [ids[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())],
                    }
                )

    blocks = spark.read.parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    starts = shards.select("shard", F.coalesce(before, F.lit(0)).alias("before"))  # one row for each file
    return blocks.join(F.broadcast(starts), "shard").mapInPandas(
        documents, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    )
