"""Token files: a corpus as compressed token ids, in the order of its documents.

A file is a sequence of groups. Each starts with a header, a table of its documents (id and
number of tokens) and a table of its blocks (number of ids, bits of an id, coded bytes, CRC-32 of the ids);
the coded blocks and a line feed follow. Documents run on from block to block. Every block is
coded on its own by ``range_coder``, so a damaged one is found and harms no other.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finpassage.llm import range_coder

#: Ids in one block, and blocks coded side by side.
BLOCK_IDS, SIDE_BY_SIDE = 1 << 11, 1 << 11
#: Characters of text encoded at once, apart from longer texts, and bytes of text for one file.
GROUP_CHARS, FILE_BYTES = 1 << 20, 1 << 26
#: A worker remembers the ids of so many different pieces of text.
KNOWN_PIECES = 1 << 18
HEAD = struct.Struct("<4sIII")
MAGIC = b"TKN1"
BLOCK = np.dtype([("ids", "<u4"), ("bits", "<u4"), ("bytes", "<u4"), ("crc", "<u4")])
#: Letters of ASCII, Latin, Cyrillic and Chinese, and what else is printable in ASCII.
LETTERS, SIGNS = r"A-Za-zÀ-ÖØ-öø-ʯЀ-ҁҊ-ԯ一-龥", r"!-/:-@\[-`{-~"
#: The pieces into which byte-level tokenizers cut a text before they look for tokens. Where other characters
#: touch one, the rest of the word stays whole.
PIECE = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{LETTERS}]++(?=[\x00-\x7F]|\Z)| ?[0-9]++(?=[\x00-\x7F{LETTERS}]|\Z)"
                   rf"| ?[{SIGNS}]++(?=[ \t\r\n0-9{LETTERS}]|\Z)|[ \t\r\n]+(?=[ \t\r\n][!-~{LETTERS}])|[\t\r\n](?=[!-~{LETTERS}])"
                   r"|[ \t\r\n]*[^ \t\r\n]+|[ \t\r\n]+")
#: What only words that stay whole hold.
UNCUT = re.compile(rf"[^!-~ \t\r\n{LETTERS}]")
#: The characters by which byte-level tokenizers write bytes that aren't printable.
SPELLED = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}


class _Numbers(dict):
    """Numbers pieces of text in the order in which they are first asked for."""

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number


class TextEncoder:
    """Token ids of texts by a tokenizer file.

    Byte-level tokenizers cut texts into pieces that share no token, so each different piece is
    encoded only once. Others get whole texts.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.added = {token.content for token in added}
        # Added tokens are found before the text between them is cut.
        self.at_added = re.compile("(" + ("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or "(?!)") + ")")
        split = self.tokenizer.pre_tokenizer
        self.by_piece = (isinstance(split, pre_tokenizers.ByteLevel) and split.use_regex and not split.add_prefix_space
                         and self.tokenizer.normalizer is None
                         and not any(token.lstrip or token.rstrip or token.single_word for token in added))
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Numbers()
        self.ids, self.ends = np.zeros(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)

    def _pieces(self, text: str) -> list[str]:
        if not self.by_piece:
            return [text]
        parts = self.at_added.split(text)
        if len(parts) == 1:
            return PIECE.findall(text)
        return [piece for i, part in enumerate(parts) for piece in ([part] if i % 2 else PIECE.findall(part))]

    def _encode(self, pieces: list[str]) -> list[list[int]]:
        whole = [not self.by_piece or piece in self.added or UNCUT.search(piece) is not None for piece in pieces]
        cut = "\0".join(piece for piece, uncut in zip(pieces, whole) if not uncut)
        spelled = iter(cut.encode().decode("latin-1").translate(SPELLED).split(chr(SPELLED[0])))
        return [self.tokenizer.encode(piece, add_special_tokens=False).ids if uncut else [token.id for token in self.model.tokenize(next(spelled))]
                for piece, uncut in zip(pieces, whole)]

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the number of each text's."""
        pieces = [self._pieces(text) for text in texts]
        if len(self.numbers) > KNOWN_PIECES or not self.by_piece:
            self._forget()
        known, counts = len(self.numbers), np.array([len(some) for some in pieces], dtype=np.int64)
        number = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(pieces)), np.int64, counts.sum())
        new = list(islice(reversed(self.numbers), len(self.numbers) - known))[::-1]
        if new:
            found = self._encode(new)
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32)])
            self.ends = np.append(self.ends, self.ends[-1] + np.cumsum([len(ids) for ids in found]))
        sizes = self.ends[number + 1] - self.ends[number]
        upto = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.arange(upto[-1]) + np.repeat(self.ends[number] - upto[:-1], sizes)]
        return ids, np.diff(upto[np.append(0, np.cumsum(counts))])


def pack_group(keys: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """One group of documents as bytes, without the line feed."""
    blocks = [ids[at:at + BLOCK_IDS] for at in range(0, len(ids), BLOCK_IDS)]
    coded = [part for at in range(0, len(blocks), SIDE_BY_SIDE) for part in range_coder.encode(blocks[at:at + SIDE_BY_SIDE])]
    table = np.zeros(len(blocks), dtype=BLOCK)
    if blocks:
        table["ids"], table["bytes"] = [len(block) for block in blocks], [len(part) for part in coded]
        table["bits"] = range_coder.id_bits(np.array([block.max() for block in blocks]))
        table["crc"] = [zlib.crc32(block.astype("<u4").tobytes()) for block in blocks]
    documents = zlib.compress(np.diff(keys, prepend=0).astype("<i8").tobytes() + lengths.astype("<i8").tobytes())
    return b"".join([HEAD.pack(MAGIC, len(keys), len(documents), len(blocks)), documents, table.tobytes(), *coded])


def unpack_groups(data: bytes | memoryview, with_ids: bool = True) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
    """Keys, lengths and ids of each group of a file. Damaged data is an error."""
    at, data = 0, memoryview(data)
    while at < len(data):
        try:
            magic, documents, size, blocks = HEAD.unpack_from(data, at)
            if magic != MAGIC:
                raise ValueError("no group starts here")
            at += HEAD.size
            keys, lengths = np.frombuffer(zlib.decompress(data[at:at + size]), dtype="<i8").reshape(2, documents)
            table = np.frombuffer(data, dtype=BLOCK, count=blocks, offset=at + size)
        except (struct.error, zlib.error, ValueError) as error:
            raise ValueError(f"not a token file, or cut short at byte {at}: {error}") from error
        at += size + table.nbytes
        ends = at + np.cumsum(table["bytes"], dtype=np.int64)
        coded = [data[end - size:end] for end, size in zip(ends.tolist(), table["bytes"].tolist())] if with_ids else []
        ids = []
        for first in range(0, len(coded), SIDE_BY_SIDE):
            part = slice(first, first + SIDE_BY_SIDE)
            for number, block in enumerate(range_coder.decode(coded[part], table["ids"][part].astype(np.int64), table["bits"][part]), first):
                if zlib.crc32(block.astype("<u4").tobytes()) != table["crc"][number]:
                    raise ValueError(f"block {number} of the group before byte {ends[-1]} is damaged")
                ids.append(block)
        at = int(ends[-1] if len(ends) else at) + 1
        yield np.cumsum(keys), lengths, np.concatenate(ids or [np.zeros(0, dtype=np.uint32)]) if with_ids else None


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the token ids of all texts, each followed by ``end_id``, into a new folder of token files.

    ``tokenizer`` is the path of a file for the tokenizers library, which every executor can
    read. Documents are in ascending order of their ids within and across files. A null text
    is empty; rows that share an id each count; rows without one are left out.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"),
                                                          F.coalesce(text_col, F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(docs.sparkSession.sparkContext.defaultParallelism, size // FILE_BYTES + 1)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, waiting, n = TextEncoder(tokenizer), [], 0

        def group() -> pa.RecordBatch:
            columns = [np.concatenate(column) for column in zip(*waiting)]
            waiting.clear()
            packed = pack_group(*columns)
            return pa.RecordBatch.from_arrays([pa.array([packed], pa.binary())], ["packed"])

        for batch in batches:
            keys, texts = batch.column("id").to_numpy(), batch.column("text")
            part = np.cumsum(pa.compute.utf8_length(texts).to_numpy(), dtype=np.int64) // GROUP_CHARS
            edges = [*np.flatnonzero(np.diff(part, prepend=-1)).tolist(), len(texts)]
            for a, b in zip(edges, edges[1:]):
                ids, lengths = encoder(texts.slice(a, b - a).to_pylist())
                ids = np.insert(ids, np.cumsum(lengths), np.uint32(end_id))
                waiting.append((keys[a:b], lengths + 1, ids))
                n += len(ids)
                if n >= BLOCK_IDS * SIDE_BY_SIDE:
                    yield group()
                    n = 0
        if n:
            yield group()

    # The text writer stores the bytes as they are and ends each group with a line feed.
    (texts.repartitionByRange(files, "id").sortWithinPartitions("id", "text").mapInArrow(encode, "packed binary")
     .select(F.col("packed").cast("string")).write.text(folder))


def read_tokens(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """One row per document of a folder of token files: ``doc_id``, ``start`` (how many ids all documents
    before it have), ``n_tokens``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers) and ``ids``.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                groups = [(int(keys[0]), int(lengths.sum())) for keys, lengths, _ in unpack_groups(memoryview(content.as_buffer()), False)]
                yield pa.RecordBatch.from_pydict({"path": pa.array([path] * bool(groups), pa.string()),
                                                  "first": pa.array([key for key, _ in groups[:1]], pa.int64()),
                                                  "n": pa.array([sum(n for _, n in groups)] * bool(groups), pa.int64())})

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                before = 0
                for keys, lengths, ids in unpack_groups(memoryview(content.as_buffer())):
                    ends = np.cumsum(lengths)
                    data = memoryview(ids.astype("<u4", copy=False)).cast("B")
                    crc = [zlib.crc32(data[4 * (end - n):4 * end]) for end, n in zip(ends.tolist(), lengths.tolist())]
                    shown = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids.view(np.int32))) \
                        if with_ids else pa.nulls(len(keys), pa.list_(pa.int32()))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([path] * len(keys), pa.string()), pa.array(keys), pa.array(before + ends - lengths), pa.array(lengths),
                         pa.array(crc, pa.int64()), shown], ["path", "doc_id", "place", "n_tokens", "ids_crc32", "ids"])
                    before += int(ends[-1])

    # One row per file, so that this window stays small.
    earlier = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.mapInArrow(totals, "path string, first long, n long").select(
        "path", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    rows = files.mapInArrow(parse, "path string, doc_id long, place long, n_tokens long, ids_crc32 long, ids array<int>")
    found = rows.join(starts, "path").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32", "ids")
    return found if with_ids else found.drop("ids")
