"""Byte-level BPE encoding over deduplicated words, and decoding through a vocabulary lookup.

Spark splits the texts into words. Each task dictionary-encodes its documents in blocks, storing a
block's distinct words and the dictionary index of the word at each position. The corpus's distinct
words are sharded by hash, so each word is tokenized once, on one shard. The token ids are then
joined back to the blocks and expanded by position. A word is shuffled once per block regardless of
its frequency. The positions are never shuffled, because the blocks are bucketed.
"""

from __future__ import annotations

import itertools
import json
import math
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    concat,
    get,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType, StructField, StructType
from tokenizers import Tokenizer

from rosterlake.llm.frames import materialize_bucketed
from rosterlake.llm.texts import as_bytes, slice_by_size, offsets, release_memory

# A word includes its leading whitespace, and its initial letters are split from any punctuation.
# The tokenizer also splits at these boundaries, so a word encodes the same alone as in context.
_WORD_PATTERN = r"(?U)\s*+(?:\p{L}++(?=[\s\p{P}])|\S++)|\s++"

# Per-row overhead far exceeds the cost of a lookup, so each row joins several token ids at once.
_IDS_PER_ROW = 8
_OVERFLOW_MARKER = 255
# Words are shuffled in binary payloads, each word terminated by a byte that never occurs in UTF-8.
_WORD_END = b"\xff"


class ByteLevelBpe:
    """A byte-level BPE tokenizer in the JSON format of the `tokenizers` library.

    Truncation and padding settings are ignored. Raises `ValueError` if the tokenizer could encode
    a word differently in isolation than in context.
    """

    def __init__(self, config: dict):
        pre_tokenizer = config.get("pre_tokenizer") or {}
        is_word_local = (
            config["model"]["type"] == "BPE"
            and not config["model"].get("dropout")
            and not config.get("normalizer")
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and all(map(_is_word_local_token, config["added_tokens"]))
        )
        if not is_word_local:
            raise ValueError("only plain byte-level BPE can be encoded word by word")
        self.json = json.dumps({**config, "truncation": None, "padding": None})
        added = [token["id"] for token in config["added_tokens"]]
        # The id after the highest token id is the sentinel that ends each word's ids in a payload.
        self.word_end = max([*config["model"]["vocab"].values(), *added]) + 1

    @classmethod
    def load(cls, path: str) -> ByteLevelBpe:
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def pieces(self) -> pa.Table:
        """Return a lookup table from token id to token bytes."""
        # The vocabulary maps printable bytes to themselves and the rest to code points from U+0100.
        printable = [
            byte for byte in range(256) if byte != 32 and chr(byte).isprintable()
        ]
        non_printable = sorted(set(range(256)) - set(printable))
        char_to_byte = {chr(byte): byte for byte in printable}
        char_to_byte |= {chr(256 + i): byte for i, byte in enumerate(non_printable)}
        vocabulary = Tokenizer.from_str(self.json).get_vocab()
        pieces = [
            (
                bytes(map(char_to_byte.get, token))
                if set(token) <= char_to_byte.keys()
                else token.encode()
            )
            for token in vocabulary
        ]
        return pa.table(
            {"id": pa.array(vocabulary.values(), pa.int32()), "piece": pieces}
        )


def _is_word_local_token(added: dict) -> bool:
    content = added["content"]
    has_no_match_flags = not (
        added["lstrip"] or added["rstrip"] or added["single_word"]
    )
    return (
        has_no_match_flags and content.split() == [content] and not content[0].isalpha()
    )


def encode(
    documents: DataFrame,
    tokenizer: ByteLevelBpe,
    key: str = "doc_id",
    text: str = "text",
    block_words: int = 2_000_000,
    shard_words: int = 250_000,
) -> DataFrame:
    """Encode every text without adding special tokens.

    Return one row per input row, including duplicates, with the unchanged `key`, `token_ids`, and
    `token_bytes` (the same ids as little-endian uint32, for data loaders). A null or empty text
    produces no ids. Other columns are dropped.

    A task holds about `block_words` positions, or at most about `shard_words` words, at once.
    """
    words = regexp_extract_all(
        coalesce(col(text).cast("string"), lit("")), lit(_WORD_PATTERN), 0
    )
    key_type = documents.schema[key].dataType
    block_schema = StructType.fromDDL(
        "block string, size long, words binary, positions binary, lengths binary"
    ).add("keys", ArrayType(key_type))
    blocks = materialize_bucketed(
        documents.select(col(key).alias("key"), words.alias("words")).mapInArrow(
            partial(_build_blocks, block_words), block_schema
        ),
        "block",
    )
    shards = math.ceil((blocks.agg(F.sum("size")).first()[0] or 1) / shard_words)
    encoded_words = (
        blocks.select("block", "words")
        .mapInArrow(
            partial(_partition_words, shards), "block string, shard int, words binary"
        )
        .repartitionById(shards, "shard")
        .mapInArrow(
            partial(_encode_shard, tokenizer), "block string, shard int, ids binary"
        )
    )
    output_schema = StructType(
        [
            StructField("key", key_type),
            *StructType.fromDDL("ids array<int>, bytes binary"),
        ]
    )
    sentinel_id = tokenizer.word_end
    return (
        blocks.groupBy("block")
        .cogroup(encoded_words.groupBy("block"))
        .applyInArrow(
            lambda block, payloads: _assemble_token_ids(
                block, payloads, shards, sentinel_id
            ),
            output_schema,
        )
        .toDF(key, "token_ids", "token_bytes")
    )


def decode(
    encoded: DataFrame,
    tokenizer: ByteLevelBpe,
    ids: str = "token_ids",
    text: str = "text",
) -> DataFrame:
    """Replace the `ids` column with the decoded `text` column, including special tokens.

    All rows and other columns are preserved, but an existing `text` column is overwritten. A null
    array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 bytes
    become U+FFFD.

    Ids are looked up with a broadcast join against the vocabulary. This keeps each document's
    tokens contiguous and in order, so reassembling them needs no shuffle.
    """
    passthrough = encoded.drop(ids, text)
    # Passthrough columns are attached to each document's first chunk as a header. The literal keeps
    # the struct non-empty when there are none.
    header = struct(lit(True), *[encoded[f"`{name}`"] for name in passthrough.columns])
    chunk_starts = sequence(lit(1), greatest(size("ids"), lit(1)), lit(_IDS_PER_ROW))
    id_chunks = transform(
        chunk_starts, lambda start: F.slice("ids", start, _IDS_PER_ROW)
    )
    chunked = (
        encoded.select(col(ids).alias("ids"), array(header).alias("head"))
        .select(inline(arrays_zip(id_chunks, "head")))
        .toDF("ids", "head")
    )
    vocabulary = broadcast(encoded.sparkSession.createDataFrame(tokenizer.pieces()))
    piece_cols = []
    for i in range(_IDS_PER_ROW):
        join_condition = get("ids", i) == col(f"id_{i}")
        chunked = chunked.join(
            vocabulary.toDF(f"id_{i}", f"piece_{i}"), join_condition, "left"
        )
        piece_cols.append(coalesce(f"piece_{i}", lit(b"")))
    return chunked.select("head", concat(*piece_cols).alias("piece")).mapInArrow(
        partial(_concat_pieces, text),
        StructType([*passthrough.schema]).add(text, "string"),
    )


def _build_blocks(
    block_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for first_batch in batches:
        yield _build_block(first_batch, batches, block_words)
        release_memory()


def _build_block(
    first_batch: pa.RecordBatch, batches: Iterator[pa.RecordBatch], capacity: int
) -> pa.RecordBatch:
    """Build one block, dictionary-encoding each batch before reading the next."""
    keys, lengths, dict_encoded = [], [], []
    for batch in itertools.chain([first_batch], batches):
        keys.append(pa.concat_arrays([batch["key"]]))
        lengths.append(batch["words"].value_lengths().to_numpy())
        dict_encoded.append(batch["words"].flatten().dictionary_encode())
        capacity -= len(batch) + len(dict_encoded[-1])
        if capacity <= 0:
            break
    dict_encoded = pa.concat_arrays(dict_encoded)
    indices = dict_encoded.indices.to_numpy()
    # For better compression, give frequent words low indices and keep similar words adjacent.
    word_counts = pa.table(
        {"count": np.bincount(indices), "word": dict_encoded.dictionary}
    )
    sort_order = pc.sort_indices(
        word_counts, [("count", "descending"), ("word", "ascending")]
    ).to_numpy()
    words = _WORD_END.join([*as_bytes(dict_encoded.dictionary.take(sort_order)), b""])
    row = {
        "block": uuid.uuid4().hex,
        "size": len(sort_order),
        "words": zstandard.compress(words),
        "positions": _compress_ints(np.argsort(sort_order).astype(np.int32)[indices]),
        "lengths": _compress_ints(np.concatenate(lengths)),
    }
    keys = pa.concat_arrays(keys)
    key_list = pa.ListArray.from_arrays([0, len(keys)], keys)
    return pa.RecordBatch.from_pylist([row]).append_column("keys", key_list)


def _iter_words_with_shards(
    compressed: bytes, shards: int
) -> Iterator[tuple[bytes, int]]:
    """Yield `(word, shard)` for each of a block's distinct words, in dictionary index order."""
    for match in re.finditer(b"(?s).*?" + _WORD_END, zstandard.decompress(compressed)):
        yield match[0], xxhash.xxh32_intdigest(match[0]) % shards


def _partition_words(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash-partition each block's words into one binary payload per shard."""
    for batch in batches:
        for block_id, compressed in zip(batch["block"], batch["words"]):
            payloads = defaultdict(bytearray)
            for word, shard in _iter_words_with_shards(compressed.as_py(), shards):
                payloads[shard] += word
            yield pa.record_batch(
                {
                    "block": pa.repeat(block_id, len(payloads)),
                    "shard": pa.array(payloads.keys(), pa.int32()),
                    "words": pa.array(payloads.values(), pa.binary()),
                }
            )


def _encode_shard(
    tokenizer: ByteLevelBpe, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each payload's words as token ids, caching the result for each distinct word."""
    model, id_dtype = Tokenizer.from_str(tokenizer.json), np.min_scalar_type(
        tokenizer.word_end
    )

    @cache
    def encode_word(word: bytes) -> bytes:
        ids = model.encode(word.decode(), add_special_tokens=False).ids
        return np.array([*ids, tokenizer.word_end], id_dtype).tobytes()

    for batch in batches:
        word_lists = (
            payload.as_py().split(_WORD_END)[:-1] for payload in batch["words"]
        )
        ids = pa.array(
            [b"".join(map(encode_word, words)) for words in word_lists], pa.binary()
        )
        yield batch.select(["block", "shard"]).append_column("ids", ids)
    del model, encode_word
    release_memory()


def _ids_by_slot(
    block: pa.Table, payloads: pa.Table, shards: int, sentinel_id: int
) -> pa.Array:
    id_bytes = b"".join(payloads.sort_by("shard")["ids"].to_pylist())
    ids = np.frombuffer(id_bytes, np.min_scalar_type(sentinel_id))
    token_counts = np.diff(np.flatnonzero(ids == sentinel_id), prepend=-1) - 1
    ids_by_word = pa.ListArray.from_arrays(
        offsets(token_counts), ids[ids != sentinel_id].astype("<i4")
    )
    shard_ids = [
        shard for _, shard in _iter_words_with_shards(block["words"][0].as_py(), shards)
    ]
    return ids_by_word.take(np.argsort(np.argsort(shard_ids, kind="stable")))


def _assemble_token_ids(
    block: pa.Table, payloads: pa.Table, shards: int, sentinel_id: int
) -> pa.Table:
    """Build the token ids of each document in a block by looking up the word at each position."""
    id_lookup = _ids_by_slot(block, payloads, shards, sentinel_id)
    release_memory()
    word_indices, lengths = (
        _decompress_ints(block[name][0].as_py()) for name in ("positions", "lengths")
    )
    doc_offsets = offsets(lengths)
    keys = block["keys"][0].values
    output_batches = []
    for doc_slice in slice_by_size(lengths + 1, 100_000):
        ids_by_word = id_lookup.take(
            word_indices[doc_offsets[doc_slice.start] : doc_offsets[doc_slice.stop]]
        )
        token_offsets = ids_by_word.offsets.to_numpy()[offsets(lengths[doc_slice])]
        buffers = [
            None,
            pa.py_buffer(4 * token_offsets),
            pa.py_buffer(ids_by_word.values.to_numpy()),
        ]
        columns = {
            "key": keys[doc_slice],
            "ids": pa.ListArray.from_arrays(token_offsets, ids_by_word.values),
            "bytes": pa.Array.from_buffers(
                pa.binary(), len(token_offsets) - 1, buffers
            ),
        }
        output_batches.append(pa.record_batch(columns))
    release_memory()
    return pa.Table.from_batches(output_batches)


def _concat_pieces(
    text: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate token bytes into documents, which start at each header and may span batches."""

    def build_output_batch(
        headers: pa.StructArray, doc_bytes: list[bytes]
    ) -> pa.RecordBatch:
        texts = pa.array(
            [raw.decode(errors="replace") for raw in doc_bytes], pa.string()
        )
        return (
            pa.RecordBatch.from_struct_array(headers)
            .append_column(text, texts)
            .remove_column(0)
        )

    release_memory()
    pending_header, pending_chunks = None, []
    for batch in batches:
        doc_starts = np.flatnonzero(batch["head"].is_valid())
        pieces_by_doc = pa.ListArray.from_arrays(
            [0, *doc_starts, len(batch)], batch["piece"]
        )
        continuation, *doc_bytes = as_bytes(
            pc.binary_join(pieces_by_doc, pa.scalar(b"", pieces_by_doc.type.value_type))
        )
        pending_chunks.append(continuation)
        if doc_bytes:
            headers = batch["head"].take(doc_starts)
            if pending_header is not None:
                headers = pa.concat_arrays([pending_header, headers])
                doc_bytes.insert(0, b"".join(pending_chunks))
            yield build_output_batch(headers[:-1], doc_bytes[:-1])
            pending_header = headers[-1:]
            pending_chunks = doc_bytes[-1:]
    if pending_header is not None:
        yield build_output_batch(pending_header, [b"".join(pending_chunks)])


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers as one byte each, followed by overflow values in byte planes.

    This layout groups similar bytes, which lets the entropy coder approach the minimum size.
    """
    clipped = np.minimum(values, _OVERFLOW_MARKER).astype(np.uint8)
    byte_planes = (
        values[clipped == _OVERFLOW_MARKER]
        .astype("<i4")
        .view(np.uint8)
        .reshape(-1, 4)
        .T
    )
    compression_params = zstandard.ZstdCompressionParameters.from_level(1, min_match=7)
    compressor = zstandard.ZstdCompressor(compression_params=compression_params)
    return len(clipped).to_bytes(4) + compressor.compress(
        clipped.tobytes() + byte_planes.tobytes()
    )


def _decompress_ints(compressed: bytes) -> np.ndarray:
    decompressed = np.frombuffer(zstandard.decompress(compressed[4:]), np.uint8)
    clipped, byte_planes = np.split(decompressed, [int.from_bytes(compressed[:4])])
    values = clipped.astype(np.int32)
    values[clipped == _OVERFLOW_MARKER] = np.frombuffer(
        byte_planes.reshape(4, -1).T.tobytes(), "<i4"
    )
    return values
