"""Encode documents to BPE token ids and decode them using a `tokenizers` JSON file.

The file's normalizer and pre-tokenizer split the text into words, which `bpe_encoder` encodes.
Decoding looks up each token's bytes in an offset table. No shuffle is required.
"""

import hashlib
import json
import re
from array import array
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from dishledger.llm.arrays import Lists, list_array, lengths_to_offsets, to_utf8_bytes
from dishledger.llm.bpe_encoder import BacktrackingEncoder
from dishledger.llm.steps import Columns, add_columns

# Byte-level vocabularies map these bytes to the same code point, and all others to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHER_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_SYMBOL_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte for index, byte in enumerate(_OTHER_BYTES)
}
# Added to the code point of a word's last symbol so that it becomes a distinct symbol.
_END_OF_WORD_OFFSET = 0x200

_SLICE_BYTES = 2 << 20
_MAX_CACHED_CHUNKS = 600_000
_MAX_CACHED_CHUNK_CHARS = 40
_MAX_CACHE_PIECES = 64
_ENCODED_CHUNK_SCHEMA = pa.schema(
    {"chunk": pa.large_string(), "ids": pa.large_binary()}
)
_PROBE_TEXT = "It's  a test,\n\n of 12 cuts. \n\tÉté (x)\ny "


def encode_documents(docs_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add `token_ids` and `n_tokens`. Special tokens in the text are recognised, but none are inserted."""
    codec = _broadcast_codec(docs_df, tokenizer_file)

    def encode_batch(texts: pa.Array) -> Columns:
        ids = codec.value.encode(texts)
        return [list_array(*ids), ids.sizes]

    return add_columns(
        docs_df, encode_batch, "token_ids array<int>, n_tokens long", size=_SLICE_BYTES
    )


def decode_documents(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode `token_ids` into `decoded`, keeping special tokens. Nulls and unknown ids decode to empty text."""
    codec = _broadcast_codec(encoded_df, tokenizer_file)

    def decode_batch(ids: pa.ListArray) -> Columns:
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        return [
            codec.value.decode(Lists(ids.flatten().fill_null(-1).to_numpy(), offsets))
        ]

    return add_columns(encoded_df, decode_batch, "decoded string", source="token_ids")


def compute_round_trip_digests(docs_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode in one pass, for comparing tokenizations without storing them.

    Adds `n_tokens`, `ids_sha256` (of the ids as little-endian 32-bit integers) and `decoded_sha256` (of UTF-8).
    """
    codec = _broadcast_codec(docs_df, tokenizer_file)

    def digest_batch(texts: pa.Array) -> Columns:
        ids = codec.value.encode(texts)
        id_digests = [
            hashlib.sha256(ids.at(row).astype("<u4")).hexdigest()
            for row in range(len(texts))
        ]
        return [
            ids.sizes,
            id_digests,
            [
                hashlib.sha256(text.encode()).hexdigest()
                for text in codec.value.decode(ids)
            ],
        ]

    return add_columns(
        docs_df,
        digest_batch,
        "n_tokens long, ids_sha256 string, decoded_sha256 string",
        size=_SLICE_BYTES,
    )


def _broadcast_codec(df: DataFrame, tokenizer_file: str) -> Broadcast:
    """Load and broadcast the codec, so only the driver needs the file.

    The broadcast size depends on the vocabulary, not the corpus.
    """
    return df.sparkSession.sparkContext.broadcast(
        Codec(Path(tokenizer_file).read_text(encoding="utf-8"))
    )


class Codec:
    """A byte-level BPE tokenizer with an optional end-of-word suffix. Other tokenizer types raise ValueError."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        self._suffix = model.get("end_of_word_suffix") or ""
        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._text_rules = json.dumps(
            spec | {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []}
        )
        _check_supported(spec, self._text_rules)

        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._encoder = BacktrackingEncoder(
            {
                self._symbols(text): token_id
                for text, token_id in model["vocab"].items()
            },
            [(self._symbols(left), self._symbols(right)) for left, right in merges],
        )
        self._cache = _ENCODED_CHUNK_SCHEMA.empty_table()

        # Without a decoder, decoding joins the raw token strings with spaces.
        self._separator = b"" if spec["decoder"] else b" "
        vocab = model["vocab"] | self._special_ids
        bytes_by_id = [b""] * (max(vocab.values()) + 2)
        for text, token_id in vocab.items():
            is_byte_level = spec["decoder"] and all(
                symbol in _SYMBOL_TO_BYTE for symbol in text
            )
            bytes_by_id[token_id] = (
                bytes(map(_SYMBOL_TO_BYTE.get, text))
                if is_byte_level
                else self._separator + text.encode()
            )
        self._token_bytes = pa.array(bytes_by_id, pa.large_binary())

    def encode(self, texts: pa.Array) -> Lists:
        """Return the token ids of each text. Chunks are deduplicated so each is encoded only once."""
        chunks, first_chunk_indices = _split_into_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        data, offsets = to_utf8_bytes(
            self._packed_ids(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return Lists(data.view(np.int32), offsets[first_chunk_indices] // 4)

    def decode(self, ids: Lists) -> list[str]:
        """Decode token ids to text using the byte lookup table. Unknown ids map to its last entry."""
        unknown_id = len(self._token_bytes) - 1
        data, offsets = to_utf8_bytes(
            self._token_bytes.take(
                np.where(ids.values < 0, unknown_id, np.minimum(ids.values, unknown_id))
            )
        )
        spans = pairwise(offsets[ids.offsets].tolist())
        return [
            str(data[start + len(self._separator) : stop], "utf-8", "replace")
            for start, stop in spans
        ]

    @cached_property
    def _splitter(self) -> "_WordSplitter":
        return _WordSplitter(self._text_rules)

    def _packed_ids(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of each distinct chunk, packed as bytes.

        The cache is the probe side of the lookup, so no hash table has to be built for it.
        """
        match_indices = pc.index_in(self._cache["chunk"], chunks)
        hit_indices = match_indices.drop_null().to_numpy()
        cached_ids = self._cache["ids"].filter(match_indices.is_valid())
        miss_indices = np.delete(np.arange(len(chunks)), hit_indices)
        new_chunks = chunks.take(miss_indices)
        new_ids = pa.array(
            [self._encode_chunk(chunk) for chunk in new_chunks.to_numpy(False)],
            pa.large_binary(),
        )
        self._remember(pa.table([new_chunks, new_ids], schema=_ENCODED_CHUNK_SCHEMA))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )

    def _remember(self, encoded_chunks: pa.Table) -> None:
        """Add short chunks to the cache. It uses Arrow because Python objects would take several times the memory."""
        short_chunks = encoded_chunks.filter(
            pc.less_equal(
                pc.utf8_length(encoded_chunks["chunk"]), _MAX_CACHED_CHUNK_CHARS
            )
        )
        if len(self._cache) + len(short_chunks) > _MAX_CACHED_CHUNKS:
            # Frequent chunks are cached early, so evict the newer half, which holds the rare ones.
            self._cache = self._cache[: _MAX_CACHED_CHUNKS // 2]
        self._cache = pa.concat_tables([self._cache, short_chunks])[:_MAX_CACHED_CHUNKS]
        if self._cache["chunk"].num_chunks > _MAX_CACHE_PIECES:
            self._cache = self._cache.combine_chunks()

    def _encode_chunk(self, chunk: str) -> bytes:
        ids = []
        for segment in self._special_pattern.split(chunk):
            if segment in self._special_ids:
                ids.append(self._special_ids[segment])
                continue
            for word in self._splitter.words(segment):
                ids += self._encoder.encode(
                    _mark_end_of_word(word) if self._suffix else word
                )
        return array("i", ids).tobytes()

    def _symbols(self, token: str) -> str:
        stem = token.removesuffix(self._suffix)
        return _mark_end_of_word(stem) if stem and stem != token else token


class _WordSplitter:
    """Wraps a tokenizer file's normalizer and pre-tokenizer, whose Unicode tables define word boundaries."""

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

    def words(self, text: str) -> list[str]:
        return [word for word, _ in self._split(self._normalize(text))]


def _mark_end_of_word(word: str) -> str:
    return word[:-1] + chr(ord(word[-1]) + _END_OF_WORD_OFFSET)


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts wherever a space or line feed follows a visible character.

    Returns the chunks and the index of each text's first chunk.
    """
    data, offsets = to_utf8_bytes(texts)
    is_visible_char_end = (data > 0x20) & (data < 0x7F)
    is_visible_char_end[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible_char_end[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(boundaries, offsets)


def _check_supported(spec: dict, splitter_json: str) -> None:
    model = spec["model"]
    alphabet = {
        symbol + suffix
        for symbol in _SYMBOL_TO_BYTE
        for suffix in ("", model.get("end_of_word_suffix") or "")
    }
    if model["type"] != "BPE" or not alphabet.issubset(model["vocab"]):
        raise ValueError("Only byte-level BPE tokenizers are supported")
    if any(
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ):
        raise ValueError(
            "Dropout, subword prefixes and ignore_merges are not supported"
        )
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        raise ValueError("The decoder must be ByteLevel or absent")
    for token in spec["added_tokens"]:
        options = (
            token[option]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
        if any(options) or re.search(r"\s", token["content"]):
            raise ValueError(
                f"The added token {token['content']!r} must match as it is and hold no white space"
            )
    splitter = _WordSplitter(splitter_json)
    chunks = _split_into_chunks(pa.array([_PROBE_TEXT]))[0].to_pylist()
    if splitter.words(_PROBE_TEXT) != [
        word for chunk in chunks for word in splitter.words(chunk)
    ]:
        raise ValueError("The pre-tokenizer must end a word where white space begins")
