"""Batch byte-level BPE encoding that passes each distinct word to the ``tokenizers`` library only once.

Token ids are stored as a binary column of little-endian unsigned 32-bit integers. Training jobs read
this format directly, and Spark can measure, slice and hash it without a Python UDF.
"""

import json
import os
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tradegrid.llm import arrays

ID_TYPE = np.dtype("<u4")
REMEMBERED_WORDS = 600_000
_WORDS_PER_STRING = 128
_STRINGS_PER_CALL = 256

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a ``tokenizers`` JSON file along with the bytes of each token id.

    Raises ``ValueError`` unless it is a plain byte-level BPE tokenizer whose tokens cannot cross word boundaries.
    """
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    alters_text = config["normalizer"] or pre_tokenizer.get("add_prefix_space")
    alters_tokens = any(
        model.get(key)
        for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    spans_words = any(
        token["lstrip"]
        or token["rstrip"]
        or token["content"].split() != [token["content"]]
        for token in config["added_tokens"]
    )
    if not splits_words or alters_text or alters_tokens or spans_words:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return spark.sparkContext.broadcast((definition, _token_bytes(config)))


def mark_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask over positions 0 to ``len(data)`` that is true where whitespace follows a visible character.

    No token spans such a position, and the text on either side is encoded independently.
    """
    space_positions = np.flatnonzero(arrays.is_space(data[1:])) + 1
    prev_bytes = data[space_positions - 1]
    follows_visible = (prev_bytes > 0x20) & (
        (prev_bytes < 0x80) | ~np.isin(data[space_positions - 2], _WIDE_SPACE_BYTES)
    )
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[space_positions[follows_visible]] = True
    return is_word_end


def word_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the words in the texts. Each word includes its leading whitespace."""
    is_boundary = mark_word_ends(data)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _token_bytes(config: dict) -> pa.Array:
    """Return the bytes of each token id. Vocabularies store unprintable bytes as characters starting at U+0100."""
    unprintable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(unprintable, 0x100))
    vocabulary = config["model"]["vocab"]
    pieces = {
        token_id: token.translate(byte_decoder).encode("latin-1")
        for token, token_id in vocabulary.items()
    }
    pieces.update(
        {token["id"]: token["content"].encode() for token in config["added_tokens"]}
    )
    return pa.array(
        [pieces.get(token_id, b"") for token_id in range(max(pieces) + 1)],
        pa.large_binary(),
    )


class ByteBpe:
    """Per-task tokenizer that caches the token ids of up to ``REMEMBERED_WORDS`` words across blocks."""

    def __init__(self, definition: str, pieces: pa.Array):
        # A Spark task has one core, but the library would otherwise start a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._sizes = np.diff(arrays.to_byte_buffers(pieces)[1]).astype(np.int32)
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._word_ids = pa.array([], pa.large_binary())

    def token_offsets(self, ids: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets that lie on token boundaries to token offsets."""
        return np.searchsorted(
            np.cumsum(self._sizes[ids], dtype=np.int64), byte_offsets, side="right"
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the packed ids of each word. Words are batched into longer strings, joined only at word boundaries."""
        data, offsets = arrays.to_byte_buffers(words)
        split_mask = ~mark_word_ends(data)[offsets]
        split_mask[::_WORDS_PER_STRING] = True
        raw_bytes = data.tobytes()
        strings = [
            raw_bytes[start:end].decode()
            for start, end in pairwise(offsets[split_mask].tolist())
        ]
        encodings = chain.from_iterable(
            self._tokenizer.encode_batch_fast(
                strings[start : start + _STRINGS_PER_CALL], add_special_tokens=False
            )
            for start in range(0, len(strings), _STRINGS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        return arrays.binary_array(ids, self.token_offsets(ids, offsets))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed ids without adding special tokens. Nulls are treated as empty."""
        data, offsets = arrays.to_byte_buffers(texts)
        boundaries = word_offsets(data, offsets)
        if len(self._words) > REMEMBERED_WORDS:
            self._forget()
        n_cached = len(self._words)
        codes, self._words = arrays.factorize(
            pa.concat_arrays([self._words, arrays.binary_array(data, boundaries)])
        )
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(self._words[n_cached:])]
        )
        return arrays.joined(
            self._word_ids.take(codes[n_cached:]), np.searchsorted(boundaries, offsets)
        )

    def encode_few(self, words: pa.Array) -> pa.Array:
        """Like ``encode``, but for small batches of single words where a cache lookup is not worth the cost."""
        codes, distinct_words = arrays.factorize(words)
        return self._encode_words(distinct_words).take(codes)


def decode(pieces: pa.Array, packed: pa.Array) -> list[str]:
    """Decode each list of packed ids to text. Unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
    ids, offsets = unpack_ids(packed)
    token_bytes = pieces.take(pa.array(ids, mask=ids >= len(pieces)))
    return [
        text.decode(errors="replace")
        for text in arrays.joined(token_bytes, offsets).to_pylist()
    ]


def unpack_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array of packed ids into flat ids and row offsets."""
    data, offsets = arrays.to_byte_buffers(packed)
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize
