"""Tokenize text with a ``tokenizers`` file, caching token ids so that each distinct word is encoded only once."""

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from kerbside.llm.tasks import split_batch
from kerbside.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Byte-level BPE never merges across the start of a whitespace run or across a letter-to-punctuation boundary.
_BLANKS, _STOPS = " \t\n\r", ".,;:!?"
_BLANK, _STOP = 1, 2
_CUT_TYPE_BY_NEXT_BYTE = bytes(
    _BLANK * (chr(byte) in _BLANKS) + _STOP * (chr(byte) in _STOPS)
    for byte in range(256)
)

_BYTES_PER_CALL = 4096


def _build_safe_cut_table() -> np.ndarray:
    """Build a lookup table from the two bytes before a position to a bitmask of the cut types that are safe there."""
    allowed = np.full((256, 256), _BLANK, np.uint8)
    for character in map(chr, range(0x3001)):
        *leading_bytes, last_byte = character.encode()
        suffix = (leading_bytes[-1] if leading_bytes else slice(None), last_byte)
        if character.isspace():
            allowed[suffix] = 0
        elif character.isalpha() and len(leading_bytes) < 2:
            allowed[suffix] = _BLANK | _STOP
    return allowed.ravel()


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether this is a plain byte-level BPE, for which the pieces of a text can be encoded independently."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(_BLANKS + _STOPS)
            for token in config["added_tokens"]
        )
    )


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    With a byte-level BPE, texts are split at boundaries that no token can span, and only uncached pieces are passed to
    the tokenizer. ``memory_bytes`` limits the cache size. Other tokenizers encode each text whole.
    """

    def __init__(self, tokenizer_file: str, memory_bytes: int = 40 * 2**20) -> None:
        config_json = Path(tokenizer_file).read_text(encoding="utf-8")
        self.tokenizer = Tokenizer.from_str(config_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_pieces = _is_plain_byte_level_bpe(json.loads(config_json))
        self.memory_bytes = memory_bytes
        sizes = {
            token_id: len(token)
            for token, token_id in self.tokenizer.get_vocab().items()
        }
        sizes |= {
            i: len(token.content.encode())
            for i, token in self.tokenizer.get_added_tokens_decoder().items()
        }
        self.vocabulary = max(sizes) + 1
        self.token_bytes = np.array(
            [sizes.get(token_id, 0) for token_id in range(self.vocabulary)]
        )
        self.cuts_after = _build_safe_cut_table()
        self.id_type = np.min_scalar_type(self.vocabulary)
        self.known = pa.array([], pa.binary())
        self.known_ids = pa.array([], pa.list_(pa.from_numpy_dtype(self.id_type)))

    def _ask(self, text: str | list[str]) -> list[int]:
        # Disable tokenizer threads, because Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        options = {
            "is_pretokenized": isinstance(text, list),
            "add_special_tokens": False,
        }
        return self.tokenizer.encode_batch_fast([text], **options)[0].ids

    def _encode_new(self, pieces: pa.Array) -> pa.ListArray:
        """Encode uncached pieces. Each byte belongs to one token, so token lengths give the piece boundaries."""
        id_chunks = (
            self._ask(pieces[rows].cast(pa.string()).to_pylist())
            for rows in split_batch(pieces, _BYTES_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(id_chunks), self.id_type)
        end_offsets = np.searchsorted(
            np.cumsum(self.token_bytes[ids]),
            np.cumsum(pc.binary_length(pieces)),
            "right",
        )
        return pa.ListArray.from_arrays(
            np.concatenate([[0], end_offsets]).astype(np.int32), ids
        )

    def _encode_distinct(self, pieces: pa.Array) -> pa.ListArray:
        matches = pc.index_in(self.known, pieces)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        uncached = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.known) + np.arange(len(uncached))
        self.known = pa.concat_arrays([self.known, uncached])
        self.known_ids = pa.concat_arrays([self.known_ids, self._encode_new(uncached)])
        ids = self.known_ids.take(cache_indices)
        if self.known.nbytes + self.known_ids.nbytes > self.memory_bytes:
            self.known, self.known_ids = pieces, ids
        return ids

    def _cut(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat array of pieces, and return it with each text's start offset plus the end offset."""
        # Pad with two spaces so that every position has two bytes of lookbehind.
        joined = b"".join([b"  ", *texts])
        data = np.frombuffer(joined, np.uint8)
        cut_types = np.frombuffer(joined.translate(_CUT_TYPE_BY_NEXT_BYTE), np.uint8)
        candidates = np.flatnonzero(cut_types[2:] > 0)
        lookbehind = data.take(candidates).astype(np.uint16) << 8 | data[1:].take(
            candidates
        )
        is_cut = np.zeros(len(joined) - 1, bool)
        is_cut[candidates] = (
            self.cuts_after.take(lookbehind) & cut_types[2:].take(candidates) > 0
        )
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_cut[text_offsets] = True
        cuts = np.flatnonzero(is_cut)
        buffers = [None, pa.py_buffer(cuts.astype(np.int32) + 2), pa.py_buffer(joined)]
        return pa.Array.from_buffers(
            pa.binary(), len(cuts) - 1, buffers
        ), np.searchsorted(cuts, text_offsets)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 texts, returning the concatenated token ids and each text's token count."""
        if not self.by_pieces:
            encoded = pa.array(
                [np.array(self._ask(text.decode()), np.int32) for text in texts],
                pa.list_(pa.int32()),
            )
            return encoded.flatten().to_numpy(), np.diff(encoded.offsets)
        pieces, text_offsets = self._cut(texts)
        dict_array = pieces.dictionary_encode()
        encoded = self._encode_distinct(dict_array.dictionary).take(dict_array.indices)
        return encoded.flatten().to_numpy(), np.diff(
            encoded.offsets.to_numpy()[text_offsets]
        )
