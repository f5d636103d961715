"""Fast text encoding using a tokenizer file from the ``tokenizers`` library."""

import json
import string
from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from rollcall.llm.fragments import FragmentEncoder

_FRAGMENTS_PER_CALL = 2_000

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class TextEncoder:
    """Produces the same token ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Texts are split into fragments only for plain byte-level BPE. Other tokenizers receive each
    text unsplit.
    """

    def __init__(self, definition: bytes):
        self.definition = definition

    @cached_property
    def encode(self) -> FragmentEncoder:
        """The fragment encoder, built lazily so this object can be sent to executors before use."""
        tokenizer = Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode_batch(fragments: list[str]) -> pa.ListArray:
            encoded = tokenizer.encode(
                fragments, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoded.word_ids, np.arange(len(fragments) + 1))
            return pa.ListArray.from_arrays(offsets, pa.array(encoded.ids, pa.int32()))

        def encode_in_batches(fragments: list[str]) -> pa.ListArray:
            starts = range(0, max(len(fragments), 1), _FRAGMENTS_PER_CALL)
            batches = [
                fragments[start : start + _FRAGMENTS_PER_CALL] for start in starts
            ]
            return pa.concat_arrays([encode_batch(batch) for batch in batches])

        return FragmentEncoder(
            _build_split_table(json.loads(self.definition)), encode_in_batches
        )


def _build_split_table(definition: dict) -> np.ndarray:
    """Mark split points before whitespace and word-ending punctuation that no token spans."""
    split_table = np.zeros((256, 256), bool)
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", [])
    if (
        definition.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or "merges" not in definition["model"]
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    ):
        return split_table
    split_table[:, list(b" \t\r\n")] = True
    alphanumerics = (string.ascii_letters + string.digits).encode()
    split_table[np.ix_(list(alphanumerics), list(string.punctuation.encode()))] = True

    remapped_bytes = (byte for byte in range(256) if byte not in _VISIBLE_BYTES)
    byte_decoder = dict(enumerate(remapped_bytes, 0x100))
    tokens = [
        token.translate(byte_decoder).encode("latin-1")
        for token in definition["model"]["vocab"]
    ]
    tokens += [token["content"].encode() for token in added_tokens]
    for left, right in {pair for token in tokens for pair in zip(token, token[1:])}:
        split_table[left, right] = False
    return split_table
