"""Pretrained tokenizers, applied to pre-tokens so that repeated text is encoded only once.

A *pre-token* is a span of text whose boundaries no token crosses. A text's token ids are therefore the
concatenation of its pre-tokens' ids. Whether a split is safe is determined by the byte on either side of it.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterable, Sequence
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
import xxhash
from pyspark.sql import SparkSession

from ledgerflow.llm.batches import (
    TokenizedTexts,
    sizes_to_bounds,
    from_byte_buffer,
    places,
    to_byte_buffer,
)

# With 16-bit ids an entry takes 32 bytes, or 64 MiB per worker. Pre-tokens over CACHED_IDS ids are not cached.
CACHE_ENTRIES = 1 << 21
CACHED_IDS = 11
PARTS_PER_CALL = 256
# Split texts only before these bytes. More split points would add lookups but barely improve the cache hit rate.
SPLIT_BEFORE_BYTES = list(f" \n{string.punctuation}".encode())
# Pre-tokenization is disabled for a tokenizer if splitting changes the encoding of any of these texts.
PROBE_TEXTS = (
    "It's one. Two,three  4.5\n\n six\t\r\nÉté   ﬁ①▁x <s> é. 中文, ",
    " a",
    "\n",
    " ",
    "a.b.. c",
)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class SharedEncoder:
    """Broadcasts a `.model` or `.json` vocabulary file so that executors do not need a local copy."""

    def __init__(
        self, spark: SparkSession, path: str, cache_entries: int = CACHE_ENTRIES
    ) -> None:
        if Path(path).suffix not in MODELS:
            raise ValueError(
                f"expected a vocabulary file ending in {' or '.join(MODELS)}, got {path}"
            )
        self._model = MODELS[Path(path).suffix]
        self._cache_entries = cache_entries
        self._shared = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})

    def get(self) -> Encoder:
        """Return this worker's encoder. It is stored in the broadcast value so later tasks reuse its cache."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(self._model(state["file"]), self._cache_entries)
        return state["encoder"]


class Encoder:
    """Splits texts into pre-tokens and encodes them through a direct-mapped cache keyed by a 128-bit hash."""

    def __init__(
        self, model: SentencePieceModel | JsonModel, cache_entries: int = CACHE_ENTRIES
    ) -> None:
        self.id_type = np.dtype("<u2" if model.size <= 1 << 16 else "<u4")
        self._model = model
        self._cache = np.zeros(
            cache_entries,
            [("check", "u8"), ("length", "u2"), ("ids", self.id_type, CACHED_IDS)],
        )
        self._cuts = model.safe_cuts().ravel()
        ids, offsets = self.encode(pa.array(PROBE_TEXTS, pa.large_string()))
        if [
            ids[start:end].tolist() for start, end in pairwise(offsets)
        ] != model.encode_whole(PROBE_TEXTS):
            self._cuts, self._cache = None, np.zeros_like(self._cache)

    def split(self, texts: pa.Array) -> TokenizedTexts:
        """Split the texts into pre-tokens."""
        if self._cuts is None:
            return TokenizedTexts.of(
                texts.cast(pa.large_binary()), np.arange(len(texts) + 1)
            )
        data, offsets = to_byte_buffer(self._model.prepare(texts))
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = self._cuts[(data[:-1].astype(np.uint16) << 8) | data[1:]]
        is_split[offsets] = True
        split_points = np.flatnonzero(is_split)
        return TokenizedTexts.of(
            from_byte_buffer(data, split_points), np.searchsorted(split_points, offsets)
        )

    def packed_ids(self, pre_tokens: pa.Array) -> pa.Array:
        """Return each pre-token's ids as the raw bytes of an `id_type` array."""
        digests = b"".join(
            map(xxhash.xxh3_128_digest, pre_tokens.to_numpy(zero_copy_only=False))
        )
        slots, tags = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
        slots = (slots % len(self._cache)).astype(np.intp)
        entries = self._cache.take(slots)
        is_hit = entries["check"] == tags
        positions = np.arange(CACHED_IDS)
        cached_ids = entries["ids"][positions < (entries["length"] * is_hit)[:, None]]

        ids, lengths = self._encode_anew(pre_tokens.filter(pa.array(~is_hit)))
        new_entries = np.zeros(len(lengths), self._cache.dtype)
        new_entries["check"], new_entries["length"] = tags[~is_hit], lengths
        new_entries["ids"][positions < lengths[:, None]] = ids[
            places(sizes_to_bounds(lengths)) < CACHED_IDS
        ]
        self._cache.put(
            slots[~is_hit][lengths <= CACHED_IDS],
            new_entries.compress(lengths <= CACHED_IDS),
        )

        packed = from_byte_buffer(
            np.concatenate([cached_ids, ids]),
            sizes_to_bounds(np.concatenate([entries["length"][is_hit], lengths])),
        )
        return packed.take(
            np.where(is_hit, np.cumsum(is_hit), is_hit.sum() + np.cumsum(~is_hit)) - 1
        )

    def lengths(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token."""
        return (
            pc.binary_length(self.packed_ids(pre_tokens)).to_numpy()
            // self.id_type.itemsize
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, without BOS or EOS tokens, and each text's offsets."""
        parts = self.split(texts)
        data, offsets = to_byte_buffer(
            self.packed_ids(parts.distinct).take(parts.codes)
        )
        return data.view(self.id_type), offsets[parts.bounds] // self.id_type.itemsize

    def _encode_anew(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode pre-tokens without the cache, returning the concatenated ids and the token count of each."""
        batches = batched(
            pre_tokens.cast(pa.large_string()).to_numpy(zero_copy_only=False),
            PARTS_PER_CALL,
        )
        splitting_disabled = self._cuts is None
        encoded = (
            map(_flatten_ids, map(self._model.encode_whole, batches))
            if splitting_disabled
            else map(self._model.encode_parts, batches)
        )
        ids, lengths = map(np.concatenate, zip(_flatten_ids([]), *encoded))
        return ids.astype(self.id_type), lengths


class SentencePieceModel:
    """Adapter for a `.model` file from the sentencepiece library."""

    def __init__(self, file: bytes) -> None:
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=file)
        self.size = self._processor.vocab_size()

    def safe_cuts(self) -> np.ndarray:
        """Return a mask of byte pairs to split on. A pair is safe only if no vocabulary piece contains it."""
        split_mask = np.zeros((256, 256), bool)
        split_mask[:, SPLIT_BEFORE_BYTES] = split_mask[ord("\n"), :] = True
        return _exclude_splits_in_tokens(
            split_mask,
            (
                self._processor.id_to_piece(index).replace("▁", " ")
                for index in range(self.size)
            ),
        )

    def prepare(self, texts: pa.Array) -> pa.Array:
        """Replace the whitespace marker with a space and prefix non-empty texts with one, as SentencePiece does."""
        prefixed = pc.binary_replace_slice(
            pc.replace_substring(texts, "▁", " "), 0, 0, " "
        )
        return pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, prefixed)

    def encode_whole(self, texts: Sequence[str]) -> list[list[int]]:
        return self._processor.encode(list(texts), num_threads=1)

    def encode_parts(self, parts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode each part behind a temporary newline, which absorbs SentencePiece's dummy prefix space."""
        prefix_length = len(self._processor.encode("\n"))
        return _flatten_ids(
            [
                ids[prefix_length:]
                for ids in self.encode_whole([f"\n{part}" for part in parts])
            ]
        )


class JsonModel:
    """Adapter for a `.json` file from the Hugging Face tokenizers library."""

    def __init__(self, file: bytes) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = self._tokenizer.get_vocab_size()
        self._separators = [
            (token.content, token_id)
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
            if not (
                token.lstrip or token.rstrip or token.single_word or token.normalized
            )
        ]

    def safe_cuts(self) -> np.ndarray:
        """Return a mask of byte pairs to split on: word ends, and any space or newline if the tokenizer drops them."""
        split_mask = np.zeros((256, 256), bool)
        split_mask[np.ix_(list(string.ascii_letters.encode()), SPLIT_BEFORE_BYTES)] = (
            True
        )
        split_mask[list((string.digits + string.punctuation).encode()), ord(" ")] = True
        plain_ids, spaced_ids = self.encode_whole(["a b", " a \n b\n"])
        if plain_ids == spaced_ids:
            split_mask[:, list(b" \n")] = True
        return _exclude_splits_in_tokens(
            split_mask,
            (
                token.content
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ),
        )

    def prepare(self, texts: pa.Array) -> pa.Array:
        return texts

    def encode_whole(self, texts: Sequence[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                list(texts), add_special_tokens=False
            )
        ]

    def encode_parts(self, parts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode the parts joined by a special token where possible, which is faster than encoding each separately."""
        for separator, separator_id in self._separators[:1]:
            ids = np.array(self.encode_whole([separator.join([*parts, ""])])[0])
            ends = np.flatnonzero(ids == separator_id)
            if len(ends) == len(parts):
                return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        return _flatten_ids(self.encode_whole(parts))


def _exclude_splits_in_tokens(
    split_mask: np.ndarray, tokens: Iterable[str]
) -> np.ndarray:
    """Disallow splits that could fall inside any of the tokens."""
    for before, after in {
        pair for token in tokens for pair in pairwise(token.encode())
    }:
        split_mask[before, after] = False
    return split_mask


def _flatten_ids(encoded: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(encoded), np.int64), np.fromiter(
        map(len, encoded), np.int64
    )


MODELS = {".model": SentencePieceModel, ".json": JsonModel}
