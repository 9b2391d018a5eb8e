"""Pretrained tokenizer vocabularies, read once on the driver and broadcast to the executors."""

import base64
import json
import os
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from studydays.llm import arrays

Encoder = Callable[[pa.ChunkedArray], list[np.ndarray]]

# Preferred block size for encoding: large enough that most words repeat within a block.
BLOCK_BYTES = 8 << 20

# Pre-tokenization regex that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Characters outside long-stable Unicode blocks, which regex engines may classify differently.
_FALLBACK_CHAR_PATTERN = re.compile(
    r"[^\u0000-\u052f\u1e00-\u20bf\u2100-\u27ff\u3000-\u30ff\u4e00-\u9fa5\uac00-\ud7a3\uff00-\uffef]"
)
_LONG_RUN_THRESHOLD = 1000
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class Vocabulary:
    """A vocabulary loaded from a ``tokenizers`` ``.json`` file, a ``.tiktoken`` file or a SentencePiece ``.model``.

    A bare file name is resolved against ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, spark: SparkSession, file: str, folder: str | None = None):
        path = Path(folder or os.environ.get("TOKENIZER_DIR", "")) / file
        builders = {
            ".json": _load_json_encoder,
            ".tiktoken": _load_tiktoken_encoder,
            ".model": _load_sentencepiece_encoder,
        }
        if path.suffix not in builders:
            raise ValueError(f"{path.name} is none of {', '.join(builders)}.")
        self.name = path.stem
        self._build = builders[path.suffix]
        self._content = spark.sparkContext.broadcast(path.read_bytes())

    def encoder(self) -> Encoder:
        """Build an encoder from non-null texts to token ids, with no special tokens added. Call once per task."""
        return self._build(self._content.value)


def _load_tiktoken_encoder(content: bytes) -> Encoder:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    return _with_fallback(
        _build_rank_encoder(ranks),
        cache(lambda: _build_tokenizer_from_ranks(ranks)),
        _has_long_run,
    )


def _load_sentencepiece_encoder(content: bytes) -> Encoder:
    """Load a SentencePiece encoder. The package is imported lazily so that it stays an optional dependency."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda texts: [
        np.array(model.encode(text), np.uint32) for text in texts.to_pylist()
    ]


def _load_json_encoder(content: bytes) -> Encoder:
    """Load an encoder that produces the same token ids as ``tokenizers``.

    Uses ``tiktoken`` for plain byte-level BPE on ordinary text, where it gives identical ids many times faster.
    """
    config = json.loads(content)
    ranks = _extract_merge_ranks(config)
    added_tokens = [token["content"] for token in config["added_tokens"]]

    def needs_fallback(text: str) -> bool:
        return (
            not ranks
            or bool(_FALLBACK_CHAR_PATTERN.search(text))
            or _has_long_run(text)
            or any(t in text for t in added_tokens)
        )

    return _with_fallback(
        ranks and _build_rank_encoder(ranks),
        cache(lambda: Tokenizer.from_buffer(content)),
        needs_fallback,
    )


def _with_fallback(
    fast_encoder: Encoder | None,
    get_fallback: Callable[[], Tokenizer],
    needs_fallback: Callable[[str], bool],
) -> Encoder:
    def encode(texts: pa.ChunkedArray) -> list[np.ndarray]:
        fallback_texts = {
            row: text
            for row, text in enumerate(texts.to_pylist())
            if needs_fallback(text)
        }
        ids = {
            row: np.uint32(get_fallback().encode(text, add_special_tokens=False).ids)
            for row, text in fallback_texts.items()
        }
        if fast_rows := [row for row in range(len(texts)) if row not in fallback_texts]:
            ids.update(zip(fast_rows, fast_encoder(texts.take(fast_rows))))
        return [ids[row] for row in range(len(texts))]

    return encode


def _build_rank_encoder(ranks: dict[bytes, int]) -> Encoder:
    """Build an encoder that tokenizes each distinct word in a block only once.

    This is safe because a word's leading space always starts a new token.
    """
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    token_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    token_lengths[list(ranks.values())] = list(map(len, ranks))
    is_visible = np.array(
        [byte > 32 and byte not in _MULTIBYTE_SPACE_LEAD_BYTES for byte in range(256)]
    )

    def encode_bytes(data: np.ndarray) -> np.ndarray:
        return encoding.encode_to_numpy(data.tobytes().decode(), disallowed_special=())

    def encode(texts: pa.ChunkedArray) -> list[np.ndarray]:
        data, lengths = arrays.utf8_bytes(texts)
        is_space = data == 32
        text_starts = arrays.segment_offsets(lengths)
        is_space[(text_starts + lengths - 1)[lengths > 0]] = False
        spaces = np.flatnonzero(is_space)
        spaces = spaces[is_visible[data[spaces + 1]]]

        # The prefix of each text, up to its first word-leading space, is encoded separately.
        first_words = np.searchsorted(spaces, text_starts)
        offsets = np.append(np.insert(spaces, first_words, text_starts), len(data))
        prefix_indices = first_words + np.arange(len(first_words))
        is_word = np.ones(len(offsets) - 1, bool)
        is_word[prefix_indices] = False
        buffers = [
            pa.py_buffer(array)
            for array in (np.packbits(is_word, bitorder="little"), offsets, data)
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(is_word), buffers
        ).dictionary_encode()

        dictionary_bytes, word_lengths = arrays.utf8_bytes(
            pa.chunked_array([words.dictionary])
        )
        tokens = encode_bytes(dictionary_bytes)
        word_ids = words.indices.drop_null().to_numpy()
        token_offsets = np.searchsorted(
            np.cumsum(token_lengths[tokens]),
            np.append(0, np.cumsum(word_lengths)),
            "right",
        )
        token_counts = np.diff(token_offsets)[word_ids]
        tails = np.split(
            tokens[arrays.concat_ranges(token_offsets[word_ids], token_counts)],
            np.append(0, np.cumsum(token_counts))[first_words[1:]],
        )
        return [
            np.concatenate([encode_bytes(data[offsets[i] : offsets[i + 1]]), tail])
            for i, tail in zip(prefix_indices, tails)
        ]

    return encode


def _build_tokenizer_from_ranks(ranks: dict[bytes, int]) -> Tokenizer:
    """Convert ranks to a ``tokenizers`` BPE model. Any two tokens that concatenate to a third merge at its rank."""
    alphabet = _byte_level_alphabet()
    vocab = {
        "".join(alphabet[byte] for byte in token): ranks[token]
        for token in sorted(ranks, key=ranks.get)
    }
    splits = ((token[:i], token[i:]) for token in vocab for i in range(1, len(token)))
    tokenizer = Tokenizer(
        models.BPE(
            vocab,
            [
                (left, right)
                for left, right in splits
                if left in vocab and right in vocab
            ],
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def _extract_merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE whose ids follow merge order. Otherwise return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_bpe = (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer.get("add_prefix_space")
            or model.get("dropout")
            or config["normalizer"]
        )
        and not (config["truncation"] or config["padding"])
    )
    if not is_plain_bpe:
        return None
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if [model["vocab"].get(token) for token in merged_tokens] != list(
        range(256, 256 + len(merged_tokens))
    ):
        return None
    to_byte = {
        ord(character): byte for byte, character in enumerate(_byte_level_alphabet())
    }
    return {
        token.translate(to_byte).encode("latin-1"): model["vocab"][token]
        for token in _byte_level_alphabet() + merged_tokens
    }


def _byte_level_alphabet() -> list[str]:
    """Return the byte-to-Unicode table: visible bytes map to themselves, the rest to code points from U+0100 up."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 32 else next(substitutes)
        for byte in range(256)
    ]


def _has_long_run(text: str) -> bool:
    """Check for a long run with no word break, on which ``tiktoken`` takes quadratic time or overflows the stack."""
    chunk_starts = range(0, len(text) - _LONG_RUN_THRESHOLD + 1, _LONG_RUN_THRESHOLD)
    return any(
        len(text[start : start + _LONG_RUN_THRESHOLD].encode().split(None, 1)) < 2
        for start in chunk_starts
    )
