"""Tokenizers with offset mapping, built from the contents of a vocabulary file.

Each marker is encoded as a single token, and new markers get ids after the existing vocabulary.
The vocabulary's own special tokens are treated as plain text.
"""

import base64
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np
import tiktoken
import tokenizers

Span = tuple[int, int]
# Token ids, and a function mapping a token index to its code point span in the text.
Encoded = tuple[Sequence[int], Callable[[int], Span]]

# Byte-level BPE pre-tokenization: contractions, letters, digits, symbols and whitespace.
# Long whitespace runs are consumed 256 characters at a time to avoid a regex stack overflow.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|(?:\s{256}(?=\s\s))*\s+(?!\S)|\s+"
)


class RankTokenizer:
    """Byte-level BPE tokenizer for the `.tiktoken` format (one base64 token and rank per line).

    Tokens cover the text contiguously, so offsets are cumulative sums of token lengths. The id
    after the last rank is reserved for the model's end-of-text token.
    """

    def __init__(self, definition: str, markers: Sequence[str]):
        fields = definition.split()
        ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        marker_ids = {
            marker: token_id
            for token_id, marker in enumerate(markers, max(ranks.values()) + 2)
        }
        self._bpe = tiktoken.Encoding(
            "ranks",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=marker_ids,
        )
        continuation_bytes = bytes(range(0x80, 0xC0))
        vocab = ranks | {
            marker.encode(): token_id for marker, token_id in marker_ids.items()
        }
        token_ids = list(vocab.values())
        self._new_chars, self._starts_inside = np.zeros(
            (2, self._bpe.n_vocab), np.int32
        )
        self._new_chars[token_ids] = [
            len(token.translate(None, continuation_bytes)) for token in vocab
        ]
        self._starts_inside[token_ids] = [
            token[0] in continuation_bytes for token in vocab
        ]

    def encode(self, text: str) -> Encoded:
        ids = self._bpe.encode_to_numpy(text, allowed_special="all").view(np.int32)
        lengths = self._new_chars.take(ids)
        ends = lengths.cumsum()
        starts = ends - lengths - self._starts_inside.take(ids)
        return ids, lambda token_idx: (starts[token_idx], ends[token_idx])

    def decode(self, ids: list[int]) -> str:
        return self._bpe.decode(ids)

    def token_to_id(self, token: str) -> int:
        return self._bpe.encode_single_token(token)


class JsonTokenizer:
    """Tokenizer for the Hugging Face `tokenizers` JSON format, using the library's offset tracking."""

    def __init__(self, definition: str, markers: Sequence[str]):
        self._model = tokenizers.Tokenizer.from_str(definition)
        self._model.add_tokens(
            [tokenizers.AddedToken(marker, normalized=False) for marker in markers]
        )
        self._model.encode_special_tokens = True
        self._model.post_processor = None
        self._model.no_truncation()
        self._model.no_padding()

    def encode(self, text: str) -> Encoded:
        encoding = self._model.encode(text, add_special_tokens=False)
        return encoding.ids, encoding.token_to_chars

    def decode(self, ids: list[int]) -> str:
        return self._model.decode(ids, skip_special_tokens=False)

    def token_to_id(self, token: str) -> int:
        return self._model.token_to_id(token)


Tokenizer = RankTokenizer | JsonTokenizer


@lru_cache(maxsize=2)
def load_tokenizer(definition: str, markers: tuple[str, ...]) -> Tokenizer:
    """Load a tokenizer from either format, cached so each worker reuses it across tasks."""
    tokenizer_cls = (
        JsonTokenizer if definition.lstrip().startswith("{") else RankTokenizer
    )
    return tokenizer_cls(definition, markers)
