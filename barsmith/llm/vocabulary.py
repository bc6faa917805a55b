"""A BPE tokenizer that is broadcast to executors and caches token ids per word."""

import os
import re
import struct
from pathlib import Path

from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Characters with the Unicode White_Space property.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD_PATTERN = re.compile(f"[{_SPACE}]*+[^{_SPACE}]+|[{_SPACE}]+")
_COMPLETE_WORDS_PATTERN = re.compile(f".*[^{_SPACE}](?=[{_SPACE}])", re.DOTALL)
_PROBE_TEXT = "It's  one of\tthe words,\n\nin 12 34 cafés\u00a0 中文 ! \r\n"
_MAX_CACHED_WORDS = 700_000
_MAX_CACHED_WORD_LENGTH = 24


class _TokenIdCache(dict[str, bytes]):
    """Cache of token ids by word. It is cleared when full, as frequent words are quickly cached again."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        token_ids = _encode(self.tokenizer, word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = token_ids
        return token_ids


class Vocabulary:
    """Wrapper for a ``tokenizers`` file. Relative paths resolve against ``base_dir`` (default: ``$TOKENIZER_DIR``).

    The file is read on the driver and broadcast, so executors do not need a local copy. Tokens must not span a word
    and its trailing whitespace, which holds for word-level and byte-level BPE. A file that fails a spot check of this
    requirement is rejected.
    """

    def __init__(
        self, spark: SparkSession, path: str, base_dir: str | None = None
    ) -> None:
        tokenizer_json = Path(
            base_dir or os.environ.get("TOKENIZER_DIR", ""), path
        ).read_text(encoding="utf-8")
        tokenizer = _load_tokenizer(tokenizer_json)
        if b"".join(
            _encode(tokenizer, word) for word in _WORD_PATTERN.findall(_PROBE_TEXT)
        ) != _encode(tokenizer, _PROBE_TEXT):
            raise ValueError(
                f"{path} encodes a word differently depending on its neighbours"
            )
        self._shared = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def encode(self, text: str) -> bytes:
        """Encode text as token ids, packed as little-endian 32-bit integers."""
        return b"".join(map(self._word_ids.__getitem__, _WORD_PATTERN.findall(text)))

    def decode(self, token_ids: list[int]) -> str:
        """Decode token ids to text, including special tokens."""
        return self._word_ids.tokenizer.decode(token_ids, skip_special_tokens=False)

    @staticmethod
    def last_word_end(text: str, start: int, stop: int) -> int | None:
        """Return the last offset strictly between ``start`` and ``stop`` where whitespace follows a word, or None."""
        match = _COMPLETE_WORDS_PATTERN.match(text, start, stop)
        return match.end() if match else None

    @property
    def _word_ids(self) -> _TokenIdCache:
        # Workers reuse a broadcast value across tasks, so a cache stored in it is reused too.
        worker_state = self._shared.value
        if "words" not in worker_state:
            worker_state["words"] = _TokenIdCache(
                _load_tokenizer(worker_state["definition"])
            )
        return worker_state["words"]


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(tokenizer: Tokenizer, text: str) -> bytes:
    token_ids = tokenizer.encode(text, add_special_tokens=False).ids
    return struct.pack(f"<{len(token_ids)}I", *token_ids)
