"""Token ids of whole Arrow batches for word-based BPE tokenizer files.

The tokenizers library spends most of its time on cutting and normalising text.  For texts of ASCII
and Latin-1 letters, which need little of that, the words are cut here for a whole batch at once and
merged by tiktoken with the same vocabulary.  Every other text, and every other kind of tokenizer
file, goes through the tokenizers library.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from landfall.llm import text as T

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks use the cores already

_WORD_END = "</w>"
#: How the tokenizer files that the fast way covers cut text into words.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPACE, _LETTER, _DIGIT, _OTHER = range(4)
_KIND = np.full(256, _OTHER, dtype=np.uint8)
_KIND[list(b" \t\n\v\f\r")] = _SPACE
_KIND[[b for b in range(256) if b > 127 or chr(b).isalpha()]] = _LETTER
_KIND[list(b"0123456789")] = _DIGIT
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def _byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for bytes in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenEncoder:
    """Encodes texts with a tokenizer file's content; names of special tokens are ordinary text."""

    def __init__(self, content: str):
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True
        self.end = 0
        self.fast = self._fast(json.loads(content))

    def _fast(self, spec: dict) -> tiktoken.Encoding | None:
        model = spec["model"]
        cutter = json.dumps((spec.get("pre_tokenizer") or {}).get("pretokenizers", [{}])[0].get("pattern"))
        steps = [s.get("type") for s in (spec.get("normalizer") or {}).get("normalizers", [])]
        if model.get("end_of_word_suffix") != _WORD_END or cutter != json.dumps({"Regex": _WORD_PATTERN}) or steps != ["NFC", "Replace", "Lowercase"]:
            return None
        byte = _byte_alphabet()
        special = {t["content"] for t in spec.get("added_tokens", [])}
        ranks = {}
        for token, rank in model["vocab"].items():
            if token not in special:  # a newline, which no word holds, marks the end of a word
                raw = bytes(byte[c] for c in token.removesuffix(_WORD_END))
                if b"\n" not in raw:
                    ranks[raw + b"\n" * token.endswith(_WORD_END)] = rank
        self.end = max(model["vocab"].values()) + 1  # an empty word: the end of a text
        return tiktoken.Encoding("words", pat_str=r"[^\n]*\n", mergeable_ranks=ranks | {b"\n": self.end}, special_tokens={})

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text, without special tokens; null has none."""
        out: list[np.ndarray] = []
        for s in T.slices(texts):
            plain = self._plain(s) if self.fast else np.zeros(s.n_docs, dtype=bool)
            if plain.any():
                ids = self.fast.encode_to_numpy(self._cut(s, plain), disallowed_special=()).astype(np.uint32, copy=False)
                ends = np.flatnonzero(ids == self.end)
                part = [ids[a:b] for a, b in zip(np.concatenate([[0], ends[:-1] + 1]), ends)]
            else:
                part = [np.empty(0, np.uint32)] * s.n_docs
            rest = np.flatnonzero(~plain)
            if len(rest):
                found = self.tokenizer.encode_batch_fast(
                    [s.data[s.starts[i]:s.starts[i + 1] - 1].tobytes().decode() for i in rest], add_special_tokens=False)
                for i, e in zip(rest, found):
                    part[i] = np.array(e.ids, dtype=np.uint32)
            out += part
        return out

    @staticmethod
    def _plain(s: T.Slice) -> np.ndarray:
        """Which texts hold nothing but ASCII and the letters U+00C0 to U+00FF."""
        high = np.flatnonzero(s.data > 127)
        lead = s.data[high] == 0xC3
        after = s.data[np.minimum(high + 1, len(s.data) - 1)]
        odd = (lead & ((after == 0x97) | (after == 0xB7))) | (~lead & (s.data[high - 1] != 0xC3))
        out = np.ones(s.n_docs, dtype=bool)
        out[np.searchsorted(s.starts, high[odd], side="right") - 1] = False
        return out

    @staticmethod
    def _cut(s: T.Slice, plain: np.ndarray) -> str:
        """The lower-case words of the plain texts, each followed by a newline, and one more after each text."""
        data = _LOWER[s.data]
        second = np.flatnonzero(s.data == 0xC3) + 1
        data[second] += np.where(data[second] < 0x9F, 32, 0).astype(np.uint8)
        kind = _KIND[data]
        ends = np.empty(len(data), dtype=bool)
        np.not_equal(kind[1:], kind[:-1], out=ends[:-1])
        ends[-1] = True
        ends |= kind == _DIGIT
        for i in np.flatnonzero(data == 39):  # contractions: an apostrophe that follows no other mark, and its letters
            if i and kind[i - 1] == _OTHER:
                continue
            tail = data[i + 1:i + 3].tobytes()
            size = 1 if tail[:1] in (b"s", b"t", b"m", b"d") else 2 if tail in (b"re", b"ve", b"ll") else 0
            if size:
                ends[i] = False
                ends[i + size] = True
        count = np.where(kind == _SPACE, 0, 1 + ends)
        count[s.starts[1:] - 1] = 1
        if not plain.all():
            skipped = np.repeat(~plain, np.diff(s.starts))
            skipped[s.starts[1:] - 1] = False
            count[skipped] = 0
        place = np.cumsum(count)
        held = count > 0
        out = np.full(int(place[-1]), 10, dtype=np.uint8)
        out[(place - count)[held]] = data[held]
        return out.tobytes().decode()


@lru_cache(maxsize=2)
def encoder(content: str) -> TokenEncoder:
    """The encoder of a tokenizer file's content, built once in each Python worker."""
    return TokenEncoder(content)


def default_tokenizer() -> str:
    """Path of the tokenizer that corpora are counted and packed with."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
