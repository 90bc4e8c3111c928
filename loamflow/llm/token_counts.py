"""Exact token counts for every prefix of a text, using dynamic programming over the BPE merges.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that it re-encodes to the same two tokens (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). So exactly one token ending at position i is compatible with the encoding of
the preceding text, and::

    count[i] = count[i - len(token)] + 1

With this table stored, the token count of a truncated text and the longest prefix within a budget are
lookups. Counts are not monotonic: one more letter can complete a word that is a single token.
"""

import itertools
import json
import math
import operator
import re
import sys
import unicodedata
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, greatest, least, lit, size, transform, when
from tokenizers import Tokenizer

from loamflow.functions.columns import as_column
from loamflow.llm.batches import (
    with_arrow_columns,
    to_list_array,
    cache_per_worker,
    decode_utf8,
    encode_utf8,
)
from loamflow.llm.vocabularies import read_vocabulary

# Per-worker cache limits before eviction: characters of cached words, and token pair compatibility results.
MEMO_CHARS = 10_000_000
MEMO_PAIRS = 1_000_000
# Placeholder symbol for a special token; this character is not in the byte-level alphabet.
_SPECIAL = "\0"
_START = -1
_NO_STEP = bytes(2)
# Tokenizers that preserve whitespace attach it to the following word.
_WORD_START = re.compile(r"(?<=\S)(?=[ \n])")


def _common_prefix_length(old: str, new: str) -> int:
    """Return the length of a common prefix, close to the longest if the strings differ only near the end."""
    prefix_len, misses = min(len(old), len(new)), 0
    while not old.startswith(new[:prefix_len]):
        misses += 1
        prefix_len = max(prefix_len - (1 << misses // 16), 0)
    return prefix_len


class MergeTable:
    """Prefix token counts for one piece (pre-token), reusing the prefix shared with the previous piece."""

    def __init__(self, model: dict):
        suffix = model["end_of_word_suffix"] or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        alphabet = [
            token for token in model["vocab"] if len(token.removesuffix(suffix)) == 1
        ]
        # Token ids are assigned in merge order.
        token_ids = {
            token: n
            for n, token in enumerate(
                dict.fromkeys([*alphabet, _SPECIAL, _SPECIAL + suffix])
            )
        }
        self._halves: list[tuple[int, int] | None] = [None] * len(token_ids)
        self._merged: dict[tuple[int, int], int] = {}
        for left, right in merges:
            if (
                left in token_ids
                and right in token_ids
                and self._stay_apart(*(pair := (token_ids[left], token_ids[right])))
            ):
                token_ids[left + right] = self._merged[pair] = len(self._halves)
                self._halves.append(pair)
        self._inner = {
            token: n
            for token, n in token_ids.items()
            if token == token.removesuffix(suffix)
        }
        self._final = {
            token.removesuffix(suffix): n
            for token, n in token_ids.items()
            if token.endswith(suffix)
        }
        # Compatibility cache per token, keyed by the following symbols. The last entry is for the start of a piece.
        self._verdicts: list[dict[str, int]] = [
            {} for _ in range(len(self._halves) + 1)
        ]
        self._n_verdicts = 0
        self._symbols = ""
        # Per prefix: its last token and count if the piece continues, and its count if the piece ends there.
        self._last = [_START]
        self._going_on = [0]
        self._ended = [0]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens are compatible.

        Undo the merges at their boundary in reverse order, checking for a higher-priority merge across it.
        """
        rank_limit = math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            children = self._halves[max(left, right)]
            if children is None:
                return True
            # Merges of equal rank are applied left to right.
            rank_limit, left, right = (
                (left, children[1], right)
                if left > right
                else (right + 1, left, children[0])
            )
        return False

    def _judge(self, prev_token: int, symbols: str) -> int:
        """Check whether ``symbols`` form one token compatible with ``prev_token``, and cache the result.

        Bit 0 is set for a compatible word-final token. The higher bits hold 1 + the id of the compatible
        word-internal token, or 0 if there is none.
        """

        def is_compatible(token: int) -> bool:
            return token >= 0 and (
                prev_token == _START or self._stay_apart(prev_token, token)
            )

        if self._n_verdicts >= MEMO_PAIRS:
            self._verdicts[:], self._n_verdicts = ({} for _ in self._verdicts), 0
        inner_id = self._inner.get(symbols, -1)
        final_id = self._final.get(symbols, -1)
        compatibility = self._verdicts[prev_token][sys.intern(symbols)] = (
            inner_id + 1
        ) * is_compatible(inner_id) << 1 | is_compatible(final_id)
        self._n_verdicts += 1
        return compatibility

    def counts(self, symbols: str) -> list[int]:
        """Return the token count of each prefix of a piece. The list is only valid until the next call."""
        cache = self._verdicts
        last_tokens = self._last
        inner_counts = self._going_on
        final_counts = self._ended
        prefix_len, self._symbols = (
            _common_prefix_length(self._symbols, symbols),
            symbols,
        )
        del (
            last_tokens[prefix_len + 1 :],
            inner_counts[prefix_len + 1 :],
            final_counts[prefix_len + 1 :],
        )
        for stop in range(prefix_len + 1, len(symbols) + 1):
            # Exactly one compatible word-internal token and one compatible word-final token end here.
            start, remaining = stop, 2
            while remaining:
                start -= 1
                compatibility = cache[last_tokens[start]].get(symbols[start:stop])
                if compatibility is None:
                    compatibility = self._judge(last_tokens[start], symbols[start:stop])
                if compatibility & 1:
                    final_counts.append(inner_counts[start] + 1)
                    remaining -= 1
                if compatibility > 1:
                    last_tokens.append((compatibility >> 1) - 1)
                    inner_counts.append(inner_counts[start] + 1)
                    remaining -= 1
        return final_counts


def _is_supported(definition: bytes) -> bool:
    config = json.loads(definition) if definition.lstrip().startswith(b"{") else {}
    model = config.get("model", {})
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_byte_level = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }.items() <= pre_tokenizer.items()
    is_plain_byte_level = is_byte_level and not config.get("normalizer")
    return model.get("type") == "BPE" and (
        is_plain_byte_level or bool(model.get("end_of_word_suffix"))
    )


class PrefixCounter:
    """Prefix token counter for a ``tokenizers`` BPE file.

    Supports plain byte-level BPE, and BPE that uses an end-of-word suffix and discards whitespace.
    """

    def __init__(self, definition: bytes):
        tokenizer = Tokenizer.from_buffer(definition)
        model = json.loads(definition)["model"]
        self._keeps_space = not model["end_of_word_suffix"]
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        special_patterns = [
            re.escape(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._special = re.compile("|".join(special_patterns) or "(?!)")
        self._irregular = re.compile("|".join([r"\s\s", *special_patterns]))
        # A window may begin inside one special token and end inside the next.
        self._context = 2 * max(map(len, special_patterns), default=0) + 8
        self._merges = MergeTable(model)
        self._steps: dict[str, bytes] = {}
        self._remembered = 0

    def tables(self, texts: list[str]) -> list[np.ndarray]:
        """Return the token counts of the first 0, 1, 2, ... code points of each text."""
        if self._remembered > MEMO_CHARS:
            self._forget()
        word_lists = [
            (
                _WORD_START.split(text)
                if self._keeps_space
                else text.replace("\n", " ").split(" ")
            )
            for text in texts
        ]
        # Sort uncached words so that each reuses the counts for the prefix it shares with the previous one.
        for word in sorted(
            set().union(*word_lists).difference(self._steps), key=str.lower
        ):
            self._steps[word] = self._word_steps(word)
            self._remembered += len(word)
        separator = b"" if self._keeps_space else _NO_STEP
        deltas_per_text = (
            _NO_STEP + separator.join(map(self._steps.__getitem__, words))
            for words in word_lists
        )
        return [
            np.cumsum(np.frombuffer(deltas, np.int16), dtype=np.int32)
            for deltas in deltas_per_text
        ]

    def _forget(self) -> None:
        """Evict the newer half of the word cache, since frequent words tend to be cached first."""
        self._steps = dict(itertools.islice(self._steps.items(), len(self._steps) // 2))
        self._remembered = sum(map(len, self._steps))

    def _word_steps(self, word: str) -> bytes:
        """Return the token count delta for each character of a word, packed as 16-bit integers."""
        normalized = self._normalize(word)
        if (
            len(normalized) != len(word)
            or self._irregular.search(word)
            or not unicodedata.is_normalized("NFC", word)
        ):
            return self._irregular_steps(word)
        deltas = bytearray(_NO_STEP * len(word))
        for symbols, (start, stop) in self._split(normalized):
            piece = normalized[start:stop]
            deltas[2 * start : 2 * stop] = self._steps.get(piece) or self._piece_steps(
                piece, symbols
            )
        return bytes(deltas)

    def _piece_steps(self, piece: str, symbols: str) -> bytes:
        if piece[0] == "'" and piece[-1].isalpha():
            # An incomplete contraction is pre-tokenized as two pieces.
            return self._irregular_steps(piece)
        counts = self._merges.counts(symbols)
        if len(symbols) != len(piece):
            counts = [
                counts[offset]
                for offset in itertools.accumulate(
                    map(len, map(str.encode, piece)), initial=0
                )
            ]
        return array("h", map(operator.sub, counts[1:], counts)).tobytes()

    def _spelling(self, text: str) -> str:
        """Pre-tokenize a text into pieces of byte-level symbols, each prefixed with a space."""
        pre_tokenized = (
            self._split(self._normalize(segment))
            for segment in self._special.split(text)
        )
        return f" {_SPECIAL}".join(
            "".join(f" {symbols}" for symbols, _ in pieces) for pieces in pre_tokenized
        )

    def _irregular_steps(self, word: str) -> bytes:
        """Compute deltas when a character can change earlier symbols: accents, contractions, special tokens.

        Pre-tokenize a short window with and without each character to find which symbols it changes.
        """
        deltas, pieces, counts = array("h"), [""], [0]
        window_start, old_symbols = 0, ""
        for stop in range(1, len(word) + 1):
            next_start = stop - self._context
            if (
                next_start - window_start >= self._context
                and not unicodedata.combining(word[next_start])
            ):
                window_start = next_start
                old_symbols = self._spelling(word[next_start : stop - 1])
            new_symbols = self._spelling(word[window_start:stop])
            prefix_len = _common_prefix_length(old_symbols, new_symbols)
            tail, old_count = pieces.pop(), counts.pop()
            while len(tail) < len(old_symbols) - prefix_len:
                tail = f"{pieces.pop()} {tail}"
                old_count = old_count + counts.pop()
            new_pieces = (
                tail[: len(tail) - len(old_symbols) + prefix_len]
                + new_symbols[prefix_len:]
            ).split(" ")
            pieces += new_pieces
            counts += [self._merges.counts(symbols)[-1] for symbols in new_pieces]
            deltas.append(sum(counts[-len(new_pieces) :]) - old_count)
            old_symbols = new_symbols
        return deltas.tobytes()


def _longest_prefix_within_budget(prefix_counts: np.ndarray, budget: int) -> int:
    return len(prefix_counts) - 1 - int(np.argmax(prefix_counts[::-1] <= budget))


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    limit: int = 2048,
    text: str = "text",
    keep_tables: bool = False,
) -> DataFrame:
    """Add ``n_tokens``, ``over_limit`` and ``chars_within_limit`` (the truncation offset) for each text.

    With ``keep_tables``, ``prefix_tokens`` holds the count of every prefix, for :func:`tokens_of_prefix`
    and :func:`longest_prefix`. No BOS or EOS token is added; a special token in the text counts as one.

    Null and empty texts have no tokens. Long texts and long words are counted in full. Rows are processed
    independently: duplicates are preserved, other columns pass through, and empty input produces empty output.
    """
    if limit < 0:
        raise ValueError("The limit cannot be negative")
    definition = read_vocabulary(tokenizer_file)
    if not _is_supported(definition):
        raise ValueError(
            f"{tokenizer_file} is not a tokenizers file for plain byte-level BPE or BPE with word ends"
        )
    get_counter = cache_per_worker(docs.sparkSession, PrefixCounter, definition)

    def count_batch(texts: pa.Array) -> list:
        tables = get_counter().tables(decode_utf8(texts))
        totals = np.array([table[-1] for table in tables], np.int64)
        chars_within_limit = [
            _longest_prefix_within_budget(table, limit) for table in tables
        ]
        return [
            totals,
            totals > limit,
            chars_within_limit,
            *([to_list_array(tables)] if keep_tables else []),
        ]

    schema = "n_tokens long, over_limit boolean, chars_within_limit long"
    return with_arrow_columns(
        docs,
        encode_utf8(text),
        schema + (", prefix_tokens array<int>" if keep_tables else ""),
        count_batch,
    )


def tokens_of_prefix(
    n_chars: Column | int, prefix_counts: Column | str = "prefix_tokens"
) -> Column:
    """Return the token count of the first ``n_chars`` code points, or of the full text if it is shorter."""
    prefix_counts = as_column(prefix_counts)
    return prefix_counts[least(greatest(lit(n_chars), lit(0)), size(prefix_counts) - 1)]


def longest_prefix(
    budget: Column | int, prefix_counts: Column | str = "prefix_tokens"
) -> Column:
    """Return the length of the longest prefix with at most ``budget`` tokens, or null if the budget is negative."""
    budget = lit(budget)
    return array_max(
        transform(prefix_counts, lambda count, length: when(count <= budget, length))
    )
