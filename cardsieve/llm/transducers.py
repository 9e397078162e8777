"""A byte-level BPE tokenizer compiled into two deterministic finite-state transducers.

`PreTokenizer` splits text into pre-tokens, whose boundaries merges never cross. `MergeCounter`
reads a pre-token byte by byte, and each transition emits the change in token count.
"""

import codecs
import json
import math
import os
import re
from array import array
from collections import defaultdict
from enum import IntEnum
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cardsieve.llm.arrays import (
    CharacterLookupTable,
    to_binary_array,
    byte_view,
    to_code_points,
)
from cardsieve.llm.memo import MemoizedFunction

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Maximum transitions cached per worker, at about 200 bytes each including their states.
MAX_TRANSITIONS = 500_000
# Maximum pre-tokens whose token IDs are cached per worker, at about 70 bytes each.
MAX_PIECES = 600_000

# Letters get separate classes only where needed to match the contractions 's 't 'm 'd 're 've 'll.
Kind = IntEnum("Kind", "SPACE BLANK DIGIT SIGN QUOTE LETTER STMD RV E L", start=0)
State = IntEnum(
    "State", "START SPACE BLANK NUMBER SIGNS WORD QUOTE QUOTE_RV QUOTE_L", start=0
)

_CHARACTER_KINDS = {" ": Kind.SPACE, "'": Kind.QUOTE, "e": Kind.E, "l": Kind.L}
_CHARACTER_KINDS |= dict.fromkeys("stmd", Kind.STMD) | dict.fromkeys("rv", Kind.RV)
_START_STATE_BY_KIND = {
    Kind.SPACE: State.SPACE,
    Kind.BLANK: State.BLANK,
    Kind.DIGIT: State.NUMBER,
    Kind.SIGN: State.SIGNS,
    Kind.QUOTE: State.QUOTE,
}
_CONTRACTIONS = {
    (State.QUOTE, Kind.STMD): State.START,
    (State.QUOTE, Kind.RV): State.QUOTE_RV,
    (State.QUOTE, Kind.L): State.QUOTE_L,
    (State.QUOTE_RV, Kind.E): State.START,
    (State.QUOTE_L, Kind.L): State.START,
}
_CUT_HERE, _CUT_BEFORE_LAST = 1, 2
_CHUNK_CHARACTERS = 256

# Vocabulary files store printable Latin-1 bytes as is and map the rest to U+0100 and above.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


def to_vocab_string(pretoken: bytes) -> str:
    """Convert a pre-token to its vocabulary representation, with one character per byte."""
    return codecs.charmap_decode(pretoken, None, _BYTE_TO_UNICODE)[0]


def _split_step(state: State, kind: Kind, is_text_start: bool) -> tuple[State, int]:
    """Return the pre-tokenizer's next state and split flags for one input character."""
    start_state = _START_STATE_BY_KIND.get(kind, State.WORD)
    continuation = State.SIGNS if start_state == State.QUOTE else start_state
    if not is_text_start and (state, kind) in _CONTRACTIONS:
        return _CONTRACTIONS[state, kind], 0

    split_flags = 0
    if state in (State.QUOTE_RV, State.QUOTE_L):
        state, split_flags = State.WORD, _CUT_BEFORE_LAST
    if is_text_start:
        return start_state, split_flags | _CUT_HERE
    if state in (State.SPACE, State.BLANK):
        if start_state in (State.SPACE, State.BLANK):
            return start_state, 0
        # Split off the last whitespace character; a plain space prefixes the next pre-token.
        split_flags = _CUT_BEFORE_LAST
    if state in (State.SPACE, continuation) or (state, continuation) == (
        State.QUOTE,
        State.SIGNS,
    ):
        return continuation, split_flags
    return start_state, split_flags | _CUT_HERE


def _classify_character(character: str) -> Kind:
    """Classify a character using `tokenizers`, whose Unicode tables may differ from Python's."""
    if character in _CHARACTER_KINDS:
        return _CHARACTER_KINDS[character]
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    samples = {"a": Kind.LETTER, "0": Kind.DIGIT, "!": Kind.SIGN}
    matches = (
        kind for sample, kind in samples.items() if len(split(sample + character)) == 1
    )
    return next(matches, Kind.BLANK)


class PreTokenizer:
    """The pre-tokenization regex implemented as a nine-state transducer."""

    def __init__(self, special_tokens: list[bytes]):
        transitions = [
            _split_step(state, kind, is_text_start)
            for is_text_start in (False, True)
            for kind in Kind
            for state in State
        ]
        self._next, self._cuts = np.array(transitions, np.uint8).T.copy()
        self._kinds = CharacterLookupTable(_classify_character, np.uint8)
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return a flat array of all pre-tokens and each text's start offset into that array."""
        data, offsets = byte_view(texts)
        raw = data.tobytes()
        char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        bounds = zip(offsets[:-1].tolist(), offsets[1:].tolist())
        specials = [
            match.span()
            for span in bounds
            for match in self._special.finditer(raw, *span)
        ]
        specials = np.searchsorted(char_offsets, specials).reshape(-1, 2)

        symbols = np.append(self._kinds(to_code_points(raw.decode())), np.uint8(0))
        symbols[np.append(np.searchsorted(char_offsets, offsets), specials)] += len(
            Kind
        )
        split_flags = self._transduce(symbols)
        is_boundary = (split_flags & _CUT_HERE).view(bool)
        is_boundary[:-1] |= split_flags[1:] >= _CUT_BEFORE_LAST
        for start, end in specials:
            is_boundary[start + 1 : end] = False

        pretoken_offsets = char_offsets[is_boundary]
        pretokens = to_binary_array(data, pretoken_offsets).dictionary_encode()
        return pretokens, np.searchsorted(pretoken_offsets, offsets)

    def _transduce(self, symbols: np.ndarray) -> np.ndarray:
        """Compute the split flags for every symbol, vectorized across chunks.

        Each chunk is first run from every state to build its entry-to-exit state map. A prefix
        scan then composes these maps to find each chunk's actual entry state.
        """
        padded = np.pad(symbols, (0, -len(symbols) % _CHUNK_CHARACTERS))
        steps = (padded * len(State)).reshape(-1, _CHUNK_CHARACTERS).T.copy()
        maps = np.arange(len(State), dtype=np.uint8)[:, None]
        for step in steps:
            maps = self._next.take(step + maps)
            # Once all entry states have converged, only one run needs to be tracked.
            if len(maps) > 1 and (maps == maps[0]).all():
                maps = maps[:1]
        maps = np.broadcast_to(maps, (len(State), steps.shape[1])).copy()

        stride = 1
        while stride < maps.shape[1]:
            maps[:, stride:] = np.take_along_axis(
                maps[:, stride:], maps[:, :-stride], axis=0
            )
            stride *= 2

        states = np.append(np.uint8(State.START), maps[State.START, :-1])
        for step in steps:
            step += states
            states = self._next.take(step)
        return self._cuts.take(steps.T.ravel()[: len(symbols)])


class MergeCounter:
    """Counts tokens with a byte-level transducer, lazily determinized from the BPE merge table.

    In BPE, any prefix ending at a token boundary has the same encoding on its own, and two tokens
    can be adjacent if and only if no merge crosses their boundary while they are being built. A
    state therefore only needs the last token and the partially matched candidates. Each candidate
    is (matched prefix, conflicting merges with its left neighbor, token count before it minus the
    current count). After each byte, exactly one candidate is complete and conflict-free, and it
    determines the count.
    """

    def __init__(self, merges: list[tuple[str, str]]):
        self._made_from: dict[str, tuple[str, str, int]] = {}
        self._merges_onto = defaultdict(list)
        for rank, (left, right) in enumerate(merges):
            if left + right in self._made_from or not all(
                map(self._is_token, (left, right))
            ):
                raise ValueError(
                    f"merge {rank} does not make a new token from two earlier ones"
                )
            if not self._survives(right, self._threats(left, right[0])):
                raise ValueError(f"merge {rank} can never apply")
            self._made_from[left + right] = left, right, rank
            self._merges_onto[left, right[0]].append((right, rank))
        self._unfinished = {
            token[:end] for token in self._made_from for end in range(len(token))
        }
        # Maps state + byte to (next state, token count delta); state IDs are multiples of 256.
        self._transitions: dict[int, tuple[int, int]] = {}
        self._forget()

    def count(self, pretoken: bytes) -> int:
        """Return the number of tokens in a pre-token."""
        transitions = self._transitions
        state = 0
        total = 0
        for byte in pretoken:
            state, delta = transitions.get(state + byte) or self._compile(state, byte)
            total += delta
        return total

    def _forget(self) -> None:
        self._states: list[tuple] = [("",)]
        self._numbers = {self._states[0]: 0}
        self._transitions.clear()

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        (last_token, *candidates), char = self._states[state // 256], to_vocab_string(
            bytes([byte])
        )
        extended = [
            (text + char, conflicts, offset) for text, conflicts, offset in candidates
        ]
        extended.append((char, self._threats(last_token, char), 0))
        last_token, delta = next(
            (text, offset + 1)
            for text, conflicts, offset in extended
            if self._is_token(text) and self._survives(text, conflicts)
        )
        next_state = last_token, *(
            (text, _prune_conflicts(conflicts, text), offset - delta)
            for text, conflicts, offset in extended
            if text in self._unfinished
        )
        if len(self._transitions) >= MAX_TRANSITIONS:
            self._forget()
            return self._number(next_state), delta
        return self._transitions.setdefault(
            state + byte, (self._number(next_state), delta)
        )

    def _number(self, state: tuple) -> int:
        if state not in self._numbers:
            self._numbers[state] = 256 * len(self._states)
            self._states.append(state)
        return self._numbers[state]

    def _is_token(self, text: str) -> bool:
        return len(text) == 1 or text in self._made_from

    def _threats(self, token: str, next_char: str) -> list[tuple[str, int]]:
        """Return merges (right, rank) that could consume a suffix of `token` before it is built."""
        conflicts, rank_limit = [], math.inf
        while token:
            merges = self._merges_onto.get((token, next_char), ())
            conflicts += [merge for merge in merges if merge[1] < rank_limit]
            _, token, rank_limit = self._made_from.get(token, ("", "", 0))
        return conflicts

    def _survives(self, token: str, conflicts) -> bool:
        """Return whether each prefix of `token` is merged before a conflict can consume it."""
        rank_limit = math.inf
        while token and conflicts:
            if any(right == token and rank <= rank_limit for right, rank in conflicts):
                return False
            token, _, rank_limit = self._made_from.get(token, ("", "", 0))
        return True


def _prune_conflicts(conflicts, text: str) -> tuple:
    """Drop conflicting merges that cannot match `text`, so equivalent states compare equal."""
    return tuple(
        merge
        for merge in conflicts
        if merge[0].startswith(text) or text.startswith(merge[0])
    )


class CompiledTokenizer:
    """A tokenizer definition whose transducers are built lazily on each worker."""

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        _check_supported(config)
        self.special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }

    @cached_property
    def splitter(self) -> PreTokenizer:
        """The pre-tokenizer, which keeps each special token as a separate pre-token."""
        return PreTokenizer(list(self.special_ids))

    def count(self, pretoken: bytes) -> int:
        """Return the number of tokens in a pre-token."""
        return 1 if pretoken in self.special_ids else self._counter.count(pretoken)

    def ids(self, pretoken: bytes) -> list[int]:
        """Return the token IDs of a pre-token."""
        return array("I", self.encode(pa.array([pretoken]))[0].as_py()).tolist()

    @cached_property
    def encode(self) -> MemoizedFunction:
        """A memoized function that encodes each pre-token in a column as packed uint32 IDs."""
        # Avoid a reference cycle through `self`, so memory is freed as soon as a worker drops it.
        special_ids = self.special_ids
        tokenize = Tokenizer.from_str(self._definition).model.tokenize

        def encode_pretoken(pretoken: bytes) -> bytes:
            if pretoken in special_ids:
                return array("I", [special_ids[pretoken]]).tobytes()
            return array(
                "I", [token.id for token in tokenize(to_vocab_string(pretoken))]
            ).tobytes()

        return MemoizedFunction(encode_pretoken, MAX_PIECES)

    @cached_property
    def _counter(self) -> MergeCounter:
        merges = json.loads(self._definition)["model"]["merges"]
        return MergeCounter(
            [pair.split(" ") if isinstance(pair, str) else pair for pair in merges]
        )


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Load a `CompiledTokenizer` from a local file and broadcast it.

    `path` defaults to `DEFAULT_TOKENIZER` in $TOKENIZER_DIR.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(
        CompiledTokenizer(file.read_text(encoding="utf-8"))
    )


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model.get("type") != "BPE"
        or any(model.get(option) for option in unsupported)
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError("only plain byte-level BPE tokenizers can be compiled")
    for token in config["added_tokens"]:
        is_boundary_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        if is_boundary_sensitive or re.search(r"\s", token["content"]):
            raise ValueError(
                f"the added token {token['content']!r} depends on white space"
            )
