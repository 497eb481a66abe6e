"""Tokenize a batch of texts by handling each distinct pre-token once.

A byte-level BPE tokenizer first cuts a text into pre-tokens (a word with the space before it, a
number, a run of signs) and then merges the bytes of each alone, so equal pre-tokens always give
equal ids. Natural text repeats its words: looking at distinct pre-tokens only saves most of the
merging, and the result is the library's own, id for id. Words are remembered from batch to batch,
and from task to task where Spark keeps its Python workers.
"""

from __future__ import annotations

import json
import sys
from itertools import chain
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from .arrays import gather_runs, starts_of, sum_runs

#: A space between two other white-space characters: there a text can't be cut at its spaces.
_SPACE_RUN = r"(^|[\s\v\x{85}\p{Z}]) ([\s\v\x{85}\p{Z}]|$)"
#: Words in which every reader of the Unicode tables agrees what is a letter, and white space stands alone.
_PLAIN = r"^ ?([\x21-\x7E\x{C0}-\x{24F}\x{370}-\x{52F}]+\n?)*$"
#: A word that is one pre-token.
_ONE = r"^ ?\p{L}+$"
#: A word that is a pre-token of letters and one of signs, such as a word with its comma.
_TWO = r"^ ?\p{L}+[^\s\p{L}\p{N}]+$"
_SIGNS = r"([^\s\p{L}\p{N}]+)$"
#: The pre-tokens of any other plain word.
_PRETOKEN = r"('s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s)"
#: An encoder remembers about so many words, none of them longer than so many bytes.
_REMEMBERED, _LONGEST = 1_000_000, 64


def _byte_letters() -> dict[int, str]:
    """The printable character by which byte-level vocabularies write each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class PretokenEncoder:
    """Encodes texts with a tokenizer file of the tokenizers library, without begin or end tokens.

    Special tokens written in a text are recognised as the library does by default; there is no
    truncation or padding. A tokenizer of another kind than byte-level BPE encodes whole texts.
    """

    def __init__(self, tokenizer_json: str):
        settings = json.loads(tokenizer_json)
        self._library = Tokenizer.from_str(tokenizer_json)
        self._library.no_truncation()
        self._library.no_padding()
        self._model = self._library.model
        self._letters = {b: letter for b, letter in _byte_letters().items() if b}
        self._added = [t["content"] for t in settings.get("added_tokens") or []]
        kind = settings.get("pre_tokenizer") or {}
        self._by_word = (
            kind.get("type") == "ByteLevel" and kind.get("use_regex", True) and not kind.get("add_prefix_space")
            and not settings.get("normalizer") and settings["model"]["type"] == "BPE" and not settings["model"].get("dropout")
        )
        nothing = pa.array([], pa.large_string()), np.zeros(0, np.int64), np.zeros(0, np.uint32)
        self._remembered = {True: nothing, False: nothing}  # words, their numbers of ids and their ids, if kept

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in text order, and the number of ids of each text; a null text has none."""
        words, n_words, codes = self._words(texts)
        ids, n_ids, places = self._look_up(words, keep_ids=True)
        codes = places[codes]
        per_word = n_ids[codes]
        return gather_runs(ids, starts_of(n_ids), n_ids, codes), sum_runs(per_word, n_words)

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of ids of each text: counts of distinct pre-tokens, summed by their use."""
        words, n_words, codes = self._words(texts)
        _, n_ids, places = self._look_up(words, keep_ids=False)
        return sum_runs(n_ids[places[codes]], n_words)

    def _look_up(self, words: pa.Array, keep_ids: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids and numbers of ids of all words known by now, and each given word's place among them.

        Only words that no earlier batch had are encoded.
        """
        known, n_known, known_ids = self._remembered[keep_ids]
        places = pc.index_in(words, value_set=known)
        new = places.is_null().to_numpy(zero_copy_only=False)
        places = places.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        places[new] = len(known) + np.arange(new.sum())
        new_words = words.filter(pa.array(new))
        new_ids, n_new = self._encode_words(new_words, keep_ids)
        short = pc.less_equal(pc.binary_length(new_words), _LONGEST).to_numpy(zero_copy_only=False)
        latest = new_words.filter(pa.array(short)), n_new[short], new_ids[np.repeat(short, n_new)] if keep_ids else new_ids
        n_ids, ids = np.concatenate([n_known, n_new]), np.concatenate([known_ids, new_ids])
        if len(known) + len(latest[0]) > _REMEMBERED:
            self._remembered[keep_ids] = latest
        else:
            self._remembered[keep_ids] = pa.concat_arrays([known, latest[0]]), np.concatenate([n_known, latest[1]]), np.concatenate([known_ids, latest[2]])
        return ids, n_ids, places

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Distinct words with the space before them, each text's number of words, and their codes."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = pc.match_substring_regex(texts, _SPACE_RUN)
        for special in self._added:
            whole = pc.or_(whole, pc.match_substring(texts, special))
        if not self._by_word:
            whole = pa.array(np.ones(len(texts), bool))
        whole = whole.to_numpy(zero_copy_only=False)
        split = pc.split_pattern(pc.if_else(pa.array(whole), "", texts), " ")
        n_words = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
        coded = pc.list_flatten(split).dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        # The first word of a text has no space before it; a text that can't be cut is one such word.
        at = starts_of(n_words)
        first = pc.if_else(pa.array(whole), texts, coded.dictionary.take(pa.array(codes[at]))).dictionary_encode()
        codes[at] = len(coded.dictionary) + first.indices.to_numpy(zero_copy_only=False)
        spaced = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), coded.dictionary, pa.scalar(" ", pa.large_string()))
        return pa.concat_arrays([spaced, first.dictionary]), n_words, codes

    def _written(self, pretokens: pa.Array) -> list[str]:
        """The pre-tokens as the vocabulary writes them, with a letter for each byte."""
        joined = b"\x00".join(pretokens.cast(pa.large_binary()).to_pylist())  # plain words have no such byte
        return joined.decode("latin-1").translate(self._letters).split("\x00") if len(pretokens) else []

    def _encode_words(self, words: pa.Array, keep_ids: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words one after another, and the number of ids of each word."""
        plain = pc.match_substring_regex(words, _PLAIN)
        for special in self._added:
            plain = pc.and_not(plain, pc.match_substring(words, special))
        if not self._by_word:
            plain = pa.array(np.zeros(len(words), bool))
        plain = plain.to_numpy(zero_copy_only=False)
        cut = words.filter(pa.array(plain))
        two = pc.match_substring_regex(cut, _TWO)
        more = pc.invert(pc.or_(two, pc.match_substring_regex(cut, _ONE)))
        cut = pc.replace_with_mask(cut, two, pc.replace_substring_regex(cut.filter(two), _SIGNS, "\x00\\1"))
        cut = pc.replace_with_mask(cut, more, pc.replace_substring_regex(cut.filter(more), _PRETOKEN, "\\1\x00"))
        parts = pc.split_pattern(cut, "\x00")
        n_parts = pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int64)
        coded = pc.list_flatten(parts).dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        tokenize = self._model.tokenize
        written = self._written(coded.dictionary)
        if keep_ids:
            found = [[t.id for t in tokenize(w)] if w else [] for w in written]
            others = [self._library.encode(w, add_special_tokens=False).ids for w in words.filter(pa.array(~plain)).to_pylist()]
            n_found, n_others = (np.fromiter(map(len, x), np.int64, len(x)) for x in (found, others))
        else:
            n_found = np.array([len(tokenize(w)) if w else 0 for w in written], np.int64)
            n_others = np.array([len(self._library.encode(w, add_special_tokens=False)) for w in words.filter(pa.array(~plain)).to_pylist()], np.int64)
        n_ids = np.zeros(len(words), np.int64)
        n_ids[plain] = sum_runs(n_found[codes], n_parts)
        n_ids[~plain] = n_others
        ids = np.zeros(n_ids.sum() if keep_ids else 0, np.uint32)
        if keep_ids:
            is_plain = np.repeat(plain, n_ids)
            flat = np.fromiter(chain.from_iterable(found), np.uint32, int(n_found.sum()))
            ids[is_plain] = gather_runs(flat, starts_of(n_found), n_found, codes)
            ids[~is_plain] = np.fromiter(chain.from_iterable(others), np.uint32, int(n_others.sum()))
        return ids, n_ids


def shared_encoder(tokenizer_json: str) -> PretokenEncoder:
    """This process's encoder for a tokenizer file, with the words it remembers.

    Each task brings its own copy of this function, as executors need not have the package. What they
    share is an entry in the list of modules, which lasts as long as the process.
    """
    kept = sys.modules.setdefault("crashlens_encoders", ModuleType("crashlens_encoders")).__dict__
    if tokenizer_json not in kept:
        kept[tokenizer_json] = PretokenEncoder(tokenizer_json)
    return kept[tokenizer_json]
