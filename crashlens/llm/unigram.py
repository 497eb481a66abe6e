"""SentencePiece encoding and decoding: the best-scoring split of each text into pieces.

Spaces are written as a marker and every text gets one in front. As no piece has a marker after
another character, a text falls apart at its words, and each distinct word of a batch is split
once. All words of a batch go through the trie and the Viterbi search side by side.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from .arrays import bounded, column, gather_runs, starts_of, sum_runs

MARKER = "▁"
#: How much worse than the worst piece a character counts that no piece covers.
UNKNOWN_PENALTY = 10.0
#: Words are split side by side up to so many bytes; the search takes some 200 bytes for each.
GROUP_BYTES = 128 << 10


@dataclass
class DoubleArrayTrie:
    """The byte b leads from node s to base[s] + b if check there is s; piece is an id or -1."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray

    @classmethod
    def build(cls, keys: dict[bytes, int]) -> DoubleArrayTrie:
        children: list[dict[int, int]] = [{}]
        ids = [-1]
        for key, piece in keys.items():
            node = 0
            for byte in key:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    ids.append(-1)
                node = children[node][byte]
            ids[node] = piece
        # A node with several children gets fresh room, and only children fill the gaps it leaves.
        size = sum(max(c) - min(c) + 1 for c in children if c) + 512
        base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        used, place, gap, top = bytearray(size), {0: 0}, 256, 256
        for node, following in enumerate(children):
            if not following:
                continue
            least = min(following)
            if len(following) == 1:
                while used[gap]:
                    gap += 1
                slot = gap
            else:
                slot = top
            at = place[node]
            base[at] = slot - least
            for byte, child in following.items():
                to = slot - least + byte
                used[to], check[to], piece[to], place[child] = 1, at, ids[child], to
                top = max(top, to + 1)
        return cls(base, check, piece)


class UnigramModel:
    """Pieces with log scores, ready to encode and decode batches of texts.

    A file of kind BPE holds merge ranks, not log scores. Its pieces then get the score that Zipf's
    law gives their rank, log(1 / (rank + 2)), so nothing is trained. Characters without a piece
    become their UTF-8 bytes, and so does a marker that the text itself holds: decoding gives back
    every text exactly.
    """

    def __init__(self, model_file: bytes, ranks: bool = True):
        model = sentencepiece.SentencePieceProcessor(model_proto=model_file)
        keys: dict[bytes, int] = {}
        n = model.vocab_size()
        self.scores, self._bytes_of = np.zeros(n), [b""] * n
        self.byte_ids = np.full(256, model.unk_id(), np.int64)
        for i in range(n):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:-1], 16)] = i
                self._bytes_of[i] = bytes([int(piece[3:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                if re.search(f"[^{MARKER}]{MARKER}", piece):
                    raise ValueError(f"piece {piece!r} holds a space inside; words can't be encoded one by one")
                keys[piece.encode()] = i
                self._bytes_of[i] = piece.replace(MARKER, " ").encode()
                self.scores[i] = model.get_score(i)
        if ranks:
            kept = np.fromiter(keys.values(), np.int64)
            self.scores[kept] = -np.log(2 + np.maximum(0, -self.scores[kept]).clip(max=n))
        self.unknown = min(self.scores[i] for i in keys.values()) - UNKNOWN_PENALTY
        self.trie = DoubleArrayTrie.build(keys)
        self._flat = np.frombuffer(b"".join(self._bytes_of), np.uint8)
        self._sizes = np.array([len(b) for b in self._bytes_of], np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in text order and each text's number of ids; empty and null texts have none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        odd = pc.or_(pc.match_substring_regex(texts, f"  |^ | $|\x00|{MARKER}"), pc.equal(texts, ""))
        split = pc.split_pattern(texts.filter(pc.invert(odd)), " ")
        odd = odd.to_numpy(zero_copy_only=False)
        n_words, words = np.zeros(len(texts), np.int64), pc.list_flatten(split).dictionary_encode()
        n_words[~odd] = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        # Runs of spaces stay with the word behind them.
        extra = [re.findall(r" *[^ ]+| +", " " + t) if t else [] for t in texts.filter(pa.array(odd)).to_pylist()]
        n_words[odd] = [len(x) for x in extra]
        more = pa.array([w for x in extra for w in x], pa.large_string()).dictionary_encode()
        codes = np.empty(n_words.sum(), np.int64)
        is_odd = np.repeat(odd, n_words)
        codes[~is_odd] = words.indices.to_numpy(zero_copy_only=False)
        codes[is_odd] = len(words.dictionary) + more.indices.to_numpy(zero_copy_only=False)
        distinct = [b" " + w for w in words.dictionary.cast(pa.large_binary()).to_pylist()] + more.dictionary.cast(pa.large_binary()).to_pylist()
        ids, n_ids = self._split_all(distinct)
        return gather_runs(ids, starts_of(n_ids), n_ids, codes), sum_runs(n_ids[codes], n_words)

    def decode(self, ids: np.ndarray, n_ids: np.ndarray) -> list[bytes]:
        """The UTF-8 bytes of each text, without the space that encoding put in front."""
        flat = gather_runs(self._flat, starts_of(self._sizes), self._sizes, ids.astype(np.int64)).tobytes()
        ends = np.cumsum(sum_runs(self._sizes[ids], n_ids))
        return [flat[a + 1 : b] for a, b in zip(np.concatenate([[0], ends[:-1]]).tolist(), ends.tolist(), strict=True)]

    def _split_all(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each word, split in groups of at most GROUP_BYTES, or one word where that alone has more."""
        ends, parts, at = np.cumsum([len(w) for w in words], dtype=np.int64), [], 0
        while at < len(words):
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + GROUP_BYTES, side="right")))
            ids, n_ids = self._split(words[at:stop])
            parts.append((ids.astype(np.int32), n_ids))
            at = stop
        if not parts:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        ids, n_ids = zip(*parts, strict=True)
        return np.concatenate(ids), np.concatenate(n_ids)

    def _split(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each word, in which a space stands for the marker."""
        marker = MARKER.encode()
        # A marker of the text itself is set aside as the byte 0xFF, which UTF-8 never has.
        words = [w.replace(marker, b"\xff").replace(b" ", marker) for w in words]
        text = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.array([len(w) for w in words], np.int64)
        if not len(text):
            return np.zeros(0, np.int64), sizes
        first = np.repeat(starts_of(sizes), sizes)
        last = first + np.repeat(sizes, sizes)
        opens = np.flatnonzero((text & 0xC0) != 0x80)  # where characters begin
        width = np.diff(np.append(opens, len(text)))
        begin, end, piece = self._edges(text, last, opens, width)
        score = np.where(piece >= 0, self.scores[piece], self.unknown)

        # Viterbi, for all words at once: what leads on from byte 0 of each word, then byte 1, ...
        from_start = begin - first[begin]
        order = np.argsort(from_start, kind="stable")
        begin, end, piece, score, from_start = (x[order] for x in (begin, end, piece, score, from_start))
        best, back = np.full(len(text) + 1, -np.inf), np.full(len(text) + 1, -1)
        cuts = np.flatnonzero(np.diff(from_start)) + 1
        # Position p stands for the end of byte p - 1; a word's own start always scores 0.
        for edges in np.split(np.arange(len(begin)), cuts):
            a, b = begin[edges], end[edges]
            total = score[edges] + (best[a] if from_start[edges[0]] else 0.0)
            better = total > best[b]
            best[b[better]], back[b[better]] = total[better], edges[better]

        steps, at, word = [], np.cumsum(sizes), np.arange(len(words))
        word, at = word[sizes > 0], at[sizes > 0]
        starts = starts_of(sizes)
        while len(word):
            edge = back[at]
            steps.append((word, edge))
            at = begin[edge]
            going = at > starts[word]
            word, at = word[going], at[going]
        n = np.zeros(len(words), np.int64)
        for w, _ in steps:
            n[w] += 1
        path, ends = np.empty(n.sum(), np.int64), np.cumsum(n)
        for k, (w, edge) in enumerate(steps):
            path[ends[w] - 1 - k] = edge
        return self._with_bytes(text, begin[path], end[path], piece[path], n)

    def _edges(self, text: np.ndarray, last: np.ndarray, opens: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every piece found in the words: where it begins and ends, and its id, or -1 for a bare character."""
        trie, found = self.trie, []
        covered = np.zeros(len(text), bool)  # characters that are a piece alone
        size_at = np.zeros(len(text), np.int64)
        size_at[opens] = width
        start, node, at = opens, np.zeros(len(opens), np.int64), opens
        while len(start):
            to = trie.base[node] + text[at]
            ok = trie.check[to] == node
            start, node, at = start[ok], to[ok], at[ok] + 1
            piece = trie.piece[node]
            hit = piece >= 0
            found.append((start[hit], at[hit], piece[hit].astype(np.int64)))
            covered[start[hit][at[hit] - start[hit] == size_at[start[hit]]]] = True
            inside = at < last[start]
            start, node, at = start[inside], node[inside], at[inside]
        bare = opens[~covered[opens]]
        found.append((bare, bare + size_at[bare], np.full(len(bare), -1)))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def _with_bytes(self, text: np.ndarray, begin: np.ndarray, end: np.ndarray, piece: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace each bare character by the pieces of its bytes."""
        bare = piece < 0
        if not bare.any():
            return piece, n
        marker = np.frombuffer(MARKER.encode(), np.uint8)
        own = bare & (text[begin] == 0xFF)
        times = np.where(own, len(marker), np.where(bare, end - begin, 1))
        offset = np.arange(times.sum()) - np.repeat(starts_of(times), times)
        at = np.minimum(np.repeat(begin, times) + offset, len(text) - 1)
        byte = np.where(np.repeat(own, times), marker[np.minimum(offset, len(marker) - 1)], text[at])
        return np.where(np.repeat(bare, times), self.byte_ids[byte], np.repeat(piece, times)), sum_runs(times, n)


def encode_pieces(docs: DataFrame, model_file: bytes, ranks: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of docs: its id, n_pieces, n_byte_pieces, piece_ids and round_trip.

    round_trip tells whether decoding piece_ids gave back the text. Null and empty texts have no
    pieces. Null and repeated ids are kept as they are; other columns are not read.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = UnigramModel(model_file, ranks)
        is_byte = np.zeros(len(model.scores), bool)
        is_byte[model.byte_ids] = True
        for batch in bounded(batches, text_col, 1 << 20):  # a byte of text takes some 50 bytes here
            texts = column(batch, text_col)
            ids, n = model.encode(texts)
            same = [(t or b"") == d for t, d in zip(texts.cast(pa.large_binary()).to_pylist(), model.decode(ids, n), strict=True)]
            offsets = np.concatenate([[0], np.cumsum(n)]).astype(np.int32)
            pieces = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([column(batch, id_col), pa.array(n), pa.array(sum_runs(is_byte[ids], n)), pieces, pa.array(same, pa.bool_())], ["id", "n_pieces", "n_byte_pieces", "piece_ids", "round_trip"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(encoded, f"id {kind}, n_pieces long, n_byte_pieces long, piece_ids array<int>, round_trip boolean").withColumnRenamed("id", id_col)
