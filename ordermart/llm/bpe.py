"""Byte-level BPE encoding and decoding.

A text is cut into pre-tokens; within each, the adjacent pair of lowest merge
rank is merged first, the leftmost on ties.  All pre-tokens that a worker has
not met before lie one after another in one linked list of symbols.  Candidate
pairs wait in a rank queue: one bucket of list positions per merge rank under
a bitmap of three levels, where finding the first set bit gives the next rank.
A bucket is merged as a whole with numpy, and entries made stale by a
neighbouring merge are skipped.  The steps thus follow the number of ranks in
use, not the length of a pre-token, which may be megabytes (a text without
spaces, say).
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.arrays import row_blocks, text_bytes

#: The pattern published with the rank files; ``pre_tokens`` cuts as it does.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
#: Pre-tokens a worker remembers before it starts afresh, bytes of text cut at
#: once, and list positions whose pairs are looked up at once.
REMEMBERED, BLOCK, RATED = 300_000, 2 << 20, 1 << 18

OTHER, SPACE, LETTER, NUMBER = range(4)


@functools.lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Class of every code point, as the tokenizer library's own tables have
    it: other libraries follow other versions of Unicode."""
    single = {bytes([i]): i for i in range(256)}
    classes = np.full(0x110000, OTHER, np.uint8)
    for code, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        find = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single, special_tokens={})
        # In small pieces, of which the surrogates hold no characters.
        for first in (*range(0, 0xD800, 0x800), *range(0xE000, 0x110000, 0x800)):
            text = "".join(map(chr, range(first, first + 0x800)))
            found = bytes(find.encode_ordinary(text)).decode("utf-8")
            classes[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = code
    return classes


def pre_tokens(text: str) -> list[str]:
    """The matches of SPLIT_PATTERN, which cover the whole text.

    A pre-token is a run of letters, numbers, other characters or white space.
    A plain space before a run of another kind belongs to that run; white
    space before one otherwise ends one character early.  An apostrophe alone
    takes a following contraction's letters.
    """
    if not text:
        return []
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kind = character_classes()[points]
    cut = np.ones(len(points) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=cut[1:-1])
    # The last white space of a run followed by another kind starts a token ...
    last = np.flatnonzero(cut[1:-1] & (kind[:-1] == SPACE))
    cut[last] = True
    # ... and a plain space takes the run after it along.
    cut[last[points[last] == 32] + 1] = False
    quote = np.flatnonzero((points[:-1] == 39) & cut[:-2] & cut[1:-1] & (kind[1:] == LETTER)) \
        if len(points) > 1 else ()
    for i in quote:
        after = text[i + 1:i + 3]
        long = after in ("re", "ve", "ll")
        if long or after[:1] in ("s", "t", "m", "d"):
            cut[i + 1] = False
            cut[i + 2 + long] = True
    at = np.flatnonzero(cut).tolist()
    return [text[a:b] for a, b in zip(at, at[1:])]


class RankQueue:
    """Buckets of list positions by merge rank, for ranks below 64 ** 3."""

    def __init__(self) -> None:
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.top, self.middle, self.low = 0, [0] * 64, [0] * 4096

    def push(self, rank: int, positions: np.ndarray) -> None:
        if rank in self.buckets:
            self.buckets[rank].append(positions)
            return
        self.buckets[rank] = [positions]
        self.low[rank >> 6] |= 1 << (rank & 63)
        self.middle[rank >> 12] |= 1 << (rank >> 6 & 63)
        self.top |= 1 << (rank >> 12)

    def push_all(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        for a, b in zip(starts[:-1], starts[1:]):
            if b > a:
                self.push(int(ranks[a]), positions[a:b])

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank and all positions waiting for it, ascending."""
        a = (self.top & -self.top).bit_length() - 1
        b = a << 6 | (self.middle[a] & -self.middle[a]).bit_length() - 1
        rank = b << 6 | (self.low[b] & -self.low[b]).bit_length() - 1
        self.low[b] &= self.low[b] - 1
        if not self.low[b]:
            self.middle[a] &= self.middle[a] - 1
            if not self.middle[a]:
                self.top &= self.top - 1
        held = self.buckets.pop(rank)
        return rank, held[0] if len(held) == 1 else np.unique(np.concatenate(held))


class BytePairCodec:
    """Encoder and decoder of one vocabulary of ranks."""

    def __init__(self, rank_file: bytes) -> None:
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        size = max(self.ranks.values()) + 1
        if size > 64 ** 3:
            raise ValueError("ranks of 262144 and more are not supported")
        self.size = size
        self.byte_ids = np.array([self.ranks[bytes([i])] for i in range(256)], np.int32)
        pairs = sorted((self.ranks[t[:k]] * size + self.ranks[t[k:]], r)
                       for t, r in self.ranks.items() for k in range(1, len(t))
                       if t[:k] in self.ranks and t[k:] in self.ranks)
        self.pairs = np.array([p for p, _ in pairs] + [1 << 62], np.int64)
        self.merged = np.array([r for _, r in pairs] + [-1], np.int32)
        tokens = [b""] * size
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.vocabulary = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]

    def merge(self, pieces: list[bytes], one_by_one: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces and how many each has.

        Merging a whole bucket at once is only the same as one pair at a time
        if no merge opens a pair of lower rank in the same piece; pieces where
        that happens are done again ``one_by_one``.
        """
        length = np.array([len(p) for p in pieces], np.int64)
        offset = np.concatenate([[0], np.cumsum(length)])
        n = int(offset[-1])
        symbol = np.append(self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)], np.int32(-1))
        after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        after[offset[1:][length > 0] - 1] = n
        before[offset[:-1][length > 0]] = n
        after[n] = before[n] = n
        wanted = np.full(n + 1, -1, np.int32)
        queue, again = RankQueue(), []

        def rate(at: np.ndarray) -> np.ndarray:
            right = symbol[after[at]]
            key = symbol[at].astype(np.int64) * self.size + right
            k = np.searchsorted(self.pairs, key)
            found = np.where((self.pairs[k] == key) & (right >= 0), self.merged[k], -1)
            wanted[at] = found
            hit = found >= 0
            if hit.any():
                queue.push_all(found[hit], at[hit])
            return found

        for a in range(0, n, RATED):
            rate(np.arange(a, min(a + RATED, n), dtype=np.int32))
        while queue.top:
            rank, left = queue.pop()
            left = left[wanted[left] == rank]
            if not len(left):
                continue
            if one_by_one:
                if len(left) > 1:
                    queue.push(rank, left[1:])
                left = left[:1]
            elif len(left) > 1:
                # Of pairs that overlap in a row, every other one is merged.
                follows = np.concatenate([[False], after[left[:-1]] == left[1:]])
                if follows.any():
                    place = np.arange(len(left))
                    first = np.maximum.accumulate(np.where(follows, 0, place))
                    left = left[(place - first) % 2 == 0]
            right = after[left]
            rest = after[right]
            symbol[left], after[left], wanted[right] = rank, rest, -1
            before[rest] = left
            before[n] = n
            ahead = before[left]
            changed = np.concatenate([left, ahead[ahead < n]])
            found = rate(np.unique(changed) if len(changed) > 1 else changed)
            if not one_by_one and len(left) > 1 and ((found >= 0) & (found < rank)).any():
                low = np.unique(changed)[(found >= 0) & (found < rank)]
                again.append(np.searchsorted(offset, low, side="right") - 1)
        live = np.ones(n + 1, bool)
        live[n] = False
        # A symbol is live if the list still reaches it from its neighbour.
        inner = np.ones(n, bool)
        inner[offset[:-1][length > 0]] = False
        k = np.flatnonzero(inner)
        live[k] = after[before[k]] == k
        covered = np.concatenate([[0], np.cumsum(live[:n])])
        count, ids = np.diff(covered[offset]), symbol[:n][live[:n]].astype(np.int32)
        if again:
            parts = np.split(ids, np.cumsum(count)[:-1])
            for p in np.unique(np.concatenate(again)):
                parts[p], _ = self.merge([pieces[p]], one_by_one=True)
            ids, count = np.concatenate(parts), np.array([len(p) for p in parts])
        return ids, count

    def learn(self, pieces: list[str]) -> None:
        """Encode pieces not met before, in the order of their numbers."""
        data = [p.encode("utf-8") for p in pieces]
        whole = np.array([self.ranks.get(d, -1) for d in data], np.int64)
        ids, count = self.merge([d if w < 0 else b"" for d, w in zip(data, whole)])
        count = np.where(whole >= 0, 1, count)
        end = np.cumsum(count)
        out = np.empty(int(end[-1]), np.int32)
        single = np.zeros(len(out), bool)
        single[end[whole >= 0] - 1] = True
        out[single], out[~single] = whole[whole >= 0], ids
        self.ids.append(out)
        self.ends.append(end + self.ends[-1][-1])

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and the n+1 offsets of the texts in them."""
        blocks = [self.encode_block(texts.slice(a, b - a)) for a, b in row_blocks(text_bytes(texts)[1], BLOCK)]
        ids = [np.zeros(0, np.int32), *(ids for ids, _ in blocks)]
        counts = [np.zeros(1, np.int64), *(np.diff(offsets) for _, offsets in blocks)]
        return np.concatenate(ids), np.cumsum(np.concatenate(counts))

    def encode_block(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known) > REMEMBERED:
            self.forget()
        known, old, numbers = self.known, len(self.known), []
        for text in texts:
            pieces = pre_tokens(text.as_py() or "")
            numbers.append(np.fromiter((known.setdefault(p, len(known)) for p in pieces),
                                       np.int32, len(pieces)))
        if len(known) > old:
            self.learn(list(known)[old:])
            self.ids, self.ends = [np.concatenate(self.ids)], [np.concatenate(self.ends)]
        flat = np.concatenate(numbers) if numbers else np.zeros(0, np.int32)
        end = self.ends[0]
        if len(flat) == 0:
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        ids, offsets = gather(self.ids[0], end[flat], end[flat + 1] - end[flat])
        return ids, offsets[np.concatenate([[0], np.cumsum([len(x) for x in numbers])])]

    def encode(self, text: str) -> list[int]:
        return self.encode_all(pa.array([text], pa.string()))[0].tolist()

    def decode_all(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes that the ids stand for, and the n+1 offsets of the ids."""
        if len(ids) and not (0 <= ids.min() and ids.max() < self.size and self.lengths[ids].all()):
            raise ValueError("an id is not in the vocabulary")
        return gather(self.vocabulary, self.starts[ids], self.lengths[ids])


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of ``values`` one after another, and their n+1 offsets.
    A million stretches at a time, to keep the index arrays small."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    out = np.empty(int(offsets[-1]), values.dtype)
    for a in range(0, len(starts), 1 << 20):
        b = min(a + (1 << 20), len(starts))
        index = np.repeat(starts[a:b] - offsets[a:b], lengths[a:b])
        index += np.arange(offsets[a], offsets[b])
        out[offsets[a]:offsets[b]] = values[index]
    return out, offsets


@functools.lru_cache(maxsize=2)
def codec(rank_file: bytes) -> BytePairCodec:
    """The codec of a rank file's content, built once per process."""
    return BytePairCodec(rank_file)


def encode_column(text: str | Column, rank_file: bytes) -> Column:
    """Token ids (array<int>) of a text column, special tokens taken as plain
    text.  NULL and empty texts give an empty array."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = codec(rank_file).encode_all(texts)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))

    # Declared nondeterministic so that Spark keeps one evaluation however
    # often the ids are used.
    return encode.asNondeterministic()(text)


def encode_texts(docs: DataFrame, rank_file: bytes, text: str = "text") -> DataFrame:
    """``docs`` with the text column replaced by ``ids``, its token ids, as the
    last column; an ``ids`` column that was there before goes.  Rows leave a
    task in blocks, so it never holds the ids of more than ``BLOCK`` bytes of
    text or of one longer text."""
    at = docs.columns.index(text)
    others = [i for i, c in enumerate(docs.columns) if c not in (text, "ids")]
    schema = T.StructType([*(docs.schema[i] for i in others), T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in row_blocks(text_bytes(batch.column(at))[1], BLOCK):
                rows = batch.slice(a, b - a)
                ids, offsets = codec(rank_file).encode_block(rows.column(at))
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([*map(rows.column, others), lists], names=schema.names)

    # By number, as names with dots would be taken for fields.
    return docs.toDF(*map(str, range(len(docs.columns)))).mapInArrow(encode, schema)


def decode_column(ids: str | Column, rank_file: bytes) -> Column:
    """Bytes that an ids column stands for: UTF-8 text, if the ids came from
    whole texts.  NULL gives no bytes; an id outside the vocabulary is an
    error."""

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        flat = lists.flatten().to_numpy(zero_copy_only=False)
        data, offsets = codec(rank_file).decode_all(flat)
        length = np.array([0 if n is None else n for n in lists.value_lengths().to_pylist()], np.int64)
        rows = offsets[np.concatenate([[0], np.cumsum(length)])]
        return pa.Array.from_buffers(pa.binary(), len(lists), [
            None, pa.py_buffer(rows.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])

    return decode(ids)
