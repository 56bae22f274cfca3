"""Byte-level byte-pair tokens of whole texts, by way of a lexicon of frequent words.

The frequent words of a corpus are compiled into a minimal acyclic transducer: an automaton
whose words share prefixes and suffixes and whose edges carry numbers that add up to the
word's place in a table of token ids. Its file is small, shared by all tasks of a machine
through a memory map, and answers a whole batch of words at once. Words outside it are
merged pair by pair, so every text gets exactly the ids of its tokenizer.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import ranges, share_file, stored
from .hashing import text_chunks
from .merging import PairMerges

BYTE_TOKENIZER = "byte_bpe_50k.json"
# How byte-level tokenizers cut a text into words, each with the space before it.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
FREQUENT_WORDS = 1 << 16
LEXICON_BYTES = 32  # longer words are left to merging
LONG_WORD = 512  # above this, rounds over the whole batch would wait for one word

SPACE, LETTER, NUMBER, OTHER, ADDED, UNKNOWN = range(6)


def printable_bytes() -> list[str]:
    """The character that stands for each byte in the tokenizer's file: itself if printable
    in Latin-1, else the next free one from code point 256."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


# ---------------------------------------------------------------- lexicon

def minimal_automaton(words: list[bytes]) -> tuple[list[tuple[bool, tuple[tuple[int, int], ...]]], int]:
    """(states, start) of the smallest acyclic automaton of sorted distinct words.

    A state is (whether a word ends here, its (byte, next state) edges in order). States
    whose remaining words are equal are one, so that suffixes are shared as prefixes are.
    """
    states: dict[tuple, int] = {}
    path: list[tuple[bool, list]] = [(False, [])]
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            ends, edges = path.pop()
            state = states.setdefault((ends, tuple(edges)), len(states))
            path[-1][1].append((last[len(path) - 1], state))

    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        close(shared)
        path.extend((False, []) for _ in word[shared:])
        path[-1] = (True, path[-1][1])
        last = word
    close(0)
    start = states.setdefault((path[0][0], tuple(path[0][1])), len(states))
    return list(states), start


def compile_lexicon(words: dict[bytes, list[int]]) -> bytes:
    """The file of a transducer from words to token ids, as little-endian 32-bit numbers.

    The edges of all states lie interleaved in one table: that of state ``s`` for byte ``b``
    in row ``s + b``, which names its owner, the next state, whether a word ends there, and
    how many words come before those behind this edge. These counts add up to a word's
    number, which finds its ids.
    """
    order = sorted(words)
    states, start = minimal_automaton(order)
    below = np.zeros(len(states), np.int64)
    for i, (ends, edges) in enumerate(states):  # next states come first
        below[i] = ends + sum(below[n] for _, n in edges)
    place = np.zeros(len(states), np.int64)
    free, taken = bytearray(b"\1") * (512 + 256 * len(states)), set()
    degree = slot = 0
    for i in sorted(range(len(states)), key=lambda i: -len(states[i][1])):
        labels = [b for b, _ in states[i][1]] or [0]
        if len(labels) != degree:  # smaller states fill the gaps that larger ones left
            degree, slot = len(labels), 256
        slot = free.index(1, slot)
        while slot - labels[0] in taken or not all(free[slot - labels[0] + b] for b in labels):
            slot = free.index(1, slot + 1)
        place[i] = slot - labels[0]
        taken.add(int(place[i]))
        for b, _ in states[i][1]:
            free[place[i] + b] = 0
    table = np.full((int(place.max()) + 256, 4), -1, np.int32)
    for i, (ends, edges) in enumerate(states):
        before = int(ends)
        for b, n in edges:
            table[place[i] + b] = place[i], place[n], states[n][0], before
            before += below[n]
    ids = [words[w] for w in order]
    cuts = np.cumsum([0, *map(len, ids)])
    head = np.array([len(table), place[start], len(cuts)])
    return np.concatenate([head, table.ravel(), cuts, np.array([x for each in ids for x in each], int)]).astype("<i4").tobytes()


class Lexicon:
    """A compiled lexicon, read through a memory map."""

    def __init__(self, path: str):
        held = np.memmap(path, "<i4", "r")
        rows, self._start, cuts = held[:3].tolist()
        self._owner, self._next, self._ends, self._before = held[3:3 + 4 * rows].reshape(rows, 4).T
        self.cuts, self.ids = held[3 + 4 * rows:][:cuts], held[3 + 4 * rows + cuts:]

    def find(self, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The number of each word ``data[start:start + size]``; -1 where the lexicon lacks it."""
        found = np.full(len(start), -1, np.int64)
        at = np.flatnonzero((size > 0) & (size <= LEXICON_BYTES))
        at = at[np.argsort(size[at], kind="stable")]
        first, length = start[at], size[at]
        state, number, ends = np.full(len(at), self._start), np.zeros(len(at), np.int64), np.zeros(len(at), bool)
        for step in range(LEXICON_BYTES):
            done = np.searchsorted(length, step, "right")
            found[at[:done][ends[:done]]] = number[:done][ends[:done]]
            at, first, length, state, number = (x[done:] for x in (at, first, length, state, number))
            if not len(at):
                return found
            row = state + data[first + step]
            known = self._owner[row] == state
            at, first, length, row, number = (x[known] for x in (at, first, length, row, number))
            state, ends, number = self._next[row], self._ends[row] == 1, number + self._before[row]
        found[at[ends]] = number[ends]
        return found


# ---------------------------------------------------------------- splitting and merging

class ByteCodec:
    """Encodes and decodes batches of texts as a byte-level tokenizer file says.

    Takes files with plain byte-pair merges, one for each token, without text normalisation;
    others raise ``ValueError``.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        with open(tokenizer, encoding="utf-8") as f:
            held = json.load(f)
        model, added = held["model"], {x["content"]: x["id"] for x in held["added_tokens"]}
        pairs = [x.split(" ") if isinstance(x, str) else x for x in model["merges"]]
        plain = (held["normalizer"] is None and held["pre_tokenizer"]["type"] == "ByteLevel" and held["pre_tokenizer"]["use_regex"]
                 and not held["pre_tokenizer"]["add_prefix_space"] and not model.get("ignore_merges")
                 and not any(x["lstrip"] or x["rstrip"] or x["single_word"] for x in held["added_tokens"]))
        if not plain or len({a + b for a, b in pairs}) < len(pairs):
            raise ValueError(f"{tokenizer} is not a plain byte-level byte-pair tokenizer")
        self._tokenizer = Tokenizer.from_file(tokenizer)
        vocabulary = model["vocab"]
        shown = printable_bytes()
        self._byte_ids = np.array([vocabulary[c] for c in shown])
        self._merges = PairMerges(vocabulary, pairs)
        # The bytes of each token.
        self._many = max([*vocabulary.values(), *added.values()]) + 1
        number = {c: b for b, c in enumerate(shown)}
        tokens = [b""] * (self._many + 1)
        for token, i in vocabulary.items():
            tokens[i] = bytes(number[c] for c in token)
        self._added = {token.encode(): i for token, i in added.items()}
        for token, i in self._added.items():
            tokens[i] = token
        self._token_size = np.array([len(x) for x in tokens])
        self._token_start = np.cumsum(self._token_size) - self._token_size
        self._token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._added_pattern = re.compile(b"|".join(map(re.escape, sorted(self._added, key=len, reverse=True))) or b"(?!)")
        self._classes = np.full(0x110000, UNKNOWN, np.uint8)

    def _classify(self, points: np.ndarray) -> np.ndarray:
        """The class of each character, asked of the tokenizer's own splitter when first met."""
        found = self._classes[points]
        new = np.unique(points[found == UNKNOWN])
        if len(new):
            split = self._tokenizer.pre_tokenizer.pre_tokenize_str
            for c in new.tolist():
                char = chr(c)
                joins = [len(split(x + char)) == 1 for x in ("a", "1", "!")]
                self._classes[c] = (LETTER, NUMBER, OTHER)[joins.index(True)] if any(joins) else SPACE
            found = self._classes[points]
        return found

    def _added_tokens(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int]]:
        """(start, end) of the tokens that stand for themselves wherever a text holds them."""
        held = data.tobytes()
        if not any(x in held for x in self._added):
            return []
        return [x.span() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()) for x in self._added_pattern.finditer(held, a, b)]

    def split(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where the words of some texts start; each ends where the next one starts.

        ``data`` holds the texts' UTF-8 bytes, text i from ``offsets[i]`` to ``offsets[i + 1]``.
        """
        chars = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), "<u4")
        place = np.flatnonzero((data & 0xC0) != 0x80)  # each character's first byte
        kind = np.append(self._classify(chars), SPACE)
        chars = np.append(chars, 0)
        cut = np.zeros(len(chars), bool)  # where the text before ends
        cut[np.searchsorted(place, offsets)] = True
        for a, b in self._added_tokens(data, offsets):
            first, last = np.searchsorted(place, (a, b))
            cut[[first, last]], kind[first:last] = True, ADDED
        begins = cut.copy()
        begins[1:] |= kind[1:] != kind[:-1]
        # The last white space before a word stands alone, or with the word if it is a space.
        before = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~cut[1:])
        begins[before] = True
        begins[before[chars[before] == 32] + 1] = False
        # English endings such as 's and 're, where no space or other sign comes before.
        quote = np.flatnonzero(begins & (chars == 39))
        one, two = np.minimum(quote + 1, len(chars) - 1), np.minimum(quote + 2, len(chars) - 1)
        short = np.isin(chars[one], [ord(c) for c in "stmd"]) & ~cut[one]
        long = np.isin(chars[one] * 256 + chars[two], [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")]) & ~cut[one] & ~cut[two]
        begins[one[short | long]] = False
        begins[one[short] + 1] = begins[two[long] + 1] = True
        return place[np.flatnonzero(begins[:-1])]

    def merge(self, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, number of ids of each word) of words, by merging their bytes."""
        return self._merges.apply(self._byte_ids[data[ranges(start, size)]], size)

    def word_ids(self, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As ``merge``, for words of any length and tokens that stand for themselves."""
        known = np.zeros(len(size), bool)
        if self._added:
            for i in np.flatnonzero(np.isin(size, [len(x) for x in self._added])).tolist():
                known[i] = data[start[i]:start[i] + size[i]].tobytes() in self._added
        alone = np.flatnonzero(known | (size > LONG_WORD))
        short = np.delete(np.arange(len(size)), alone)
        counts = np.zeros(len(size), np.int64)
        ids, counts[short] = self.merge(data, start[short], size[short])
        if not len(alone):
            return ids, counts
        texts = [data[start[i]:start[i] + size[i]].tobytes().decode() for i in alone.tolist()]
        whole = [x.ids for x in self._tokenizer.encode_batch(texts, add_special_tokens=False)]
        counts[alone] = [len(x) for x in whole]
        first = np.cumsum(counts) - counts
        out = np.zeros(int(counts.sum()), np.int64)
        out[ranges(first[short], counts[short])] = ids
        out[ranges(first[alone], counts[alone])] = [x for each in whole for x in each]
        return out, counts

    def encode(self, texts: pa.Array, lexicon: Lexicon | None = None) -> pa.Array:
        """The token ids of each text; null gives none."""
        all_ids, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for first, last, data, offsets in text_chunks(texts):
            start = self.split(data, offsets)
            size = np.diff(np.append(start, len(data)))
            found = lexicon.find(data, start, size) if lexicon else np.full(len(start), -1)
            seen, unseen = np.flatnonzero(found >= 0), np.flatnonzero(found < 0)
            counts = np.zeros(len(start), np.int64)
            merged, counts[unseen] = self.word_ids(data, start[unseen], size[unseen])
            if len(seen):
                at = lexicon.cuts[found[seen]].astype(np.int64)
                counts[seen] = lexicon.cuts[found[seen] + 1] - at
            ends = np.append(0, np.cumsum(counts))
            ids = np.zeros(int(ends[-1]), np.int32)
            ids[ranges(ends[unseen], counts[unseen])] = merged
            if len(seen):
                ids[ranges(ends[seen], counts[seen])] = lexicon.ids[ranges(at, counts[seen])]
            all_ids.append(ids)
            sizes.append(np.diff(ends[np.searchsorted(start, offsets)]))
        cuts = np.cumsum(np.concatenate(sizes)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(cuts), pa.array(np.concatenate(all_ids)))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids. Null lists give null, ids that the tokenizer lacks give
        nothing, and bytes that are no UTF-8 give the replacement character."""
        ends, texts = np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)), []
        while len(texts) < len(ids):  # about 2**18 ids at a time
            first = len(texts)
            done = int(ends[first - 1]) if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + (1 << 18), "right")))
            part = ids.slice(first, last - first)
            flat = part.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
            flat = np.where((flat >= 0) & (flat < self._many), flat, self._many)
            size = self._token_size[flat]
            whole = self._token_bytes[ranges(self._token_start[flat], size)].tobytes()
            cuts = np.append(0, np.cumsum(size))[np.append(0, ends[first:last] - done)].tolist()
            texts += [whole[a:b].decode("utf-8", "replace") for a, b in zip(cuts[:-1], cuts[1:])]
        return pa.array(texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False))


@lru_cache(maxsize=1)
def byte_codec(tokenizer: str) -> ByteCodec:
    """The codec of this process, kept from one task to the next."""
    return ByteCodec(tokenizer)


# ---------------------------------------------------------------- on Spark

def fit_lexicon(docs: DataFrame, tokenizer: str, words: int = FREQUENT_WORDS, text: str = "text") -> str:
    """Compile the most frequent words of all texts and send the lexicon to every machine.

    Counts cover every document; ``words`` bounds the lexicon and with it what the driver
    holds. It changes speed only, never ids. Returns the name of the file for ``token_ids``.
    An empty table gives an empty lexicon.
    """
    word = F.explode(F.regexp_extract_all(F.col(text), F.lit(SPLIT_PATTERN), F.lit(0))).alias("word")
    counts = docs.select(word).where(F.octet_length("word").between(1, LEXICON_BYTES)).groupBy("word").count()
    counts = stored(counts, "word-counts")
    # Leave out rare words first, so that no task offers more words than the lexicon takes from it.
    distinct = counts.count()
    rare = counts.agg(F.percentile_approx("count", F.lit(1 - words / distinct))).first()[0] if distinct > words else 0
    frequent = counts.where(F.col("count") > F.lit(rare)).orderBy(F.desc("count"), "word").limit(words)
    frequent = sorted(r[0].encode() for r in frequent.select("word").collect())
    data, size = np.frombuffer(b"".join(frequent), np.uint8), np.array([len(x) for x in frequent], np.int64)
    ids, held = byte_codec(tokenizer).word_ids(data, np.cumsum(size) - size, size)
    each = np.split(ids, np.cumsum(held)[:-1]) if frequent else []
    return share_file(docs.sparkSession, "lexicon", compile_lexicon({w: x.tolist() for w, x in zip(frequent, each)}))


def token_ids(tokenizer: str, lexicon: str, text: Column) -> Column:
    """The ids of each whole text without special tokens around it; null and empty texts have none."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = Lexicon(SparkFiles.get(lexicon))
        for texts in batches:
            yield byte_codec(tokenizer).encode(texts, words)
        # The process waits for later tasks of any kind; memory it keeps is lost to them.
        pa.default_memory_pool().release_unused()

    return encode.asNondeterministic()(text)  # or each use of the ids would encode again


def token_text(tokenizer: str, ids: Column) -> Column:
    """The text that a list of ids stands for; special tokens stay in it."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for held in batches:
            yield byte_codec(tokenizer).decode(held)
        pa.default_memory_pool().release_unused()

    return decode(ids)
