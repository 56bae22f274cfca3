"""Token ids of whole texts from a word-level byte-pair tokenizer."""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .byte_tokens import printable_bytes
from .common import ranges
from .hashing import text_chunks
from .merging import PairMerges

WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END = "</w>"
CHUNK_BYTES = 4 << 20
MERGED_AT_ONCE = 1 << 14
LONG_WORD = 256  # above this, rounds over many words would wait for one

LETTER, NUMBER, OTHER, SPECIAL = range(4)
PLAIN_CHARACTERS = 0x530  # Latin, Greek and Cyrillic


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this process, kept from one task to the next."""
    return WordEncoder(path)


def character_kinds() -> np.ndarray:
    """The kind of each character: whether it is part of a letter run, a digit or a sign.

    Special ones may change with their neighbours, in normal form, lower case or splitting.
    """
    kinds = np.full(PLAIN_CHARACTERS + 1, SPECIAL, np.uint8)
    for i in range(PLAIN_CHARACTERS):
        c = chr(i)
        if c not in "'Σ" and len(c.lower()) == 1 and unicodedata.normalize("NFC", c) == c:
            kinds[i] = {"L": LETTER, "N": NUMBER, "P": OTHER, "S": OTHER}.get(unicodedata.category(c)[0], SPECIAL)
    return kinds


class WordEncoder:
    """Encodes many texts at once, each distinct word of theirs only once.

    For tokenizers that lower the case, drop white space and cut words into runs of letters,
    single digits and runs of signs. Nothing is remembered from one call to the next, so
    memory depends on the texts of a call alone. Words with characters that need care
    (apostrophes, accents that stand alone, other scripts) go to the tokenizers library.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            held = json.load(f)
        if held["model"]["end_of_word_suffix"] != WORD_END:
            raise ValueError(f"{path} does not mark the ends of words with {WORD_END}")
        self._added = [x["content"] for x in held["added_tokens"]]
        vocabulary = held["model"]["vocab"]
        self._merges = PairMerges(vocabulary, [x.split(" ") if isinstance(x, str) else x for x in held["model"]["merges"]])
        self._byte_ids = np.array([[vocabulary[c], vocabulary[c + WORD_END]] for c in printable_bytes()])
        self._kinds = character_kinds()
        self._lower = np.array([ord(chr(i).lower()) if k != SPECIAL else i for i, k in enumerate(self._kinds.tolist())], "<u4")

    def _run_ids(self, runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, number of ids) of runs of letters or signs, by merging their bytes."""
        ids, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for first in range(0, len(runs), MERGED_AT_ONCE):
            for _, _, data, offsets in text_chunks(runs.slice(first, MERGED_AT_ONCE)):
                last = np.zeros(len(data), np.int64)
                last[offsets[1:] - 1] = 1
                found = self._merges.apply(self._byte_ids[data, last], np.diff(offsets))
                ids.append(found[0])
                counts.append(found[1])
        return np.concatenate(ids), np.concatenate(counts)

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, number of ids) of distinct words."""
        chars = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4")
        size = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        word = np.repeat(np.arange(len(words)), size)
        kind = self._kinds[np.minimum(chars, PLAIN_CHARACTERS)]
        special = size > LONG_WORD
        special[word[kind == SPECIAL]] = True
        for token in self._added:
            special |= pc.match_substring(words, token).to_numpy(zero_copy_only=False)
        plain = ~special[word]
        chars, kind, word = self._lower[chars[plain]], kind[plain], word[plain]
        begins = np.append(True, (word[1:] != word[:-1]) | (kind[1:] != kind[:-1]) | (kind[1:] == NUMBER))[:len(word)]
        data = np.frombuffer(chars.tobytes().decode("utf-32-le").encode(), np.uint8)
        place = np.flatnonzero((data & 0xC0) != 0x80)[begins]
        runs = pa.Array.from_buffers(pa.string(), len(place), [None, pa.py_buffer(np.append(place, len(data)).astype(np.int32)), pa.py_buffer(data)])
        runs = runs.dictionary_encode()
        ids, held = self._run_ids(runs.dictionary)
        at, run = np.cumsum(held) - held, runs.indices.to_numpy()
        counts = np.bincount(word[begins], held[run], len(words)).astype(np.int64)
        ids = ids[ranges(at[run], held[run])]
        alone = np.flatnonzero(special)
        if not len(alone):
            return ids, counts
        whole = [x.ids for x in self._tokenizer.encode_batch_fast(words.take(pa.array(alone)).to_pylist(), add_special_tokens=False)]
        counts[alone] = [len(x) for x in whole]
        first = np.cumsum(counts) - counts
        out = np.empty(int(counts.sum()), np.int64)
        usual = np.flatnonzero(~special)
        out[ranges(first[usual], counts[usual])] = ids
        out[ranges(first[alone], counts[alone])] = [x for each in whole for x in each]
        return out, counts

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, number of ids of each text): all ids one after another, with ``end_id`` after each text."""
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        ids, held = self._word_ids(words.dictionary)
        ids, held = np.append(ids, end_id).astype(np.int32), np.append(held, 1)
        ends = np.cumsum(split.value_lengths().to_numpy())
        found = np.insert(words.indices.to_numpy(), ends, len(held) - 1)
        sizes = held[found]
        totals = np.append(0, np.cumsum(sizes))[np.append(0, ends + np.arange(1, len(ends) + 1))]
        return ids[ranges((np.cumsum(held) - held)[found], sizes)], np.diff(totals)


def token_pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, piece, start, length, ids): each document's token ids, cut where over ``length``.

    ``end_id`` follows the last token of each document, so that a null or empty text is
    one piece of one id. Only documents of more than ``length`` ids are cut: into full
    pieces and a last one, which may be shorter. Repeated rows are cut one by one; an empty
    table gives an empty result.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            texts = batch.column(1).fill_null("")
            for first, last, _, _ in text_chunks(texts, CHUNK_BYTES):
                flat, sizes = encoder.encode(texts.slice(first, last - first), end_id)
                cuts = -(-sizes // length)
                owner = np.repeat(np.arange(len(sizes)), cuts)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
                start = piece * length
                lengths = np.minimum(length, sizes[owner] - start)
                offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                yield pa.record_batch(
                    [batch.column(0).slice(first, last - first).take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))],
                    [key, "piece", "start", "length", "ids"])
        # The process waits for later tasks of any kind; memory it keeps is lost to them.
        pa.default_memory_pool().release_unused()

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key), F.col(text)).mapInArrow(pieces, f"`{key}` {kind}, piece int, start long, length long, ids array<int>")
