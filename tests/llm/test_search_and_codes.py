"""Ranked search, vector codes and byte-level tokens against plain versions of each, odd rows included."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from custlens.llm import lexical_search, queries
from custlens.llm.byte_tokens import BYTE_TOKENIZER, ByteCodec, Lexicon, compile_lexicon, fit_lexicon, minimal_automaton, token_ids, token_text
from custlens.llm.lexical_search import TERM, rank_documents
from custlens.llm.vector_codes import encode_vectors

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCUMENTS = "doc_id long, text string, m int, terms string"


def digest(values) -> str:
    return hashlib.sha256(",".join(map(str, values)).encode()).hexdigest()


# ---------------------------------------------------------------- ranked search

def ranked_plainly(docs, items, count=10):
    """Every document scored for every item."""
    docs = [(i, Counter(re.findall(TERM, (x or "").translate(LOWER)))) for i, x in docs]
    size = [sum(c.values()) for _, c in docs]
    known, total, held = sum(n > 0 for n in size), sum(size), Counter(t for _, c in docs for t in c)
    out = []
    for item, text in items:
        terms = set(re.findall(TERM, (text or "").translate(LOWER)))
        weight = {t: math.floor(1000 * math.log((2 * known + 2) / (2 * held[t] + 1))) for t in terms}
        scores = [(-sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * (10 + 90 * n * known // total))) for t in terms if t in c), i)
                  for (i, c), n in zip(docs, size) if i is not None]
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:count], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé1日", k=rng.randint(1, 4))) for _ in range(300)]
    texts = [" ".join(rng.choices(words[:rng.choice((20, 300))], k=rng.randint(1, 60))) for _ in range(700)]
    return texts + [texts[3]] * 30 + [None, "", " .,;\x7f", "A" * 5000, "B-b_B b"], words


def test_ranked_search_equals_scoring_everything(spark, prose, monkeypatch):
    texts, words = prose
    docs = list(enumerate(texts)) + [(3, texts[3]), (None, texts[5])]
    items = [(i, " ".join(words[7 * i:7 * i + 9]).upper()) for i in range(30)] + [(30, None), (31, "..."), (32, "b B"), (33, "zzzz")]
    monkeypatch.setattr(lexical_search, "LEAF_ROWS", 4)
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 100)  # several passes
    table = spark.createDataFrame([(i, x, 1, "t") for i, x in docs], DOCUMENTS).repartition(3)
    found = rank_documents(table, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(tuple(r) for r in found.collect()) == ranked_plainly(docs, items)


def test_ranked_search_of_nothing_and_of_repeated_items(spark):
    docs, items = spark.createDataFrame([(1, "a b", 1, "t"), (2, "b c", 1, "t")], DOCUMENTS), spark.createDataFrame([(1, "a"), (1, "c"), (None, "c")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).count() == 0 and rank_documents(docs, items.limit(0)).count() == 0
    assert sorted((r["item"] or 0, r["doc"]) for r in rank_documents(docs, items).collect()) == [(0, 2), (1, 1), (1, 2)]


def test_ranked_documents_of_whole_tables(spark, odd):
    docs, items = (spark.read.parquet(os.path.join(odd, f"{t}.parquet")) for t in ("documents", "benchmark"))
    plain = ranked_plainly(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    assert sorted(tuple(r) for r in queries.ranked_documents(spark, odd).collect()) == plain


# ---------------------------------------------------------------- vector codes

def coded_plainly(rows, parts=16, entries=64):
    """{key: (code, error)} by comparing every part with every entry, and the codebooks."""
    rows = sorted((k, [math.floor(256 * x) for x in v]) for k, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    x = np.array([v for _, v in rows]).reshape(len(rows), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for turn in range(3):
        far = np.stack([((x[:, p, None] - books[p]) ** 2).sum(2) for p in range(parts)], 1)
        best = far.argmin(2)
        for p, e in np.ndindex(parts, books.shape[1] if turn < 2 else 0):
            if (best[:, p] == e).any():
                books[p, e] = x[best[:, p] == e, p].sum(0) // (best[:, p] == e).sum()
    return {k: (bytes(b.tolist()).hex(), int(e)) for (k, _), b, e in zip(rows, best, far.min(2).sum(1))}, digest(books.ravel())


def test_vector_codes_equal_comparing_everything(spark, odd):
    rows = spark.read.parquet(os.path.join(odd, "embeddings.parquet")).select("vec_id", "embedding", "label").collect()
    plain, books = coded_plainly([(r[0], r[1]) for r in rows])
    labels = Counter()
    for r in rows:
        labels[r["label"]] += plain.get(r["vec_id"], (0, 0))[1]
    label = {r["vec_id"]: r["label"] for r in rows}
    found = {r["vec_id"]: tuple(r)[1:] for r in queries.vector_codes(spark, odd).collect()}
    assert found == {k: (*v, labels[label[k]], books) for k, v in plain.items()}


def test_vector_codes_of_odd_rows(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice((0.0, 0.01, 0.5, -0.5)) for _ in range(32)]) for i in range(300)] + [(400 + i, [0.25] * 32) for i in range(200)]
    odd = [(900, None), (901, [0.0] * 31 + [None]), (902, [math.inf] * 32), (903, [math.nan] * 32)]
    table = spark.createDataFrame([(k, v, "x", 1) for k, v in rows + odd], "vec_id long, embedding array<double>, code string, values int")
    found, books = encode_vectors(table)
    code, error = found.columns[-2:]
    assert found.columns[:4] == table.columns
    assert {r["vec_id"]: (bytes(r[code]).hex(), r[error]) for r in found.collect()} == coded_plainly(rows)[0]
    few = encode_vectors(table.where("vec_id in (1, 2, 900)"))[0]
    assert [r[error] for r in few.collect()] == [0, 0] and encode_vectors(table.where("vec_id > 899"))[0].count() == 0
    uneven = spark.createDataFrame([(1, [1e30]), (2, []), (3, [0.5] * 17)], "vec_id long, embedding array<double>")
    assert encode_vectors(uneven)[0].count() == 3


# ---------------------------------------------------------------- byte-level tokens

@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)


# Made-up texts: endings, white space, marker tokens, other scripts, runs of equal letters and long words.
TEXTS = [None, "", " ", "   ", "It's  we'll 's ''s\n'tis  \n\n x 'LL 'v", "a<|endoftext|>b  <|endoftext|> c <|endof", "text|>", "日本語 ünï 12३ x\x85\x1c.", "aaaaaaa" * 3,
         "é" * 700 + " " + "ab" * 900, "\U0001f600́ �", "x'", "'r\n"]


def test_byte_tokens_equal_the_tokenizer_and_come_back(tokenizer, tmp_path):
    rng, codec, plain = random.Random(1), ByteCodec(tokenizer), Tokenizer.from_file(tokenizer)
    texts = TEXTS + ["".join(rng.choices("ab's t re'vell1 2\n\t  .!é日\U0001f600<|>", k=rng.randint(0, 60))) for _ in range(3000)]
    ids = [x.ids for x in plain.encode_batch([x or "" for x in texts], add_special_tokens=False)]
    words = {w.encode(): plain.encode(w, add_special_tokens=False).ids for w in (" b", "b", " a", "ab", "'s", " 's", "re", " re", "\n", " 日", "é")}
    (tmp_path / "lexicon").write_bytes(compile_lexicon(words))
    for lexicon in (None, Lexicon(str(tmp_path / "lexicon"))):
        found = codec.encode(pa.array(texts, pa.string()), lexicon)
        assert found.to_pylist() == ids
        assert codec.decode(found).to_pylist() == [x or "" for x in texts]


def test_decoding_broken_and_unknown_ids(tokenizer):
    codec, plain = ByteCodec(tokenizer), Tokenizer.from_file(tokenizer)
    halves = codec.encode(pa.array(["日"])).to_pylist()[0]
    cases = [halves[:1], halves[1:], [10**6, -1], []]
    assert codec.decode(pa.array([*cases, None], pa.list_(pa.int32()))).to_pylist() == [
        *[plain.decode(x, skip_special_tokens=False) for x in cases[:2]], "", "", None]


def test_lexicon_shares_suffixes_and_numbers_words(tmp_path):
    words = sorted({a + b for a in (b"walk", b"talk", b"stalk") for b in (b"", b"s", b"ed", b"ing")} | {b"a", b"\xff"})
    states, _ = minimal_automaton(words)
    assert len(states) < 20
    (tmp_path / "lexicon").write_bytes(compile_lexicon({w: [i] for i, w in enumerate(words)}))
    asked = words + [b"wal", b"walked!", b"b", b"", b"x" * 99]
    size = np.array([len(x) for x in asked])
    found = Lexicon(str(tmp_path / "lexicon")).find(np.frombuffer(b"".join(asked), np.uint8), np.cumsum(size) - size, size)
    assert found.tolist() == [*range(len(words)), -1, -1, -1, -1, -1]


def test_byte_tokens_of_whole_tables(spark, odd, tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    rows = spark.read.parquet(os.path.join(odd, "documents.parquet")).select("doc_id", "text").collect()
    ids = [x.ids for x in plain.encode_batch([r["text"] or "" for r in rows], add_special_tokens=False)]
    wanted = {r["doc_id"]: (len(x), digest(x), hashlib.sha256((r["text"] or "").encode()).hexdigest()) for r, x in zip(rows, ids)}
    assert {r["doc_id"]: tuple(r)[1:] for r in queries.token_round_trip(spark, odd).collect()} == wanted


def test_byte_tokens_of_an_empty_table_and_repeated_rows(spark, tokenizer):
    docs = spark.createDataFrame([(1, x, 1, "t") for x in TEXTS * 2], DOCUMENTS)
    lexicon = fit_lexicon(docs.limit(0), tokenizer)
    assert docs.limit(0).select(token_ids(tokenizer, lexicon, F.col("text"))).count() == 0
    ids = docs.select("text", token_ids(tokenizer, lexicon, F.col("text")).alias("ids"))
    assert all((r[0] or "") == r[1] for r in ids.select("text", token_text(tokenizer, F.col("ids"))).collect())
