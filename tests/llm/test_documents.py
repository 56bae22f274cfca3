"""Document operators on small tables made up for the tests, odd rows included."""

import collections
import os
import random
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, known_language
from custlens.llm import language, toxicity
from custlens.llm import near_duplicates as near
from custlens.llm.common import maybe_among, sampled_texts, stored
from custlens.llm.components import components
from custlens.llm.language import in_known_language
from custlens.llm.line_dedup import drop_repeated_lines
from custlens.llm.mixing import mix_sources
from custlens.llm.near_duplicates import near_duplicates
from custlens.llm.neighbours import nearest_neighbours
from custlens.llm.packing import complete_bins, pack
from custlens.llm.personal_data import find_personal_data
from custlens.llm.quality import clean_by_lines
from custlens.llm.repeated_passages import filter_bits, filter_blocks, least_documents, remove_repeats
from custlens.llm.tokens import WORD_TOKENIZER, WordEncoder, token_pieces
from custlens.session import ROWS_AT_ONCE, TEXTS_AT_ONCE

RNG = random.Random(7)
WORDS = ["".join(RNG.choices("abcdefghilmnoprstu", k=RNG.randint(3, 9))) for _ in range(900)]
SCHEMA = "doc_id long, text string, lang string, source string, size long, n_lines string"


def sentence(words: int) -> str:
    return " ".join(RNG.choices(WORDS, k=words)).capitalize() + "."


SHARED = sentence(14)
LONG = "\n".join(sentence(12) for _ in range(400))
NEAR = LONG.replace("\n", " ").split(" ")[:200]
# Invented rows: nulls in every column, empty, blank and long texts, copies, a near copy, a repeated row.
ROWS = [
    (1, f"{SHARED}\n{sentence(30)}", "en", "a", 5, "x"), (2, f"  {SHARED.upper()}\t\n{sentence(30)}", "en", "a", None, None),
    (3, f"{sentence(30)}\n{SHARED}\n{SHARED}", None, None, 1, "y"), (4, None, "en", "b", 1, "y"), (5, "", "en", "b", 1, "y"),
    (6, " \n\t", None, "b", 1, "y"), (7, LONG, "en", "c", 1, "y"), (8, " ".join(NEAR), "en", "c", 1, "y"),
    (9, " ".join(NEAR[:100] + ["changed"] + NEAR[101:]), "en", "c", 1, "y"), (10, " ".join(NEAR), "en", "a", 1, "y"),
    (None, SHARED, "en", "a", 1, "y"), (6, " \n\t", None, "b", 1, "y"), (11, "Ünïcödé 日本語 \U0001f600", "xx", "é", 1, "y"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shared_lines_stay_in_the_last_document_only(docs, none):
    out = drop_repeated_lines(docs).collect()
    found = {r["doc_id"]: r for r in out}
    assert len(out) == len(ROWS)
    assert [found[i]["n_dropped"] for i in (1, 2, 3, None)] == [1, 1, 0, 0]
    assert found[3]["text"] == ROWS[2][1] and found[None]["text"] == SHARED
    assert found[4]["text"] == "" and found[4]["n_lines"] == 1 and found[6]["text"] == " \n\t"
    assert drop_repeated_lines(none).count() == 0


def test_mix_meets_targets_without_taking_a_document_over_twice(spark, docs, none):
    out = mix_sources(docs)
    assert out.count() == len(ROWS) and out.where("taken > 2 * size").count() == 0 and mix_sources(none).count() == 0
    many = spark.range(6000).select(F.col("id").alias("doc_id"), F.expr("repeat('w ', cast(20 + id % 50 as int))").alias("text"),
                                    F.element_at(F.array(*map(F.lit, "abcd")), (F.col("id") % 4 + 1).cast("int")).alias("source"))
    rows = mix_sources(many).groupBy("source").agg(F.first("target").alias("t"), F.sum("taken").alias("n"), F.sum("size").alias("s")).collect()
    assert sum(r["t"] for r in rows) == pytest.approx(1.5 * sum(r["s"] for r in rows))
    assert all(abs(r["n"] - r["t"]) < 0.01 * r["t"] and r["t"] <= 2 * r["s"] for r in rows)


def test_near_copies_share_a_class(docs, none):
    found = {r["doc"]: r["class_id"] for r in near_duplicates(docs).collect()}
    assert found.keys() == {r[0] for r in ROWS} - {None}
    assert found[9] == found[10] == 8
    assert all(found[i] == i for i in (1, 2, 3, 4, 5, 6, 7, 11)) and near_duplicates(none).count() == 0


def test_edited_copies_share_a_class_whatever_their_ids(spark, monkeypatch):
    """Made-up texts: copies close to their original only, and a text edited again and again."""
    monkeypatch.setattr(near, "BLOCK", 8)
    rng = random.Random(3)
    edit = lambda words, name: [f"{name}x{i}" if i in places else word for places in [rng.sample(range(10, 290, 8), 4)] for i, word in enumerate(words)]
    texts = {}
    for group in (0, 100, 200):
        texts[group + 50] = rng.choices(WORDS, k=300)
        texts |= {group + i: edit(texts[group + 50], f"copy{i}") for i in range(10)}
    texts[300] = rng.choices(WORDS, k=300)
    for i in range(301, 310):
        texts[i] = edit(texts[i - 1], f"step{i}")
    others = {i: rng.choices(WORDS, k=30) for i in range(1000, 1600)}
    rows = [(i, " ".join(words)) for i, words in (texts | others).items()]
    found = {r["doc"]: r["class_id"] for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: i // 100 * 100 for i in texts} | {i: i for i in others}


def test_copies_in_a_large_group_stay_similar(spark):
    """Made-up texts: one text many times over, and a copy with four changed words."""
    rng = random.Random(4)
    words = rng.choices(WORDS, k=250)
    edited = [f"new{i}" if i in (40, 90, 140, 190) else word for i, word in enumerate(words)]
    others = [" ".join(rng.choices(WORDS, k=250)) for _ in range(40)]
    texts = [" ".join(words)] * 40 + [" ".join(edited)] + others
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    once = spark.createDataFrame(list(enumerate(dict.fromkeys(texts))), "doc_id long, text string")
    assert (near.document_frequencies(docs, "text") == near.document_frequencies(once, "text")).all()
    low = np.ones(near.CELLS)
    low[near.cell(near.shingles(*next(near.text_chunks(pa.array([" ".join(words)])))[2:])[1])] = 0.5
    assert near.similarities(pa.array(texts[:1]), pa.array(texts[40:41]), low)[0] >= 0.8


def test_only_texts_with_candidates_are_shuffled(spark):
    """Made-up texts: 2,000 unrelated ones, 20 copies and 20 edited copies, with tables too large to broadcast."""
    rng = random.Random(5)
    texts = [" ".join(f"{rng.getrandbits(40):x}" for _ in range(200)) for _ in range(2000)]
    texts += texts[:20] + [f"{text} end" for text in texts[20:40]]
    docs = stored(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "docs")
    folders = [str(d) for d in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]
    files = lambda: {path: path.stat().st_size for folder in folders for path in Path(folder).rglob("shuffle_*.data")}
    limit, before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold"), files()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = {r["doc"]: r["class_id"] for r in near_duplicates(docs).collect()}
        written = sum(size for path, size in files().items() if path not in before)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert found == {i: i if i < 2000 else i - 2000 for i in range(2040)}
    assert written < 0.6 * sum(map(len, texts))


@pytest.mark.parametrize("operator", [in_known_language, drop_repeated_lines, near_duplicates])
@pytest.mark.parametrize("limit, most", [(None, TEXTS_AT_ONCE), ("0", TEXTS_AT_ONCE), ("100", 100)])
def test_texts_reach_python_a_few_at_a_time(spark, none, operator, limit, most):
    sizes = lambda batches: (pa.record_batch([pa.array([batch.num_rows])], ["n"]) for batch in batches)
    spark.conf.unset(ROWS_AT_ONCE) if limit is None else spark.conf.set(ROWS_AT_ONCE, limit)
    try:
        operator(none)
        assert spark.range(0, 2000, 1, 1).mapInArrow(sizes, "n long").agg(F.max("n")).first()[0] == most
    finally:
        spark.conf.unset(ROWS_AT_ONCE)


def test_rows_without_a_partner_are_told_apart(spark):
    keys = spark.range(0, 30_000, 10).withColumnRenamed("id", "k")
    found = maybe_among(spark.range(40_000).withColumnRenamed("id", "k"), keys, "k").where("among")
    assert found.where("k < 30000 and k % 10 = 0").count() == 3000 and found.count() < 3000 + 0.05 * 37_000
    assert maybe_among(keys, keys.where("k < 0"), "k").where("among").count() == 0


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (5, 5)], "a long, b long")
    found = {r["node"]: r["root"] for r in components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}


@pytest.mark.parametrize("size", [0, 1, 7, 400])
def test_bins_hold_every_item_once(size):
    lengths = np.random.default_rng(size).integers(1, 101, size)
    patterns = complete_bins(np.bincount(lengths, minlength=101), 100)
    held = collections.Counter(x for items, times in patterns for x in items * times)
    assert held == collections.Counter(lengths.tolist()) and all(sum(items) <= 100 for items, _ in patterns)
    assert sum(times for _, times in patterns) <= -(-int(lengths.sum()) // 100) + max(1, size // 20)


def test_pieces_equal_whole_text_encoding_and_pack_without_gaps(spark, docs, none):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    whole = tokenizers.Tokenizer.from_file(path)
    pieces = token_pieces(docs.where("doc_id != 6"), path, 256, 1).toPandas().sort_values(["doc_id", "piece"])
    for i, part in pieces.groupby("doc_id"):
        text = next(r[1] for r in ROWS if r[0] == i) or ""
        assert [x for ids in part["ids"] for x in ids] == whole.encode(text, add_special_tokens=False).ids + [1]
    items = spark.createDataFrame(pieces[["doc_id", "piece", "length"]])
    packed = pack(items, 256, ["doc_id", "piece"]).toPandas().sort_values(["sequence_id", "offset"])
    assert len(packed) == len(pieces) and packed.groupby("sequence_id")["length"].sum().max() <= 256
    assert (packed.groupby("sequence_id")["length"].cumsum() - packed["length"] == packed["offset"]).all()
    assert token_pieces(none, path, 256, 1).count() == 0


def test_words_with_special_characters_equal_whole_text_encoding():
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    rng = random.Random(2)
    # Random characters made up for the test: apostrophes, accents alone, other scripts, special tokens.
    parts = [*"aAzéÉ'1²9.,-_ \n\tΣσßİı\u0301\u00adж日½ªº·’", " ", " ", "'s", "<|endoftext|>", "word ", "x" * 300]
    texts = ["", " ", "\n\t"] + ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(3000)]
    ids, sizes = encoder.encode(pa.array(texts), 1)
    expected = [[*x.ids, 1] for x in encoder._tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == expected


def test_repeated_bytes_match_brute_force(docs, none):
    rows = sorted({r[:2] for r in ROWS if r[0] is not None})
    seen, want = set(), {}
    for i, text in rows:
        data = (text or "").encode()
        own = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, x in enumerate(own) if x in seen for j in range(50)}
        seen.update(own)
        want[i] = bytes(c for k, c in enumerate(data) if k not in gone)
    found = {r["doc_id"]: bytes(r["kept"]) for r in remove_repeats(docs).where("doc_id is not null").collect()}
    assert found == want and len(found[10]) == 0 and remove_repeats(none).count() == 0


def test_merged_transforms_find_the_least_document_of_each_string(monkeypatch):
    monkeypatch.setattr("custlens.llm.repeated_passages.SHARD_PIECES", 7)
    base = "".join(RNG.choices("ab", k=90)).encode()
    texts = sorted({base[a:a + RNG.randint(50, 60)] for a in range(30)} | {bytes(RNG.choices(b"ab", k=70)) for _ in range(9)})
    ids = np.arange(len(texts))[::-1].copy()
    sizes = np.array([len(x) for x in texts])
    letters = np.frombuffer(b"".join(x.ljust(70, b"\0") for x in texts), np.uint8).reshape(-1, 70).astype(np.uint16)
    least = np.split(least_documents(letters, sizes, ids, 50), np.cumsum(sizes - 49)[:-1])
    for text, found in zip(texts, least):
        assert found.tolist() == [min(i for i, t in zip(ids, texts) if text[k:k + 50] in t) for k in range(len(text) - 49)]


def test_quality_counts_and_verdict(spark, docs, none):
    run = " ".join(WORDS[:9])
    extra = spark.createDataFrame([(1, f"{run} {run}\n{sentence(40)}\n# a\n# a"), (2, f"{sentence(30)}\nHome | News | Sport | Login |"), (3, "a | b | c | d | " * 20)],
                                  "doc_id long, text string")
    found = {r["doc_id"]: r for r in clean_by_lines(extra).collect()}
    assert (found[1]["n_repeat_words"], found[1]["n_dup_lines"], found[1]["n_symbols"], found[1]["base_failed"]) == (18, 1, 2, False)
    assert found[2]["kept"] and "Home" not in found[2]["cleaned"] and not found[3]["kept"]
    assert clean_by_lines(docs).count() == len(ROWS) and clean_by_lines(none).count() == 0


def test_personal_data_is_found_in_code_points(spark, none):
    # Invented contact data.
    text = "é mail a.b@c.example.com, ip 10.0.0.256 or 10.0.0.25, card 4111 1111 1111 1111, call +1 (017) 555-7713."
    rows = find_personal_data(spark.createDataFrame([(1, text), (2, None), (3, "1" * 50_000 + "a@" * 9)], "doc_id long, text string")).collect()
    found = {r["doc_id"]: r for r in rows}
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in found[1]["spans"]] == [
        ("email", "a.b@c.example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (017) 555-7713")]
    assert "[email], ip 10.0.0.256 or [ip]," in found[1]["redacted"] and found[2]["redacted"] == ""
    assert find_personal_data(none).count() == 0


def test_neighbours_reach_recall_and_leave_out_unusable_vectors(spark):
    x = np.random.default_rng(2).standard_normal((1500, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (None, [1.0] * 16), (5060, [])]
    out = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 10).toPandas()
    assert out["query_id"].nunique() == 75 and (out.groupby("query_id").size() == 10).all()
    hits = 0
    for i, part in out.groupby("query_id"):
        near = x @ x[i]
        near[i] = -np.inf
        hits += len(set(part["id"]) & set(np.argsort(-near)[:10]))
    assert hits / len(out) >= 0.9


@pytest.mark.parametrize("size", [10, 20, 40])
def test_neighbours_of_small_tables_are_complete(spark, size):
    vectors = np.random.default_rng(size).standard_normal((size, 16)).tolist()
    found = nearest_neighbours(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>"), F.lit(True))
    counts = collections.Counter(r["query_id"] for r in found.collect())
    assert counts == {i: min(20, size - 1) for i in range(size)}


def test_language_network_tells_held_out_texts_apart():
    rng = random.Random(1)
    words = {"one": ["the", "and", "thing", "with", "other"], "two": ["der", "und", "nicht", "schon", "über"]}
    make = lambda lang: " ".join(rng.choices(words[lang], k=80))
    labels = ["one", "two"] * 60
    network = language.train([make(x) for x in labels], labels)
    names, scores = language.predict(network, [make("one"), make("two"), None, "", "12 34"])
    assert names == ["one", "two", "und", "und", "und"] and (scores[:2] > 0.9).all() and (scores[2:] == 0).all()
    assert language.predict(language.train([], []), ["text"])[0] == ["und"]


def test_documents_without_language_labels_pass_the_language_stage(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert known_language(spark, unlabelled, "").count() == docs.count()


def test_unfamiliar_text_leaves_at_the_language_stage(spark):
    rng = random.Random(4)
    words = {"one": ["the", "and", "thing", "with", "other"], "two": ["der", "und", "nicht", "schon", "mein"]}
    rows = [(i, " ".join(rng.choices(words[x], k=60)), x if i % 7 else None) for i in range(400) for x in [("one", "two")[i % 2]]]
    # Made up for the test: random signs and letters, mixed text and text without letters.
    rows += [(1000 + i, "".join(rng.choices("qxzjvkw#@%7", k=300)), None) for i in range(40)] + [(2000, "12 34 !", None), (2001, None, "one")]
    kept = {r[0] for r in known_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "").collect()}
    assert kept >= {i for i in range(400) if i % 7} and len(kept & set(range(400))) > 390
    assert len([i for i in kept if 1000 <= i < 2000]) < 10 and not kept & {2000, 2001}


def test_texts_are_judged_once_for_the_floor_and_once_for_the_choice(spark, docs, monkeypatch):
    judged = spark.sparkContext.accumulator(0)

    @F.udf("lang_pred string, score double")
    def named(text):
        judged.add(1)
        return "en", 0.5

    monkeypatch.setattr(language, "language_of", lambda network, text: named(text))
    language.in_known_language(docs).collect()
    assert judged.value == 2 * docs.count()


@pytest.mark.parametrize("empty", [False, True])
def test_stages_keep_all_columns_of_the_documents(spark, docs, none, empty):
    now = (none if empty else docs).withColumns({"n_chars": F.length("text").cast("long"), "copies": F.lit("own"), "others": F.lit(1.5)})
    for name, stage in STAGES[:-1]:
        after = stored(stage(spark, now, ""), "stage")
        assert after.dtypes == now.dtypes and (empty or after.count())
        now = after
    assert all(r["copies"] == "own" and r["others"] == 1.5 and r["n_lines"] in ("x", "y", None) for r in now.collect())
    packed = STAGES[-1][1](spark, now, "")
    assert packed.agg(F.sum("length")).first()[0] is None if empty else packed.count() >= now.count()


def test_samples_hold_every_row_below_the_bound_and_one_text_for_each_key(spark):
    texts = spark.createDataFrame([(i % 300, f"text {i % 300}") for i in range(900)] + [(7, None), (None, "x"), (300, "ab" * 5000)], "doc_id long, text string")
    labelled = texts.select(F.col("doc_id").alias("k"), F.when(F.col("doc_id") < 100, "few").otherwise("many").alias("y"))
    found = sampled_texts(texts, labelled, 100, 400)
    assert collections.Counter(y for y, _ in found) == {"few": 100, "many": 100} and len(set(found)) == 200
    everything = sampled_texts(texts, labelled, 1000, 400)
    assert len(everything) == 301 and max(len(t) for _, t in everything) == 403


def test_toxicity_learns_from_toxic_and_unlabelled_texts(spark):
    # "blarg" and "snork" stand for abuse in these invented texts.
    rows = [(i, sentence(40) + (" You blarg snork!" if i % 5 == 0 else "")) for i in range(1500)] + [(9000, None), (9001, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(700)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(table.where("doc_id < 700"), labels)
    found = {r[0]: r[1] for r in table.select("doc_id", toxicity.toxicity_of(model, F.col("text"))).collect()}
    right = [(found[i] >= 0.5) == (i % 5 == 0) for i in range(700, 1500)]
    assert sum(right) / len(right) > 0.97 and found[9000] == found[9001] < 0.5
    assert toxicity.fit_toxicity(table, labels.where("toxic = 2")) is None


def test_places_of_repeated_anchors_reach_the_driver_as_packed_bits(spark):
    places = spark.range(60_000).select((F.col("id") * 3 + (1 << 20)).alias("run"))
    bits = np.unpackbits(filter_bits(places).view(np.uint8), bitorder="little")
    assert (np.flatnonzero(bits) == np.arange(60_000) * 3 + (1 << 20)).all()
    assert filter_blocks(places).count() == 2 and not filter_bits(places.where("run < 0")).any()


def test_toxicity_is_fitted_in_little_memory():
    rng = np.random.default_rng(1)
    doc, cells = np.repeat(np.arange(3000), 300), rng.integers(0, toxicity.CELLS, (900_000, 4)).astype(np.int32)
    toxic = np.arange(3000) % 3 == 0
    cells[toxic[doc], 0] = 7  # a cell that every toxic document has
    tracemalloc.start()
    model = toxicity.fit_non_negative(doc, cells, toxic, 0.3, steps=20)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert model.weights.argmax() == 7 and peak < 6 * cells.nbytes
