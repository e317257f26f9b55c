"""Corpus operators on small made-up rows, against brute force, round trips and known cases."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerloom.llm import byte_pairs, chat_turns, near_duplicates, near_vectors, nearest_vectors, quality, repeated_passages, secrets, source_mix, toxicity

DOCS = "doc_id long, text string, source string, n_chars long, score double, label int"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def frame(spark, texts, source="a"):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, source, len(t or ""), 0.5, 1) for i, t in enumerate(texts)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, empty and blank texts, one very long text, and repeated rows."""
    rows = [(None, "a b c d e f", None, None, None, None), (1, None, "x", 0, 0.1, 0), (2, "", "x", 0, 0.1, 0), (3, " \n", None, 2, 0.1, 1), (4, "word " * 40000, "x", 1, 0.1, 1)]
    return spark.createDataFrame(rows + [(5, "some text here", "y", 14, 0.2, 1)] * 3, DOCS)


def random_texts(n, seed=3):
    rnd, out = random.Random(seed), []
    for _ in range(n):
        text = " ".join(rnd.choice(["the", "of é", "and", str(rnd.random())[:9]]) for _ in range(rnd.randint(0, 90)))
        if out and rnd.random() < 0.6:
            other = rnd.choice(out)
            at = rnd.randint(0, len(other))
            text = text[: rnd.randint(0, len(text))] + other[at : at + rnd.randint(30, 400)]
        out.append(text)
    return out


def test_repeats_equal_brute_force(spark):
    texts, seen, expected = random_texts(150), {}, {}
    for i, text in enumerate(texts):
        raw = text.encode()
        covered = bytearray(len(raw))
        for s in range(len(raw) - 49):
            if seen.setdefault(raw[s : s + 50], i) < i:
                covered[s : s + 50] = b"\1" * 50
        expected[i] = bytes(x for x, c in zip(raw, covered) if not c)
    found = {r.doc_id: bytes(r.kept) for r in repeated_passages.without_repeats(frame(spark, texts)).collect()}
    assert found == expected


def test_near_duplicates_equal_brute_force(spark):
    rnd = random.Random(1)
    base = [[str(rnd.randint(0, 10**6)) for _ in range(rnd.randint(1, 80))] for _ in range(25)]
    texts = []
    for words in base * 5:
        words = list(words)
        for _ in range(rnd.randint(0, 3)):
            words[rnd.randrange(len(words))] = str(rnd.randint(0, 10**6))
        texts.append(" ".join(words).upper())
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} for w in (t.lower().split() for t in texts)]
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j in range(i):
                if 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                    label[i] = label[j] = min(label[i], label[j])
    found = near_duplicates.near_duplicates(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_tokens_equal_public_library_and_decode(spark):
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rnd = random.Random(2)
    signs = ["'", "s", "ll", "re", " ", "  ", "\n", "\xa0", "é", "中文", "1", "²", "!", "_", "The", "😀", "\r\n", "x" * 300]
    texts = ["".join(rnd.choice(signs) for _ in range(rnd.randint(0, 30))) for _ in range(400)]
    for row in byte_pairs.decode(byte_pairs.encode(frame(spark, texts), ranks), ranks).collect():
        assert row.ids == library.encode_ordinary(texts[row.doc_id])
        assert bytes(row.decoded).decode() == texts[row.doc_id]


def test_mix_meets_targets(spark):
    docs = frame(spark, ["w " * (i % 37) for i in range(300)], "a").unionByName(frame(spark, ["w w"] * 30, "b")).unionByName(frame(spark, ["w"] * 500, None))
    rows = source_mix.mix_plan(docs.withColumn("doc_id", F.monotonically_increasing_id())).toPandas()
    by = rows.groupby(rows["source"].fillna("~")).agg({"size": "sum", "source_size": "first", "target": "first", "taken": "sum"})
    assert (by["size"] == by["source_size"]).all() and (abs(by["taken"] - by["target"]) <= 0.5).all()
    assert abs(by["target"].sum() - 1.5 * by["size"].sum()) < 1e-6 and (by["target"] <= 2 * by["size"]).all()
    assert (rows["taken"] <= 2 * rows["size"]).all()


def test_mix_takes_rows_without_id_and_repeated_rows_one_by_one(spark):
    ids = [None] * 40 + [7] * 10 + list(range(100, 150))
    docs = spark.createDataFrame([(i, f"text{n} " * 10, "a") for n, i in enumerate(ids)], "doc_id long, text string, source string")
    taken = source_mix.mixed(docs).toPandas()
    assert len(taken) == 150 and taken["text"].nunique() == 100


def test_repeated_rows_leave_one_document(spark):
    texts = ["one two three four five six seven", "quite another text with its own words"]
    rows = [(1, texts[0])] * 3 + [(2, texts[0]), (3, texts[1]), (None, texts[1]), (None, texts[1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert sorted((row.doc_id or 0, row.text) for row in left) == [(0, texts[1]), (0, texts[1]), (1, texts[0]), (3, texts[1])]


def test_guesses_start_runs_where_they_are_cheapest():
    # Made-up passwords.
    assert secrets.guess_cost("sunshinefghijklm") < 4.3
    assert secrets.secret_spans("pwd: sunshinefghijklm") == []


def test_secrets():
    # Credentials made up for this test.
    text = "é password = 'abcdef1' token:abc AKIA" + "Q" * 16 + " id " + "0a" * 12 + " pwd: Xk9$mQ2vLp! pwd: changeme"
    found = [(secrets.KINDS[k], text[s:e]) for s, k, e, _ in secrets.secret_spans(text)]
    assert found == [("assign", "password = 'abcdef1"), ("access", "AKIA" + "Q" * 16), ("hex", "0a" * 12), ("guess", "Xk9$mQ2vLp!")]
    assert secrets.guess_cost("password2024") < 8 < secrets.guess_cost("kX7#pQz!m2")
    assert not re.search("Xk9|abcdef1|0a0a|AKIA", secrets.redact(text))


def test_classifiers_on_unseen_documents(spark):
    # Made-up prose, junk and insults.
    rnd = random.Random(4)
    prose = lambda: " ".join("".join(rnd.choice("aeinrst") for _ in range(rnd.randint(2, 8))) for _ in range(120)) + "."
    junk = lambda: " | ".join(prose().split()[:60]) if rnd.random() < 0.5 else "again " * 90
    docs = frame(spark, [prose() if i % 3 else junk() for i in range(300)])
    votes = quality.learn_quality(docs, docs.filter("doc_id < 200").selectExpr("doc_id", "int(doc_id % 3 > 0) AS label"))
    assert quality.score_quality(docs, votes).filter("doc_id >= 200 AND (score >= 0.3) <> (doc_id % 3 > 0)").count() == 0
    insults = frame(spark, [prose() + (" zzinsult zzslur" if i % 4 == 0 else "") for i in range(400)])
    scored = toxicity.score_toxicity(insults, insults.filter("doc_id < 300").selectExpr("doc_id", "int(doc_id % 4 = 0) AS label"))
    assert scored.filter("doc_id >= 300 AND (score >= 0.7) <> (doc_id % 4 = 0)").count() == 0


def test_rare_insults_count(spark):
    """An insult in 9 of 2399 toxic examples, and in one more document that has no label."""
    text = "CASE WHEN id % 5 > 0 THEN 'plain words' WHEN id % 1200 = 0 THEN 'plain blockhead' ELSE 'plain fool' END AS text"
    docs = spark.range(12000).selectExpr("id AS doc_id", text)
    labelled = docs.filter("doc_id > 0").selectExpr("doc_id", "int(doc_id % 5 = 0) AS label")
    scores = {row.doc_id: row.score for row in toxicity.score_toxicity(docs, labelled).filter("doc_id < 2").collect()}
    assert scores[0] > 0.5 > scores[1]


def vectors(spark, n=1500):
    rnd = np.random.default_rng(0)
    rows = rnd.standard_normal((n, 16))
    rows[n // 2 :] = rows[rnd.integers(0, 40, n - n // 2)] + 0.08 * rnd.standard_normal((n - n // 2, 16))
    rows[-50:] = rows[0]
    odd = [(n, None), (n + 1, [0.0] * 16), (n + 2, [float("nan")] * 16), (n + 3, [None] * 16)]
    return rows / np.linalg.norm(rows, axis=1, keepdims=True), spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)] + odd, "vec_id long, embedding array<double>")


def test_vector_links_and_neighbours(spark):
    rows, table = vectors(spark)
    cosine = rows @ rows.T
    links = (cosine >= 0.9).sum(axis=1) - 1
    found = near_vectors.near_vectors(table, leaf=200).toPandas().sort_values("vec_id")
    counted = found["n_links"].to_numpy()
    assert (counted[: len(rows)] <= links).all() and counted.sum() >= 0.98 * links.sum() and (counted[len(rows) :] == 0).all()
    np.fill_diagonal(cosine, -2)
    near = nearest_vectors.nearest_vectors(table, table.filter("vec_id % 50 = 0"), shard=400).toPandas()
    least = np.sort(cosine[::50], axis=1)[:, -5]
    hits = sum(row.score >= least[row.query_id // 50] - 1e-9 for row in near.itertuples())
    assert len(near) == 150 and hits >= 0.9 * len(near)


def test_vectors_linked_through_others_are_one_group(spark):
    """A chain, and a star whose centre has the largest id; their ends are no links."""
    chain = [[np.cos(at), np.sin(at), 0, 0, 0, 0, 0] for at in np.radians([0, 50, 25, 100, 75])]
    star = [[0, 0, 0.94, *(0.34 * np.eye(4)[k])] for k in range(4)] + [[0, 0, 1, 0, 0, 0, 0]]
    rows = np.array(chain + star)
    near = (rows @ rows.T) / np.outer(*[np.linalg.norm(rows, axis=1)] * 2) >= 0.9
    group = np.arange(len(rows))
    for _ in rows:
        group = np.array([group[others].min() for others in near])
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, embedding array<double>")
    for leaf in (1000, 2):
        found = near_vectors.near_vectors(table, leaf=leaf, margin=2.0).toPandas().sort_values("vec_id")
        assert found["component_id"].tolist() == group.tolist() == [0] * 5 + [5] * 5
        assert found["kept"].tolist() == [i in (0, 5) for i in range(10)] and found["n_links"].tolist() == (near.sum(axis=1) - 1).tolist()


def test_chat_roles_are_recovered(spark):
    # Made-up chat turns.
    turns = [(c, t, ("user", "assistant")[t % 2], "Why is that?" if t % 2 == 0 else "Because " + "it is so " * 40) for c in range(60) for t in range(4)]
    table = spark.createDataFrame(turns + [(99, 0, None, "User: hi\nAssistant: hello\nthere"), (None, None, None, None)], "conv_id long, turn long, role string, text string")
    found = chat_turns.chat_turns(table, trust_roles=False)
    assert found.filter("conv_id < 60 AND role <> CASE turn % 2 WHEN 0 THEN 'user' ELSE 'assistant' END").count() == 0
    assert [(r.role, r.text) for r in found.filter("conv_id = 99").orderBy("position").collect()] == [("user", "hi"), ("assistant", "hello\nthere")]


def test_settled_roles_are_those_of_the_whole_conversation(spark):
    """Roles decided before a conversation's end equal those decided over all of it, at any length."""
    rng = np.random.default_rng(5)
    model = chat_turns.Speakers({(p, r, k): int(rng.integers(0, 9)) for p in (-1, 0, 1, 2) for r in range(3) for k in range(chat_turns.FEATURES)})
    for size in (0, 1, 2, 40, 400):
        kinds = rng.integers(0, chat_turns.FEATURES, size).tolist()
        marked = [int(m) if m < 3 else None for m in rng.integers(0, 30, size)]
        whole = model.roles(kinds, marked)
        for cut in {size // 3, size // 2, size}:
            first = model.roles(kinds[:cut], marked[:cut], ended=False)
            assert first == whole[: len(first)] and (cut < 40 or first)
            assert first + model.roles(kinds[len(first) :], marked[len(first) :], first[-1] if first else None) == whole
    # Made-up chat turns.
    texts = ["x" * int(n) + "?" * int(n % 2) for n in rng.integers(0, 600, 25_000)]
    table = spark.createDataFrame([(1, turn, None, text) for turn, text in enumerate(texts)], "conv_id long, turn long, role string, text string")
    found = chat_turns.chat_turns(table, model=model).orderBy("position").collect()
    assert [r.position for r in found] == list(range(25_000)) and [r.text for r in found] == texts
    assert [chat_turns.ROLES.index(r.role) for r in found] == model.roles([chat_turns.feature(text) for text in texts], [None] * 25_000)


def test_odd_and_empty_tables(spark, odd):
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    labels = odd.select("doc_id", "label")
    for docs, n in ((odd, 8), (odd.limit(0), 0)):
        assert near_duplicates.near_duplicates(docs).count() == n
        assert repeated_passages.without_repeats(docs).count() == n
        assert source_mix.mix_plan(docs).count() == n
        assert byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).count() == n
        assert secrets.find_secrets(docs).count() == n
        assert secrets.without_secrets(docs).columns == docs.columns and source_mix.mixed(docs).columns == docs.columns
        assert toxicity.score_toxicity(docs, labels).filter("score BETWEEN 0 AND 1").count() == n
        assert quality.score_quality(docs, quality.learn_quality(docs, labels)).filter("score BETWEEN 0 AND 1").count() == n
    none = vectors(spark, 100)[1].limit(0)
    assert near_vectors.near_vectors(none).count() == 0 and nearest_vectors.nearest_vectors(none, none).count() == 0


def test_parities_never_show_more_differences_than_sets_have():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 3000, size).astype(np.uint64)) for size in (0, 1, 5, 300, 300, 2500)]
    rows = near_duplicates.parities(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(x) for x in sets])]))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets):
            bits = int(np.bitwise_count(rows[i] ^ rows[j]).sum())
            assert bits <= len(np.setxor1d(x, y))


def test_edited_copies_of_one_text_group_as_brute_force_says(spark):
    """Copies with more and more words changed: many share buckets with the original but not enough words."""
    rng = np.random.default_rng(5)
    original = [f"w{i}" for i in range(90)]
    texts = [" ".join(f"x{rng.integers(1 << 40)}" if rng.random() < share else word for word in original) for share in np.linspace(0, 0.12, 120)]
    sets = [{tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in map(str.split, texts)]
    group = list(range(len(sets)))
    near = [[j for j, y in enumerate(sets) if 100 * len(x & y) >= 75 * len(x | y)] for x in sets]
    for _ in sets:
        group = [min(group[j] for j in near[i]) for i in range(len(sets))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row.component_id for row in near_duplicates.near_duplicates(docs, block=16).collect()}
    assert found == dict(enumerate(group)) and len(set(group)) > 1
