"""The corpus operators against brute force, on small made-up rows.

All texts, credentials and links below are invented for the tests.
"""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import (components, decontaminate, mixing, near_duplicates, nearest_vectors, secrets, sharding,
                           token_counts, toxicity, url_filter)

WORDS = ["lamp", "river", "stone", "cloud", "paper", "green", "north", "seven", "table", "horse", "sugar", "glass"]


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return [draw.choice(WORDS) + str(draw.randint(0, 40)) for _ in range(n)]


def documents(spark, texts, source="a"):
    """Documents with nulls and extra columns named like the operators' own."""
    rows = [(i, t, source, "x", 1, 2, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, shard string, size int, copies int, _mix string")


def test_secrets_are_scanned_once_and_found_on_every_path(spark):
    key = "AKIA" + "B" * 16
    text = f"é token: short, password = 'abcdefghijkl' {key} " + "0123456789abcdef"
    versions = spark.createDataFrame([("a", text), ("b", text), ("b", text), ("c", None), ("d", "")], "path string, text string")
    found, ledger = secrets.find_secrets(versions)
    rows = [(r.path, [(f.kind, text[f.start:f.end]) for f in r.findings]) for r in found.collect()]
    expected = [("assign", "password = 'abcdefghijkl"), ("access", key), ("hex", "0123456789abcdef")]
    assert sorted(rows) == [("a", expected), ("b", expected), ("b", expected), ("c", []), ("d", [])]
    later = versions.union(spark.createDataFrame([("e", "hex 00112233445566778899")], versions.schema))
    again, ledger = secrets.find_secrets(later, ledger)
    assert {r.path: len(r.findings) for r in again.collect()} == {"a": 3, "b": 3, "c": 0, "d": 0, "e": 1}
    assert ledger.count() == 2


def test_benchmark_passages_with_substituted_words_are_found(spark):
    item = prose(1, 30)
    changed = [("other" if i % 7 == 3 else w) for i, w in enumerate(item)]
    docs = documents(spark, [" ".join(prose(2, 50) + item + prose(3, 9)), " ".join(prose(4, 20) + changed).upper(),
                             " ".join(prose(5, 300)), None, "", " ".join(item[:5])])
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "two words")], "item_id long, text string")
    found = decontaminate.overlaps(docs, items)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 7), (1, 7)}
    kept = decontaminate.without_benchmark(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 3, 4, 5}


def test_benchmark_tokens_beside_a_seed_are_compared(spark):
    item = prose(1, 15)
    # One run of five tokens is whole; of the others, every second or third is substituted.
    changed = [("other" if i in (5, 7, 9, 12) else w) for i, w in enumerate(item)]
    few = [("other" if i >= 5 and i not in (6, 11) else w) for i, w in enumerate(item)]
    passage = item[:5] + ["other", item[6], "other", item[8], "other", *item[10:12], "other"]
    docs = documents(spark, [" ".join(prose(2, 30) + changed), " ".join(few), " ".join(passage)])
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r.agreeing for r in decontaminate.overlaps(docs, items).collect()}
    assert found == {0: 11, 2: 9}


def test_mix_targets_and_copies(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), ("c", 1000), (None, 0)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # b stops at 3 * 10; a and c share the other 1080 as 1 to 3.
    assert got == pytest.approx({"a": 270.0, "b": 30.0, "c": 810.0, None: 0.0})
    docs = documents(spark, [" ".join(prose(i, 20)) for i in range(200)]).unionByName(
        documents(spark, [" ".join(prose(i, 5)) for i in range(100)] + [None, ""], "b"))
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert sorted(mixed.collect(), key=str) == sorted(mixing.mix_documents(docs).collect(), key=str)
    assert mixed.groupBy("source", "doc_id").count().agg(F.max("count")).first()[0] <= 3
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_near_duplicates_match_brute_force(spark):
    texts, draw = [None, "", "one two", "ONE  two"], random.Random(9)
    for family in range(12):
        base = prose(family, 80)
        for _ in range(8):
            copy = list(base)
            for _ in range(draw.randint(0, 5)):
                copy[draw.randrange(len(copy))] = "edit" + str(draw.randint(0, 999))
            texts.append(" ".join(copy))

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for _ in texts:  # spread the smallest id along the links
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
        if all(label[label[i]] == label[i] for i in range(len(texts))):
            break
    got = near_duplicates.near_duplicate_groups(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.n_shingles for r in got] == list(map(len, sets))
    assert [r.component_id for r in got] == label
    assert [r.kept for r in got] == [i == c for i, c in enumerate(label)]
    assert near_duplicates.near_duplicate_groups(documents(spark, []).limit(0)).count() == 0


def test_near_duplicates_are_found_among_unlike_documents_of_one_bucket(spark):
    texts = [" ".join(prose(i % 300, 60) + ["end"] * (i // 300)) for i in range(600)]
    docs = documents(spark, texts).select("doc_id", "text")
    one_bucket = docs.select("doc_id", F.lit(60).cast("long").alias("n_shingles"), F.array(F.lit(1).cast("long")).alias("buckets"))
    got = {r.node: r.component for r in near_duplicates._components(one_bucket, docs).collect()}
    assert got == {i: i % 300 for i in range(600)}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(5, 5)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 140)}


def test_shards_stay_below_their_limit(spark):
    docs = documents(spark, ["x" * (i % 50) for i in range(400)] + ["y" * 5000, None])
    repeated = documents(spark, ["z" * 400]).selectExpr("5000L AS doc_id", *docs.columns[1:])
    for _ in range(4):
        repeated = repeated.unionByName(repeated)
    placed = sharding.assign_shards(docs.unionByName(repeated), 1000).collect()
    assert len(placed) == 418
    shards: dict = {}
    for r in placed:
        shards.setdefault(r.shard, []).append(len(r.text or ""))
    assert all(sum(s) <= 1000 or len(s) == 1 for s in shards.values())
    assert all(r.shard_bytes == sum(shards[r.shard]) and r.shard_rows == len(shards[r.shard]) for r in placed)
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_token_counts_match_the_vocabularys_library():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        counter = token_counts.TokenCounter(file.read())
    draw = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "a", "the", "ing", "'s", "'S", "12", "é", "中文", "😀", " ", "\x1c", "<|endoftext|>", "aaaaaaa", "-"]
    for _ in range(3000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 15)))
        expected = len(library.encode(text, add_special_tokens=False))
        assert counter.count_text(text) == expected == token_counts.count_tokens(counter, text, draw.randint(1, 6)), text


def test_sources_come_near_their_targets(spark, sf001):
    rows = mixing.mixing_report(spark, sf001).groupBy("source_size", "target").agg(
        F.sum("taken").alias("taken"), F.max("size").alias("largest")).collect()
    assert all(abs(r.taken - r.target) <= r.largest for r in rows) and len(rows) > 5


def test_toxicity_without_anything_to_learn(spark):
    docs = documents(spark, ["some text", None, ""])
    none = spark.createDataFrame([], "doc_id long, toxic int")
    for labels in (none, spark.createDataFrame([(1, 0), (2, 0)], none.schema)):
        scores = toxicity.score_documents(docs, toxicity.train_on(docs, labels)).collect()
        assert len({r.score for r in scores}) == 1 and len(scores) == 3
        assert toxicity.without_toxic(docs, labels).count() == 3
    assert toxicity.without_toxic(docs.limit(0), none).count() == 0


def test_toxic_documents_and_spans(spark):
    draw, texts, labels = random.Random(4), [], []
    for i in range(400):
        words = prose(i, 60)
        if i % 4 == 0:
            for _ in range(3):
                words.insert(draw.randrange(60), draw.choice(["grumbleton", "grumblesome", "vilething"]))
        texts.append(" ".join(words))
        labels.append(i % 4 == 0)
    tagger = toxicity.train(texts, np.array(labels, dtype=float))
    docs = documents(spark, ["lamp1 you grumbler stone2 vilething.", "river3 lamp1 paper9", None, ""])
    rows = toxicity.score_documents(docs, tagger).orderBy("doc_id").collect()
    assert [r.score >= 0.5 for r in rows] == [True, False, False, False]
    text = "lamp1 you grumbler stone2 vilething."
    assert [text[s.start:s.end] for s in rows[0].spans] == ["grumbler", "vilething."]
    probability, _ = toxicity.marginals(np.array([[0.3, -1.0, 2.0]]), np.array([[0.0, 0.5], [-0.2, 1.0]]))
    move, total, toxic = [[0.0, 0.5], [-0.2, 1.0]], 0.0, np.zeros(3)
    for tags in np.ndindex(2, 2, 2):
        weight = np.exp(sum(np.array(tags) * [0.3, -1.0, 2.0]) + move[tags[0]][tags[1]] + move[tags[1]][tags[2]])
        total, toxic = total + weight, toxic + weight * np.array(tags)
    assert probability[0] == pytest.approx(toxic / total)


def test_url_rules_and_links(spark):
    link = '<a href="http://%s/x">'
    pages = spark.createDataFrame([
        (1, "http://Shop.NET/a?b", None), (2, "http://x.example.net/en/1", link % "good.com"),
        (3, "https://farm.com", (link % "shop.net") + link % "FARM.com"), (4, "http://good.com/1", ""),
        (5, None, None), (6, "no scheme", ""), (7, "http://x.org/fr/?q", "")], "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_pages(pages).collect()}
    assert got == {1: ("shop.net", "/a", "net/", "block"), 2: ("x.example.net", "/en/1", "example.net/en/", "allow"),
                   3: ("farm.com", "", None, "block"), 4: ("good.com", "/1", None, "allow"), 5: ("", "", None, "allow"),
                   6: ("", "", None, "allow"), 7: ("x.org", "/fr/", "org/fr/", "allow")}


def test_distrust_reaches_hosts_many_links_away(spark):
    hosts = [f"h{i}.com" for i in range(14)] + ["bad.net"]
    rows = [(i, f"http://{h}/", f'<a href="http://{after}/">') for i, (h, after) in enumerate(zip(hosts, hosts[1:] + ["bad.net"]))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.verdict for r in url_filter.judge_pages(pages).collect()} == {"block"}


def test_nearest_vectors(spark):
    drawn = np.random.default_rng(5).normal(size=(900, 8))
    drawn[300:600] = drawn[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(drawn)] + [(901, None), (902, [0.0] * 8), (903, [float("nan")] * 8), (904, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    answers: dict = {}
    for r in nearest_vectors.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        answers.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for query in range(0, 900, 100):
        far = np.sqrt(((drawn - drawn[query]) ** 2).sum(1))
        far[query] = np.inf
        hits += len(set(answers[query]) & set(np.lexsort((np.arange(900), far))[:10].tolist()))
    assert hits >= 0.9 * 90 and answers[300] == [0, *range(301, 310)]
    assert nearest_vectors.nearest_vectors(vectors.limit(0), vectors.limit(0)).count() == 0
