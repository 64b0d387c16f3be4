"""Periodic runs, shards and prefix tries against plain versions, on invented rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from shelfsync.llm import prefix_trie, shards, word_runs


def plain_runs(words):
    """Every long run, found by comparing words at every distance."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            smaller = any(all(words[n] == words[n + p] for n in range(start, start + length - p))
                          for p in range(1, period))
            if at > start and length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            at += at == start
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_lyndon_lengths_equal_the_definition():
    pick = random.Random(1)
    for _ in range(300):
        ranks = [pick.randrange(3) for _ in range(pick.randrange(25))]
        expected = [next((end - at for end in range(at + 1, len(ranks))
                          if ranks[end:] < ranks[at:]), len(ranks) - at) for at in range(len(ranks))]
        assert word_runs.lyndon_lengths(np.array(ranks, np.int64)).tolist() == expected


def test_runs_equal_plain_comparison(spark):
    pick = random.Random(2)
    texts = [None, "", " \n\t ", "go " * 5, "go " * 6, "a b " * 4 + "a", "ü x " * 9, "a " * 9 + "b " * 9]
    for _ in range(400):
        words = [pick.choice("ab cd ef".split()) for _ in range(pick.randrange(1, 60))]
        period = pick.randrange(1, 7)
        for at in range(pick.randrange(len(words)) + period, len(words)):
            words[at] = words[at - period]
        texts.append(pick.choice([" ", "\n"]).join(words))
    docs = spark.createDataFrame([(n, text, "kept") for n, text in enumerate(texts + texts[3:5])],
                                 "doc_id int, text string, found string")
    made = word_runs.with_runs(docs).withColumn("top", word_runs.longest_run("runs"))
    assert made.columns == ["doc_id", "text", "found", "runs", "collapsed", "top"]
    for row in made.collect():
        words = [word.decode() for word in (row.text or "").encode().split()]
        runs = plain_runs(words)
        assert [tuple(run) for run in row.runs] == runs
        repeated = {n for start, length, period in runs for n in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for n, w in enumerate(words) if n not in repeated)
        assert row.top == (min(runs, key=lambda run: (-run[1], run[0], run[2])) if runs else None)
    assert word_runs.with_runs(docs.limit(0)).count() == 0


def sharded(docs, count):
    return shards.with_shards(
        docs, size=F.length("text"), same=F.col("text"), row=F.col("doc_id"), shards=count,
        dimensions=[F.col("lang"), F.col("day"), F.length("text")])


def test_shards_are_even_and_keep_equal_texts(spark):
    pick = random.Random(3)
    # A third of all rows repeat one text; many others come in pairs.
    rows = [(n, "same" * 10 if n % 3 == 0 else f"{n // 2 % 997}{'x' * (n // 2 % 60)}",
             pick.choice(["de", "en", None]), pick.choice([1.5, None, float("nan")]), "kept")
            for n in range(6000)]
    rows += [(None, None, None, None, None), (7000, "", "en", 2.0, None), (7000, "", "en", 2.0, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, day double, slot string")
    found = sharded(docs, 7).collect()
    assert len(found) == len(rows)
    held, slots, places = {}, {}, {}
    for row in found:
        held[row.shard] = held.get(row.shard, 0) + len(row.text or "")
        slots.setdefault(row.shard, []).append(row.slot)
        places.setdefault(row.text, set()).add(row.shard)
    assert sorted(held) == list(range(7))
    assert max(held.values()) < 1.05 * min(held.values())
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert [text for text, own in places.items() if len(own) > 1] in ([], ["same" * 10])
    again = sharded(docs.repartition(3), 7).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in again if r.doc_id != 7000} == \
        {(r.doc_id, r.shard, r.slot) for r in found if r.doc_id != 7000}
    assert sharded(docs.limit(0), 3).count() == 0
    assert {r.shard for r in sharded(docs.limit(3), 1).collect()} == {0}


def test_shards_separate_metadata(spark):
    docs = spark.createDataFrame([(n, f"{n:04}", "de" if n % 2 else "en", None) for n in range(400)],
                                 "doc_id int, text string, lang string, day double")
    found = sharded(docs, 4).collect()
    assert len({(r.shard, r.lang) for r in found}) == 4


def plain_trie(turns, conversations):
    """Nodes with their members, from a dict of all beginnings."""
    told = {conv: [] for conv in conversations}
    for conv, turn, role, text in turns:
        if conv is not None:
            told.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    nodes = {}
    for conv, rows in told.items():
        rows = [row[2:] for row in sorted(rows)]
        for depth in range(len(rows) + 1):
            nodes.setdefault(tuple(rows[:depth]), []).append((conv, len(rows) == depth))
    children = {}
    for key in nodes:
        if key:
            children.setdefault(key[:-1], []).append(key)
    sums = {}
    for key in sorted(nodes, key=len, reverse=True):
        below = [sums[child] for child in children.get(key, [])]
        words = len(key[-1][1].encode().split()) if key else 0
        sums[key] = (sum(leaves for leaves, _ in below) or 1,
                     (len(nodes[key]) - 1) * words + sum(saved for _, saved in below))
    return sorted((min(members)[0], len(key), min(nodes[key[:-1]])[0] if key else None, len(members),
                   len(children.get(key, [])), *sums[key], sorted(c for c, end in members if end))
                  for key, members in nodes.items())


def test_trie_equals_all_beginnings(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SHARD", 9)
    pick = random.Random(4)
    # Invented turns; two conversations are long and part late.
    turns = [(conv, turn, pick.choice(["user", "assistant"]), pick.choice(["hi", "go on", None]))
             for conv in range(40) for turn in range(pick.randrange(5))]
    turns += [(conv, turn, "user", f"a b {turn}") for conv in (1 << 60, 50, 51) for turn in range(150)]
    turns += [(50, 150, "user", "end"), (51, 128, None, "more"), (60, None, None, None), (60, None, None, None),
              (None, 0, "user", "of no conversation"), (61, 0, "user", "x"), (61, 0, "system", "x")]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    ids = spark.createDataFrame([(70,), (71,), (None,)], "conv_id bigint")
    found = sorted(tuple(r) for r in prefix_trie.prefix_trie(table, ids).collect())
    assert found == plain_trie(turns, [70, 71])
    assert prefix_trie.prefix_trie(table.limit(0)).count() == 0
