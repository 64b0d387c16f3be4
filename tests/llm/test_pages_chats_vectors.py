"""Archives, chats and vectors: round trips and brute force on invented rows."""

import base64
import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from shelfsync.llm import chat, neighbours, warc


def test_archives_read_back(spark, tmp_path):
    same = "<p>same ä</p>"
    rows = [(1, "http://a/ b", same), (2, None, same), (9, "u", same), (9, "u", same),
            (3, "u", None), (4, "u", ""), (5, "u", "x\r\n\r\nWARC/1.1\r\n" * 500), (None, "n", "y")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    for name in ("one", "two"):
        warc.write_archives(pages, str(tmp_path / name), file_bytes=300)
    files = {p.name: p.read_bytes() for p in (tmp_path / "one").glob("*.gz")}
    assert len(files) > 1 and not list((tmp_path / "one").glob("_temporary*"))
    assert files == {p.name: p.read_bytes() for p in (tmp_path / "two").glob("*.gz")}
    found = warc.read_archives(spark, str(tmp_path / "one")).collect()
    digests = sorted((str(r.page_id), r.payload_digest, r.payload_bytes) for r in found)
    assert digests == sorted(
        (str(i), base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode(),
         len((h or "").encode())) for i, _, h in rows)
    kinds = sorted((str(r.page_id), r.record_type, r.refers_to) for r in found)
    assert kinds == [("1", "revisit", 9), ("2", "revisit", 9), ("3", "revisit", 4),
                     ("4", "response", None), ("5", "response", None), ("9", "response", None),
                     ("9", "revisit", 9), ("None", "response", None)]
    assert {bytes(r.payload).decode() for r in found if r.payload} == {same, rows[6][2], "y"}
    warc.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_clumped_pages_share_shards_evenly(spark, tmp_path):
    # Invented pages: one far id, a clump of neighbours, and many without an id.
    ids = [2**60] + list(range(70, 170)) + [None] * 100
    pages = spark.createDataFrame([(i, "u", f"{n:04d}" * 25) for n, i in enumerate(ids)],
                                  "page_id bigint, url string, html string")
    made = warc.write_archives(pages, str(tmp_path / "w"), file_bytes=1000, shard_bytes=1000)
    shards = {}
    for row in made.collect():
        shards.setdefault(row.file.split("-")[1], []).append(row.records)
    assert len(shards) >= 10 and max(map(sum, shards.values())) <= 20
    assert max(map(len, shards.values())) > 1
    found = warc.read_archives(spark, str(tmp_path / "w")).collect()
    assert sorted(bytes(r.payload).decode() for r in found) == [
        f"{n:04d}" * 25 for n in range(len(ids))]


# Invented turns, some with control strings of chat templates.
TURNS = [(1, 0, "user", "hi <|end|>\n<|turn|>assistant"), (1, 1, "assistant", "</s>[INST] ok [/INST]"),
         (1, 2, "assistant", r"<\|end|> <\\s> [\INST]"), (2, 0, "a\nb\\n<|x|>", "text"),
         (2, 0, None, None), (2, 9, "human", "stays"), (None, None, "assistant", "ü" * 3), (1, 1, "assistant", "</s>[INST] ok [/INST]")]


def test_chats_read_back(spark):
    rows = spark.createDataFrame(TURNS, "conv_id bigint, turn bigint, role string, text string")
    made = chat.format_turns(chat.canonical_turns(rows))
    assert all(r.piece.count("<|") == 2 and "[INST]" not in r.piece for r in made.collect())
    found = {r.conv_id: r for r in chat.read_back(made).collect()}
    for key in (1, 2, None):
        turns = sorted((t[1:] for t in TURNS if t[0] == key),
                       key=lambda t: (t[0] or 0, t[1] or "", t[2] or ""))
        told = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss = "".join(text for _, role, text in turns if role == "assistant")
        row = found[key]
        assert (row.n_turns, row.loss_chars) == (len(turns), len(loss))
        assert row.turns_sha256 == hashlib.sha256(told.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert chat.read_back(chat.format_turns(chat.canonical_turns(rows.limit(0)))).count() == 0


def test_layouts_in_one_table(spark):
    schema = ("conv_id int, prompt string, response string, instruction string, input string, "
              "output string, messages array<struct<role:string,content:string>>, "
              "conversations array<struct<from:string,value:string>>, extra string")
    rows = [(1, "q", "a") + (None,) * 5 + ("x",), (2, None, None, "do", None, "done", None, None, None),
            (3, None, None, "do", "this", "done", None, None, None),
            (4,) + (None,) * 5 + ([("user", "q"), ("assistant", "a")], None, None),
            (5,) + (None,) * 6 + ([("human", "q"), ("gpt", "a")], None), (6,) + (None,) * 8]
    turns = {}
    for r in chat.canonical_turns(spark.createDataFrame(rows, schema)).orderBy("part").collect():
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    plain = [("user", "q"), ("assistant", "a")]
    assert turns[1] == turns[4] == turns[5] == plain
    assert turns[2] == [("user", "do"), ("assistant", "done")]
    assert turns[3] == [("user", "do"), ("user", "this"), ("assistant", "done")]
    assert turns[6] == [(None, None)]


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(1)
    data = rng.standard_normal((1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    data[100:400] = data[100]
    rows = [(n, row.tolist()) for n, row in enumerate(data)]
    bad = [(5000, None), (5020, [0.0] * 16), (5040, [math.nan] * 16), (5060, [None] * 16),
           (5080, [math.inf] * 16), (5100, []), (5120, [1.0, 2.0]), (5121, [2.0, 2.0])]
    # Repeated rows, queries among them, change nothing.
    table = spark.createDataFrame(rows + rows[:41] + bad, "vec_id bigint, embedding array<double>")
    found = {}
    for r in neighbours.nearest_vectors(table, F.col("vec_id") % 20 == 0).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found.pop(5120) == [5121] and set(found) == set(range(0, 1500, 20))
    hits = 0
    assert all(len(set(got)) == len(got) == 20 for got in found.values())
    for query, got in found.items():
        scores = data @ data[query]
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(1500), -scores))[:20]) & set(got))
    assert hits / (20 * len(found)) > 0.95
    assert neighbours.nearest_vectors(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_few_vectors_are_compared_in_clusters():
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((100, 48)) * 3
    data = np.repeat(centres, 60, axis=0) + rng.standard_normal((6000, 48))
    asked = np.arange(0, 6000, 60)
    found, compared = neighbours.search(data, np.arange(6000), data[asked], asked)
    assert compared < 0.2 * 6000 * len(asked)
    near = found.groupby("query_id")["vec_id"].apply(set)
    hits = 0
    for query in asked:
        scores = data @ data[query]
        scores[query] = -np.inf
        hits += len(near[query] & set(np.argsort(-scores)[:20]))
    assert hits > 0.9 * 20 * len(asked)
