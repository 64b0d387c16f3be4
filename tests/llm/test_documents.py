"""Document operators against plain versions, on small texts made up for the tests."""

import base64
import os
import random
import re

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from shelfsync.llm import bpe, edit_sketch, language, mixing, passages, simhash, toxicity
from shelfsync.llm.jobs import SPLIT_PATTERN
from shelfsync.llm.rows import range_of, range_starts

SCHEMA = "doc_id bigint, text string, lang string, source string, score string"
WORDS = "river stone cloud lamp green paper window silver bridge garden winter pencil".split()


def sentence(seed, words=9):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(words)) + "."


def text_of(*seeds):
    return " ".join(sentence(seed) for seed in seeds)


@pytest.fixture(scope="module")
def docs(spark):
    long = text_of(*range(100, 700))
    rows = [(1, text_of(1, 2, 3, 4, 5), "en", "a", "x"), (2, text_of(1, 2, 3, 4, 5), "en", "a", "x"),
            (3, long, "en", "b", None), (4, long + " end", None, "b", None),
            (5, None, "en", None, None), (6, "", None, "c", None), (6, "", None, "c", None),
            (None, " \n ", "de", "c", None), (7, text_of(8, 9), "de", "ä", "x"),
            (7, text_of(9, 8), "de", "b", "x"), (8, text_of(20, 1, 2, 3, 4, 21), "en", "a", "x")]
    return spark.createDataFrame(rows, SCHEMA)


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64)
               if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(spark, docs):
    base = random.Random(3)
    prints = [base.getrandbits(64) for _ in range(40)]
    for value in list(prints):
        for _ in range(6):
            value ^= sum(1 << bit for bit in base.sample(range(64), 3))
            prints.append(value)
    values = np.array(prints, np.uint64)
    found = simhash.tree_groups(np.zeros(len(values), np.int64), values,
                                np.ones(len(values), bool), 4)
    assert found.tolist() == groups(prints)
    rows = simhash.near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count()
    texts = {(r.doc_id, r.text) for r in docs.collect()}
    assert {r.fingerprint % 2 ** 64 for r in rows} == {plain_simhash(t) for _, t in texts}
    group = {r.doc_id: r.component_id for r in rows}
    assert group[2] == 1 and group[4] == 3 and group[6] == 5 and group[None] == 5


def groups(prints):
    label = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 4:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def test_one_document_of_each_group_stays(docs):
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.source) for r in kept.collect()) == \
        [(1, "a"), (3, "b"), (5, None), (7, "b"), (7, "ä"), (8, "a")]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_repeated_passages_stay_once(docs):
    cut = {(r.doc_id, r.source): r for r in passages.remove_repeated_passages(docs).collect()}
    assert cut[1, "a"].text == text_of(1, 2, 3, 4, 5) and cut[2, "a"].text == ""
    assert cut[8, "a"].text == f"{sentence(20)} {sentence(21)}"
    assert cut[5, None].text is None and cut[6, "c"].text == ""
    odd = ["a b. c\n\n  d!?", " lead", "x" * 5000, "\n", "один два. " * 30]
    assert ["".join(passages.sentences(text)) for text in odd] == odd


def plain_removal(texts):
    """Texts without repeated runs, by comparing all runs of all texts as strings."""
    places, parts = {}, [passages.sentences(text) for text in texts]
    for doc, own in enumerate(parts):
        _, found = passages.runs(own)
        for number, (at, end) in enumerate(found):
            told = " ".join(" ".join("".join(own[at:end]).split()).split())
            places.setdefault(told, []).append((doc, number, at, end))
    covered = [set() for _ in texts]
    for first, *later in places.values():
        for doc, _, at, end in later:
            covered[doc].update(range(max(at, first[3]) if doc == first[0] else at, end))
    return ["".join(part for n, part in enumerate(own) if n not in gone)
            for own, gone in zip(parts, covered)]


def test_removal_equals_comparing_all_runs(spark):
    pick = random.Random(7)
    lines = [sentence(n, pick.randrange(1, 14)) + " " for n in range(60)]
    texts = []
    for _ in range(60):
        own = [pick.choice(lines) for _ in range(pick.randrange(12))]
        at = pick.randrange(40)
        texts.append("".join(own + lines[at:at + pick.randrange(12)] + own[:pick.randrange(6)]))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    cut = dict(passages.remove_repeated_passages(table).select("doc_id", "text").collect())
    expected = plain_removal(texts)
    assert [cut[n] for n in range(60)] == expected and expected != texts


def test_passages_go_to_their_last_sentence(spark):
    tail = " Yes. No. Maybe so. Go. "
    passage = text_of(1, 2, 3, 4, 5, 6) + tail
    chinese = "".join(chr(0x4e00 + n * 37 % 5000) + ("。" if n % 9 == 8 else "") for n in range(180))
    rows = [(1, text_of(10, 11) + " " + passage + text_of(12, 13), "kept"),
            (2, text_of(20, 21) + " " + passage + text_of(22, 23), "kept"),
            (3, "The same again and again. " * 40, "kept"), (4, chinese, "kept"),
            (5, "前言。" + chinese, "kept"), (6, None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, id_key string")
    docs = docs.withColumns({"_id": F.lit("own"), "row_key": F.lit("own")})
    made = passages.remove_repeated_passages(docs)
    assert made.columns == [*docs.columns, "removed_runs"]
    found = {r.doc_id: r for r in made.collect()}
    assert found[1].text == rows[0][1] and found[4].text == chinese
    assert found[2].text == text_of(20, 21) + " " + text_of(22, 23)
    assert found[3].text == "The same again and again. " * 4
    assert found[5].text == "前言。" and found[6].text is None
    assert {(r._id, r.row_key) for r in found.values()} == {("own", "own")}
    assert passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_mix_meets_targets(spark):
    rows = [(n, "word " * (n % 50 + 1), None, "abc"[n % 10 // 4], None) for n in range(3000)]
    rows += [(-1, None, None, None, None)] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mixing.mix(docs).collect()
    assert len(found) == len(rows) and all(0 <= r.copies <= 3 for r in found)
    sums = {}
    for r in found:
        taken = sums.setdefault((r.source_size, r.target), [0])
        taken[0] += r.size * r.copies
    assert all(abs(taken[0] - target) <= 100 for (_, target), taken in sums.items())
    assert abs(sum(t for _, t in sums) - sum(r.size for r in found)) < 1e-6
    assert sorted(map(tuple, found)) == sorted(map(tuple, mixing.mix(docs).collect()))
    mixed = mixing.apply_mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in found)


def test_source_targets_reshare_what_is_too_much(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), ("c", 10), (None, 60)],
                                  "source string, source_size bigint")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # 30 each for b and c, which are full; a and the last, of weight 1 each, share 120.
    assert targets == {"a": 60.0, "b": 30.0, "c": 30.0, None: 60.0}


def test_tokens_equal_the_published_encoder(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    known = tiktoken.Encoding("known", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                              special_tokens={})
    encoder = bpe.read_vocabulary(path, SPLIT_PATTERN).encoder()
    pick = random.Random(5)
    letters = " \n\t\r  \x1c\x85 　abcé²½'s t're漢字١٢!?-_😀́"
    for _ in range(3000):
        text = "".join(pick.choice(letters) for _ in range(pick.randrange(25)))
        assert encoder.encode(text).tolist() == known.encode_ordinary(text)
    assert encoder.encode("ab" * 20_000).tolist() == known.encode_ordinary("ab" * 20_000)
    shared = bpe.share_vocabulary(docs, path, SPLIT_PATTERN)
    for r in bpe.decode(bpe.encode(docs, shared), shared).collect():
        assert bytes(r.decoded) == (r.text or "").encode()
    ids = {(r.doc_id, r.text): r.ids for r in bpe.encode(docs, shared).collect()}
    for r in bpe.round_trip(docs, shared).collect():
        assert bytes(r.decoded) == (r.text or "").encode() and r.ids == ids[r.doc_id, r.text]
    assert bpe.round_trip(docs.limit(0), shared).count() == 0


def test_languages_of_held_out_texts(spark):
    words = {"en": ["the", "and", "thing", "with"], "de": ["der", "und", "schön", "nicht"]}
    rows = [(n, " ".join(random.Random(n).choices(words[lang], k=30)), lang, None, "old")
            for n, lang in enumerate(["en", "de"] * 40)]
    rows += [(98, "123 !?", "en", None, None), (99, None, None, None, None),
             (100, "½ ² ①", "de", None, None), (0, rows[0][1], "en", None, "old")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = language.identify(docs, F.col("doc_id") < 60).collect()
    assert len(found) == len(rows) and len({r for r in found if r.doc_id == 0}) == 1
    by_id = {r.doc_id: r for r in found}
    assert all(by_id[n].language == lang and by_id[n].accepted for n, _, lang, *_ in rows[60:80])
    assert [(by_id[n].language, by_id[n].score, by_id[n].accepted) for n in (98, 99, 100)] \
        == [("und", 0, False)] * 3
    untrained = language.identify(docs, F.lit(False)).collect()
    assert {(r.language, r.accepted) for r in untrained} == {("und", False)}
    assert language.identify(docs.limit(0)).count() == 0
    # Columns named like the operator's own stay as they are.
    clashing = docs.withColumnsRenamed({"source": "text_a", "score": "found"})
    kept = language.keep_known(clashing)
    assert kept.columns == clashing.columns and kept.filter("found = 'old'").count() == 81
    assert kept.count() == 81


def plain_entropy(training, text, order=4):
    """Bits per character under interpolated Kneser-Ney counts kept in dicts."""
    def padded(text):
        return f"   {' '.join(re.findall('[^\\W\\d_]+', text.lower()))} "

    grams = {order: {}}
    for line in map(padded, training):
        for at in range(len(line) - order + 1):
            gram = line[at:at + order]
            grams[order][gram] = grams[order].get(gram, 0) + 1
    for size in range(order - 1, 0, -1):
        before = {}
        for gram in grams[size + 1]:
            before.setdefault(gram[1:], set()).add(gram[0])
        grams[size] = {gram: len(kinds) for gram, kinds in before.items()}

    def chance(gram):
        if not gram:
            return 1e-5
        same = [n for g, n in grams[len(gram)].items() if g[:-1] == gram[:-1]]
        if not same:
            return chance(gram[1:])
        total = sum(same) + language.STRENGTH
        own = max(grams[len(gram)].get(gram, 0) - language.DISCOUNT, 0)
        return (own + (language.DISCOUNT * len(same) + language.STRENGTH) * chance(gram[1:])) / total

    line = padded(text)
    bits = [-np.log2(chance(line[at:at + order])) for at in range(len(line) - order + 1)]
    return sum(bits) / len(bits)


def test_model_equals_plain_kneser_ney(spark):
    texts = {"en": ["the river, the stone", "a thing with the wind"], "fi": ["joki ja kivi", "jää"]}
    model = language.train(spark.createDataFrame(
        [(0, text, lang, None, None) for lang, lines in texts.items() for text in lines], SCHEMA))
    for text in ("the stone", "joki 7 kivi", "xyz"):
        expected = [plain_entropy(texts[lang], text) for lang in model.languages]
        assert np.allclose(model.entropies([text])[0], expected, rtol=1e-5)


def test_rare_letters_of_a_large_language_count(spark):
    rows = [(n, "river stone " * 2000, "en", None, None) for n in range(100)]
    rows += [(100, "ŵyþ", "en", None, None), (101, "fluss stein", "de", None, None)]
    model = language.train(spark.createDataFrame(rows, SCHEMA))
    assert model.languages == ["de", "en"]
    de, en = model.entropies(["ŵyþ"])[0]
    assert en < 5 < de


def test_gibberish_in_known_letters_is_rejected(spark):
    # The gibberish is made up for the test; half of it is labelled and trained on.
    pick = random.Random(4)
    letters = "".join(WORDS) + " " * 12
    gibberish = ["".join(pick.choices(letters, k=200)) for _ in range(6)]
    rows = [(n, text_of(n, n + 1, n + 2), "en", None, None) for n in range(1000)]
    rows += [(1000, "joki kivi pilvi lamppu " * 9, "fi", None, None)]
    rows += [(n, text_of(n), None, None, None) for n in range(2000, 2100)]
    rows += [(3000 + n, text, "en" if n < 3 else None, None, None)
             for n, text in enumerate(gibberish)]
    found = language.identify(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(r.accepted == (r.doc_id < 3000) for r in found)


def test_toxicity_of_held_out_texts(spark):
    rows = [(n, text_of(n) + (" blockhead nonsense" if n % 4 == 0 else ""), None, None, "old")
            for n in range(600)] + [(601, None, None, None, None), (602, "", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(n, int(n % 4 == 0)) for n in range(400)] + [(None, 1), (5, None)],
                                   "doc_id bigint, toxic int")
    found = {r.doc_id: r for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    assert all(found[n].predicted == (n % 4 == 0) for n in range(400, 600))
    assert 0 <= found[601].score == found[602].score <= 1
    empty = toxicity.score(docs, toxicity.train(docs, labels.limit(0))).select("score").distinct()
    assert [r.score for r in empty.collect()] == [0.5]


def plain_sketch(text):
    words = re.findall(r"\S{1,16}", text or "")
    seen, runs = {}, []
    for at in range(len(words)):
        run = tuple(words[at:at + 3])
        seen[run] = seen.get(run, -1) + 1
        runs.append((run, seen[run]))
    return runs


def test_an_insertion_changes_little_without_spaces(spark):
    pick = random.Random(5)
    # Invented text without spaces, in Latin and in Chinese characters.
    for letters in ("abcdefghijklmnopqrstuvwxyz", [chr(0x4E00 + n) for n in range(3000)]):
        long = "".join(pick.choice(letters) for _ in range(700))
        other = "".join(pick.choice(letters) for _ in range(700))
        rows = spark.createDataFrame([(long, letters[0] + long), (long, other)],
                                     "a string, b string")
        made = edit_sketch.with_sketch(edit_sketch.with_sketch(rows, "a", "x"), "b", "y")
        near = {r.b: r[1] for r in made.select(
            "b", edit_sketch.likeness(F.col("x"), F.col("y"))).collect()}
        assert near[letters[0] + long] > 0.8 and near[other] < 0.2


def test_ranges_of_clumped_ids_are_even(spark):
    ids = [None] * 9 + [-2**62, 2**62] + list(range(5000, 5400)) + [10**12 + 7 * n for n in range(90)]
    rows = spark.createDataFrame([(n,) for n in ids], "id bigint")
    starts = range_starts(rows, "id", F.lit(1), 40)
    found = rows.groupBy(range_of(F.col("id"), starts).alias("at")).agg(
        F.count(F.lit(1)).alias("n"), F.min("id"), F.max("id")).orderBy("at").collect()
    assert found[0][0] == 0 and found[0].n == 9 and all(r.n <= 40 for r in found)
    assert all(a[3] < b[2] for a, b in zip(found[1:], found[2:])) and len(starts) < 100
    repeated = rows.filter("id = 5000").unionAll(rows.filter("id = 5000"))
    assert range_starts(repeated, "id", F.lit(1), 1) == [5000]
    assert range_starts(rows.limit(0), "id", F.lit(1), 1) == [0]


def test_sketches_notice_order_and_repeats(spark):
    line = text_of(1, 2, 3, 4, 5, 6, 7, 8)
    moved = text_of(5, 6, 7, 8, 1, 2, 3, 4)
    texts = [line, line, line + " tail", moved, text_of(50, 51, 52), None, "", "one",
             "go " * 3000, "go " * 3001]
    made = edit_sketch.with_sketch(
        spark.createDataFrame(list(enumerate(texts)), "id int, text string"), "text", "sketch")
    sketch = {r.id: r.sketch for r in made.collect()}
    # Each pair of a bucket is one of the text's numbered runs, so no more than runs.
    assert all(len(sketch[n]) <= min(32, len(plain_sketch(texts[n]))) for n in sketch)
    assert sketch[0] == sketch[1] and sketch[5] == sketch[6] == [] and len(sketch[7]) == 1

    def near(a, b):
        return len(set(sketch[a]) & set(sketch[b])) / max(len(sketch[a]), len(sketch[b]))
    assert near(0, 2) > 0.8 > near(0, 3) > near(0, 4) == 0
    assert near(8, 9) > 0.8 and len(sketch[8]) == 32
    pairs = made.filter("id in (0, 5)").select(edit_sketch.likeness(F.col("sketch"), F.col("sketch")))
    assert [r[0] for r in pairs.collect()] == [1.0, 1.0]
