"""Corpus operators on small made-up rows, against brute force, round trips or held-out rows."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from paneflow.llm import chat, curriculum, fingerprints, language, near_duplicates, packing, shingles, toxicity
from paneflow.llm import url_filter, vectors, warc

DOCS = "doc_id long, text string, id string, slot int, n string"


def words(seed, n, vocabulary=400):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def brute_groups(rows, similarity=0.75):
    sets = {}
    for i, text, *_ in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        width = min(5, len(found))
        sets[i] = {tuple(found[j : j + width]) for j in range(len(found) - width + 1)} if width else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(sets, 2):
            same = len(sets[a] & sets[b])
            if sets[a] and sets[b] and same >= similarity * len(sets[a] | sets[b]) and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_equal_brute_force(spark):
    rows, key = [], 0
    for seed, size in enumerate([3, 5, 8, 20, 40, 80, 200, 700]):
        base = words(seed, size)
        for copy in range(9):  # ever more edits, around the threshold
            text = list(base)
            for at in random.Random(copy).sample(range(size), min(size, copy * size // 150 + copy % 2)):
                text[at] = f"edit{copy}"
            rows.append((key, " ".join(text).upper() if copy == 3 else "\n".join(text), "x", 1, "y"))
            key += 1
    rows += [(key, None, None, None, None), (key + 1, "", "", 0, ""), (key + 2, " \t ", "", 0, ""), (key + 3, "one", "", 0, ""), (key + 4, "ONE", "", 0, "")]
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == brute_groups(rows)


def test_near_duplicates_empty_table(spark):
    assert near_duplicates.near_duplicate_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_signatures_of_linked_sets_meet():
    rng = np.random.default_rng(1)
    for size in (4, 33, 63, 64, 90, 1000):
        for _ in range(20):
            base = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
            other = np.unique(np.r_[base[int(0.2 * size) :], rng.integers(0, 2**63, int(0.06 * size)).astype(np.uint64)])
            shared = len(np.intersect1d(base, other))
            if shared >= 0.75 * (len(base) + len(other) - shared):
                lists = [{x for _, _, s in near_duplicates.signatures(f, 0.75) for x in s.tolist()} for f in (base, other)]
                assert lists[0] & lists[1]


def test_shingles_of_odd_texts():
    sets = shingles.shingle_sets(["a b c d e f", None, "", "a b", "A  B", "é é é é é é é"])
    assert [len(s) for s in sets] == [2, 0, 0, 1, 1, 1]
    assert sets[3] == sets[4]


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(0, 0.2, 6)]) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(40)]  # ties
    rows += [(900, None), (901, [1.0, None] * 3), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "id long, embedding array<double>")
    table = table.select("id", vectors.whole_numbers(F.col("embedding")).alias("vector"))
    got = {}
    for r in vectors.top_inner_products(table, table.where("id % 10 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v in rows[:340]}
    for q in range(0, 340, 10):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        assert got.pop(q) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert not got
    assert vectors.top_inner_products(table.limit(0), table.limit(0)).count() == 0


def test_repeated_and_empty_vectors(spark):
    rows = [(i, [i, 1]) for i in range(1, 9)]
    table = spark.createDataFrame([*rows, rows[6], (20, []), (21, [])], "id long, vector array<long>")
    queries = table.where("id in (1, 20)").union(table.where("id = 1"))
    got = vectors.top_inner_products(table, queries).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(1, n + 1, i, i + 1) for n, i in enumerate([8, 7, 6, 5, 4])]


def test_repeated_queries_are_not_broadcast(spark):
    table = spark.range(1, 9).selectExpr("id", "array(id, 1L) as vector")
    got = vectors.top_inner_products(table, table)
    assert got.count() == 40
    got.collect()
    assert "BroadcastExchange" not in got._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("top", [1, 127, 128, 2**15, 2**31, 2**62])
def test_packed_vectors_keep_their_numbers(top):
    table = np.array([[top, -top], [0, 1], [-top - 1, 5]])
    assert (vectors._unpacked(vectors._packed(table), 3, 2) == table).all()


PAGES = "page_id long, url string, payload binary, digest string"


def test_archives_round_trip(spark, scratch):
    rows = [(1, "http://a/", b"x" * 9), (2, None, None), (3, "http://b/\r\n", b"x" * 9), (4, "c", b""), (5, "d", b"\r\n\r\n" * 5), (6, "e", bytes(range(256)) * 3000)]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], PAGES).drop("digest")
    pages = pages.withColumn("payload", F.coalesce("payload", F.lit(b"")))
    warc.write_archives(warc.with_revisits(pages), scratch)
    records = warc.read_archives(spark, scratch)
    number = warc.page_number
    got = {r.id: (r.type, r.of, bytes(r.payload) if r.payload is not None else None, r.payload_length) for r in records.select("*", number(F.col("record_id")).alias("id"), number(F.col("refers_to")).alias("of")).collect()}
    assert got == {
        1: ("response", None, b"x" * 9, 9), 2: ("response", None, b"", 0), 3: ("revisit", 1, None, 9),
        4: ("revisit", 2, None, 0), 5: ("response", None, rows[4][2], 20), 6: ("response", None, rows[5][2], 768000),
    }
    assert records.where("type = 'revisit'").count() == 2
    headers = warc.read_archives(spark, scratch, "record_id string, type string")
    assert headers.where("type in ('response')").count() == 4


def test_filtered_records_are_not_unpacked(tmp_path):
    rows = [{"type": t, "record_id": f"<{i}>", "payload": random.Random(i).randbytes(300_000)} for i, t in enumerate(["response", "other", "response"])]
    path = tmp_path / "a.warc.gz"
    path.write_bytes(b"".join(warc.gzip_member(warc.record(r)) for r in rows))

    class Counted:
        def __init__(self):
            self.file, self.bytes = path.open("rb"), 0

        def seek(self, at):
            self.file.seek(at)

        def read(self, n):
            data = self.file.read(n)
            self.bytes += len(data)
            return data

    size = path.stat().st_size
    some = Counted()
    assert list(warc.read_records(some, size, ["record_id"], {"type": {"other"}})) == [("<1>",)]
    assert some.bytes <= 3 * 4096 < size


def test_fingerprints_follow_the_text(spark):
    base = " ".join(words(5, 600))
    texts = [base, base, "shift " + base, base[: len(base) * 3 // 4] + " ".join(words(9, 150)), " ".join(words(6, 600)), "", None, "a", "aaaaaaaaaa" * 50]
    rows = spark.createDataFrame([(i, base, t) for i, t in enumerate(texts)], "id long, base string, text string")
    rows = rows.select("id", fingerprints.fingerprint("base").alias("a"), fingerprints.fingerprint("text").alias("b"))
    got = [r.near for r in rows.select("id", fingerprints.likeness("a", "b").alias("near")).orderBy("id").collect()]
    assert got[0] == got[1] == 1 and got[2] > 0.85 and 0.35 < got[3] < 0.85 and got[4] < 0.25 and got[5] == got[6] == 0


def test_fingerprint_does_not_depend_on_other_texts():
    text = "the quick brown fox jumps over a lazy dog and runs from the big bad wolf into the dark forest"
    alone, beside = fingerprints.fingerprints([text])[0], fingerprints.fingerprints([text, "hello"])[0]
    assert (alone == beside).all()


def test_mix_meets_targets_and_caps(spark):
    rows = [(i, s, n) for i, (s, n) in enumerate([("a", 10)] * 3 + [("b", 100)] * 20 + [("c", 7)] * 90 + [(None, 50)] * 9 + [("d", 0), ("d", None)])]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = curriculum.mix_sources(docs, F.col("size")).select("document.*", "source_size", "target", "copies").toPandas()
    assert len(got) == len(rows)
    got["taken"] = [sum(c.words for c in x) for x in got.copies]
    assert (got.taken <= 3 * got["size"].fillna(0)).all()
    by = got.groupby("source", dropna=False).agg(source_size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (abs(by.taken - by.target) <= 1).all() and (by.target <= 3 * by.source_size).all()
    assert abs(by.target.sum() - by.source_size.sum()) < 1
    assert by.target["a"] == 90  # weight 5 of a small source ends at three times its size
    times = [c.position for x in got.copies for c in x]
    assert min(times) >= 0 and max(times) <= 1
    assert curriculum.mix_sources(docs.limit(0), F.col("size")).count() == 0


def test_positions_follow_the_schedule(spark):
    docs = spark.createDataFrame([(i, "s", 1) for i in range(4000)], "doc_id long, source string, size long")
    plan = spark.createDataFrame([("s", [(0.0, 0.0), (1.0, 2.0)])], "source string, knots array<struct<time double, weight double>>")
    mixed = curriculum.mix_sources(docs, F.col("size"), plan)
    early = mixed.where(F.col("copies")[0]["position"] < 0.5).count()
    assert abs(early - 1000) <= 2  # a quarter of the area lies in the first half


def test_packing_keeps_every_token(spark, tmp_path):
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocabulary = {f"w{i}": i + 2 for i in range(400)} | {"[UNK]": 0}
    tokenizer = Tokenizer(models.WordLevel(vocabulary, "[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    path = str(tmp_path / "words.json")
    tokenizer.save(path)
    rows = [(i, " ".join(words(i, n))) for i, n in enumerate([0, 1, 5, 70, 300, 64, 63, *[9] * 40])] + [(99, None), (5, "w1 w1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("prompt", F.lit("w3 w4"))
    limits = (64, 6, 50)
    pieces = packing.pack_examples(docs.coalesce(1), path, prompt_column="prompt", limits=limits).toPandas()
    ids = [b"".join(g.sort_values("start").ids) for _, g in pieces[pieces.id != 5].groupby("id")]
    want = [np.array([5, 6, *(vocabulary[w] for w in (t or "").split()), 1], "<u4").tobytes() for i, t in rows if i != 5]
    assert sorted(ids) == sorted(want)
    for _, g in pieces.sort_values("offset").groupby("sequence_id"):
        assert g.length.sum() <= 64 and len(g) <= 6 and g.loss_tokens.sum() <= 50
        assert (g.offset == g.length.cumsum() - g.length).all()


def test_language_on_held_out_text(spark):
    # Made-up languages: words of different syllables.
    syllables = {"xa": ["ka", "to", "mi"], "yo": ["shu", "ren", "ol"], "zé": ["é", "pf", "ung"]}

    def text(lang, seed):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30))

    rows = [(i, text(lang, i), lang) for i, lang in enumerate(list(syllables) * 20)]
    rows += [(100, None, "xa"), (101, "12 !?", "xa"), (102, "", None), (103, text("yo", 7) * 300, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.language_of(spark, language.learn_from_documents(docs))
    got = {r.doc_id: r.found for r in docs.select("doc_id", found("text").alias("found")).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[:60])
    assert [got[i].lang_pred for i in (100, 101, 102, 103)] == ["und", "und", "und", "yo"]
    assert all(0 <= x.score <= 1 for x in got.values())
    nothing = language.language_of(spark, language.learn_from_documents(docs.limit(0)))
    assert docs.select(nothing("text")["lang_pred"].alias("p")).distinct().first().p == "und"


def test_suffix_automaton_knows_all_substrings():
    sample = np.array([1, 2, 1, 1, 2, 3, 1, 2])
    table = language.suffix_automaton(sample, 4)

    def known(part):
        state = 0
        for c in part:
            state = table[state, c]
            if state < 0:
                return False
        return True

    inside = {tuple(sample[i:j]) for i in range(8) for j in range(i + 1, 9)}
    for n in range(1, 5):
        for part in itertools.product(range(1, 4), repeat=n):
            assert known(part) == (part in inside)


def test_chain_on_held_out_text(spark):
    # Made-up insults mark two categories; the second only comes with the first.
    rng, rows = random.Random(2), []
    for i in range(900):
        rude, threat = i % 3 == 0, i % 6 == 0
        text = words(i, 60) + ["grobbel" + rng.choice("abcde")] * rude + ["zlonk" + rng.choice("abcde")] * threat
        rng.shuffle(text)
        rows.append((i, " ".join(text), int(rude), int(threat) if i % 50 else None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, rude int, threat int")
    labels = docs.where("doc_id % 2 = 0 or doc_id % 3 = 1").select("doc_id", "rude", "threat")
    score = toxicity.scorer(spark, toxicity.learn_chain(docs, labels, ["rude", "threat"]))
    got = docs.join(labels, "doc_id", "left_anti").select("rude", "threat", score("text").alias("s")).collect()
    assert all((r.s.rude >= 0.5) == r.rude for r in got)
    clean = spark.createDataFrame([(None,), ("",), ("grobbela " * 30000,)], "text string").select(score("text")["rude"].alias("p")).collect()
    assert [r.p >= 0.5 for r in clean] == [False, False, True]
    nothing = toxicity.scorer(spark, toxicity.learn_chain(docs, labels.limit(0), ["rude", "threat"]))
    assert docs.select(nothing("text")["rude"].alias("p")).distinct().first().p == 0.5


def test_text_without_spaces_is_seen_whole():
    # Made-up text in scripts without spaces, with a long word, and mixed with Latin.
    mixed = "我们都用telephone打电话给朋友"
    for text, part in [("今天天气很好我们去公园散步吧", "公园"), ("วันนี้อากาศดีมาก", "ดี"), ("ж" * 20 + "щук", "щук"), (mixed, "teleph"), (mixed, "朋友")]:
        owner, found = toxicity.beginnings(["before", text, "after"])
        six_bytes = toxicity.beginnings([part])[1][2]
        assert six_bytes in found[owner == 1] and set(owner) == {0, 1, 2}
    owner, found = toxicity.beginnings(["élève créée Straße"])
    assert len(found) == 4 * 3


def test_url_rules(spark):
    urls = ["http://Example.COM/en/x", "http://www.example.com/en/1?q", "http://a.net/es/", "https://net/fr/#t", "http://notexample.com/en/", "http://a.org/en/", "no scheme", None, "x://", "http://b.com", "http://b.com/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("clash"))
    got = {r.id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, url_filter.RULES).collect()}
    assert [got[i] for i in range(11)] == [
        ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"),
        ("com/", "allow"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow"), ("com/", "allow"),
    ]
    assert url_filter.judge_urls(pages.limit(0), url_filter.RULES).count() == 0
    assert url_filter.judge_urls(pages, []).where("rule is not null").count() == 0


def test_cascade_is_exact(spark):
    universe = spark.range(50_000).select(F.xxhash64("id").alias("key"))
    cascade = url_filter.Cascade(spark.range(0, 50_000, 97).select(F.xxhash64("id").alias("key")), universe)
    assert len(cascade.levels) > 1
    keys = np.array([r.key for r in universe.collect()], np.int64)
    assert cascade.holds(keys).sum() == len(range(0, 50_000, 97))


def test_chat_round_trip(spark):
    # Made-up turns, some with the template's own control strings.
    marks = "</s>[INST] ok [/INST]"
    talks = {
        1: [("user", "hi"), ("assistant", "yo"), ("user", "a\nb\\"), ("assistant", "")],
        2: [("system", marks), ("user", marks), ("assistant", marks), ("user", "</s\\> <s> [INST\\\\]")],
        3: [("user", None)],
        4: [("assistant", "x"), ("assistant", "y"), (None, "z")],
    }
    rows = [(c, i, r, t) for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    table = spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string")
    examples = chat.reply_examples(table)
    got = {r.conv_id: r for r in chat.conversation_digests(examples).collect()}
    for c, turns in talks.items():
        loss = "".join(t or "" for r, t in turns if r == "assistant")
        whole = "".join(f"{r or ''}\n{t or ''}\n" for r, t in turns)
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert (got[c].n_turns, got[c].turns_sha256) == (len(turns), digest(whole))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(loss), digest(loss))
    first = examples.where("conversation = 1 and example = 1").first()
    assert first.text == "[INST]user\nhi[/INST]yo</s>" and first.text[first.loss_start :][: first.loss_length] == "yo"
    assert chat.reply_examples(table.limit(0)).count() == 0


@pytest.mark.parametrize("column", ["text", "source", "lang", "doc_id"])
def test_pipeline_stages_take_nulls(spark, scratch, column):
    import corpus_pipeline

    rows = [(i, " ".join(words(i, 40)), "en", f"s{i % 3}", 1) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.withColumn(column, F.when(F.col("doc_id") % 7 > 0, F.col(column)))
    spark.createDataFrame([(i, 1, int(i % 9 == 0)) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        columns = docs.columns
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        assert docs.columns == columns and docs.count() > 0


def test_pipeline_packs_in_the_order_of_training(spark, tmp_path, monkeypatch):
    from tokenizers import Tokenizer, models, pre_tokenizers

    import corpus_pipeline

    tokenizer = Tokenizer(models.WordLevel({f"w{i}": i + 2 for i in range(400)} | {"[UNK]": 0}, "[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / packing.TOKENIZER))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    # Later files are larger, and the largest are read first.
    rows = [(i, " ".join(words(i, 100 + i // 10))) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.repartitionByRange(8, "doc_id").sortWithinPartitions("doc_id").write.parquet(str(tmp_path / "mixed"))
    mixed = spark.read.parquet(str(tmp_path / "mixed"))
    assert len(mixed.inputFiles()) == 8
    assert [r.doc_id for r in mixed.select("doc_id").collect()] != list(range(4000))
    assert [r.doc_id for r in corpus_pipeline.in_written_order(mixed).collect()] == list(range(4000))
    packed = corpus_pipeline.pack(spark, mixed, "").select("id", "sequence_id").toPandas()
    quarters = np.array_split(packed.sort_values("sequence_id", kind="stable").id.to_numpy(), 4)
    assert [int(part.mean() // 1000) for part in quarters] == [0, 1, 2, 3]


def test_pipeline_keeps_one_row_of_each_group(spark):
    import corpus_pipeline

    texts = [" ".join(words(i, 40)) for i in range(4)]
    rows = [(7, texts[0]), (7, texts[0]), (None, texts[1]), (None, texts[1]), (9, texts[2]), (None, texts[2]), (3, texts[2]), (5, texts[3]), (6, None), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([rows[0], rows[2], (3, texts[2]), rows[7], rows[8], rows[9]], key=str)
