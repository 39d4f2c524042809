"""Token ids and sequence lengths of packed examples.  Texts are made up for the tests."""

import os
import random
from collections import Counter

import pyarrow as pa

from paneflow.llm import language, packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
#: Ranges of Latin, combining marks, Greek to Hebrew, Arabic, Hindi, Thai, signs, kana, Korean and compatibility forms.
SCRIPTS = [(32, 127), (0xA0, 0x370), (0x370, 0x600), (0x600, 0x700), (0x900, 0xA00), (0xE00, 0xE80), (0x1E00, 0x2190),
           (0x3040, 0x3100), (0xAC00, 0xAC80), (0xF900, 0xFB50), (0xFF00, 0xFF60)]


def test_words_have_the_tokens_of_the_whole_text():
    words, rng = packing._Words(PATH), random.Random(2)
    assert words.by_word
    letters = [chr(c) for low, high in SCRIPTS for c in range(low, high)] + list(" .,") * 200
    texts = ["पेड़, यह.", "İ. İ, I.", "é. é."] + ["".join(rng.choices(letters, k=9)) for _ in range(5000)]
    assert [t for t in texts if words.text(t) != words.encode(t)] == []


def test_plain_words_go_straight_to_the_model(monkeypatch):
    words = packing._Words(PATH)
    plain = ["straße", "Enfermera", "ΣΑΣ", "ἀρχή", "中文", "слово"]
    want = [words.encode(w) for w in plain]
    monkeypatch.setattr(words, "encode", lambda text: b"whole")
    assert [words.text(w) for w in plain] == want
    assert words.text("e\u0301te") == words.text("x2") == b"whole"


def test_short_texts_need_no_padding(spark):
    docs = spark.createDataFrame([(i, "so it") for i in range(5000)], "doc_id long, text string").coalesce(1)
    pieces = packing.pack_examples(docs, PATH).collect()
    lengths, segments = Counter(), Counter()
    tokens = {}
    for p in sorted(pieces, key=lambda p: (p.id, p.start)):
        lengths[p.sequence_id] += p.length
        segments[p.sequence_id] += 1
        assert p.start == tokens.get(p.id, 0) and p.loss_tokens == p.length
        tokens[p.id] = p.start + p.length
    assert set(tokens.values()) == {3} and len(tokens) == 5000
    assert all(n & (n - 1) == 0 for n in lengths.values()) and max(segments.values()) <= packing.SEGMENTS
    assert len(lengths) < 40


def test_no_words_stay_in_memory_after_a_task(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "concat('word ', hex(id)) AS text")
    assert packing.pack_examples(docs, PATH).agg({"length": "sum"}).first()[0] > 8000

    def remembered(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"id": [len(packing._words(PATH))]})

    assert {r.id for r in spark.range(100).mapInArrow(remembered, "id long").collect()} == {0}


def test_numerals_are_in_no_language():
    assert language.letters("½ ² ①") == b"" and language.letters("x²") != b""
