"""Quality rules, co-trained scores, languages and chat perspectives on small rows; all texts are made up for the tests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shoplens.llm.adaptive_quality import apply_adaptive_rules
from shoplens.llm.co_training import SIZES, exchanged, page_view, score_quality, word_view
from shoplens.llm.language import identify
from shoplens.llm.perspectives import rotate_perspectives
from tests.llm.rows import documents, odd_texts, words


def plain_measures(text):
    text = text or ""
    found = text.encode().split()
    windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.encode().split(b"\n") if x.strip()]
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(found), sum(len(w.decode()) for w in found), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_measures_and_limits(spark):
    texts = [t for t in odd_texts() if len(t or "") < 20_000] + [words(i, 120) for i in range(60)]
    texts.append(" ".join(w + "###" for w in words(99, 120).split()))
    got = {r.doc_id: r for r in apply_adaptive_rules(documents(spark, texts).withColumn("kept", F.lit("clash"))).collect()}
    for i, text in enumerate(texts):
        r, plain = got[i], plain_measures(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain
        assert r.base_failed == (plain[0] < 50 or 100 * plain[4] > 50 * plain[0]) and not (r.kept and r.base_failed)
    assert all(got[i].kept for i in range(len(texts) - 61, len(texts) - 1))
    assert not got[len(texts) - 1].kept and "symbols_per_word" in got[len(texts) - 1].reasons
    assert apply_adaptive_rules(documents(spark, ["a"]).where("false")).count() == 0


def test_limits_lean_on_the_language_as_far_as_a_group_is_small(spark):
    """A third of a source's words are symbols: common there, so it passes once the source is large enough to speak for itself."""
    plain = [(words(i, 60), "en", "web") for i in range(400)]
    marked = [(" ".join(w + "#" * (k % 3 == 0) for k, w in enumerate(words(i, 60).split())), "en", "code") for i in range(1000, 1900)]

    def kept(size):
        rows = [(i, *row) for i, row in enumerate(plain + marked[:size])]
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
        return apply_adaptive_rules(docs).where(f"kept and doc_id >= {len(plain)}").count() / size

    assert kept(5) == 0 and kept(900) == 1


def test_co_training_learns_from_few_labels(spark):
    texts = odd_texts() + [words(i, 80) + " vile" * (i % 3 == 0) for i in range(300)]
    docs, first = documents(spark, texts), len(odd_texts())
    labels = docs.where(f"doc_id >= {first} and doc_id % 2 = 0").select("doc_id", (~F.contains("text", F.lit("vile"))).alias("fine"))
    scores = {r.doc_id: r.score for r in score_quality(docs, labels.union(labels.limit(3)), [F.col("fine")]).collect()}
    unseen = [i for i in range(first, len(texts)) if i % 2]
    right = sum((scores[i] >= 0.5) == ("vile" not in texts[i]) for i in unseen)
    assert len(scores) == len(texts) and right >= 0.95 * len(unseen)
    assert {r.score for r in score_quality(docs, labels.where("false"), [F.col("fine")]).collect()} == {1.0}


def test_words_learn_from_every_document_that_the_page_is_sure_of(spark):
    """Only the page view knows anything: its source tells good from bad, so words get its labels and give none back."""
    rows = [(i, ("fresh", "stale")[i % 2] + " word", "en", ("fine", "poor")[i % 2]) for i in range(5000)]
    rows += [(5000, "given", "en", "fine"), (None, "nameless", "en", "fine"), (5001, None, None, None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(5)
    texts = texts.withColumn("text", F.coalesce("text", F.lit("")).cast("binary"))
    fine, poor = (set(page_view(b"fresh word", "en", source).tolist()) for source in ("fine", "poor"))
    page = np.zeros(SIZES[1] + 1)
    page[list(fine - poor)], page[list(poor - fine)] = 9, -9
    ((words, back),) = exchanged(texts, pa.array([5000]), [[np.zeros(SIZES[0] + 1), page]])
    fresh, stale, word, given, nameless = (words[word_view(w)[0]] for w in (b"fresh", b"stale", b"word", b"given", b"nameless"))
    assert fresh > 5 and stale < -5 and abs(word) < 0.01
    assert abs(given) < 1e-9 < nameless and not back.any()


def test_language_of_held_out_texts(spark):
    letters = {"aa": str.maketrans("abcdefghij", "klmnopqrst"), "bb": str.maketrans("", "")}
    rows = [(i, words(i, 60).translate(letters[lang]), lang) for i in range(120) for lang in [("aa", "bb")[i % 2]]]
    rows += [(500, None, "aa"), (501, "12 !?", "bb"), (502, "", None), (503, words(7, 60), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in identify(docs, F.col("doc_id") < 80).collect()}
    assert all(got[i].lang_pred == ("aa", "bb")[i % 2] and 0 < got[i].score <= 1 for i in range(120))
    assert [got[i].lang_pred for i in (500, 501, 502, 503)] == ["und", "und", "und", "bb"]
    assert {r.lang_pred for r in identify(docs, F.lit(False)).collect()} == {"und"}


def test_every_speaker_gets_the_dialogue(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello"), (1, 2, "bob", "Hello"), (1, 3, None, None), (2, 0, "system", "x")]
    chats = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("speaker", F.lit(1))
    got = {r.speaker: r for r in rotate_perspectives(chats).collect()}
    assert set(got) == {"ann", "bob", "unnamed"} and got["bob"].n_turns == 4
    text = got["bob"].text
    assert "<|system|>\nBe kind." in text and "<|user name=ann|>\nHi" in text and "<|assistant|>\nHello" in text
    assert [text[s.start : s.end] for s in got["bob"].learned] == ["Hello<|end|>\n"]
    assert rotate_perspectives(chats.where("false")).count() == 0
    assert len(rotate_perspectives(chats, part_turns=2).where("speaker = 'ann'").collect()) == 2


def test_parts_of_a_long_dialogue_keep_the_scene_and_join(spark):
    turns = [("system", "Be kind.")] + [(("ann", "bob")[i % 2], f"word {i}") for i in range(9)]
    rows = [(c, first + i * step, *t) for c, first, step in ((1, 0, 1), (2, 254, 1), (3, 10**12, 999)) for i, t in enumerate(turns)]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole = {(r.conv_id, r.speaker): r.text for r in rotate_perspectives(chats).collect()}
    assert len(whole) == 6 == rotate_perspectives(chats).count()
    for limits in ({"part_turns": 4}, {"part_chars": 20}):
        parts = sorted(rotate_perspectives(chats, **limits).collect(), key=lambda r: r.offset)
        assert len(parts) > 12 and all(r.text.startswith("<|system|>\nBe kind.") for r in parts)
        assert all(r.text[s.start : s.end].startswith("word") for r in parts for s in r.learned)
        for (conv, speaker), text in whole.items():
            own = [r for r in parts if (r.conv_id, r.speaker) == (conv, speaker)]
            assert "".join(r.text[r.repeated :] for r in own) == text
            assert [r.offset for r in own] == [sum(q.n_turns for q in own[:i]) for i in range(len(own))]
