"""The text operators on small tables with null, empty, long and repeated texts, and with clashing column names."""

from __future__ import annotations

import math
import random
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loadscope.llm import (contamination, host_quality, language_model, main_text, near_copies, personal_data,
                           piece_encoding, repeated_text, sharding, toxicity)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, quality string, row int"
PROSE = " ".join(f"word{i * i % 997}" for i in range(300))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", " \n ", PROSE, PROSE, PROSE + " end", "x" * 5000, "short text", "short text", "a b " * 200]
    rows = [(i, t, None, None if i % 3 == 0 else "host", None, "mine", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, PROSE, None, None, None, None, None)], SCHEMA)


def operators(spark):
    benchmark = spark.createDataFrame([(1, PROSE[100:400]), (2, None), (3, "")], "item_id int, text string")
    labels = spark.createDataFrame([(3, 1), (7, 0), (None, 1)], "doc_id bigint, toxic int")
    return {
        "quality": host_quality.judge_documents,
        "near copies": near_copies.near_copies,
        "leaks": lambda d: contamination.find_passages(d, benchmark),
        "personal data": personal_data.redact_documents,
        "pieces": lambda d: piece_encoding.encode_pieces(d, piece_encoding.default_model()),
        "shards": lambda d: sharding.shard_documents(d, 3),
        "scores": lambda d: language_model.score_texts(d, F.lit(True)),
        "repeats": repeated_text.remove_repeats,
        "toxicity": lambda d: d.select("doc_id", toxicity.toxicity(d, labels).alias("score")),
        "main text": lambda d: d.select(main_text.main_text(spark, F.col("text")).alias("text")),
    }


def test_odd_rows_and_empty_tables(spark, docs):
    for name, apply in operators(spark).items():
        rows = apply(docs).collect()
        assert len(rows) == (docs.count() if name != "leaks" else 5), name
        assert apply(docs.limit(0)).collect() == [], name


def test_near_copies_share_the_smallest_id(docs):
    got = {r.doc_id: r.component_id for r in near_copies.near_copies(docs).collect()}
    assert got[0] == got[1] == got[2] == 0
    assert got[3] == got[4] == got[None] == 3
    assert got[7] == got[8] == 7


def without_repeats(docs, length):
    """What stays of each document, found by counting all of its strings."""
    rows = docs.select("doc_id", "text").collect()
    data = [(r.text or "").encode() for r in rows]
    often = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    want = Counter()
    for row, d in zip(rows, data):
        gone = {i + k for i in range(len(d) - length + 1) if often[d[i:i + length]] > 1 for k in range(length)}
        want[row.doc_id, bytes(b for i, b in enumerate(d) if i not in gone)] += 1
    return want


def test_repeats_equal_brute_force(docs):
    want = without_repeats(docs, 40)
    for group_passages in (2048, 1):
        got = repeated_text.remove_repeats(docs, length=40, span=16, group_passages=group_passages).collect()
        assert Counter((r.doc_id, bytes(r.kept)) for r in got) == want


def test_a_notice_in_many_texts_stays_out_of_the_index(spark, monkeypatch):
    r = random.Random(2)
    other = lambda: "".join(r.choice("abcdefghij ") for _ in range(60))
    notice = other()[:44]
    docs = spark.createDataFrame([(i, other() + notice + other()) for i in range(90)], "doc_id int, text string")
    repeats = repeated_text.repeats

    def small_groups(span):
        def rows(batches):
            batches = list(batches)
            sizes = Counter(key for batch in batches for key in batch.column("key").to_pylist())
            assert max(sizes.values(), default=0) <= 20
            yield from repeats(span)(iter(batches))
        return rows

    monkeypatch.setattr(repeated_text, "repeats", small_groups)
    got = repeated_text.remove_repeats(docs, length=40, span=16, group_passages=20).collect()
    assert Counter((r.doc_id, bytes(r.kept)) for r in got) == without_repeats(docs, 40)
    assert min(r.n_removed for r in got) >= 44


def test_slots_have_no_gaps(docs):
    rows = sharding.shard_documents(docs, 3).collect()
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_hosts_with_mostly_failing_documents_lose_the_rest(spark):
    good = PROSE
    rows = [(i, "spam", "bad") for i in range(60)] + [(100, good, "bad")] + [(200 + i, good + str(i), f"h{i % 5}") for i in range(60)]
    got = host_quality.judge_documents(spark.createDataFrame(rows, "doc_id int, text string, source string"))
    kept = {r.doc_id for r in got.where("quality.kept").collect()}
    assert kept == {200 + i for i in range(60)}


def test_disguised_insults_are_scored(spark):
    # The insult is an invented word; half of the texts carry it, later ones in disguise.
    rows = [(i, " ".join(f"w{chr(97 + (i * k) % 26)}{chr(97 + k)}" for k in range(20)) + (" you snorbit" if i % 2 else " you friend"))
            for i in range(80)]
    tests = [(1000, "such a sn0rb1t really"), (1001, "s n o r b i t"), (1002, "a snooorbit"), (1003, "a kind friend")]
    docs = spark.createDataFrame(rows + tests, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id bigint, toxic int")
    got = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity(docs, labels).alias("s")).collect()}
    assert min(got[i] for i in (1, 1000, 1001, 1002)) > 0.7 > got[1003]


def test_spaced_words_and_accented_letters_are_restored(spark):
    # The insults are invented words.
    texts = ["such a snorbit here", "a drébile and a friend", "what a day", "a snorbit or a drébile"] * 30
    model = toxicity.letter_model(spark.createDataFrame([(t,) for t in texts], "text string"))
    restorer = toxicity.Restorer(model)
    for text, words in {"such a s n o r b i t": "such a snorbit", "s n o r b i t d r é b i l e": "snorbit drébile",
                        "a drébiiile": "a drébile", "dréb1le": "drébile"}.items():
        assert restorer.text(text) == words


def test_every_proven_insult_tells(spark):
    # The insults are invented words.
    r = random.Random(4)
    insults = ["".join(r.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(9)) for _ in range(350)]
    # The last 50 are rarer than the others.
    toxic = insults * 3 + insults[:300] * 3
    rows = [(i, [word], int(word != "friend"), i, i, i) for i, word in enumerate(toxic + ["friend"] * 2000)]
    _, chosen = toxicity.telling_marks(spark.createDataFrame(
        rows, "row bigint, words array<string>, label int, a bigint, b bigint, c bigint"))
    pattern = toxicity.marks_pattern(chosen)
    assert all(map(pattern.search, insults))


def test_different_texts_with_equal_or_no_ids_stay(spark):
    a, b, c, d = (" ".join(f"{x}{i * i % 997}" for i in range(300)) for x in ("one", "two", "six", "ten"))
    docs = spark.createDataFrame([(1, a), (1, b), (None, c), (None, d), (2, a), (1, a), (None, b)], "doc_id bigint, text string")
    got = corpus_pipeline.near_duplicates(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter([(1, a), (1, b), (None, c), (None, d)])


def test_pipeline_stages(spark, docs, tmp_path):
    docs = docs.select("doc_id", "text", "lang", "source", "n_chars")
    spark.createDataFrame([(1, "nothing like any document here")], "item_id int, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns, name
    assert [r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()] in ([3], [None])


def test_the_article_of_a_page_is_kept_whole(spark):
    """Made-up pages with usual and with plain markup; what surrounds the article goes."""
    r = random.Random(5)
    prose = lambda: " ".join(r.choice(PROSE.split()) for _ in range(30)) + "."
    around = ("<nav class=menu><ul><li><a href=/a>Home</a></li><li><a href=/b>News</a></li></ul></nav>",
              "<aside class='sidebar'><h3>Related</h3><ul><li><a href=/c>More</a></li></ul></aside><footer><p>Copyright 2026</p></footer>")
    pages = []
    for i in range(20):
        parts = [prose() for _ in range(2 + i % 4)]
        body = "".join(f'<p title="{k}" tall">{part}</p>' for k, part in enumerate(parts))
        element = ("<article>", "</article>") if i % 2 else ("<div class=content>", "</div>")
        pages.append((i, f"<html><body>{around[0]}{element[0]}<h1>Title {i}</h1>{body}{element[1]}{around[1]}</body></html>",
                      "\n\n".join([f"Title {i}", *parts])))
    df = spark.createDataFrame(pages, "id int, html string, want string")
    got = df.select("want", main_text.main_text(spark, F.col("html")).alias("text")).collect()
    assert [r.text for r in got] == [r.want for r in got]


@pytest.mark.parametrize("block_chars", [1, 60, 1 << 20])
def test_scores_equal_one_walk_from_left_to_right(spark, monkeypatch, block_chars):
    """Also for documents with equal ids and sizes but other words, which fill blocks of their own."""
    monkeypatch.setattr(language_model, "BLOCK_CHARS", block_chars)
    r = random.Random(6)
    rows = [(i % 7, " ".join(r.choice(["aa", "bb", "Cc", "dd", "ee"]) for _ in range(6)), i % 3 != 0) for i in range(60)]
    rows += [(8, None, True), (9, "never seen", False), (None, "aa\tbb", True), rows[0]]
    end = None
    tokens = lambda text: [*(text or "").lower().split(), end]
    read, pairs = Counter(), Counter()
    for _, text, learn in rows:
        if learn:
            words = tokens(text)
            read.update(words)
            pairs.update(zip([end, *words], words))
    total, distinct = sum(read.values()), len(read)
    want = []
    for doc_id, text, _ in rows:
        state, base, score = end, 0.0, 0.0
        for word in tokens(text):
            single = (read[word] + 1) / (total + distinct + 1)
            trust = language_model.TRUST * read[state] / (read[state] + language_model.HALF_TRUST)
            base += math.log10(single)
            score += math.log10(trust * pairs[state, word] / max(read[state], 1) + (1 - trust) * single)
            state = word
        want.append((str(doc_id), len(tokens(text)), sum(read[w] > 0 for w in tokens(text)), total, round(base, 6), round(score, 6)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, learn boolean").repartition(4)
    got = language_model.score_texts(docs, F.col("learn")).collect()
    assert sorted(want) == sorted((str(r.doc_id), *r[1:4], round(r.base_score, 6), round(r.score, 6)) for r in got)


def test_secrets_without_digits_are_judged(spark):
    """The keys are made up for this test; long words, names in code and drawn lines are none."""
    texts = ["the api_key = qWjKzRtYpLmXvBnHgFdSaQeUc end", "Geschwindigkeitsbegrenzung und Donaudampfschifffahrt",
             "=" * 40, "call getDocumentElementByName first", "see /usr/share/documents/archive/letters now"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = docs.orderBy("id").select(personal_data.personal_spans(spark, F.col("text")).alias("s")).collect()
    assert [[s.kind for s in r.s] for r in found] == [["secret"], [], [], [], []]


def test_many_spans_in_one_text_take_time_in_proportion(spark):
    trees, limits = personal_data.train(spark)
    text = "tel (555) 123-4567 or a@b.de " * 8_000
    started = time.perf_counter()
    spans, = personal_data.all_spans([text], trees, limits)
    assert time.perf_counter() - started < 20
    assert len(spans) == 16_000 and all(a[2] <= b[1] for a, b in zip(spans, spans[1:]))


def test_input_columns_named_like_helper_columns_stay(spark, docs):
    named = docs.where("doc_id > 2").withColumns({"row_key": F.lit("mine"), "_row_key": F.lit("mine too")})
    got = corpus_pipeline.near_duplicates(spark, named, "")
    assert got.columns == named.columns
    assert {(r.row_key, r._row_key) for r in got.collect()} == {("mine", "mine too")}
