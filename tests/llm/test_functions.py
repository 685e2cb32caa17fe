"""The operators' inner functions against plain definitions, on small made-up inputs."""

from __future__ import annotations

import itertools
import math
import os
import random
import time
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash

from loadscope.llm import contamination, host_quality, near_copies, personal_data, repeated_text, sharding, toxicity
from loadscope.llm.columns import fold
from loadscope.llm.main_text import Page
from loadscope.llm.piece_encoding import PieceEncoder, default_model

ODD_TEXTS = ["", " ", "\n\n", "a", "the the the", "  x  y ", "é漢😀▁ ▁", "a\tb\r\nc\x00", "word " * 300, "x" * 3000]


def test_fold_hashes_every_run():
    values = np.arange(1, 30, dtype=np.uint64) ** np.uint64(9)
    for width in (1, 3, 8, 29, 30):
        want = [sum(int(v) * 7 ** (width - 1 - k) for k, v in enumerate(values[i:i + width])) % 2 ** 64
                for i in range(len(values) - width + 1)]
        assert fold(values, width, 7).tolist() == want


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a piece model")
def test_encoder_equals_the_library():
    ours, library = PieceEncoder(default_model()), sentencepiece.SentencePieceProcessor(model_file=default_model())
    r = random.Random(1)
    made_up = ["".join(r.choice("ab  ▁\n\té€漢😀ththeionre1.-\0") for _ in range(r.randrange(60))) for _ in range(2000)]
    for text in ODD_TEXTS + made_up:
        ids = ours.encode(text).tolist()
        assert ids == library.encode(text, add_eos=True)
        assert ours.decode(ids) == library.decode(ids)


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The cat sat on THE mat and the cat sat"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert near_copies.fingerprint(text) == want
    assert near_copies.fingerprint("Two words") == xxhash.xxh64_intdigest("two words", 42)
    assert near_copies.fingerprint(" \n") == 0


def test_long_matches_equal_brute_force():
    r = np.random.default_rng(2)
    for _ in range(40):
        length, groups, texts = int(r.integers(2, 9)), [], []
        for g in range(r.integers(1, 4)):
            for _ in range(r.integers(1, 6)):
                groups.append(g)
                texts.append(np.concatenate([r.integers(0, 3, r.integers(1, 14)), [256], r.integers(0, 3, r.integers(1, 14))]))
        strings = [(g if 256 in t[i:i + length] else -1, *t[i:i + length]) if i + length <= len(t) else None
                   for g, t in zip(groups, texts) for i in range(len(t) + 1)]
        often = Counter(s for s in strings if s)
        assert repeated_text.matches(np.array(groups), texts, length).tolist() == [often[s] > 1 if s else False for s in strings]


def test_jump_moves_documents_to_the_new_shard_only():
    keys = np.random.default_rng(1).integers(0, 2 ** 63, 20_000).astype(np.uint64)
    before, after = sharding.jump(keys, 40), sharding.jump(keys, 41)
    moved = before != after
    assert set(after[moved]) == {40}
    assert 0.015 < moved.mean() < 0.035
    assert np.bincount(before, minlength=40).min() > 350


def test_measures_of_a_text():
    # Words, their characters, symbols, repeated lines and repeated words of a made-up text.
    assert host_quality.measure("a b #\na b #\n\n\nc") == (7, 7, 2, 1, 0)
    assert host_quality.measure("one two three four five six seven eight " * 2)[4] == 16
    assert host_quality.measure("") == (0, 0, 0, 0, 0)


def test_fixed_formats():
    # The addresses and numbers are made up for this test.
    text = "a@b.c@d.e x.y@mail.example.com 1.2.3.4.5.6.7.8 300.1.1.1 no 4111 1111 1111 1111, +1 (702) 555-0742 no 4111111111111112"
    found = [(kind, text[a:b]) for kind, a, b in personal_data.base_spans(text)]
    assert found == [("email", "a@b.c"), ("email", "x.y@mail.example.com"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"),
                     ("card", "4111 1111 1111 1111"), ("phone", "+1 (702) 555-0742")]
    assert personal_data.redact("to a@b.c now", [("email", 3, 8)]) == "to [EMAIL] now"


def test_long_secrets_are_proposed_whole():
    # The tokens are made up for this test.
    part = "aB3dE5gH7j" * 30
    for token in (part, f"{part[:36]}.{part}.{part[:43]}"):
        assert ("secret", 7, 7 + len(token)) in personal_data.proposed(f"token: {token} end")


def test_edited_passages_are_found():
    r = random.Random(3)
    passage = " ".join("".join(r.choice("aeiouthnrs") for _ in range(r.randint(2, 8))) for _ in range(40))
    index = contamination.indexed([passage, "short"])
    edited = passage[:50] + "X" + passage[52:120] + passage[122:]
    texts = ["", "before " + passage.upper() + " after", "so " + edited, passage[:len(passage) // 2]]
    assert contamination.search(texts, index) == {(1, 0): 0, (2, 0): 4}


def fewest_edits(passage, text):
    """Edits between a passage and any part of a text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(passage, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_found_passages_equal_full_alignment(monkeypatch):
    monkeypatch.setattr(contamination, "SLICE_SHARED", 50)
    r = random.Random(7)
    letters = lambda n: "".join(r.choice("abcdefgh") for _ in range(n))
    opening = letters(30)
    passages = [letters(n) for n in (12, 17, 20, 23, 24, 34, 35, 50, 90)] + [opening + letters(n) for n in (20, 40, 60)]
    texts = []
    for passage in passages * 4:
        text = list(passage)
        for _ in range(r.randrange(5)):
            text[r.randrange(len(text))] = r.choice(["", "x", letters(1) + "x"])
        texts.append(letters(r.randrange(30)) + "".join(text) + letters(r.randrange(30)) + opening * r.randrange(2))
    want = {(n, i): cost for n, text in enumerate(texts) for i, passage in enumerate(passages)
            if (cost := fewest_edits(passage, text)) <= int(contamination.EDIT_RATE * len(passage))}
    assert contamination.search(texts, contamination.indexed(passages)) == want
    assert len(want) > 20


def test_short_passages_stand_as_whole_words():
    index = contamination.indexed(["a", "yes", "on time", "", None])
    assert contamination.search(["Yes, a test", "eyes on  timer", "On\ntime"], index) == {(0, 0): 0, (0, 1): 0, (2, 2): 0}


def test_a_phrase_that_many_passages_share_is_searched_in_bounded_time():
    r = random.Random(8)
    words = lambda n: " ".join("".join(r.choice("aeiouthnrs") for _ in range(5)) for _ in range(n))
    opening = words(8)
    passages = [f"{opening} {words(12)}" for _ in range(10_000)]
    texts = [f"{words(20)} {opening} {words(20)}" for _ in range(20)] + [passages[5][:60] + "x" + passages[5][61:]]
    started = time.perf_counter()
    assert contamination.search(texts, contamination.indexed(passages)) == {(20, 5): 1}
    assert time.perf_counter() - started < 60


def test_page_keeps_blocks_in_order():
    page = Page("<nav><a href=/x>Menu</a></nav><article><h1>A &amp; B</h1><p><b>one\n two<br><p>three<script>var t='</p>'</script>")
    assert [t for _, t in page.blocks] == ["Menu", "A & B", "one two", "three"]
    chance = np.array([0.9, 0.1, 0.9, 0.9, 0.9, 0.4])[:len(page.tag)]
    keep = page.kept(chance)
    assert not keep[1] and all(keep[page.parent[i]] or not keep[i] for i in range(1, len(keep)))


def test_page_keeps_formulas_and_text_after_open_elements():
    blocks = lambda html: [text for _, text in Page(html).blocks]
    formula = "<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation encoding='tex'>x=2</annotation></math>"
    assert blocks(f"<p>So {formula} holds.</p>") == ["So x=2 holds."]
    assert blocks("<p>a</p><svg><path d='M0'><text>icon</text><p>b</p><svg><g/></svg><p>c</p>") == ["a", "b", "c"]
    assert blocks("<div><svg><foreignObject><p>x</p></foreignObject><text>y</text></svg>b</div>") == ["b"]
    assert blocks("<p>a</p><canvas><div>b</div><canvas>x</canvas><p>c</p>") == ["a", "b", "c"]
    assert blocks("<p>a</p><script>x<p>b</p>") == ["a"]


def test_stray_quotes_do_not_swallow_text():
    blocks = lambda html: [text for _, text in Page(html).blocks]
    assert blocks('<p title="5" tall">First</p><p title="6" tall">Second</p>') == ["First", "Second"]
    assert blocks("<p a = 'x > y' b=\">\" c=d'e>one</p><p =\"x\">two</p><p a=>three</p><p a=\"b\"c='d'/>four<p it's>five") == [
        "one", "two", "three", "four", "five"]
    started = time.perf_counter()
    assert len(blocks('<p a" b>x</p>' * 10_000 + "<a " * 100_000)) == 10_000
    assert len(blocks("<p a='x\">y</p>" * 10_000 + '<p "=">' * 10_000)) > 0
    assert time.perf_counter() - started < 10


def letter_model():
    r = np.random.default_rng(4)
    return np.log(r.dirichlet(np.ones(toxicity.SIZE) / 4, toxicity.SIZE ** (toxicity.ORDER - 1)) + 1e-9).astype(np.float32)


def test_restored_words_are_the_likeliest_of_all_readings():
    model = letter_model()
    for span in ("sn0rb1t", "1d10t", "s t u p 1 d", "a a b b", "$$|||*x", "6l4h*", "o-o-o-p", "débiiile"):
        found = {}
        for ways in itertools.product(*(toxicity.options(*signs) for signs in toxicity.SIGNS.findall(span))):
            state, chance = 0, -sum(cost for *_, cost in ways)
            for i in [i for _, numbers, _ in ways for i in numbers] + [0]:
                chance += float(model[state, i])
                state = state % toxicity.SIZE ** (toxicity.ORDER - 2) * toxicity.SIZE + i
            text = "".join(letters for letters, *_ in ways)
            found[text] = max(chance, found.get(text, -math.inf))
        assert found[toxicity.restored(span, model)] == pytest.approx(max(found.values()))


def test_long_texts_without_spaces_take_time_in_proportion():
    restorer = toxicity.Restorer(letter_model())
    started = time.perf_counter()
    for part in ("1,", "aB3dE5+gH7j", "! ", "a.", "a", "é", "1", "a1,", "!", "ab"):
        for end in ("", "1", " x", "ab"):
            restorer.text(part * (200_000 // len(part)) + end)
    assert time.perf_counter() - started < 60
