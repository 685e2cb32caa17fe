"""Toxicity of documents, scored on text restored from disguised spellings.

Writers hide words by look-alike digits and signs, by spaces between letters and
by repeated letters.  A disguised word is read as a lattice of the letters that
each sign may stand for; the likeliest path under a character model of the whole
corpus restores it, with word breaks where letters are set apart.  Words and stems that labelled texts prove telling then score
the restored text.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import prod
from unicodedata import normalize
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadscope.llm.columns import pieces, stored, strings

#: The letters that a digit or sign may stand for.
LOOKS_LIKE = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "bg", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "*": "aeiou"}
ORDER = 4
#: Numbers of the letter model: 0 for gaps, 1 to 26 for Latin letters with or without accents, the rest for other letters.
SIZE = 32


@lru_cache(1)
def letter_numbers() -> np.ndarray:
    """Number of each code point in the letter model."""
    out = np.zeros(sys.maxunicode + 1, np.uint8)
    for m in WORDS.finditer("".join(map(chr, range(sys.maxunicode + 1)))):
        for code, c in enumerate(m[0], m.start()):
            plain = ord(normalize("NFD", c.lower())[0]) - 96
            out[code] = plain if 0 < plain < 27 else 27 + code % (SIZE - 27)
    return out


WORDS = re.compile(r"[^\W\d_]+")
#: All letters, as ranges for character classes.
LETTERS = "".join(f"{m[0][0]}-{m[0][-1]}" for m in WORDS.finditer("".join(map(chr, range(sys.maxunicode + 1)))))
SMOOTHING = 5.0

#: Disguises, each after what a text needs for it: look-alike signs within words, letters set apart one by one, and
#: letters repeated three times or more.
#: Each pattern looks at a stretch without gaps once, so time grows in proportion to the text.
DISGUISES = (
    (re.compile(r"[0-9@$!|+*]"), re.compile(
        rf"(?<![^\s(\"'.,;:])(?:[{LETTERS}]++[0-9@$!|+*]|[0-9@$!|+]++[{LETTERS}])"
        rf"[{LETTERS}0-9@$!|+*]+(?<![!|+*])(?![^\s)\"'.,;:!?])")),
    (re.compile(r"."), re.compile(rf"(?<![\w@$])(?:[{LETTERS}0-9@$!][ ._*-]){{2,}}+[{LETTERS}0-9@$!]?+")),
    (re.compile(r"([^\W\d_])\1\1"), re.compile(r"(?<!\w)(?=[^\W\d_]++(?!\w))[^\W\d_]*?([^\W\d_])\1\1[^\W\d_]*+")),
)
#: The part of letters set apart that may be a word: it ends in a letter or digit, and not within another word.
APART = re.compile(rf"(?:[{LETTERS}0-9@$!][ ._*-]){{2,}}[{LETTERS}0-9@$](?![\w@$])")
#: A sign, its repetitions and whether letters are set apart after it.
SIGNS = re.compile(r"([^ ._-])((?:[ ._-]?\1)*)([ ._-]?)")
STEM_LETTERS = range(3, 9)
#: Log odds against one letter behind several equal ones that are set apart.
MERGED = 6.0

LABELLED_ROWS = 8_000
LEAST_DOCUMENTS = 3
#: Log odds beyond which no word of a large vocabulary comes by chance.
CERTAIN = 20.0
THRESHOLD = 0.7


def letter_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of runs of ORDER letters; anything else counts as a gap between words."""
    number = letter_numbers()
    total = np.zeros(SIZE ** ORDER, np.int64)
    for batch in batches:
        texts = list(strings(batch.column(0)))
        for first, last in pieces(texts, 1 << 20):
            x = number[np.frombuffer(f" {' '.join(texts[first:last])} ".encode("utf-32-le", "surrogatepass"), np.uint32)]
            run = np.zeros(max(len(x) - ORDER + 1, 0), np.int64)
            for k in range(ORDER):
                run = run * SIZE + x[k:k + len(run)]
            total += np.bincount(run, minlength=len(total))
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["run", "n"])


def letter_model(texts: DataFrame) -> np.ndarray:
    """Log probability of each letter after each ORDER - 1 before it, from every text; its size is fixed."""
    rows = texts.mapInArrow(letter_counts, "run bigint, n bigint").groupBy("run").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(SIZE ** ORDER)
    counts[rows["run"].to_numpy(np.int64)] = rows["n"].to_numpy(float)
    counts = counts.reshape((SIZE,) * ORDER)
    p = np.full(SIZE, 1 / SIZE)
    for before in range(ORDER):
        n = counts.sum(axis=tuple(range(ORDER - 1 - before)))
        p = (n + SMOOTHING * p) / (n.sum(axis=-1, keepdims=True) + SMOOTHING)
    return np.log(p).reshape(-1, SIZE).astype(np.float32)


def readings(sign: str, more: str, apart: str) -> list[str]:
    """What a sign with its repetitions may stand for: one letter or two, with word breaks only where the text has gaps."""
    out = []
    for c in LOOKS_LIKE.get(sign, sign):
        out += [c, c + c] if more else [c]
        if more.strip(sign):
            out += [f"{c} {c}", f"{c + c} {c}", f"{c} {c + c}"][:1 if more.count(sign) == 1 else 3]
    return out + [letters + " " for letters in out] if apart else out


@lru_cache(1 << 16)
def options(sign: str, more: str, apart: str) -> list[tuple[str, list[int], float]]:
    """Readings of a sign, their numbers in the letter model, and the log odds against each."""
    number = letter_numbers()
    twice_apart = bool(more.strip(sign))
    return [(letters, [int(number[ord(c)]) for c in letters], MERGED if twice_apart and len(letters.strip()) == 1 else 0.0)
            for letters in readings(sign, more, apart)]


def restored(span: str, model: np.ndarray) -> str:
    """The likeliest plain words behind a disguised stretch."""
    tail = SIZE ** (ORDER - 2)
    chances = memoryview(model.reshape(-1))
    # Each path keeps its last letters and the path before them.
    paths: dict[int, tuple[float, tuple]] = {0: (0.0, ())}
    for m in SIGNS.finditer(span):
        # Only whether a sign comes again, once or more often, and with gaps or without, makes a difference.
        sign, more = m[1], m[2]
        ways = options(sign, more if len(more) < 3 else sign * 2 if not more.strip(sign) else f" {sign}" * min(more.count(sign), 2), m[3])
        new: dict[int, tuple[float, tuple]] = {}
        for state, (chance, path) in paths.items():
            for letters, numbers, cost in ways:
                at, p = state, chance - cost
                for i in numbers:
                    p += chances[at * SIZE + i]
                    at = at % tail * SIZE + i
                if at not in new or new[at][0] < p:
                    new[at] = p, (letters, path)
        paths = new
    path = max((p + float(model[state, 0]), state, path) for state, (p, path) in paths.items())[2]
    out = []
    while path:
        letters, path = path
        out.append(letters)
    return "".join(reversed(out))


class Restorer:
    """Restores lower-case texts; remembers the words that it has met."""

    def __init__(self, model: np.ndarray):
        self.model = model
        self.known: dict[str, str] = {}

    def word(self, span: str) -> str:
        got = self.known.get(span)
        if got is None:
            got = restored(span, self.model)
            if len(self.known) > 100_000:
                self.known.clear()
            if len(span) < 100:
                self.known[span] = got
        return got

    def match(self, match: re.Match) -> str:
        if match.re is not DISGUISES[1][1]:
            return self.word(match[0])
        found = APART.match(match.string, match.start())
        return self.word(found[0]) + match.string[found.end():match.end()] if found else match[0]

    def text(self, text: str) -> str:
        """``text`` in lower case with its disguised words restored."""
        text = text.lower()
        for sign, disguise in DISGUISES:
            if sign.search(text):
                text = disguise.sub(self.match, text)
        return text

    def words(self, text: str) -> set[str]:
        return set(WORDS.findall(self.text(text)))


def marks_pattern(marks: Iterable[str]) -> re.Pattern:
    """Finds words that are one of ``marks``, or begin with one that ends in a hyphen."""
    ways = [re.escape(m[:-1]) if m[-1] == "-" else re.escape(m) + r"(?![^\W\d_])" for m in sorted(marks, key=len, reverse=True)]
    return re.compile(r"(?<![^\W\d_])(?:" + "|".join(ways or [r"(?!)"]) + ")")


def samples(text: str) -> tuple[int, int, int]:
    """Three samples of a text's runs of five words; near copies share at least one of them almost always."""
    words = text.lower().split()
    runs = {crc32(" ".join(words[i:i + 5]).encode("utf-8", "surrogatepass")) for i in range(max(len(words) - 4, 1))}
    return tuple(min(r * k % (2 ** 32 - 5) for r in runs) for k in (48271, 69621, 1299709))


def stems_of(letters: int) -> Column:
    """The first ``letters`` letters of each of the words that have as many."""
    return F.transform(F.filter("words", lambda w: F.length(w) >= letters),
                       lambda w: F.concat(F.substring(w, 1, letters), F.lit("-")))


def telling_marks(examples: DataFrame) -> tuple[float, dict[str, float]]:
    """Chance that a text without telling marks is toxic, and each telling mark's own chance.

    ``examples`` has columns row, words, label and the samples a, b and c, of
    which near copies share one; one of them counts.  The mark that best explains the
    toxic texts comes first; each next one must explain some that are still
    unexplained, so a word gets no weight for merely standing beside a telling one.
    """
    single_copies = examples.select("row", "a", "b", "c").dropDuplicates(["a"]).dropDuplicates(["b"]).dropDuplicates(["c"])
    examples = examples.join(F.broadcast(stored(single_copies.select("row"), "labelled_rows")), "row")
    n, toxic = examples.agg(F.count(F.lit(1)), F.sum("label")).first()
    toxic = toxic or 0
    single = examples.select("label", "row", F.explode(F.array_distinct(F.flatten(
        F.array("words", *map(stems_of, STEM_LETTERS))))).alias("mark"))
    best = (single.groupBy("mark").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("toxic"))
            .where((F.col("toxic") >= LEAST_DOCUMENTS) & (2 * F.col("toxic") > F.col("n"))).select("mark", "n"))
    rows = (single.where("label = 1").join(best, "mark").groupBy("mark", "n")
            .agg(F.collect_list("row").alias("rows")).toPandas())
    open_rows = {m: set(r) for m, r in zip(rows["mark"], rows["rows"])}
    chance = {m: (len(r) + 0.5) / (k + 1) for m, k, r in zip(rows["mark"], rows["n"], rows["rows"])}
    proof = {m: len(r) * float(np.log(chance[m] * n / toxic)) for m, r in open_rows.items()}
    weight = {m: float(np.log(c * 2)) for m, c in chance.items()}
    chosen: dict[str, float] = {}
    left = toxic
    while open_rows:
        mark = max(open_rows, key=lambda m: (len(open_rows[m]) * weight[m], len(m), m))
        explained = open_rows.pop(mark)
        if len(explained) < LEAST_DOCUMENTS:
            break
        chosen[mark] = chance[mark]
        left -= len(explained)
        open_rows = {m: rest for m, r in open_rows.items() if (rest := r if r.isdisjoint(explained) else r - explained)}
    # A mark too common in toxic texts for chance counts too, even if others explain the same texts.
    for mark in sorted(proof, key=lambda m: (proof[m], len(m), m), reverse=True):
        word = mark.rstrip("-")
        if proof[mark] > CERTAIN and chance[mark] > 0.9 and not any(
                word.startswith(c) or c.startswith(word) for c in (m.rstrip("-") for m in chosen)):
            chosen[mark] = chance[mark]
    return (left + 0.5) / (n - toxic + left + 1), chosen


def toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             label_col: str = "toxic", labelled_rows: int = LABELLED_ROWS) -> Column:
    """Column with the probability, 0 to 1, that each text of ``docs`` is toxic.

    The letter model covers all texts.  Words are judged on at most
    ``labelled_rows`` rows of ``labels``, the first by hash, so that they fit a
    broadcast; of near copies among them one counts, or any word of a copied
    text would look telling.  Null texts are empty and get the score of a text without telling
    words; without toxic labels no word tells anything.
    """
    model = letter_model(docs.select(text_col))

    @F.arrow_udf("struct<words:array<string>,a:bigint,b:bigint,c:bigint>")
    def read(texts: pa.Array) -> pa.Array:
        restorer = Restorer(model)
        rows = [(sorted(restorer.words(t)), *samples(t)) for t in strings(texts)]
        return pa.StructArray.from_arrays(
            [pa.array([r[i] for r in rows], pa.int64() if i else pa.list_(pa.string())) for i in range(4)],
            ["words", "a", "b", "c"])

    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(labelled_rows))
    examples = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
                .join(F.broadcast(chosen), "_id").select(read("_text").alias("read"), "label")
                .select("read.*", "label", F.monotonically_increasing_id().alias("row")))
    start, chances = telling_marks(stored(examples, "labelled_texts"))

    pattern = marks_pattern(chances)
    by_text = {m.rstrip("-"): chance for m, chance in chances.items()}

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        restorer = Restorer(model)
        return pa.array([1 - (1 - start) * prod(1 - by_text[m] for m in set(pattern.findall(restorer.text(t))))
                         for t in strings(texts)], pa.float64())
    return score(F.col(text_col))
