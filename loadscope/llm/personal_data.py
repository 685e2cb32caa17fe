"""Personal data in texts: fixed formats, and further spans chosen by boosted trees.

E-mail and IP addresses, card and phone numbers in their plain formats are
always reported.  For everything else, generous patterns propose spans that may
overlap; boosted trees judge each by its format and context; and each kind has
its own threshold, set on examples kept back from fitting so that hardly any
harmless text is taken.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterable
from functools import lru_cache
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadscope.llm.boosting import Trees, fit_trees
from loadscope.llm.columns import strings

#: The kinds with a fixed format, in their order where they start together.
BASE_KINDS = ("email", "ip", "card", "phone")
EXAMPLES = 12_000
MOST_FALSE = 0.01
#: Texts judged together.
BATCH = 500

LOCAL = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def emails(text: str) -> Iterable[tuple[int, int]]:
    """Addresses found from their @ outwards, so that long runs of letters cost nothing."""
    done = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            done = m.end()
            yield start, done


def base_spans(text: str) -> list[Span]:
    """Spans in the fixed formats, by start and then kind; those of one kind never overlap."""
    out: list[Span] = []
    if "@" in text:
        out += [("email", a, b) for a, b in emails(text)]
    for m in ADDRESS.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in DIGITS.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                out.append(("card", *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                out.append(("phone", *m.span()))
    return sorted(out, key=in_order)


def in_order(span: Span) -> tuple:
    kind, start, end = span
    return start, BASE_KINDS.index(kind) if kind in BASE_KINDS else len(BASE_KINDS), kind, end


#: Generous patterns for kinds without a fixed format; they may overlap.
PROPOSALS = {
    "spelled_email": re.compile(
        r"(?i)\b[a-z0-9][\w.+-]{0,63} ?(?:\(at\)|\[at\]|\{at\}| at ) ?[a-z0-9-]{1,63}"
        r"(?:(?: ?(?:\(dot\)|\[dot\]|\{dot\}) ?| dot |\.)[a-z0-9-]{2,63}){1,4}\b"),
    "local_phone": re.compile(r"(?<![\w+.-])\(?[0-9]{2,5}\)?[ /.-][0-9]{2,4}(?:[ .-][0-9]{2,4}){0,3}(?![\w-]|\.[0-9])"),
    "id_number": re.compile(r"(?<![\w.-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{1,2}[0-9]{6,9}[A-Z]?)(?![\w-]|\.[0-9])"),
    "bank_account": re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
    "secret": re.compile(r"(?<![\w/+=-])[A-Za-z0-9_/+=-]{16,}+(?:\.[A-Za-z0-9_/+=-]{16,}+)*+(?![\w/+=-])"),
}
#: A text without any of these characters or words gets no proposal.
NEEDED = re.compile(r"[0-9]|(?i:\bat\b|\(at\)|\[at\]|\{at\})|[A-Za-z0-9_/+=-]{16}")
#: Words before a span that speak for personal data, and such as speak against it.
FOR = re.compile(r"(?i)\b(?:tel|phone|call|fax|mobile|cell|whatsapp|contact|reach|mail|email|write|ssn|social|passport"
                 r"|licen[cs]e|iban|account|token|secret|password|passwd|pwd|key|apikey|api_key|auth|bearer|credential)\b")
AGAINST = re.compile(r"(?i)\b(?:version|release|page|pages|isbn|order|invoice|section|figure|table|chapter|commit|sha|hash"
                     r"|checksum|year|years|price|total|score|range|model|part|item|build|from|between|meet|look)\b")
CONTEXT = 32
#: Capitals after small letters: rare in names made of words, common in random text.
CAPITALS = re.compile(r"[a-z][A-Z]")


def features(kind: int, text: str, start: int, end: int) -> list[float]:
    """Format and context of one proposed span."""
    span, before = text[start:end], text[max(0, start - CONTEXT):start]
    digits, upper = sum(c.isdigit() for c in span), sum(c.isupper() for c in span)
    letters = sum(c.isalpha() for c in span)
    good, bad = [m.end() for m in FOR.finditer(before)], [m.end() for m in AGAINST.finditer(before)]
    near = before.rstrip(" \"'")[-1:]
    return [kind, len(span), digits, letters, upper, len(set(span)),
            -sum(n * log2(n) for n in (span.count(c) / len(span) for c in set(span))),
            sum(c in "abcdefABCDEF" for c in span), sum(span.count(c) for c in " -./()"),
            len(before) - good[-1] if good else 99, len(before) - bad[-1] if bad else 99,
            near in ("=", ":"), near == "#", "(" in span, span[-1:].isdigit(), " at " in span.lower(),
            len(CAPITALS.findall(span)) / len(span)]


def proposed(text: str) -> list[Span]:
    if not NEEDED.search(text):
        return []
    return [(kind, *m.span()) for kind, pattern in PROPOSALS.items() for m in pattern.finditer(text)]


def examples(n: int) -> Iterable[tuple[str, int, int, int, int]]:
    """Made-up labelled spans: (text, kind number, start, end, label), the same ones each time."""
    r = random.Random(11)
    kinds = list(PROPOSALS)
    word = lambda a=3, b=9: "".join(r.choice("aeiounrtslmdkpbgv") for _ in range(r.randint(a, b)))
    digits = lambda k: "".join(r.choice("0123456789") for _ in range(k))
    code = lambda k, of: "".join(r.choice(of) for _ in range(k))
    hexes, mixed = "0123456789abcdef", "ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789"
    secret = lambda: r.choice([code(r.choice([32, 40, 64]), hexes), code(r.randint(20, 48), mixed), code(r.randint(20, 48), mixed),
                               code(r.randint(20, 48), mixed[:-10]),
                               code(int(2 ** r.uniform(6, 11)), mixed + "-_")])
    # Signed web tokens are secret wherever they stand.
    signed = lambda: ".".join(code(k, mixed + "-_") for k in (r.randint(20, 60), int(2 ** r.uniform(5, 11)), r.choice([43, 86, 342])))
    personal = {
        "spelled_email": lambda: word() + r.choice([" at ", " (at) ", "[at]"]) + word() + r.choice([" dot ", "[dot]", "."])
        + r.choice(["com", "org", "net", "de"]),
        "local_phone": lambda: r.choice([f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)}-{digits(3)}-{digits(4)}",
                                         f"0{digits(3)} {digits(3)} {digits(4)}", f"0{digits(2)}/{digits(4)} {digits(3)}"]),
        "id_number": lambda: r.choice([f"{digits(3)}-{digits(2)}-{digits(4)}", code(2, "ABCPX") + digits(7)]),
        "bank_account": lambda: r.choice(["DE", "FR", "ES", "GB"]) + digits(2)
        + r.choice(["", " "]).join(["", *(digits(4) for _ in range(r.randint(4, 5))), digits(2)]),
        "secret": lambda: r.choice([secret, secret, secret, signed])(),
    }
    # Long words, names in code, paths and lines drawn with signs hold no digits either.
    plain = lambda: r.choice([word(16, 30), word(16, 30).capitalize(), word(16, 30).upper(), r.choice("=-_/+") * r.randint(16, 90),
                              r.choice(["", "get", "set", word()]) + "".join(word().capitalize() for _ in range(r.randint(3, 8))),
                              r.choice("aeinstx") * r.randint(16, 90),
                              r.choice("-/_").join([word().capitalize() for _ in range(r.randint(4, 9))])])
    harmless = {
        "spelled_email": lambda: word() + " at " + word() + "." + word(),
        "local_phone": lambda: r.choice([f"{r.randint(1900, 2030)}-{r.randint(1900, 2030)}", f"{digits(2)}.{digits(2)}.20{digits(2)}",
                                         f"20{digits(2)}-0{r.randint(1, 9)}-1{r.randint(0, 9)}", f"{digits(3)} {digits(3)}"]),
        "id_number": lambda: code(2, "ABCPX") + digits(6),
        "bank_account": lambda: code(2, "ABCX") + digits(2) + " " + digits(4) + " " + digits(4),
        "secret": lambda: r.choice([code(r.choice([32, 40, 64]), hexes), digits(r.randint(16, 24)), digits(r.randint(16, 20)),
                                    "-".join([word(), word(), word(), digits(2)]), word(9, 9) + word(9, 9) + digits(1),
                                    r.choice("-/_").join([*(word() for _ in range(r.randint(9, 90))), digits(2)]),
                                    ".".join([word(9, 9) + word(9, 9), word(9, 9) + "-" + word(9, 9) + digits(1)]), plain()]),
    }
    cues = {"spelled_email": "mail|write|contact|reach me", "local_phone": "tel|phone|call|mobile|fax",
            "id_number": "ssn|social security|passport|licence", "bank_account": "iban|account",
            "secret": "token|secret|password|api_key|key|auth"}
    others = "version|release|page|isbn|order|section|commit|sha|checksum|range|model|item|build|figure".split("|")
    for _ in range(n):
        number = r.randrange(len(kinds))
        kind, label = kinds[number], r.randrange(2)
        filler = " ".join(word(2) for _ in range(5)) + r.choice([" ", ". ", "\n"])
        if label:
            cue = r.choice(cues[kind].split("|")) if r.random() < (1 if kind in ("secret", "id_number") else 0.7) else word()
            lead, span = cue + r.choice([" ", ": ", " = \"", "=", " is "]), personal[kind]()
            if kind == "secret" and "." in span and r.random() < 0.5:
                lead = word() + r.choice([" ", ": ", "\n"])
        else:
            lead = r.choice([*others, word(), word(), word()]) + r.choice([" ", " ", ": ", " #", "\n"])
            alike = {"secret": secret, "id_number": personal["id_number"]}
            span = (harmless if r.random() < 0.8 or kind not in alike else alike)[kind]()
            if kind == "secret" and r.random() < 0.3:
                # Plain words are harmless wherever they stand.
                lead, span = r.choice([lead, r.choice("call|key|token|password|secret|mail|account".split("|")) + r.choice([" ", ": ", "="])]), plain()
        yield filler + lead + span + " " + word(), number, len(filler + lead), len(filler + lead + span), label


def train(spark: SparkSession, n: int = EXAMPLES, most_false: float = MOST_FALSE) -> tuple[Trees, np.ndarray]:
    """Trees fitted to two thirds of ``n`` made-up examples, and each kind's threshold from the others.

    A threshold lets through at most ``most_false`` of the harmless examples.
    """
    rows = list(examples(n))
    x = np.array([features(kind, text, a, b) for text, kind, a, b, _ in rows], float)
    y = np.array([row[4] for row in rows])
    kept = np.arange(n) % 3 == 0
    trees = fit_trees(spark, x[~kept], y[~kept])
    p = trees.probability(x[kept])
    limits = [np.quantile(p[(x[kept, 0] == k) & (y[kept] == 0)], 1 - most_false) for k in range(len(PROPOSALS))]
    return trees, np.maximum(np.array(limits) + 1e-9, 0.5)


@lru_cache(4)
def kind_numbers() -> dict[str, int]:
    return {kind: i for i, kind in enumerate(PROPOSALS)}


def all_spans(texts: list[str], trees: Trees, limits: np.ndarray) -> list[list[Span]]:
    """Per text, the spans in fixed formats and the best accepted proposals that overlap none of them."""
    out = [base_spans(t) for t in texts]
    found = [(i, span) for i, t in enumerate(texts) for span in proposed(t)]
    if not found:
        return out
    number = kind_numbers()
    p = trees.probability(np.array([features(number[kind], texts[i], a, b) for i, (kind, a, b) in found], float))
    good: dict[int, list[tuple[float, Span]]] = {}
    for (i, span), chance in zip(found, p):
        if chance > limits[number[span[0]]]:
            good.setdefault(i, []).append((-chance, span))
    for i, spans in good.items():
        # Taken stretches stay sorted and apart, so only the two beside a span can touch it.
        starts, ends = [], []
        for a, b in sorted((a, b) for _, a, b in out[i]):
            if ends and a < ends[-1]:
                ends[-1] = max(ends[-1], b)
            else:
                starts.append(a)
                ends.append(b)
        for _, (kind, a, b) in sorted(spans):
            at = bisect_left(starts, b)
            if not at or ends[at - 1] <= a:
                starts.insert(at, a)
                ends.insert(at, b)
                out[i].append((kind, a, b))
        out[i].sort(key=in_order)
    return out


SPANS = "array<struct<kind:string,start:int,end:int>>"


def personal_spans(spark: SparkSession, text: Column) -> Column:
    """Array of (kind, start, end) for each text, in code points with the end exclusive; null counts as empty."""
    trees, limits = train(spark)

    @F.arrow_udf(SPANS)
    def of(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in spans]
                         for start in range(0, len(texts), BATCH)
                         for spans in all_spans(list(strings(texts[start:start + BATCH])), trees, limits)], kind)
    return of(text)


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with each stretch of spans replaced by its first kind in brackets, as in [EMAIL]."""
    out, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(out) + text[done:]


def redact_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in the text replaced by its kind; null texts stay null, other columns as they are."""
    trees, limits = train(docs.sparkSession)

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        out = []
        for start in range(0, len(texts), BATCH):
            given = texts[start:start + BATCH].to_pylist()
            spans = all_spans([t or "" for t in given], trees, limits)
            out += [t and redact(t, s) for t, s in zip(given, spans)]
        return pa.array(out, pa.string())
    return docs.withColumn(text_col, clean(F.col(text_col)))
