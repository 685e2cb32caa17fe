"""Exact encoding and decoding with a merge-type SentencePiece model, by backtracking.

The model's own result comes from merging pieces by priority.  The same result
is reached left to right: take the longest piece at each position, accept it
after the previous piece if merging the two pieces' text again gives just
these two, else try shorter ones, else step back.  Positions from which no way
led on are marked in a bitfield and not tried again.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache
from operator import add

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadscope.llm.columns import strings

SPACE = "▁"
MODEL_NAME = "piece_bpe_32k.model"
#: A word with the spaces before it; no piece reaches from a letter over a space.
CHUNKS = re.compile(" *[^ ]+| +")
CACHED_CHUNKS = 350_000
FITTING_PIECES = 300_000
#: Score of a merge that no piece allows.
NEVER = float("-inf")


class Known(dict):
    """Results by chunk, worked out when first asked for.

    Short chunks are kept in two generations, so that common ones outlast rare ones.
    """

    def __init__(self, work_out: Callable[[str], bytes]):
        super().__init__()
        self.work_out, self.older = work_out, {}

    def __missing__(self, chunk: str) -> bytes:
        got = self.older.get(chunk) or self.work_out(chunk)
        if len(chunk) < 64:
            if len(self) >= CACHED_CHUNKS:
                self.older = dict(self)
                self.clear()
            self[chunk] = got
        return got


class PieceEncoder:
    """Encodes and decodes with the pieces of a merge-type model with byte fallback and unchanged text."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
                                                or model.is_unused(i))]
        # Pieces are kept with plain spaces, like the texts.
        self.id = {model.id_to_piece(i).replace(SPACE, " "): i for i in plain}
        self.score = {piece: model.get_score(i) for piece, i in self.id.items()}
        self.coded = {piece: array("i", [i]).tobytes() for piece, i in self.id.items()}
        self.end = array("i", [model.eos_id()]).tobytes()
        self.byte = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.bytes_of = [model.id_to_piece(i).replace(SPACE, " ").encode() for i in range(size)]
        for i in range(size):
            if model.is_control(i):
                self.bytes_of[i] = b""
        for b, i in enumerate(self.byte):
            self.bytes_of[i] = bytes([b])
        self.joined = {pair for piece in self.id for pair in map(add, piece, piece[1:])}
        self.longest = ahocorasick.Automaton()
        #: Of each piece's states the score of the next merge, the first part and the last.
        self.edges: dict[str, list[tuple[float, str, str]]] = {}
        for piece in self.id:
            states = self.states(piece)
            self.edges[piece] = [(score, parts[0], parts[-1]) for score, parts in states]
            if len(piece) > 1 and states[-1][1] == [piece]:
                self.longest.add_word(piece, len(piece) - 1)
        self.longest.make_automaton()
        #: The next longest piece that each piece begins with, or nothing.
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if n == 1 or p[:n] in self.longest), "")
                        for p in self.id}
        self.fits: dict[tuple[str, str], str] = {}
        self.known = Known(self.chunk_ids)

    def states(self, text: str) -> list[tuple[float, list[str]]]:
        """Every state of a short text while it is merged, each with the score of the merge that comes next.

        By the model's definition the best-scored pair is joined first, of equals the leftmost, until none is left.
        """
        parts, out = list(text), []
        while True:
            score, at = max(((self.score.get(a + b, NEVER), -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))),
                            default=(NEVER, 0))
            out.append((score, parts))
            if score == NEVER:
                return out
            parts = [*parts[:-at], parts[-at] + parts[1 - at], *parts[2 - at:]]

    def apart(self, before: str, piece: str) -> bool:
        """Whether merging the text of both pieces gives them again: no merge across their border ever comes next."""
        left, right = iter(self.edges[before]), iter(self.edges[piece])
        next_left, _, last = next(left)
        next_right, first, _ = next(right)
        while True:
            across = self.score.get(last + first, NEVER)
            if across > next_left and across >= next_right:
                return False
            if next_left >= next_right:
                if next_left == NEVER:
                    return True
                next_left, _, last = next(left)
            else:
                next_right, first, _ = next(right)

    def fitting(self, before: str, piece: str) -> str:
        """The longest piece that ``piece`` begins with and that may follow ``before``: merging both gives them again."""
        while piece and before and not self.apart(before, piece):
            piece = self.shorter[piece]
        return piece

    def split(self, text: str) -> list[str]:
        """Pieces of ``text``; a character without a piece stands alone."""
        size = len(text)
        longest = [1] * size
        for last, before in self.longest.iter(text):
            longest[last - before] = before + 1  # a later match from the same start is longer
        fits, known = self.fits, self.id
        dead = bytearray(size + 1)
        out: list[str] = []
        pos = 0
        before = ""
        if len(fits) > FITTING_PIECES:
            fits.clear()
        while pos < size:
            piece = text[pos:pos + longest[pos]]
            if piece not in known:
                out.append(piece)
                pos += 1
                before = ""
                continue
            while True:
                pair = before, piece
                found = fits.get(pair) if before else piece
                if found is None:
                    found = fits[pair] = self.fitting(before, piece)
                if found and not dead[pos + len(found)]:
                    break
                piece = self.shorter[found] if found else found
                if not piece:
                    # No way on from here: take the last piece back and try a shorter one in its place.
                    dead[pos] = 1
                    piece = out.pop()
                    pos -= len(piece)
                    before = out[-1] if out and out[-1] in known else ""
            out.append(found)
            pos += len(found)
            before = found
        return out

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text`` with the end id."""
        chunks = CHUNKS.findall(" " + text.replace(SPACE, " ")) if text else []
        return np.frombuffer(b"".join(map(self.known.__getitem__, chunks)) + self.end, np.int32)

    def chunk_ids(self, chunk: str) -> bytes:
        """Ids of a chunk as 32-bit numbers.

        A chunk is first cut between characters that no piece holds side by side,
        as no merge can cross there; its parts are much more often known.
        """
        cuts = [i for i, pair in enumerate(map(add, chunk, chunk[1:]), 1) if pair not in self.joined]
        if cuts:
            return b"".join(self.known[chunk[a:b]] for a, b in zip([0, *cuts], [*cuts, len(chunk)]))
        return b"".join([self.coded.get(p) or array("i", [self.byte[b] for b in p.encode()]).tobytes()
                         for p in self.split(chunk)])

    def decode(self, ids: Iterable[int]) -> str:
        """Text of ``ids``, without the space that encoding puts first."""
        data = b"".join(map(self.bytes_of.__getitem__, ids))
        return data.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(2)
def encoder(model_file: str) -> PieceEncoder:
    """One encoder per process and model."""
    return PieceEncoder(model_file)


def encode_pieces(docs: DataFrame, model_file: str, text_col: str = "text", ids_col: str = "piece_ids",
                  decoded_col: str = "decoded") -> DataFrame:
    """``docs`` with the ids of each text, end id last, and the text that they decode to.

    The model file is sent to the executors.  A null or empty text has the end
    id only and decodes to an empty text.  Input columns with the new names are
    replaced; rows stay as they are.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def both(texts: pa.Array) -> pa.Array:
        model = encoder(SparkFiles.get(name))
        ids = [model.encode(t) for t in strings(texts)]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        flat = pa.array(np.concatenate([np.zeros(0, np.int32), *ids]))
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends), flat),
                                           pa.array((model.decode(i.tolist()) for i in ids), pa.string())], ["ids", "decoded"])

    out = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in (ids_col, decoded_col)],
                      both(F.col(text_col)).alias("_encoded"))
    return out.select(*[F.col(f"`{c}`") for c in out.columns if c != "_encoded"],
                      F.col("_encoded.ids").alias(ids_col), F.col("_encoded.decoded").alias(decoded_col))


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME)
