"""Token counts of a byte-level BPE vocabulary without producing tokens.

Two deterministic transducers are compiled from the vocabulary file.

The *splitter* reads signs (classes of characters with what follows them) and
marks where a pre-token starts. It has few states, so a piece of text acts on
them as a map from state to state. All pieces of a batch are read side by side
from every state at once; a parallel prefix scan composes their maps and so
tells the state in which each piece really starts.

The *word transducer* reads the bytes of one pre-token. Its transitions add
tokens (or take some back, where bytes merge); each state is annotated with the
sum. Arcs are compiled when first read. It rests on a property of BPE: an
encoding is the right one if each two adjacent tokens, taken alone, encode to
themselves, so the last token of a prefix follows from those of shorter ones.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentflow.llm.batches import limit_batch_bytes

#: Characters in a piece of text.
PIECE = 256
#: Most pre-tokens, pairs and half the arcs that a task remembers.
REMEMBERED = 400_000
#: The end of a piece that no merge takes in.
LASTING = 1 << 40

# Signs: what a character is, and for white space and apostrophes what follows.
LETTER, NUMBER, OTHER, SPACE_RUN, LAST_SPACE, LAST_WHITE, SHORT_ENDING, LONG_ENDING, STOP = range(9)
# States: what the current pre-token consists of so far.
FRESH, IN_LETTERS, IN_NUMBER, IN_OTHER, IN_WHITE, ONE_SPACE, ENDING_1, ENDING_2 = range(8)


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state and start mark of each (sign, state).

    The pre-tokens are those of ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+|
    ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
    """
    to = np.zeros((9, 8), np.uint8)
    starts = np.ones((9, 8), bool)
    for sign, run in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBER), (OTHER, IN_OTHER)):
        to[sign] = run
        starts[sign, [run, ONE_SPACE]] = False
    to[SPACE_RUN] = IN_WHITE
    starts[SPACE_RUN, IN_WHITE] = False
    to[LAST_SPACE] = ONE_SPACE
    to[LAST_WHITE] = FRESH
    for sign, ending in ((SHORT_ENDING, ENDING_1), (LONG_ENDING, ENDING_2)):
        to[sign] = ending
        to[sign, [IN_OTHER, ONE_SPACE]] = IN_OTHER  # there an apostrophe is a sign like others
        starts[sign, [IN_OTHER, ONE_SPACE]] = False
    for ending, left in ((ENDING_2, ENDING_1), (ENDING_1, FRESH)):  # the letters of 's, 're and the like
        to[:STOP, ending] = left
        starts[:STOP, ending] = False
    to[STOP] = FRESH
    return to, starts


NEXT, STARTS = _splitter()


@lru_cache(1)
def _kinds() -> np.ndarray:
    """Kind of each code point: letter, number, white space (3), space (4), apostrophe (5) or other."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    signs = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", 3)):
        for m in regex.finditer(pattern, signs):
            kinds[ord(m[0][0]):ord(m[0][-1]) + 1] = kind
    kinds[0xD800:0xE000] = OTHER
    kinds[0x20], kinds[0x27] = 4, 5
    return kinds


def _signs(points: np.ndarray) -> np.ndarray:
    """Signs of the code points; U+FFFFF marks the end of a text."""
    kinds = _kinds()[points]
    stop = points == 0xFFFFF
    signs = kinds.copy()
    following = np.append(kinds[1:], OTHER)
    last = np.append(stop[1:], True)
    white = (kinds == 3) | (kinds == 4)
    run = white & (last | (following == 3) | (following == 4))
    signs[white] = np.where(kinds[white] == 4, LAST_SPACE, LAST_WHITE)
    signs[run] = SPACE_RUN
    at = np.flatnonzero(kinds == 5)
    one = points[np.minimum(at + 1, len(points) - 1)]
    two = points[np.minimum(at + 2, len(points) - 1)]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    signs[at] = np.where(short, SHORT_ENDING, np.where(long, LONG_ENDING, OTHER))
    signs[stop] = STOP
    return signs


def pretoken_starts(points: np.ndarray) -> np.ndarray:
    """Where the pre-tokens start in texts joined by U+FFFFF (each such mark starts one of its own)."""
    n = len(points)
    rows = -(-n // PIECE)
    signs = np.full(rows * PIECE, STOP, np.intp)
    signs[:n] = _signs(points)
    columns = np.ascontiguousarray(signs.reshape(rows, PIECE).T) * 8
    following = NEXT.ravel()
    maps = np.tile(np.arange(8, dtype=np.uint8), (rows, 1))
    for column in columns:  # every piece from every state
        maps = np.take(following, column[:, None] + maps)
    reach = 1
    while reach < rows:  # prefix scan: each map after those before it
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], axis=1)
        reach *= 2
    state = np.append(np.uint8(FRESH), maps[:-1, FRESH]).astype(np.intp)
    marks = np.empty((PIECE, rows), bool)
    for j, column in enumerate(columns):
        at = column + state
        marks[j] = np.take(STARTS.ravel(), at)
        state = np.take(following, at)
    return np.flatnonzero(marks.T.ravel()[:n])


def byte_signs() -> dict[str, int]:
    """The printable sign that stands for each byte in vocabulary files of this kind."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {**{chr(b): b for b in plain}, **{chr(256 + i): b for i, b in enumerate(others)}}


class WordTransducer:
    """Counts the tokens of pre-tokens; arcs are compiled when first read."""

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)["model"]
        signs = byte_signs()
        code = lambda text: bytes(signs[c] for c in text)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = [(code(a), code(b)) for a, b in merges]
        self.ranks = {pair: i for i, pair in enumerate(pairs)}
        single = [bytes([b]) for b in range(256)]
        #: What forms the right and the left edge of each token while it is merged, and the rank that ends it.
        self.right = {b: [(b, LASTING)] for b in single}
        self.left = {b: [(b, LASTING)] for b in single}
        for rank, (a, b) in enumerate(pairs):
            whole = a + b
            if whole not in self.right:
                self.right[whole] = [*self.right[b][:-1], (b, rank), (whole, LASTING)]
                self.left[whole] = [*self.left[a][:-1], (a, rank), (whole, LASTING)]
        self.longest = max(map(len, self.right))
        self.fit: dict[tuple[bytes, bytes], bool] = {}
        self.clear()

    def clear(self) -> None:
        #: (state, byte) as one number -> next state; last token and tokens so far of each state.
        self.arcs: dict[int, int] = {}
        self.last: list[bytes] = [b""]
        self.so_far: list[int] = [0]

    def _fits(self, left: bytes, right: bytes) -> bool:
        """Whether no merge joins the two tokens while they form.

        Pieces at the seam live until a merge of some rank takes them in. If a
        merge across the seam ranks below both ends (the leftmost of equal
        ranks goes first), it comes before them.
        """
        ours, theirs = self.right[left], self.left[right]
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = ours[i], theirs[j]
            across = self.ranks.get((x, y), LASTING)
            if across < x_ends and across <= y_ends and across < LASTING:
                return False
            if x_ends == y_ends == LASTING:
                return True
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def _compile(self, word: bytes, path: list[int]) -> int:
        """The arc that reads the byte after ``path``: find the last token of the longer prefix."""
        end, tokens, fit = len(path), self.right, self.fit
        for size in range(min(end, self.longest), 0, -1):
            token = word[end - size:end]
            if token in tokens:
                before = path[end - size]
                if not before:
                    break
                pair = (self.last[before], token)
                fits = fit.get(pair)
                if fits is None:
                    if len(fit) > REMEMBERED:
                        fit.clear()
                    fits = fit[pair] = self._fits(*pair)
                if fits:
                    break
        self.last.append(token)
        self.so_far.append(self.so_far[before] + 1)
        return len(self.last) - 1

    def count(self, word: bytes) -> int:
        """Tokens of one pre-token: what its arcs add, summed up in the last state."""
        arcs = self.arcs
        if len(arcs) > 2 * REMEMBERED:
            self.clear()
            arcs = self.arcs
        state, path = 0, [0]
        for byte in word:
            arc = state << 8 | byte
            state = arcs.get(arc)
            if state is None:
                state = arcs[arc] = self._compile(word, path)
            path.append(state)
        return self.so_far[state]


class TokenCounter(dict):
    """Tokens of whole texts; remembers the counts of pre-tokens."""

    def __init__(self, vocabulary: str):
        super().__init__()
        self.words = WordTransducer(vocabulary)
        specials = [t["content"] for t in json.loads(vocabulary).get("added_tokens", [])]
        self.special = regex.compile("|".join(map(regex.escape, sorted(specials, key=len, reverse=True))) or r"(?!)")

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        found = self[word] = self.words.count(word.encode("utf-8", "replace"))
        return found

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Tokens of each text. The vocabulary's special strings count one token each."""
        parts, owner, extra = [], [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            own = self.special.split(text or "")
            extra[i] = len(own) - 1
            parts += own
            owner += [i] * len(own)
        joined = "\U000FFFFF".join(parts)
        if joined.count("\U000FFFFF") != len(parts) - 1:  # a text holds the mark itself: read each alone
            return self._apart(parts, owner, extra)
        if not joined:
            return extra
        starts = pretoken_starts(np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32))
        ends = np.append(starts[1:], len(joined))
        cut = starts.tolist()
        words = [joined[a:b] for a, b in zip(cut, ends.tolist())]
        counts = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        marks = np.fromiter((w == "\U000FFFFF" for w in words), bool, len(words))
        counts[marks] = 0
        part = np.cumsum(marks)
        return extra + np.bincount(np.array(owner)[part], weights=counts, minlength=len(texts)).astype(np.int64)

    def _apart(self, parts: list[str], owner: list[int], extra: np.ndarray) -> np.ndarray:
        for part, i in zip(parts, owner):
            for piece in regex.findall(PATTERN, part):
                extra[i] += self[piece]
        return extra


PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


@lru_cache(2)
def _counter(name: str) -> TokenCounter:
    with open(SparkFiles.get(name), encoding="utf-8") as f:
        return TokenCounter(f.read())


def token_count(text: Column, vocabulary_file: str) -> Column:
    """Number of tokens of a text column; null and empty texts have none."""
    name = vocabulary_file.rstrip("/").rpartition("/")[2]
    limit_batch_bytes()

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        few = [_counter(name).count(texts[i:i + 32].tolist()) for i in range(0, len(texts), 32)]
        return pd.Series(np.concatenate(few) if few else [], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, vocabulary_file: str, limit: int = 512, text: str = "text") -> DataFrame:
    """The rows with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens); columns of these names are replaced.

    ``vocabulary_file`` is a byte-level BPE file of the tokenizers library. It
    is sent to the executors once.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary_file)
    own = [c for c in docs.columns if c not in ("n_bytes", "n_tokens", "over_limit")]
    return (docs.select(*own, F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                        token_count(F.col(text), vocabulary_file).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
