"""Removal of benchmark text from training documents.

All benchmark items go into one suffix automaton over words. A document runs
through it word by word; the automaton tells the longest run of item words that
ends at each word, so every shared passage of the least length is found in one
pass, wherever in an item it starts. Matched spans are cut out, and a document
that consists of them for the most part is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from talentflow.llm.batches import limit_batch_bytes

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Most words of benchmark items in one automaton; more items take more automata.
ITEM_WORDS = 1_000_000


def lower_ascii(text: str) -> str:
    """The text with A-Z in lower case and nothing else changed."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def words_of(text: str | None) -> list[str]:
    """Words of letters, digits and signs beyond ASCII; A-Z are lower-cased."""
    return _WORD.findall(lower_ascii(text or ""))


class ItemAutomaton:
    """Generalised suffix automaton of benchmark items.

    A window is ``least`` consecutive words of an item; an item of fewer words
    is one window.
    """

    def __init__(self, items: list[tuple[int, list[str]]], least: int):
        self.least = least
        self.to: list[dict[str, int]] = [{}]
        self.link, self.size = [-1], [0]
        self.items: list[set[int]] = [set()]
        self.short: list[dict[int, set[int]]] = [{}]
        items = [(item, words) for item, words in items if words]
        self.shortest = min([least, *(len(words) for _, words in items)])
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self._settle(items)

    def _state(self, size: int, to: dict[str, int], link: int) -> int:
        self.to.append(to)
        self.size.append(size)
        self.link.append(link)
        self.items.append(set())
        self.short.append({})
        return len(self.to) - 1

    def _extend(self, last: int, word: str) -> int:
        known = self.to[last].get(word)
        if known is not None and self.size[known] == self.size[last] + 1:
            return known  # an earlier item has this run too
        new = None if known is not None else self._state(self.size[last] + 1, {}, 0)
        at = last
        while new is not None and at != -1 and word not in self.to[at]:
            self.to[at][word] = new
            at = self.link[at]
        if at != -1:
            other = self.to[at][word]
            if self.size[other] != self.size[at] + 1:  # split the longer runs off
                copy = self._state(self.size[at] + 1, dict(self.to[other]), self.link[other])
                self.link[other] = copy
                while at != -1 and self.to[at].get(word) == other:
                    self.to[at][word] = copy
                    at = self.link[at]
                other = copy
            if new is None:
                return other
            self.link[new] = other
        return new

    def _settle(self, items: list[tuple[int, list[str]]]) -> None:
        """Note for each state the items whose windows end there."""
        for item, words in items:
            state = 0
            for i, word in enumerate(words):
                state = self.to[state][word]
                if i + 1 >= self.least:
                    self.items[self.window(state)].add(item)
            if len(words) < self.least:
                self.short[state].setdefault(len(words), set()).add(item)
        order = sorted(range(1, len(self.size)), key=self.size.__getitem__)
        for state in order:  # short items that end every run of a state
            above = self.short[self.link[state]]
            if above:
                own = self.short[state]
                self.short[state] = {**above, **{n: own[n] | above.get(n, set()) for n in own}}
        self.windows = [self.window(s) if self.size[s] >= self.least else 0 for s in range(len(self.size))]
        self.known = set(self.to[0])

    def window(self, state: int) -> int:
        """The state of the last ``least`` words of a run."""
        while self.size[self.link[state]] >= self.least:
            state = self.link[state]
        return state

    def matches(self, words: list[str]) -> tuple[list[tuple[int, int]], set[int]]:
        """Spans of words (start, end) covered by windows, merged, and the items they come from."""
        spans: list[tuple[int, int]] = []
        found: set[int] = set()
        known = list(map(self.known.__contains__, words))
        i, n = 0, len(words)
        while i < n:
            try:  # runs of words that no item has cannot match
                i = known.index(True, i)
                stop = known.index(False, i)
            except ValueError:
                stop = n
                if i < n and not known[i]:
                    break
            if stop - i >= self.shortest:
                self._run(words, i, stop, spans, found)
            i = stop
        return spans, found

    def _run(self, words: list[str], start: int, stop: int, spans: list[tuple[int, int]], found: set[int]) -> None:
        to, link, size, least = self.to, self.link, self.size, self.least
        state = length = 0
        for i in range(start, stop):
            word = words[i]
            while word not in to[state]:
                state = link[state]
                length = size[state]
            state = to[state][word]
            length += 1
            longest = 0
            if length >= least:
                longest = length
                found |= self.items[self.windows[state]]
            if self.short[state]:
                for short, items in self.short[state].items():
                    if short <= length:
                        longest = max(longest, short)
                        found |= items
            if longest:
                begin = i + 1 - longest
                while spans and spans[-1][1] >= begin:
                    begin = min(begin, spans.pop()[0])
                spans.append((begin, i + 1))


def _automata(benchmark: DataFrame, least: int, text: str, key: str) -> list[ItemAutomaton]:
    """Automata of at most ``ITEM_WORDS`` words each (one longer item has its own)."""
    automata, items, size = [], [], 0
    rows: Iterator[Row] = benchmark.select(key, text).toLocalIterator()
    for row in rows:
        words = words_of(row[text])
        if items and size + len(words) > ITEM_WORDS:
            automata.append(ItemAutomaton(items, least))
            items, size = [], 0
        items.append((row[key], words))
        size += len(words)
    return [*automata, ItemAutomaton(items, least)]


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, least: int = 10, text: str = "text",
                        item_key: str = "item_id") -> DataFrame:
    """The rows with ``n_words``, ``spans`` (start and end in words, merged) and ``items``.

    Null texts and items have no words. Columns of these names are replaced.
    Benchmark items are read a bounded share at a time, each share an automaton
    that the executors get once; a document passes them one after another.
    """
    sc = docs.sparkSession.sparkContext
    limit_batch_bytes()
    own = [c for c in docs.columns if c not in ("n_words", "spans", "items")]
    shared = [sc.broadcast(a) for a in _automata(benchmark, least, text, item_key)]

    @F.pandas_udf("n_words long, spans array<struct<start:long, end:long>>, items array<string>")
    def match(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            words, spans, items = words_of(value), [], set()
            for automaton in shared:
                more, found = automaton.value.matches(words)
                spans, items = spans + more, items | found
            merged: list[list[int]] = []
            for a, b in sorted(spans):
                if merged and a <= merged[-1][1]:
                    merged[-1][1] = max(b, merged[-1][1])
                else:
                    merged.append([a, b])
            rows.append((len(words), [{"start": a, "end": b} for a, b in merged], sorted(map(str, items))))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return docs.select(*own, match.asNondeterministic()(F.col(text)).alias("_m")).select(*own, "_m.n_words", "_m.spans", "_m.items")


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, least: int = 10, most_covered: float = 0.5,
                          text: str = "text", item_key: str = "item_id") -> DataFrame:
    """The documents without passages of benchmark items, in their columns.

    Spans of ``least`` words and more are cut from the text, with what stands
    between their words. A document of which more than ``most_covered`` of the
    words are such spans is dropped.
    """
    marks = ("n_words", "spans", "items")
    clash = {c: f"_own_{c}" for c in docs.columns if c in marks}
    marked = find_benchmark_text(docs.withColumnsRenamed(clash), benchmark, least, text, item_key)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_without(t, s) if len(s) else t for t, s in zip(texts, spans)], dtype=object)

    kept = marked.filter(hit <= F.col("n_words") * most_covered)
    kept = kept.withColumn(text, F.when(F.size("spans") > 0, cut(F.when(F.size("spans") > 0, F.col(text)), "spans")).otherwise(F.col(text)))
    return kept.drop(*marks).withColumnsRenamed({v: k for k, v in clash.items()}).select(*docs.columns)


def _without(text: str, spans: list) -> str:
    places = [m.span() for m in _WORD.finditer(lower_ascii(text))]
    parts, at = [], 0
    for s in spans:
        parts.append(text[at:places[s["start"]][0]])
        at = places[s["end"] - 1][1]
    return "".join([*parts, text[at:]])
