"""Chat conversations as training text that can be read back exactly.

A turn is written as ``<|im_start|>role``, a line break, its text, and
``<|im_end|>`` with a line break. Where a text holds something that reads as a
mark, it is escaped. Every rendered conversation is parsed again by a
deterministic parser and compared with its source; if they differ, the next
stronger escaping is used, until they are the same.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentflow.llm.batches import limit_batch_bytes

START, END = "<|im_start|>", "<|im_end|>"
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)

Turn = tuple[str, str]


def _plain(text: str) -> str:
    return text


def _marks_escaped(text: str) -> str:
    """A backslash after each ``<`` that starts a mark, or that backslashes and a bar follow."""
    return re.sub(r"<(\\*\|)", r"<\\\1", text)


def _marks_restored(text: str) -> str:
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


def _role_escaped(role: str) -> str:
    return _marks_escaped(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role_restored(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], _marks_restored(role))


#: Ways to write roles and texts, the plainest first: (write role, write text).
ESCAPES: tuple[tuple[Callable[[str], str], Callable[[str], str]], ...] = (
    (_plain, _plain), (_plain, _marks_escaped), (_role_escaped, _marks_escaped))


def parse(formatted: str) -> list[tuple[Turn, tuple[int, int]]]:
    """The turns of a rendered conversation, each with the span of its text as written.

    Raises ValueError where the text does not follow the grammar.
    """
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn at {at}")
        turns.append(((_role_restored(found[1]), _marks_restored(found[2])), found.span(2)))
        at = found.end()
    return turns


def render(turns: list[Turn]) -> str:
    """The conversation as text, with the least escaping that reads back identically."""
    for write_role, write_text in ESCAPES:
        formatted = "".join(f"{START}{write_role(role)}\n{write_text(text)}{END}\n" for role, text in turns)
        try:
            if [turn for turn, _ in parse(formatted)] == turns:
                return formatted
        except ValueError:
            continue
    raise ValueError("the conversation cannot be read back")  # the last way escapes all marks


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss_spans): one text per conversation.

    ``turns`` holds conv_id, turn, role and text. Turns are ordered by
    ``turn``, then role and text; repeated rows stay. A null text or role
    counts as empty, and rows without a conv_id form one conversation.
    ``loss_spans`` are the (start, end) of the texts of ``learn_from`` in the
    formatted text: what a model is trained to say.
    """
    limit_batch_bytes()

    @F.pandas_udf("formatted string, loss_spans array<struct<start:long, end:long>>")
    def write(conversations: pd.Series) -> pd.DataFrame:
        rows = []
        for conversation in conversations:
            formatted = render([(t["role"], t["text"]) for t in conversation])
            spans = [{"start": a, "end": b} for (role, _), (a, b) in parse(formatted) if role == learn_from]
            rows.append((formatted, spans))
        return pd.DataFrame(rows, columns=["formatted", "loss_spans"])

    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return whole.select("conv_id", write("turns").alias("_w")).select("conv_id", "_w.formatted", "_w.loss_spans")


def read_back(formatted: DataFrame) -> DataFrame:
    """(conv_id, turns, loss_text): what the formatted text and its loss spans say, unescaped."""
    limit_batch_bytes()

    @F.pandas_udf("turns array<struct<role:string, text:string>>, loss_text string")
    def read(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, spans):
            turns = [{"role": role, "text": said} for (role, said), _ in parse(text)]
            rows.append((turns, "".join(_marks_restored(text[s["start"]:s["end"]]) for s in own)))
        return pd.DataFrame(rows, columns=["turns", "loss_text"])

    return (formatted.select("conv_id", "formatted", read("formatted", "loss_spans").alias("_r"))
            .select("conv_id", "formatted", "_r.turns", "_r.loss_text"))
