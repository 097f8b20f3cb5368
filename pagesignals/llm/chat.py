r"""Chat transcripts as training text, with the spans that count for the loss.

A template is any function from turns to text. It is treated as a black box:
each conversation is rendered turn by turn, and what a render adds to the one
before is that turn's span. A template that changes earlier text when a turn is
added is reported, since spans found before would then be wrong.

:func:`tagged` is the template at hand. Control strings inside texts are broken
up with a backslash, so a text can't end its turn or open another one.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]  # role and text
#: First characters of control strings, also of ones that overlap, and backslashes.
_CONTROL = re.compile(r"\\|<(?=\||/?s>)|\|(?=>)|\[(?=/?INST\])")
_TURN = re.compile(r"<\|(.*?)\|>\n(.*?)<\|end\|>\n", re.DOTALL)
_SPANS = "array<struct<start:int,end:int>>"
_FORMATTED = f"conv_id long, text string, turns {_SPANS}, loss {_SPANS}, rewrites boolean"


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


@functools.cache
def _tagged_turn(turn: Turn) -> str:
    return f"<|{escape(turn[0])}|>\n{escape(turn[1])}<|end|>\n"


def tagged(turns: list[Turn]) -> str:
    if len(turns) == 1:  # another conversation begins, so only one is ever remembered
        _tagged_turn.cache_clear()
    return "".join(map(_tagged_turn, turns))


def read_tagged(text: str) -> list[Turn]:
    """The turns that :func:`tagged` was given."""
    return [(unescape(role), unescape(said)) for role, said in _TURN.findall(text)]


def _shared(one: str, two: str) -> int:
    """Length of the common beginning, by halving."""
    low, high = 0, min(len(one), len(two))
    while low < high:
        middle = (low + high + 1) // 2
        if one[low:middle] == two[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def locate(turns: list[Turn], render: Callable[[list[Turn]], str], trained: str = "assistant") -> tuple[str, list, list, bool]:
    """The full text, each turn's span, the spans of the trained role's texts, and whether history was rewritten."""
    before, spans, loss, rewrites = "", [], [], False
    for k, (role, _) in enumerate(turns):
        now = render(turns[: k + 1])
        start = len(before)
        if not now.startswith(before):
            rewrites, start = True, _shared(before, now)
        spans.append((start, len(now)))
        if role == trained:  # two texts without a common letter show where the template puts a text
            one, two = (render([*turns[:k], (role, x)]) for x in "ab")
            head = _shared(one, two)
            loss.append((head, len(now) - (len(one) - head - 1)))
        before = now
    return before, spans, loss, rewrites


def format_conversations(rows: DataFrame, render: Callable[[list[Turn]], str] = tagged) -> DataFrame:
    """One row per conversation: conv_id, text, turns, loss and rewrites.

    ``rows`` has conv_id, turn, role and text. Turns are taken in order; of rows
    with the same turn number, by role and text. Null roles and texts are empty.
    Spans are character positions, end exclusive.
    """

    def formatted(frames):
        for frame in frames:
            out = []
            for turns in frame["said"]:
                text, spans, loss, rewrites = locate([(t["role"], t["text"]) for t in turns], render)
                as_rows = lambda found: [{"start": a, "end": b} for a, b in found]
                out.append((text, as_rows(spans), as_rows(loss), rewrites))
            yield pd.concat([frame[["conv_id"]], pd.DataFrame(out, columns=["text", "turns", "loss", "rewrites"])], axis=1)

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    said = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("said"))
    return said.mapInPandas(formatted, _FORMATTED)


def digests(formatted: DataFrame) -> DataFrame:
    """What the text of each conversation says when it is read back.

    conv_id, n_turns, turns_sha256 (of role, newline, text, newline for each
    turn), loss_chars and loss_sha256 (of all text under the loss spans), and
    formatted_chars.
    """

    def read(frames):
        digest = lambda text: hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
        for frame in frames:
            out = []
            for conv, text, loss in zip(frame["conv_id"], frame["text"], frame["loss"], strict=True):
                turns = read_tagged(text)
                trained = "".join(unescape(text[s["start"] : s["end"]]) for s in loss)
                out.append((conv, len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(trained), digest(trained), len(text)))
            yield pd.DataFrame(out, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", "text", "loss").mapInPandas(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
