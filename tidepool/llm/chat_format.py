"""Format chat turns with a template that is only ever called, never looked into.

A template is a function ``render(messages, add_generation_prompt=False)``
from (role, text) pairs to one string.  A conversation is rendered turn by
turn: what a prefix with one more turn adds to the output is that turn's span.
A template whose longer output does not start with the shorter one has
rewritten history; its turn is flagged, since no span can then be trusted.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|nl|>"

TURN_COLUMNS = ("conv_id long, turn_no long, role string, piece string, start long, "
                "loss_start long, loss_end long, rewrites_history boolean")
DIGEST_COLUMNS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
ROWS_PER_BATCH = 1000


def escape(text: str) -> str:
    r"""Make control strings ordinary text: one more backslash inside every ``<|``, ``<\|``, ..."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def marked_turns(messages: list[tuple[str, str]], add_generation_prompt: bool = False) -> str:
    """The default template: every turn between control strings, which texts cannot contain."""
    out = "".join(f"{START}{escape(role).replace(chr(10), BREAK)}\n{escape(text)}{END}\n" for role, text in messages)
    return out + f"{START}assistant\n" * add_generation_prompt


def read_turn(piece: str) -> tuple[str, str]:
    """Role and text of one turn of ``marked_turns``."""
    role, text = piece.removeprefix(START).removesuffix(f"{END}\n").split("\n", 1)
    return unescape(role.replace(BREAK, "\n")), unescape(text)


def turn_spans(messages: list[tuple[str, str]], render: Callable) -> Iterator[tuple]:
    """(piece, start, loss_start, loss_end, rewrites_history) of each turn.

    The loss covers an assistant's text: it starts where the output would
    stand if the assistant were asked to speak, and ends before what the
    template adds after an empty answer.  Both are rendered once and looked for
    in later turns; only a turn without them needs them rendered anew.
    """
    before, prompt, tail = render([]), "", ""
    for i, (role, _) in enumerate(messages):
        after = render(messages[:i + 1])
        if not after.startswith(before):
            yield after, 0, None, None, True
            before = after
            continue
        loss_start = loss_end = None
        if role == "assistant":
            room = len(after) - len(before) - len(prompt) - len(tail)
            if not (prompt and tail and room >= 0 and after.startswith(prompt, len(before)) and after.endswith(tail)):
                asked, silent = render(messages[:i], True), render([*messages[:i], (role, "")])
                known = asked.startswith(before) and silent.startswith(asked) and after.startswith(asked)
                prompt, tail = (asked[len(before):], silent[len(asked):]) if known else ("", "")
                known = known and after.endswith(tail)
            else:
                known = True
            if known:
                loss_start, loss_end = len(before) + len(prompt), len(after) - len(tail)
        yield after[len(before):], len(before), loss_start, loss_end, False
        before = after


def map_conversations(d: DataFrame, order: list[str], rows: Callable[[Iterable], Iterator[tuple]], columns: str) -> DataFrame:
    """What ``rows`` makes of (conv_id, its rows by ``order``) pairs.

    Many short conversations pass through one call, which costs far less than
    a call for each.
    """
    names, kinds = zip(*(c.split() for c in columns.split(", ")))
    types = [{"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}[k] for k in kinds]

    def run(batches):
        every = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        out = rows((conv_id, list(found)) for conv_id, found in groupby(every, itemgetter(0)))
        while some := list(islice(out, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), types)], list(names))

    return d.repartition("conv_id").sortWithinPartitions("conv_id", *order).mapInArrow(run, columns)


def format_conversations(turns: DataFrame, render: Callable = marked_turns) -> DataFrame:
    """One row per turn: its piece of the formatted conversation and where it lies.

    Joining the pieces of a conversation by ``turn_no`` gives its full output.
    ``start``, ``loss_start`` and ``loss_end`` count characters from the
    conversation's start; the loss span is null for turns not learnt from.
    After a turn with ``rewrites_history``, ``piece`` holds the whole output up
    to that turn.

    Odd input: null roles and texts are empty; rows of a conversation with equal
    or null turns follow in order of role and text; null conversation ids form
    one conversation; other columns are ignored.  A conversation is held in one
    task while it is rendered, as any template needs all earlier turns.
    """
    def rows(conversations):
        for conv_id, turns_of in conversations:
            messages = [(role, text) for _, _, role, text in turns_of]
            for i, span in enumerate(turn_spans(messages, render)):
                yield conv_id, i, messages[i][0], *span

    d = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return map_conversations(d, ["turn", "role", "text"], rows, TURN_COLUMNS)


def conversation_digests(pieces: DataFrame) -> DataFrame:
    """Per conversation, digests of what can be read back from its formatted pieces.

    n_turns; turns_sha256 over role, newline, text, newline of each turn;
    loss_chars and loss_sha256 over all text learnt from; formatted_chars.
    """
    def sha(text: str) -> str:
        return hashlib.sha256(text.encode("utf-8")).hexdigest()

    def rows(conversations):
        for conv_id, pieces_of in conversations:
            full = "".join(p[2] for p in pieces_of)
            turns = "".join("%s\n%s\n" % read_turn(full[start:start + len(piece)]) for _, _, piece, start, _, _ in pieces_of)
            loss = "".join(unescape(full[a:b]) for *_, a, b in pieces_of if a is not None)
            yield conv_id, len(pieces_of), sha(turns), len(loss), sha(loss), len(full)

    return map_conversations(pieces.select("conv_id", "turn_no", "piece", "start", "loss_start", "loss_end"), ["turn_no"],
                             rows, DIGEST_COLUMNS)
