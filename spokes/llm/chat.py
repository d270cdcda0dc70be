"""Chat formatting: conversations as training windows of a token budget.

A turn is written as ``<|turn|>role<|text|>text<|end|>``. Control strings inside roles and texts, those of
other common templates included, are escaped reversibly.

Long conversations are cut between turns. The running sum of turn tokens deals a conversation out to
segments of bounded size, whatever its length; in a segment, each window takes as many new turns
as fit. A window begins with the conversation's system turn and repeats a little of what came before. The loss
mask covers new assistant texts only, so each is learned once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokes.llm.token_files import library_ids
from spokes.session import checkpointed

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Control strings after their first character, ``<`` or ``[``. A backslash in between makes them text.
_CONTROL = r"(\||/?s>|/?INST\]|</?SYS>>)"
#: Turns whose running sums are made in one group.
_BLOCK_TURNS = 1024


@dataclass(frozen=True)
class Budget:
    """Tokens of a window, of the history that it may repeat, and of the segments that are packed one by one."""

    window: int = 2048
    history: int = 256
    segment: int = 65_536

    def __post_init__(self) -> None:
        if not 0 <= self.history < self.window <= self.segment:
            raise ValueError("history must be shorter than a window, and a window no longer than a segment")


def escape(text: Column) -> Column:
    """Put a backslash into each control string, one more where there are some; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), rf"([<\[])(\\*){_CONTROL}", r"$1$2\\$3")


def unescape(text: str) -> str:
    return re.sub(rf"([<\[])(\\*)\\{_CONTROL}", r"\1\2\3", text)


WINDOW_TYPE = (
    "array<struct<start_token: bigint, text: string, loss_spans: array<struct<start: int, end: int>>,"
    " n_tokens: bigint, n_turns: int, n_repeated: int>>"
)


def format_conversations(turns: DataFrame, tokenizer_config: str, budget: Budget = Budget()) -> DataFrame:
    """Training windows of conversations given as rows (conv_id, turn, role, text).

    Returns rows (conv_id, start_token, text, loss_spans, n_tokens, n_turns, n_repeated). ``start_token`` is how many
    tokens the conversation has before the window's new turns; windows are in its order. The first
    ``n_repeated`` of the ``n_turns`` stood in earlier windows. ``loss_spans`` are character positions in ``text``.

    Tags count as one token each. A turn too long for any window gets one of its own and is not cut. Turns go by
    ``turn``, nulls first, then by role and text; repeated rows are repeated turns. A null role or text is
    empty. Other columns are not read.
    """
    role, text = escape(F.col("role")), escape(F.col("text"))
    tokens = F.size(library_ids(F.concat(role, F.lit("\n"), text), tokenizer_config, end_id=0)) + 2
    turns = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), tokens.cast("bigint").alias("tokens"))
    turns = checkpointed(turns.withColumn("block", F.floor(F.col("turn") / _BLOCK_TURNS)))

    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    blocks = turns.groupBy("conv_id", "block").agg(F.sum("tokens").alias("tokens"))
    blocks = blocks.select(F.col("conv_id").alias("c"), F.col("block").alias("b"), F.sum("tokens").over(earlier("conv_id").orderBy("block")).alias("before_block"))
    in_block = F.sum("tokens").over(earlier("conv_id", "block").orderBy("turn", "role", "text"))
    before = F.coalesce(in_block, F.lit(0)) + F.coalesce("before_block", F.lit(0))
    turns = turns.join(blocks, F.col("conv_id").eqNullSafe(F.col("c")) & F.col("block").eqNullSafe(F.col("b"))).withColumn("before", before)

    system = turns.filter("before = 0 and role = 'system'").select(F.col("conv_id").alias("c"), F.struct("text", "tokens").alias("system"))
    # The last turns of a segment are history to the next one.
    segment = F.floor(F.col("before") / budget.segment)
    is_history = (segment + 1) * budget.segment - F.col("before") <= budget.history
    dealt = turns.select("conv_id", "before", "role", "text", "tokens", segment.alias("own"), F.explode(F.when(is_history, F.array(segment, segment + 1)).otherwise(F.array(segment))).alias("segment"))
    turn = F.struct("before", (F.col("segment") == F.col("own")).alias("new"), "role", "text", "tokens")
    segments = dealt.groupBy("conv_id", "segment").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    segments = segments.join(system, F.col("conv_id").eqNullSafe(F.col("c")), "left")
    windows = F.arrow_udf(_packer(budget), WINDOW_TYPE)("turns", "system")
    return segments.select("conv_id", F.explode(windows).alias("window")).select("conv_id", "window.*")


def _packer(budget: Budget) -> Callable[[pa.Array, pa.Array], pa.Array]:
    kind = pa.list_(pa.struct([
        ("start_token", pa.int64()), ("text", pa.string()), ("loss_spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        ("n_tokens", pa.int64()), ("n_turns", pa.int32()), ("n_repeated", pa.int32()),
    ]))
    return lambda segments, systems: pa.array([list(pack_windows(t.as_py(), s.as_py(), budget)) for t, s in zip(segments, systems)], kind)


def pack_windows(turns: list[dict], system: dict | None, budget: Budget) -> Iterator[dict]:
    """Windows of one segment. Its turns are in order and may begin with history of the segment before."""
    sums = np.cumsum([0, *(t["tokens"] for t in turns)])
    new = next((k for k, t in enumerate(turns) if t["new"]), len(turns))
    while new < len(turns):
        at_start = turns[new]["before"] == 0
        head = [] if at_start or system is None else [{"role": "system", "tokens": system["tokens"], "text": system["text"]}]
        room = budget.window - sum(t["tokens"] for t in head)
        history = max(0, min(budget.history, room - turns[new]["tokens"]))
        first = int(np.searchsorted(sums, sums[new] - history))
        if head and turns[first]["before"] == 0:
            first += 1  # the system turn is there already
        end = max(new + 1, int(np.searchsorted(sums, sums[first] + room, "right")) - 1)
        yield _render([*head, *turns[first:end]], len(head) + new - first, turns[new]["before"])
        new = end


def _render(turns: list[dict], n_repeated: int, start_token: int) -> dict:
    text, spans, size = [], [], 0
    for k, turn in enumerate(turns):
        head = TURN + turn["role"] + TEXT
        if k >= n_repeated and turn["role"] == "assistant":
            spans.append({"start": size + len(head), "end": size + len(head) + len(turn["text"])})
        text += [head, turn["text"], END]
        size += len(head) + len(turn["text"]) + len(END)
    return {
        "start_token": start_token, "text": "".join(text), "loss_spans": spans,
        "n_tokens": sum(t["tokens"] for t in turns), "n_turns": len(turns), "n_repeated": n_repeated,
    }


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a window."""
    turns = (turn.split(TEXT, 1) for turn in text.removesuffix(END).split(END + TURN))
    return [(unescape(role.removeprefix(TURN)), unescape(words)) for role, words in turns]


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows hold, read back from their texts, as one row per conversation.

    ``n_turns`` and ``turns_sha256`` are of the turns (role, line feed, text, line feed), ``loss_chars`` and ``loss_sha256`` of
    all text under the loss mask, ``formatted_chars`` of the windows as they are. Digests are updated window by window, so
    no conversation is held whole.
    """
    ordered = windows.select("conv_id", "start_token", "text", "loss_spans", "n_repeated").repartition("conv_id").sortWithinPartitions("conv_id", "start_token")
    kind = windows.schema["conv_id"].dataType.simpleString()
    columns = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint, n_windows bigint"
    return ordered.mapInArrow(_digests, f"conv_id {kind}, {columns}")


class _Digest:
    def __init__(self, conv_id: object):
        self.conv_id, self.turns, self.loss = conv_id, hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = self.n_windows = 0

    def add(self, text: str, loss_spans: list[dict], n_repeated: int) -> None:
        for role, words in read_turns(text)[n_repeated:]:
            self.turns.update(f"{role}\n{words}\n".encode())
            self.n_turns += 1
        for span in loss_spans:
            words = unescape(text[span["start"] : span["end"]])
            self.loss.update(words.encode())
            self.loss_chars += len(words)
        self.formatted_chars += len(text)
        self.n_windows += 1

    def row(self) -> dict:
        return {
            "conv_id": self.conv_id, "n_turns": self.n_turns, "turns_sha256": self.turns.hexdigest(), "loss_chars": self.loss_chars,
            "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.formatted_chars, "n_windows": self.n_windows,
        }


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    open_one, kind = None, None
    for batch in batches:
        kind, rows = batch.schema.field("conv_id").type, []
        for conv_id, text, spans, n_repeated in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "loss_spans", "n_repeated"))):
            if open_one is None or open_one.conv_id != conv_id:
                rows += [open_one.row()] if open_one else []
                open_one = _Digest(conv_id)
            open_one.add(text, spans, n_repeated)
        yield _digest_batch(rows, kind)
    if open_one:
        yield _digest_batch([open_one.row()], kind)


def _digest_batch(rows: list[dict], kind: pa.DataType) -> pa.RecordBatch:
    number, text = pa.int64(), pa.string()
    kinds = {"conv_id": kind, "n_turns": number, "turns_sha256": text, "loss_chars": number, "loss_sha256": text, "formatted_chars": number, "n_windows": number}
    return pa.RecordBatch.from_pylist(rows, pa.schema(list(kinds.items())))
