"""Chat transcripts rebuilt from an event log and rendered for training.

An event log holds one row per thing that happened to a message:

* ``delta``: a streamed piece of text, appended to the message;
* ``edit``: the whole text is replaced;
* ``regenerate``: the text is discarded, and later deltas start it anew.

Events are partitioned by conversation and message, sorted by sequence number
and folded into the final text; messages follow one another by the sequence
number of their first event. The fold of one message touches nothing else, so
a long conversation is folded by many tasks and only its final messages meet.

Rendered, a turn reads ``### role: text</turn>`` and a line break. In roles
and texts a backslash is doubled and the marks of the template are broken up
with one, so that any text survives rendering and ``parse_chat`` returns it.

Missing roles and texts count as empty, an unknown kind of event changes
nothing, events without a sequence number come first, and equal numbers are
told apart by kind and text. Exact repeats of a row are two events. A log
without rows gives no conversations; columns besides those named are ignored.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import (
    ArrayType, LongType, StringType, StructField, StructType,
)

OPEN, CLOSE = "### ", "</turn>\n"

SPAN = StructType([StructField("start", LongType()), StructField("end", LongType())])
TURN = StructType([StructField("role", StringType()), StructField("text", StringType())])
CHAT = StructType([StructField("formatted", StringType()), StructField("loss_spans", ArrayType(SPAN))])

_HASHES = re.compile("#(?=#)")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_HEADER = re.compile(r"### ((?:[^:\\]|\\.)*): ", re.DOTALL)


def escape(text: str) -> str:
    return _HASHES.sub(r"#\\", text.replace("\\", "\\\\")).replace("</turn>", "<\\/turn>")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def render(turns: list[dict], learned_role: str = "assistant") -> dict:
    """The transcript of ``turns`` and the spans of the texts to learn."""
    parts, spans, at = [], [], 0
    for turn in turns:
        role, text = turn["role"] or "", escape(turn["text"] or "")
        header = f"{OPEN}{escape(role).replace(':', chr(92) + ':')}: "
        parts += header, text, CLOSE
        if role == learned_role:
            spans.append({"start": at + len(header), "end": at + len(header) + len(text)})
        at += len(header) + len(text) + len(CLOSE)
    return {"formatted": "".join(parts), "loss_spans": spans}


def parse(formatted: str | None) -> list[dict]:
    """The turns of a rendered transcript, unescaped."""
    turns = []
    for piece in (formatted or "").split(CLOSE)[:-1]:
        header = _HEADER.match(piece)
        turns.append({"role": unescape(header.group(1)), "text": unescape(piece[header.end():])})
    return turns


@F.arrow_udf(CHAT)
def render_chat(turns: pa.Array) -> pa.Array:
    """``array<struct<role, text>>`` to transcript and loss spans."""
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.array([render(t.as_py() or []) for t in turns],
                    pa.struct([("formatted", pa.string()), ("loss_spans", pa.list_(span))]))


@F.arrow_udf(ArrayType(TURN))
def parse_chat(formatted: pa.Array) -> pa.Array:
    """The turns of a transcript written by ``render_chat``."""
    return pa.array([parse(f.as_py()) for f in formatted],
                    pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))


@F.arrow_udf(ArrayType(StringType()))
def learned_texts(formatted: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts under the loss mask, unescaped, in order."""
    return pa.array([[unescape(f.as_py()[s["start"]:s["end"]]) for s in found.as_py()]
                     for f, found in zip(formatted, spans)], pa.list_(pa.string()))


def fold_events(events: Column) -> Column:
    """Final text of one message from its events (kind, text) in order."""
    def step(pieces: Column, event: Column) -> Column:
        text = F.array(F.coalesce(event["text"], F.lit("")))
        return (F.when(event["kind"] == "delta", F.concat(pieces, text))
                 .when(event["kind"] == "edit", text)
                 .when(event["kind"] == "regenerate", F.array().cast("array<string>"))
                 .otherwise(pieces))

    return F.aggregate(events, F.array().cast("array<string>"), step, lambda p: F.array_join(p, ""))


def rebuild_conversations(events: DataFrame) -> DataFrame:
    """Fold an event log (conv_id, message_id, seq, kind, role, text) into one
    row per conversation: conv_id, formatted, loss_spans."""
    messages = (events.groupBy("conv_id", "message_id")
                .agg(F.array_sort(F.collect_list(F.struct("seq", "kind", "text"))).alias("events"),
                     F.min("seq").alias("first_seq"), F.max("role").alias("role"))
                .select("conv_id", F.struct("first_seq", "message_id", "role",
                                            fold_events(F.col("events")).alias("text")).alias("m")))
    return (messages.groupBy("conv_id").agg(F.array_sort(F.collect_list("m")).alias("turns"))
            .select("conv_id", render_chat(F.transform("turns", lambda m: F.struct(m["role"], m["text"]))).alias("chat"))
            .select("conv_id", "chat.*"))
