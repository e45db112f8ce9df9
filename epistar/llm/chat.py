"""Format conversations for training with a compiled chat template, and read them back."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from epistar.llm.batches import record_batches, sliced
from epistar.llm.templates import compile_template, unescape

#: Only control strings contain "<|"; the escape filter breaks up those in roles and texts.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TEMPLATE = (
    "{% for turn in turns %}<|turn|>{{ turn.role | escape }}<|text|>"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}<|end|>\n{% endfor %}"
)
#: Characters after which a new part of a conversation begins.
PART_CHARS = 1 << 18

PARTS = "part long, formatted string, learned array<struct<start:int,end:int>>"


def format_conversations(turns: DataFrame, template: str = TEMPLATE, part_chars: int = PART_CHARS) -> DataFrame:
    """Render every conversation with a template that loops over ``turns``.

    Returns conv_id, part, formatted, and learned: the spans of ``formatted`` (code points) inside
    generation markers. Long conversations come in several parts, to be joined in order; parts end
    between printed pieces. Turns are ordered by turn, then role and text, so ties and repeated rows
    have a fixed order; null turns come first, null roles and texts read as empty. Rows with a null
    conv_id form one conversation. Turns stream through a task, whatever a conversation's length.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        write = compile_template(template)
        rows = (row for batch in sliced(batches) for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True))
        for conv, own in groupby(rows, itemgetter(0)):
            part, pieces, spans, at = 0, [], [], 0
            for text, learned in write({"turns": ({"role": role or "", "text": said or ""} for _, role, said in own)}):
                if at >= part_chars:
                    yield conv, part, "".join(pieces), spans
                    part, pieces, spans, at = part + 1, [], [], 0
                if learned:
                    spans.append({"start": at, "end": at + len(text)})
                pieces.append(text)
                at += len(text)
            yield conv, part, "".join(pieces), spans

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return record_batches(parts(batches), {"conv_id": pa.int64(), "part": pa.int64(), "formatted": pa.string(), "learned": pa.list_(span)}, text=2)

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(render, f"conv_id {kind}, {PARTS}")


def read_turns(parts: Iterator[str]) -> Iterator[tuple[str, str]]:
    """The roles and texts in a formatted conversation, given its parts in order."""
    rest = ""
    for part in parts:
        *turns, rest = (rest + part).split(f"{END}\n")
        for turn in turns:
            role, text = turn.removeprefix(TURN).split(TEXT)
            yield unescape(role), unescape(text)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and summarize each in one row.

    Digests cover the turns (role, newline, text, newline) and the learned text. The parts must come
    as ``format_conversations`` returns them: in order, a conversation in one partition.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in sliced(batches, "formatted") for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "learned")), strict=True))
        for conv, own in groupby(rows, itemgetter(0)):
            turns, learned, n_turns, learned_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0

            def parts(own: Iterator = own, learned: "hashlib._Hash" = learned) -> Iterator[str]:
                nonlocal learned_chars, chars
                for _, text, spans in own:
                    chars += len(text)
                    for span in spans:
                        said = unescape(text[span["start"] : span["end"]])
                        learned.update(said.encode())
                        learned_chars += len(said)
                    yield text

            for role, text in read_turns(parts()):
                turns.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            yield conv, n_turns, turns.hexdigest(), learned_chars, learned.hexdigest(), chars

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, text = pa.int64(), pa.string()
        fields = {"conv_id": number, "n_turns": number, "turns_sha256": text, "loss_chars": number, "loss_sha256": text, "formatted_chars": number}
        return record_batches(digests(batches), fields)

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(summarize, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
