"""Find credentials in documents: named patterns, and random strings that tokenize badly.

A vocabulary learned from ordinary text covers a word with few tokens, but needs about one token
for every one or two characters of a random key. Strings with few characters per token are
reported, unless they are digests of a usual length or identifiers such as UUIDs. Strings without a
digit must have a capital right after a small letter: long words and headings in a single case can
tokenize as badly as random letters, so random strings of that kind are not reported. Patterns with
a known form (assignments, access keys, long hexadecimal strings) are always reported.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistar.llm.batches import sliced
from epistar.workspace import read_table

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")

#: The split pattern that belongs to the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: What random strings have and words lack: letters with digits, or capitals inside.
MIXED = re.compile(r"[A-Za-z].*[0-9]|[0-9].*[A-Za-z]|[a-z][A-Z]")
LEAST_CHARS, SIGNS = 16, "+/_=-"
CANDIDATE = re.compile(rf"(?<![A-Za-z0-9{SIGNS}])[A-Za-z0-9{SIGNS}]{{{LEAST_CHARS},}}")
#: Digests (MD5, SHA-1, SHA-2) and UUIDs name content or records; they open nothing.
KNOWN = re.compile(r"(?:[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}|[0-9A-Fa-f]{128}|[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12})=*")

SPANS = "array<struct<kind:string,start:int,end:int>>"


def byte_vocabulary(tokenizer_dir: str) -> tiktoken.Encoding:
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def secret_finder(tokenizer_dir: str, max_chars_per_token: float = 2.0) -> Callable[[str], list[tuple[str, int, int]]]:
    """A function returning the ``(kind, start, end)`` spans of one text, by start, then kind."""
    encoding = byte_vocabulary(tokenizer_dir)

    def is_random(word: str) -> bool:
        if KNOWN.fullmatch(word) or not MIXED.search(word):
            return False
        return len(word) < max_chars_per_token * len(encoding.encode_ordinary(word))

    def free(start: int, end: int, taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
        """What named patterns leave of a string: it may be the other half of a key pair."""
        for _, first, last in taken:
            if first < end and last > start:
                yield start, first
                start = last
        yield start, end

    def find(text: str) -> list[tuple[str, int, int]]:
        found = [(0, *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
        found += [(1, *m.span()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
        found += [(2, *m.span()) for m in HEX.finditer(text)]
        taken = sorted(found, key=lambda span: span[1:])
        for m in CANDIDATE.finditer(text):
            for start, end in free(*m.span(), taken) if taken else [m.span()]:
                start = end - len(text[start:end].lstrip(SIGNS)) if taken else start
                if end - start >= LEAST_CHARS and is_random(text[start:end]):
                    found.append((3, start, end))
        return [(KINDS[kind], start, end) for start, kind, end in sorted((s, k, e) for k, s, e in found)]

    return find


def find_secrets(docs: DataFrame, tokenizer_dir: str | None = None, max_chars_per_token: float = 2.0) -> DataFrame:
    """Return ``doc_id`` and ``secrets``: every span as kind, start and end in code points.

    One row per input row, repeated rows included. Null and empty texts have no spans. Of a string that
    a named pattern covers in part, the rest is judged by itself. Other columns are ignored.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = secret_finder(folder, max_chars_per_token)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in sliced(batches):
            spans = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find(text or "")] for text in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "secrets"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, secrets {SPANS}")


def redact_secrets(docs: DataFrame, tokenizer_dir: str | None = None, max_chars_per_token: float = 2.0, mark: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by ``mark``; all rows and columns stay.

    Overlapping spans are replaced by one mark. Null texts stay null. ``n_chars``, if there,
    counts the characters of the new text.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    schema = docs.schema

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = secret_finder(folder, max_chars_per_token)
        for batch in sliced(batches):
            texts = []
            for text in batch.column("text").to_pylist():
                spans = find(text) if text else []
                if spans:
                    parts, at = [], 0
                    for _, start, end in spans:
                        if start >= at:
                            parts += [text[at:start], mark]
                        at = max(at, end)
                    text = "".join([*parts, text[at:]])
                texts.append(text)
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    redacted = docs.mapInArrow(redact, schema)
    return redacted.withColumn("n_chars", F.length("text").cast(schema["n_chars"].dataType)) if "n_chars" in docs.columns else redacted


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of all documents: counts by named pattern, a digest of their spans, and all spans."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in range(5)]
            for spans in batch.column("secrets").to_pylist():
                said = [(s["kind"], f"{s['kind']}:{s['start']}:{s['end']}") for s in spans]
                named = ",".join(text for kind, text in said if kind != "random")
                values = [sum(k == kind for k, _ in said) for kind in KINDS[:3]] + [hashlib.sha256(named.encode()).hexdigest(), ",".join(t for _, t in said)]
                for column, value in zip(columns, values, strict=True):
                    column.append(value)
            arrays = [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()] * 2, strict=True)]
            yield pa.record_batch([batch.column("doc_id"), *arrays], ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    found = find_secrets(read_table(spark, data_dir, "documents"))
    return found.mapInArrow(digests, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
