"""Finds passwords, keys and other secrets in text.

Three patterns find secrets that name themselves.  Secrets that don't are
random strings, and a tokenizer's vocabulary tells those from language: it has
learnt what people write, so words take few tokens and random characters take
one token for every character or two.  Long strings of letters and digits with
few characters per token are reported, except for digests and identifiers,
which look random but aren't secret.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from tillcast.llm.text_arrays import slices

KINDS = ("assign", "access", "hex", "random")
LEAST_CHARS = 20
MOST_CHARS_PER_TOKEN = 2.0
#: Characters that must stand in runs of four or more letters and digits.
LEAST_TELLING = 16
#: The split pattern of the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_ASSIGN = re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
#: Characters of MD5, SHA-1 and SHA-2 digests in hexadecimal.
_DIGEST_CHARS = {32, 40, 56, 64, 96, 128}
_HEX = re.compile(rb"[0-9a-f]+|[0-9A-F]+")
_RUN = re.compile(rb"[A-Za-z0-9]{4,}")
_UUID = re.compile(rb"[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}")


def _table(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_DIGITS = bytes(range(0x30, 0x3A))
_UPPER = bytes(range(0x41, 0x5B))
_LETTERS = _UPPER + bytes(range(0x61, 0x7B))
_HEX_RUN = _table(_DIGITS + b"abcdef")
_STRING_RUN = _table(_LETTERS + _DIGITS + b"+/_=-")
_KEYWORDS = (b"passw", b"secret", b"token", b"api")

Span = tuple[int, int, int]


@functools.lru_cache(maxsize=2)
def vocabulary(path: str) -> tiktoken.Encoding:
    """A tiktoken vocabulary from a file of base-64 tokens and ranks."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def looks_random(string: bytes, count_tokens: Callable[[str], int]) -> bool:
    """Whether an ASCII string takes so many tokens that no one can have written it.

    Only its runs of letters and digits count that are long enough to tell and
    aren't numbers: dates, telephone and book numbers and paths take many
    tokens too.
    """
    if len(string) < LEAST_CHARS or _UUID.fullmatch(string) or len(string) in _DIGEST_CHARS and _HEX.fullmatch(string):
        return False
    runs = [r for r in _RUN.findall(string) if not r.isdigit()]
    size = sum(map(len, runs))
    if size < LEAST_TELLING or 5 * sum(c in _LETTERS for r in runs for c in r) < size:
        return False
    return size <= MOST_CHARS_PER_TOKEN * sum(count_tokens(r.decode("ascii")) for r in runs)


def _named(text: bytes) -> list[Span]:
    """Assignments and access keys, as (kind, start, end) in bytes."""
    found: list[Span] = []
    low = text.lower()
    if any(k in low for k in _KEYWORDS):
        found += [(0, m.start(), m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    if b"AKIA" in text:
        found += [(1, m.start(), m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return found


def secret_spans(texts: pa.Array, count_tokens: Callable[[str], int]) -> list[list[Span]]:
    """(start, kind, end) of all secrets of each text in order, in code points; nulls have none."""
    out: list[list[Span]] = [[] for _ in range(len(texts))]
    for at, part in slices(texts):
        raw, offsets = part.data.tobytes(), part.offsets.tolist()
        found: dict[int, list[Span]] = {}
        for i in range(len(part)):
            if spans := _named(raw[offsets[i]:offsets[i + 1]]):
                found[i] = spans
        for kind, members, least in ((2, _HEX_RUN, 24), (3, _STRING_RUN, LEAST_CHARS)):
            starts, ends, _ = part.runs_of(members)
            long = np.flatnonzero(ends - starts >= least)
            owner = np.searchsorted(part.offsets, starts[long], "right") - 1
            for i, start, end in zip(owner.tolist(), starts[long].tolist(), ends[long].tolist()):
                known = found.setdefault(i, [])
                a, b = start - offsets[i], end - offsets[i]
                if kind == 2 or looks_random(raw[start:end], count_tokens) and all(b <= s or e <= a for _, s, e in known):
                    known.append((kind, a, b))
        for i, spans in found.items():
            text = raw[offsets[i]:offsets[i + 1]]
            place = (lambda p: p) if text.isascii() else (lambda p, t=text: len(t[:p].decode("utf-8", "replace")))
            out[at + i] = sorted((place(a), kind, place(b)) for kind, a, b in spans)
    return out


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(documents: DataFrame, vocabulary_file: str) -> DataFrame:
    """Counts and places of the secrets in every document.

    Null and empty texts have none.  ``spans`` lists all as kind:start:end in
    code points, by start; ``base_sha256`` is the digest of that list without
    the random strings.  Columns besides doc_id and text are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = vocabulary(vocabulary_file)
        for batch in batches:
            each = secret_spans(batch.column("text"), lambda s: len(encoding.encode_ordinary(s)))
            counts = {f"n_{k}": pa.array([sum(s[1] == i for s in spans) for spans in each], pa.int64())
                      for i, k in enumerate(KINDS)}
            named = [_joined([s for s in spans if s[1] != 3]) for spans in each]
            digests = [hashlib.sha256(x.encode()).hexdigest() for x in named]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts.values(), pa.array(digests, pa.string()),
                 pa.array([_joined(spans) for spans in each], pa.string())],
                names=["doc_id", *counts, "base_sha256", "spans"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string")


def redact_secrets(documents: DataFrame, vocabulary_file: str, mask: str = "[secret]") -> DataFrame:
    """The same rows and columns with every secret in ``text`` replaced by ``mask``; null texts stay null."""

    def clean(text: str, spans: list[Span]) -> str:
        parts, at = [], 0
        for start, _, end in spans:
            if start >= at:
                parts += [text[at:start], mask]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = vocabulary(vocabulary_file)
        for batch in batches:
            column = batch.schema.get_field_index("text")
            texts = batch.column(column)
            each = secret_spans(texts, lambda s: len(encoding.encode_ordinary(s)))
            hit = [i for i, spans in enumerate(each) if spans]
            if hit:
                new = pa.array([clean(texts[i].as_py(), each[i]) for i in hit], texts.type)
                mark = np.zeros(len(texts), bool)
                mark[hit] = True
                texts = pc.replace_with_mask(texts, pa.array(mark), new)
            yield batch.set_column(column, batch.schema.field(column), texts)

    return documents.mapInArrow(run, documents.schema)


def document_secrets(spark: SparkSession, source_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Secrets in all ``documents``; the vocabulary defaults to byte_bpe_50k.tiktoken in $TOKENIZER_DIR."""
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return scan_secrets(spark.read.parquet(f"{source_dir}/documents.parquet"), path)
