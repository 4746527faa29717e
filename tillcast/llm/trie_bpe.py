"""Byte-pair encoding of whole texts by walking a trie of their distinct words.

The encoding of a prefix of a word is known once its last token is known: the
tokens before it are the encoding of the shorter prefix it leaves.  So each
trie node keeps one last token, worked out from the nodes above it, and words
that share a prefix share that work.  The words are walked in sorted order,
which is the depth-first order of their trie; the stack of last tokens on the
path from the root is all that has to be held.

A token can follow another if merging the two next to each other would leave
both whole.  That depends on the pair alone and is remembered.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tillcast.llm.word_ids import WordIds, gather

NEVER = 1 << 40
WORDS_AT_ONCE = 4096
KEPT_PIECES = 250_000
KEPT_PAIRS = 300_000


def _split_pattern(spec: dict | None) -> regex.Pattern:
    """The pattern of splitting rules that keep its matches, drop white space and spell the rest in bytes."""
    match (spec or {}).get("pretokenizers"):
        case [{"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
              {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}]:
            return regex.compile(pattern)
    raise ValueError("only tokenizers that drop white space give a word the same ids wherever it stands")


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if it can be seen, else one from 256 on."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in seen]
    return {b: chr(b) for b in seen} | {b: chr(256 + i) for i, b in enumerate(rest)}


BYTE_LETTERS = _byte_letters()


class TrieEncoder:
    """Encodes words with the vocabulary and merges of a ``tokenizers`` BPE file.

    The file's own normalizer and split pattern are used as they are.  Files
    whose tokens hold white space are refused with a ValueError.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        library = Tokenizer.from_file(path)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.rank = {(self.vocab[a], self.vocab[b]): i for i, (a, b) in enumerate(merges)}
        self.made: dict[int, tuple[int, int, int]] = {}  # token: its two halves and the rank of their merge
        for i, (a, b) in enumerate(merges):
            self.made.setdefault(self.vocab[a + b], (self.vocab[a], self.vocab[b], i))
        self.follows: dict[tuple[int, int], bool] = {}
        self.tails = {t[i:] for t in self.vocab for i in range(len(t))}
        self.size = {i: len(t) - len(self.suffix) * (bool(self.suffix) and t.endswith(self.suffix) and t != self.suffix)
                     for t, i in self.vocab.items()}
        self.pieces: dict[str, tuple[int, ...]] = {}
        self.pattern = _split_pattern(spec["pre_tokenizer"])
        strings = self.vocab | self.special
        self.texts = [b""] * (max(strings.values()) + 1)
        for t, i in strings.items():
            self.texts[i] = t.encode()

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The parts that stand at one edge of a token while it is being merged, each with the rank that ends it."""
        out, ends = [(token, NEVER)], NEVER
        while token in self.made:
            ends = self.made[token][2]
            token = self.made[token][side]
            out.append((token, ends))
        return out

    def can_follow(self, left: int, right: int) -> bool:
        """Whether merging ``left`` and ``right`` side by side leaves both as they are."""
        key = (left, right)
        if (known := self.follows.get(key)) is None:
            known = True
            for b, b_ends in self._edge(right, 0):
                for a, a_ends in self._edge(left, 1):
                    # Merges of one rank run from left to right, so the left token's own merge comes first.
                    rank = self.rank.get((a, b), NEVER)
                    if rank < a_ends and rank <= b_ends and rank != NEVER:
                        known = False
            self.follows[key] = known
        return known

    def encode_sorted(self, pieces: list[str]) -> Iterator[tuple[int, ...]]:
        """Token ids of distinct pieces that are in sorted order."""
        vocab, tails, follows, can_follow = self.vocab, self.tails, self.follows, self.can_follow
        suffix, size = self.suffix, self.size
        before, last = "", [0]
        for piece in pieces:
            shared, n = 0, len(piece)
            for a, b in zip(before, piece):
                if a != b:
                    break
                shared += 1
            # With a word-end suffix the last character differs from the same character within a word.
            del last[min(shared, n - 1 if suffix else n) + 1:]
            for end in range(len(last), n + 1):
                ending = suffix if end == n else ""
                for start in range(end - 1, -1, -1):
                    part = piece[start:end] + ending
                    token = vocab.get(part)
                    if token is None:
                        if part not in tails:
                            raise ValueError(f"the vocabulary can't spell {piece!r}")
                    elif start == 0 or (follows[key] if (key := (last[start], token)) in follows else can_follow(*key)):
                        last.append(token)
                        break
                else:
                    raise ValueError(f"the vocabulary can't spell {piece!r}")
            ids, at = [], n
            while at:
                ids.append(last[at])
                at -= size[last[at]]
            if suffix:
                last.pop()
            before = piece
            ids.reverse()
            yield tuple(ids)

    def _split(self, words: list[str]) -> list[list[str | int]]:
        """The pieces of each word as the tokenizer splits it; a special token stands as its id."""
        out: list[list[str | int]] = [[] for _ in words]
        plain = []
        for i, word in enumerate(words):
            if not word.isprintable() or self.special_pattern and self.special_pattern.search(word):
                parts = self.special_pattern.split(word) if self.special_pattern else [word]
                for part in parts:
                    if part in self.special:
                        out[i].append(self.special[part])
                    elif part:
                        clean = self.normalizer.normalize_str(part) if self.normalizer else part
                        out[i] += [p for p, _ in self.splitter.pre_tokenize_str(clean)]
            else:
                plain.append(i)
        for at in range(0, len(plain), WORDS_AT_ONCE):
            some = plain[at:at + WORDS_AT_ONCE]
            joined = " ".join([words[i] for i in some])
            clean = self.normalizer.normalize_str(joined) if self.normalizer else joined
            find = self.pattern.findall
            for i, word in zip(some, clean.split(" "), strict=True):
                out[i] = find(word) if word.isascii() else [
                    p.encode().decode("latin-1").translate(BYTE_LETTERS) for p in find(word)]
        return out

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in a row, and the number of ids of each."""
        split = self._split(words)
        pieces = self.pieces
        new = sorted({p for parts in split for p in parts if p.__class__ is str and p not in pieces})
        if len(pieces) + len(new) > KEPT_PIECES:  # forget and start again, to bound memory
            pieces.clear()
            new = sorted({p for parts in split for p in parts if p.__class__ is str})
        if len(self.follows) > KEPT_PAIRS:
            self.follows.clear()
        pieces.update(zip(new, self.encode_sorted(new)))
        flat: list[int] = []
        lengths = np.zeros(len(words), np.int64)
        for i, parts in enumerate(split):
            before = len(flat)
            for p in parts:
                if p.__class__ is str:
                    flat += pieces[p]
                else:
                    flat.append(p)
            lengths[i] = len(flat) - before
        return np.array(flat, np.uint32), lengths

    @functools.cached_property
    def _spelling(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lengths = np.array([len(t) + 1 for t in self.texts], np.int64)
        return np.frombuffer(b"".join(t + b" " for t in self.texts), np.uint8), np.cumsum(lengths) - lengths, lengths

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens of ``ids`` joined by spaces, in UTF-8: what a tokenizer file without a decoder gives."""
        flat, starts, lengths = self._spelling
        return gather(flat, starts[ids], lengths[ids])[:-1].tobytes()


@functools.lru_cache(maxsize=2)
def _encoder(path: str) -> tuple[TrieEncoder, WordIds]:
    """One encoder for each file and Python worker, kept from task to task."""
    encoder = TrieEncoder(path)
    return encoder, WordIds(encoder.encode_words)


def encode_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id and ``ids`` (array of int) of every document; null and empty texts have no ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, words = _encoder(tokenizer_file)
        for batch in batches:
            ids, counts = words.encode(batch.column("text"))
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(offsets, ids.astype(np.int32))], names=["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def encoding_digests(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Number and SHA-256 of each document's ids (little-endian, 32 bits) and SHA-256 of the text decoded from them.

    Null and empty texts have no ids and decode to an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, words = _encoder(tokenizer_file)
        for batch in batches:
            ids, counts = words.encode(batch.column("text"))
            ends = np.cumsum(counts).tolist()
            each = [ids[a:b] for a, b in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts),
                 pa.array([hashlib.sha256(x.astype("<u4")).hexdigest() for x in each], pa.string()),
                 pa.array([hashlib.sha256(encoder.decode(x)).hexdigest() for x in each], pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_encodings(spark: SparkSession, source_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode all ``documents`` and decode them again; the file defaults to word_bpe_49k.json in $TOKENIZER_DIR."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encoding_digests(spark.read.parquet(f"{source_dir}/documents.parquet"), path)
