"""Packing tokenised examples into training sequences by vector bin packing.

An example asks for three things at once: tokens, one segment, and tokens
that bear loss.  A sequence offers so much of each.  The next example for a
sequence is the one whose demand has the largest dot product with what is
still free, among those that fit whole; when none does, the best one is cut.
Each task packs the examples of its own partition through a bounded pool, so
nothing is shuffled or gathered.
"""

from __future__ import annotations

import json
import os
import re
import struct
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

END_ID = 2
PIECES = "doc_id {doc_id}, start long, length long, ids binary, loss_tokens long, doc_tokens long, sequence_id long, offset long"


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""

    tokens: int = 4096
    segments: int = 64
    loss_tokens: int = 4096


class WordTokenizer:
    """Token ids of whole texts as little-endian 32-bit integers, remembered per word.

    For tokenizers that lower-case, drop white space, split by a pattern and encode each
    part by itself.  In plain texts what stands between spaces is encoded once
    and remembered; at most two generations of it are kept.  Texts with other
    characters than ASCII and Latin letters, or with special tokens, go
    through the tokenizer as a whole.
    """

    OTHER = re.compile(r"[^\t-\r -~\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]")

    def __init__(self, path: str, keep: int = 300_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        splits = json.loads(self.tokenizer.to_str())["pre_tokenizer"]["pretokenizers"]
        self.split = regex.compile(next(p["pattern"]["Regex"] for p in splits if p["type"] == "Split")).findall
        # The model reads each byte as a character of its own; for ASCII it is the same one.
        self.bytes_of = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in map(chr, range(0xC0, 0x100))}
        self.parts = _Remembered(self._encode_part, keep)
        self.words = _Remembered(self._encode_word, keep)

    def _encode_part(self, part: str) -> bytes:
        ids = [t.id for t in self.model.tokenize(part if part.isascii() else part.translate(self.bytes_of))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_word(self, word: str) -> bytes:
        return self.parts[word] if word.isalpha() else b"".join([self.parts[p] for p in self.split(word)])

    def encode(self, text: str) -> bytes:
        if self.OTHER.search(text) or any(s in text for s in self.special):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)
        found = b"".join(map(self.words.__getitem__, text.lower().replace("\n", " ").split(" ")))
        self.words.age()
        self.parts.age()
        return found


class _Remembered(dict):
    """Results of ``make``; those not asked for during a whole generation are forgotten."""

    def __init__(self, make: Callable[[str], bytes], keep: int):
        super().__init__()
        self.make, self.keep, self.before = make, keep, {}

    def __missing__(self, key: str) -> bytes:
        found = self.before.get(key)
        self[key] = found = self.make(key) if found is None else found
        return found

    def age(self) -> None:
        if len(self) > self.keep:
            self.before = dict(self)
            self.clear()


@dataclass
class _Example:
    doc_id: object
    ids: bytes
    quiet: int  # tokens at the front that bear no loss
    start: int = 0

    @property
    def size(self) -> int:
        return len(self.ids) // 4 - self.start

    def loss_in(self, n: int) -> int:
        return max(0, self.start + n - max(self.quiet, self.start))

    def room(self, tokens: int, loss: int) -> int:
        """How many of the next tokens fit into so many tokens and loss-bearing tokens."""
        return min(self.size, tokens, max(0, self.quiet - self.start) + loss)


class Packer:
    """Packs examples from a pool of bounded size; ``done`` gathers the finished pieces."""

    def __init__(self, limits: Limits, first_id: int, pool: int = 64):
        self.limits, self.next_id, self.pool_size = limits, first_id, pool
        self.pool: list[_Example] = []
        self.done: list[tuple] = []

    def add(self, example: _Example) -> None:
        self.pool.append(example)
        while len(self.pool) >= self.pool_size:
            self._fill()

    def finish(self) -> None:
        while self.pool:
            self._fill()

    def _fill(self) -> None:
        """Make one sequence.  If its limits leave it short, it ends at a power of two, which needs no padding."""
        most = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], float)
        demand = np.array([(e.size, 1, e.loss_in(e.size)) for e in self.pool], float) / most
        open_ = np.ones(len(self.pool), bool)
        tokens, loss, taken = self.limits.tokens, self.limits.loss_tokens, []
        while tokens and len(taken) < self.limits.segments and open_.any():
            free = np.array([tokens, self.limits.segments - len(taken), loss]) / most
            fits = open_ & (demand <= free + 1e-12).all(1)
            alike = np.minimum(demand, free) @ free
            i = int(np.where(fits if fits.any() else open_, alike, -1).argmax())
            n = self.pool[i].room(tokens, loss)
            open_[i] = False
            if n:
                taken.append([i, n])
                tokens -= n
                loss -= self.pool[i].loss_in(n)
        length = self.limits.tokens - tokens
        over = length - (self.limits.tokens if not tokens else 1 << length.bit_length() - 1)
        while over:
            back = min(over, taken[-1][1])
            taken[-1][1] -= back
            over -= back
            if not taken[-1][1]:
                taken.pop()
        offset = 0
        for i, n in taken:
            e = self.pool[i]
            self.done.append((e.doc_id, e.start, n, e.ids[4 * e.start : 4 * (e.start + n)], e.loss_in(n), len(e.ids) // 4, self.next_id, offset))
            e.start += n
            offset += n
        self.next_id += 1
        self.pool = [e for e in self.pool if e.size]


def pack(documents: DataFrame, tokenizer_file: str | None = None, limits: Limits = Limits(), prompt: str | None = None) -> DataFrame:
    """Pack all documents; returns one row per piece.

    A document is its text's token ids and an end id; a NULL text is empty.
    Long documents are cut, and each token lies in exactly one piece.  Columns: doc_id, start (tokens of the document before the piece),
    length, ids (little-endian 32-bit), loss_tokens, doc_tokens, sequence_id and offset (place
    in the sequence).  A sequence is full or a power of two long.

    For instruction data ``prompt`` names a column whose tokens come before the text's and
    bear no loss.  ``tokenizer_file`` must be readable on every worker; it defaults to
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names there.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        packer = Packer(limits, TaskContext.get().partitionId() << 33)
        end = struct.pack("<I", END_ID)

        def pieces() -> pa.RecordBatch:
            done, packer.done = packer.done, []
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names) if done else pa.RecordBatch.from_arrays([pa.array([], t) for t in types], names)

        types = None
        for batch in batches:
            names = ["doc_id", "start", "length", "ids", "loss_tokens", "doc_tokens", "sequence_id", "offset"]
            types = [batch["doc_id"].type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [tokenizer.encode(t or "") for t in part["text"].to_pylist()]
                prompts = [tokenizer.encode(t or "") for t in part["prompt"].to_pylist()] if prompt else [b""] * len(texts)
                for doc_id, before, ids in zip(part["doc_id"].to_pylist(), prompts, texts, strict=True):
                    packer.add(_Example(doc_id, before + ids + end, len(before) // 4))
                yield pieces()
        if types:
            packer.finish()
            yield pieces()

    columns = ["doc_id", "text"] + ([documents[prompt].alias("prompt")] if prompt else [])
    return documents.select(*columns).mapInArrow(work, PIECES.format(doc_id=documents.schema["doc_id"].dataType.simpleString()))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
