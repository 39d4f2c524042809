"""Pack tokenised examples into fixed-length training sequences.

Every sequence has three limits at once: tokens, segments and loss-bearing tokens.  A
sequence is filled by the dot-product rule of vector bin packing: of the waiting examples
that fit, take the one whose needs match best what is left of all limits.  When none fits,
the best one is cut and its rest waits on.  A sequence that can't be filled, as it has its
number of segments, ends at a power of two and needs no padding either.  Tasks pack the rows of their own partition
with a bounded number of waiting examples, so nothing is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized, normalize

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneflow.sources.tables import read_table

TOKENS, SEGMENTS = 2048, 256
#: Vocabulary used by default, a file in the folder that TOKENIZER_DIR names.
TOKENIZER = "word_bpe_49k.json"
#: Examples that wait in a task for a sequence, words a task remembers the tokens of.
WAITING = 256
WORDS = 1_000_000
#: White space to Python but not to the tokenizers.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


def _ends_in_letter(word: str) -> bool:
    """Whether a letter is last after the tokenizer has composed and lower-cased the word."""
    return word[-1:].isalpha() and (word.isascii() or normalize("NFC", word).lower()[-1].isalpha())


class _Letters(dict):
    """Letters as the tokenizer's model gets them within a word; None where words would be parted."""

    def __init__(self, tokenizer):
        self.normalizer, self.parts = tokenizer.normalizer, tokenizer.pre_tokenizer

    def __missing__(self, letter: str) -> str | None:
        normal = self.normalizer.normalize_str(letter) if self.normalizer else letter
        parts = self.parts.pre_tokenize_str(f"a{normal}a") if self.parts else []
        whole = parts[0][0] if len(parts) == 1 else ""
        found = self[letter] = whole[1:-1] if len(whole) > 2 and whole[0] == whole[-1] == "a" else None
        return found


class _Words(dict):
    """The token ids of a word as little-endian 32-bit numbers, worked out on first use."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Some tokenizers drop white space and case and part words from full stops.  Only
        # their words can be encoded one by one; for others texts are encoded whole.
        alone = b"".join(map(self.encode, ["ab", "cd", "."]))
        self.by_word = self.encode("Ab  cd.") == alone == self.encode("ab\ncd .")
        self.model, self.letters = self.tokenizer.model, _Letters(self.tokenizer)
        self.added = any(x.content.isalpha() for x in self.tokenizer.get_added_tokens_decoder().values())

    def encode(self, text: str) -> bytes:
        found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        return np.array(found.ids, "<u4").tobytes()

    def encode_word(self, word: str) -> bytes:
        """The same as :meth:`encode`; words of letters only go straight to the model."""
        if word.isalpha() and not self.added and is_normalized("NFC", word):
            letters = [self.letters[c] for c in word]
            if None not in letters:
                return np.array([x.id for x in self.model.tokenize("".join(letters))], "<u4").tobytes()
        return self.encode(word)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= WORDS:
            self.clear()
        if word[-1] in ".," and _ends_in_letter(word[:-1]):
            found = self[word[:-1]] + self[word[-1]]
        elif word.isascii() and word.isalpha() and not word.islower():
            found = self[word.lower()]
        else:
            found = self.encode_word(word)
        self[word] = found
        return found

    def text(self, text: str) -> bytes:
        """Ids of a whole text."""
        if not self.by_word or any(c in text for c in _SEPARATORS):
            return self.encode(text)
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=2)
def _words(path: str) -> _Words:
    return _Words(path)


def _sequence_length(total: int, limit: int) -> int:
    """The limit, or the largest power of two that ``total`` tokens fill."""
    return limit if total >= limit else 1 << (total.bit_length() - 1)


class _Packer:
    """Waiting examples and the sequences made of them."""

    def __init__(self, limits: tuple[int, int, int], first_sequence: int):
        self.limits = np.array(limits, float)
        self.sequence = first_sequence
        self.waiting: list[list] = []  # [id, ids, first token with loss, tokens already placed]
        self.needs = np.empty((0, 3))
        self.pieces: list[tuple] = []

    def add(self, key, ids: bytes, loss_from: int) -> None:
        self.waiting.append([key, ids, loss_from, 0])
        tokens = len(ids) // 4
        self.needs = np.vstack([self.needs, (tokens, 1, tokens - loss_from)])

    def take_back(self, tokens: int, first: int) -> None:
        """Let the last ``tokens`` tokens of the pieces from ``first`` on wait again."""
        while tokens and len(self.pieces) > first:
            key, start, length, ids, of, sequence, offset, loss, loss_from = self.pieces.pop()
            kept = max(0, length - tokens)
            tokens -= length - kept
            if kept:
                loss = max(0, kept - max(0, loss_from - start))
                self.pieces.append((key, start, kept, ids, of, sequence, offset, loss, loss_from))
            # The rest of this example may still wait; its parts then go on as one.
            rest = next((i for i, x in enumerate(self.waiting) if x[1] is ids and x[3] == start + length), None)
            if rest is None:
                self.add(key, ids, loss_from)
                rest = -1
            self.waiting[rest][3] = start + kept
            self.needs[rest] = of - start - kept, 1, of - max(loss_from, start + kept)

    def fill(self, tokens: int) -> None:
        """Make one sequence of at most ``tokens`` tokens."""
        left, offset, first = np.minimum(self.limits, (tokens, np.inf, np.inf)), 0, len(self.pieces)
        while self.waiting and left[0] >= 1 and left[1] >= 1:
            match = (self.needs / self.limits) @ (left / self.limits)
            fits = (self.needs <= left).all(axis=1)
            best = int(np.argmax(np.where(fits, match + 1e6, match)))
            key, ids, loss_from, start = example = self.waiting[best]
            length = int(min(left[0], self.needs[best, 0]))
            # The part before the reply bears no loss.
            bare = max(0, loss_from - start)
            length = min(length, bare + int(left[2]))
            if not length:
                break
            loss = max(0, length - bare)
            self.pieces.append((key, start, length, ids, len(ids) // 4, self.sequence, offset, loss, loss_from))
            left -= (length, 1, loss)
            offset += length
            self.needs[best] -= (length, 0, loss)
            example[3] += length
            if not self.needs[best, 0]:
                self.needs[best] = self.needs[-1]
                self.needs = self.needs[:-1]
                last = self.waiting.pop()
                if best < len(self.waiting):
                    self.waiting[best] = last
        if 0 < offset < self.limits[0]:
            self.take_back(offset - _sequence_length(offset, int(self.limits[0])), first)
        self.sequence += 1

    def finish(self) -> None:
        """Place what still waits; short rests become sequences as long as a power of two."""
        while self.waiting:
            total = int(self.needs[:, 0].sum())
            self.fill(_sequence_length(total, int(self.limits[0])))

    def rows(self, key_type: pa.DataType) -> pa.RecordBatch:
        pieces, self.pieces = self.pieces, []
        keys, start, length, ids, of, sequence, offset, loss, _ = zip(*pieces, strict=True) if pieces else [()] * 9
        cut = [x[4 * a : 4 * (a + n)] for x, a, n in zip(ids, start, length, strict=True)]
        numbers = [pa.array(x, pa.int64()) for x in (start, length, of, sequence, offset, loss)]
        names = ["id", "ids", "start", "length", "example_tokens", "sequence_id", "offset", "loss_tokens"]
        return pa.RecordBatch.from_arrays([pa.array(keys, key_type), pa.array(cut, pa.binary()), *numbers], names=names)


def pack_examples(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    prompt_column: str | None = None,
    end_id: int = 1,
    limits: tuple[int, int, int] = (TOKENS, SEGMENTS, TOKENS),
) -> DataFrame:
    """One row per piece of an example: ``id``, ``ids`` (its tokens, little-endian unsigned
    32-bit numbers), ``start`` in the example, ``length``, ``example_tokens``,
    ``sequence_id``, ``offset`` in the sequence and ``loss_tokens``.

    ``limits`` are tokens, segments and loss-bearing tokens per sequence.  ``end_id`` closes
    every example.  With ``prompt_column``, the tokens of that text come first and bear no
    loss; without it, all tokens bear loss.  Every token lies in exactly one piece.  Null
    texts count as empty, repeated rows are examples of their own, other columns are
    ignored, and an empty table gives no rows.  ``tokenizer_path`` is read on the executors.
    """
    end = np.array([end_id], "<u4").tobytes()
    columns = [F.col(id_column).alias("id"), F.col(text_column).alias("text")]
    if prompt_column:
        columns.append(F.col(prompt_column).alias("prompt"))
    docs = docs.select(columns)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer, kind = _words(tokenizer_path), None, None
        for batch in batches:
            kind = batch.schema.field(0).type
            packer = packer or _Packer(limits, TaskContext.get().partitionId() << 33)
            for row in range(batch.num_rows):
                key, text, *prompt = (c[row].as_py() for c in batch.columns)
                before = words.text(prompt[0] or "") if prompt else b""
                packer.add(key, before + words.text(text or "") + end, len(before) // 4)
                while len(packer.waiting) > WAITING or packer.needs[:, 0].sum() > 64 * limits[0]:
                    packer.fill(limits[0])
                if len(packer.pieces) >= 2000:
                    yield packer.rows(kind)
        # The process lives on and runs tasks of other jobs, which need the memory.
        words.clear()
        if packer:
            packer.finish()
            yield packer.rows(kind)

    id_type = docs.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, ids binary, start long, length long, example_tokens long, sequence_id long, offset long, loss_tokens long"
    return docs.mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the tokens of every document lie in the packed sequences."""
    docs = read_table(spark, base_dir, "documents")
    return packing_report(pack_examples(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)))


def packing_report(packed: DataFrame) -> DataFrame:
    """The pieces with a checksum of their tokens instead of the tokens."""
    return packed.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"), "sequence_id", "offset", "loss_tokens",
    )
