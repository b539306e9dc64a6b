"""BPE encoding of whole texts through a table of distinct words.

The tokenizer never joins characters across white space, so a text's ids
are the ids of its words in order.  Each block of texts is split into words, each distinct
word is encoded once, and ids join back by word position.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Collection, Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerframe.llm.words import distinct_words, text_blocks

TOKENIZER_FILE = "word_bpe_49k.json"
#: Memory for encoded words that a Python worker keeps from one block of texts to the next.
#: Words that were not met lately go first.
REMEMBERED_BYTES = 150_000_000
#: Memory that a remembered word takes besides its letters and ids.
_ENTRY_BYTES = 180
#: Words that are encoded in one go.
_TOGETHER = 20_000
#: Text that shares one table of distinct words. Larger blocks look up fewer words but take more memory.
_BLOCK_BYTES = 4_000_000
#: How the tokenizer cuts lower-cased words whose characters are all Latin-1; a line break stays a piece of its own.
_LATIN_PIECES = re.compile(
    "\n|'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ÿ]+|[0-9²³¹¼-¾]|[^\na-zªµºß-öø-ÿ0-9²³¹¼-¾\x85\xa0]+")
#: Stands for a line break among ids.
_BREAK = np.uint32(2**32 - 1)


def tokenizer_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _split(ids: np.ndarray, begins: Iterable[int], ends: Iterable[int]) -> list[bytes]:
    """The parts of ``ids`` between each begin and end."""
    data = ids.tobytes()
    return [data[4 * a:4 * b] for a, b in zip(begins, ends)]


class WordEncoder:
    """Ids of distinct words."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        specials = [re.escape(t.content.encode()) for t in self._tokenizer.get_added_tokens_decoder().values()]
        #: Finds bytes that begin a character beyond Latin-1, and special tokens.
        self._not_plain = re.compile(b"|".join([b"[\xc4-\xff]", *specials])).search
        #: The same merges for pieces that are already lower-cased and cut, with white space between them.
        self._merger = Tokenizer(self._tokenizer.model)
        self._merger.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self._words: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}
        self._held = 0
        size = self._tokenizer.get_vocab_size(with_added_tokens=True)
        #: The id-to-piece table; decoding joins pieces with one space.
        self.pieces = [self._tokenizer.id_to_token(i) or "" for i in range(size)]
        #: Which ids end a piece.
        self._closes = np.array([p.endswith(self._tokenizer.model.end_of_word_suffix) for p in self.pieces])

    def _encode_plain(self, words: list[bytes]) -> list[bytes]:
        """The ids of words whose pieces can be cut here; each distinct piece is encoded once."""
        cut = _LATIN_PIECES.findall(b"\n".join([*words, b""]).decode().lower())
        pieces = dict.fromkeys(cut)
        pieces.pop("\n", None)
        ids = np.array(self._merger.encode_batch_fast([" ".join(pieces)], add_special_tokens=False)[0].ids, np.uint32)
        ends = (np.flatnonzero(self._closes[ids]) + 1).tolist()
        table = dict(zip(pieces, _split(ids, [0, *ends], ends), strict=True))
        table["\n"] = _BREAK.tobytes()
        ids = np.frombuffer(b"".join(map(table.__getitem__, cut)), np.uint32)
        ends = np.flatnonzero(ids == _BREAK)
        return _split(ids, [0, *(ends + 1).tolist()], ends.tolist())

    def _remember(self, words: Collection[bytes], ids: Iterable[bytes]) -> None:
        ids = list(ids)
        self._words.update(zip(words, ids, strict=True))
        self._held += sum(map(len, words)) + sum(map(len, ids)) + _ENTRY_BYTES * len(ids)

    def _encode_words(self, words: list[bytes]) -> None:
        # The tokenizer may cut or change these in other ways, so it gets them whole.
        other = set(filter(self._not_plain, words))
        plain = [w for w in words if w not in other] if other else words
        self._remember(plain, self._encode_plain(plain))
        found = self._tokenizer.encode_batch_fast([w.decode() for w in other], add_special_tokens=False)
        self._remember(other, (array("I", e.ids).tobytes() for e in found))

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The ids of distinct words, as 32-bit numbers."""
        if self._held > REMEMBERED_BYTES // 2:
            self._older, self._words, self._held = self._words, {}, 0
        new = [w for w in words if w not in self._words]
        met = [w for w in new if w in self._older]
        self._remember(met, map(self._older.__getitem__, met))
        new = [w for w in new if w not in self._words] if met else new
        for at in range(0, len(new), _TOGETHER):
            self._encode_words(new[at:at + _TOGETHER])
        return list(map(self._words.__getitem__, words))


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """One encoder per Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)


def encoded_texts(column: pa.Array, path: str) -> Iterator[np.ndarray]:
    """The ids of each text of a column, in order; null texts count as empty."""
    for block in text_blocks(column, _BLOCK_BYTES):
        codes, words = distinct_words(block)
        table = encoder(path).encode(words)
        sizes = np.fromiter(map(len, table), dtype=np.int64, count=len(table)) // 4
        flat = np.frombuffer(b"".join(table), dtype=np.uint32)
        begins = np.cumsum(sizes) - sizes
        lengths = sizes[codes]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        ids = flat[np.arange(ends[-1]) + np.repeat(begins[codes] - ends[:-1], lengths)]
        cuts = ends[block.word_bounds]
        yield from (ids[a:b] for a, b in zip(cuts[:-1], cuts[1:]))


def encode(docs: DataFrame, id_col: str, text_col: str, path: str) -> DataFrame:
    """``id`` and ``ids`` (list of token ids) of every row; null texts have an empty list."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for block_ids in _in_groups(encoded_texts(batch.column(1), path), 500):
                bounds = np.concatenate(([0], np.cumsum([len(x) for x in block_ids]))).astype(np.int32)
                values = pa.array(np.concatenate(block_ids).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(block_ids)), pa.ListArray.from_arrays(bounds, values)],
                    ["id", "ids"])
                at += len(block_ids)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, "id long, ids array<int>")


def _in_groups(items: Iterator, size: int) -> Iterator[list]:
    group = []
    for item in items:
        group.append(item)
        if len(group) == size:
            yield group
            group = []
    if group:
        yield group


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """``id`` and ``text`` from ``id`` and ``ids``: each id's piece, joined with one space."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(path).pieces
        for batch in batches:
            texts = [None if ids is None else " ".join(map(pieces.__getitem__, ids))
                     for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    return encoded.select("id", "ids").mapInArrow(run, "id long, text string")


def encoding_digests(docs: DataFrame, id_col: str, text_col: str, path: str) -> DataFrame:
    """Token count and SHA-256 of the ids and of the decoded text, without storing either.

    The ids are hashed as decimal numbers joined by one space.  Both strings come from
    tables with one entry for each id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = np.array(encoder(path).pieces, dtype=object)
        numbers = np.array([str(i) for i in range(len(pieces))], dtype=object)
        for batch in batches:
            rows = [(len(ids), sha256(" ".join(numbers[ids]).encode()).hexdigest(),
                     sha256(" ".join(pieces[ids]).encode()).hexdigest())
                    for ids in encoded_texts(batch.column(1), path)]
            counts, ids_hash, text_hash = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_hash, pa.string()),
                 pa.array(text_hash, pa.string())], ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        run, "id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def run_encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encoding_digests(docs, "doc_id", "text", tokenizer_path()).withColumnRenamed("id", "doc_id")
