"""Write a corpus as flat files of token ids, and read documents back from them.

The documents, in ascending order of their ids, form one long sequence of tokens. It lies in a
folder as one set of files per task, so that any part can be memory-mapped:

* `<name>.ids`      the token ids, unsigned 16-bit integers (32-bit for vocabularies over 65,536)
* `<name>.offsets`  where each document starts in this file and where the last one ends, unsigned
                    64-bit integers, counted in tokens
* `<name>.docs`     the documents' ids, signed 64-bit integers (NULL as the smallest one)
* `manifest/`       a Parquet table with one row per set: its name, width and token count, its
                    place in the order, and the number of tokens in all sets before it

All integers are little-endian. A set's name is new for each attempt of a task, and only sets in
the manifest count, so a lost executor leaves at most unused files behind.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from strata.llm.recent import Recent

NO_ID = np.iinfo(np.int64).min
REMEMBERED = 3 << 18


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, each distinct word only once.

    Such a tokenizer gives a text the ids of its words one after the other. What it does with
    case is left to it, but for A-Z, which it must treat like a-z.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.holds_added = re.compile("|".join(added) or "(?!)").search
        self.width = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.words = Recent(REMEMBERED)

    def _learn(self, word: str) -> bytes:
        if (ids := self.words.find(word)) is not None:
            return ids
        if word.isascii() and word != (lower := word.lower()) and not self.holds_added(lower):
            ids = self._known(lower)
        elif word[-1:] in (".", ",") and self._letters(word[:-1]):
            ids = self._known(word[:-1]) + self._known(word[-1])
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype=self.width).tobytes()
        return self.words.put(word, ids)

    def _letters(self, word: str) -> bool:
        """Whether the tokenizer sees only letters. Normalising can split marks off letters, and a
        mark at the end joins the punctuation behind it."""
        if not word.isalpha() or word.isascii() or self.tokenizer.normalizer is None:
            return word.isalpha()
        return self.tokenizer.normalizer.normalize_str(word).isalpha()

    def _known(self, word: str) -> bytes:
        ids = self.words.get(word)
        return self._learn(word) if ids is None else ids

    def encode(self, text: str | None) -> bytes:
        """The packed ids of one text; nothing for NULL."""
        words = (text or "").replace("\n", " ").split(" ")
        found = list(map(self.words.get, words))
        if None in found:
            found = [self._learn(word) if ids is None else ids for word, ids in zip(words, found)]
        return b"".join(found)


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text of `docs`, with `end_id` behind each, into token files in `folder`.

    folder: a new folder on storage that all executors share, as a URI or path. tokenizer: a
    vocabulary file that every executor can open, of a tokenizer that drops white space. Ids are
    whole numbers; NULL ids come last, and repeated ids stand side by side. Only one row per
    task comes to Spark's driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, name = _encoder(tokenizer), uuid.uuid4().hex
        end = np.array([end_id], dtype=encoder.width).tobytes()
        store, path = fs.FileSystem.from_uri(folder)
        sizes, ids, out = [0], [], None
        for batch in batches:
            if out is None:
                store.create_dir(path, recursive=True)
                out = store.open_output_stream(f"{path}/{name}.ids")
            for text in batch.column(1):
                packed = encoder.encode(text.as_py()) + end
                sizes.append(len(packed) // encoder.width.itemsize)
                out.write(packed)
            ids.append(pa.compute.fill_null(batch.column(0), int(NO_ID)).to_numpy())
        if out is None:
            return
        out.close()
        offsets = np.cumsum(sizes, dtype="<u8")
        for ending, numbers in (("offsets", offsets), ("docs", np.concatenate(ids).astype("<i8"))):
            with store.open_output_stream(f"{path}/{name}.{ending}") as out:
                out.write(numbers.tobytes())
        yield pa.RecordBatch.from_pydict({
            "name": [name], "width": pa.array([encoder.width.itemsize], pa.int32()),
            "place": pa.array([TaskContext.get().partitionId()], pa.int32()), "n_tokens": pa.array([int(offsets[-1])], pa.int64()),
        })

    order = F.col("doc_id").asc_nulls_last()
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    written = rows.repartitionByRange(order).sortWithinPartitions(order, "text").mapInArrow(
        run, "name string, width int, place int, n_tokens long"
    )
    sets = sorted(written.collect(), key=lambda row: row["place"])
    bases = np.cumsum([0, *(row["n_tokens"] for row in sets)]).tolist()
    spark = docs.sparkSession
    manifest = spark.createDataFrame(
        [(*row, base) for row, base in zip(sets, bases)], "name string, width int, place int, n_tokens long, base long"
    )
    manifest.coalesce(1).write.parquet(f"{folder}/manifest")


def _mapped(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A file's integers: memory-mapped where the storage is a mounted file system."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype=kind, mode="r") if os.path.getsize(path) else np.empty(0, dtype=kind)
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), dtype=kind)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in a folder of token files.

    start is the number of tokens before the document in the whole sequence; ids are packed as
    little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                ids = _mapped(store, f"{path}/{row['name']}.ids", f"<u{row['width']}")
                offsets = _mapped(store, f"{path}/{row['name']}.offsets", "<u8").astype(np.int64)
                docs = _mapped(store, f"{path}/{row['name']}.docs", "<i8")
                for at in range(0, len(docs), 1000):
                    cuts = offsets[at : at + 1001]
                    packed = [ids[a:b].astype("<u4").tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
                    own = docs[at : at + 1000]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(own, mask=own == NO_ID), "start": pa.array(cuts[:-1] + row["base"]),
                        "n_tokens": pa.array(np.diff(cuts)), "ids": pa.array(packed, pa.binary()),
                    })

    manifest = spark.read.schema("name string, width int, place int, n_tokens long, base long").parquet(f"{folder}/manifest")
    # One task per set of files, however small the manifest is.
    return manifest.repartition(max(1, manifest.count()), "place").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids binary"
    )
