"""Batch tokenization that encodes each distinct word only once.

Texts are split into "words" wherever ASCII whitespace follows a non-whitespace character. No
pre-token spans such a boundary, so concatenating the words' token ids gives exactly the text's ids.
"""

import os
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from martwright.sources.folders import Folder

# Large slices encode more efficiently because most of their words are duplicates.
ENCODING_SLICE_BYTES = 2**22

_MEMO_BYTES = 48 * 2**20
_WORDS_PER_CALL = 4096
_PROBE_TEXT = "It's  a test.\n\nOf 12 cuts,\t\xe9t\xe9 \xa0 (and)\r\n ends! "


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a ``WordEncoder`` for the ``tokenizers`` JSON file at a local path or URI.

    Each worker reuses its encoder and word cache across tasks for as long as the job needs them.
    Raises ``ValueError`` if the tokenizer's tokens span whitespace boundaries.
    """
    folder, name = os.path.split(
        path if ":/" in path else f"file:{os.path.abspath(path)}"
    )
    return spark.sparkContext.broadcast(
        WordEncoder(Folder(spark, folder).read(name).decode())
    )


class EncodedBatch(NamedTuple):
    """A batch's ``words`` and their token ``ids``. Text i is ``words[bounds[i]:bounds[i + 1]]``."""

    words: pa.LargeStringArray
    ids: pa.ListArray
    bounds: np.ndarray

    def ids_by_text(self) -> list[np.ndarray]:
        """Return one array of token ids per text."""
        return np.split(
            self.ids.values.to_numpy(), self.ids.offsets.to_numpy()[self.bounds[1:-1]]
        )


class WordEncoder:
    """Encodes texts using a memory-bounded cache of token ids per word."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._definition = tokenizer_json
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = self._encode_each(pa.array([], pa.large_string()))
        probe_ids = self.encode(pa.array([_PROBE_TEXT])).ids_by_text()[0].tolist()
        if (
            probe_ids
            != self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError("The tokenizer must split its input at white space.")

    def __reduce__(self) -> tuple:
        return WordEncoder, (self._definition,)

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode texts without adding special tokens. The texts must not be null."""
        words, bounds = _split_into_words(texts)
        dict_array = words.dictionary_encode()
        matches = pc.index_in(self._memo["word"], value_set=dict_array.dictionary)
        cache_hits = matches.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(dict_array.dictionary)), cache_hits)
        new_entries = self._encode_each(dict_array.dictionary.take(cache_misses))
        ids = pa.concat_tables([self._memo.filter(matches.is_valid()), new_entries])[
            "ids"
        ]
        word_to_row = np.argsort(np.concatenate([cache_hits, cache_misses]))
        self._remember(new_entries)
        row_indices = word_to_row[dict_array.indices.to_numpy()]
        return EncodedBatch(words, ids.combine_chunks().take(row_indices), bounds)

    def _remember(self, new_entries: pa.Table) -> None:
        """Cache new entries. When full, evict the newer half, since frequent words appear early."""
        batches = [
            batch
            for batch in (*self._memo.to_batches(), *new_entries.to_batches())
            if len(batch)
        ]
        while (
            len(batches) > 1000 or sum(batch.nbytes for batch in batches) > _MEMO_BYTES
        ):
            del batches[len(batches) // 2 :]
        self._memo = pa.Table.from_batches(batches, new_entries.schema)

    def _encode_each(self, words: pa.Array) -> pa.Table:
        ids, lengths = [], [0]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids.extend(chain.from_iterable(encoding.ids for encoding in encodings))
            lengths.extend(map(len, encodings))
        id_lists = pa.ListArray.from_arrays(
            np.cumsum(lengths), pa.array(ids, pa.int32())
        )
        return pa.table({"word": words, "ids": id_lists})


@cache
def _multibyte_whitespace_suffixes() -> list[int]:
    """Return the last two UTF-8 bytes of each non-ASCII whitespace character."""
    spaces = filter(str.isspace, map(chr, range(0x80, 0x3001)))
    return [int.from_bytes(space.encode()[-2:]) for space in spaces]


def _split_into_words(texts: pa.Array) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Split texts into words using new offsets over the same buffer, keeping leading whitespace."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1)
    data = np.frombuffer(data_buffer, np.uint8, offsets[-1])
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    boundaries = np.flatnonzero(is_space[1:] > is_space[:-1]) + 1
    suffixes = data[boundaries - 2].astype(np.uint16) << 8 | data[boundaries - 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        boundaries[~np.isin(suffixes, _multibyte_whitespace_suffixes(), kind="table")]
    ] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
    )
    return words, np.searchsorted(boundaries, offsets)
