"""Turning texts into token ids with a published vocabulary."""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from duebook.llm.arrays import to_list_array, chunk_by_weight, slice_batches

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# The text whose distinct words are encoded together. More text finds more repeats.
_WORD_DEDUP_BATCH_BYTES = 48 * 1024 * 1024

# The tokenizer's results take about a hundred times the memory of their text.
_ENCODE_BATCH_BYTES = 64 * 1024

# Words are encoded in lines of this length, with a rare word between them to tell them apart.
_LINE_BYTES = 1024
_SEPARATOR = "\x01"


@dataclass(frozen=True)
class Vocabulary:
    """A JSON file of the ``tokenizers`` library, and the id that ends a document.

    A relative ``file`` lies in ``folder``, which defaults to ``$TOKENIZER_DIR``. Set ``by_word``
    only for a vocabulary that drops white space and has no token across it: each distinct word is
    then encoded once, which gives the same ids several times as fast.
    """

    file: str
    end_id: int
    by_word: bool = False
    folder: str | None = None

    def definition(self) -> str:
        """Return the file's text. Only the application reads it, so executors need no copy."""
        path = Path(self.folder or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), self.file)
        if not path.is_file():
            raise FileNotFoundError(
                f"no vocabulary at {path}; is {TOKENIZER_DIR_ENV_VAR} set?"
            )
        return path.read_text(encoding="utf-8")


class Encoder:
    """A vocabulary loaded inside a task."""

    def __init__(self, vocabulary: Vocabulary, definition: str):
        # A task has one core, and each further thread would keep a heap of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._encode = (
            self._encode_by_word if vocabulary.by_word else self._encode_whole
        )
        self._end = np.array([vocabulary.end_id], np.uint32)

    def documents(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each row's ``doc_id`` with the ids of its whole ``text`` and the end id."""
        for batch in slice_batches(batches, "text", _WORD_DEDUP_BATCH_BYTES):
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), self._encode(batch["text"])
            ):
                yield doc_id, np.concatenate([ids, self._end])

    def _encode_whole(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for portion in _iter_text_batches(texts, _ENCODE_BATCH_BYTES):
            yield from self._ids(portion)

    def _encode_by_word(self, texts: pa.Array) -> Iterator[np.ndarray]:
        distinct, numbered = _dictionary_encode_words(texts)
        pa.default_memory_pool().release_unused()
        lines = [
            self._encode_words(words)
            for words in _iter_text_batches(distinct, _LINE_BYTES)
        ]
        ids_of_word = pa.concat_arrays(lines)
        for numbers in numbered:
            yield ids_of_word.take(numbers.values).flatten().to_numpy()

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words in one call, or one by one if the divider's id also occurs within them."""
        divider, ids = self._ids([_SEPARATOR, f" {_SEPARATOR} ".join([*words, ""])])
        ends = np.flatnonzero(np.isin(ids, divider))
        if len(divider) == 1 and len(ends) == len(words):
            return to_list_array(np.delete(ids, ends), np.diff(ends, prepend=-1) - 1)
        return pa.array(self._ids(words), pa.list_(pa.uint32()))

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(each.ids, np.uint32) for each in encoded]


def _iter_text_batches(texts: pa.Array, limit: int) -> Iterator[list[str]]:
    for first, end in chunk_by_weight(pc.binary_length(texts).to_numpy(), limit):
        yield texts[first:end].to_pylist()


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
    """Return the distinct words, and each text as a list of positions among them."""
    words = pc.ascii_split_whitespace(texts, memory_pool=pa.system_memory_pool())
    numbered = pc.dictionary_encode(
        words.flatten(), memory_pool=pa.system_memory_pool()
    )
    return numbered.dictionary, pa.ListArray.from_arrays(
        words.offsets, numbered.indices
    )
