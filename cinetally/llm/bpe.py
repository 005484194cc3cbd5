"""Byte-pair encoding and decoding of a corpus, with token ids matching the tokenizers library.

Spark computes word counts, and the frequent words are compiled with their ids into a minimal
acyclic transducer. Each executor memory-maps that file, sharing one copy across its workers. Words
missing from it fall back to exact BPE merges, so the lexicon never changes the result.

Ids are *packed*: one binary value of little-endian unsigned 32-bit integers per text.
"""

import json
from dataclasses import dataclass, fields
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.llm.documents import sanitize_text, with_fields
from cinetally.llm.lexicon import ID_BYTES, Lexicon
from cinetally.llm.merges import Merges
from cinetally.llm.ragged import (
    to_binary_array,
    get_bytes_and_offsets,
    concatenate_runs,
)
from cinetally.llm.runtime import (
    Batches,
    map_batches,
    apply_batch_udf,
    share_file,
    stage,
)
from cinetally.llm.words import CONTRACTIONS, PreTokenizer, character_classes

LEXICON_WORDS = 100_000
LEXICON_WORD_BYTES = 64

# The two supported (normalizer, pre-tokenizer) pipelines, as serialized in a tokenizer file.
_BYTE_LEVEL_OPTIONS = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
_BYTE_LEVEL_PIPELINE = (None, _BYTE_LEVEL_OPTIONS | {"use_regex": True})
_WORD_PATTERN = CONTRACTIONS + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_END_OF_WORD_PIPELINE = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            _BYTE_LEVEL_OPTIONS | {"use_regex": False},
        ],
    },
)


@dataclass(frozen=True)
class Tokenizer:
    """A handle to a compiled tokenizer file that is distributed to every executor."""

    file_name: str

    @classmethod
    def load(cls, spark: SparkSession, tokenizer_file: str) -> "Tokenizer":
        """Compile a tokenizers JSON file.

        Supports byte-level BPE, either plain or lowercased with an end-of-word suffix.
        """
        tables = _Tables.parse(
            json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        )
        return cls(share_file(spark, tables.to_bytes(), ".arrow"))

    def with_lexicon(self, docs: DataFrame, size: int = LEXICON_WORDS) -> "Tokenizer":
        """Return a copy with a lexicon of at most ``size`` of the corpus's most frequent words."""
        words = _select_frequent_words(self.word_counts(docs), size)
        tables = _load_mmap_tables(self.file_name).with_words(words)
        return Tokenizer(share_file(docs.sparkSession, tables.to_bytes(), ".arrow"))

    @property
    def lexicon(self) -> Lexicon:
        return _load_mmap_tables(self.file_name).lexicon

    def word_counts(self, docs: DataFrame) -> DataFrame:
        """Return corpus word counts as (word, uses), pre-aggregated per batch before the shuffle."""

        def count_words(batches: Batches) -> Batches:
            for batch in batches:
                words, _ = _load_mmap_tables(self.file_name).cutter.cut(batch.column(0))
                unique_words, frequencies = words.value_counts().flatten()
                yield pa.record_batch(
                    {"word": unique_words.cast(pa.binary()), "uses": frequencies}
                )

        partial_counts = map_batches(
            docs.select(sanitize_text()), count_words, "word binary, uses long"
        )
        return partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add the packed ``ids`` of each text, untruncated. Null or empty text yields no ids.

        No extra tokens are inserted. Special token strings in the text are encoded as those tokens.
        """
        ids = apply_batch_udf(
            lambda texts: _load_mmap_tables(self.file_name).encode(texts),
            "binary",
            sanitize_text(),
        )
        return docs.withColumn("ids", ids)

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode the packed ``ids`` into a ``decoded`` column, including special tokens.

        Null decodes to an empty string, unknown ids are skipped, invalid UTF-8 becomes U+FFFD, and
        an end-of-word suffix becomes a space.
        """
        texts = apply_batch_udf(
            lambda ids: _load_mmap_tables(self.file_name).decode(ids), "string", "ids"
        )
        return encoded.withColumn("decoded", texts)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Add ``ids`` and ``decoded`` in one UDF. With separate steps, Spark would encode twice."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            tables = _load_mmap_tables(self.file_name)
            ids = tables.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, tables.decode(ids)], ["ids", "decoded"]
            )

        result = apply_batch_udf(
            encode_and_decode, "ids binary, decoded string", sanitize_text()
        )
        return with_fields(docs, result, "ids", "decoded")


def token_count(ids: Column | str) -> Column:
    """Return the number of token ids in a packed value."""
    return (F.octet_length(ids) / ID_BYTES).cast("long")


def _select_frequent_words(counts: DataFrame, size: int) -> pa.Array:
    """Return up to ``size`` of the most frequent repeated words, dropping ties that do not all fit."""
    candidates = stage(
        counts.filter(f"uses > 1 AND length(word) <= {LEXICON_WORD_BYTES}")
    )
    threshold, remaining_slots = 0, size
    for frequency, num_words in (
        candidates.groupBy("uses").count().orderBy(F.desc("uses")).take(size + 1)
    ):
        remaining_slots -= num_words
        if remaining_slots < 0:
            threshold = frequency
            break
    return (
        candidates.filter(F.col("uses") > threshold).toArrow()["word"].combine_chunks()
    )


@dataclass(frozen=True)
class _Tables:
    """The lookup tables stored in a compiled tokenizer file."""

    cutter: PreTokenizer
    merges: Merges
    lexicon: Lexicon
    token_bytes: np.ndarray
    token_offsets: np.ndarray

    @classmethod
    def parse(cls, spec: dict) -> "_Tables":
        _require_supported(spec)
        model = spec["model"]
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        alphabet = _build_byte_alphabet()
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = Merges(
            byte_ids=np.array([vocabulary[char] for char in alphabet]),
            last_byte_ids=np.array([vocabulary[char + suffix] for char in alphabet]),
            pairs=np.array(
                [vocabulary[left] << 32 | vocabulary[right] for left, right in pairs]
            ),
            merged_ids=np.array([vocabulary[left + right] for left, right in pairs]),
        )
        byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
        tokens = [b""] * (max([*vocabulary.values(), *special_tokens.values()]) + 1)
        for token, token_id in vocabulary.items():
            stem = token.removesuffix(suffix)
            token_text = token if stem == token else f"{stem} "
            tokens[token_id] = token_text.translate(byte_decoder).encode("latin-1")
        for token, token_id in special_tokens.items():
            tokens[token_id] = token.encode()
        lexicon = Lexicon.compile(
            (tokens[token_id], token_id.to_bytes(ID_BYTES, "little"))
            for token_id in special_tokens.values()
        )
        pre_tokenizer = PreTokenizer(
            character_classes(), tuple(special_tokens), bool(suffix)
        )
        return cls(
            pre_tokenizer, merges, lexicon, *get_bytes_and_offsets(pa.array(tokens))
        )

    def with_words(self, words: pa.Array) -> "_Tables":
        special_tokens = pa.array(
            [token.encode() for token in self.cutter.special_tokens], words.type
        )
        words = pa.concat_arrays([words, special_tokens])
        lexicon = Lexicon.compile(
            zip(words.to_pylist(), self._ids_of(words).to_pylist())
        )
        return _Tables(
            self.cutter, self.merges, lexicon, self.token_bytes, self.token_offsets
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        words, text_offsets = self.cutter.cut(texts)
        dict_encoded = words.dictionary_encode()
        ids = concatenate_runs(
            self._ids_of(dict_encoded.dictionary), dict_encoded.indices, text_offsets
        )
        return ids.cast(pa.binary())

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(packed_ids)
        ids = data.view("<u4")
        tokens = to_binary_array(self.token_bytes, self.token_offsets)
        valid_ids = pa.array(ids, mask=ids >= len(tokens))
        texts = concatenate_runs(tokens, valid_ids, offsets // ID_BYTES)
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def to_bytes(self) -> bytes:
        """Serialize to a single-row Arrow file, with one list column per array for zero-copy reads."""
        arrays = vars(self.lexicon) | {
            f.name: getattr(self.merges, f.name) for f in fields(Merges)
        }
        arrays |= {"token_bytes": self.token_bytes, "token_offsets": self.token_offsets}
        arrays |= {"classes": self.cutter.classes}
        batch = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(a)], a)
                for name, a in arrays.items()
            },
            metadata={
                "cutter": json.dumps(
                    [self.cutter.special_tokens, self.cutter.word_ends]
                )
            },
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write(batch)
        return sink.getvalue().to_pybytes()

    def _ids_of(self, words: pa.Array) -> pa.Array:
        in_lexicon, lexicon_ids = self.lexicon.look_up(words)
        merged_ids = self.merges.apply(words.filter(~in_lexicon))
        indices = np.where(
            in_lexicon, np.arange(len(words)), len(words) + np.cumsum(~in_lexicon) - 1
        )
        return pa.concat_arrays([lexicon_ids, merged_ids]).take(indices)


@lru_cache(maxsize=4)
def _load_mmap_tables(file_name: str) -> _Tables:
    batch = pa.ipc.open_file(pa.memory_map(SparkFiles.get(file_name))).get_batch(0)
    arrays = {name: batch[name].values.to_numpy() for name in batch.schema.names}
    special_tokens, mark_word_ends = json.loads(batch.schema.metadata[b"cutter"])
    return _Tables(
        PreTokenizer(arrays["classes"], tuple(special_tokens), mark_word_ends),
        Merges(*(arrays[field.name] for field in fields(Merges))),
        Lexicon(*(arrays[field.name] for field in fields(Lexicon))),
        arrays["token_bytes"],
        arrays["token_offsets"],
    )


def _build_byte_alphabet() -> list[str]:
    """Map bytes to vocabulary characters: visible Latin-1 to itself, the rest to U+0100 onward."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]


def _require_supported(spec: dict) -> None:
    model = spec["model"]
    expected = (
        _END_OF_WORD_PIPELINE
        if model.get("end_of_word_suffix")
        else _BYTE_LEVEL_PIPELINE
    )
    unsupported_options = [
        model.get(key)
        for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    unsupported_options += [
        token[name]
        for token in spec["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip", "normalized")
    ]
    pipeline = (spec["normalizer"], spec["pre_tokenizer"])
    if model.get("type") != "BPE" or any(unsupported_options) or pipeline != expected:
        raise ValueError(
            "Only byte-level BPE, plain or lower-cased with word ends, is supported."
        )
