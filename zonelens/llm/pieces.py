"""SentencePiece encoding, by dynamic programming over the last token of each prefix, and decoding.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding of its own text
(Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). Of the pieces that end a prefix, exactly one is
therefore compatible with the last token of the preceding prefix. An Aho-Corasick automaton finds the candidates, a
table stores the compatible one for each prefix, and backtracking recovers the ids. No shuffle is needed.
"""

from __future__ import annotations

import math
import re
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce

from zonelens.llm.prefix_tables import ID_BYTES, PrefixTables
from zonelens.llm.tasks import (
    BoundedCache,
    WorkerBroadcast,
    get_bytes_and_offsets,
    map_text_batches,
    to_python_strings,
)
from zonelens.llm.vocabulary import Vocabulary, pre_tokenize, read_model

MAX_CACHED_CHARACTERS = 4_000_000
MAX_CACHED_PAIRS = 600_000
# Pre-tokens up to this length use the vectorized encoder. Longer ones are too rare to amortize its per-step cost.
SHORT_CHARACTERS = 48

_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add `ids`: the full `text` as the sentencepiece library encodes it, without BOS or EOS ids.

    A null or empty text has no ids. Rows are encoded independently, including duplicates. Other columns pass through,
    null or not, and an existing `ids` column is replaced.
    """
    codec = WorkerBroadcast(docs.sparkSession, PieceCodec, read_model(model_path))
    return docs.withColumn(
        "ids",
        map_text_batches(lambda texts: codec.get().encode(texts), "array<int>", "text"),
    )


def decode(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add or replace `decoded`: the text of `ids` as the sentencepiece library decodes it.

    A null list gives ''. A null or out-of-vocabulary id is decoded as the unknown piece.
    """
    codec = WorkerBroadcast(df.sparkSession, PieceCodec, read_model(model_path))

    def decode_batch(ids: pa.Array) -> pa.Array:
        return codec.get().decode(ids)

    return df.withColumn(
        "decoded",
        arrow_udf(decode_batch, "string")(
            coalesce("ids", F.array().cast("array<int>"))
        ),
    )


def round_trip(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return `doc_id`, `ids` and `decoded` per row, like `encode` followed by `decode` but in a single Python UDF.

    `lossless` is true if `decoded` equals the input text. It is false if the text contains the model's space marker.
    """
    codec = WorkerBroadcast(docs.sparkSession, PieceCodec, read_model(model_path))

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        ids = codec.get().encode(texts)
        decoded = codec.get().decode(ids)
        return pa.StructArray.from_arrays(
            [ids, decoded, pc.equal(decoded, texts)], ["ids", "decoded", "lossless"]
        )

    result = map_text_batches(
        round_trip_batch, "ids array<int>, decoded string, lossless boolean", "text"
    )
    return docs.select("doc_id", result.alias("result")).select("doc_id", "result.*")


class PieceCodec:
    """Per-worker encoder and decoder with bounded caches."""

    def __init__(self, model: bytes) -> None:
        self._vocabulary = vocabulary = Vocabulary(model)
        self._size = len(vocabulary.pieces)
        self._lengths = [len(piece) for piece in vocabulary.pieces]
        self._automaton = ahocorasick.Automaton()
        for piece, token in vocabulary.ids.items():
            self._automaton.add_word(piece, token)
        self._automaton.make_automaton()
        alphabet = "".join(piece for piece in vocabulary.ids if len(piece) == 1)
        self._split_at_unknown = re.compile(f"([^{re.escape(alphabet)}]+)").split
        self._histories = BoundedCache(self._merge_history, self._size, lambda token: 1)
        self._compatible = BoundedCache(
            self._test_pair, MAX_CACHED_PAIRS, lambda pair: 1
        )
        self._encoded = BoundedCache(self._encode_pre_token, MAX_CACHED_CHARACTERS)
        self._tables = PrefixTables(vocabulary, self._compatible.__getitem__)

        surfaces = dict(enumerate(piece.encode() for piece in vocabulary.pieces))
        surfaces.update(
            {token: bytes([value]) for value, token in enumerate(vocabulary.byte_ids)}
        )
        surfaces.update(dict.fromkeys(vocabulary.control_ids, b""))
        self._unknown = vocabulary.library.unk_id()
        surfaces[self._unknown] = vocabulary.library.decode([self._unknown]).encode()
        self._surfaces = pa.array(surfaces.values(), pa.binary())
        self._is_control = np.isin(np.arange(self._size), vocabulary.control_ids)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids per text, encoding each distinct pre-token once."""
        words, text_offsets = pre_tokenize(texts)
        words = words.dictionary_encode()
        is_long = pc.greater(pc.utf8_length(words.dictionary), SHORT_CHARACTERS)
        long_encodings = list(
            map(
                self._encoded.__getitem__,
                to_python_strings(words.dictionary.filter(is_long)),
            )
        )
        short_encodings = self._tables.encode(pc.if_else(is_long, "", words.dictionary))
        packed = pc.replace_with_mask(
            short_encodings, is_long, pa.array(long_encodings, pa.binary())
        )
        ids, word_offsets = get_bytes_and_offsets(packed.take(words.indices))
        return pa.ListArray.from_arrays(
            word_offsets[text_offsets] // ID_BYTES, ids.view(np.int32)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to a string."""
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown)
        data, offsets = get_bytes_and_offsets(self._surfaces.take(ids))
        list_offsets = (
            id_lists.offsets.to_numpy() - id_lists.offsets[0].as_py()
        ).tolist()
        texts = [
            self._decode_one(ids[a:b], data, offsets[a : b + 1])
            for a, b in zip(list_offsets, list_offsets[1:])
        ]
        return pa.array(texts, pa.string())

    def _decode_one(
        self, ids: np.ndarray, data: np.ndarray, offsets: np.ndarray
    ) -> str:
        """Decode one sequence and strip the leading space added by encoding. No character spans a control id."""
        is_control = self._is_control[ids]
        if is_control.all():
            return ""
        splits = [offsets[0], *offsets[:-1][is_control], offsets[-1]]
        text = "".join(
            _decode_utf8_lenient(data[start:stop].tobytes())
            for start, stop in zip(splits, splits[1:])
        )
        return (
            text[1:]
            if self._vocabulary.pieces[ids[is_control.argmin()]].startswith(" ")
            else text
        )

    def _encode_pre_token(self, word: str) -> bytes:
        """Return the ids packed as 32-bit integers, using byte fallback for out-of-vocabulary characters."""
        first, *rest = self._split_at_unknown(word)
        ids = self._encode_known(first)
        for unknown, known in zip(rest[::2], rest[1::2]):
            ids += [self._vocabulary.byte_ids[value] for value in unknown.encode()]
            ids += self._encode_known(known)
        return array("i", ids).tobytes()

    def _encode_known(self, text: str) -> list[int]:
        vocab_size = self._size
        lengths = self._lengths
        compatible = self._compatible
        # last_tokens[i] is the last token of text[: i + 1]. The extra slot at -1 is the start-of-text sentinel.
        last_tokens = [vocab_size] * (len(text) + 1)
        resolved_end = -1
        for end, token in self._automaton.iter(text):
            if (
                end != resolved_end
                and compatible[last_tokens[end - lengths[token]] * vocab_size + token]
            ):
                last_tokens[end] = token
                resolved_end = end
        ids = []
        while resolved_end >= 0:
            ids.append(last_tokens[resolved_end])
            resolved_end -= lengths[last_tokens[resolved_end]]
        return ids[::-1]

    def _test_pair(self, pair: int) -> bool:
        """Return whether two adjacent tokens are both fully formed before any merge crosses their boundary."""
        left, right = divmod(pair, self._size)
        right_history = self._histories[right]
        if left == self._size or not right_history:
            return bool(right_history)
        left_history = self._histories[left]
        left_step = 0
        right_step = 0
        while True:
            (_, tail, left_score), (head, _, right_score) = (
                left_history[left_step],
                right_history[right_step],
            )
            boundary_score = self._merge_score(tail + head)
            # The leftmost merge wins ties.
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                left_step += 1
            else:
                right_step += 1

    def _merge_history(self, token: int) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) per step of building a piece, or [] if unreachable."""
        symbols = list(self._vocabulary.pieces[token])
        history = []
        while True:
            scores = [
                self._merge_score(left + right)
                for left, right in zip(symbols, symbols[1:])
            ]
            best_score = max(scores, default=-math.inf)
            history.append((symbols[0], symbols[-1], best_score))
            if best_score == -math.inf:
                return history if len(symbols) == 1 else []
            i = scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]

    def _merge_score(self, piece: str) -> float:
        token = self._vocabulary.ids.get(piece)
        return -math.inf if token is None else self._vocabulary.scores[token]


def _decode_utf8_lenient(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with its own U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
