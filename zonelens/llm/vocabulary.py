"""Loading, validation and pre-tokenization for SentencePiece BPE models."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from zonelens.errors import InputError
from zonelens.llm.tasks import expand_counts, get_bytes_and_offsets

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"


class Vocabulary:
    """A parsed SentencePiece model. `ids` maps non-special pieces to ids, with space markers replaced by spaces."""

    def __init__(self, model: bytes) -> None:
        self.library = tokenizer = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        token_ids = range(tokenizer.get_piece_size())
        self.pieces = [
            tokenizer.id_to_piece(token_id).replace(SPACE_MARKER, " ")
            for token_id in token_ids
        ]
        self.scores = [tokenizer.get_score(token_id) for token_id in token_ids]
        self.byte_ids = [
            token_id for token_id in token_ids if tokenizer.is_byte(token_id)
        ]
        self.control_ids = [
            token_id for token_id in token_ids if tokenizer.is_control(token_id)
        ]
        special_ids = {tokenizer.unk_id(), *self.byte_ids, *self.control_ids}
        self.ids = {
            self.pieces[token_id]: token_id
            for token_id in token_ids
            if token_id not in special_ids
        }


def read_model(path: str | None = None) -> bytes:
    """Read and validate the model file at `path`, which defaults to `piece_bpe_32k.model` in TOKENIZER_DIR.

    Raises `InputError` if this package's operators cannot reproduce the model's tokenization exactly.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise InputError("Pass the path of a SentencePiece model or set TOKENIZER_DIR")
    model_path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    try:
        model = model_path.read_bytes()
        vocabulary = Vocabulary(model)
    except (OSError, RuntimeError) as error:
        raise InputError(
            f"{model_path} is not a readable SentencePiece model"
        ) from error
    failed_checks = [
        requirement
        for requirement, passed in _check_model_requirements(vocabulary).items()
        if not passed
    ]
    if failed_checks:
        raise InputError(f"The model {model_path} must {' and '.join(failed_checks)}")
    return model


def _check_model_requirements(vocabulary: Vocabulary) -> dict[str, bool]:
    probe = " Aﬁ  Ａ\té "
    scores = [vocabulary.scores[token_id] for token_id in vocabulary.ids.values()]
    return {
        "rank its pieces by merge order": all(score.is_integer() for score in scores),
        "have no user-defined symbols": scores.count(0) <= 1,
        "fall back on bytes": len(vocabulary.byte_ids) == 256,
        "only put a space before the text": vocabulary.library.normalize(probe)
        == f" {probe}".replace(" ", SPACE_MARKER),
        "have no piece that spans words": not any(
            " " in piece.lstrip(" ") for piece in vocabulary.ids
        ),
        "list each character of its pieces": set("".join(vocabulary.ids))
        <= vocabulary.ids.keys(),
    }


def pre_tokenize(
    texts: pa.Array, max_bytes: int | None = None
) -> tuple[pa.Array, np.ndarray]:
    """Normalize texts as the model does and split them into pre-tokens before each run of spaces.

    Returns the flattened pre-tokens and the offsets of the text boundaries within them. No piece crosses a split
    before a run of spaces, so each pre-token can be encoded or scored independently. An empty text has no pre-tokens.
    With `max_bytes`, longer pre-tokens are also split at roughly that interval, on character boundaries.
    """
    prefix = pc.if_else(pc.equal(texts, ""), "", " ")
    data, text_offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(
            prefix, pc.replace_substring(texts, SPACE_MARKER, " "), ""
        )
    )
    is_boundary = np.append(data == ord(" "), True)
    is_boundary[1:-1] &= data[:-1] != ord(" ")
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    if max_bytes:
        word_indices, chunk_indices = expand_counts(
            (np.diff(word_offsets) - 1) // max_bytes
        )
        extra_offsets = word_offsets[word_indices] + (chunk_indices + 1) * max_bytes
        while (is_continuation_byte := data[extra_offsets] >> 6 == 0b10).any():
            extra_offsets -= is_continuation_byte
        word_offsets = np.insert(word_offsets, word_indices + 1, extra_offsets)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1,
        pa.py_buffer(word_offsets.astype(np.int32)),
        pa.py_buffer(data),
    )
    return words, np.searchsorted(word_offsets, text_offsets)
