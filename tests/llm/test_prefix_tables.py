import random

import numpy as np
import pyarrow as pa

from zonelens.llm.pieces import SHORT_CHARACTERS, PieceCodec
from zonelens.llm.prefix_tables import PrefixTables
from zonelens.llm.vocabulary import Vocabulary


def generate_random_words(lengths):
    rng = random.Random(0)
    return ["".join(rng.choices("aaeeinst.-é中𝔘\n", k=length)) for length in lengths]


def test_encode_matches_reference_below_and_above_length_limit(model, library):
    lengths = range(2 * SHORT_CHARACTERS)
    texts = generate_random_words([*lengths] * 20) + [
        character * length for character in "a -" for length in lengths
    ]
    assert PieceCodec(model).encode(pa.array(texts)).to_pylist() == library.encode(
        texts
    )


def test_encode_matches_reference_for_every_vocabulary_piece(model, library):
    texts = list(Vocabulary(model).ids)
    assert PieceCodec(model).encode(pa.array(texts)).to_pylist() == library.encode(
        texts
    )


def test_pair_cache_collisions_do_not_affect_encoding(model, library):
    words = generate_random_words([12] * 300)
    tables = PrefixTables(Vocabulary(model), PieceCodec(model)._test_pair, slots=3)
    packed_ids = tables.encode(
        pa.array(["", *(f" {word}" for word in words)])
    ).to_pylist()
    assert [np.frombuffer(ids, np.int32).tolist() for ids in packed_ids] == [
        [],
        *library.encode(words),
    ]
