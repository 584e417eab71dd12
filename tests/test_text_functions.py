import json
import random
from datetime import date

import pytest

from tests.support import evaluate
from zonelens.functions import delimited, documents, names, text


def test_json_validation_matches_standard_library_on_mutated_input(spark):
    def is_object(candidate):
        try:
            return isinstance(json.loads(candidate), dict)
        except ValueError:
            return False

    # Fuzz a valid document by deleting, replacing or inserting one character.
    valid_json = '{"name": "a", "tags": ["x", "y"], "parts": [{"size": 1.5, "flags": [true]}, null], "z": {"k": "\\u00e9"}}'
    rng = random.Random(1)
    candidates = [
        valid_json[:pos]
        + rng.choice(["", *'{}[]",: 1x\\'])
        + valid_json[pos + rng.randint(0, 1) :]
        for pos in list(range(len(valid_json) + 1)) * 30
    ]
    base_schema = "name string, tags array<string>, parts array<struct<size: int, flags: array<boolean>>>"
    expected = [is_object(candidate) for candidate in candidates]

    assert evaluate(spark, documents.is_json_object, candidates) == expected
    for schema in (base_schema, base_schema.replace("int", "double")):
        assert (
            evaluate(
                spark,
                lambda body: documents.parse_object(body, schema).isNotNull(),
                candidates,
            )
            == expected
        )


def test_field_type_mismatch_preserves_other_fields(spark):
    bodies = [
        '{"tags": "[\\"text\\"]", "name": "a"}',
        '{"name": "old", "tags": ["x"], "name": "a"}',
    ]
    parsed = evaluate(
        spark,
        lambda body: documents.parse_object(body, "name string, tags array<string>"),
        bodies,
    )
    assert parsed == [("a", None), ("a", ["x"])]


def test_long_strings_are_not_truncated(spark):
    [lines] = evaluate(
        spark, text.non_blank_lines, ["x\n" * 200_000 + " " * 200_000 + "last"]
    )
    [fields] = evaluate(spark, delimited.fields, ['"' + 'a""' * 200_000 + '",last'])
    assert (len(lines), lines[-1]) == (200_001, "last")
    assert fields == ['a"' * 200_000, "last"]
