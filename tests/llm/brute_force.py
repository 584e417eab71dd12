"""Brute-force Python reference implementations of the document reports. Each takes (doc_id, text) pairs."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import groupby

import xxhash

from tests.llm.samples import sha256, min_non_null_id


def lower_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def token_counts(docs, tokenizer):
    counts = [len(tokenizer.encode(text or "")) for _, text in docs]
    return [
        (doc_id, len((text or "").encode()), n, n > 4096)
        for (doc_id, text), n in zip(docs, counts)
    ]


def piece_round_trips(docs, tokenizer):
    encoded = [(doc_id, tokenizer.encode(text or "")) for doc_id, text in docs]
    return [
        (i, len(ids), sha256(",".join(map(str, ids))), sha256(tokenizer.decode(ids)))
        for i, ids in encoded
    ]


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def near_duplicate_groups(docs):
    fingerprints = [fingerprint(text) for _, text in docs]
    groups = []
    for value in set(fingerprints):
        matching_groups = [
            group
            for group in groups
            if any((value ^ other).bit_count() <= 2 for other in group)
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            {value}.union(*matching_groups)
        ]
    rows = []
    for group in groups:
        members = [
            (doc_id, value)
            for (doc_id, _), value in zip(docs, fingerprints)
            if value in group
        ]
        rows += [
            (doc_id, f"{value:016x}", min_non_null_id([i for i, _ in members]))
            for doc_id, value in members
        ]
    return rows


def repeated_passages(docs, window=100):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(docs), key=lambda doc: (doc[0] is None, doc[0] or 0)
    ):
        data = (text or "").encode()
        drop_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                drop_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        deduped = bytes(value for value, drop in zip(data, drop_mask) if not drop)
        results[doc_id, text] = (
            doc_id,
            len(data),
            sum(drop_mask),
            sum(drop for drop, _ in groupby(drop_mask)),
            sha256(deduped),
        )
    return [results[doc] for doc in docs]


def exact_duplicate_groups(docs):
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (
            doc_id,
            min_non_null_id(ids),
            len(ids),
            index == ids.index(min_non_null_id(ids)),
            sha256(text),
        )
        for text, ids in groups.items()
        for index, doc_id in enumerate(ids)
    ]


def benchmark_overlap(docs, items):
    def split_words(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(1, len(words) - 9) if words else 0):
            item_ids_by_ngram[words[start : start + 10]].add(item_id)
    rows = []
    for doc_id, text in docs:
        words = split_words(text)
        hits = set()
        item_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    hits.update(range(start, start + length))
                    item_ids |= item_ids_by_ngram[words[start : start + length]] - {
                        None
                    }
        rows.append(
            (
                doc_id,
                len(words),
                len(hits),
                len(item_ids),
                sha256(",".join(sorted(map(str, item_ids)))),
                bool(hits),
            )
        )
    return rows
