"""Brute-force reference implementations of the operators, over (doc_id, text) pairs."""

import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import xxhash
from tokenizers import Tokenizer

from tickbars.llm.vocabularies import vocabulary_path


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def fingerprint(text, shingle_words=3):
    tokens = split_words(lower_ascii(text))
    starts = range(max(len(tokens) - shingle_words + 1, 1)) if tokens else []
    shingles = [" ".join(tokens[start : start + shingle_words]) for start in starts]
    hashes = [xxhash.xxh64(shingle.encode(), 42).intdigest() for shingle in shingles]
    bit_columns = zip(*(f"{shingle_hash:064b}" for shingle_hash in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def find_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def find_near_duplicate_components(fingerprints, radius):
    pairs = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    return find_components(fingerprints, pairs)


def simhash_groups(rows):
    """Return (doc_id, unsigned fingerprint, component_id, component's min fingerprint) per row."""
    fingerprints = [fingerprint(text) for _, text in rows]
    roots = find_near_duplicate_components(set(fingerprints), 2)
    ids_by_root = defaultdict(list)
    for (doc_id, _), fp in zip(rows, fingerprints):
        ids_by_root[roots[fp]] += [doc_id] * (doc_id is not None)
    return [
        (doc_id, fp, min(ids_by_root[roots[fp]], default=None), roots[fp])
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]


def remove_shared_lines(rows, min_documents=2, min_length=10):
    """Yield (doc_id, n_lines, n_dropped, remaining text) for each row."""

    def normalize(line):
        return lower_ascii(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= min_length:
                doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        ids = doc_ids_by_line[normalize(line)]
        return doc_id is None or len(ids) < min_documents or doc_id == min(ids)

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, len(lines), len(lines) - len(kept_lines), text and "\n".join(
            kept_lines
        )


def remove_shared_passages(rows, min_bytes=50):
    """Yield (doc_id, n_bytes, removed spans, remaining bytes) for each row."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - min_bytes + 1):
            min_id_by_window.setdefault(data[start : start + min_bytes], doc_id)
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if (
                doc_id is not None
                and min_id_by_window[data[start : start + min_bytes]] < doc_id
            ):
                removal_mask[start : start + min_bytes] = b"\1" * min_bytes
        spans = tuple(
            (match.start(), len(match[0]))
            for match in re.finditer(b"\1+", removal_mask)
        )
        yield doc_id, len(data), spans, bytes(
            b for b, is_removed in zip(data, removal_mask) if not is_removed
        )


def compute_base_metrics(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens),
    )


def compute_extra_metrics(text):
    """Return (n_lines, n_capitals, n_letters, n_doubled_words)."""
    tokens = split_words(text)
    categories = list(map(unicodedata.category, text or ""))
    return (
        sum(bool(split_words(line)) for line in (text or "").split("\n")),
        categories.count("Lu"),
        sum(category[0] in "LM" for category in categories),
        sum(word == prev_word for prev_word, word in zip(tokens, tokens[1:])),
    )


def encode_token_ids(rows, tokenizer_name, end_id):
    """Yield (doc_id, token IDs as bytes) per row, encoding the full text with ``tokenizers``."""
    tokenizer = Tokenizer.from_file(vocabulary_path(tokenizer_name))
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, as_bytes([*ids, end_id])


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()
