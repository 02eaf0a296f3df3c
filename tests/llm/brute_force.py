"""Brute-force reference implementations of the corpus operators. Texts are passed as lists."""

import hashlib
import math
import re
import struct
from collections import Counter
from itertools import combinations

import xxhash


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def alphanumeric_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_true_runs(flags):
    """Return the maximal runs of true flags as half-open ranges."""
    return [match.span() for match in re.finditer(b"\x01+", bytes(flags))]


def find_license_phrases(text, phrases):
    words = alphanumeric_words(text)
    return [
        (i, phrase)
        for i in range(len(words))
        for phrase in phrases
        if words[i : i + len(phrase.split())] == phrase.split()
    ]


def fingerprint(text, shingle_words=4):
    words = spaced_words(lower(text))
    starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_words]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    members = {node: {node} for node in nodes}
    for src, dst in edges:
        if members[src] is not members[dst]:
            merged = members[src] | members[dst]
            members.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in members.items()}


def fingerprint_classes(fingerprints, max_distance=4):
    """Map each id to its near-duplicate component, given a dict of id to unsigned fingerprint."""
    pairs = [(a, b) for a in fingerprints for b in fingerprints if a < b]
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return components(fingerprints, edges)


def classify_url(url, rules):
    _, separator, rest = (url or "").partition("://")
    address = re.split("[?#]", rest)[0] if separator else ""
    host = lower(address.split("/")[0])
    path = address[len(host) :]
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if (host == domain or host.endswith("." + domain)) and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def flag_repeated_ngrams(sequences, window):
    """Flag the positions in each sequence covered by an n-gram that occurs more than once across all sequences."""
    ngram_lists = [
        [sequence[i : i + window] for i in range(len(sequence) - window + 1)]
        for sequence in sequences
    ]
    counts = Counter(ngram for ngrams in ngram_lists for ngram in ngrams)
    masks = [bytearray(len(sequence)) for sequence in sequences]
    for ngrams, mask in zip(ngram_lists, masks):
        for i, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                mask[i : i + window] = b"\x01" * window
    return masks


def repeated_word_report(texts, window=35):
    sequences = [tuple(spaced_words(text)) for text in texts]
    return [
        (
            len(words),
            sum(flags),
            sha256(
                " ".join(word for word, removed in zip(words, flags) if not removed)
            ),
        )
        for words, flags in zip(sequences, flag_repeated_ngrams(sequences, window))
    ]


def repeated_byte_report(texts, length=200):
    sequences = [(text or "").encode() for text in texts]
    return [
        (
            len(data),
            sum(flags),
            len(find_true_runs(flags)),
            sha256(bytes(byte for byte, removed in zip(data, flags) if not removed)),
        )
        for data, flags in zip(sequences, flag_repeated_ngrams(sequences, length))
    ]


def token_report(texts, tokenizer):
    encoded = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    return [
        (
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)),
            sha256(tokenizer.decode(ids, skip_special_tokens=False)),
        )
        for ids in encoded
    ]


def contamination(texts, items, window=10):
    """Return each text's per-word contamination flags and the sorted ids of the matching (id, text) items."""
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = alphanumeric_words(text)
        for i in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram.setdefault(tuple(words[i : i + window]), set()).add(
                item_id
            )
    lengths = set(map(len, item_ids_by_ngram))
    results = []
    for words in map(alphanumeric_words, texts):
        flags, matched_ids = bytearray(len(words)), set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if ids := item_ids_by_ngram.get(tuple(words[i : i + length])):
                    flags[i : i + length] = b"\x01" * length
                    matched_ids |= ids
        results.append((flags, sorted(map(str, matched_ids - {None}))))
    return results


def contamination_report(texts, items):
    return [
        (len(flags), sum(flags), len(ids), sha256(",".join(ids)), any(flags))
        for flags, ids in contamination(texts, items)
    ]


def shingle_set(text, shingle_words=4):
    words = spaced_words(lower(text))
    return {
        tuple(words[i : i + shingle_words])
        for i in range(max(len(words) - shingle_words + 1, 1))
        if words
    }


def find_jaccard_pairs(texts, shingle_words=4, threshold_pct=80):
    shingle_sets = [shingle_set(text, shingle_words) for text in texts]
    return [
        (i, j)
        for i, j in combinations(range(len(texts)), 2)
        for overlap in [len(shingle_sets[i] & shingle_sets[j])]
        if overlap
        and 100 * overlap
        >= threshold_pct * (len(shingle_sets[i]) + len(shingle_sets[j]) - overlap)
    ]


def jaccard_report(texts, shingle_words=4, threshold_pct=80):
    component_ids = components(
        range(len(texts)), find_jaccard_pairs(texts, shingle_words, threshold_pct)
    )
    return [
        (len(shingle_set(text, shingle_words)), component_ids[i], component_ids[i] == i)
        for i, text in enumerate(texts)
    ]


def is_finite(vector):
    return vector is not None and all(
        value is not None and math.isfinite(value) for value in vector
    )


def find_nearest_centroid(subvector, codebook):
    """Return the squared distance to the nearest centroid and that centroid's index."""
    return min(
        (sum((a - b) ** 2 for a, b in zip(subvector, centroid)), index)
        for index, centroid in enumerate(codebook)
    )


def vector_code_report(rows, n_subvectors=16, n_centroids=64, n_iterations=2):
    """Return the product quantization report, sorted by id and without the id column.

    ``rows`` are dicts of ``vec_id``, ``embedding`` and ``label``.
    """
    rows = sorted(
        (row for row in rows if is_finite(row["embedding"])),
        key=lambda row: row["vec_id"],
    )
    vectors = [[math.floor(256 * value) for value in row["embedding"]] for row in rows]
    subvector_dim = len(vectors[0]) // n_subvectors
    codebooks, assignments = [], []
    for start in range(0, n_subvectors * subvector_dim, subvector_dim):
        subvectors = [vector[start : start + subvector_dim] for vector in vectors]
        codebook = subvectors[:n_centroids]
        for _ in range(n_iterations):
            nearest = [
                find_nearest_centroid(subvector, codebook)[1]
                for subvector in subvectors
            ]
            clusters = [
                [subvector for subvector, i in zip(subvectors, nearest) if i == index]
                for index in range(len(codebook))
            ]
            codebook = [
                [sum(values) // len(cluster) for values in zip(*cluster)] or old
                for cluster, old in zip(clusters, codebook)
            ]
        codebooks.append(codebook)
        assignments.append(
            [find_nearest_centroid(subvector, codebook) for subvector in subvectors]
        )
    codes = [
        "".join(f"{index:02x}" for _, index in row_assignments)
        for row_assignments in zip(*assignments)
    ]
    errors = [
        sum(distance for distance, _ in row_assignments)
        for row_assignments in zip(*assignments)
    ]
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row["label"]] += error
    digest = sha256(
        ",".join(
            str(value)
            for codebook in codebooks
            for centroid in codebook
            for value in centroid
        )
    )
    return [
        (code, error, error_by_label[row["label"]], digest)
        for code, error, row in zip(codes, errors, rows)
    ]
