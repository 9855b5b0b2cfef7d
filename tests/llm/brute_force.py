"""Brute-force reference implementations of the operators, for small inputs."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

import numpy as np


def _lower_ascii(text):
    return (text or "").encode().lower().decode()


def min_reachable_nodes(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while any(labels[left] != labels[right] for left, right in edges):
        for left, right in edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels


def contamination(docs, items, window=10):
    """Yield ``doc_id, n_words, n_hit, item_ids`` for each document."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower_ascii(text)))

    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            ids_by_ngram[words[start : start + window]].add(
                "" if item_id is None else str(item_id)
            )
    lengths = {len(ngram) for ngram in ids_by_ngram}
    for doc_id, text in docs:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ids_by_ngram.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids)


def within_one_edit(left, right):
    """Return whether the Levenshtein distance is at most 1."""
    if abs(len(left) - len(right)) > 1:
        return False
    pos = next(
        (i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]), None
    )
    if pos is None:
        return True
    return (
        left[pos + 1 :] in (right[pos:], right[pos + 1 :])
        or left[pos:] == right[pos + 1 :]
    )


def line_dedup(docs, max_edits=1, min_near_chars=0):
    """Yield ``doc_id, text, removed_lines`` for each document. IDs must be unique."""
    seen_by_length = defaultdict(set)

    def is_duplicate(line):
        lengths = range(max(len(line) - 1, min_near_chars), len(line) + 2)
        if not max_edits or len(line) < min_near_chars:
            return line in seen_by_length[len(line)]
        return any(
            within_one_edit(line, other)
            for length in lengths
            for other in seen_by_length[length]
        )

    for doc_id, text in sorted(docs):
        kept_lines, removed_indices = [], []
        for i, line in enumerate((text or "").split("\n")):
            if line.strip(" \t\v\f\r") and is_duplicate(line):
                removed_indices.append(i)
            else:
                kept_lines.append(line)
            if line.strip(" \t\v\f\r"):
                seen_by_length[len(line)].add(line)
        yield doc_id, None if text is None else "\n".join(kept_lines), removed_indices


def substring_dedup(docs, window):
    """Yield ``doc_id, removed_spans, kept_bytes`` for each document."""
    texts = [(text or "").encode() for _, text in docs]
    counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(docs, texts):
        covered = np.zeros(len(text), bool)
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                covered[i : i + window] = True
        runs = (
            list(run)
            for is_duplicate, run in groupby(range(len(text)), covered.__getitem__)
            if is_duplicate
        )
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        yield doc_id, spans, np.frombuffer(text, np.uint8)[~covered].tobytes()


def repeated_passages(docs, length):
    """Yield each document's byte spans that are covered by repeated word n-grams."""
    tokenized_docs = [
        list(re.finditer(rb"\S+", (text or "").encode().lower())) for _, text in docs
    ]
    ngram_hashes = [
        [
            hash(tuple(word[0] for word in words[i : i + length]))
            for i in range(last_start + 1)
        ]
        for words in tokenized_docs
        for last_start in [len(words) - length]
    ]
    counts = Counter(
        ngram_hash for doc_hashes in ngram_hashes for ngram_hash in doc_hashes
    )
    for words, doc_hashes in zip(tokenized_docs, ngram_hashes):
        covered = np.zeros(len(words), bool)
        for i, ngram_hash in enumerate(doc_hashes):
            covered[i : i + length] |= counts[ngram_hash] > 1
        runs = (
            list(run)
            for is_duplicate, run in groupby(range(len(words)), covered.__getitem__)
            if is_duplicate
        )
        yield [
            {"start": words[run[0]].start(), "end": words[run[-1]].end()}
            for run in runs
        ]


def remove_spans(text, spans):
    """Return the text with the given byte spans removed."""
    removed_offsets = {i for span in spans for i in range(span["start"], span["end"])}
    kept_bytes = bytes(
        byte for i, byte in enumerate((text or "").encode()) if i not in removed_offsets
    )
    return kept_bytes.decode(errors="replace")


def shingles(text, length=5):
    """Return the set of word shingles in a text."""
    words = tuple(re.findall(r"[^\x20\x09-\x0D]+", _lower_ascii(text)))
    return {
        words[i : i + length]
        for i in range(max(len(words) - length + 1, 1) if words else 0)
    }


def similar_pairs(docs, percent=75):
    """Return all ID pairs whose texts have at least the given Jaccard similarity."""
    shingle_sets = [
        (doc_id, doc_shingles)
        for doc_id, text in docs
        if (doc_shingles := shingles(text))
    ]
    return [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets, 2)
        if 100 * min(len(left), len(right)) >= percent * max(len(left), len(right))
        and (100 + percent) * len(left & right) >= percent * (len(left) + len(right))
    ]


def near_duplicates(docs):
    """Yield ``doc_id, n_shingles, component_id, kept`` for each document. IDs must be unique."""
    component_ids = min_reachable_nodes(
        [doc_id for doc_id, _ in docs], similar_pairs(docs)
    )
    for doc_id, text in docs:
        yield doc_id, len(shingles(text)), component_ids[doc_id], component_ids[
            doc_id
        ] == doc_id


def embedding_duplicates(vectors, threshold=0.95):
    """Yield ``vec_id, n_links, component_id, kept`` for each vector.

    Vectors must be valid, share one dimension and have unique IDs.
    """
    ids = [row[0] for row in vectors]
    matrix = np.array([row[1] for row in vectors], float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (matrix @ matrix.T >= threshold) & ~np.eye(len(ids), dtype=bool)
    component_ids = min_reachable_nodes(
        ids, [(ids[left], ids[right]) for left, right in np.argwhere(adjacency)]
    )
    for vec_id, n_links in zip(ids, adjacency.sum(axis=1).tolist()):
        yield vec_id, n_links, component_ids[vec_id], component_ids[vec_id] == vec_id


def conversations(rows):
    """Group ``conv_id, turn, role, text`` rows by conversation into sorted ``(role, text)`` turns."""
    turns_by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_id[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    return {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in turns_by_id.items()
    }


def trie(turns_by_id):
    """Yield the expected report row for each distinct conversation prefix."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(turns_by_id.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
            children[turns[:depth]].update(turns[depth : depth + 1])
    for node, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(node)] == node]
        token_counts = {
            other: len(other[-1][1].encode().split()) for other in subtree if other
        }
        tokens_saved = (
            (len(ids_by_prefix[other]) - 1) * count
            for other, count in token_counts.items()
        )
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if turns_by_id[conv_id] == node
        )
        yield (
            *(
                ids[0],
                len(node),
                ids_by_prefix[node[:-1]][0] if node else None,
                len(ids),
            ),
            *(
                len(children[node]),
                sum(not children[other] for other in subtree),
                sum(tokens_saved),
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )
