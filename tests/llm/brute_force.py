"""Brute-force reference implementations of the corpus operators, favouring clarity over speed."""

import re
from collections import Counter, defaultdict
from itertools import combinations


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def make_shingles(text: str | None, width: int) -> list[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return list(zip(*(words[i:] for i in range(min(width, len(words))))))


def compute_word_stats(text: str | None) -> dict:
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    }


def find_duplicate_components(
    texts: dict[int, str], width: int, threshold_pct: int
) -> dict[int, int]:
    """Cluster documents by exact Jaccard similarity, comparing all pairs that share a shingle."""
    shingle_sets = {
        doc_id: set(make_shingles(text, width)) for doc_id, text in texts.items()
    }
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= threshold_pct * len(shingle_sets[a] | shingle_sets[b])
    ]
    return least_reachable(texts, edges)


def least_reachable(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def flag_repeated_bytes(rows: list[tuple[int, bytes]], width: int) -> list[bytearray]:
    """Flag the bytes in each `width`-byte substring that also occurs under a lower doc_id."""
    first_doc_ids = {}
    for doc_id, text in sorted(rows):
        for i in range(len(text) - width + 1):
            first_doc_ids.setdefault(text[i : i + width], doc_id)
    masks = [bytearray(len(text)) for _, text in rows]
    for (doc_id, text), mask in zip(rows, masks):
        for i in range(len(text) - width + 1):
            if first_doc_ids[text[i : i + width]] < doc_id:
                mask[i : i + width] = b"\x01" * width
    return masks


def find_repeated_passage_words(
    texts: list[str], length: int = 46, width: int = 5
) -> list[set[int]]:
    """Return each text's word indices in passages at least 80% similar to one in an earlier text.

    A matching passage is trimmed to the span from its first to its last previously seen shingle.
    """
    postings = defaultdict(list)
    seen_passages = set()
    results = []

    def has_match(passage: tuple) -> bool:
        # Prefix filter: a match misses under 20% of the shingles, so it has one of the rarest 20%.
        rarest = sorted(passage, key=lambda shingle: len(postings.get(shingle, ())))[
            : length // 5
        ]
        counts = Counter(passage)
        for candidate, pos in (
            posting for shingle in rarest for posting in postings.get(shingle, ())
        ):
            context = candidate[max(0, pos - length + 1) : pos + length]
            if 5 * sum(shingle in counts for shingle in context) >= 4 * length:
                for start in range(len(context) - length + 1):
                    overlap = (
                        counts & Counter(context[start : start + length])
                    ).total()
                    if 5 * overlap >= 4 * (2 * length - overlap):
                        return True
        return False

    for text in texts:
        shingles, word_indices = tuple(map(hash, make_shingles(text, width))), set()
        passages = [
            shingles[pos : pos + length] for pos in range(len(shingles) - length + 1)
        ]
        seen_mask = bytes(shingle in postings for shingle in shingles)
        for start, passage in enumerate(passages):
            mask = seen_mask[start : start + length]
            if 5 * mask.count(1) >= 4 * length and (
                passage in seen_passages or has_match(passage)
            ):
                word_indices.update(
                    range(start + mask.index(1), start + mask.rindex(1) + width)
                )
        seen_passages.update(passages)
        for pos, shingle in enumerate(shingles):
            postings[shingle].append((shingles, pos))
        results.append(word_indices)
    return results
