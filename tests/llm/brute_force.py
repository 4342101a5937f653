"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from difflib import SequenceMatcher
from functools import cache
from itertools import accumulate

import xxhash

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def min_max_shard_size(sizes: list[int], num_shards: int) -> int:
    offsets = [0, *accumulate(sizes)]

    @cache
    def solve(start: int, shards_left: int) -> int:
        if shards_left == 1:
            return offsets[-1] - offsets[start]
        splits = range(start, len(offsets))
        return min(
            max(offsets[split] - offsets[start], solve(split, shards_left - 1))
            for split in splits
        )

    return solve(0, num_shards)


def simhash(text: str | None, shingle_words: int = 4) -> int:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    shingles = [" ".join(words[start : start + shingle_words]) for start in starts]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def label_simhash_clusters(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    labels = {}
    for root_id in sorted(fingerprints):
        stack = [] if root_id in labels else [root_id]
        while stack:
            fingerprint = fingerprints[stack.pop()]
            neighbors = [
                other_id
                for other_id, other_fingerprint in fingerprints.items()
                if other_id not in labels
                and (fingerprint ^ other_fingerprint).bit_count() <= max_distance
            ]
            labels |= dict.fromkeys(neighbors, root_id)
            stack += neighbors
    return labels


def longest_common_run(left: list, right: list) -> int:
    return SequenceMatcher(None, left, right, autojunk=False).find_longest_match().size


def smith_waterman(item: list, passage: list) -> int:
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            match_score = 2 if item_word == passage_word else -1
            row.append(
                max(0, prev_row[j] + match_score, prev_row[j + 1] - 2, row[-1] - 2)
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


def _passes_luhn(digits: str) -> bool:
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def find_base_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda v: all(int(octet) <= 255 for octet in v.split(".")),
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda v: 13 <= len(extract_digits(v)) <= 19
            and _passes_luhn(extract_digits(v)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda v: 9 <= len(extract_digits(v)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def quality_counts(text: str | None) -> dict:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }
