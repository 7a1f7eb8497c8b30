"""Plain single-process versions of the corpus operators, for comparison on small tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def fingerprint(text: str | None, width: int = 3) -> int:
    words = WORD.findall(lower(text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: list[int], radius: int = 3) -> dict[int, int]:
    """The smallest fingerprint reachable from each."""
    prints, root = sorted(set(prints)), {}
    for start in prints:
        if start in root:
            continue
        root[start], todo = start, [start]
        while todo:
            a = todo.pop()
            for b in prints:
                if b not in root and (a ^ b).bit_count() <= radius:
                    root[b] = start
                    todo.append(b)
    return root


def copy_groups(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    """(doc_id, keep_id, group_size, text_sha256) of each row."""
    groups = defaultdict(list)
    for doc, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc is None, doc or 0))
    found = []
    for doc, text in rows:
        body = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        _, missing, first = min(groups[body])
        found.append((doc, None if missing else first, len(groups[body]), hashlib.sha256(body.encode()).hexdigest()))
    return found


def quality_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def source_targets(sizes: dict[str | None, int], weights=(5, 2, 1), share=1.5, most=2.0) -> dict[str | None, float]:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), share * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in free}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        free -= full
    return target
