"""Periodic runs against brute force, on texts that the test makes up."""

from __future__ import annotations

import hashlib
import random

from stackwise.llm.periodic_runs import find_runs, run_digests


def _slow_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every stretch by every period; a stretch counts under its smallest period only."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = max(j, i + 1)
    return sorted((i, n, q) for (i, n), q in found.items())


def _texts() -> list[str | None]:
    rng = random.Random(5)
    texts: list[str | None] = [None, "", " \n\t", "one", "of " * 5, "of " * 6, "of " * 3000, "a b " * 4, "a b " * 3 + "a"]
    for _ in range(300):
        words: list[str] = []
        for _ in range(rng.randint(1, 6)):
            phrase = rng.choices("abcdefgh"[: rng.randint(1, 8)], k=rng.randint(1, 12))
            words += phrase * rng.choice([1, 1, 2, 3, 4, 5, 9]) + phrase[: rng.randint(0, 3)]
        texts.append(rng.choice([" ", "\n", "\x0b  "]).join(words))
    line = "the same é line " * 5
    return [*texts, "".join(f"x{k} {line}" for k in range(200)), (line * 3 + "end ") * 6]


def test_runs_equal_brute_force(spark):
    texts = _texts()
    rows = [(k, t, "clash") for k, t in enumerate(texts)] + [(4, texts[4], "repeated row")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    found = find_runs(documents).collect()
    assert len(found) == len(rows)
    digests = {r.doc_id: r for r in run_digests(find_runs(documents)).collect()}
    for r in found:
        words = (texts[r.doc_id] or "").split()
        wanted = _slow_runs(words)
        assert [tuple(x) for x in r.runs] == wanted, r.doc_id
        dropped = {i for start, length, q in wanted for i in range(start + q, start + length)}
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert (r.n_words, r.collapsed) == (len(words), kept)
        d = digests[r.doc_id]
        best = min(wanted, key=lambda x: (-x[1], x[0], x[2]), default=(None, None, None))
        assert (d.n_runs, d.start, d.length, d.period) == (len(wanted), *best)
        assert d.exponent_milli == (1000 * best[1] // best[2] if wanted else None)
        assert d.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in wanted).encode()).hexdigest()
        assert d.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_no_documents(spark):
    assert run_digests(find_runs(spark.createDataFrame([], "doc_id long, text string"))).collect() == []
