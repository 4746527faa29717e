"""Collocations and their automata against plain counts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillcast.llm import collocations
from tillcast.llm.count_automaton import CountAutomaton, summed

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def made_up_rows():
    """Invented texts of few words, with marks, odd white space, nulls, a hot language and repeated rows."""
    rng = random.Random(9)
    words = "red Über naïve 海 of, and the. sea port; ship LAMP!\n tide x and\tof the\x0bsea 7".split(" ")
    rows = [(rng.choice(["en", "en", "en", "de", None, "und"]), " ".join(rng.choice(words) for _ in range(rng.choice([1, 8, 90]))))
            for _ in range(150)]
    return rows + [("en", None), (None, None), ("fr", ""), ("fr", "? !")] + rows[:20] + [("en", "big ship of state " * 40)]


def plain(rows, least, top):
    counts, sizes, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = {q for p, a in phrases.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * phrases[q]}
        rated = []
        for p, a in phrases.items():
            if p not in held:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rated.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rated)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("held, per_range, top", [(2_000_000, 4_000_000, 2000), (300, 200, 15)])
def test_phrases_match_a_plain_count(spark, monkeypatch, held, per_range, top):
    monkeypatch.setattr(collocations, "HELD", held)  # small ones make many automata and many ranges
    monkeypatch.setattr(collocations, "RANGE_OCCURRENCES", per_range)
    rows = made_up_rows()
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, word string").repartition(4)
    found = collocations.find_collocations(table, top=top)
    expected = plain(rows, 10, top)
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 20
    assert collocations.find_collocations(table.limit(0)).count() == 0


def test_automata_share_states_and_add_up():
    rng = np.random.default_rng(1)
    parts = []
    for _ in range(3):
        first, second, third = (rng.integers(0, n, 4000).astype(np.uint64) for n in (30, 40, 5))
        parts.append(summed((first << np.uint64(32)) | second, third.astype(np.uint32), np.ones(4000, np.int64)))
    automata = [CountAutomaton.loads(CountAutomaton.build(*p).dumps()) for p in parts]
    for automaton, part in zip(automata, parts):
        assert all(np.array_equal(a, b) for a, b in zip(automaton.sequences(), part))
        assert len(automaton.state_at) - 1 < len(automaton.state)
    whole, total = CountAutomaton.union(automata), Counter()
    for pairs, thirds, counts in parts:
        total.update(dict(zip(zip(pairs.tolist(), thirds.tolist()), counts.tolist())))
    assert dict(zip(zip(*(x.tolist() for x in whole.sequences()[:2])), whole.sequences()[2].tolist())) == total
    assert whole.pruned(9).pair_counts().sum() == whole.pair_counts()[whole.pair_counts() >= 9].sum()
