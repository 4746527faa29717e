"""Look-ups in one block of counted word triples."""

import numpy as np
import pyarrow as pa

from tillcast.llm import kneser_ney as kn
from tillcast.llm.sorted_counts import pack


def test_triples_are_found_with_what_follows_their_pairs(tmp_path):
    rng = np.random.default_rng(5)
    # Made-up counts: some need more than a byte, and some pairs have many followers.
    known = {(pair, third): int(rng.choice([1, 2, 3, 254, 255, 256, 70_000]))
             for pair in range(0, 60, 2) for third in rng.choice(40, 1 + pair // 2, replace=False).tolist()}
    keys = sorted(known)
    pairs, sizes = np.unique([k[0] for k in keys], return_counts=True)
    block = pa.table({"block": pa.array([0], pa.int32()), "pairs": [pack(pairs.astype("<u8"), True)], "sizes": [pack(sizes.astype("<u4"))],
                      "thirds": [pack(np.array([k[1] for k in keys], "<u4"))], "counts": [pack(np.array([known[k] for k in keys], "<u4"))]})
    folder = str(tmp_path)
    triples = kn.Triples(folder, kn._write_triples(folder)(block).column("file")[0].as_py())

    asked = rng.permutation([(pair, third) for pair in range(61) for third in range(41)])
    found = triples.find(asked[:, 0].astype(np.uint64), asked[:, 1].astype(np.uint32))
    for (pair, third), got in zip(asked.tolist(), zip(*(f.tolist() for f in found))):
        after = [n for (p, _), n in known.items() if p == pair]
        assert got == (known.get((pair, third), 0), sum(after), after.count(1), after.count(2), sum(n > 2 for n in after))
