"""Hard negatives against brute force on made-up vectors."""

import math
import random

from hostpulse.llm import hard_negatives as H

KINDS = "vec_id long, embedding array<float>, label int, score string"


def by_hand(rows, anchors, positives=5, negatives=3, low=50, high=95):
    sound = {r[:3] if r[1] is None else (r[0], tuple(r[1]), r[2]) for r in rows}
    whole = [(i, [math.floor(256 * x) for x in v], c) for i, v, c in sound
             if i is not None and c is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, q, label in whole:
        if a not in anchors:
            continue
        scored = sorted((-sum(s * t for s, t in zip(q, v)), i, c) for i, v, c in whole if i != a and len(v) == len(q))
        for p, i, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(n, j) for n, j, c in scored if c != label and 50 * -p <= 100 * -n <= high * -p and 100 * -n >= low * -p]
            out += [(a, i, k + 1, j, -p, -n) for k, (n, j) in enumerate(fits[:negatives])]
    return sorted(out)


def test_negatives_equal_brute_force(spark):
    rng = random.Random(5)

    def near(v):
        return [float(round(x + rng.gauss(0, 0.1), 3)) for x in v]

    centres = [[rng.gauss(0, 0.2) for _ in range(19)] for _ in range(4)]
    rows = [(k, near(rng.choice(centres)), rng.randint(0, 2), "x") for k in range(400)]
    # Copies under other keys tie; odd vectors and labels take no part.
    rows += [(400 + k, rows[k][1], rows[k + 1][2], "y") for k in range(60)]
    rows += [(500, None, 1, "z"), (501, [None] * 19, 1, "z"), (502, [float("nan")] * 19, 1, "z"), (503, [], 1, "z"),
             (504, rows[0][1], None, "z"), (None, rows[0][1], 1, "z"), (510, [0.0] * 19, 1, "z"), (520, [0.5] * 70, 1, "z"),
             (521, [0.5] * 70, 1, "z"), (522, [0.4] * 70, 2, "z"), rows[10], rows[10]]
    import numpy as np
    rows = [(i, v if v is None else [x if x is None else float(np.float32(x)) for x in v], c, s) for i, v, c, s in rows]
    frame = spark.createDataFrame(rows, KINDS).repartition(4)
    want = by_hand(rows, set(range(0, 1000, 10)))
    assert len(want) > 300
    for block in (8192, 90):
        found = H.hard_negatives(frame, frame.where("vec_id % 10 = 0"), block=block).collect()
        assert sorted(tuple(r) for r in found) == want
    assert H.hard_negatives(frame.where("false"), frame.where("false")).count() == 0


def test_most_vectors_drop_out_before_they_are_scored(spark, monkeypatch):
    import numpy as np
    import pyarrow as pa
    rng = np.random.default_rng(2)
    x = np.floor(256 * rng.standard_normal((3000, 64)) / 8).astype(np.int64)
    ids, scored = np.arange(3000), []
    monkeypatch.setattr(H, "products", lambda q, v: scored.append(len(v)) or q @ v.T)
    table = pa.table({"vec_id": ids, "label": ids % 2, "x": list(x), "dims": np.full(3000, 64)})
    coded = pa.Table.from_batches(H.encode(table.to_batches()))
    everything = [{"positive_id": 0, "positive_score": 0, "low": H.LEAST, "high": H.MOST}]
    found = H.make_search(5, True)(table.slice(0, 20).append_column("ranges", pa.array([everything] * 20)), coded)
    assert len(found) == 100 and sum(scored) < 0.1 * 20 * 1500
