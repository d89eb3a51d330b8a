"""Channel ranks against a dense solve of the same equations."""

from __future__ import annotations

import numpy as np

from boxlog.operators.sessions import channel_switch_rank
from boxlog.session import shared_dir


def test_ranks_equal_a_dense_solve(spark):
    shared_dir(spark)
    # Channel 5 is only reached, 6 only left.
    switches = [(1, 2, 3), (2, 1, 1), (2, 3, 4), (3, 1, 2), (1, 5, 1), (6, 2, 7), (3, 2, 2)]
    channels = [1, 2, 3, 5, 6]
    n, damping = len(channels), 0.85
    flow = np.zeros((n, n))
    for a, b, times in switches:
        flow[channels.index(b), channels.index(a)] = times
    out = flow.sum(0)
    flow = np.where(out > 0, flow / np.where(out > 0, out, 1), 1 / n)  # from a channel that nobody left, any is as likely
    expected = np.linalg.solve(np.eye(n) - damping * flow, np.full(n, (1 - damping) / n))
    rows = channel_switch_rank(spark.createDataFrame(switches, "from_channel INT, to_channel INT, transitions BIGINT"), tolerance=1e-7).collect()
    ranks = {r.channel_number: r["rank"] for r in rows}
    assert sorted(ranks) == channels and np.allclose([ranks[c] for c in channels], expected, rtol=1e-5)
