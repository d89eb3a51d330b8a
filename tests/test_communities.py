"""Program communities: label propagation against a plain-Python run of the same rule."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from boxlog.operators import communities
from boxlog.sources.box_log import read_box_log
from conftest import make_log


def _mode(values):
    counts = Counter(values)
    top = max(counts.values())
    return min(v for v, n in counts.items() if n == top)


def _brute_labels(edges, max_iterations=50):
    by_device, by_program = defaultdict(list), defaultdict(list)
    for program, device in edges:
        by_device[device].append(program)
        by_program[program].append(device)
    labels = {p: p for p in by_program}
    for _ in range(max_iterations):
        device_labels = {d: _mode([labels[p] for p in ps]) for d, ps in by_device.items()}
        new = {p: _mode([device_labels[d] for d in ds]) for p, ds in by_program.items()}
        if new == labels:
            break
        labels = new
    return labels


def _recording(program, device, code=118):
    return (f's^0^{code}^t^<d><nv n="ProgramId" v="{program}"/><nv n="DurationSecs" v="1800"/>'
            f'<nv n="Frequency" v="Once"/></d>^{device}')


# Made-up recordings: two groups of boxes with their own programs, one box that records across both,
# repeated rows, a recording without a device and one without a program.
BUILT = (
    [_recording(p, d) for d in ("a1", "a2", "a3") for p in ("news", "quiz", "soap")]
    + [_recording(p, d, 115) for d in ("b1", "b2", "b3", "b4") for p in ("film", "match")]
    + [_recording("news", "x"), _recording("film", "x"), _recording("news", "a1")]
    + [_recording("lone", "solo")]
    + ['s^0^118^t^<d><nv n="ProgramId" v="news"/></d>^', 's^0^118^t^<d><nv n="DurationSecs" v="60"/></d>^a1']
)


def test_built_log_matches_brute_force(spark):
    log = make_log(spark, BUILT)
    rows = {r.program_id: r for r in communities.co_recording_communities(log).collect()}
    edges = [tuple(r) for r in communities.program_recording_edges(log).collect()]
    assert len(edges) == len(set(edges))
    want = _brute_labels(edges)
    assert {p: r.community for p, r in rows.items()} == want
    assert rows["news"].community == rows["quiz"].community == rows["soap"].community
    assert rows["film"].community == rows["match"].community != rows["news"].community
    assert rows["lone"].community == "lone" and rows["lone"].community_programs == 1
    assert rows["news"].community_programs == 3 and rows["news"].devices == 4
    size = Counter(want.values())
    assert all(r.community_programs == size[r.community] for r in rows.values())


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_tables_match_brute_force(spark, data_root, tables):
    log = read_box_log(spark, os.path.join(data_root, tables))
    edges = [tuple(r) for r in communities.program_recording_edges(log).collect()]
    labels, steps = communities.label_propagation(communities.program_recording_edges(log))
    got = {r.program_id: r.label for r in labels.collect()}
    assert steps < 50
    assert got == _brute_labels(edges)
    assert all(label in got for label in got.values())


def test_chain_of_programs_is_one_community_or_an_error(spark):
    edges = spark.createDataFrame([(f"p{i + k:02}", f"d{i:02}") for i in range(7) for k in (0, 1)], "program_id string, device_id string")
    labels, _ = communities.label_propagation(edges)
    assert {r.label for r in labels.collect()} == {"p00"}
    with pytest.raises(RuntimeError, match="still change after 1 steps"):
        communities.label_propagation(edges, max_iterations=1)
