import os

import numpy as np

from vigilo.llm.memory import tidy


def _resident_mb():
    with open("/proc/self/statm") as f:
        return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 2**20


def test_tasks_give_back_what_they_free():
    kept = []

    def rows(batches):
        for batch in batches:
            held = [np.ones(12_000) for _ in range(2000)]
            kept.append(held[-1])  # lies above the rest, which a process therefore keeps by default
            yield batch + len(held)

    before = _resident_mb()
    assert list(tidy(rows)(iter([1, 2]))) == [2001, 2002]
    assert _resident_mb() - before < 60
