"""Task code runs where this package isn't installed."""

from __future__ import annotations

import subprocess
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

from centroidal.llm import conversation_repair, toxicity, vector_search

PROGRAM = """
import pickle, sys
assert not any("centroidal" in name for name in sys.modules)
for function, arguments in pickle.load(open(sys.argv[1], "rb")):
    print(len(list(function(*arguments))))
"""


def test_task_code_travels_with_the_job(tmp_path):
    lexicon = toxicity.Lexicon({"plorgatine": False, "gro": True})
    turns = pd.DataFrame([("1", "0", "user", "Hello.", None, True)], columns=["name", "turn", "role", "text", "fault", "real"])
    vectors = pa.RecordBatch.from_pydict({"vec_id": [1, 2], "v": [[0.5, 1.0], [2.0, 0.25]]})
    work = [
        (toxicity._features, (pa.array(["a porgatine"]), lexicon)),
        (conversation_repair._reports, ([turns],)),
        (vector_search._search, (list(vector_search._shards([vectors], 256)), np.array([1]), np.array([[128, 256]]), 3)),
    ]
    (tmp_path / "work").write_bytes(cloudpickle.dumps(work))
    run = subprocess.run([sys.executable, "-I", "-c", PROGRAM, tmp_path / "work"], capture_output=True, text=True, cwd=tmp_path)
    assert run.stdout.split() == ["1", "1", "1"], run.stderr
