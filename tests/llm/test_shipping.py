"""Task code is serialized with the job, so it must deserialize on executors without this package installed."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle

from cupel.llm import (
    credentials,
    decontamination,
    language,
    lines,
    minhash,
    token_counts,
)

LOAD_WITHOUT_PACKAGE = (
    "import pickle, sys; sys.modules['cupel.llm'] = None; pickle.load(sys.stdin.buffer)"
)


@pytest.mark.parametrize(
    "operator",
    [
        credentials.find_secrets,
        decontamination.contamination_report,
        language.fit_language_model,
        lines.remove_repeated_lines,
        minhash.near_duplicate_groups,
        token_counts.count_tokens,
    ],
)
def test_operator_and_its_helpers_are_pickled_by_value(operator):
    script = f"import sys; sys.path[:] = {sys.path!r}; {LOAD_WITHOUT_PACKAGE}"
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(operator),
        capture_output=True,
    )
    assert result.returncode == 0, result.stderr.decode()
