"""Test that the CLI writes a job's result and never overwrites existing output."""

import pyarrow.parquet as pq
import pytest

from starword.llm.cli import JOBS, main
from starword.llm.fingerprints import fingerprint
from tests.llm.corpus import to_document_rows, write_table
from tests.support import collect_tuples


@pytest.mark.usefixtures("spark")
def test_writes_result_and_refuses_to_overwrite(tmp_path, capsys):
    input_dir = write_table(tmp_path, to_document_rows(["some text"]))
    arguments = ["fingerprints", input_dir, str(tmp_path / "out")]
    main(arguments=arguments)
    with pytest.raises(SystemExit, match="1"):
        main(arguments=arguments)
    assert "exists already" in capsys.readouterr().err
    assert collect_tuples(pq.read_table(tmp_path / "out")) == [
        (0, fingerprint("some text"))
    ]


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(arguments=["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
