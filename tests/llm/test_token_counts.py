from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PythonException

from seriesml.llm.files import list_files
from seriesml.llm.token_counts import count_tokens
from tests.llm.support import to_row_multiset, with_conflicting_columns
from tests.support import table

# The separator's two bytes also appear unaligned, across the boundaries of the other token IDs used here.
SEPARATOR = 0x0102
LENGTHS = {
    "long": [0, 0, 3, 4, 5, 500, 0, 1],
    "no separator": [12],
    "open end": [4, 4, 7],
    "only separators": [0, 0],
}
FILE_SCHEMA = "path string, n_bytes long"


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 5), (">u4", 10_000)]
)
def test_counts_document_tokens_across_block_boundaries(
    spark, tmp_path, dtype, block_tokens
):
    expected = Counter()
    (tmp_path / "empty.bin").touch()
    for name, lengths in LENGTHS.items():
        tokens = []
        lacks_final_separator = name in ("no separator", "open end")
        for index, length in enumerate(lengths):
            is_terminated = not (lacks_final_separator and index == len(lengths) - 1)
            expected[
                f"{name}.bin".replace(" ", "%20"),
                index,
                len(tokens),
                length,
                is_terminated,
            ] += 1
            tokens += [0x0201] * length + [SEPARATOR] * is_terminated
        np.array(tokens, dtype).tofile(tmp_path / f"{name}.bin")
    files_df = list_files(spark, str(tmp_path), "*.bin")
    input_df = with_conflicting_columns(
        files_df.union(files_df).union(
            table(spark, [(None, 2), ("nowhere", None)], FILE_SCHEMA)
        )
    )
    actual = to_row_multiset(
        count_tokens(input_df, SEPARATOR, dtype, block_tokens)
    ).elements()
    assert (
        Counter((path.rpartition("/")[2], *rest) for path, *rest in actual) == expected
    )


def test_file_truncated_mid_token_raises(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(b"abc")
    with pytest.raises(PythonException, match="ends inside a token id"):
        count_tokens(list_files(spark, str(tmp_path), "*.bin"), SEPARATOR)


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert not to_row_multiset(
        count_tokens(list_files(spark, str(tmp_path), "*.bin"), SEPARATOR)
    )
