import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from seriesml.operators import wide_boxes
from seriesml.operators.profiling import compute_column_box_stats


@pytest.mark.parametrize("n_rows", [5, 60_000])
def test_box_plot_stats_are_exact_and_avoid_explode(spark, monkeypatch, capsys, n_rows):
    monkeypatch.setattr(wide_boxes, "_RUN_CELLS", 1000)
    rng = np.random.default_rng(0)
    columns = {
        "tailed": rng.standard_cauchy(n_rows),
        "rising": np.arange(n_rows) ** 3.0,
        "tied": rng.integers(0, 4, n_rows).astype(float),
        "constant": np.ones(n_rows),
        "sparse": np.where(np.arange(n_rows) % 70 == 0, rng.random(n_rows), np.nan),
        "absent": np.full(n_rows, np.nan),
    }
    input_df = spark.createDataFrame(
        pa.table(
            {
                name: pa.array(values, from_pandas=True)
                for name, values in columns.items()
            }
        )
    )
    box_stats_df = compute_column_box_stats(input_df.coalesce(3), list(columns), "name")
    stats_by_column = {name: stats for name, *stats in box_stats_df.collect()}
    assert stats_by_column.keys() == columns.keys() - {"absent"}
    for name, stats in stats_by_column.items():
        values = columns[name][~np.isnan(columns[name])]
        q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
        inliers = values[
            (values >= q1 - 1.5 * (q3 - q1) - 1e-9)
            & (values <= q3 + 1.5 * (q3 - q1) + 1e-9)
        ]
        assert stats == approx(
            [
                len(values),
                q1,
                median,
                q3,
                inliers.min(),
                inliers.max(),
                len(values) - len(inliers),
            ],
            rel=1e-12,
        )
    box_stats_df.explain()
    assert "Generate" not in capsys.readouterr().out
