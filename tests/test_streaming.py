"""Check that streaming results are unaffected by micro-batch boundaries, restarts and failures."""

from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pytest import approx

from seriesml.ml.forest import ForestSettings
from seriesml.ml.scaling import ImputingScaler
from seriesml.operators.cleaning import (
    filter_complete_readings,
    filter_incomplete_readings,
)
from seriesml.operators.features import FeatureSpec
from seriesml.operators.history import tag_as_live
from seriesml.plans import training
from seriesml.plans.history_store import HistoryStore
from seriesml.plans.retraining import assess_model_health, retrain_if_degraded
from seriesml.queries import ingestion_sql, streams_sql
from seriesml.queries.inputs import read_archive, read_arrivals, split_archive
from seriesml.schema import SIGNALS
from seriesml.sources.tables import read_table
from seriesml.storage import Versions, exists, materialize, scratch_scope
from seriesml.streaming import batches, monitoring
from seriesml.streaming.batches import read_batches
from seriesml.streaming.feeds import (
    append_to_inbox,
    read_inbox_stream,
    split_into_increments,
)
from seriesml.streaming.history import read_history_state
from seriesml.streaming.readings import (
    start_features,
    start_history,
    start_late_report,
    start_scaling,
)
from seriesml.streaming.requests import (
    read_request_outcomes,
    start_intake,
    start_scorer,
)
from tests.brute_force import compute_last_row_features, replay_arrivals
from tests.odd_tables import build_request_body
from tests.support import (
    assert_same_table,
    column_values,
    collect_sorted_rows,
    run_sql,
    table,
)

SPEC = FeatureSpec(roll=["value"], sizes=[3, 12], diff=["level"], lags=[1, 2])
HISTORY_LIMIT = 12
TINY_FOREST = ForestSettings(n_estimators=2, max_depth=2)
# The provider that first appears after the training split.
NEW_PROVIDER_ID = 2**40
DAILY_SCHEMA = "model_name string, day date, fp long, fn long, tp long"


def fail_after(monkeypatch, target, name):
    """Patch a function so that its next call completes and then raises, simulating a process crash."""
    original_fn = getattr(target, name)

    def call_then_fail(*args):
        monkeypatch.setattr(target, name, original_fn)
        original_fn(*args)
        raise RuntimeError("simulated crash")

    monkeypatch.setattr(target, name, call_then_fail)


def feed_with_crashes(df, arrival_col, output_dir, start_query, inject_crash):
    """Stream the input in three increments, crashing and restarting the query on each of the first two."""
    inbox = str(output_dir / "inbox")
    for index, increment_df in enumerate(split_into_increments(df, arrival_col, 3)):
        append_to_inbox(increment_df, inbox)
        run_query = partial(
            start_query,
            read_inbox_stream(df.sparkSession, inbox, df.schema),
            str(output_dir),
        )
        if index < 2:
            inject_crash()
            with pytest.raises(StreamingQueryException, match="simulated crash"):
                run_query().awaitTermination()
        run_query().awaitTermination()


@pytest.fixture
def crash_after_a_write(monkeypatch):
    return partial(fail_after, monkeypatch, batches, "append_batch")


@pytest.fixture
def store(spark, odd_data, tmp_path):
    return HistoryStore(spark, str(tmp_path / "history"), HISTORY_LIMIT).initialize(
        split_archive(spark, odd_data).train
    )


def replay_expected_history(arrivals_df, store):
    accepted_rows = collect_sorted_rows(
        tag_as_live(filter_complete_readings(arrivals_df)), "arrival_id"
    )
    return replay_arrivals(
        accepted_rows, HISTORY_LIMIT, collect_sorted_rows(store.read(), "source_id")
    )


def assert_history_equal(history, expected):
    actual = collect_sorted_rows(history, "source", "source_id")
    expected = sorted(expected, key=lambda row: (row["source"], row["source_id"]))
    assert actual == [{name: row[name] for name in history.columns} for row in expected]


def test_seeded_feature_stream_recovers_from_crashes(
    spark, odd_data, store, tmp_path, crash_after_a_write, short_blocks
):
    arrivals_df = read_arrivals(spark, odd_data)
    start_query = partial(
        start_features, spec=SPEC, limit=HISTORY_LIMIT, seed=store.path
    )
    feed_with_crashes(
        arrivals_df, "arrival_id", tmp_path, start_query, crash_after_a_write
    )

    sequences, final_history = replay_expected_history(arrivals_df, store)
    feature_rows = collect_sorted_rows(
        read_batches(spark, str(tmp_path / "features")), "arrival_id"
    )
    for row, sequence in zip(feature_rows, sequences, strict=True):
        assert row["arrival_id"] == sequence[-1]["arrival_id"]
        assert {name: row[name] for name in SPEC.names} == approx(
            compute_last_row_features(sequence, SPEC)
        )
    assert_history_equal(read_history_state(spark, str(tmp_path)), final_history)
    assert read_batches(
        spark, str(tmp_path / "quarantine")
    ).count() == arrivals_df.count() - len(feature_rows)


def test_reseeding_state_only_adds_new_providers(spark, odd_data, store, tmp_path):
    arrivals_df = read_arrivals(spark, odd_data)
    output_dir = str(tmp_path / "job")
    empty_stream = read_inbox_stream(spark, str(tmp_path / "inbox"), arrivals_df.schema)
    start_history(
        empty_stream, output_dir, limit=HISTORY_LIMIT, seed=store.path
    ).awaitTermination()
    seed_rows = collect_sorted_rows(store.read())

    store.merge(arrivals_df)
    start_history(
        empty_stream, output_dir, limit=HISTORY_LIMIT, seed=store.path
    ).awaitTermination()
    new_provider_rows = [
        row
        for row in collect_sorted_rows(store.read())
        if row["provider"] not in column_values(seed_rows, "provider")
    ]
    assert new_provider_rows
    assert_history_equal(
        read_history_state(spark, output_dir), seed_rows + new_provider_rows
    )


def test_out_of_order_arrivals_are_quarantined_without_updating_history(
    spark, odd_data, tmp_path
):
    arrivals_df = (
        filter_complete_readings(read_arrivals(spark, odd_data))
        .dropna()
        .where("provider = 1")
    )
    inbox = str(tmp_path / "inbox")
    first_df, second_df, third_df = split_into_increments(arrivals_df, "arrival_id", 3)
    output_fns = {
        "context": lambda history, _: history,
        "accepted": lambda _, accepted_df: accepted_df,
    }
    for increment_df in (second_df, first_df.union(third_df)):
        append_to_inbox(increment_df.coalesce(1), inbox)
        start_history(
            read_inbox_stream(spark, inbox, arrivals_df.schema),
            str(tmp_path),
            output_fns,
            HISTORY_LIMIT,
            context=3,
        ).awaitTermination()
    context_df, accepted_df, quarantined_df = (
        read_batches(spark, str(tmp_path / name))
        for name in (*output_fns, "quarantine")
    )
    assert set(column_values(collect_sorted_rows(quarantined_df), "reason")) == {
        "out of order"
    }
    assert collect_sorted_rows(
        quarantined_df.drop("reason"), "arrival_id"
    ) == collect_sorted_rows(first_df, "arrival_id")
    assert (context_df.count(), accepted_df.count()) == (
        3,
        second_df.count() + third_df.count(),
    )
    assert_history_equal(
        read_history_state(spark, str(tmp_path)),
        replay_arrivals(
            collect_sorted_rows(tag_as_live(accepted_df), "arrival_id"), HISTORY_LIMIT
        )[1],
    )
    assert list(tmp_path.glob("checkpoint/state/**/*.changelog"))


def test_rejects_history_limit_too_short_for_feature_windows(spark, odd_data, tmp_path):
    stream = read_inbox_stream(
        spark, str(tmp_path), read_arrivals(spark, odd_data).schema
    )
    with pytest.raises(ValueError, match="too short"):
        start_features(stream, str(tmp_path), limit=119)


def test_late_arrival_report_recovers_from_crashes(
    spark, odd_data, tmp_path, crash_after_a_write
):
    feed_with_crashes(
        read_arrivals(spark, odd_data),
        "arrival_id",
        tmp_path,
        start_late_report,
        crash_after_a_write,
    )
    late_df = read_batches(spark, str(tmp_path / "late"))
    assert_same_table(late_df.toArrow(), run_sql(odd_data, streams_sql.LATE_ARRIVALS))


def test_scaling_recovers_from_crashes(spark, odd_data, tmp_path, crash_after_a_write):
    scaler_path = str(tmp_path / "scaler")
    ImputingScaler(SIGNALS).fit(split_archive(spark, odd_data).train).save(scaler_path)
    start_query = partial(start_scaling, scaler_path=scaler_path)
    feed_with_crashes(
        read_arrivals(spark, odd_data),
        "arrival_id",
        tmp_path,
        start_query,
        crash_after_a_write,
    )
    expected = run_sql(odd_data, streams_sql.SCALED_ARRIVALS)
    assert_same_table(
        read_batches(spark, str(tmp_path / "scaled"))
        .select(expected.column_names)
        .toArrow(),
        expected,
    )


def test_request_ingestion_recovers_from_crashes(
    spark, odd_data, tmp_path, crash_after_a_write
):
    requests_df = read_table(spark, odd_data, "score_requests")
    feed_with_crashes(
        requests_df, "request_id", tmp_path, start_intake, crash_after_a_write
    )
    accepted_df, quarantined_df = (
        read_batches(spark, str(tmp_path / name)) for name in ("readings", "quarantine")
    )
    assert_same_table(
        accepted_df.toArrow(), run_sql(odd_data, ingestion_sql.VALID_REQUESTS)
    )
    assert (
        accepted_df.count() + quarantined_df.where("reason != ''").count()
        == requests_df.count()
    )


def test_daily_metrics_count_each_batch_exactly_once(
    spark, odd_data, tmp_path, monkeypatch
):
    scores_df = read_table(spark, odd_data, "score_log").withColumn(
        "any_order", F.hash("sample_id")
    )
    inject_crash = partial(fail_after, monkeypatch, Versions, "publish")
    feed_with_crashes(
        scores_df, "any_order", tmp_path, monitoring.start_daily_metrics, inject_crash
    )
    metrics_df = monitoring.get_daily_table(spark, str(tmp_path)).read()
    assert_same_table(
        metrics_df.toArrow(), run_sql(odd_data, streams_sql.DAILY_METRICS)
    )


def test_history_store_merge_is_idempotent_and_recovers_from_failure(
    spark, odd_data, store, monkeypatch
):
    arrivals_df = read_arrivals(spark, odd_data)
    _, expected = replay_expected_history(arrivals_df, store)
    first_df, second_df = split_into_increments(arrivals_df, "arrival_id", 2)
    store.merge(first_df)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Versions, "publish", lambda *_: 1 / 0)
        store.merge(second_df)
    for increment_df in (first_df, second_df, second_df):
        store.merge(increment_df)
    store.initialize(split_archive(spark, odd_data).train)
    assert_history_equal(store.read(), expected)
    assert (
        store.quarantined().count() == filter_incomplete_readings(arrivals_df).count()
    )


def test_out_of_order_increment_is_quarantined_once(spark, odd_data, store):
    first_df, second_df, third_df = split_into_increments(
        read_arrivals(spark, odd_data), "arrival_id", 3
    )
    for increment_df in (
        second_df,
        first_df,
        first_df,
        second_df.union(third_df),
        second_df.union(third_df),
    ):
        store.merge(increment_df)
    assert (
        store.quarantined().where("reason = 'out of order'").count() == first_df.count()
    )
    assert (
        store.quarantined().count()
        == first_df.count()
        + filter_incomplete_readings(second_df.union(third_df)).count()
    )


def test_two_writers_get_different_versions(spark, tmp_path):
    assert [Versions(spark, str(tmp_path)).following() for _ in range(2)] == [1, 2]


def test_scratch_tables_are_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_files = materialize(spark.range(1)).inputFiles()
    assert unscoped_df.count() == 1 and not any(
        exists(spark, path) for path in scoped_files
    )


def test_scorer_recovers_from_crashes_between_score_and_reply_writes(
    spark, odd_data, store, tmp_path, monkeypatch
):
    training.train(
        spark, read_archive(spark, odd_data), "forest", str(tmp_path), TINY_FOREST
    )
    requests_df = read_table(spark, odd_data, "score_requests")
    model_store = training.get_model_store(spark, str(tmp_path))
    original_batch_folder = batches.batch_folder

    def fail_on_reply_write(name, batch_id):
        if not name.endswith("replies"):
            return original_batch_folder(name, batch_id)
        monkeypatch.undo()
        raise RuntimeError("simulated crash")

    def start_query(stream, output_dir):
        return start_scorer(stream, model_store, "forest", store.path, output_dir)

    inject_crash = partial(
        monkeypatch.setattr, batches, "batch_folder", fail_on_reply_write
    )
    feed_with_crashes(requests_df, "request_id", tmp_path, start_query, inject_crash)
    outcomes_df = read_request_outcomes(spark, str(tmp_path))
    replies_df = spark.read.json(str(tmp_path / "replies")).drop("batch")
    assert outcomes_df.count() == requests_df.count()
    assert (
        collect_sorted_rows(replies_df, "request_id")
        == collect_sorted_rows(
            outcomes_df.dropna().select(replies_df.columns), "request_id"
        )
        != []
    )


def test_degradation_requires_enough_samples_and_low_or_declining_metrics(spark):
    baseline_day = date(2025, 1, 1)
    recent_day = date(2025, 12, 1)
    daily_metrics = [
        *((name, baseline_day, 0, 0, 100) for name in ("steady", "slipping", "few")),
        ("steady", recent_day, 2, 2, 100),
        ("slipping", recent_day, 0, 12, 100),
        ("few", recent_day, 9, 5, 0),
        ("new and poor", recent_day, 50, 0, 100),
        ("silent", recent_day, 0, 100, 0),
    ]
    degraded_df = assess_model_health(table(spark, daily_metrics, DAILY_SCHEMA)).where(
        "degraded"
    )
    assert column_values(
        collect_sorted_rows(degraded_df, "model_name"), "model_name"
    ) == ["new and poor", "silent", "slipping"]


def test_running_scorer_switches_to_retrained_model(spark, odd_data, store, tmp_path):
    output_dir = str(tmp_path)
    inbox = str(tmp_path / "inbox")
    readings_df = read_archive(spark, odd_data)
    training.train(spark, readings_df, "forest", output_dir, TINY_FOREST)
    model_store = training.get_model_store(spark, output_dir)
    schema = "request_id long, body string"
    healthy_metrics = [("forest", date(2025, 1, 1), 0, 0, 100)]
    degraded_metrics = [*healthy_metrics, ("forest", date(2025, 12, 1), 90, 0, 100)]

    scorer = start_scorer(
        read_inbox_stream(spark, inbox, schema),
        model_store,
        "forest",
        store.path,
        output_dir,
        every="1 second",
    )
    try:
        for index, daily_metrics in enumerate(
            (healthy_metrics, degraded_metrics, degraded_metrics)
        ):
            retrain_if_degraded(
                table(spark, daily_metrics, DAILY_SCHEMA),
                readings_df,
                "forest",
                output_dir,
                scorer=output_dir,
            )
            request_rows = [
                (2 * index, build_request_body()),
                (2 * index + 1, build_request_body(provider=NEW_PROVIDER_ID)),
            ]
            append_to_inbox(table(spark, request_rows, schema), inbox)
            scorer.processAllAvailable()
    finally:
        scorer.stop()

    outcomes = collect_sorted_rows(
        read_request_outcomes(spark, output_dir), "request_id"
    )
    scores = outcomes[::2]
    assert column_values(outcomes[1::2], "outcome") == [
        "unknown_provider",
        "scored",
        "scored",
    ]
    assert column_values(scores, "model_version") == [1, 2, 2]
    assert column_values(scores, "n_history") == [
        HISTORY_LIMIT,
        HISTORY_LIMIT + 1,
        HISTORY_LIMIT + 2,
    ]
