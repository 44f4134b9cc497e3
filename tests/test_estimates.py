"""Tests for approximate jobs and ML models against exact results and held-out data."""

import math
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from chainlog.ingest.key_screen import KeyBloomFilter
from chainlog.models import classifiers, forecast
from chainlog.models.features import wallet_features
from chainlog.plans import health, learning, tokens, wallets
from chainlog.protocol import ZERO_ADDRESS
from chainlog.sources.tables import read_table
from tests.brute_force import basics
from tests.brute_force.basics import group_by, transfers
from tests.support import builders
from tests.support.compare import assert_df_rows_equal, collect_records, collect_tuples
from tests.support.datasets import Dataset


def assert_quantile(estimate, values, quantile):
    """Assert that the estimate matches an input value within a 1% rank error of the exact quantile."""
    low = math.floor((quantile - 0.01) * len(values))
    high = math.ceil((quantile + 0.01) * len(values))
    assert any(
        math.isclose(estimate, value, rel_tol=1e-9)
        for value in sorted(values)[max(low - 1, 0) : high]
    )


def split_name(address, label):
    return (
        "unlabelled" if label is None else "test" if address[-1] in "0123" else "train"
    )


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Build a skewed dataset with too many wallets for sketches to be exact. One sends a third of the transfers."""
    senders = [1 if i % 3 == 0 else 2 + i % 400 // 3 for i in range(40_000)]
    rows = [
        builders.transfer(i, sender, 1000 + i, i**3) for i, sender in enumerate(senders)
    ]
    return Dataset.write(tmp_path_factory.mktemp("crowded"), raw_events=rows)


@pytest.fixture(params=["sample", "awkward", "crowded"])
def ledger(request):
    return request.getfixturevalue(request.param)


def test_approx_active_wallets(spark, ledger):
    daily_transfers = group_by(
        transfers(ledger), lambda transfer: (transfer.token, transfer.day)
    )
    rows = collect_records(tokens.approx_active_wallets(spark, ledger.folder))
    assert {(row.token, row.block_day): row.transfers for row in rows} == {
        key: len(group) for key, group in daily_transfers.items()
    }
    for row in rows:
        for estimate, window_days in ((row.daily_wallets, 1), (row.weekly_wallets, 7)):
            window_transfers = [
                transfer
                for lag in range(window_days)
                for transfer in daily_transfers.get(
                    (row.token, row.block_day - lag), ()
                )
            ]
            exact_count = len(
                {party for transfer in window_transfers for party in transfer.parties}
                - {ZERO_ADDRESS}
            )
            assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def test_approx_amount_quantiles(spark, ledger):
    transfers_by_token = group_by(
        (transfer for transfer in transfers(ledger) if transfer.amount),
        lambda transfer: transfer.token,
    )
    rows = collect_records(tokens.approx_amount_quantiles(spark, ledger.folder))
    assert {row.token: row.transfers for row in rows} == {
        token: len(group) for token, group in transfers_by_token.items()
    }
    for row in rows:
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert_quantile(
                estimate,
                [transfer.amount for transfer in transfers_by_token[row.token]],
                quantile,
            )


def test_approx_busiest_addresses(spark, ledger, many_partitions):
    exact_counts = Counter(
        party for transfer in transfers(ledger) for party in transfer.parties
    )
    estimates = dict(
        collect_tuples(wallets.approx_busiest_addresses(spark, ledger.folder))
    )
    tolerance = exact_counts.total() / 1000
    assert estimates.keys() >= {
        address for address, count in exact_counts.items() if count >= 2 * tolerance
    }
    assert all(
        exact_counts[a] >= tolerance >= abs(estimate - exact_counts[a])
        for a, estimate in estimates.items()
    )


def test_approx_feed_latency(spark, data):
    latencies = defaultdict(list)
    for log in basics.messages(data):
        if (
            block_timestamp := basics.parse_quantity(
                basics.as_object(log.value).get("blockTimestamp"), 32
            )
        ) is not None:
            latency_micros = (log.time - basics.EPOCH) // (
                basics.EPOCH.resolution
            ) - block_timestamp * 10**6
            latencies[basics.floor_time(log.time, 3600)].append(latency_micros / 10**6)
    rows = collect_records(health.approx_feed_latency(spark, data.folder))
    assert {row.hour_start: row.messages for row in rows} == {
        hour: len(group) for hour, group in latencies.items()
    }
    for row in rows:
        for estimate, quantile in ((row.p50, 0.5), (row.p95, 0.95), (row.p99, 0.99)):
            assert_quantile(estimate, latencies[row.hour_start], quantile)


def test_bloom_filter_uses_under_three_bytes_per_key(spark, tmp_path):
    keys_df = spark.range(200_000).selectExpr(
        "id", "sha2(string(id), 256) AS transaction_hash", "0 AS log_index"
    )
    bloom_filter = KeyBloomFilter(spark, str(tmp_path))
    bloom_filter.rebuild(keys_df.where("id < 100000"))
    assert (
        sum(file.stat().st_size for file in Path(tmp_path).rglob("*.parquet")) < 300_000
    )
    assert (
        100_000 <= bloom_filter.screen(keys_df).where("maybe_stored").count() < 101_000
    )


def test_approx_similar_wallets(spark, data):
    payees = defaultdict(set)
    for transfer in transfers(data):
        if (
            transfer.sender != transfer.recipient
            and ZERO_ADDRESS not in transfer.parties
        ):
            payees[transfer.sender].add(transfer.recipient)
    payees = {
        wallet: recipients
        for wallet, recipients in payees.items()
        if len(recipients) >= 5
    }

    def jaccard_similarity(left, right):
        return (
            len(payees[left] & payees[right]) / len(payees[left] | payees[right])
            if left != right
            else 0
        )

    rows = collect_records(wallets.approx_similar_wallets(spark, data.folder))
    actual_scores = {row.address: row.similarity for row in rows}
    assert len(actual_scores) == len(rows)
    assert all(
        0.5 <= row.similarity == jaccard_similarity(row.address, row.similar_address)
        for row in rows
    )
    best_scores = {
        wallet: max(jaccard_similarity(wallet, other) for other in payees)
        for wallet in payees
    }
    missed = [
        actual_scores.get(wallet, 0) < score - 0.1
        for wallet, score in best_scores.items()
        if score >= 0.7
    ]
    assert missed and sum(missed) <= 0.05 * len(missed)


def test_wallet_classifier_beats_majority_baseline_on_test_set(spark, sample):
    reports = group_by(
        (r for r in sample.wallet_labels if r.wallet_label),
        lambda row: row.wallet_address.lower(),
    )
    unanimous_labels = {
        a: rows[0].wallet_label
        for a, rows in reports.items()
        if len({r.wallet_label for r in rows}) == 1
    }
    addresses = {
        party for transfer in transfers(sample) for party in transfer.parties
    } - {ZERO_ADDRESS}
    predictions_df = learning.wallet_label_classifier(spark, sample.folder)
    assert_df_rows_equal(
        predictions_df.drop("predicted_label"),
        [
            (a, unanimous_labels.get(a), split_name(a, unanimous_labels.get(a)))
            for a in addresses
        ],
    )

    test_rows = collect_records(predictions_df.where("split_name = 'test'"))
    correct_count = sum(row.predicted_label == row.known_label for row in test_rows)
    majority_class_count = max(Counter(row.known_label for row in test_rows).values())
    assert correct_count / len(test_rows) >= majority_class_count / len(test_rows) + 0.3


def test_held_out_labels_do_not_leak_into_saved_model(spark, awkward, tmp_path):
    events_df = read_table(spark, awkward.folder, "raw_events")
    reports = [
        (builders.address(0xA1), "secret"),
        (builders.address(0xA7), "bot"),
        (builders.address(0x105), "retail"),
    ]
    labels_df = spark.createDataFrame(reports, ["wallet_address", "wallet_label"])
    model_path = str(tmp_path / "model")
    predictions = collect_tuples(
        classifiers.label_wallets(events_df, labels_df, model_path).select(
            "address", "predicted_label"
        )
    )
    assert {label for _, label in predictions} <= {"bot", "retail"}
    assert_df_rows_equal(
        classifiers.score(model_path, wallet_features(events_df)).select(
            "address", "predicted_label"
        ),
        predictions,
    )


def test_spam_classifier_auc_on_test_set(spark, sample):
    contract_kinds = {
        token: entry.contract_kind
        for token, entry in basics.get_latest_entries(sample).items()
    }
    labels = {
        transfer.token: contract_kinds.get(transfer.token)
        and contract_kinds[transfer.token] == "spam"
        for transfer in transfers(sample)
    }
    scored_df = learning.spam_token_classifier(spark, sample.folder)
    assert_df_rows_equal(
        scored_df.drop("spam_score"),
        [
            (token, is_spam, split_name(token, is_spam))
            for token, is_spam in labels.items()
        ],
    )

    rows = collect_records(scored_df)
    assert all(0 <= row.spam_score <= 1 for row in rows)
    test_rows = [row for row in rows if row.split_name == "test"]
    spam_scores, non_spam_scores = (
        [row.spam_score for row in test_rows if row.is_spam is label]
        for label in (True, False)
    )
    assert (
        np.mean([(a > b) + (a == b) / 2 for a in spam_scores for b in non_spam_scores])
        >= 0.9
    )


@pytest.mark.parametrize(
    ("kind", "score"), [("spam", 1.0), ("token", 0.0), (None, 0.0)]
)
def test_spam_scores_are_constant_with_fewer_than_two_classes(
    spark, tmp_path, kind, score
):
    contracts = [
        {
            "entry_id": 1,
            "contract_address": builders.address(0xAA),
            "contract_kind": kind,
        }
    ]
    events = [builders.transfer(1, 1, 2), builders.transfer(2, 1, 2, token=0xBB)]
    dataset = Dataset.write(tmp_path, raw_events=events, known_contracts=contracts)
    assert_df_rows_equal(
        learning.spam_token_classifier(spark, dataset.folder).select("spam_score"),
        [(score,), (score,)],
    )


def test_wallet_segments_form_compact_clusters(spark, data):
    rows = collect_records(learning.wallet_segments(spark, data.folder))
    counts = [
        (row.address, row.sent_count, row.received_count, row.tokens, row.active_days)
        for row in rows
    ]
    assert sorted(counts) == sorted(
        row[:5] for row in collect_tuples(wallets.wallet_profiles(spark, data.folder))
    )

    points = np.log1p([row[1:] for row in counts])
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(8))
    sq_distances = np.array(
        [
            ((points - points[segments == s].mean(axis=0)) ** 2).sum(axis=1)
            for s in range(8)
        ]
    ).T
    assigned_sq_distances = sq_distances[np.arange(len(points)), segments]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12) >= 0.99
    assert (
        assigned_sq_distances.sum() <= 0.2 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_wallets_with_identical_features_share_one_segment(spark, tmp_path):
    dataset = Dataset.write(tmp_path, raw_events=builders.payments([(1, 2), (2, 1)]))
    assert_df_rows_equal(
        learning.wallet_segments(spark, dataset.folder).select("segment"), [(0,), (0,)]
    )


def test_forecast_beats_naive_baseline(spark, sample):
    counts = Counter(
        (row.contract_address.lower(), row.block_number // 7200)
        for row in sample.raw_events
    )
    cutoff_day = max(day for _, day in counts) - 7
    forecast_keys = {
        (contract, cutoff_day + horizon)
        for contract, day in counts
        if day <= cutoff_day
        for horizon in range(1, 8)
    }
    predictions_df = learning.contract_activity_forecast(spark, sample.folder)
    assert_df_rows_equal(
        predictions_df.drop("predicted_events"),
        [(*key, counts[key]) for key in forecast_keys],
    )

    rows = collect_records(predictions_df)
    assert all(0 <= row.predicted_events < math.inf for row in rows)
    squared_error = sum((row.predicted_events - row.actual_events) ** 2 for row in rows)
    assert squared_error < 0.9 * sum(
        (counts[row.contract_address, cutoff_day] - row.actual_events) ** 2
        for row in rows
    )


def test_forecast_ignores_held_out_week(spark, sample):
    events_df = read_table(spark, sample.folder, "raw_events")
    last_day = max(row.block_number for row in sample.raw_events) // 7200
    filtered_df = events_df.where(
        f"block_number DIV 7200 NOT BETWEEN {last_day - 6} AND {last_day - 1}"
    )
    full_forecast_df, filtered_forecast_df = (
        forecast.backtest(df).drop("actual_events") for df in (events_df, filtered_df)
    )
    assert_df_rows_equal(filtered_forecast_df, collect_tuples(full_forecast_df))
