"""Reference implementations that compute the final output tables of the streaming jobs."""

from datetime import timedelta

from tests.brute_force import basics
from tests.brute_force.basics import (
    as_transfers,
    deduplicate_logs,
    floor_time,
    group_by,
    key,
    parse_valid_messages,
)


def _block_range(logs):
    return min(log.block_number for log in logs), max(log.block_number for log in logs)


def stream_contract_window_counts(data):
    windows = group_by(
        parse_valid_messages(data),
        lambda log: (log.contract_address.lower(), floor_time(log.time, 600)),
    )
    return [
        (*w, len(logs), sum(log.removed for log in logs), *_block_range(logs))
        for w, logs in windows.items()
    ]


def stream_contract_sessions(data):
    for contract, logs in group_by(
        parse_valid_messages(data), lambda log: log.contract_address.lower()
    ).items():
        sessions = []
        for log in logs:
            if not sessions or log.time - sessions[-1][-1].time > timedelta(minutes=5):
                sessions.append([])
            sessions[-1].append(log)
        yield from (
            (contract, s[0].time, s[-1].time, len(s), *_block_range(s))
            for s in sessions
        )


def stream_sliding_transfer_volume(data):
    events = as_transfers(deduplicate_logs(parse_valid_messages(data)))
    windowed = [
        (e, floor_time(e.row.time, 900) - timedelta(minutes=lag))
        for e in events
        for lag in (0, 15, 30, 45)
    ]
    for window, entries in group_by(
        windowed, lambda entry: (entry[0].token, entry[1])
    ).items():
        yield *window, len(entries), str(sum(event.amount for event, _ in entries))


def stream_live_balances(data):
    groups = group_by(
        parse_valid_messages(data), lambda log: (*key(log), log.block_hash)
    ).values()
    live_transfers = as_transfers(
        logs[0] for logs in groups if not any(log.removed for log in logs)
    )
    balances = {
        k: basics.net_amount(entries)
        for k, entries in basics.changes(live_transfers).items()
    }
    return [
        (*balance_key, str(balance))
        for balance_key, balance in balances.items()
        if balance
    ]


def stream_confirmed_logs(data):
    head_block, seen_keys, pending = -1, set(), {}
    for log in parse_valid_messages(data):
        log_key, head_block = (*key(log), log.block_hash or ""), max(
            head_block, log.block_number
        )
        if log_key not in seen_keys:
            seen_keys.add(log_key)
            pending[log_key] = log
        if log.removed:
            pending.pop(log_key, None)
        for confirmed_key in [
            k
            for k, first_log in pending.items()
            if head_block >= first_log.block_number + 64
        ]:
            first_log = pending.pop(confirmed_key)
            yield *confirmed_key, first_log.contract_address, first_log.block_number


def stream_flagged_wallet_alerts(data):
    flagged = basics.get_labeled_addresses(data, "phishing")
    for event in as_transfers(deduplicate_logs(parse_valid_messages(data))):
        flagged_sides = [
            side for side in ("sender", "recipient") if getattr(event, side) in flagged
        ]
        if flagged_sides:
            side = "both" if len(flagged_sides) == 2 else flagged_sides[0]
            yield *key(event.row), event.row.time, event.token, *event.parties, str(
                event.amount
            ), side


def stream_match_feeds(data):
    def get_first_arrival_times(logs):
        eligible_logs = [log for log in logs if log.valid and not log.removed]
        logs_by_key = group_by(
            eligible_logs, lambda log: (log.transaction_hash.lower(), log.log_index)
        )
        return {
            log_key: min(log.time for log in duplicates)
            for log_key, duplicates in logs_by_key.items()
        }

    subscription_times = get_first_arrival_times(
        log for conn in basics.connections(data) for log in conn.logs
    )
    webhook_times = get_first_arrival_times(basics.parse_webhook_logs(data))
    for log_key in subscription_times.keys() | webhook_times.keys():
        subscription_at = subscription_times.get(log_key)
        webhook_at = webhook_times.get(log_key)
        if subscription_at and webhook_at:
            status = (
                "webhook_first"
                if webhook_at < subscription_at
                else "subscription_first"
            )
        else:
            status = "subscription_only" if subscription_at else "webhook_only"
        yield *log_key, subscription_at, webhook_at, status
